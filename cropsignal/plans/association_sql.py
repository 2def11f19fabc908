"""Reference SQL (DuckDB) for the association queries, one constant per query."""

from __future__ import annotations

from .sql_parts import CORE, MONTHLY, SEASON_MEANS_CTE, cols, key, num, year

SEASON_MEANS = f"""
WITH {SEASON_MEANS_CTE.strip()}
SELECT * FROM season_means
"""

_PANEL_CTE = f"""
{SEASON_MEANS_CTE.strip()},
reports AS (
  SELECT report_id, {key('region')} AS region, {year('year')} AS year,
         {num('pathogen_impact')} AS pathogen_impact, reported_on
  FROM impact_reports
),
panel AS (
  SELECT r.report_id, r.region, r.year, r.pathogen_impact, r.reported_on,
         {cols(MONTHLY, 's.')}
  FROM reports r JOIN (SELECT {key('region')} AS region, year, {cols(MONTHLY)} FROM season_means) s
    ON r.region = s.region AND r.year = s.year
),
correlation_panel AS (
  SELECT * FROM panel
  WHERE report_id IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL
    AND pathogen_impact IS NOT NULL AND reported_on IS NOT NULL
    AND {" AND ".join(f"{m} IS NOT NULL" for m in MONTHLY)}
)"""

CORRELATION_PANEL = f"""
WITH {_PANEL_CTE.strip()}
SELECT * FROM correlation_panel
"""

_REGRESSION_PANEL_CTE = f"""
{_PANEL_CTE.strip()},
regression_panel AS (
  SELECT report_id, region, year, pathogen_impact, {cols(MONTHLY)} FROM panel
  WHERE pathogen_impact IS NOT NULL AND {" AND ".join(f"{m} IS NOT NULL" for m in MONTHLY)}
)"""

STANDARDIZED_PREDICTORS = f"""
WITH {_REGRESSION_PANEL_CTE.strip()},
moments AS (
  SELECT {", ".join(f"avg({m}) AS m_{m}, stddev_pop({m}) AS s_{m}" for m in MONTHLY)}
  FROM regression_panel
)
SELECT report_id, region, year, pathogen_impact,
       {", ".join(f"CASE WHEN s_{m} = 0 OR s_{m} IS NULL OR isnan(s_{m}) THEN 0.0 "
                  f"ELSE ({m} - m_{m}) / s_{m} END AS {m}" for m in MONTHLY)}
FROM regression_panel, moments
"""

VARYING_COLUMNS = f"""
WITH {_PANEL_CTE.strip()}
SELECT variable, coalesce(varies, false) AS varies FROM (
  SELECT {", ".join(f"min({c}) < max({c}) AS {c}" for c in (*MONTHLY, "pathogen_impact"))}
  FROM correlation_panel
) UNPIVOT INCLUDE NULLS (varies FOR variable IN ({", ".join((*MONTHLY, "pathogen_impact"))}))
"""

# Two-sided Student-t p-values through the finite series for whole degrees of
# freedom (Abramowitz and Stegun 26.7.3-26.7.4). The series gives p as one
# minus a sum close to one, so tails below about 1e-15 come out as rounding
# noise (0, or a few units of 1e-16 either side). Ranking treats p under 1e-12
# as tied and falls through to |t|: every measure shares the panel's n, so
# larger |t| is exactly smaller p.
CORRELATION_STUDY = f"""
WITH {_PANEL_CTE.strip()},
stats AS (
  SELECT count(*) AS n, min(pathogen_impact) < max(pathogen_impact) AS y_varies,
         {", ".join(f"min({m}) < max({m}) AS v_{m}, "
                    f"covar_pop({m}, pathogen_impact) / nullif(stddev_pop({m}) * stddev_pop(pathogen_impact), 0) AS r_{m}"
                    for m in MONTHLY)}
  FROM correlation_panel
),
rows AS (
  {" UNION ALL ".join(f"SELECT '{m}' AS variable, n, y_varies, v_{m} AS varies, "
                       f"greatest(-1.0, least(1.0, r_{m})) AS r FROM stats" for m in MONTHLY)}
),
kept AS (
  SELECT variable, n, r, n - 2 AS nu,
         CASE WHEN abs(r) >= 1 THEN 'inf'::DOUBLE ELSE abs(r) * sqrt((n - 2) / (1 - r * r)) END AS t
  FROM rows WHERE y_varies AND varies
),
terms AS (
  SELECT k.variable, k.nu, k.t, atan(k.t / sqrt(k.nu)) AS theta, j.j
  FROM kept k, LATERAL (SELECT unnest(range(0, CAST(floor(k.nu / 2) AS BIGINT))) AS j) j
  WHERE k.nu > 0 AND NOT isinf(k.t)
),
series AS (
  SELECT variable, any_value(nu) AS nu, any_value(theta) AS theta,
         sum(CASE WHEN nu % 2 = 0
                  THEN exp(lgamma(j + 0.5) - lgamma(j + 1) - lgamma(0.5)) * pow(cos(theta), 2 * j)
                  ELSE exp(lgamma(j + 1) + lgamma(1.5) - lgamma(j + 1.5)) * pow(cos(theta), 2 * j + 1)
             END) AS s
  FROM terms GROUP BY variable
),
p AS (
  SELECT k.variable, k.n, k.r, k.t,
         CASE WHEN k.n <= 2 THEN 1.0
              WHEN abs(k.r) >= 1 THEN 0.0
              WHEN k.nu % 2 = 0 THEN 1 - sin(atan(k.t / sqrt(k.nu))) * coalesce(s.s, 0)
              ELSE 1 - (2 / pi()) * (atan(k.t / sqrt(k.nu))
                                      + sin(atan(k.t / sqrt(k.nu))) * coalesce(s.s, 0))
         END AS p_value
  FROM kept k LEFT JOIN series s USING (variable)
)
SELECT variable,
       CASE variable
         WHEN 'precipitation_sum' THEN 'Total Precipitation'
         WHEN 'relative_humidity_2m_mean' THEN 'Relative Humidity'
         WHEN 'vapour_pressure_deficit_max' THEN 'Vapour Pressure Deficit'
         WHEN 'soil_moisture_0_to_7cm_mean' THEN 'Soil Moisture'
         WHEN 'temperature_2m_max' THEN 'Maximum Temperature'
         WHEN 'temperature_2m_mean' THEN 'Temperature 2M Mean'
         WHEN 'temperature_2m_min' THEN 'Temperature 2M Min'
       END AS label,
       n, r AS pearson_r, p_value,
       CAST(row_number() OVER (ORDER BY CASE WHEN p_value < 1e-12 THEN 0.0 ELSE p_value END
                                        ASC NULLS LAST, t DESC, variable) AS INTEGER) AS rank
FROM p
"""

REGION_STRESS_PANEL = f"""
WITH {SEASON_MEANS_CTE.strip()},
current_impact AS (
  SELECT region, year, pathogen_impact FROM (
    SELECT {key('region')} AS region, {year('year')} AS year,
           {num('pathogen_impact')} AS pathogen_impact, report_id, reported_on
    FROM impact_reports)
  WHERE region IS NOT NULL AND year IS NOT NULL AND pathogen_impact IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region, year
                             ORDER BY reported_on DESC NULLS LAST, report_id DESC) = 1
)
SELECT c.region, c.year, c.pathogen_impact, {cols(CORE, 's.')},
       CASE WHEN s.soil_moisture_0_to_7cm_mean = 0 THEN NULL
            ELSE s.vapour_pressure_deficit_max / s.soil_moisture_0_to_7cm_mean END AS moisture_stress
FROM current_impact c
JOIN (SELECT {key('region')} AS region, year, {cols(CORE)} FROM season_means) s
  ON c.region = s.region AND c.year = s.year
"""
