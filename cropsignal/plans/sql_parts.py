"""DuckDB expressions shared by the reference SQL of the plans.

Each plan module keeps, beside its queries, SQL that states the same result
for DuckDB over the input tables registered as views under their names. The
test suite runs both and compares. These helpers spell the cleaning rules
once: Unicode white space, plain decimal numbers and whole years.
"""

from __future__ import annotations

# Unicode White_Space as RE2 sees it: ASCII spaces, \v, NEL and the Z classes.
WS = r"[\s\x{0B}\x{85}\p{Z}]"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def key(expr: str) -> str:
    """Region key: every Unicode white space removed, upper-cased."""
    return f"upper(regexp_replace(CAST({expr} AS VARCHAR), '{WS}', '', 'g'))"


def trim_ws(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{WS}+|{WS}+$', '', 'g')"


def num(expr: str) -> str:
    """Plain decimal number, else NULL."""
    t = trim_ws(expr)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def year(expr: str) -> str:
    """Whole decimal number as an integer, else NULL."""
    n = num(expr)
    return f"(CASE WHEN {n} % 1 = 0 THEN TRY_CAST({n} AS INTEGER) END)"


def nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


DAILY = ("temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "precipitation_sum",
         "vapour_pressure_deficit_max", "soil_moisture_0_to_7cm_mean",
         "relative_humidity_2m_mean", "dew_point_2m_mean", "soil_temperature_0_to_7cm_mean",
         "wind_gusts_10m_mean", "wind_speed_10m_mean")
MONTHLY = DAILY[:7]
CORE = ("temperature_2m_max", "vapour_pressure_deficit_max", "soil_moisture_0_to_7cm_mean",
        "relative_humidity_2m_mean", "precipitation_sum")


def cols(names, prefix: str = "") -> str:
    return ", ".join(f"{prefix}{n}" for n in names)


# Current station readings per (location, day).
LANDED_DAILY_CTE = f"""
landed_daily AS (
  SELECT d.obs_id, d.location_id, d.region, d.obs_date,
         {", ".join(f"{nan_null('d.' + m)} AS {m}" for m in DAILY)},
         d.ingested_at
  FROM daily_obs d
  WHERE d.location_id IS NOT NULL AND d.obs_date IS NOT NULL
    AND d.location_id IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY d.location_id, d.obs_date
                             ORDER BY d.ingested_at DESC, d.obs_id DESC) = 1
)"""

# Triage of every distinct response.
TRIAGE_CTE = """
responses AS (
  SELECT DISTINCT ON (response_id) * FROM weather_payloads ORDER BY response_id
),
triaged AS (
  SELECT response_id, location_id, region, start_date, end_date, attempt, status, requested_at,
         CASE
           WHEN status = 429 THEN 'throttled'
           WHEN status <> 200 THEN 'failed'
           WHEN NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'OBJECT' THEN 'failed'
           WHEN json_type(body::JSON, '$.daily') = 'OBJECT' THEN 'ok'
           WHEN json_extract(body::JSON, '$.error') = 'true'::JSON THEN
             CASE WHEN contains(lower(coalesce(json_extract_string(body::JSON, '$.reason'), '')), 'limit')
                  THEN 'throttled' ELSE 'failed' END
           ELSE 'retry'
         END AS outcome
  FROM responses
)"""

_LEN_CHECKS = " AND ".join(
    f"json_array_length(body::JSON, '$.daily.{m}') = json_array_length(body::JSON, '$.daily.time')"
    for m in DAILY)

# Decoded archive days, the winning response per (location, day).
ARCHIVE_DAYS_CTE = f"""
ok_bodies AS (
  SELECT w.response_id, w.location_id, w.region, w.requested_at, w.body::JSON AS j
  FROM weather_payloads w
  WHERE w.status = 200 AND coalesce(json_valid(w.body), false)
    AND json_type(w.body::JSON) = 'OBJECT' AND json_type(w.body::JSON, '$.daily') = 'OBJECT'
    AND json_type(w.body::JSON, '$.daily.time') = 'ARRAY'
    AND {_LEN_CHECKS.replace('body::JSON', 'w.body::JSON')}
),
exploded AS (
  SELECT location_id, region, response_id, requested_at,
         unnest(CAST(json_extract(j, '$.daily.time') AS VARCHAR[])) AS t,
         {", ".join(f"unnest(CAST(json_extract(j, '$.daily.{m}') AS DOUBLE[])) AS {m}" for m in DAILY)}
  FROM ok_bodies
),
archive_days AS (
  SELECT location_id, region, CAST(t AS DATE) AS obs_date, {cols(DAILY)}, response_id
  FROM exploded
  QUALIFY row_number() OVER (PARTITION BY location_id, CAST(t AS DATE)
                             ORDER BY requested_at DESC, response_id DESC) = 1
)"""

# Monthly means per region of station and archive days together.
MONTHLY_ROLLUP_CTE = f"""
{LANDED_DAILY_CTE.strip()},
{ARCHIVE_DAYS_CTE.strip()},
all_days AS (
  SELECT region, obs_date, {cols(MONTHLY)} FROM landed_daily
  UNION ALL
  SELECT region, obs_date, {cols(MONTHLY)} FROM archive_days
),
monthly_rollup AS (
  SELECT region, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
         {", ".join(f"avg({m}) AS {m}" for m in MONTHLY)}
  FROM all_days GROUP BY ALL
)"""

SEASON_MEANS_CTE = f"""
{MONTHLY_ROLLUP_CTE.strip()},
season_means AS (
  SELECT region, year, {", ".join(f"avg({m}) AS {m}" for m in MONTHLY)}
  FROM monthly_rollup WHERE month IN (5, 6, 7, 8) GROUP BY region, year
)"""


def staged_impute(source: str, measures=CORE, prefix: str = "") -> str:
    """Three imputation stages, each a window mean over the previous stage's output.

    Defines ``{prefix}imputed``.
    """
    s1 = ", ".join(f"coalesce({m}, avg({m}) OVER (PARTITION BY region, month)) AS {m}"
                   for m in measures)
    s2 = ", ".join(f"coalesce({m}, avg({m}) OVER (PARTITION BY month)) AS {m}" for m in measures)
    s3 = ", ".join(f"coalesce({m}, avg({m}) OVER ()) AS {m}" for m in measures)
    return f"""
{prefix}stage1 AS (SELECT region, year, month, {s1} FROM {source}),
{prefix}stage2 AS (SELECT region, year, month, {s2} FROM {prefix}stage1),
{prefix}imputed AS (SELECT region, year, month, {s3} FROM {prefix}stage2)"""


def season_feature_aggs(suffix: str) -> str:
    q = (lambda name: f'"{name}"') if "-" in suffix else (lambda name: name)
    return ", ".join([
        f"max(temperature_2m_max) AS {q('temp_max' + suffix)}",
        f"max(vapour_pressure_deficit_max) AS {q('vpd_max' + suffix)}",
        f"avg(soil_moisture_0_to_7cm_mean) AS {q('soil_moist_mean' + suffix)}",
        f"coalesce(sum(precipitation_sum), 0.0) AS {q('precip_sum' + suffix)}",
        f"avg(relative_humidity_2m_mean) AS {q('humidity_mean' + suffix)}",
    ])


CA_FEATURES = ('"temp_max_m5-8"', '"vpd_max_m5-8"', '"soil_moist_mean_m5-8"',
               '"precip_sum_m5-8"', '"humidity_mean_m5-8"')
US_FEATURES = ("temp_max_grow", "vpd_max_grow", "soil_moist_mean_grow", "precip_sum_grow",
               "humidity_mean_grow")

SEASON_FEATURES_CTE = f"""
{MONTHLY_ROLLUP_CTE.strip()},
{staged_impute("(SELECT region, year, month, " + cols(CORE) + " FROM monthly_rollup)").strip()},
season_features AS (
  SELECT region, year, {season_feature_aggs("_m5-8")}
  FROM imputed WHERE month IN (5, 6, 7, 8) GROUP BY region, year
)"""

US_MONTHLY_SOURCE = (f"(SELECT region, {year('year')} AS year, CAST(month AS INTEGER) AS month, "
                     + ", ".join(f"{num(m)} AS {m}" for m in CORE) + " FROM monthly_climate)")

COHORT_FEATURES_CTE = f"""
{staged_impute(US_MONTHLY_SOURCE, prefix="us_").strip()},
spring AS (SELECT DISTINCT region AS spring_region FROM locations
           WHERE province IN ('ND', 'SD', 'MN', 'MT')),
cohort_features AS (
  SELECT i.region, i.year, {season_feature_aggs("_grow")}
  FROM us_imputed i LEFT JOIN spring s ON i.region = s.spring_region
  WHERE CASE WHEN s.spring_region IS NOT NULL THEN i.month IN (5, 6, 7, 8)
             ELSE i.month IN (9, 10) END
  GROUP BY i.region, i.year
)"""

IMPACT_LABELS_CTE = f"""
impact_labels AS (
  SELECT report_id, region, {year('year')} AS year, {num('pathogen_impact')} AS pathogen_impact,
         CASE WHEN {num('pathogen_impact')} IS NULL THEN NULL
              WHEN {num('pathogen_impact')} <= 0.01 THEN 0 ELSE 1 END AS label
  FROM impact_reports
  WHERE region IS NULL OR region NOT IN ('AB', 'MB', 'SK')
),
impact_labelled AS (SELECT * FROM impact_labels WHERE year IS NOT NULL AND label IS NOT NULL)"""

INCIDENCE_LABELS_CTE = f"""
incidence_labelled AS (
  SELECT * FROM (
    SELECT report_id, region, {year('year')} AS year, {num('incidence')} AS incidence,
           CASE WHEN {num('incidence')} IS NULL THEN NULL
                WHEN {num('incidence')} = 0 THEN 0 ELSE 1 END AS label
    FROM incidence_reports)
  WHERE year IS NOT NULL AND label IS NOT NULL
)"""


def split_cte(name: str, labels: str) -> str:
    """The cut year of a labelled table: k-th smallest distinct year, k = round half even."""
    return f"""
{name} AS (
  SELECT y.year AS split_year, y.n AS n_years FROM (
    SELECT year, row_number() OVER (ORDER BY year) AS k, count(*) OVER () AS n
    FROM (SELECT DISTINCT year FROM {labels})) y
  WHERE y.k = greatest(1, CAST(round_even(y.n * (1 - 0.2), 0) AS INTEGER))
)"""
