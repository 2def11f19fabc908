"""Reference SQL (DuckDB) for the province panel queries."""

from __future__ import annotations

from .sql_parts import key

_CLIMATE = ("temperature_2m_max_core_mayaug", "vapour_pressure_deficit_max_core_mayaug",
            "soil_moisture_0_to_7cm_mean_core_mayaug", "relative_humidity_2m_mean_core_mayaug",
            "precipitation_sum_core_mayaug")

_PANEL_CTE = f"""
stress_panel AS (
  SELECT i.prov_code, i.province_name, i.year, i.pathogen_impact,
         {", ".join(f"c.{m}" for m in _CLIMATE)},
         CASE WHEN c.soil_moisture_0_to_7cm_mean_core_mayaug = 0 THEN NULL
              ELSE c.vapour_pressure_deficit_max_core_mayaug / c.soil_moisture_0_to_7cm_mean_core_mayaug
         END AS moisture_stress
  FROM (SELECT {key('prov_code')} AS prov_code, province AS province_name, year, pathogen_impact
        FROM province_impact) i
  JOIN (SELECT {key('province')} AS clim_province, year AS clim_year, {", ".join(_CLIMATE)}
        FROM province_climate) c
    ON i.prov_code = c.clim_province AND i.year = c.clim_year
  WHERE i.prov_code IN ('AB', 'MB', 'SK')
    AND i.year IS NOT NULL AND i.pathogen_impact IS NOT NULL
    AND c.temperature_2m_max_core_mayaug IS NOT NULL
    AND c.vapour_pressure_deficit_max_core_mayaug IS NOT NULL
    AND c.soil_moisture_0_to_7cm_mean_core_mayaug IS NOT NULL
)"""

STRESS_PANEL = f"""
WITH {_PANEL_CTE.strip()}
SELECT * FROM stress_panel
"""

IMPACT_SERIES = f"""
WITH {_PANEL_CTE.strip()}
SELECT prov_code, year, pathogen_impact FROM stress_panel ORDER BY prov_code, year
"""

STRESS_REGIME = f"""
WITH {_PANEL_CTE.strip()},
kept AS (
  SELECT * FROM stress_panel
  WHERE temperature_2m_max_core_mayaug IS NOT NULL AND moisture_stress IS NOT NULL
    AND pathogen_impact IS NOT NULL
)
SELECT prov_code,
       arg_min(province_name, year) OVER (PARTITION BY prov_code) AS label,
       year, temperature_2m_max_core_mayaug AS temperature, moisture_stress, pathogen_impact,
       20 + 200 * (pathogen_impact - min(pathogen_impact) OVER (PARTITION BY prov_code))
          / (max(pathogen_impact) OVER (PARTITION BY prov_code)
             - min(pathogen_impact) OVER (PARTITION BY prov_code) + 1e-9) AS size
FROM kept
"""
