"""Reference SQL (DuckDB) for the ingest queries, one constant per query."""

from __future__ import annotations

from ..schema import CA_START_DATE, STUDY_END_DATE, US_START_DATE
from .sql_parts import (ARCHIVE_DAYS_CTE, CORE, DAILY, LANDED_DAILY_CTE, MONTHLY,
                        MONTHLY_ROLLUP_CTE, TRIAGE_CTE, cols, key, nan_null, num, trim_ws, year,
                        NUMBER)

LAND_DAILY_OBSERVATIONS = f"""
WITH {LANDED_DAILY_CTE.strip()}
SELECT obs_id, location_id, region, obs_date, {cols(DAILY)}, ingested_at FROM landed_daily
"""

DAILY_QUARANTINE = f"""
SELECT obs_id, location_id, region, obs_date,
       {", ".join(f"{nan_null(m)} AS {m}" for m in DAILY)}, ingested_at,
       CASE WHEN location_id IS NULL THEN 'null_location_id'
            WHEN obs_date IS NULL THEN 'null_obs_date'
            ELSE 'unknown_location' END AS reason
FROM daily_obs
WHERE location_id IS NULL OR obs_date IS NULL
   OR location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
"""

_ARRAY_MISSING = " OR ".join(
    f"json_type(body::JSON, '$.daily.{m}') IS DISTINCT FROM 'ARRAY'" for m in ("time",) + DAILY)
_ARRAY_LENGTHS_EQUAL = " AND ".join(
    f"json_array_length(body::JSON, '$.daily.{m}') = json_array_length(body::JSON, '$.daily.time')"
    for m in DAILY)

ARCHIVE_QUARANTINE = f"""
WITH {TRIAGE_CTE.strip()},
ok AS (
  SELECT r.* FROM responses r JOIN triaged t ON r.response_id = t.response_id
  WHERE t.outcome = 'ok'
)
SELECT response_id, location_id, region, start_date, end_date, attempt, status, requested_at,
       CASE WHEN {_ARRAY_MISSING} THEN 'missing_array' ELSE 'unequal_length' END AS reason
FROM ok
WHERE ({_ARRAY_MISSING}) OR NOT ({_ARRAY_LENGTHS_EQUAL})
"""

TRIAGE_WEATHER_PAYLOADS = f"""
WITH {TRIAGE_CTE.strip()}
SELECT * FROM triaged
"""

DECODE_ARCHIVE_DAYS = f"""
WITH {ARCHIVE_DAYS_CTE.strip()}
SELECT * FROM archive_days
"""

MONTHLY_CLIMATE_ROLLUP = f"""
WITH {MONTHLY_ROLLUP_CTE.strip()}
SELECT * FROM monthly_rollup
"""

_STUDY_START = f"CASE WHEN country = 'CA' THEN DATE '{CA_START_DATE}' ELSE DATE '{US_START_DATE}' END"

# The recorded calls stand in for the landed responses; a request ends with the first answer
# that is ok or failed, or with its fifth.
_ANSWERED_CTE = f"""
answered AS (
  WITH weather_payloads AS (
    SELECT DISTINCT hash(r.location_id, r.start_date, r.end_date, r.call_no) AS response_id, r.location_id,
           l.region, r.start_date, r.end_date, r.call_no AS attempt, r.status,
           TIMESTAMP '2025-01-01' + r.call_no * INTERVAL 1 SECOND AS requested_at, r.body
    FROM archive_recordings r JOIN locations l
      ON r.location_id = l.location_id AND r.start_date = {_STUDY_START} AND r.end_date = DATE '{STUDY_END_DATE}'
    WHERE r.call_no <= 5 AND l.lat IS NOT NULL AND l.lon IS NOT NULL
  ),
  {TRIAGE_CTE.strip()},
  settled AS (
    SELECT location_id, min(attempt) AS attempt FROM triaged WHERE outcome IN ('ok', 'failed') GROUP BY location_id
  )
  SELECT r.* FROM responses r JOIN settled s ON r.location_id = s.location_id AND r.attempt = s.attempt
)
"""

ARCHIVE_INGEST_RUN = f"""
WITH {_ANSWERED_CTE.strip()},
weather_payloads AS (SELECT * FROM answered),
{ARCHIVE_DAYS_CTE.strip()}
SELECT l.country, d.region, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       {", ".join(f"avg({m}) AS {m}" for m in MONTHLY)}
FROM archive_days d JOIN locations l ON d.location_id = l.location_id GROUP BY ALL
"""

# A request for a range of missing days gets what is recorded for the whole period, within its range.
ARCHIVE_GAP_FILL = f"""
WITH stored AS (
  WITH {ARCHIVE_DAYS_CTE.strip()} SELECT * FROM archive_days
),
{_ANSWERED_CTE.strip()},
offered AS (
  WITH weather_payloads AS (SELECT * FROM answered),
  {ARCHIVE_DAYS_CTE.strip()} SELECT * FROM archive_days
)
SELECT location_id, obs_date, {cols(DAILY)}, false AS fetched FROM stored
UNION ALL
SELECT o.location_id, o.obs_date, {cols(DAILY, "o.")}, true AS fetched
FROM offered o JOIN locations l ON o.location_id = l.location_id
WHERE l.feed = 'archive' AND o.obs_date BETWEEN {_STUDY_START} AND DATE '{STUDY_END_DATE}'
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.location_id = o.location_id AND s.obs_date = o.obs_date)
"""

# The CSV export read back holds exactly the rollup's rows.
MONTHLY_CLIMATE_CSV = MONTHLY_CLIMATE_ROLLUP

STATION_MONTHLY_ROLLUP = f"""
WITH {LANDED_DAILY_CTE.strip()}
SELECT region, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       {", ".join(f"avg({m}) AS {m}" for m in MONTHLY)}
FROM landed_daily GROUP BY ALL
"""

_PARSED_MONTHLY = f"""
SELECT {key('region')} AS region, {year('year')} AS year, TRY_CAST(month AS INTEGER) AS month,
       {", ".join(f"{num(m)} AS {m}" for m in CORE)}
FROM monthly_climate"""

LAND_MONTHLY_CLIMATE = f"""
SELECT DISTINCT * FROM ({_PARSED_MONTHLY})
WHERE region IS NOT NULL AND region <> '' AND year IS NOT NULL AND month BETWEEN 1 AND 12
"""

_MONTHLY_KEYS = ("region", "year", "month") + CORE

MONTHLY_QUARANTINE = f"""
SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _MONTHLY_KEYS)}, reason FROM (
  SELECT *,
         CASE WHEN {key('region')} IS NULL OR {key('region')} = '' THEN 'missing_region'
              WHEN {year('year')} IS NULL THEN 'bad_year'
              WHEN TRY_CAST(month AS INTEGER) IS NULL THEN 'missing_month'
              WHEN TRY_CAST(month AS INTEGER) NOT BETWEEN 1 AND 12 THEN 'month_out_of_range'
         END AS reason
  FROM monthly_climate)
WHERE reason IS NOT NULL
"""


def _clean_reports(table: str, value: str, date_col: str) -> str:
    return f"""
SELECT region, year, {value}, report_id, {date_col} FROM (
  SELECT {key('region')} AS region, {year('year')} AS year, {num(value)} AS {value},
         report_id, {date_col}
  FROM {table})
WHERE region IS NOT NULL AND year IS NOT NULL AND {value} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, year
                           ORDER BY {date_col} DESC NULLS LAST, report_id DESC) = 1
"""


CLEAN_IMPACT_REPORTS = _clean_reports("impact_reports", "pathogen_impact", "reported_on")
CLEAN_INCIDENCE_REPORTS = _clean_reports("incidence_reports", "incidence", "bulletin_date")

ALL_REGIONS_MONTHLY = f"""
WITH {MONTHLY_ROLLUP_CTE.strip()}
SELECT 'CA' AS country, region, year, month, {cols(MONTHLY)} FROM monthly_rollup
UNION ALL
SELECT 'US' AS country, region, year, month, NULL AS temperature_2m_mean, temperature_2m_max,
       NULL AS temperature_2m_min, precipitation_sum, vapour_pressure_deficit_max,
       soil_moisture_0_to_7cm_mean, relative_humidity_2m_mean
FROM ({LAND_MONTHLY_CLIMATE})
"""

RESUME_ARCHIVE_FETCH = f"""
WITH {TRIAGE_CTE.strip()},
per_request AS (
  SELECT location_id, start_date, end_date, count(*) AS attempts,
         max(outcome = 'ok') AS any_ok, max(outcome = 'failed') AS any_failed,
         arg_max(outcome, (requested_at, response_id)) AS last_outcome
  FROM triaged GROUP BY location_id, start_date, end_date
),
stated AS (
  SELECT location_id, start_date, end_date, attempts, last_outcome,
         CASE WHEN any_ok THEN 'done'
              WHEN any_failed OR attempts >= 5 THEN 'gave_up'
              ELSE 'pending' END AS state
  FROM per_request
)
SELECT location_id, start_date, end_date, attempts, last_outcome, state,
       CAST(CASE WHEN last_outcome = 'throttled' AND state = 'pending' THEN 70 ELSE 0 END AS INTEGER)
         AS next_pause_seconds
FROM stated
UNION ALL
SELECT location_id, NULL, NULL, 0, NULL, 'pending', 0
FROM locations
WHERE feed = 'archive' AND location_id NOT IN (SELECT location_id FROM weather_payloads)
"""

REMAINING_ARCHIVE_DAYS = f"""
WITH {ARCHIVE_DAYS_CTE.strip()},
plan AS (
  SELECT location_id, region,
         CASE WHEN country = 'CA' THEN DATE '{CA_START_DATE}' ELSE DATE '{US_START_DATE}' END
           AS start_date,
         DATE '{STUDY_END_DATE}' AS end_date
  FROM locations WHERE feed = 'archive' AND lat IS NOT NULL AND lon IS NOT NULL
),
wanted AS (
  SELECT location_id, region,
         CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM plan
),
missing AS (
  SELECT w.* FROM wanted w
  WHERE NOT EXISTS (SELECT 1 FROM archive_days a
                    WHERE a.location_id = w.location_id AND a.obs_date = w.day)
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY location_id ORDER BY day) AS INTEGER)
           AS run
  FROM missing
)
SELECT location_id, region, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days
FROM runs GROUP BY location_id, region, run
"""

DAILY_COVERAGE_REPORT = f"""
WITH {LANDED_DAILY_CTE.strip()}
SELECT region, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT obs_date) AS n_days, count(DISTINCT location_id) AS n_locations,
       {", ".join(f"count(*) FILTER (WHERE {m} IS NULL) AS null_{m}" for m in CORE)}
FROM landed_daily GROUP BY ALL
"""

_YEAR_OK = (f"(regexp_full_match({trim_ws('raw_value')}, '{NUMBER}') "
            f"AND TRY_CAST({trim_ws('raw_value')} AS DOUBLE) % 1 = 0)")
_NUM_OK = f"regexp_full_match({trim_ws('raw_value')}, '{NUMBER}')"

MONTHLY_PARSE_ERRORS = f"""
WITH cells AS (
  SELECT region, year AS raw_year, month, 'year' AS "column", CAST(year AS VARCHAR) AS raw_value
  FROM monthly_climate
  {" ".join(f"UNION ALL SELECT region, year, month, '{m}', CAST({m} AS VARCHAR) FROM monthly_climate"
            for m in CORE)}
)
SELECT region, raw_year AS year, month, "column", raw_value, count(*) AS n
FROM cells
WHERE raw_value IS NOT NULL AND {trim_ws('raw_value')} <> ''
  AND NOT coalesce(CASE WHEN "column" = 'year' THEN {_YEAR_OK} ELSE {_NUM_OK} END, false)
GROUP BY ALL
"""

REGION_KEY_MAP = f"""
WITH raw AS (
  SELECT 'impact_reports.region' AS source, region AS raw_value FROM impact_reports
  UNION ALL SELECT 'incidence_reports.region', region FROM incidence_reports
  UNION ALL SELECT 'monthly_climate.region', region FROM monthly_climate
  UNION ALL SELECT 'province_impact.prov_code', prov_code FROM province_impact
  UNION ALL SELECT 'province_climate.province', province FROM province_climate
),
counted AS (
  SELECT source, raw_value, {key('raw_value')} AS key, count(*) AS n_rows
  FROM raw WHERE raw_value IS NOT NULL GROUP BY source, raw_value
)
SELECT source, raw_value, key, n_rows,
       key IN (SELECT region FROM locations WHERE region IS NOT NULL)
       OR key IN ('AB', 'MB', 'SK', 'ON', 'QC') AS known
FROM counted
"""
