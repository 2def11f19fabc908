"""Reference SQL (DuckDB) for the feature, label and split queries of the forecasts."""

from __future__ import annotations

from .sql_parts import (CA_FEATURES, CORE, COHORT_FEATURES_CTE, IMPACT_LABELS_CTE,
                        INCIDENCE_LABELS_CTE, MONTHLY_ROLLUP_CTE, SEASON_FEATURES_CTE, US_FEATURES,
                        cols, split_cte, staged_impute)

CASCADE_IMPUTE_MONTHLY = f"""
WITH {MONTHLY_ROLLUP_CTE.strip()},
{staged_impute("(SELECT region, year, month, " + cols(CORE) + " FROM monthly_rollup)").strip()}
SELECT region, year, month, {cols(CORE)} FROM imputed
"""

SEASON_FEATURES = f"""
WITH {SEASON_FEATURES_CTE.strip()}
SELECT * FROM season_features
"""

COHORT_SEASON_FEATURES = f"""
WITH {COHORT_FEATURES_CTE.strip()}
SELECT * FROM cohort_features
"""

IMPACT_LABELS = f"""
WITH {IMPACT_LABELS_CTE.strip()}
SELECT report_id, region, year, pathogen_impact, label FROM impact_labelled
"""

INCIDENCE_LABELS = f"""
WITH {INCIDENCE_LABELS_CTE.strip()}
SELECT report_id, region, year, incidence, label FROM incidence_labelled
"""

TEMPORAL_SPLIT_YEAR = f"""
WITH {IMPACT_LABELS_CTE.strip()},
{INCIDENCE_LABELS_CTE.strip()},
{split_cte("impact_cut", "impact_labelled").strip()},
{split_cte("incidence_cut", "incidence_labelled").strip()}
SELECT 'impact' AS dataset, n_years, split_year,
       (SELECT count(*) FROM impact_labelled WHERE year <= split_year) AS train_rows,
       (SELECT count(*) FROM impact_labelled WHERE year > split_year) AS test_rows
FROM impact_cut
UNION ALL
SELECT 'incidence', n_years, split_year,
       (SELECT count(*) FROM incidence_labelled WHERE year <= split_year),
       (SELECT count(*) FROM incidence_labelled WHERE year > split_year)
FROM incidence_cut
"""

_IMPACT_ROWS_CTE = f"""
{SEASON_FEATURES_CTE.strip()},
{IMPACT_LABELS_CTE.strip()},
{split_cte("impact_cut", "impact_labelled").strip()},
impact_rows AS (
  SELECT l.report_id, l.region, l.year, l.label,
         CASE WHEN l.year <= (SELECT split_year FROM impact_cut) THEN 'train' ELSE 'test' END AS split,
         {", ".join(f"f.{c}" for c in CA_FEATURES)}
  FROM impact_labelled l LEFT JOIN season_features f ON l.region = f.region AND l.year = f.year
  WHERE {" AND ".join(f"f.{c} IS NOT NULL" for c in CA_FEATURES)}
)"""

_INCIDENCE_ROWS_CTE = f"""
{COHORT_FEATURES_CTE.strip()},
{INCIDENCE_LABELS_CTE.strip()},
{split_cte("incidence_cut", "incidence_labelled").strip()},
incidence_rows AS (
  SELECT l.report_id, l.region, l.year, l.label,
         CASE WHEN l.year <= (SELECT split_year FROM incidence_cut) THEN 'train' ELSE 'test' END AS split,
         {", ".join(f"f.{c}" for c in US_FEATURES)}
  FROM incidence_labelled l LEFT JOIN cohort_features f ON l.region = f.region AND l.year = f.year
  WHERE {" AND ".join(f"f.{c} IS NOT NULL" for c in US_FEATURES)}
)"""

IMPACT_TRAINING_ROWS = f"""
WITH {_IMPACT_ROWS_CTE.strip()}
SELECT * FROM impact_rows
"""

INCIDENCE_TRAINING_ROWS = f"""
WITH {_INCIDENCE_ROWS_CTE.strip()}
SELECT * FROM incidence_rows
"""

BALANCED_CLASS_WEIGHTS = f"""
WITH {_IMPACT_ROWS_CTE.strip()},
{_INCIDENCE_ROWS_CTE.strip()},
train AS (
  SELECT 'impact' AS dataset, label FROM impact_rows WHERE split = 'train'
  UNION ALL SELECT 'incidence', label FROM incidence_rows WHERE split = 'train'
),
per AS (SELECT dataset, label, count(*) AS n_rows FROM train GROUP BY dataset, label)
SELECT dataset, CAST(label AS INTEGER) AS label, n_rows,
       sum(n_rows) OVER (PARTITION BY dataset) / (count(*) OVER (PARTITION BY dataset) * n_rows) AS weight
FROM per
"""

UNMATCHED_COHORTS = """
WITH states AS (SELECT unnest(['ND', 'SD', 'MN', 'MT']) AS state),
claims AS (SELECT DISTINCT province AS state, region FROM locations
           WHERE province IN ('ND', 'SD', 'MN', 'MT')),
hits AS (
  SELECT c.state, count(DISTINCT m.region) AS n_regions, count(m.region) AS n_rows
  FROM claims c JOIN monthly_climate m ON m.region = c.region GROUP BY c.state
)
SELECT s.state, coalesce(h.n_regions, 0) AS n_regions, coalesce(h.n_rows, 0) AS n_rows,
       coalesce(h.n_rows, 0) > 0 AS matched
FROM states s LEFT JOIN hits h USING (state)
"""

ROW_AUDIT = f"""
WITH {_IMPACT_ROWS_CTE.strip()},
{_INCIDENCE_ROWS_CTE.strip()}
SELECT 'impact' AS job, 'read' AS stage, (SELECT count(*) FROM impact_reports) AS n_rows
UNION ALL SELECT 'impact', 'rollup_dropped',
  (SELECT count(*) FROM impact_reports WHERE region IN ('AB', 'MB', 'SK'))
UNION ALL SELECT 'impact', 'labelled', (SELECT count(*) FROM impact_labelled)
UNION ALL SELECT 'impact', 'train_labelled',
  (SELECT count(*) FROM impact_labelled WHERE year <= (SELECT split_year FROM impact_cut))
UNION ALL SELECT 'impact', 'test_labelled',
  (SELECT count(*) FROM impact_labelled WHERE year > (SELECT split_year FROM impact_cut))
UNION ALL SELECT 'impact', 'train_joined', (SELECT count(*) FROM impact_rows WHERE split = 'train')
UNION ALL SELECT 'impact', 'test_joined', (SELECT count(*) FROM impact_rows WHERE split = 'test')
UNION ALL SELECT 'incidence', 'read', (SELECT count(*) FROM incidence_reports)
UNION ALL SELECT 'incidence', 'labelled', (SELECT count(*) FROM incidence_labelled)
UNION ALL SELECT 'incidence', 'train_labelled',
  (SELECT count(*) FROM incidence_labelled WHERE year <= (SELECT split_year FROM incidence_cut))
UNION ALL SELECT 'incidence', 'test_labelled',
  (SELECT count(*) FROM incidence_labelled WHERE year > (SELECT split_year FROM incidence_cut))
UNION ALL SELECT 'incidence', 'train_joined',
  (SELECT count(*) FROM incidence_rows WHERE split = 'train')
UNION ALL SELECT 'incidence', 'test_joined',
  (SELECT count(*) FROM incidence_rows WHERE split = 'test')
"""
