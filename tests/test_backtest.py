"""The walk-forward test uses nothing later than the season it predicts."""

from __future__ import annotations

import inspect
import random
from dataclasses import replace

from pyspark.sql import functions as F

from cropsignal.operators import rollup
from cropsignal.plans import forecast
from cropsignal.schema import CORE_MEASURES
from tests.compare import assert_same_rows, spark_rows

SMALL = replace(forecast.IMPACT_SPEC, num_trees=3, max_depth=3)


def test_features_of_all_seasons_equal_those_of_each_alone(spark):
    rng, rows = random.Random(8), []
    for region in ("A1", "A2", "B1", None):
        for year in range(2000, 2009):
            for month in range(3, 10):
                # Made-up readings: one measure has no value before 2004, and one region starts late.
                if rng.random() < 0.8 and (region != "B1" or year > 2003):
                    rows.append((region, year, month, *[rng.random() if rng.random() < 0.6 and (m or year > 2003) else None
                                                        for m in range(len(CORE_MEASURES))]))
    monthly = spark.createDataFrame(rows, "region string, year int, month int, " + ", ".join(f"{m} double" for m in CORE_MEASURES))
    seasons = [2001, 2004, 2005, 2008, 2011]
    found = spark_rows(rollup.season_features_as_of(monthly, seasons), 12)
    want = [row for season in seasons for row in spark_rows(rollup.season_features(monthly.filter(F.col("year") <= season)).select(
        F.lit(season).alias("as_of"), "*"), 12)]
    assert_same_rows(found, want, rel=1e-9)
