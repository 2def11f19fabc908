"""Trends, similar seasons, effects within regions and station gaps against plain Python and numpy."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropsignal.functions.student_t import t_two_sided_p
from cropsignal.operators import comparisons, neighbours
from cropsignal.plans import association, forecast, ingest, seasons
from cropsignal.schema import CORE_MEASURES, MONTHLY_MEASURES
from cropsignal.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request):
    return f"{data_root()}/{request.param}"


def _trend(own):
    """n, slope, s and p of a series of {year: value}."""
    n, pairs = len(own), list(combinations(sorted(own), 2))
    s = sum((own[b] > own[a]) - (own[b] < own[a]) for a, b in pairs)
    v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(own.values()).values())) / 18
    p = math.erfc(abs((s - math.copysign(1, s)) / math.sqrt(v)) / math.sqrt(2)) if s else 1.0
    return n, statistics.median((own[b] - own[a]) / (b - a) for a, b in pairs), s, p


def test_trends_of_every_series(spark, base):
    series = defaultdict(dict)
    for row in association.season_means(spark, base).collect():
        for m in MONTHLY_MEASURES:
            if row[m] is not None:
                series[row["region"], m][row["year"]] = row[m]
    for row in ingest.clean_impact_reports(spark, base).collect():
        series[row["region"], "pathogen_impact"][row["year"]] = row["pathogen_impact"]
    got = [tuple(r) for r in seasons.region_trends(spark, base).collect()]
    assert got
    assert_same_rows(got, [(*k, *_trend(own)) for k, own in series.items() if len(own) > 1], "trends")


def test_trends_with_ties_and_gaps(spark):
    series = {"flat": {2000: 1.0, 2001: 1.0, 2005: 1.0}, "tied": {2000: 1.0, 2002: 3.0, 2003: 3.0, 2007: 4.0, 2008: 0.5, 2009: 9.0}}
    rows = [("A", name, year, value) for name, own in series.items() for year, value in own.items()]
    rows += [("A", "tied", 2001, None), ("A", "single", 2001, 1.0)]
    values = spark.createDataFrame(rows, "region string, variable string, year int, value double")
    want = [("A", name, *_trend(own)) for name, own in series.items()]
    assert_same_rows([tuple(r) for r in comparisons.trends(values).collect()], want, "trends")


def _full(row):
    return all(row[m] is not None for m in CORE_MEASURES)


def test_analogues_are_the_nearest_past_seasons(spark, base, monkeypatch):
    monkeypatch.setattr(comparisons, "BLOCK", 40)
    cut = next(r["split_year"] for r in forecast.temporal_split_year(spark, base).collect() if "impact" in str(r[0]))
    past = [r for r in association.region_stress_panel(spark, base).collect() if r["year"] <= cut and _full(r)]
    recent = [r for r in association.season_means(spark, base).collect() if r["year"] > cut and _full(r)]
    scale = {m: statistics.pstdev(r[m] for r in past) for m in CORE_MEASURES if len({r[m] for r in past}) > 1}
    want = []
    for row in recent:
        near = sorted((math.dist([row[m] / s for m, s in scale.items()], [p[m] / s for m, s in scale.items()]),
                       p["region"], p["year"], p["pathogen_impact"]) for p in past)[:5]
        want += [(row["region"], row["year"], i, region, year, far, impact) for i, (far, region, year, impact) in enumerate(near, 1)]
    got = [tuple(r) for r in seasons.season_analogues(spark, base).collect()]
    assert got
    assert_same_rows(got, want, "analogues", rel=1e-6)


def _effects(rows):
    """Least squares with a column per region and per year."""
    measures = [m for m in CORE_MEASURES if len({r[m] for r in rows}) > 1]
    x = np.array([[r[m] for m in measures] for r in rows], float)
    x, y = x / x.std(0), np.array([r["pathogen_impact"] for r in rows], float)
    regions, years = sorted({r["region"] for r in rows}), sorted({r["year"] for r in rows})
    levels = np.array([[r["region"] == g for g in regions] + [r["year"] == t for t in years] for r in rows], float)
    left = lambda v: v - levels @ (np.linalg.pinv(levels) @ v)
    x, y = left(x), left(y)
    inverse = np.linalg.pinv(x.T @ x, rcond=1e-10)
    beta = inverse @ x.T @ y
    sums = np.array([sum((x[i] * (y[i] - x[i] @ beta) for i, r in enumerate(rows) if r["region"] == g), np.zeros(len(measures)))
                     for g in regions])
    n = len(regions)
    errors = np.sqrt(np.diag(inverse @ sums.T @ sums @ inverse) * n / (n - 1))
    return [(m, b, e, t_two_sided_p(b / e, n - 1), len(rows), n) for m, b, e in zip(measures, beta.tolist(), errors.tolist())]


def test_effects_within_regions(spark, base):
    rows = [r for r in association.region_stress_panel(spark, base).collect() if _full(r)]
    df = seasons.within_region_effects(spark, base)
    assert df.columns == list(comparisons.EFFECT_TYPES)
    assert_same_rows([tuple(r) for r in df.collect()], _effects(rows), "effects", rel=1e-5)


def test_effects_of_a_single_region_have_no_error(spark):
    columns = ["region", "year", "pathogen_impact", *CORE_MEASURES]
    rows = [("A", 2000 + i // 2, float(i * i % 7), *(float((i + 2) ** k % 11) for k in range(5))) for i in range(14)]
    found = comparisons.within_effects(spark.createDataFrame(rows, columns)).collect()
    assert {r["variable"] for r in found} == set(CORE_MEASURES[1:])  # the first is constant
    assert all(r["std_error"] is None and r["p_value"] is None and r["n_regions"] == 1 for r in found)
    assert comparisons.within_effects(spark.createDataFrame(rows, columns).limit(0)).count() == 0


def test_gaps_take_the_nearest_reading_of_the_day(spark, base):
    days = {(r["location_id"], r["obs_date"]): r for r in ingest.land_daily_observations(spark, base).collect()}
    places = {r["location_id"]: np.radians([r["lat"], r["lon"]]) for r in Tables(spark, base).locations.collect()}
    far = {(a, b): np.sin((p[0] - q[0]) / 2) ** 2 + np.cos(p[0]) * np.cos(q[0]) * np.sin((p[1] - q[1]) / 2) ** 2
           for a, p in places.items() for b, q in places.items()}
    stations, held = defaultdict(list), defaultdict(list)
    for (place, day), row in days.items():
        stations[place].append(day)
        for m in CORE_MEASURES:
            if row[m] is not None:
                held[day, m].append(place)
    want = []
    for place, own in stations.items():
        for i in range((max(own) - min(own)).days + 1):
            day, values, filled = min(own) + dt.timedelta(i), [], []
            for m in CORE_MEASURES:
                value = days[place, day][m] if (place, day) in days else None
                if value is None and held[day, m]:
                    value = days[min(held[day, m], key=lambda other: (far[place, other], other)), day][m]
                    filled.append(m)
                values.append(value)
            if any(v is not None for v in values):
                want.append((place, day, *values, tuple(sorted(filled))))
    df = ingest.nearest_station_fill(spark, base)
    assert df.columns == ["location_id", "obs_date", *CORE_MEASURES, "filled"]
    got = {tuple(r)[:2]: (*tuple(r)[2:7], tuple(r["filled"])) for r in df.collect()}
    assert got == {row[:2]: row[2:] for row in want} and any(row[-1] for row in want)


def test_equally_near_stations_give_way_to_the_smaller_id(spark):
    day = dt.date(2020, 5, 1)
    rows = [(place, day, value) for place, value in (("a", None), ("b", 2.0), ("c", 3.0))] + [("d", day + dt.timedelta(1), None)]
    days = spark.createDataFrame(rows, "location_id string, obs_date date, rain double")
    places = spark.createDataFrame([("a", 50.0, 10.0), ("c", 51.0, 10.0), ("b", 51.0, 10.0), ("d", 0.0, 0.0)], "location_id string, lat double, lon double")
    found = {r["location_id"]: (r["rain"], r["filled"]) for r in neighbours.fill_from_nearest(days, places, ["rain"]).collect()}
    assert found == {"a": (2.0, ["rain"]), "b": (2.0, []), "c": (3.0, [])}


def test_gaps_look_beyond_the_stations_close_by(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CLOSE", 2)
    day = dt.date(2020, 5, 1)
    days = spark.createDataFrame([(i, day, None if i < 4 else float(i)) for i in range(6)], "location_id int, obs_date date, rain double")
    places = spark.createDataFrame([(i, 50.0, 10.0 + i * i) for i in range(6)], "location_id int, lat double, lon double")
    ids, near = neighbours.close_by(places.select("location_id", F.radians("lat").alias("lat"), F.radians("lon").alias("lon")), 2)
    assert ids.tolist() == list(range(6)) and near.tolist() == [[0, 1], [1, 0], [2, 1], [3, 2], [4, 3], [5, 4]]
    found = {r["location_id"]: r["rain"] for r in neighbours.fill_from_nearest(days, places, ["rain"]).collect()}
    assert found == {0: 4.0, 1: 4.0, 2: 4.0, 3: 4.0, 4: 4.0, 5: 5.0}


def test_blocks_hold_similar_seasons(spark, monkeypatch):
    monkeypatch.setattr(comparisons, "BLOCK", 50)
    rows = spark.range(400).select(F.col("id").cast("double").alias("a"), (F.col("id") % 2).cast("double").alias("b"))
    blocks = comparisons.in_blocks(rows, ["a", "b"]).groupBy("block").agg(F.count("*").alias("n"), (F.max("a") - F.min("a")).alias("width")).collect()
    assert sorted((r["n"], r["width"]) for r in blocks) == [(50, 49.0)] * 8
