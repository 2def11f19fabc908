"""Season studies against plain Python over the same monthly rows and outcomes."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from cropsignal.functions.student_t import t_two_sided_p
from cropsignal.plans import ingest, seasons
from cropsignal.schema import CORE_MEASURES, MONTHLY_MEASURES, SPRING_STATES
from cropsignal.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import data_root


def _key(text):
    return None if text is None else "".join(text.split()).upper()


def _correlation(pairs):
    """n, r and p of (value, outcome) pairs; None if a side is constant."""
    x, y = np.array(pairs, float).T if pairs else (np.empty(0), np.empty(0))
    if len(x) == 0 or x.min() == x.max() or y.min() == y.max():
        return None
    r = float(np.clip(np.corrcoef(x, y)[0, 1], -1, 1))
    n = len(x)
    if n <= 2:
        return n, r, 1.0
    return n, r, 0.0 if abs(r) > 1 - 1e-15 else t_two_sided_p(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def inputs(request, spark):
    base = f"{data_root()}/{request.param}"
    monthly = [r.asDict() for r in ingest.all_regions_monthly(spark, base).collect()]
    outcomes = {(r["country"], r["region"], r["year"]): r["outcome"]
                for r in seasons.disease_outcomes(spark, base).collect()}
    spring = {_key(r["region"]) for r in Tables(spark, base).locations.collect() if r["province"] in SPRING_STATES}
    cohort = lambda row: ("canada" if row["country"] == "CA" else "spring" if _key(row["region"]) in spring else "winter")
    return base, monthly, outcomes, cohort


def test_anomalies_look_at_earlier_years_alone(spark, inputs):
    base = inputs[0]
    rows = [r for r in ingest.monthly_climate_rollup(spark, base).collect() if 5 <= r["month"] <= 8]
    want, held = {}, defaultdict(list)
    for row in sorted(rows, key=lambda r: r["year"]):
        same = [r for r in rows if (r["region"], r["year"]) == (row["region"], row["year"]) and r["month"] <= row["month"]]
        for m in CORE_MEASURES:
            values = [r[m] for r in same if r[m] is not None]
            if values:
                past = held[row["region"], row["month"], m]
                value = statistics.fmean(values)
                normal = statistics.fmean(past) if past else None
                z = (value - normal) / statistics.pstdev(past) if len(set(past)) > 1 else None
                want[row["region"], row["year"], row["month"], m] = (value, len(past), normal, z)
                past.append(value)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in seasons.season_anomaly_watch(spark, base).collect()}
    assert got.keys() == want.keys() and got
    assert_same_rows([(*k, *v) for k, v in got.items()], [(*k, *v) for k, v in want.items()], "anomalies", rel=1e-6)


def test_every_run_of_months_is_tried(spark, inputs):
    base, monthly, outcomes, cohort = inputs
    values = defaultdict(lambda: defaultdict(list))
    for row in monthly:
        place = (row["country"], _key(row["region"]), row["year"])
        if place in outcomes:
            for m in MONTHLY_MEASURES:
                if row[m] is not None:
                    values[cohort(row), m][place].append((row["month"], row[m]))
    want = {}
    for (group, m), places in values.items():
        for a in range(1, 13):
            for b in range(a, 13):
                runs = {p: [v for month, v in own if a <= month <= b] for p, own in places.items()}
                found = _correlation([(statistics.fmean(own), outcomes[p]) for p, own in runs.items() if own])
                if found:
                    want[group, m, a, b] = found
    rows = seasons.season_window_search(spark, base).collect()
    got = {tuple(r)[:4]: tuple(r)[4:7] for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(got) > 0
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures, rel=1e-6, abs=1e-7), key
    ranks = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["p_value"], -abs(r["pearson_r"]), r["first_month"], r["last_month"])):
        ranks[r["cohort"], r["variable"]].append(r["rank"])
    assert all(own == list(range(1, len(own) + 1)) for own in ranks.values())


def test_drivers_are_ranked_from_the_stored_table(spark, inputs):
    base, monthly, outcomes, cohort = inputs
    panel = defaultdict(lambda: defaultdict(list))
    for row in monthly:
        place = (row["country"], _key(row["region"]), row["year"])
        if place in outcomes and row["month"] in ((9, 10) if cohort(row) == "winter" else (5, 6, 7, 8)):
            for m in MONTHLY_MEASURES:
                panel[place][m] += [] if row[m] is None else [row[m]]
    want = {}
    for country in ("CA", "US"):
        own = {p: {m: statistics.fmean(v) if v else None for m, v in rows.items()}
               for p, rows in panel.items() if p[0] == country}
        held = [m for m in MONTHLY_MEASURES if any(v[m] is not None for v in own.values())]
        full = {p: v for p, v in own.items() if all(v[m] is not None for m in held)}
        for m in held:
            found = _correlation([(v[m], outcomes[p]) for p, v in full.items()])
            if found:
                want[country, m] = found
    df = seasons.climate_driver_study(spark, base)
    assert df.columns == list(seasons.DRIVER_TYPES)
    got = {(r["country"], r["variable"]): (r["n"], r["pearson_r"], r["p_value"]) for r in df.collect()}
    assert got.keys() == want.keys() and got
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures, rel=1e-6, abs=1e-7), key
