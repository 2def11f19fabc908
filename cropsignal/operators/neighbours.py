"""Gaps in station records filled from the nearest station that has a reading."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CORE_MEASURES
from ..session import ship_package


# Stations close by that a gap asks before all others.
CLOSE = 32


def distances(lat: np.ndarray, lon: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Haversines, which grow with the great-circle distance, of the stations numbered in ``a`` (rows) and ``b`` (columns)."""
    a = a[:, None]
    return np.sin((lat[a] - lat[b]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[a] - lon[b]) / 2) ** 2


def nearest(lat: np.ndarray, lon: np.ndarray, gaps: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """For each station numbered in ``gaps`` the nearest of ``donors`` by great-circle distance, the first if tied."""
    found = np.empty(len(gaps), np.int64)
    for i in range(0, len(gaps), 256):
        found[i:i + 256] = donors[distances(lat, lon, gaps[i:i + 256], donors).argmin(1)]
    return found


def close_by(places: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all stations in order, and for each the places in that order of the ``count`` nearest ones, nearest first.

    ``places`` has location_id, lat and lon in radians. Each station is its own nearest. Spark's tasks share the stations.
    """
    held = places.toPandas().sort_values("location_id", ignore_index=True)
    lat, lon = held["lat"].to_numpy(float), held["lon"].to_numpy(float)
    everyone = np.arange(len(held))

    def ranked(parts):
        for part in parts:
            own = part["id"].to_numpy()
            order = [np.argsort(distances(lat, lon, own[i:i + 256], everyone), axis=1, kind="stable")[:, :count]
                     for i in range(0, len(own), 256)]
            if order:
                yield pd.DataFrame({"id": own, "near": list(np.concatenate(order).astype(np.int32))})

    found = places.sparkSession.range(len(held)).mapInPandas(ranked, "id bigint, near array<int>").toPandas().sort_values("id")
    near = np.stack(found["near"].to_list()) if len(found) else np.empty((0, 0), np.int32)
    return held["location_id"].to_numpy(), near


def fill_from_nearest(days: DataFrame, locations: DataFrame, measures: Sequence[str] = CORE_MEASURES) -> DataFrame:
    """Every station's days from its first to its last, each missing measure taken from the nearest station that has it that day.

    ``days`` has location_id, obs_date and the measures, one row per station and day; ``locations`` has lat and lon in
    degrees. Returns these columns and ``filled``, the names of the filled measures in alphabetical order. Only observed
    values fill gaps. Days on which no station has any measure give no row. The days are dealt out to tasks; one
    day holds a row per station at most. A gap asks the stations close by in turn, which are found once for all days, and only
    if none of them has a reading all others of the day.
    """
    ship_package(days.sparkSession)
    measures = list(measures)
    values = days.select("location_id", "obs_date", *[F.col(m).cast("double").alias(m) for m in measures])
    spans = values.groupBy("location_id").agg(F.min("obs_date").alias("a"), F.max("obs_date").alias("b"))
    calendar = spans.select("location_id", F.explode(F.sequence("a", "b")).alias("obs_date"))
    places = locations.select("location_id", F.radians("lat").alias("lat"), F.radians("lon").alias("lon")).dropDuplicates(["location_id"])
    rows = calendar.join(values, ["location_id", "obs_date"], "left").join(places, "location_id")
    ids, near = close_by(places, CLOSE)

    def fill(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("location_id", ignore_index=True)
        lat, lon = day["lat"].to_numpy(float), day["lon"].to_numpy(float)
        station = np.searchsorted(ids, day["location_id"].to_numpy())
        filled = np.zeros(len(day), np.int64)
        for bit, m in enumerate(sorted(measures)):
            value = day[m].to_numpy(float, copy=True)
            gaps, donors = np.flatnonzero(np.isnan(value)), np.flatnonzero(~np.isnan(value))
            if len(gaps) and len(donors):
                reading = np.full(len(ids), np.nan)
                reading[station] = value
                left = gaps
                for nth in range(near.shape[1]):
                    value[left] = reading[near[station[left], nth]]
                    left = left[np.isnan(value[left])]
                    if not len(left):
                        break
                value[left] = value[nearest(lat, lon, left, donors)]
                day[m] = value
                filled[gaps] |= 1 << bit
        day["filled"] = filled
        return day.dropna(subset=measures, how="all")[["location_id", "obs_date", *measures, "filled"]]

    kinds = dict(values.dtypes)
    schema = f"location_id {kinds['location_id']}, obs_date date, {', '.join(f'{m} double' for m in measures)}, filled bigint"
    names = F.array(*[F.when(F.col("filled").bitwiseAND(1 << bit) != 0, F.lit(m)) for bit, m in enumerate(sorted(measures))])
    return rows.groupBy("obs_date").applyInPandas(fill, schema).withColumn("filled", F.array_compact(names))
