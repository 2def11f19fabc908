"""Command line for the writing jobs, for ``spark-submit`` or ``python -m cropsignal``.

    python -m cropsignal ingest      <input folder> <output folder>
    python -m cropsignal association <input folder> <output folder>
    python -m cropsignal drivers     <input folder> <output folder>
    python -m cropsignal province    <input folder> <output folder>
    python -m cropsignal impact      <input folder> <output folder>
    python -m cropsignal incidence   <input folder> <output folder>
    python -m cropsignal all         <input folder> <output folder>

Each job reads the input tables (one Parquet file per table) and writes its
outputs under ``<output folder>/<job>``. The session comes from
``SparkSession.builder.getOrCreate()``, so master, memory and the shared
checkpoint folder are set the usual way (``spark-submit --conf ...``). The
written paths are printed as one JSON object.

The association, drivers and impact jobs start from monthly climate. ``all`` gives them the
table that its ingest job stored, and ``--monthly <path>`` names one from an
earlier run; otherwise each makes it again from the daily readings.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from .plans import association, forecast, ingest, province, seasons

JOBS: dict[str, Callable[..., object]] = {
    "ingest": ingest.run_ingest,
    "association": association.run_association_study,
    "drivers": seasons.run_driver_study,
    "province": province.run_province_panel,
    "impact": forecast.run_impact_forecast,
    "incidence": forecast.run_incidence_forecast,
}


# Jobs that can start from the stored monthly table.
FROM_MONTHLY = ("association", "drivers", "impact")


def run(spark: SparkSession, job: str, in_dir: str, out_dir: str, monthly: str | None = None) -> dict[str, object]:
    """Runs one job, or every job for ``all``; returns what each one wrote.

    ``monthly`` is the path of a stored monthly table for the jobs that can start from one.
    """
    out, written = out_dir.rstrip("/"), {}
    for name in list(JOBS) if job == "all" else [job]:
        stored = {"monthly": spark.read.parquet(monthly)} if monthly and name in FROM_MONTHLY else {}
        written[name] = JOBS[name](spark, in_dir, f"{out}/{name}", **stored)
        if name == "ingest":
            monthly = monthly or written[name]["monthly"]
    return written


def main(argv: Sequence[str] | None = None) -> dict[str, object]:
    parser = argparse.ArgumentParser(prog="cropsignal", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=[*JOBS, "all"])
    parser.add_argument("input", help="folder of input Parquet tables")
    parser.add_argument("output", help="folder the job writes under")
    parser.add_argument("--monthly", help="stored monthly table to start from, as the ingest job writes it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cropsignal-{args.job}").getOrCreate()
    written = run(spark, args.job, args.input, args.output, args.monthly)
    print(json.dumps(written, sort_keys=True))
    return written
