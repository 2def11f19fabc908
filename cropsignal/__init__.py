"""Weather, soil and crop-disease analytics on Spark.

The package turns raw daily weather readings, archive responses, delivered
monthly files and yearly disease reports into monthly and growing-season
features, relates them to disease outcomes (correlation, least squares) and
trains and evaluates random-forest outbreak classifiers on a chronological
hold-out. Every step is a DataFrame transformation that Spark plans and runs.

Layout:

* ``functions`` - column expressions (key cleaning, number parsing, labels)
  and the Student-t helpers used on aggregated rows.
* ``sources`` - table loading, CSV/JSON/workbook scans and sinks, the
  archive request planner and fetcher, model bundles.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans`` - end-to-end jobs over a folder of input tables.
* ``streaming`` - incremental versions of the landing and rollup jobs.
"""

__version__ = "0.1.0"
