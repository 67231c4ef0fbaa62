"""staffcast: workforce-turnover analytics and forecasting on Spark.

The package turns a weekly employee headcount fact (or a roster of employment
spells) into turnover rates for any segmentation, prepares per-segment time
series, searches ARIMA models for every segment in parallel and produces
year-ahead weekly forecast reports.

Layout:

* ``functions``  column expressions (rates, calendar parts, text parsing) and
  the NumPy ARIMA numerics that run inside Spark tasks;
* ``sources``    table readers and writers (Parquet, CSV, JDBC, catalog tables);
* ``operators``  DataFrame -> DataFrame building blocks;
* ``plans``      end-to-end jobs that read tables and return a result;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
