"""keelson: passenger-survival and shopper-segmentation analytics on Spark.

The library takes raw tables (manifest CSV lines, passenger load feeds,
prediction logs, shopper profiles) to profiles, clean model-ready tables,
random-forest survival predictions with evaluation metrics, and k-means
shopper segments.  Every operator takes a DataFrame and column names and
returns a DataFrame; only model-sized state (fill values, category lists,
centers, forests) ever reaches the Spark driver.

Layout:

* ``keelson.functions`` - column expressions (missing-value tests, keyed
  hash split, RFC 4180 field splitting, nearest-center lookup).
* ``keelson.sources`` - table loading, CSV and manifest-line parsing, and
  result sinks.
* ``keelson.operators`` - reusable DataFrame operators: profiling,
  cleaning, ordering, features, evaluation, forests and clustering.
* ``keelson.plans`` - the jobs over the passenger, prediction-log, shopper
  and manifest tables, each a function of ``(spark, tables_dir)``.
* ``keelson.streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
