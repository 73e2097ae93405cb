"""shelfline: batch and streaming jobs that clean, analyse and publish retail sales reports on Spark.

The package is organised by what the code does:

* ``functions`` - column expressions (CSV field parsing, price bands, salt buckets, lookups).
* ``operators`` - parameterised ``DataFrame -> DataFrame`` steps (cleaning, profiling,
  analytics, joins, ranking, layout) that know nothing about retail.
* ``sources`` - readers and writers: CSV files, received CSV lines, Parquet datasets.
* ``plans`` - the named sales jobs, each a function of ``(spark, source_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
