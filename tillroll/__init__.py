"""tillroll: retail invoice-line analytics on Apache Spark.

Raw, messy invoice-line exports (eight text columns, decimal commas,
day-first dates) become a typed, de-duplicated sales table; from it come
revenue KPIs, calendar breakdowns, product / customer / country rankings
and RFM customer segments, exported as Parquet.  A Structured Streaming
job keeps running revenue per country over CSV chunk files as they land.

Packages:

- ``tillroll.functions`` -- column expressions (parsing, money, calendar)
- ``tillroll.operators`` -- ``DataFrame -> DataFrame`` analytics
- ``tillroll.sources``   -- CSV and Parquet readers and writers
- ``tillroll.streaming`` -- the running country totals
- ``tillroll.plans``     -- whole jobs: ingest, report, feed, full run
"""

__version__ = "0.1.0"
