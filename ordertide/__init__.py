"""ordertide: order-change streams into a query-ready, category-partitioned table on Spark.

Modules:

* :mod:`ordertide.schema` - declared order and envelope schemas.
* :mod:`ordertide.functions` - payload decoding, encoding and cleaning.
* :mod:`ordertide.sources` - the message topic, the order table, landed files, exports, publishing.
* :mod:`ordertide.operators` - version ordering, upsert and partition replacement,
  micro-batch bookkeeping, lookups, reports and sketches.
* :mod:`ordertide.streaming` - the ingest stream and other Structured Streaming jobs.
* :mod:`ordertide.plans` - ready-to-run jobs over a folder of order-feed tables.
"""

__version__ = "0.1.0"
