"""tripflow: a Spark-native ELT and analytics engine for taxi trip records.

Raw trip files are loaded tolerantly, stamped per batch, cleaned and typed,
modelled as a star schema (vendor, trip-time and location dimensions around a
trip fact table) and summarised into revenue and demand marts.  Every step is a
DataFrame or Structured Streaming operation, so the same code runs on a laptop
and on a large cluster.

Layout:

* ``tripflow.functions``  column expressions (parsing, repairs, calendar parts)
* ``tripflow.sources``    readers for landed files, the zone lookup and tables
* ``tripflow.operators``  reusable DataFrame operators (dense ids, checked
  broadcast, fan-out weights, graph and clustering iterations)
* ``tripflow.plans``      the table-level jobs: cleaning, dimensions, facts,
  marts, audits, analytics, incremental maintenance and models
* ``tripflow.streaming``  Structured Streaming jobs driven by arrival notices
* ``tripflow.jobs``       one ``(spark, source_dir)`` entry point per job
"""

__version__ = "0.1.0"
