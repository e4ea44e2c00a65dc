"""farelens: airfare collection and analytics as Spark DataFrame jobs.

Landed flight-search responses and exchange-rate closes become USD fare
observations and a fetch log; stored fares feed route, region, day and
booking-horizon reports. Every operator is a DataFrame -> DataFrame function
built from Spark's own functions, so Catalyst plans it and the work runs on
the executors.

Sub-packages:

* ``functions`` - shared column expressions (money rounding, exact means,
  demand signal, price-text parsing).
* ``sources`` - fixed schemas, table readers and the Parquet fares/fetch_log
  tables (create, append, read back).
* ``operators`` - ingest, enrichment, reports, audits and revenue metrics.
* ``plans`` - whole jobs over a folder of tables, one function per report.
* ``streaming`` - incremental ingest and continuously updated rollups.
"""

__version__ = "0.1.0"
