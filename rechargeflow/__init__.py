"""Recharge order monitoring on Spark.

The package turns raw JSON service logs (message-bus records or dropped
JSON-lines files) into recharge facts and the daily, hourly, province and
minute KPI tables that the monitoring dashboards read, in batch or as a
Structured Streaming job.

Layout:

* ``functions`` - column expressions: JSON decoding, compact time stamps,
  fee parsing, service matching.
* ``sources``   - readers for the bus log, landing files, consumer offsets,
  the province dimension and the key-value store snapshot.
* ``operators`` - DataFrame -> DataFrame steps: facts, rejects, KPIs,
  reports, profiles, retention and key-value export.
* ``plans``     - whole batch jobs over a folder of tables.
* ``streaming`` - the streaming KPI jobs and their idempotent delta store.
"""

__version__ = "0.1.0"
