"""tidemark: a PySpark engine for a real-time shop warehouse and host alerting.

The library is a set of functions from DataFrames to DataFrames, grouped by
domain:

* ``functions``  column helpers (local time, JSON values, numbers, text)
* ``sources``    table, topic and JDBC sources, and the sinks
* ``operators``  the batch operators (clickstream, change data, orders,
                 products, alerts, outages, meters)
* ``streaming``  Structured Streaming forms of the stateful jobs
* ``plans``      ready-made jobs of ``(spark, base_dir) -> DataFrame`` that
                 read the raw tables and run one operator chain end to end
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
