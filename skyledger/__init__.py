"""Spark-native analytics for cloud cost and operational telemetry.

The package turns billing exports, CDN access logs, application logs,
resource metrics and database statistics into cost attribution, traffic
reports and one shared metric point table, and answers dashboard questions
over the results.  Every job is a plain DataFrame plan; nothing is collected
to the driver except small, size-checked rule tables.

Layers:

* ``sources``   - readers for landed tables and raw files (CSV, JSON lines, JDBC).
* ``functions`` - column expressions shared by the operators.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks per area.
* ``plans``     - whole jobs and named queries taking ``(spark, root)``.
* ``streaming`` - Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
