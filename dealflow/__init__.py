"""dealflow: turn a web shop's orders, payments and customers into CRM deals.

The library is a set of Spark DataFrame functions:

* ``functions`` -- column expressions (deal status, title, whole value, JSON payload,
  CSV record parsing, UTC calendar helpers).
* ``operators`` -- DataFrame-to-DataFrame building blocks (payment pivot, latest
  version per key, data checks, global ordering, listing parsing, send-log views,
  sketches).
* ``sources`` / ``sinks`` -- reading the raw extracts, seed CSV, JDBC and CRM
  listings; writing versioned tables, the deal CSV file and CRM create requests.
* ``plans`` -- the marts, the reports and the daily job that ties them together.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs`` -- one function per job, taking ``(spark, source_dir)``.
"""

__version__ = "0.3.0"
