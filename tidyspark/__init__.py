"""tidyspark: clean messy event tables and explore them with Spark.

The library is organised the way a Spark job is built:

* ``functions``  – column expressions (text keys, parsing, exact ratios).
* ``operators``  – column-generic ``DataFrame -> DataFrame`` building blocks
  (deduplication, collated grouping, windows, fills, profiles, sketches).
* ``sources``    – reading and writing tables, CSV line parsing, workspaces.
* ``plans``      – the layoff cleaning job, its reports and end-to-end jobs.
* ``streaming``  – Structured Streaming jobs over the layoff feed.
"""

__version__ = "0.1.0"
