"""shopstream: real-time e-commerce analytics on Spark.

App logs and the shop database's change feed are read as tables or streams,
parsed against declared schemas, de-duplicated, and turned into daily active
devices, order amounts, dashboard curves and sales breakdowns.  Every operator
is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``) function built
on Spark SQL and Structured Streaming.

Layout:

* ``functions`` -- column expressions (JSON, time parts, masking, change images)
* ``sources``   -- table readers, stream sources and sinks
* ``operators`` -- reusable DataFrame transformations
* ``plans``     -- the named queries, each ``(spark, base_dir, **params)``
* ``streaming`` -- long-running micro-batch jobs
"""

__version__ = "0.1.0"
