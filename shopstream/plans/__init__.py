"""The named queries.

Every query is a function ``(spark, base_dir, **params) -> DataFrame`` that
reads the tables it needs below ``base_dir`` and returns its result.  Queries
with a parameter (a date, a keyword, a threshold) have defaults in
:mod:`shopstream.plans.params`.

* ``activity`` -- device activity, events and log intake
* ``orders``   -- the change feed, order amounts and table maintenance
* ``sales``    -- sale detail, search and breakdowns
* ``streams``  -- micro-batch jobs run to completion over a table
"""
