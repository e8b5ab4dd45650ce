"""Reusable DataFrame transformations, grouped by subject:

* ``logs``     -- app log parsing, routing, rejects, intake counts
* ``activity`` -- daily active devices and their breakdowns
* ``events``   -- in-app events and delivery monitoring
* ``cdc``      -- change-feed filters and typed order inserts
* ``orders``   -- order amount metrics and table maintenance
* ``sales``    -- sale detail, search, shares and breakdowns
* ``metrics``  -- dashboard totals and daily history
"""
