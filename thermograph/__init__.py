"""thermograph: batch ELT and analytics for monthly land temperatures and yearly country indicators.

The library loads temperature readings (city, major city, state, country and global) and wide
yearly country indicators, models them into keyed tables, cleans them (date cutoff, one row per
key, wide-to-long unpivot), checks primary and foreign keys, and answers exploration, join,
aggregate, subquery and cross-subject questions. Everything is expressed with Spark DataFrames so
that Catalyst plans the work and it scales out with the data.

Layout:

* ``sources``   reading the raw tables, CSV loads, writing tables, views and stage snapshots
* ``functions`` column expressions shared by the operators
* ``operators`` reusable DataFrame -> DataFrame building blocks (cleaning, key checks, ...)
* ``plans``     the modeled tables and the named queries, each a function of (spark, folder)
* ``streaming`` Structured Streaming versions of the cleaning and unpivot jobs
"""

__version__ = "0.1.0"
