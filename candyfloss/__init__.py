"""candyfloss: marketing analytics for a chain of sweet shops, built on Spark.

The library turns raw sales exports, ad-platform feeds, lead forms and admin
requests into clean tables and the figures a marketing team reads every day:
spend, revenue, ROI, ROAS, acquisition costs, first-touch attribution and
monthly briefs.  Every job is a lazy ``DataFrame -> DataFrame`` function made of
Spark's built-in expressions, so Catalyst prunes, pushes down and plans it.

Layout:

* ``sources``   - table schemas and loaders, CSV upload and feed payload readers
* ``functions`` - column expressions: cleansing, rounding, UTM classification
* ``operators`` - the jobs themselves (KPIs, merges, attribution, admin upkeep)
* ``plans``     - ready-made queries of ``(spark, location)`` over stored tables
* ``streaming`` - Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
