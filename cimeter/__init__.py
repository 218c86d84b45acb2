"""cimeter: CI usage and cost analytics on Spark.

Turns workflow-run and job history collected from a CI service into one
deduplicated, typed jobs table, then reports usage, cost, failures and the
jobs worth moving to the cheaper slim Linux runner.  Every operator is a
``DataFrame -> DataFrame`` function, so reports compose and Catalyst sees the
whole plan.
"""

__version__ = "0.1.0"
