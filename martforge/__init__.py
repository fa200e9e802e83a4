"""martforge: retail catalogue, sales mart and reporting jobs on Apache Spark.

The library validates store, product, inventory and sales tables, parses staged JSON
imports, loads a sales star schema with stable surrogate keys and repeatable upserts,
and produces inventory valuations, rankings, rollups, growth and cumulative revenue,
basket pairs, trend forecasts and stored summaries that can be refreshed.

Everything is expressed as DataFrame operations so that Catalyst plans the work and the
cluster executes it; nothing gathers table data on the Spark driver.
"""

__version__ = "0.1.0"
