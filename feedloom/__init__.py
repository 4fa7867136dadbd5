"""feedloom: load self-describing delimited catalog feeds with Spark and analyse the catalog.

Subpackages:

- ``sources``: the feed inbox as Spark DataFrames (listing, reading rules, headers, framing).
- ``functions``: column expressions shared by the jobs (declared types, text keys).
- ``operators``: record cleaning, key checks, merges and catalog analytics.
- ``plans``: the loader run (ledger, tables after load, restart, point-in-time rebuilds) and sinks.
- ``streaming``: Structured Streaming versions of the inbox listing and the loader.
- ``jobs``: one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
