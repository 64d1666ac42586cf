"""tidemark: portfolio valuation on Spark.

Price ticks and a trade ledger go in; bucketed prices, running holdings,
as-of position valuations and gap-filled portfolio timelines come out, for
all users at once, with exact decimal arithmetic.  Every operator is a
``DataFrame -> DataFrame`` function so Catalyst can plan a whole query as one
job; stored caches, incremental refresh, late-trade repair and streaming are
thin layers on top of the same operators.
"""

__version__ = "0.1.0"
