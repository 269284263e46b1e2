"""votecast: forecast a season vote award from per-player match statistics on Spark.

Three players in each home-and-away match receive 3, 2 and 1 votes. The package
turns a raw player-match feed and its side tables into scaled features, trains
and evaluates three classifier families with MLlib, blends their probabilities
into 3-2-1 votes per match and totals them into a season leaderboard.

Modules:
    sources     table schemas, readers, the current-delivery rule and sinks
    functions   column expressions and fixed domain constants
    operators   reusable DataFrame operators (scaling, exact sampling, metrics, ...)
    plans       the jobs, each a function of (spark, tables_dir)
    streaming   incremental scoring of a live feed
"""

__version__ = "0.1.0"
