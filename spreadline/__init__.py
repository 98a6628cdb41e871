"""spreadline: play-by-play analytics on Spark.

Raw plays become per-team, per-game features; features are checked against
contracts, profiled, split by season, clipped and encoded on training rows only,
fed to boosted regression trees, and scored into game spreads and totals with
row-level and paired error metrics. Everything runs as DataFrame, Spark SQL,
MLlib or Structured Streaming jobs.
"""

__version__ = "0.1.0"
