"""leaguelens: league sports analytics on Spark.

Season tables, rankings, team and player features, random-forest forecasts,
sliding-window match statistics, scoring and request telemetry, written as
DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
