"""Transit punctuality on Spark.

Builds a clean timetable from landed API answers, matches vehicle position
pings to planned stop calls, measures delays and distances in batch or as a
Structured Streaming job, and reports punctuality by stop, line and hour.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
