"""Fleet-wide database telemetry analytics on Spark.

Operators take DataFrames of exported server telemetry (wait counters, log
lines, backup history, database and file snapshots, sessions, requests, agent
jobs and query-store statistics) and return DataFrames.  Every grouping, join
and ranking is keyed by ``server_name`` so that one job covers a whole fleet.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
