"""Customer-lifecycle analytics on Spark.

Stages raw customer, order and marketing-event exports, models them as a star
schema, builds daily, per-channel and signup-cohort marts, gates writes on
data-quality checks, loads increments, ingests streams and answers a closed set
of metric requests.  Every operator is a function from DataFrames to a
DataFrame; the planner (Catalyst with adaptive execution) decides joins,
shuffles and partitioning.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
