"""driftline: keyed sensor-stream and text analytics on Spark DataFrames.

Every job is an ordinary DataFrame plan (or a Structured Streaming query)
over typed tables of sensor readings, raw queue messages and text lines.
Order-dependent results use an explicit arrival order instead of relying on
the order in which rows happen to reach a task.
"""

__all__ = ["session"]
