"""Jobs: each function takes (spark, folder) and returns the job's result.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that deliver to
a sink write below the session's shared work folder and return what the sink
holds afterwards.
"""
