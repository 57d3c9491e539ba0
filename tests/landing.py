"""Made-up readings landed as files, in the order of the list."""

from pyspark.sql import functions as F


def land_readings(spark, folder, rows, first=0):
    """rows are (id, ts, temp); one arrives every half second, and pairs share their arrival time."""
    data = [(first + i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, id string, ts long, temp double")
    df.withColumns({"pt": F.timestamp_seconds(F.floor(F.col("seq") / 2)), "feed": F.lit("gw-a")}).repartition(2).write.parquet(folder)
