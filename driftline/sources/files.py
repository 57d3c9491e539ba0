"""Headerless CSV files read as a table with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_DDL = "id STRING, ts BIGINT, temp DOUBLE"


def read_csv_table(spark: SparkSession, path: str, schema: str = READING_DDL, view: str | None = None,
                   streaming: bool = False) -> DataFrame:
    """Read headerless CSV files under ``path`` with ``schema`` fixed up front.

    Malformed lines are dropped rather than turned into rows of nulls, and
    the table is registered as ``view`` for SQL when a name is given. With
    ``streaming`` new files in ``path`` are picked up as they land.
    """
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.schema(schema)
        .option("header", "false")
        .option("mode", "DROPMALFORMED")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    # Spark checks only the columns that a query reads; this condition, true for every row, reads all
    df = df.where(F.length(F.concat_ws(",", *(F.col(c).cast("string") for c in df.columns))) >= 0)
    if view:
        df.createOrReplaceTempView(view)
    return df
