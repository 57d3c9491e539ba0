"""The size of a task does not follow the size of the table."""

from pyspark.sql import functions as F

from driftline.session import configure


def test_larger_tables_make_more_tasks_not_larger_ones(spark):
    configure(spark)
    rows = spark.range(9_000_000).select(F.xxhash64("id").alias("k"), F.xxhash64("id", "id").alias("v"))
    tasks = rows.repartition("k").groupBy(F.spark_partition_id()).agg(F.max("v"))
    assert tasks.count() > 8


def test_a_task_takes_many_small_files(spark, tmp_path):
    configure(spark)
    spark.range(200).repartition(200).write.parquet(f"{tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions() < 20
