"""Word counts over files landing in a folder, as restartable streams.

Each new file is read once; counts are kept in the stream's aggregation state
and every micro-batch upserts the changed totals into a keyed store. Progress
and state live in the checkpoint under ``work_dir``: started again with the
same ``work_dir``, the job skips files already counted and continues the
totals, so nothing is lost or counted twice wherever a run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.text import SPACE, split_by_source, split_tokens
from driftline.session import configure
from driftline.sinks.keyed_log import KeyedLog
from driftline.sources.tables import TEXT_LINES
from driftline.streaming.runner import run_available_now, use_rocksdb_state

#: Landed files that a micro-batch takes at most. Counts are summed in each task first, so many
#: files need little memory, while each micro-batch has a cost of its own.
FILES_PER_BATCH = 10_000


def _count_into_store(spark: SparkSession, words: DataFrame, work_dir: str) -> DataFrame:
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    store = KeyedLog(f"{work_dir}/totals", ["word"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.sparkSession, batch, batch_id)

    run_available_now(counts.writeStream.outputMode("update").foreachBatch(deliver), f"{work_dir}/_checkpoint")
    return store.contents(spark).select("word", "n")


def landed_text_word_counts(
    spark: SparkSession, landing_dir: str, work_dir: str, separators: str = SPACE, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Count the words of text files landing in ``landing_dir``.

    Lines are split at single ``separators`` (trailing empty tokens dropped,
    the empty line gives one empty word). Returns the totals so far.
    """
    configure(spark)
    use_rocksdb_state(spark)
    lines = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(landing_dir)
    )
    words = lines.select(F.explode(split_tokens("value", separators)).alias("word"))
    return _count_into_store(spark, words, work_dir)


def landed_line_word_counts(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Count the words of text-line records (the text_lines schema) landing as
    parquet files; the comma topic's lines split at commas, others at spaces."""
    configure(spark)
    use_rocksdb_state(spark)
    lines = (
        spark.readStream.schema(TEXT_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    words = lines.select(F.explode(split_by_source("line", "source")).alias("word"))
    return _count_into_store(spark, words, work_dir)
