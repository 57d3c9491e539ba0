"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that its predecessor kept.
All but the last return the columns of documents. run() writes what each stage
returns to the shared work folder and reads it again for the next, so a lost
executor never sends the job back to the start.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.mixing import sample_mixture
from driftline.llm.near_dedup import near_duplicates
from driftline.llm.packing import pack_documents
from driftline.llm.quality import filter_quality
from driftline.llm.scratch import Scratch
from driftline.llm.substring_dedup import remove_repeats


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules; null and empty texts don't."""
    return filter_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows with the same id and text, one stays. Null and blank texts and rows without an id
    are near duplicates of nothing.
    """
    groups = near_duplicates(docs, shingle_words=5, percent=80)
    kept = Scratch(spark, "pipeline").save(groups.where("kept and doc_id is not null").select("doc_id").distinct())
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds.

    A document of which no word is left goes.
    """
    cut = remove_repeats(docs, min_words=50)
    return cut.withColumn("n_chars", F.length("text").cast("long")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with balanced shares of sources, languages and topics; null is a group of its own."""
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in sequences of at most 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_tokens=4096)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", balance_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    scratch = Scratch(spark, "pipeline")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: scratch.save(stage[1](spark, docs, sf_dir)), STAGES, documents)
