"""The corpus operators applied to whole tables, as jobs of (spark, folder).

The folder holds documents, embeddings, pages, labels and benchmark as Parquet tables.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.chat_format import conversation_digests, format_conversations
from driftline.llm.language_id import identify_languages, train_language_models
from driftline.llm.lattice_lm import score_documents
from driftline.llm.license_scan import scan_licences
from driftline.llm.mixing import mixing_probabilities
from driftline.llm.near_dedup import near_duplicates
from driftline.llm.packing import pack_documents
from driftline.llm.periodic_runs import periodic_runs, run_digests
from driftline.llm.quality import score_quality
from driftline.llm.substring_dedup import repeat_digests
from driftline.llm.target_sampling import resample_to_target
from driftline.llm.toxicity import learn_examples, score_toxicity
from driftline.llm.vector_graph import nearest_neighbours


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the id belongs to the fold that is held out from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document for balanced sources, languages and topics."""
    return mixing_probabilities(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    held_out = _in_fold(F.col("doc_id"), 5, 0)
    index = learn_examples(docs, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, index).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 13-word runs that an earlier one holds."""
    return repeat_digests(_table(spark, folder, "documents"), min_words=13)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of at most 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), max_tokens=4096, end_id=1)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under the subword lattice model."""
    docs = _table(spark, folder, "documents")
    return score_documents(docs.withColumn("held_out", _in_fold(F.col("doc_id"), 7, 2)), _vocabulary("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the adaptive quality verdict of every document."""
    return score_quality(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    held_out = _in_fold(F.col("doc_id"), 3, 1)
    models = train_language_models(docs.where(~held_out))
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "rejected")


def page_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every web page, stated or inherited from the folders above it."""
    return scan_licences(_table(spark, folder, "pages"))


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of each text that repeat with a fixed period, and the text without the repeats."""
    return run_digests(periodic_runs(docs))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Conversations as token sequences, read back: digests of all turns and of what is learned."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    return conversation_digests(format_conversations(turns, ranks), ranks)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark texts."""
    return resample_to_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
