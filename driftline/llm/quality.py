"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once. Mergeable KLL sketches hold the distribution of
each measure per (language, source); sketches of small groups give way to the
merged sketch of their language, and those of small languages to that of all
rows. A document goes if a measure lies far outside the bulk of its group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.batches import utf8
from driftline.llm.scratch import Scratch

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
MEASURES_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in _FIELDS) + ">"

#: Measures held against thresholds: a numerator and the count it is a share of.
RATES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_words"),
}
#: The limits lie this many times as far from the median as the outer tenths of the group begin.
SPREADS = 6.0
#: The least distance from the median that can count as far, per measure, for groups whose rows
#: are nearly all alike: they would otherwise reject the smallest difference.
LEAST_MARGIN = {"word_length": 1.0, "symbols": 0.04, "capitals": 0.04, "repeats": 0.25, "dup_lines": 0.05}
MIN_ROWS = 200
MIN_WORDS = 50


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    seen: set = set()
    twice = set()
    if len(set(windows)) == len(windows):
        return 0
    for window in windows:
        (twice if window in seen else seen).add(window)
    covered = reach = 0
    for i, window in enumerate(windows):
        if window in twice:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of one UTF-8 text, in the order of _FIELDS."""
    words = text.split()
    solid = text.translate(None, _SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(solid.decode("utf-8", "replace")),
        len(solid) - len(solid.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(solid) - len(solid.translate(None, _CAPITALS)),
    )


def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure_text(text) for text in utf8(texts)]
    columns = zip(*rows) if rows else [[]] * len(_FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(_FIELDS))


def text_measures(text: Column) -> Column:
    """Struct of word, symbol, line and repetition counts of the whole text.

    Marked as nondeterministic so that Spark doesn't measure a text once to filter
    by the result and again to return it.
    """
    return F.arrow_udf(_measures, MEASURES_TYPE).asNondeterministic()(text)


def _rate(measures: Column, name: str) -> Column:
    part, whole = RATES[name]
    return measures[part] / F.greatest(measures[whole], F.lit(1))


def group_thresholds(
    measured: DataFrame,
    lang: str = "lang",
    source: str = "source",
    min_rows: int = MIN_ROWS,
    spreads: float = SPREADS,
) -> DataFrame:
    """Accepted range of each measure per language and source.

    measured has a struct column "measures" beside the two group columns; rows of
    fewer than MIN_WORDS words say nothing about a group. Null is a group of its own.
    The range is the median plus or minus the margin: spreads times the distance from
    the outermost tenth on that side, and LEAST_MARGIN at least.
    """
    m = F.col("measures")
    sketches = (
        measured.where(m["n_words"] >= MIN_WORDS)
        .groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
        .agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(_rate(m, k)).alias(k) for k in RATES))
    )
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in RATES)]
    by_lang = sketches.groupBy(F.col("lang").alias("l")).agg(*merge)
    overall = sketches.groupBy().agg(*merge)

    def pick(k: str) -> Column:
        return (
            F.when(F.col("s.n") >= min_rows, F.col(f"s.{k}"))
            .when(F.col("g.n") >= min_rows, F.col(f"g.{k}"))
            .otherwise(F.col(f"o.{k}"))
        )

    groups = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(F.lit(1).alias("one"))
    chosen = (
        groups.alias("a")
        .join(sketches.alias("s"), F.col("a.lang").eqNullSafe(F.col("s.lang")) & F.col("a.source").eqNullSafe(F.col("s.source")), "left")
        .join(by_lang.alias("g"), F.col("a.lang").eqNullSafe(F.col("g.l")), "left")
        .join(F.broadcast(overall).alias("o"), F.lit(True), "left")
        .select("a.lang", "a.source", *(pick(k).alias(k) for k in RATES))
    )

    def limits(k: str) -> Column:
        low, mid, high = (F.kll_sketch_get_quantile_double(k, F.lit(q)) for q in (0.1, 0.5, 0.9))
        least = F.lit(LEAST_MARGIN[k])
        return F.struct(
            (mid - F.greatest(least, spreads * (mid - low))).alias("low"),
            (mid + F.greatest(least, spreads * (high - mid))).alias("high"),
        ).alias(k)

    return chosen.select("lang", "source", F.struct(*(limits(k) for k in RATES)).alias("limits"))


def _within(measures: Column, limits: Column) -> Column:
    """Whether all measures lie in their ranges; unknown ranges accept everything."""
    verdict = F.lit(True)
    for k in RATES:
        rate = _rate(measures, k)
        verdict = verdict & F.coalesce((rate >= limits[k]["low"]) & (rate <= limits[k]["high"]), F.lit(True))
    return verdict


def base_failed(measures: Column) -> Column:
    """Too short to judge (under 50 words), or mostly repetition."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def judge(measured: DataFrame, thresholds: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add the boolean "kept" to rows that hold "measures".

    thresholds, one row per group, is broadcast by Spark if its written size allows;
    otherwise adaptive execution splits the hot groups of the join.
    """
    limits = thresholds.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    return (
        measured.join(limits, measured[lang].eqNullSafe(F.col("_lang")) & measured[source].eqNullSafe(F.col("_source")), "left")
        .withColumn("kept", ~base_failed(F.col("measures")) & _within(F.col("measures"), F.col("_limits")))
        .drop("_lang", "_source", "_limits")
    )


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """doc_id, the text's counts, base_failed and kept, one row per input row.

    Null and empty texts have no words and fail. Repeated rows are judged alike. An
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measured = scratch.save(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), text_measures(F.col(text)).alias("measures"))
    )
    judged = judge(measured, scratch.save(group_thresholds(measured)))
    return judged.select("doc_id", "measures.*", base_failed(F.col("measures")).alias("base_failed"), "kept")


def filter_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of docs that pass, with all their columns.

    Texts are measured in both passes (thresholds, then filter), so no text is
    shuffled or written in between.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    groups = docs.select(F.col(lang).alias("lang"), F.col(source).alias("source"), text_measures(F.col(text)).alias("measures"))
    thresholds = scratch.save(group_thresholds(scratch.save(groups)))
    row = F.struct(*(F.col(c) for c in docs.columns)).alias("row")
    measured = docs.select(row, F.col(lang).alias("lang"), F.col(source).alias("source"), text_measures(F.col(text)).alias("measures"))
    return judge(measured, thresholds).where("kept").select("row.*")
