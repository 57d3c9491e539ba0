"""Mixing a corpus to target shares of tokens by iterative proportional fitting.

Token counts per cell (source, language, topic) are raked: the sampling
probabilities of the cells are scaled until the expected tokens match the target
share of every source, every language and every topic in turn. Probabilities stay
at 1 or below, so no document is repeated; what a small group cannot supply is
taken from the others as the rounds go on. Each document is then drawn with the
probability of its cell.

All steps are DataFrame operations. Documents are aggregated to cells before the
first shuffle, so the rounds work on a table of cells, however many documents a
source holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.scratch import Scratch

MARGINS = ("source", "lang", "topic")
ROUNDS = 8
#: Share of all tokens that the sample is to hold.
KEEP = 0.7
#: Target shares are the present ones to this power, made to sum to 1: small groups gain.
TEMPER = 0.7
#: Words that mark a topic, in the languages of the corpus.
TOPIC_WORDS = {
    "law": ("license", "licensed", "copyright", "court", "gesetz", "lizenz", "loi", "licence", "ley", "licencia"),
    "technology": ("software", "server", "code", "token", "api_key", "password", "logiciel", "programa", "rechner", "apache"),
    "science": ("theory", "experiment", "energy", "theorie", "versuch", "énergie", "expérience", "energía", "teoría"),
    "commerce": ("price", "market", "customer", "preis", "kunde", "prix", "marché", "precio", "cliente"),
    "health": ("health", "patient", "doctor", "gesundheit", "arzt", "santé", "médecin", "salud", "médico"),
}
_SPACE = "[\\x20\\x09-\\x0D]+"


def document_topic(words: Column, topics: Mapping[str, Sequence[str]]) -> Column:
    """The topic of which most marking words occur; "general" without any, ties by name."""
    known = F.array(*(F.lit(w) for w in sorted({w for group in topics.values() for w in group})))
    found = F.array_intersect(words, known)

    def choose(found: Column) -> Column:
        counts = [
            F.struct((-F.size(F.array_intersect(found, F.array(*map(F.lit, group))))).alias("n"), F.lit(name).alias("topic"))
            for name, group in topics.items()
        ]
        best = F.array_min(F.array(*counts))
        return F.when(best["n"] < 0, best["topic"]).otherwise("general")

    return F.transform(F.array(found), choose)[0]


def _described(docs: DataFrame, text: str, source: str, lang: str, topics: Mapping[str, Sequence[str]]) -> list[Column]:
    """source, lang, topic and tokens (the words of the whole text, 1 at least)."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SPACE), "")
    facts = F.transform(F.array(words), lambda w: F.struct(document_topic(w, topics).alias("topic"), F.greatest(F.size(w), F.lit(1)).cast("long").alias("tokens")))[0]
    return [F.col(source).alias("source"), F.col(lang).alias("lang"), facts.alias("facts")]


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    matches = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    condition = matches[0]
    for match in matches[1:]:
        condition = condition & match
    return condition


def rake_cells(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float, scratch: Scratch, rounds: int = ROUNDS) -> DataFrame:
    """Add the column "probability" to cells, which hold the margins and tokens.

    targets has per margin a table of its values and their share. Values without a
    target get none of the sample.
    """
    total = F.lit(cells.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * keep)
    goals = {m: scratch.save(t.select(m, (F.col("share") * total).alias("goal"))) for m, t in targets.items()}
    fitted = scratch.save(cells.withColumn("probability", F.lit(float(keep))))
    for _ in range(rounds):
        step = fitted
        for margin, goal in goals.items():
            have = step.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("probability")).alias("have"))
            scale = have.alias("h").join(goal.alias("g"), _same("h", "g", [margin]), "left").select(
                F.col(f"h.{margin}").alias(margin), F.when(F.col("have") > 0, F.coalesce("goal", F.lit(0.0)) / F.col("have")).otherwise(0.0).alias("scale")
            )
            step = step.alias("s").join(scale.alias("f"), _same("s", "f", [margin])).select(
                *(f"s.{c}" for c in fitted.columns if c != "probability"), F.least(F.lit(1.0), F.col("s.probability") * F.col("f.scale")).alias("probability")
            )
        step = scratch.save(step)
        scratch.drop(fitted)
        fitted = step
    return fitted


def tempered_targets(cells: DataFrame, power: float = TEMPER) -> dict[str, DataFrame]:
    """Target shares per margin that lean towards small groups."""
    targets = {}
    for margin in MARGINS:
        sizes = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
        whole = sizes.agg(F.sum("size").alias("whole"))
        targets[margin] = sizes.join(F.broadcast(whole)).select(margin, (F.col("size") / F.col("whole")).alias("share"))
    return targets


def _draw(doc_id: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on the id and the seed only."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mixing_probabilities(
    docs: DataFrame,
    targets: Mapping[str, DataFrame] | None = None,
    keep: float = KEEP,
    seed: int = 17,
    topics: Mapping[str, Sequence[str]] = TOPIC_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
) -> DataFrame:
    """doc_id, source, lang, topic, tokens, probability and sampled, one row per input row.

    Without targets, those of tempered_targets hold. Null sources and languages are
    groups of their own; null and empty texts count as one token. Rows that share a
    doc_id and a cell are drawn together.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    described = docs.select(F.col(doc_id).alias("doc_id"), *_described(docs, text, source, lang, topics))
    described = scratch.save(described.select("doc_id", "source", "lang", "facts.*"))
    cells = scratch.save(described.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    fitted = rake_cells(cells, targets or tempered_targets(cells), keep, scratch)
    placed = described.alias("d").join(fitted.alias("c"), _same("d", "c", MARGINS), "left")
    return placed.select("d.*", "c.probability").withColumn("sampled", _draw(F.col("doc_id"), seed) < F.col("probability"))


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, DataFrame] | None = None,
    keep: float = KEEP,
    seed: int = 17,
    topics: Mapping[str, Sequence[str]] = TOPIC_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
) -> DataFrame:
    """The sampled rows of docs with all their columns; see mixing_probabilities."""
    scratch = Scratch(docs.sparkSession, "mixing")
    about = _described(docs, text, source, lang, topics)
    cells = scratch.save(docs.select(*about).select("source", "lang", "facts.*").groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    fitted = rake_cells(cells, targets or tempered_targets(cells), keep, scratch)
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("row"), *about).select("row", "source", "lang", "facts.topic")
    placed = rows.alias("d").join(fitted.alias("c"), _same("d", "c", MARGINS))
    return placed.where(_draw(F.col("d.row")[doc_id], seed) < F.col("c.probability")).select("d.row.*")
