"""Learned operators by held-out accuracy, searches by recall, mixing by its margins."""

import random

import numpy as np
from pyspark.sql import functions as F

from driftline.llm.language_id import identify_languages, train_language_models
from driftline.llm.license_scan import scan_licences
from driftline.llm.mixing import mixing_probabilities, sample_mixture
from driftline.llm.toxicity import learn_examples, score_toxicity
from driftline.llm.vector_graph import nearest_neighbours
from tests.llm.conftest import make_words


def test_languages_of_texts_not_learned(corpus):
    models = train_language_models(corpus.where("doc_id % 2 = 0"))
    rows = identify_languages(corpus, models).join(corpus.select("doc_id", "lang", "text"), "doc_id").collect()
    plain = [r for r in rows if r["doc_id"] < 160 and r["doc_id"] % 2 and r["doc_id"] % 10 not in (2, 3)]
    assert np.mean([r["lang_pred"] == r["lang"] for r in plain]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert {r["doc_id"]: r["lang_pred"] for r in rows if r["doc_id"] in (200, 201, 202, 205)} == dict.fromkeys((200, 201, 202, 205), "und")


def test_without_labels_every_language_is_unknown(corpus, empty):
    assert {r["lang_pred"] for r in identify_languages(corpus, train_language_models(empty)).collect()} == {"und"}
    assert identify_languages(empty, None).count() == 0


def test_toxic_texts_not_learned(spark):
    """Made-up insults are strewn over made-up texts."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(900):
        words, toxic = make_words(rng, "en", 120), int(i % 6 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(120)] = rng.choice(["grobnik", "Flurz,", "wemmel"])
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    rows += [(1000, None), (1001, ""), (5, rows[5][1])]
    labels += [(5, None), (2000, 1)]
    docs, marks = spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(labels, "doc_id int, toxic int")
    found = score_toxicity(docs, learn_examples(docs, marks.where("doc_id % 5 != 0"))).collect()
    assert len(found) == len(rows)
    held = [r for r in found if r["doc_id"] % 5 == 0 and r["doc_id"] < 900]
    assert np.mean([r["predicted"] == (r["doc_id"] % 6 == 0) for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    evidence = next(r["evidence"] for r in held if r["predicted"])
    assert evidence and evidence[0]["cosine"] > 0.5


def test_copies_do_not_crowd_out_telling_terms(spark):
    """A third of the examples are one made-up text of 900 words, labelled toxic."""
    rng, rows = random.Random(8), []
    copied = " ".join("q" + "".join(rng.choices("abcdefgh", k=7)) for _ in range(900))
    for i in range(900):
        words, toxic = make_words(rng, "en", 60), i % 6 == 0
        words[rng.randrange(60)] = rng.choice(["grobnik", "flurz", "wemmel"]) if toxic else "plain"
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(i, copied, 1) for i in range(1000, 1450)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    index = learn_examples(table.select("doc_id", "text"), table.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    assert {"grobnik", "flurz", "wemmel"} <= index.terms.keys()
    assert (index.ids >= 1000).sum() == 1
    found = score_toxicity(table.where("doc_id % 5 = 0 and doc_id < 900"), index).collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 6 == 0) for r in found]) > 0.97


def test_toxicity_without_examples(corpus, empty, spark):
    marks = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r["predicted"] for r in score_toxicity(corpus, learn_examples(corpus, marks)).collect()} == {0}
    assert score_toxicity(empty, learn_examples(empty, marks)).count() == 0


def test_neighbours_against_all_pairs(spark):
    """Half of the vectors nearly coincide, some are equal, some unusable."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16))
    points[:1500] = points[0] + rng.normal(scale=1e-3, size=(1500, 16))
    points[2900:2950] = points[2950]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] + [1.0] * 15), (3060, [None] + [1.0] * 15), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        scores = (points * points[query]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(3000), -scores]) if i != query][:10]
        assert len(near) == 10
        hits += len(set(near) & set(best))
    assert hits / (10 * len(found)) > 0.9


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(few, few, k=5).where("query_id = 2").orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 0, 0.5), (2, 1, 0.5)]
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_raking_meets_the_targets(spark):
    rows = [(i, "a b c d", "en" if i % 4 else "fr", f"s{i % 3}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    even = {
        "source": spark.createDataFrame([("s0", 0.5), ("s1", 0.25), ("s2", 0.25)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.5), ("fr", 0.5)], "lang string, share double"),
        "topic": spark.createDataFrame([("general", 1.0)], "topic string, share double"),
    }
    found = mixing_probabilities(docs, even, keep=0.4).cache()
    for margin, shares in (("source", {"s0": 0.5, "s1": 0.25, "s2": 0.25}), ("lang", {"en": 0.5, "fr": 0.5})):
        for row in found.groupBy(margin).agg(F.sum(F.col("probability") * F.col("tokens")).alias("t")).collect():
            assert abs(row["t"] / (0.4 * 4800) - shares[row[margin]]) < 0.01
    assert abs(found.where("sampled").count() / 1200 - 0.4) < 0.05


def test_mixing_handles_odd_rows(corpus, corpus_rows, empty):
    found = mixing_probabilities(corpus)
    assert found.count() == len(corpus_rows)
    assert found.where("probability is null or probability < 0 or probability > 1").count() == 0
    sample = sample_mixture(corpus)
    assert sample.columns == corpus.columns and sample.count() == found.where("sampled").count()
    assert mixing_probabilities(empty).count() == sample_mixture(empty).count() == 0


def test_licences_from_notices_and_folders(spark):
    rows = [
        (1, "https://x.org/lib/LICENSE", "Apache License\nLicensed under the Apache License, Version 2.0 (the thing)"),
        (2, "https://x.org/lib/deep/er/file.txt?x=1", "nothing to see"),
        (3, "https://x.org/lib/deep/COPYING", "<p>Released under the MIT License.</p>"),
        (4, "https://x.org/other/file", "A licence to differ. Version 2.0 of a story."),
        (5, "https://x.org/lib/own.html", "<b>Licensed under CC BY-NC 4.0.</b>"),
        (5, None, None),
        (6, "", ""),
    ]
    found = sorted((r["page_id"], r["licence"] or "", r["inherited_from"] or "") for r in scan_licences(spark.createDataFrame(rows, "page_id int, url string, html string")).collect())
    assert found == [
        (1, "Apache-2.0", ""),
        (2, "MIT", "x.org/lib/deep"),
        (3, "MIT", ""),
        (4, "", ""),
        (5, "", ""),
        (5, "CC-BY-NC-4.0", ""),
        (6, "", ""),
    ]
    assert scan_licences(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
