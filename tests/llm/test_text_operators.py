"""Text operators against brute-force versions, on small rows with odd cases."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from driftline.llm.hashing import hash_words, sliding_minimum, window_hashes
from driftline.llm.lattice_lm import PieceLattice, expected_uses, score_documents, spell
from driftline.llm.mixing import mixing_probabilities
from driftline.llm.near_dedup import near_duplicates
from driftline.llm.packing import WordTokenizer, best_fit, pack_documents
from driftline.llm.quality import filter_quality, group_thresholds, measure_text, score_quality, text_measures
from driftline.llm.substring_dedup import remove_repeats, repeat_digests


def words_of(text):
    return (text or "").encode().split()


def test_word_hashes_follow_the_words():
    import pyarrow as pa

    texts = ["a bb  a", None, "", "bb\tA", "a b"]
    found = hash_words(pa.array(texts), lower=True)
    assert found.bounds.tolist() == [0, 3, 3, 3, 5, 6]
    h = found.hashes.tolist()
    assert h[0] == h[2] == h[4] and h[1] == h[3] and len(set(h)) == 3
    runs = window_hashes(found.hashes, 2)
    assert runs[0] != runs[1] and len(runs) == 5


def test_least_of_every_few_values():
    values = np.random.default_rng(4).integers(0, 1000, 60)
    for n in range(61):
        for width in (1, 2, 7, 8, 26):
            assert sliding_minimum(values[:n], width).tolist() == [min(values[i : i + width]) for i in range(n - width + 1)]


def test_short_texts_that_stand_alone(spark):
    """One text to a partition, so that none is hashed beside a longer one."""
    texts = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 61)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, len(texts)), "doc_id int, text string")
    for min_words in (13, 50):
        assert sorted((r["n_words"], r["n_removed"]) for r in repeat_digests(docs, min_words).collect()) == [(n, 0) for n in range(1, 61)]


def test_repeated_runs_go_from_later_documents(corpus, corpus_rows):
    first, expected = {}, Counter()
    for doc_id, text, *_ in sorted((r for r in corpus_rows if r[0] is not None), key=lambda r: r[0]):
        words = words_of(text)
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), doc_id) < doc_id:
                gone[at : at + 13] = [True] * 13
        rest = b" ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id, len(words), sum(gone), hashlib.sha256(rest).hexdigest()] += 1
    for doc_id, text, *_ in corpus_rows:
        if doc_id is None:
            expected[None, len(words_of(text)), 0, hashlib.sha256(b" ".join(words_of(text))).hexdigest()] += 1
    assert Counter(map(tuple, repeat_digests(corpus, 13).collect())) == expected
    assert sum(k[2] * n for k, n in expected.items()) > 1000


def test_cutting_keeps_other_columns_and_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"a {passage}\n b", 7), (2, f"c\n\n{passage} d  e", 8), (3, None, 9)], "doc_id int, text string, row int")
    found = {r["doc_id"]: (r["text"], r["row"]) for r in remove_repeats(docs, 15).collect()}
    assert found == {1: (f"a {passage}\n b", 7), 2: ("c\n\nd  e", 8), 3: (None, 9)}


def test_near_duplicate_groups_match_all_pairs(corpus, corpus_rows):
    sets = {}
    for doc_id, text, *_ in corpus_rows:
        words = [w.lower() for w in words_of(text)]
        if doc_id is not None:
            sets[doc_id] = frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(map(tuple, [words] if words else []))
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    rows = near_duplicates(corpus, shingle_words=2).collect()
    assert len(rows) == len(corpus_rows)
    for row in rows:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), group[row["doc_id"]])
            assert row["kept"] == (row["doc_id"] == row["component_id"])
        else:
            assert row["component_id"] is None and row["kept"]
    assert len(set(group.values())) < len(group) - 20


def test_a_chain_of_near_copies_is_one_group(spark):
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(30):
        words[i * 6] = f"new{i}"
        rows.append((100 - i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), shingle_words=2)
    assert {r["component_id"] for r in found.collect()} == {71}


def test_packing_round_trip(corpus, corpus_rows, vocabularies):
    from tokenizers import Tokenizer

    path = f"{vocabularies}/word_bpe_49k.json"
    tokenizer, limit = Tokenizer.from_file(path), 512
    expected = Counter()
    for doc_id, text, *_ in corpus_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece in range(0, len(ids), limit):
            part = np.array(ids[piece : piece + limit], dtype="<u4")
            expected[doc_id, piece // limit, piece, len(part), zlib.crc32(part.tobytes())] += 1
    rows = pack_documents(corpus, path, max_tokens=limit).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == expected
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= limit
    assert len(ends) <= 1.1 * sum(ends.values()) / limit + 1


def test_letters_that_composing_splits(vocabularies):
    from tokenizers import Tokenizer

    path = f"{vocabularies}/word_bpe_49k.json"
    words = ["\u0938\u095c\u0915", "\ufb2a\u05dc\u05d5\u05dd", "plain", "\u0938\u095c\u0915,"]
    expected = [np.array(Tokenizer.from_file(path).encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() for w in [*words, " ".join(words)]]
    assert WordTokenizer(path).encode([w.encode() for w in [*words, " ".join(words)]]) == expected


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 70, 400)
    for rule in ("norm", "dot"):
        sequence, _ = best_fit(lengths, (100, 3, 5000), rule)
        assert np.bincount(sequence).max() <= 3
        assert np.bincount(sequence, weights=lengths).max() <= 100
        assert np.bincount(sequence, weights=lengths**2.0).max() <= 5000


def test_best_fit_refuses_what_no_sequence_holds():
    import pytest

    with pytest.raises(ValueError):
        best_fit(np.array([5, 200]), (100, 10, 10_000))


def test_lattice_sums_over_all_segmentations():
    lattice = PieceLattice({"▁": 0.2, "▁a": 0.1, "a": 0.3, "b": 0.2, "ab": 0.2})
    assert math.isclose(math.exp(lattice.log_probability("ab")), 0.2 * 0.3 * 0.2 + 0.2 * 0.2 + 0.1 * 0.2, rel_tol=1e-6)
    assert math.isclose(lattice.log_probability("b" * 3000), math.log(0.2) * 3001, rel_tol=1e-6)


def test_expected_uses_over_all_segmentations():
    pieces = {"▁": 0.2, "▁a": 0.1, "a": 0.3, "b": 0.2, "ab": 0.2}
    lattices = spell(["ab", "b" * 3000, "é"], {p: i for i, p in enumerate(pieces)})
    ways = {("▁", "a", "b"): 0.2 * 0.3 * 0.2, ("▁", "ab"): 0.2 * 0.2, ("▁a", "b"): 0.1 * 0.2}
    expected = [sum(p for way, p in ways.items() if piece in way) / sum(ways.values()) for piece in pieces]
    scores, lengths = np.log([*pieces.values(), 1e-12]), np.array([1, 2, 1, 1, 2, 1])
    assert np.allclose(expected_uses(lattices.slice(0, 1), scores, lengths), [*expected, 0])
    assert np.allclose(expected_uses(lattices.slice(1), scores, lengths), [2, 0, 0, 3000, 0, 1])


def test_pieces_of_long_and_new_words(spark, vocabularies):
    """A piece met only in a word of over 60 letters, and one that no training word has."""
    rows = [(i, f"plain words {i}", "en", False) for i in range(20)] + [(20, "keyboard" * 10, "en", False)]
    rows += [(21, "xkeyboard", "en", True), (22, "government", "en", True), (23, "vngeromten", "en", True), (24, "xdrobaeyk", "en", True)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, held_out boolean")
    found = {r["doc_id"]: r["score"] for r in score_documents(docs, f"{vocabularies}/piece_bpe_32k.model").collect()}
    assert found[22] > found[23] + 5
    assert found[21] > found[24] + 2


def test_every_language_has_word_statistics(spark, vocabularies):
    """Thirty made-up languages, each with a single word of its own."""
    rows = [(i, f"tongue{i % 30} " * 50, f"l{i % 30:02}", False) for i in range(59)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, held_out boolean")
    found = {r["doc_id"]: r["score"] for r in score_documents(docs, f"{vocabularies}/piece_bpe_32k.model").collect()}
    assert min(found.values()) > -10


def test_likelihood_counts_and_base(corpus, corpus_rows, vocabularies):
    held = {i for i in range(300) if i % 5 == 0}
    counts, ends = Counter(), 0
    for doc_id, text, *_ in corpus_rows:
        if doc_id not in held:
            counts.update(w.lower() for w in words_of(text))
            ends += 1
    counts["<end> "] = ends
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter()
    for doc_id, text, *_ in corpus_rows:
        tokens = [*(w.lower() for w in words_of(text)), "<end> "]
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        expected[doc_id, doc_id in held, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 4)] += 1
    docs = corpus.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    rows = score_documents(docs, f"{vocabularies}/piece_bpe_32k.model").collect()
    assert Counter((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in rows) == expected
    assert all(r["score"] < 0 for r in rows)
    known = [r for r in rows if not r["held_out"] and r["n_tokens"] > 50]
    assert sum(r["score"] for r in known) > sum(r["base_score"] for r in known)


def test_text_counts():
    assert measure_text("é# b\nx y\n\nx y\n x y".encode()) == (8, 9, 1, 1, 6, 0)
    assert measure_text(b"") == (0, 0, 0, 0, 0, 0)
    assert measure_text(b"a b c d A") == (5, 5, 0, 0, 0, 1)


def test_quality_keeps_ordinary_texts(corpus, corpus_rows, spark):
    rows = {(r["doc_id"], r["n_words"]): r for r in score_quality(corpus).collect()}
    assert all(rows[r[0], len(words_of(r[1]))]["kept"] for r in corpus_rows[:160])
    assert not any(rows[i, n]["kept"] for i, n in ((200, 0), (201, 0), (202, 0), (203, 1), (204, 40_000)))
    kept = filter_quality(corpus)
    assert kept.columns == corpus.columns and kept.count() == sum(r["kept"] for r in score_quality(corpus).collect())


def test_quality_thresholds_follow_the_group(spark):
    """Symbols are usual in one source and junk in the other."""
    plain, marked = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i} ##" for i in range(80))
    rows = [(i, plain, "en", "prose") for i in range(300)] + [(i, marked, "en", "code") for i in range(300, 600)] + [(600, marked, "en", "prose")]
    found = {r["doc_id"]: r["kept"] for r in score_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert not found.pop(600) and all(found.values())


def test_empty_tables(empty, vocabularies):
    pieces = pack_documents(empty, f"{vocabularies}/word_bpe_49k.json")
    scored = score_documents(empty.withColumn("held_out", F.lit(False)), f"{vocabularies}/piece_bpe_32k.model")
    for result in (repeat_digests(empty), remove_repeats(empty), near_duplicates(empty), pieces, scored, score_quality(empty), filter_quality(empty)):
        assert result.count() == 0


def test_quality_limits_follow_the_spread_of_a_group(spark):
    """Two sources with the same median word length; only one of them varies much."""
    rng = np.random.default_rng(8)
    rows = [("even" if i % 2 else "mixed", " ".join(["w" * (5 if i % 2 else int(size))] * 60)) for i, size in enumerate(rng.integers(3, 8, 600))]
    measured = spark.createDataFrame(rows, "source string, text string").select(F.lit("en").alias("lang"), "source", text_measures(F.col("text")).alias("measures"))
    limits = {r["source"]: r["limits"]["word_length"] for r in group_thresholds(measured).collect()}
    assert tuple(limits["even"]) == (4.0, 6.0)
    assert limits["mixed"]["low"] < 0 and limits["mixed"]["high"] > 12


def test_mixing_counts_the_words_of_a_text(spark):
    texts = [" a ", "b c\n", "", None, "\t"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string")
    assert [r["tokens"] for r in mixing_probabilities(docs).orderBy("doc_id").collect()] == [1, 2, 1, 1, 1]
