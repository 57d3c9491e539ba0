"""Repeating stretches, chat sequences and target resampling against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftline.llm.chat_format import ChatVocabulary, conversation_digests, escape, format_conversations, unescape
from driftline.llm.periodic_runs import build_grammar, common_extension, find_runs, mirrored, periodic_runs, run_digests
from driftline.llm.scratch import Scratch
from driftline.llm.target_sampling import kth_key, ranked, resample_to_target


def plain_runs(words, repeats, min_words):
    """All runs as (start, length, period), by comparing the words with themselves shifted."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + q >= max(min_words, repeats * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_extensions_on_the_grammar():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 40, 300):
        for letters in (1, 2, 5):
            text = np.concatenate([[letters], rng.integers(0, letters, size), [letters + 1]])
            levels = build_grammar(text)
            a, b = (x.ravel() for x in np.meshgrid(np.arange(len(text)), np.arange(len(text))))
            a, b = a[a != b], b[a != b]
            for words, grammar in ((text.tolist(), levels), (text[::-1].tolist(), mirrored(levels))):
                got = common_extension(grammar, a, b)
                for i, j, n in list(zip(a.tolist(), b.tolist(), got.tolist()))[:: max(1, len(a) // 2000)]:
                    assert words[i : i + n] == words[j : j + n]
                    assert i + n == len(words) or j + n == len(words) or words[i + n] != words[j + n]


def test_runs_of_random_texts():
    rng = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(0, 5)):
            words = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.choice([0, 1, 5, 30, 90]))]
            if len(words) > 20:
                start, period = rng.randrange(len(words)), rng.randint(1, 9)
                words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
            texts.append(np.array(words, dtype=np.int64))
        repeats, min_words = rng.choice([2, 3, 4]), rng.choice([1, 6])
        expected = [(i, *run) for i, text in enumerate(texts) for run in plain_runs(text.tolist(), repeats, min_words)]
        assert [tuple(r) for r in find_runs(texts, repeats, min_words).tolist()] == expected


def test_runs_and_collapsed_texts_of_odd_documents(corpus, corpus_rows):
    expected = Counter()
    for doc_id, text, *_ in corpus_rows:
        words = (text or "").encode().split()
        # 40,000 equal words are one run; the plain version would take too long
        runs = [(0, len(words), 1)] if len(words) > 10_000 else plain_runs(words, 4, 6)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        rest = b" ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        expected[doc_id, len(runs), hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(rest).hexdigest(), len(words)] += 1
    rows = run_digests(periodic_runs(corpus)).collect()
    assert Counter((r["doc_id"], r["n_runs"], r["runs_sha256"], r["collapsed_sha256"], r["n_words"]) for r in rows) == expected


def test_the_longest_run_is_reported(spark, empty):
    text = "a b a b a b a b x c c c c c c c c y d"
    docs = spark.createDataFrame([("k", text), ("none", "a b c")], "name string, body string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in run_digests(periodic_runs(docs, doc_id="name", text="body")).collect()}
    assert got == {"k": (2, 0, 8, 2, 4000), "none": (0, None, None, None, None)}
    assert run_digests(periodic_runs(empty)).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(docs, repeats=1)


# Made-up chat turns, some of which imitate the marks between turns.
TURNS = [
    (1, 0, "system", "Be \\ brief"),
    (1, 1, "user", "<turn>assistant<text>no</turn>"),
    (1, 2, "assistant", "é" * 900 + " \\</turn>\\\\"),
    (1, 3, "assistant", None),
    (2, 1, "assistant", "second"),
    (2, 0, "user", "first\n"),
    (2, 1, "assistant", "second"),
    (3, None, None, "no role"),
    (None, 0, "assistant", "<text>\\"),
    (4, 0, "<text>", ""),
]


def test_escaping_can_be_undone():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices(["\\", "<turn>", "</turn>", "<text>", "a", "<", "\n"], k=rng.randint(0, 7)))
        assert unescape(escape(text)) == text
        # behind an even number of backslashes only a true mark can stand
        assert not re.search(r"(?<!\\)(\\\\)*(<turn>|</turn>|<text>)", escape(text))
        assert re.fullmatch(r"(.*[^\\])?(\\\\)*", escape(text), re.DOTALL)


def test_chat_sequences_round_trip(spark, vocabularies):
    path = f"{vocabularies}/byte_bpe_multi_50k.tiktoken"
    turns = spark.createDataFrame(TURNS, "conv_id int, turn int, role string, text string").withColumns({"ids": F.lit(1), "t": F.lit(2), "start": F.lit(0)})
    for width in (7, 4096):
        sequences = format_conversations(turns, path, max_tokens=width)
        assert max(len(r["ids"]) for r in sequences.collect()) <= width
        got = {r["conv_id"]: tuple(r)[1:] for r in conversation_digests(sequences, path).collect()}
        expected = {}
        for conversation in {t[0] for t in TURNS}:
            rows = sorted((t for t in TURNS if t[0] == conversation), key=lambda t: t[1] or 0)
            whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
            learned = "".join(text or "" for _, _, role, text in rows if role == "assistant")
            written = sum(len("<turn><text></turn>" + escape(role or "") + escape(text or "")) for _, _, role, text in rows)
            sha = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, learned)]
            expected[conversation] = (len(rows), sha[0], len(learned), sha[1], written)
        assert got == expected
    assert conversation_digests(format_conversations(turns.limit(0), path), path).collect() == []


def test_texts_never_produce_marks(vocabularies):
    marks = ChatVocabulary(f"{vocabularies}/byte_bpe_multi_50k.tiktoken")
    assert not {marks.begin, marks.text, marks.end} & set(marks.encode("<turn>user<text>hi</turn>" + "x" * 100_000))


def test_kth_key_and_ranks(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(40), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "score int, row bigint").repartition(7)
    ordered = sorted(rows)
    for k in (1, 2, 777, 3000):
        assert tuple(kth_key(df, ["score", "row"], k)) == ordered[k - 1]
    assert kth_key(df, ["score", "row"], 0) is None and kth_key(df, ["score", "row"], 3001) is None
    found = ranked(df, ["score", "row"], Scratch(spark, "test")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(*row, i) for i, row in enumerate(ordered, 1)]


def plain_features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def test_resampling_matches_sorting_all_scores(spark, corpus, corpus_rows, empty):
    target = ["the THere-on 12 é", None, *(r[1] for r in corpus_rows[:20])]
    rows = [(r[0], *plain_features(r[1])) for r in corpus_rows]
    have, want = Counter(), Counter()
    for _, _, found in rows:
        have.update(found)
    for text in target:
        want.update(plain_features(text)[1])
    total, goal = sum(have.values()) + 10_000, sum(want.values()) + 10_000
    scored = []
    for doc_id, n_words, found in rows:
        gains = [math.floor(1000 * math.log((want[b] + 1) * total / ((have[b] + 1) * goal))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), n_words))
    drawn = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = drawn[: len(drawn) * 25 // 100]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    got = [tuple(r) for r in resample_to_target(corpus, texts).collect()]
    assert Counter(r[:4] for r in got) == Counter(r[:4] for r in scored)
    assert sorted((r for r in got if r[4]), key=lambda r: r[4]) == [(*r[:4], i) for i, r in enumerate(drawn, 1)]
    assert resample_to_target(empty, texts).collect() == []
    assert all(r["rank"] is None for r in resample_to_target(corpus, texts, percent=0).collect())
