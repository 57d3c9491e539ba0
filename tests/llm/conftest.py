import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {"en": ["th", "er", "on", "an", "re", "he", "in", "ed"], "fr": ["é", "eau", "que", "ou", "ai", "le", "tre", "ç"]}


def make_words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus_rows():
    """Made-up documents with copies, near copies, shared passages and odd texts."""
    rng, rows = random.Random(5), []
    passage = make_words(rng, "en", 60)
    for i in range(160):
        lang = "fr" if i % 3 == 0 else "en"
        words = make_words(rng, lang, rng.randint(55, 160))
        if i % 10 == 1:
            words[20:20] = passage
        if i % 10 == 2:
            words = rows[-1][1].split(" ")
            words[rng.randrange(len(words))] = "changed"
        if i % 10 == 3 and rows[-2][1]:
            words = rows[-2][1].split(" ")
        rows.append((i, " ".join(words), lang, f"s{i % 4}", 0))
    rows += [
        (200, None, "en", None, None),
        (201, "", None, "s1", 0),
        (202, " \n\t ", "en", "s1", 4),
        (203, "One", "en", "s1", 3),
        (204, "ab " * 40_000, "en", "s1", 120_000),
        (205, "12 34   --", None, None, 9),
        (5, rows[5][1], rows[5][2], rows[5][3], 0),
        (None, rows[7][1], "en", "s3", 0),
        (None, None, None, None, None),
    ]
    return rows


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    """The rows with more columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(corpus_rows, SCHEMA)
    return df.withColumns({"row": F.lit(1), "kept": F.lit("x"), "measures": F.lit(2), "runs": F.lit(3), "word": F.lit("w"), "id": F.lit(9)})


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
