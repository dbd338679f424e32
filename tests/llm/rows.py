"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty, blank, one-word, repeated, accented and very long texts."""
    rng = random.Random(seed)
    long = prose(rng, 20_000)
    plain = [prose(rng, rng.randint(5, 300)) for _ in range(30)]
    return [None, "", " \n\t ", "one", "one", "ééé ñ 漢字 😀", long, long, *plain, plain[0], plain[1] + " end", *plain[:3]]


def documents(spark, texts, extra: str | None = None):
    """The texts as a documents table, ids from 0; ``extra`` adds a column of that name."""
    rows = [(i, t, ["en", "de", None][i % 3], "src0" if i % 3 else f"src{i % 7}", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", f"'x' AS `{extra}`") if extra else df
