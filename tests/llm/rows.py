"""Small made-up documents with the irregularities that crawled tables have."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Extra columns whose names the operators also use inside.
CLASHING = ("key", "words", "size", "part", "fingerprint", "score", "shard")
SCHEMA = "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in CLASHING)
WORDS = {
    "en": "the river runs past old stone houses where people sell bread and warm tea every morning".split(),
    "de": "der Fluss fließt an alten Häusern vorbei wo Leute jeden Morgen Brot und warmen Tee verkaufen".split(),
}


def invented(seed: int, words: int, lang: str = "en") -> str:
    """Random prose of a few known words, numbered now and then so that shingles differ."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + (f"{pick.randrange(999)}" if pick.random() < 0.3 else "") for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    long = invented(7, 30_000)
    return [
        (1, invented(1, 80)),
        (2, invented(2, 80)),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, invented(1, 80)),  # a copy of 1
        (7, long),
        (8, "One."),
        (9, "Ünïcödé ẞ 漢字 \U0001f600 " * 5),
        (10, "!!! ... ???"),
        (2, invented(2, 80)),  # a repeated row
        (None, invented(3, 12)),
        (None, None),
    ]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], lang: str | None = "en") -> DataFrame:
    return spark.createDataFrame([(i, text, lang, *["x"] * len(CLASHING)) for i, text in texts], SCHEMA)
