"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60, line: int = 12) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choice(["ka", "lo", "mi", "ter", "san", "du", "é", "ß"]) for _ in range(rng.randint(1, 4)))
            for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) + "." for i in range(0, words, line))


def odd_texts() -> list[str | None]:
    """Missing, empty, blank, repeated and very long texts, and unusual characters."""
    return [None, "", "   \n\t ", "one", prose(1), prose(1), prose(2) + " extra words", "a\x00b \x1c c  d   e \n\n f ",
            "no break 中文字 😀😀   end ", "x" * 70_000, " ".join(["again"] * 5_000), "it's WE'll 12345 !!! ..\r\n"]


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None,
              source: str | None = "site") -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in zip(ids, texts)], SCHEMA)
