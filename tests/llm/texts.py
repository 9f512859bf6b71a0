"""Made-up texts and plain reference versions shared by the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Rows that every operator must take: nulls, empty texts, ties, repeated rows, odd characters, a long text.
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "..."), (904, "Tie one"), (905, "tie  one"), (906, "é ß 漢字 😀"),
       (907, "long " * 30_000), (None, "no id"), (908, "twice the same row"), (908, "twice the same row")]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def sentences(seed: int, n: int, size: int = 60) -> list[str]:
    """``n`` random texts of about ``size`` invented words."""
    chance = random.Random(seed)
    return [" ".join(f"{chance.choice('bcdfg')}{chance.choice('aeiou')}{chance.choice('lmnrst')}{chance.randrange(50)}"
                     for _ in range(size)) for _ in range(n)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1.5, 7) for r in rows],
                                 "doc_id long, text string, key string, score double, n long")
