"""Small corpora for tests, written as the tables that queries read."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["ore", "tin", "lead", "Zinc", "öl", "iron,"]) + draw.choice(["", "s", "ly", "er."]) + draw.choice("abcdefgh") for _ in range(n))


#: Made up for tests: nothing, white space of all kinds, control strings of tokenizers, scripts, marks and copies.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    " a  b ",
    "tab\tand\u00a0no-break and\u3000wide",
    "end \u180e of   line\r\n\r\n x",
    "▁ lower ▁one eighth",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "\u0000 null",
    "é ́x ﬁ ① 漢字かな ไทย عربي 🙂🙂 👩‍👩‍👧",
    "don't I'LL we've 's 12,345.67 ### $$ x=y; {z}",
    "A A A A A A",
    "A A A A A A",
    "a a a a a a",
]


def write_documents(spark: SparkSession, folder: Path, texts: list[str | None], langs: list[str | None] = ("en", "de", None)) -> list[tuple]:
    """Write texts as the table of documents, with ids from 0; returns its rows."""
    rows = [(k, text, langs[k % len(langs)], f"s{k % 3}", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return rows


def write_labels(spark: SparkSession, folder: Path, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
