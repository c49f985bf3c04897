"""Language identification by compression: a text is in the language whose words compress it best."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The dictionaries are made from at most so many different labelled texts of each language, and so many characters from the middle of each.
SAMPLE_ROWS, SAMPLE_CHARS = 200, 4_000
#: Long texts are compressed in blocks of this many bytes, as later text would else be found in earlier text.
BLOCK = 2_000
LEVEL = 3
#: A close decision is taken again at this level, which also finds matches of three bytes.
FINE_LEVEL = 19
#: The best language is called reliable if it saves at least this share of the second best's bytes.
MARGIN = 0.01
UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def dictionaries(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> dict[str, bytes]:
    """One raw-content dictionary for each language, from a bounded sample drawn by a seeded hash of the text.

    Equal texts count once. The hashes are drawn first, so only texts of the sample are moved between machines.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    texts = texts.where(F.col("lang").isNotNull() & (F.length("text") > 0)).withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    order = Window.partitionBy("lang").orderBy("draw")
    drawn = texts.select("lang", "draw").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_ROWS)
    middle = F.greatest(F.lit(0), F.length("text") - SAMPLE_CHARS)
    excerpt = F.substring("text", F.shiftright(middle, 1) + 1, F.lit(SAMPLE_CHARS))
    sample = texts.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "rank").agg(F.min(excerpt).alias("text"))
    parts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["rank"])):
        parts.setdefault(row["lang"], []).append(row["text"])
    return {lang: _prepared("\n".join(texts)) for lang, texts in parts.items()}


def _prepared(text: str) -> bytes:
    """Lower-case words of letters between single spaces."""
    return (" " + NO_LETTERS.sub(" ", text.lower()).strip() + " ").encode()


def identified(docs: DataFrame, known: Mapping[str, bytes], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text: id, lang, score (0 to 1) and reliable.

    The score is the share of bytes saved against the second best language, times ten, at most 1. A narrow
    margin makes ``reliable`` false. Null texts, texts without a letter and all texts when no language is
    known are "und" with score 0. Ties go to the first language by name. Only the id and text are read.
    """
    known = dict(sorted(known.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compressors(level: int) -> dict[str, zstandard.ZstdCompressor]:
            made = {}
            for lang, content in known.items():
                data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                data.precompute_compress(level=level)
                made[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False)
            return made

        def smallest(blocks: list[bytes], by: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
            sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in by.items()}
            best = min(sizes, key=sizes.get)
            second = min((n for lang, n in sizes.items() if lang != best), default=2 * sizes[best])
            return best, 1 - sizes[best] / second

        quick, fine = compressors(LEVEL), compressors(FINE_LEVEL)

        def judge(text: str | None) -> tuple[str, float, bool]:
            if not text or not known or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            data = _prepared(text)
            blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
            best, saving = smallest(blocks, quick)
            if saving < 5 * MARGIN:
                best, saving = smallest(blocks, fine)
            return best, min(1.0, 10 * saving), saving >= MARGIN

        for batch in batches:
            lang, score, reliable = zip(*(judge(x.as_py()) for x in batch.column("text"))) if len(batch) else ((), (), ())
            columns = [batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(reliable, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "score", "reliable"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, lang string, score double, reliable boolean")
    return found.withColumnRenamed("id", id_col)
