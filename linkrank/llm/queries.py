"""Each operator applied to its whole table, with a digest of what it made."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import filter_audit, languages, mixing, preferences, quality, urls
from linkrank.llm.alignment import aligned
from linkrank.llm.exact_duplicates import exact_duplicates
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.packing import packed
from linkrank.llm.secrets import secrets
from linkrank.llm.shuffling import shuffled
from linkrank.llm.storage import documents, saved
from linkrank.llm.tokens import pieces

#: Vocabulary file for packing, looked up in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Files of the two tokenizers that are aligned, in the same folder.
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Rules for urls: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of all documents, by their ids, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure on each document, its probability of being good, and whether it stays.

    Documents of under ten words, or with over a fifth of their words in repeated passages, fail outright.
    """
    measures = saved(quality.measured(documents(spark, folder).select("doc_id", "text", "source"), "m").drop("text"))
    counts = quality.counted(measures, "m", F.col("source"))
    silenced = quality.misfires(counts)
    probability = quality.probability(quality.heard(quality.votes("m"), F.col("silent")), quality.fit(counts, silenced))
    failed = F.expr("m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words")
    return measures.join(silenced, "source", "left").select(
        "doc_id",
        *(f"m.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (probability >= 0.5)).alias("kept"),
        probability.alias("probability"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z; the largest id of each stays."""
    found = exact_duplicates(documents(spark, folder), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles; the smallest id of each is kept."""
    return near_duplicates(documents(spark, folder), words=3, percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of at most 2048."""
    cut = pieces(documents(spark, folder), vocabulary_path(), length=2048, end_id=0)
    cut = saved(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed(cut, length=2048).withColumnRenamed("id", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, with each source's size and target."""
    sources = F.array("source")
    sized = saved(documents(spark, folder).select(F.col("doc_id").alias("id"), mixing.n_words(F.col("text")).alias("size"), sources.alias("sources")))
    sizes = {r[0][0]: r[1] for r in sized.groupBy("sources").agg(F.sum("size")).collect()}
    goals = mixing.targets(sizes, (3, 1, 2), share=1.5, most=2)
    chosen = mixing.plan(sized, goals, most=2)
    rows = spark.createDataFrame([([s], sizes[s], goals[s]) for s in sizes], "sources array<string>, source_size long, target double")
    taken = mixing.copies(sized, chosen, F.col("sources"), id_col="id")
    return taken.join(F.broadcast(rows), "sources").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where a full shuffle puts each document among 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffled(documents(spark, folder), 16).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Likely secrets in each document: counts by known form, and all spans."""
    found = secrets(documents(spark, folder))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the rest is held out for measuring."""
    docs = documents(spark, folder)
    known = languages.dictionaries(docs.where(~held_out()))
    found = languages.identified(docs, known)
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "reliable")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the url of each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judged(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from the labels of three quarters of them; the rest is held out for measuring."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = preferences.scored(docs, preferences.learned(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= preferences.BORDER).cast("int").alias("predicted"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document."""
    found, _ = aligned(documents(spark, folder), vocabulary_path(BYTE_TOKENIZER), vocabulary_path(PIECE_TOKENIZER))
    return found


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language, in all orders in which they could run.

    A: under 100 words; B: under 80% of the words differ; C: over 10% capitals; D: has a symbol;
    E: has the text of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, quality.SPACE), "").alias("words"))
    n_words = F.size("words")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    seen = saved(
        rows.select(
            "doc_id",
            "lang",
            F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
            (n_words < 100).alias("short"),
            (100 * F.size(F.array_distinct("words")) < 80 * n_words).alias("repeating"),
            (100 * capitals > 10 * F.length("text")).alias("loud"),
            F.col("text").rlike("[#$%&*|]").alias("symbols"),
        )
    )
    first = filter_audit.first_of_equal_texts(seen, id_col="doc_id", digest_col="digest").withColumn("first", F.lit(True))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic")
    failed = {"A": F.col("short"), "B": F.col("repeating"), "C": F.col("loud"), "D": F.col("symbols"), "E": F.col("first").isNull()}
    rows = seen.join(first, ["doc_id", "digest"], "left").join(labels, "doc_id", "left")
    return filter_audit.audited(rows, failed, part=F.col("lang"), good=F.col("quality") == 1, toxic=F.col("toxic") == 1)
