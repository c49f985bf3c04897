"""Weak supervision of text quality, with DataFrame operations only.

Rules look at a document and vote good, vote bad or abstain. No rule is trusted: how often each
is right on good and on bad documents is estimated from the votes alone, by expectation
maximisation, and a document's probability of being good follows from all its votes together.

Votes alone cannot tell junk that only one rule sees from clean text that this rule is wrong about.
Rules therefore abstain on text they are not made for, and in sources where they misfire: where a rule
calls most documents bad and no other rule agrees, it measures what the source is, not what is junk.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Tags, ends of statements and blocks, calls, member access and assignments.
CODE = r"</?[A-Za-z!][^<>]*>|[;{}][\x20\t\r]*(?:\n|$)|(?<=\w)(?:\(|->|::)| [-+*/|&]?= "
#: Characters of scripts written without spaces: Thai to Burmese, Khmer, Chinese and Japanese with their punctuation.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF\x{20000}-\x{3FFFF}]+"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Votes bad if ``bad`` holds, else good if ``good`` holds, else not at all. Both are SQL over the measures."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", "n_units >= 40", "n_words < 1"),
    Rule("symbols", "100 * n_symbols <= 2 * n_units", "100 * n_symbols > 20 * n_units and 4 * n_code <= n_symbols"),
    Rule("capitals", "100 * n_capitals <= 10 * word_chars", "100 * n_capitals > 45 * word_chars"),
    Rule("exclamations", "100 * n_exclamations <= 2 * n_units", "100 * n_exclamations > 50 * n_units"),
    Rule("passages", "100 * n_repeat_words <= 5 * n_words", "100 * n_repeat_words > 90 * n_words"),
    Rule("stutter", "100 * n_stutters <= 3 * n_words", "100 * n_stutters > 20 * n_words"),
    Rule("lines", "10 * n_dup_lines <= n_lines", "10 * n_dup_lines > 6 * n_lines"),
    Rule("word length", "word_chars between 3 * n_words and 12 * n_words", "word_chars < 2 * n_words or word_chars - n_unspaced > 30 * n_units"),
)

#: The rules are written to be sure when they say bad: about this share of good documents gets a bad vote from a rule.
FALSE_ALARMS = 0.0005
#: That share counts as if it had been seen on so many times the documents at hand.
PRIOR = 10
#: A rule misfires in a source if more than half its votes there, and so many more, are bad ones that no other rule shares.
FEW = 20


@dataclass(frozen=True)
class Model:
    """The share of good documents, and how often each rule that votes says good on good and on bad ones."""

    share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]


#: Where the estimate starts: most documents are good, and a rule's word is worth something.
START = Model(0.9, (1 - FALSE_ALARMS,) * len(RULES), (0.6,) * len(RULES))


def _free_name(docs: DataFrame, name: str) -> str:
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def measured(docs: DataFrame, name: str, text_col: str = "text") -> DataFrame:
    """Add a struct column ``name`` with the measures of each whole text that the rules look at.

    Words are runs of characters other than space and 0x09-0x0D. n_repeat_words counts the words
    inside five-word windows that occur twice or more in the text. n_units are words, where two characters
    of a script without spaces count as one more. n_code is 0 for texts with few symbols.
    """
    of = lambda field: F.col(name)[field]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn(name, F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")))
    chars = F.length(F.array_join(of("words"), ""))
    without = lambda pattern: F.length(of("text")) - F.length(F.regexp_replace(of("text"), pattern, ""))
    # Both are dear and mostly zero or not needed: texts of ASCII have no such script, and code matters where symbols abound.
    unspaced = F.when(F.length(of("text")) == F.octet_length(of("text")), 0).otherwise(without(UNSPACED))
    code = F.when(10 * without(SYMBOL) > F.size(of("words")), F.regexp_count(of("text"), F.lit(CODE))).otherwise(0)
    docs = docs.withColumn(
        name,
        F.struct(
            F.transform(of("words"), lambda w: F.xxhash64(w)).alias("words"),
            F.size(of("words")).cast("long").alias("n_words"),
            chars.cast("long").alias("word_chars"),
            unspaced.cast("long").alias("n_unspaced"),
            code.cast("long").alias("n_code"),
            F.size(of("lines")).cast("long").alias("n_lines"),
            (F.size(of("lines")) - F.size(F.array_distinct(of("lines")))).cast("long").alias("n_dup_lines"),
            *(
                without(pattern).cast("long").alias(count)
                for count, pattern in (("n_symbols", SYMBOL), ("n_capitals", r"\p{Lu}+"), ("n_exclamations", "!"))
            ),
        ),
    )
    kept = ("n_words", "word_chars", "n_unspaced", "n_code", "n_lines", "n_dup_lines", "n_symbols", "n_capitals", "n_exclamations")
    hashes = of("words")
    windows = F.when(
        of("n_words") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda at: F.xxhash64(F.slice(hashes, at, WINDOW))),
    )
    docs = docs.withColumn(
        name,
        F.struct(
            *(of(k).alias(k) for k in kept),
            F.size(F.filter(hashes, lambda w, at: w == F.get(hashes, at - 1))).cast("long").alias("n_stutters"),
            windows.alias("windows"),
        ),
    )
    # Where each window that occurs again begins, in order: it covers five words, or those up to the next one.
    place = F.transform(of("windows"), lambda w, at: F.struct(w.alias("w"), at.alias("at")))
    placed = F.sort_array(place)
    same = lambda p, at, by: p["w"] == F.get(F.col(name)["placed"], at + by)["w"]
    docs = docs.withColumn(
        name,
        F.struct(
            *(of(k).alias(k) for k in (*kept, "n_stutters")),
            F.when(F.size(F.array_distinct(of("windows"))) < F.size(of("windows")), placed).alias("placed"),
        ),
    )
    again = F.filter(of("placed"), lambda p, at: F.coalesce(same(p, at, -1), F.lit(False)) | F.coalesce(same(p, at, 1), F.lit(False)))
    docs = docs.withColumn(name, F.struct(*(of(k).alias(k) for k in (*kept, "n_stutters")), F.array_sort(F.transform(again, lambda p: p["at"])).alias("again")))
    starts = of("again")
    covered = F.transform(starts, lambda p, at: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, at + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    units = of("n_words") + F.shiftright(of("n_unspaced"), 1)
    result = F.struct(*(of(k).alias(k) for k in (*kept, "n_stutters")), units.alias("n_units"), F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))
    # A later filter on a generated column is not merged into the expressions above, so they run once.
    return docs.withColumn(name, F.explode(F.array(result)))


def votes(name: str) -> Column:
    """One of 1 (good), -1 (bad) and 0 (abstains) per rule, from the measures in column ``name``."""

    def vote(rule: Rule) -> Column:
        return F.expr(f"case when {_scoped(rule.bad, name)} then -1 when {_scoped(rule.good, name)} then 1 else 0 end")

    return F.array(*(vote(rule) for rule in RULES))


def _scoped(condition: str, name: str) -> str:
    return " ".join(f"`{name}`.{word}" if word.startswith(("n_", "word_")) else word for word in condition.split())


def probability(cast: Column, model: Model) -> Column:
    """The probability that a document with these votes is good."""
    def weight(k: int) -> Column:
        good, bad = model.on_good[k], model.on_bad[k]
        return F.when(cast[k] == 1, log(good / bad)).when(cast[k] == -1, log((1 - good) / (1 - bad))).otherwise(0.0)

    odds = reduce(add, (weight(k) for k in range(len(RULES))), F.lit(log(model.share / (1 - model.share))))
    return 1 / (1 + F.exp(-odds))


def counted(measures: DataFrame, name: str, source: Column) -> DataFrame:
    """The number of rows for each source and pattern of votes; column ``name`` has the measures."""
    return saved(measures.groupBy(source.alias("source"), votes(name).alias("votes")).agg(F.count("*").alias("n")))


def misfires(counts: DataFrame) -> DataFrame:
    """Sources in which rules misfire, with an array ``silent`` that is true for these rules. Rows without a source have none."""
    v = F.col("votes")
    alone = F.size(F.filter(v, lambda vote: vote == -1)) == 1
    rows = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    silent = F.array(*(2 * rows(alone & (v[k] == -1)) > rows(v[k] != 0) + FEW for k in range(len(RULES))))
    return saved(counts.where("source is not null").groupBy("source").agg(silent.alias("silent")).where(F.array_contains("silent", True)))


def heard(cast: Column, silent: Column) -> Column:
    """The votes without those of silent rules; all of them where ``silent`` is null."""
    return F.array(*(F.when(silent[k], 0).otherwise(cast[k]) for k in range(len(RULES))))


def fit(counts: DataFrame, silenced: DataFrame, *, rounds: int = 40, tolerance: float = 3e-3) -> Model:
    """Estimate the model from ``counted`` votes, without those of rules that misfire in a source.

    Rows are first summed up by their pattern of votes, of which there are at most 3 to the power
    of the number of rules; each round is one aggregate over that table. No rows give START.
    """
    patterns = counts.join(silenced, "source", "left").groupBy(heard(F.col("votes"), F.col("silent")).alias("votes"))
    patterns = saved(patterns.agg(F.sum("n").alias("n")).coalesce(1))
    model, v = START, F.col("votes")
    for _ in range(rounds):
        good = F.col("good")
        sums = [F.sum("n"), F.sum(good)]
        for k in range(len(RULES)):
            for part in (good, F.col("n") - good):
                sums += [F.sum(F.when(v[k] == 1, part).otherwise(0.0)), F.sum(F.when(v[k] != 0, part).otherwise(0.0))]
        total, all_good, *rest = patterns.withColumn("good", F.col("n") * probability(v, model)).agg(*(x.alias(f"s{i}") for i, x in enumerate(sums))).first()
        if not total:
            return START
        # Made-up votes keep every estimate away from 0 and 1: many on good documents, two on bad ones.
        made_up = ((1 - FALSE_ALARMS, PRIOR * total), (0.6, 2)) * len(RULES)
        rates = [(yes + rate * n) / (cast + n) for yes, cast, (rate, n) in zip(rest[::2], rest[1::2], made_up)]
        new = Model(min(0.999, max(0.001, all_good / total)), tuple(rates[::2]), tuple(rates[1::2]))
        moved = max(abs(a - b) for a, b in zip((new.share, *rates), (model.share, *(x for pair in zip(model.on_good, model.on_bad) for x in pair))))
        model = new
        if moved < tolerance:
            break
    return model


def good_documents(docs: DataFrame, *, least: float = 0.5, text_col: str = "text", source_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose probability of being good is ``least`` or more, unchanged.

    The text is measured once for the estimate and once for the filter, which moves no text between
    machines. Null and empty texts are judged like any text without words. Extra columns are kept.
    With ``source_col``, rules that misfire in a source abstain there.
    """
    name, found = _free_name(docs, "measures"), _free_name(docs, "misfires")
    source = F.col(source_col) if source_col else F.lit(None).cast("string")
    counts = counted(measured(docs.select(F.col(text_col).alias("text"), source.alias("source")), "m"), "m", F.col("source"))
    silenced = misfires(counts)
    model = fit(counts, silenced)
    rows = measured(docs, name, text_col).join(silenced.select(F.struct("source", "silent").alias(found)), source == F.col(found)["source"], "left")
    return rows.where(probability(heard(votes(name), F.col(found)["silent"]), model) >= least).select(docs.columns)
