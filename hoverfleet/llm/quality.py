"""Rule-based quality filter for documents.

A table of thresholds over measured ratios is compiled into one Boolean column, so that adding a
rule changes data, not code. All measures are built-in column expressions over one pass of the
text: no user functions, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.tables import read_table, words_of

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for on was with be as by this are at from "
    "de la le et les des en un du une que est pour dans qui sur au pas par avec "
    "der die und den von zu das mit sich auf für ist nicht im dem eine ein als "
    "el y los se del por las no con su para al es lo"
).split()

SYMBOLS = "#*$%&|<>"


class Threshold(NamedTuple):
    """A document passes if ``least <= measure <= most``; None leaves that side open."""

    measure: str
    least: float | None = None
    most: float | None = None


#: What prose keeps to: words of ordinary length, few symbols, function words, few repeated lines.
THRESHOLDS = (
    Threshold("mean_word_chars", 2.5, 12.0),
    Threshold("symbol_ratio", None, 0.1),
    Threshold("stop_words", 2, None),
    Threshold("dup_line_ratio", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``m`` of counts over each whole text (null counts as empty).

    n_words; word_chars: code points in words; n_symbols: characters of ``SYMBOLS``; n_lines: lines
    with a word; n_dup_lines: those equal to an earlier one; n_repeat_words: words that lie in a
    three-word window which occurs more than once; n_stop_words: different stop words present.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    # Columns live in structs of one name, so that a caller's own columns cannot clash with them.
    split = docs.withColumn("m", F.struct(
        words_of(own).alias("words"),
        F.filter(F.split(own, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.length(F.regexp_replace(own, "[^#*$%&|<>]+", "")).alias("symbols"),
    ))
    hashed = split.withColumn("m", F.struct(
        F.size("m.words").alias("n"), F.col("m.symbols").alias("symbols"),
        F.length(F.array_join("m.words", "")).alias("chars"),
        F.size("m.lines").alias("lines"), F.size(F.array_distinct("m.lines")).alias("own_lines"),
        F.size(F.array_intersect("m.words", F.lit(STOP_WORDS))).alias("stops"),
        F.transform("m.words", lambda w: F.xxhash64(w)).alias("hashes"),
    ))
    # A window's key holds its hash above and its position below, so one primitive sort brings
    # equal windows together and keeps where they stood.
    bits = F.length(F.bin(F.col("m.n").cast("long")))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits.cast("int")) - 1
    keyed = _with_keys(hashed, F.when(F.col("m.n") >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("m.n") - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get("m.hashes", i), F.get("m.hashes", i + 1), F.get("m.hashes", i + 2))
        .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")),
    ))))
    same = lambda a, b: (a.bitwiseXOR(b).bitwiseAND(F.bitwise_not(low))) == 0
    twice = F.sort_array(F.transform(
        F.filter("m.keys", lambda k, i: F.coalesce(same(k, F.get("m.keys", i - 1)), F.lit(False))
                 | F.coalesce(same(k, F.get("m.keys", i + 1)), F.lit(False))),
        lambda k: k.bitwiseAND(low),
    ))
    marked = _with_keys(keyed, F.coalesce(twice, F.array().cast("array<bigint>")))
    # Each repeated window adds the words that the window before it has not covered.
    covered = F.aggregate(
        F.transform("m.keys", lambda p, i: F.least(F.coalesce(p - F.get("m.keys", i - 1), F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda a, x: a + x,
    )
    long = lambda name: F.col(f"m.{name}").cast("long")
    return marked.withColumn("m", F.struct(
        long("n").alias("n_words"), long("chars").alias("word_chars"), long("symbols").alias("n_symbols"),
        long("lines").alias("n_lines"), (long("lines") - long("own_lines")).alias("n_dup_lines"),
        covered.alias("n_repeat_words"), long("stops").alias("n_stop_words"),
    ))


def _with_keys(docs: DataFrame, keys: Column) -> DataFrame:
    """``docs`` whose struct ``m`` keeps its counts and gets ``keys``."""
    names = ("n", "symbols", "chars", "lines", "own_lines", "stops")
    return docs.withColumn("m", F.struct(*[F.col(f"m.{name}").alias(name) for name in names], keys.alias("keys")))


def measures() -> dict[str, Column]:
    """The ratios that thresholds can name, from the counts of ``measure_text``."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("m.n_words"), F.lit(1))
    return {
        "n_words": F.col("m.n_words"),
        "mean_word_chars": per_word("m.word_chars"),
        "symbol_ratio": per_word("m.n_symbols"),
        "stop_words": F.col("m.n_stop_words"),
        "dup_line_ratio": F.col("m.n_dup_lines") / F.greatest(F.col("m.n_lines"), F.lit(1)),
        "repeat_ratio": per_word("m.n_repeat_words"),
    }


def compile_thresholds(rules: Sequence[Threshold]) -> Column:
    """One Boolean column that is true where every rule holds."""
    known = measures()
    sides = [known[r.measure] >= r.least for r in rules if r.least is not None]
    sides += [known[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, sides, F.lit(True))


def judge_quality(docs: DataFrame, rules: Sequence[Threshold] = THRESHOLDS, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: the counts of ``measure_text``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word windows.
    ``kept``: not ``base_failed`` and within every threshold. A null, empty or blank text has no
    words and fails. Repeated rows are judged alike; other columns pass through, and one named
    ``quality`` is replaced.
    """
    n, repeated = F.col("m.n_words"), F.col("m.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
    own = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    verdict = F.struct("m.*", failed.alias("base_failed"), (~failed & compile_thresholds(rules)).alias("kept"))
    # Exploding one struct keeps a caller's filter above it; pushed down, it would repeat all measures.
    judged = measure_text(own).select("row", F.explode(F.array(verdict)).alias("quality"))
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "quality"], "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "quality.*")
