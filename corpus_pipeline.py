"""From raw documents to training tokens: filter, remove near-duplicates, mix sources, encode.

``run`` applies the stages in turn. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm import bpe, mixing, near_duplicates, quality
from hoverfleet.llm.tables import read_table, word_count
from hoverfleet.session import materialize

#: Holds a row's number within a stage.
ROW = "_row"


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_quality(docs).where("quality.kept").drop("quality")


def number_rows(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """``docs``, written with a number of its own for each row, as ids can be missing or repeated."""
    return materialize(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are near-duplicates. Ids don't matter, so rows that repeat one are judged by their texts."""
    rows = number_rows(spark, docs, "near-duplicate-rows")
    kept = near_duplicates.near_duplicates(rows, ROW).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: up to three times, or not at all. Rows without an id take part alike."""
    rows = number_rows(spark, docs, "mix-rows")
    sizes = rows.select(ROW, F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(materialize(spark, sizes, "mix-sizes"), ROW, "size", "sources").where("n_copies > 0")
    repeated = rows.join(mixed.select(ROW, "n_copies"), ROW)
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with the character at which each token begins and the text they decode to."""
    spec, ranks = bpe.read_tokenizer(bpe.vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.round_trip_texts(docs.select("doc_id", "lang", "source", "text"), "text", spec, ranks)
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "starts", "decoded")


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_by_source),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
