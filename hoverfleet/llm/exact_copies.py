"""Exact duplicates of whole texts, found by giving equal content equal integer names.

Texts are cut into blocks of fixed size. Sorting the blocks brings equal ones together, and each
different one gets a number. Then each two adjacent numbers of a text are named in the same way,
and so on, until every text has one number. Names stand for content that was compared, not for
hashes of it, so different texts never share one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.bpe import chunks, text_bytes
from hoverfleet.llm.groups import join_groups
from hoverfleet.llm.hashing import LOWER
from hoverfleet.llm.tables import read_table
from hoverfleet.session import materialize

#: Bytes in a block. Most texts are one block; the number of levels grows with the logarithm of the longest text.
BLOCK = 4096
#: Names that one task can give.
NAMES = 1 << 40


def gather_equal(keys: pa.Array, places: dict[str, pa.Array]) -> pa.RecordBatch:
    """Each different key once, with the list of places where it stands, so that frequent content is sent once a batch."""
    found = keys.dictionary_encode()
    numbers = found.indices.to_numpy()
    order = np.argsort(numbers, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(found.dictionary)))])
    where = pa.StructArray.from_arrays([x.take(pa.array(order)) for x in places.values()], names=list(places))
    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), where)
    return pa.RecordBatch.from_arrays([found.dictionary.cast(pa.binary()), lists], names=["content", "places"])


def places_of(ids: pa.Array, digests: pa.Array, copies: pa.Array, counts: np.ndarray) -> dict[str, pa.Array]:
    """For each of ``counts`` parts of every text: the text it belongs to, its position and the number of parts."""
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = pa.array(rows)
    return {
        "id": ids.take(own), "digest": digests.take(own), "copies": copies.take(own),
        "at": pa.array(at.astype(np.int32)), "parts": pa.array(counts[rows].astype(np.int32)),
    }


def cut_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the texts in the second column, A-Z taken as a-z."""
    lower = LOWER.astype(np.uint8)
    for batch in chunks(batches, 1):
        data, starts = text_bytes(batch.column(1))
        data = lower[data]
        digests = pa.array([sha256(data[a:b]).digest() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
        counts = np.maximum(1, -(-np.diff(starts) // BLOCK))
        places = places_of(batch.column(0), digests, pa.array(np.ones(len(counts), np.int64)), counts)
        begin = np.repeat(starts[:-1], counts) + places["at"].to_numpy().astype(np.int64) * BLOCK
        ends = pa.py_buffer(np.append(begin, len(data)).astype(np.int64))
        yield gather_equal(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, ends, pa.py_buffer(data)]), places)


def cut_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent names, as 16 bytes; a last name without a neighbour is paired with -1."""
    for batch in batches:
        names = batch.column(3)
        lengths = names.value_lengths().to_numpy().astype(np.int64)
        counts = (lengths + 1) // 2
        pairs = np.full(2 * int(counts.sum()), -1, np.int64)
        first = np.cumsum(2 * counts) - 2 * counts
        inside = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        pairs[np.repeat(first, lengths) + inside] = names.flatten().to_numpy()
        content = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(pairs) // 2, [None, pa.py_buffer(pairs)])
        yield gather_equal(content.cast(pa.large_binary()), places_of(*batch.columns[:3], counts))


def name_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the different contents of a sorted partition, and returns a row for each place."""
    last, name = None, TaskContext.get().partitionId() * NAMES - 1
    for batch in batches:
        content = batch.column(0)
        if not len(content):
            continue
        new = np.ones(len(content), np.int64)
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last is None or content[0].as_py() != last
        names = name + np.cumsum(new)
        last, name = content[-1].as_py(), int(names[-1])
        places = batch.column(1)
        counts = places.value_lengths().to_numpy()
        yield pa.RecordBatch.from_struct_array(places.flatten()).append_column("name", pa.array(np.repeat(names, counts)))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents have the same text, A-Z taken as a-z: ``key``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest key stays. A null text counts as empty, and a null key as
    smaller than all others. Every row is returned, also where rows repeat a key: of rows that
    share text and key at most one is kept. Other columns take no part. An empty table gives an
    empty result.
    """
    spark, id_type = docs.sparkSession, docs.schema[key].dataType.simpleString()
    place = f"id {id_type}, digest binary, copies long, at int, parts int"
    content = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(cut_texts, f"content binary, places array<struct<{place}>>")

    def give_names(content: DataFrame) -> DataFrame:
        together = content.repartition("content").sortWithinPartitions("content")
        return materialize(spark, together.mapInArrow(name_sorted, f"{place}, name long"), "names")

    named = give_names(content)
    longest = named.agg(F.max("parts")).first()[0] or 1
    whole = lambda named, level: named.where("parts = 1").select("id", "digest", "copies", F.lit(level).alias("level"), "name")
    identities, level = whole(named, 0), 0
    while longest > 1:
        # Rows that repeat both key and text have the same names, so they go on as one.
        texts = named.where("parts > 1").groupBy("id", "digest").agg(
            F.sum("copies").alias("copies"), F.max("parts").alias("parts"), F.array_sort(F.collect_set(F.struct("at", "name"))).alias("names"))
        texts = texts.select("id", "digest", (F.col("copies") / F.col("parts")).cast("long").alias("copies"), F.col("names.name").alias("names"))
        named = give_names(texts.mapInArrow(cut_names, f"content binary, places array<struct<{place}>>"))
        longest, level = (longest + 1) // 2, level + 1
        identities = identities.unionByName(whole(named, level))
    return keep_largest(identities).select(F.col("id").alias(key), "keep_id", "group_size", "kept", "text_sha256")


def keep_largest(identities: DataFrame) -> DataFrame:
    """A row for each document, with the largest id of those with the same level and name."""
    spark = identities.sparkSession
    rows = materialize(spark, identities.groupBy("level", "name", "digest", "id").agg(F.sum("copies").alias("copies")), "identities")
    groups = rows.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    joined = join_groups(rows, materialize(spark, groups, "identity-groups"), ["level", "name"], "group_size")
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among the documents."""
    return exact_copies(read_table(spark, data_dir, "documents"))
