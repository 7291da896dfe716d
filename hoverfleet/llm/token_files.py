"""Compressed files of token ids: canonical Huffman codes of limited length, from counts over all ids.

A folder of token files holds three Parquet tables. ``codes`` has each id's code length, which is all
that canonical codes need. ``parts`` has the number of ids before each part. ``rows`` has, for whole
documents in ascending order, their coded ids as one bit string. The bit offset of every
``BLOCK``-th id is kept, so blocks decode independently: a reader steps through thousands of them
at once, each step being one look into a table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.bpe import chunks, encoder_of, read_tokenizer, vocabulary_path
from hoverfleet.llm.tables import read_table
from hoverfleet.session import run_path

#: Ids from one checkpoint to the next.
BLOCK = 256
#: Longest code in bits; more only where there are too many different ids. The decoding table has 2 to this power entries.
LONGEST = 16
END_ID = 2
ROW = "part int, before long, doc_ids array<bigint>, counts array<int>, "


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code: the shortest total for ``counts`` (1 or more each) within ``longest``.

    Package-merge: in every round neighbours of the last list are packed in twos and merged with the
    symbols. Going back through the lists tells how many symbols, the rarest first, take one more bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    longest = max(longest, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    own = counts[order].astype(np.int64)
    weights, leaf, lists = own, np.ones(n, bool), []
    for _ in range(longest):
        lists.append(leaf)
        packed = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([own, packed])
        sort = np.argsort(both, kind="stable")
        weights, leaf = both[sort], sort < n
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(lists):
        symbols = int(leaf[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes, with their first bit as bit 63, for symbols in order of their number."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    steps = np.uint64(1) << (np.uint64(64) - lengths[order].astype(np.uint64))
    codes = np.zeros(len(lengths), np.uint64)
    with np.errstate(over="ignore"):
        codes[order] = np.cumsum(steps) - steps
    return codes


class Code:
    """Encodes and decodes arrays of ids; ``ids`` are the known ids and ``lengths`` their bits."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        size = int(ids.max()) + 1 if len(ids) else 1
        self.lengths, self.codes = np.zeros(size, np.uint8), np.zeros(size, np.uint64)
        self.lengths[ids] = lengths
        self.codes[ids] = canonical_codes(lengths)
        self.bits = int(lengths.max()) if len(ids) else 1
        order = np.lexsort((np.arange(len(ids)), lengths))
        spans = 1 << (self.bits - lengths[order])
        self.table = np.zeros(1 << self.bits, np.uint32)
        filled = np.repeat(ids[order].astype(np.uint32) << 6 | lengths[order].astype(np.uint32), spans)
        self.table[: len(filled)] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bit string of ``ids`` and the bit offsets of its blocks."""
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        at = ends - lengths
        word, shift, codes = at >> 6, (at & 63).astype(np.uint64), self.codes[ids]
        # A code is shorter than a word, so a word has the start of at least one.
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros((int(ends[-1]) + 63 >> 6) + 1 if len(ids) else 1, np.uint64)
        if len(ids):
            out[: len(first)] = np.bitwise_or.reduceat(codes >> shift, first)
            last = np.append(first[1:], len(ids)) - 1
            over = codes[last] << np.uint64(1) << (np.uint64(63) - shift[last])
            out[1 : len(first) + 1] |= np.where(shift[last] > 0, over, 0).astype(np.uint64)
        return out.astype(">u8").tobytes(), at[::BLOCK].astype("<i8").tobytes()

    def decode(self, bits: bytes, offsets: bytes, count: int) -> np.ndarray:
        """``count`` ids, all blocks in step."""
        words = np.append(np.frombuffer(bits, ">u8").astype(np.uint64), np.uint64(0))
        at = np.frombuffer(offsets, "<i8").copy()
        out = np.zeros((BLOCK, len(at)), np.uint32)
        down, end = np.uint64(64 - self.bits), (len(words) - 2) << 6
        for k in range(BLOCK):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            seen = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
            found = self.table[seen >> down]
            out[k] = found >> 6
            at = np.minimum(at + (found & 63), end)  # the last block may be shorter
        return out.T.reshape(-1)[:count]


def write_tokens(docs: DataFrame, spec: str, path: str, end_id: int = END_ID) -> None:
    """Encodes ``docs`` (doc_id, text) and writes the token files to the new folder ``path``.

    Every document's ids are followed by ``end_id``. A null text counts as empty. Documents stand in
    ascending order of doc_id; rows that share one all stay, in no fixed order. An empty table gives
    files without rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = encoder_of(shared.value), TaskContext.get().partitionId(), 0
        for batch in chunks(batches, 1, 1 << 22):
            ids, counts = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            packed = zlib.compress(ids.astype("<u2"), 1) if not len(ids) or ids.max() < 1 << 16 else ids.tobytes()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": [before], "doc_ids": pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                "counts": pa.array([counts + 1], pa.list_(pa.int32())), "ids": [packed], "narrow": [not len(ids) or bool(ids.max() < 1 << 16)],
            })
            before += len(ids)

    staged = f"{path}/staged"
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, ROW + "ids binary, narrow boolean").write.option("compression", "none").parquet(staged)
    rows = spark.read.parquet(staged)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                own = np.bincount(staged_ids(row))
                total, own = (own, total) if len(own) > len(total) else (total, own)
                total[: len(own)] += own
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": found.astype(np.int64), "n": total[found]})

    # One row for each id of the vocabulary, and one for each part.
    counts = rows.select("ids", "narrow").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    sizes = rows.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    starts, at = [], 0
    for r in sorted(sizes.collect()):
        starts.append((r["part"], at))
        at += r["n"]
    spark.createDataFrame(starts, "part int, start long").coalesce(1).write.parquet(f"{path}/parts")
    code = spark.sparkContext.broadcast((ids, lengths))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Code(*code.value)
        for batch in batches:
            coded = [own.encode(staged_ids(row)) for row in batch.select(["ids", "narrow"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([c[0] for c in coded], pa.binary()), pa.array([c[1] for c in coded], pa.binary())],
                names=[*batch.schema.names[:4], "bits", "offsets"],
            )

    rows.mapInArrow(pack, ROW + "bits binary, offsets binary").write.option("compression", "none").parquet(f"{path}/rows")


def staged_ids(row: dict) -> np.ndarray:
    return np.frombuffer(zlib.decompress(row["ids"]), "<u2") if row["narrow"] else np.frombuffer(row["ids"], "<u4")


def map_tokens(spark: SparkSession, path: str, use: Callable[[np.ndarray, np.ndarray, np.ndarray], list[pa.Array]], schema: str) -> DataFrame:
    """Reads the token files in ``path``: doc_id, start (ids before the document) and what ``use`` gives.

    ``use`` gets the ids of some documents on end, and where each begins and ends, and returns the
    columns that ``schema`` names. It runs where the ids are decoded.
    """
    table = spark.read.parquet(f"{path}/codes").toPandas().sort_values("id")
    code = spark.sparkContext.broadcast((table["id"].to_numpy(np.int64), table["bits"].to_numpy(np.int64)))
    rows = spark.read.parquet(f"{path}/rows").join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Code(*code.value)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pydict()
                ends = np.cumsum(row["counts"][0])
                ids, begin = own.decode(row["bits"][0], row["offsets"][0], int(ends[-1])), ends - row["counts"][0]
                columns = [pa.array(row["doc_ids"][0], pa.int64()), pa.array(row["first"][0] + begin), *use(ids, begin, ends)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "start", *[f.split()[0] for f in schema.split(",")]]
    rows = rows.select((F.col("start") + F.col("before")).alias("first"), "doc_ids", "counts", "bits", "offsets")
    return rows.mapInArrow(read, f"doc_id long, start long, {schema}")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files in ``path``: doc_id, start and ids."""
    def lists(ids: np.ndarray, begin: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(np.append(begin, ends[-1]).astype(np.int32)), pa.array(ids.astype(np.int32)))]

    return map_tokens(spark, path, lists, "ids array<int>")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Writes every document's ids to token files and reads them back: place, number and checksum."""
    path = run_path(spark, "token-files")
    spec, _ = read_tokenizer(vocabulary or vocabulary_path("word_bpe_49k.json"))
    write_tokens(read_table(spark, data_dir, "documents"), spec, path)

    def sums(ids: np.ndarray, begin: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
        wide = ids.astype("<u4")
        return [pa.array(ends - begin), pa.array([zlib.crc32(wide[a:b]) for a, b in zip(begin, ends)], pa.int64())]

    return map_tokens(spark, path, sums, "n_tokens long, ids_crc32 long")
