"""Near-duplicate documents by an LSH forest, confirmed on whole shingle sets.

A document's set holds its different runs of five words. Its sketch is a row of minhashes, read in
``TREES`` orders that each begin elsewhere. Documents whose orders agree in a long enough prefix
share a region of that tree. Where a region is crowded, longer prefixes and a comparison with the
document that most others resemble link most of its members; those still apart are then compared with
the whole region, block by block. Sketches tell which documents could be similar; only for those are
whole sets compared. Links lead to components, whose smallest document stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.bpe import chunks
from hoverfleet.llm.components import connected_components
from hoverfleet.llm.hashing import mix, noise, word_hashes
from hoverfleet.llm.tables import read_table
from hoverfleet.session import materialize

SHINGLE = 5
#: Orders of the sketch, and minhashes from the start of one to that of the next. With prefixes of 4,
#: a pair of similarity 0.85 meets in none of the trees once in 100,000 times, one of 0.8 once in 30,000.
TREES, STEP = 20, 6
MINHASHES = TREES * STEP
#: Lengths of prefix to try while a region has more documents, or shingles, than one task should hold.
DEPTHS = (4, 6, 8, 12, 20, 40, MINHASHES)
ROOM, ROOM_SHINGLES = 1000, 1 << 23
#: Documents whose ids are broadcast to find their texts; more are joined by shuffles.
FEW = 500_000

FACTORS, MASKS = (noise(MINHASHES, seed).astype(np.uint32)[:, None] for seed in (3, 4))
WEIGHTS = noise(SHINGLE, 5)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of shingle hashes, sorted. A text with fewer than five words has one for them all."""
    words, counts = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        runs += words[k : k + len(runs)] * WEIGHTS[k]
    runs, at = mix(runs), 0
    for n in counts.tolist():
        if n >= SHINGLE:
            yield np.unique(runs[at : at + n - SHINGLE + 1])
        else:
            yield mix((words[at : at + n] * WEIGHTS[:n]).sum(keepdims=True) + np.uint64(n)) if n else runs[:0]
        at += n


def minhashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINHASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
        least = np.minimum(least, ((part ^ MASKS) * FACTORS).min(axis=1))
    return least


def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, 1, 1 << 22):
        sizes, high, low, rows = [], [], [], []
        for own in shingle_sets(batch.column(1)):
            sizes.append(len(own))
            # Sums of scrambled members: equal for equal sets in 128 bits.
            high.append(mix(own ^ WEIGHTS[0]).sum(dtype=np.uint64))
            low.append(mix(own ^ WEIGHTS[1]).sum(dtype=np.uint64))
            rows.append(minhashes(own).tobytes())
        digests = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (high, low)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), *digests, pa.array(rows, pa.binary())], names=["doc", "n", "high", "low", "sketch"]
        )


def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, 1, 1 << 22):
        found = pa.array([own.tobytes() for own in shingle_sets(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc", "shingles"])


def count_parts(docs: Column, shingles: Column) -> Column:
    """Into how many parts to cut so many documents, so that a task can hold two of them."""
    return F.greatest(F.ceil(2 * docs / ROOM), F.ceil(2 * shingles / ROOM_SHINGLES), F.lit(1)).cast("long")


def numbers_below(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))


def in_parts(rows: DataFrame, anchor: str = "doc") -> DataFrame:
    """``rows`` (region, doc, n) with each region cut into parts that a task can hold, by the document's hash.

    The region's smallest ``anchor`` joins every part, so that parts of one cluster stay linked.
    """
    sizes = rows.groupBy("region").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"), F.min(anchor).alias("first")).where("docs > 1")
    fits = (F.col("docs") <= ROOM) & (F.col("shingles") <= ROOM_SHINGLES)
    sizes = sizes.withColumn("parts", F.when(fits, F.lit(1).cast("long")).otherwise(count_parts(F.col("docs"), F.col("shingles"))))
    part = lambda k: F.xxhash64("region", k.cast("long")).alias("region")
    own = rows.join(sizes, "region").select(part(F.pmod(F.xxhash64("doc"), F.col("parts"))), "doc")
    anchors = sizes.where("parts > 1").select("region", "first", numbers_below("parts").alias("part"))
    return own.unionByName(anchors.select(part(F.col("part")), F.col("first").alias("doc"))).distinct()


def around_hubs(crowded: list[DataFrame]) -> DataFrame:
    """The documents of crowded regions, each with its region's hub: region, doc.

    ``crowded`` has the crowded regions for each length of prefix. An original agrees with most of its
    copies in every minhash, so it lies in more crowded regions than they do: that makes it the hub.
    """
    stays = reduce(DataFrame.unionByName, [rows.select("doc") for rows in crowded]).groupBy("doc").agg(F.count("*").alias("stays"))
    hubs = crowded[0].join(stays, "doc").groupBy("region").agg(F.max(F.struct("stays", "doc"))["doc"].alias("hub"))
    own = crowded[0].join(hubs, "region").select(F.col("hub").alias("region"), "hub", "doc", "n").distinct()
    return in_parts(own, "hub")


def still_apart(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """Blocks in which all documents of a crowded region meet that are not connected yet: region, doc, root, few.

    Each part of those outside the region's largest component (``few``) meets each part of the region.
    """
    root = F.coalesce("root", "doc").alias("root")
    rows = crowded.join(roots.withColumnRenamed("node", "doc"), "doc", "left").select("region", "doc", "n", root)
    counts = rows.groupBy("region", "root").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    sizes = counts.groupBy("region").agg(
        F.count("*").alias("roots"), F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles"), F.max(F.struct("docs", "shingles", "root")).alias("most")
    ).where("roots > 1").select(
        "region", F.col("most.root").alias("most"), count_parts(F.col("docs"), F.col("shingles")).alias("parts"),
        count_parts(F.col("docs") - F.col("most.docs"), F.col("shingles") - F.col("most.shingles")).alias("few_parts"),
    )
    rows = rows.join(sizes, "region").withColumns({
        "part": F.pmod(F.xxhash64("doc"), F.col("parts")), "few_part": F.pmod(F.xxhash64("doc"), F.col("few_parts")),
    })
    block = lambda few_part, part: F.xxhash64("region", few_part, part).alias("region")
    every = rows.select("*", numbers_below("few_parts").alias("k")).select(block("k", "part"), "doc", "root", F.lit(False).alias("few"))
    few = rows.where("root <> most").select("*", numbers_below("parts").alias("k")).select(block("few_part", "k"), "doc", "root", F.lit(True).alias("few"))
    return every.unionByName(few)


def find_regions(sketches: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The regions, of two documents or more, in which each document lies: region, doc.

    Also the regions of the shortest prefix that are too crowded to compare all their documents at
    once (region, doc, n), or None.

    A crowded region gives way to those of longer prefixes. The first documents of these, and the
    documents that a longer prefix leaves alone, form one more region: their common prefix is the
    longest that they have.
    """
    spark, found, crowds = sketches.sparkSession, [], []
    twice = F.concat("sketch", "sketch")
    every = F.array(*[F.struct(F.lit(t).alias("tree"), F.lit(None).cast("long").alias("parent")) for t in range(TREES)])
    open_ = sketches.select("doc", "n", "sketch", every.alias("trees"))
    for depth in DEPTHS:
        prefix = lambda t: F.xxhash64(t, F.lit(depth), F.substring(twice, t * 4 * STEP + 1, F.lit(4 * depth)))
        keyed = open_.select("doc", "n", F.explode(F.transform("trees", lambda t: F.struct(t["tree"].alias("tree"), t["parent"].alias("parent"), prefix(t["tree"]).alias("region")))).alias("k"))
        keyed = keyed.select("doc", "n", "k.*")
        if depth != DEPTHS[0]:
            keyed = materialize(spark, keyed, "forest")
            first = keyed.groupBy("parent", "region").agg(F.min(F.struct("doc", "n")).alias("first"))
            found.append(in_parts(first.select(F.col("parent").alias("region"), "first.*")))
        shared = keyed.groupBy("region").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles")).where("docs > 1")
        crowded = (F.col("docs") > ROOM) | ((F.col("shingles") > ROOM_SHINGLES) & (F.col("docs") > 2))
        placed = materialize(spark, keyed.join(shared, "region").select("region", "doc", "n", "tree", crowded.alias("crowded")), "forest")
        found.append(placed.where("NOT crowded").select("region", "doc"))
        left = placed.where("crowded")
        if left.isEmpty():
            break
        crowds.append(left.select("region", "doc", "n"))
        trees = left.groupBy("doc").agg(F.collect_list(F.struct("tree", F.col("region").alias("parent"))).alias("trees"))
        open_ = sketches.select("doc", "n", "sketch").join(trees, "doc")
    else:
        # All minhashes agree: the sets are nearly equal.
        found.append(in_parts(left.select("region", "doc", "n")))
    if crowds:
        found.append(around_hubs(crowds))
    return reduce(DataFrame.unionByName, found), crowds[0] if crowds else None


def agreements(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many minhashes each row of ``sketches`` shares with each of ``others``."""
    same = np.zeros((len(sketches), len(others)), np.uint8)
    for column, other in zip(sketches.T, others.T):
        same += column[:, None] == other
    return same


def read_sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(table.num_rows, MINHASHES)


def could_link(similarity: float) -> int:
    """Shared minhashes that a pair of this similarity falls short of once in 100,000 times or less."""
    return int(MINHASHES * similarity - 4.5 * (MINHASHES * similarity * (1 - similarity)) ** 0.5)


def overlaps(members: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each pair of sets, by products of membership tables."""
    rows = np.repeat(np.arange(len(members)), [len(m) for m in members])
    _, column, held = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    shared = held > 1
    rows, column = rows[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common, width = np.zeros((len(members), len(members)), np.float32), min(int(shared.sum()), max(256, (1 << 24) // len(members)))
    for at in range(0, int(shared.sum()), max(width, 1)):
        a, b = np.searchsorted(column, [at, at + width])
        table = np.zeros((len(members), width), np.float32)
        table[rows[a:b], column[a:b] - at] = 1
        common += table @ table.T
    return common


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the first row that it is connected with."""
    root = np.arange(len(linked))
    for k in range(len(linked)):
        if root[k] == k:
            reached, edge = np.zeros(len(linked), bool), np.zeros(len(linked), bool)
            edge[k] = True
            while edge.any():
                reached |= edge
                edge = linked[edge].any(axis=0) & ~reached
            root[reached] = k
    return root


def link_documents(docs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect just what pairs of ``percent`` similarity or more connect."""
    spark, least = docs.sparkSession, could_link(percent / 100)

    def screen(table: pa.Table) -> pa.Table:
        rows = read_sketches(table)
        root, docs = local_roots(agreements(rows, rows) >= least), table["doc"].to_numpy()
        # Named by its members, so that a cluster found in many trees is compared once.
        names = np.zeros(len(root), np.uint64)
        np.add.at(names, root, mix(docs.astype(np.uint64)))
        shared = np.bincount(root, minlength=len(root))[root] > 1
        return pa.table({"region": names[root][shared].view(np.int64), "doc": docs[shared]})

    def screen_apart(table: pa.Table) -> pa.Table:
        rows, few, root = read_sketches(table), table["few"].to_numpy(), table["root"].to_numpy()
        near = (agreements(rows[few], rows[~few]) >= least) & (root[few][:, None] != root[~few])
        met = np.concatenate([np.flatnonzero(few)[near.any(axis=1)], np.flatnonzero(~few)[near.any(axis=0)]])
        return screen(table.take(met[np.unique(table["doc"].to_numpy()[met], return_index=True)[1]]))

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        members = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        sizes, common = np.array([len(m) for m in members], np.float64), overlaps(members).astype(np.float64)
        root = local_roots(100 * common >= percent * (sizes[:, None] + sizes - common))
        moved = root != np.arange(len(root))
        ids = table["doc"].to_numpy()
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    def compare(regions: DataFrame, screened: Callable[[pa.Table], pa.Table]) -> DataFrame:
        near = regions.join(sketches.select("doc", "sketch"), "doc").groupBy("region").applyInArrow(screened, "region long, doc long").distinct()
        near = materialize(spark, near, "forest-near")
        ids = near.select("doc").distinct()
        ids = F.broadcast(ids) if ids.count() <= FEW else ids
        own = docs.join(ids, "doc", "left_semi").mapInArrow(sets, "doc long, shingles binary")
        return near.join(own, "doc").groupBy("region").applyInArrow(confirm, "a long, b long")

    regions, crowded = find_regions(sketches)
    links = compare(regions, screen)
    if crowded is None:
        return links
    roots = connected_components(links)
    return roots.toDF("a", "b").unionByName(compare(still_apart(crowded, roots), screen_apart))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``key``, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked if their sets share at least ``percent`` of what they hold together, A-Z
    taken as a-z. ``component_id`` is the smallest key that links lead to, the row's own included, and
    ``kept`` says that it is the row's own. A text that is null or has no words has no shingles and is
    linked with nothing. ``key`` is a whole number that identifies a document; repeated rows are
    judged alike. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = materialize(spark, own.mapInArrow(sketch, "doc long, n long, high long, low long, sketch binary"), "sketches")
    # Equal sets are one document from here on, under their smallest key.
    equal = materialize(spark, sketches.where("n > 0").groupBy("high", "low").agg(F.min("doc").alias("first")), "equal-sets")
    single = sketches.join(equal.select(F.col("first").alias("doc")), "doc", "left_semi").select("doc", "n", "sketch").dropDuplicates(["doc"])
    roots = connected_components(link_documents(own, materialize(spark, single, "different-sets"), percent))
    joined = equal.join(roots, F.col("first") == F.col("node"), "left").select("high", "low", F.coalesce("root", "first").alias("root"))
    component = F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("doc"))
    return sketches.drop("sketch").join(joined, ["high", "low"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc")).alias("kept")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"), percent=85)
