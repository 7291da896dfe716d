"""Mixing overlapping sources to target weights by a min-cost flow.

Documents are pooled by the set of sources they belong to. Words flow from pools to sources: a
pool can be used up to ``MAX_COPIES`` times over, each further copy costs more than the one
before, and a source takes no more than its target. The cheapest largest flow says how many
copies of each pool the mix takes; whole copies go to all its documents, the rest to a seeded
choice of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoverfleet.llm.tables import read_table, word_count
from hoverfleet.session import materialize

MAX_COPIES = 3
#: Weights given to the sources in order, over and over.
WEIGHTS = (5, 2, 1)
#: The flow is solved in one place, so the pools and sources must be this few; beyond, it is an error.
MAX_POOLS = 100_000
BUCKETS = 4096


def share_targets(sizes: Sequence[int], weights: Sequence[float], whole: int, most: float = MAX_COPIES) -> list[float]:
    """Shares of ``whole`` by weight; what exceeds ``most`` times a source's size is shared again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(whole)
    while open_:
        weight = sum(weights[k] for k in open_)
        full = {k for k in open_ if left * weights[k] > most * sizes[k] * weight}
        if not full:
            for k in open_:
                targets[k] = left * weights[k] / weight if weight else 0.0
            break
        for k in full:
            targets[k] = most * float(sizes[k])
        left -= sum(targets[k] for k in full)
        open_ -= full
    return targets


def route(pools: dict[tuple[int, ...], int], targets: Sequence[float], copies: int = MAX_COPIES) -> dict[tuple[int, ...], int]:
    """Words that each pool gives in a largest flow of least cost.

    ``pools`` maps sets of source numbers to words. The c-th copy of a word costs c. Paths of least
    cost are added one after the other, with potentials that keep all costs at or above zero.
    """
    keys = sorted(pools)
    start, end = 0, 1 + len(keys) + len(targets)
    graph: list[list[int]] = [[] for _ in range(end + 1)]
    to, room, cost = [], [], []

    def arc(a: int, b: int, capacity: int, price: int) -> None:
        for node, other, free, paid in ((a, b, capacity, price), (b, a, 0, -price)):
            graph[node].append(len(to))
            to.append(other)
            room.append(free)
            cost.append(paid)

    for p, key in enumerate(keys):
        for c in range(copies):
            arc(start, 1 + p, pools[key], c + 1)
        for s in key:
            arc(1 + p, 1 + len(keys) + s, copies * pools[key], 0)
    for s, target in enumerate(targets):
        arc(1 + len(keys) + s, end, round(target), 0)
    height = [0] * (end + 1)
    while True:
        far, last, queue = {start: 0}, {}, [(0, start)]
        while queue:
            d, node = heapq.heappop(queue)
            if d > far[node]:
                continue
            for a in graph[node]:
                if room[a] and (there := d + cost[a] + height[node] - height[to[a]]) < far.get(to[a], there + 1):
                    far[to[a]], last[to[a]] = there, a
                    heapq.heappush(queue, (there, to[a]))
        if end not in far:
            break
        height = [h + min(far.get(k, far[end]), far[end]) for k, h in enumerate(height)]
        path, node = [], end
        while node != start:
            path.append(last[node])
            node = to[last[node] ^ 1]
        step = min(room[a] for a in path)
        for a in path:
            room[a] -= step
            room[a ^ 1] += step
    return {key: sum(room[a ^ 1] for a in graph[1 + p] if to[a] != start and a % 2 == 0) for p, key in enumerate(keys)}


def mix_sources(
    docs: DataFrame, key: str, size: str, sources: str,
    weights: Sequence[float] = WEIGHTS, copies: int = MAX_COPIES, seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: ``key``, ``size``, ``sources``, ``n_copies`` and ``targets``.

    ``key`` is a column that identifies a document, ``size`` its words (null or less than 0: 0) and
    ``sources`` an array of the sources that hold it. A null or empty array stands for one source
    without a name, and so does a null in it. Sources are ranked by code point, the nameless one
    last, and get ``weights`` in turn. ``targets`` has the target of each of the document's sources.
    ``docs`` is read several times and must give the same rows each time. Repeated rows are taken
    alike. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(F.coalesce(F.col(sources), F.array())))
    names = F.when(F.size(names) == 0, F.array(F.lit(None).cast("string"))).otherwise(names)
    rows = docs.select(
        F.col(key).alias("key"), F.greatest(F.coalesce(F.col(size), F.lit(0)).cast("long"), F.lit(0)).alias("size"), names.alias("sources"),
    )
    pools = [(tuple(r["sources"]), r["words"]) for r in rows.groupBy("sources").agg(F.sum("size").alias("words")).limit(MAX_POOLS + 1).collect()]
    if len(pools) > MAX_POOLS:
        raise ValueError(f"documents belong to more than {MAX_POOLS} different sets of sources")
    order = sorted({s for names, _ in pools for s in names}, key=lambda s: (s is None, (s or "").encode()))
    at = {s: k for k, s in enumerate(order)}
    sizes = [0] * len(order)
    for names, words in pools:
        for s in names:
            sizes[at[s]] += words
    by_source = [weights[k % len(weights)] for k in range(len(order))]
    targets = share_targets(sizes, by_source, sum(words for _, words in pools), copies)
    taken = route({tuple(sorted(at[s] for s in names)): words for names, words in pools}, targets, copies)
    plan = spark.createDataFrame(
        [(list(names), words, taken[tuple(sorted(at[s] for s in names))], [targets[at[s]] for s in names]) for names, words in pools],
        "sources array<string>, pool_words long, pool_taken long, targets array<double>",
    )
    # Null names don't join, so the joined text marks them.
    named = F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})
    plan = plan.withColumn("pool", named).drop("sources").withColumns({
        "base": F.when(F.col("pool_words") > 0, F.floor(F.col("pool_taken") / F.col("pool_words"))).otherwise(F.lit(0)),
    }).withColumn("rest", F.col("pool_taken") - F.col("base") * F.col("pool_words"))
    draw = F.xxhash64(F.col("key"), F.lit(seed))
    own = rows.withColumns({"pool": named, "draw": draw, "bucket": F.pmod(draw, F.lit(BUCKETS))}).join(F.broadcast(plan), "pool")

    # Buckets of the draw get one more copy as long as the rest lasts; the bucket in which it ends
    # is the only one whose documents need an order.
    before = Window.partitionBy("pool").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = own.groupBy("pool", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    edge = (
        buckets.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select("pool", F.col("bucket").alias("edge"), (F.col("rest") - F.col("before")).alias("open"))
    )
    own = own.join(F.broadcast(edge), "pool", "left")
    in_order = Window.partitionBy("pool").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        own.where(F.col("bucket") == F.col("edge")).withColumn("up_to", F.sum("size").over(in_order))
        # A document that ends past the open words is in if more of it lies within them than past.
        .where(F.col("up_to") - F.col("size") / 2 <= F.col("open"))
        .select("key", F.lit(1).alias("more")).distinct()
    )
    return (
        own.join(last, "key", "left")
        .withColumn("n_copies", (F.col("base") + F.when(F.col("bucket") < F.col("edge"), 1).otherwise(F.coalesce("more", F.lit(0)))).cast("int"))
        .select(F.col("key").alias(key), F.col("size").alias(size), F.col("sources").alias(sources), "n_copies", "targets")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources by weights of 5, 2 and 1 takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    docs = materialize(spark, docs, "mix-sizes")
    mixed = mix_sources(docs, "doc_id", "size", "sources")
    sums = docs.groupBy(F.col("sources")[0].alias("name")).agg(F.sum("size").alias("source_size"))
    return mixed.join(F.broadcast(sums), F.col("sources")[0].eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", F.col("targets")[0].alias("target"), (F.col("size") * F.col("n_copies")).alias("taken")
    )
