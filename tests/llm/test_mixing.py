import os
from collections import defaultdict

from pyspark.sql import functions as F

from hoverfleet.llm.mixing import mix_sources, route, share_targets, source_mix


def test_targets_are_shared_again():
    assert share_targets([10, 10, 80], [1, 1, 0.1], 100) == [30, 30, 40]
    assert share_targets([0, 10], [5, 1], 10) == [0, 10]
    assert share_targets([], [], 0) == []


def test_route_prefers_first_copies():
    # Both sources can draw on the pool they share; using it twice is dearer than using the others.
    taken = route({(0,): 100, (1,): 100, (0, 1): 100}, [150, 150])
    assert taken == {(0,): 100, (1,): 100, (0, 1): 100}
    taken = route({(0,): 10, (0, 1): 100}, [30, 200])
    assert taken == {(0,): 20, (0, 1): 210} or sum(taken.values()) == 230
    assert route({(0,): 10}, [100]) == {(0,): 30}


def test_sources_meet_their_targets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = source_mix(spark, folder).collect()
    texts = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        s = texts[r["doc_id"]]["source"]
        assert r["size"] == len((texts[r["doc_id"]]["text"] or "").encode().split())
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        largest[s] = max(largest[s], r["size"])
    order = sorted(sizes, key=lambda s: (s is None, s))
    expected = share_targets([sizes[s] for s in order], [(5, 2, 1)[k % 3] for k in range(len(order))], sum(sizes.values()))
    for s, t in zip(order, expected):
        assert abs(target[s] - t) < 1e-6 * t
        assert abs(taken[s] - t) <= largest[s] / 2 + 1
    again = {r["doc_id"]: r["taken"] for r in source_mix(spark, folder).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_odd_rows(spark):
    rows = [(1, 10, ["a", "b"]), (2, None, None), (3, 5, []), (4, 7, ["a", None]), (5, -3, ["b"]), (6, 4, ["c"]), (6, 4, ["c"])]
    df = spark.createDataFrame(rows, "id int, n int, s array<string>").withColumn("size", F.lit("x"))
    out = mix_sources(df, "id", "n", "s").collect()
    assert len(out) == 7 and all(0 <= r["n_copies"] <= 3 for r in out)
    assert len({r["n_copies"] for r in out if r["id"] == 6}) == 1
    assert mix_sources(df.limit(0), "id", "n", "s").count() == 0
