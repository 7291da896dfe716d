from collections import Counter

import pytest

from hoverfleet.llm.sharding import SLOTS, assign_shards, fill_table


def test_shares_follow_weights_and_hardly_move():
    shards = {f"s{k}": 1 + (k == 0) for k in range(20)}
    full = fill_table(shards)
    held = Counter(full)
    assert max(abs(held[s] - w * SLOTS / 21) for s, w in shards.items()) < 3
    less = fill_table({s: w for s, w in shards.items() if s != "s7"})
    moved = sum(a != b for a, b in zip(full, less))
    assert held["s7"] <= moved < 3 * held["s7"]
    assert fill_table(dict(reversed(shards.items()))) == full


def test_refuses_bad_tables():
    for shards, slots in (({}, SLOTS), ({"a": 0}, SLOTS), ({"a": 1}, 1000), ({"a": 20}, 1009)):
        with pytest.raises(ValueError):
            fill_table(shards, slots)


def test_rows(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (None, None), (7, 7), (7, 7)], "a int, slot int").withColumnRenamed("a", "shard_key")
    rows = assign_shards(df, ["shard_key"], {"x": 1, "y": 1}).collect()
    assert len(rows) == 5 and rows[0].__fields__ == ["shard_key", "slot", "shard"]
    assert len({r["shard"] for r in rows if r["shard_key"] == 7}) == 1
    assert len({r["shard"] for r in rows if r["shard_key"] is None}) == 1
    assert assign_shards(df.limit(0), ["shard_key"]).count() == 0
