import os
import random
from collections import defaultdict

import numpy as np

from hoverfleet.llm import near_duplicates as nd
from hoverfleet.llm.components import connected_components


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_components(texts, percent):
    """Every pair that shares a shingle is compared, and links are followed one by one."""
    own, holders, root = {d: plain_set(t) for d, t in texts.items()}, defaultdict(list), {d: d for d in texts}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for d in sorted(own):
        common = defaultdict(int)
        for x in own[d]:
            for e in holders[x]:
                common[e] += 1
            holders[x].append(d)
        for e, n in common.items():
            if 100 * n >= percent * (len(own[d]) + len(own[e]) - n):
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: (len(own[d]), find(d)) for d in texts}


def check(spark, texts, percent):
    df = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, n string")
    rows = nd.near_duplicates(df, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == plain_components(texts, percent)
    assert len(rows) == len(texts) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def copies(n, size, changes, seed):
    """Made-up texts: copies of one with some words changed, among others that share a passage."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(5000)}" for _ in range(size)]
    for k in range(n):
        words = list(base)
        for _ in range(draw.randint(0, changes)):
            words[draw.randrange(size)] = f"x{draw.randrange(10**6)}"
        yield " ".join(words)
        yield " ".join(base[:40] + [f"y{draw.randrange(10**6)}" for _ in range(60)])


def test_equals_all_pairs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    start = max(texts) + 1
    texts |= {start + k: t for k, t in enumerate([None, None, "", " \n", "a b", "A  b", "a b c", "b a", "é É", "a b c d e", "A\tB c d e", "x " * 30_000, *copies(60, 300, 6, 1)])}
    check(spark, texts, 85)


def test_crowded_regions(spark, monkeypatch):
    monkeypatch.setattr(nd, "ROOM", 20)
    check(spark, dict(enumerate(copies(120, 2000, 2, 2))), 80)


def edited(words, spots, name):
    """Made-up: ``words`` with one word changed at each of these places."""
    return [f"{name}-{k}" if k in spots else w for k, w in enumerate(words)]


def test_star_of_copies_around_a_late_original(spark, monkeypatch):
    monkeypatch.setattr(nd, "ROOM", 20)
    draw, base = random.Random(3), [f"w{k}" for k in range(400)]
    # Each is about 0.88 similar to the original, and 0.78 to the other copies.
    texts = {k: " ".join(edited(base, draw.sample(range(5, 395, 10), 5), f"x{k}")) for k in range(500)}
    check(spark, texts | {9999: " ".join(base)}, 85)


def test_crowded_region_with_several_originals(spark, monkeypatch):
    monkeypatch.setattr(nd, "ROOM", 20)
    draw, base = random.Random(4), [f"w{k}" for k in range(400)]
    texts = {}
    for n in range(4):
        original = edited(base, range(5 + 100 * n, 65 + 100 * n, 10), f"o{n}")
        texts |= {1000 * n + k: " ".join(edited(original, draw.sample(range(0, 400, 10), 5), f"x{n}-{k}")) for k in range(100)}
        texts[9000 + n] = " ".join(original)
    check(spark, texts, 85)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(0, 400)] + [(500, 500), (602, 601), (601, 602), (603, 602)]
    order = np.random.default_rng(1).permutation(401).tolist() + list(range(401, 700))
    rows = connected_components(spark.createDataFrame([(order[a], order[b]) for a, b in links], "a long, b long")).collect()
    expected = {k: 0 for k in range(1, 401)} | {602: 601, 603: 601}
    assert {r["node"]: r["root"] for r in rows} == expected
