import random

from hoverfleet.operators.renames import cascade_rename_keys_query, columns_holding, rename_keys
from hoverfleet.schema import RENAME_REQUESTS_SCHEMA, STATE_SCHEMAS, STATE_TABLES
from hoverfleet.sources.state import read_rename_requests, read_state


def fleet(spark, users, labels=()):
    """A state that holds only these users and locations, each referred to once more."""
    rows = {t: [] for t in STATE_TABLES}
    rows["users"] = [(u, "A", "B", None, None) for u in users]
    rows["staff_roles"] = [(u, "owner", None, None) for u in users]
    rows["locations"] = [(x, k, k, 1) for k, x in enumerate(labels)]
    rows["drones"] = [("s", k, 1, 1, 0, None, None, None, x) for k, x in enumerate(labels)]
    return {t: spark.createDataFrame(rows[t], STATE_SCHEMAS[t]) for t in STATE_TABLES}


def outcome(spark, requests, state):
    found, changed = rename_keys(spark.createDataFrame(requests, RENAME_REQUESTS_SCHEMA), state)
    return {(r["kind"], r["old_key"], r["new_key"]): r["reason"] for r in found.collect()}, changed


def test_referring_columns():
    assert set(columns_holding("users", "username")) == {
        ("users", "username"), ("employees", "username"), ("staff_roles", "username"), ("work_for", "username"),
        ("restaurants", "funded_by"), ("delivery_services", "manager"), ("drones", "flown_by")}


def test_chains_swaps_and_refusals(spark):
    state = fleet(spark, ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k", "l", "m", "n"], ["x", "y"])
    want = {
        ("username", "a", "b"): None, ("username", "b", "new"): None,  # a chain to a free name
        ("username", "c", "d"): None, ("username", "d", "c"): None,  # a swap
        ("username", "e", "f"): "name_in_use",
        ("username", "g", "h"): "name_in_use", ("username", "h", "n"): "name_in_use",  # a chain to a used name
        ("username", "i", "one"): "two_new_names", ("username", "i", "two"): "two_new_names",
        ("username", "j", "both"): "wanted_twice", ("username", "k", "both"): "wanted_twice",
        ("username", "l", "one"): None,  # the only other request for it is refused
        ("username", "nobody", "z"): "no_such_key", ("username", "m", None): "no_new_name",
        ("username", "m", "m" * 41): "name_too_long", ("username", "m", "m"): "same_name",
        ("Username", "m", "q"): "unknown_kind", (None, "m", "q"): "unknown_kind",
        ("label", "x", "a"): None,  # users' names are no locations
    }
    found, changed = outcome(spark, [*want, *want], state)
    assert found == want
    names = {"a": "b", "b": "new", "c": "d", "d": "c", "l": "one"}
    for table in ("users", "staff_roles"):
        assert sorted(r[0] for r in changed[table].collect()) == sorted(names.get(u, u) for u in "abcdefghijklmn")
    assert sorted(r["hover"] for r in changed["drones"].collect()) == ["a", "y"]


def plain(users, pairs):
    """The largest set of requests that can be granted together, by striking out those that clash until none does."""
    granted = {(o, n) for o, n in pairs if o in users and o != n}
    granted = {p for p in granted if sum(q[0] == p[0] for q in granted) == 1}
    granted = {p for p in granted if sum(q[1] == p[1] for q in granted) == 1}
    while True:
        kept = {p for p in granted if p[1] not in users or any(q[0] == p[1] for q in granted)}
        if kept == granted:
            return granted
        granted = kept


def test_random_requests(spark):
    draw = random.Random(6)
    users = [f"u{k}" for k in range(300)]
    free = draw.sample(users, 290)
    pairs = list(zip(free, free[1:] + ["new"]))[:150]  # one long chain that ends at a used name
    pairs += [(a, draw.choice(users + [f"v{k}" for k in range(100)])) for a in free[160:]]
    found, changed = outcome(spark, [("username", *p) for p in pairs], fleet(spark, users))
    granted = plain(set(users), set(pairs))
    assert {k[1:] for k, reason in found.items() if reason is None} == granted and granted
    assert sorted(r[0] for r in changed["users"].collect()) == sorted(dict(granted).get(u, u) for u in users)


def test_given_requests(spark, sf001):
    before, rows = read_state(spark, sf001), cascade_rename_keys_query(spark, sf001).collect()
    assert len(rows) == read_rename_requests(spark, sf001).distinct().count()
    assert {r["accepted"] for r in rows} == {True, False} and all(r["accepted"] == (r["reason"] is None) for r in rows)
    assert all(r["cells_changed"] > 0 for r in rows if r["accepted"])
    _, after = rename_keys(read_rename_requests(spark, sf001), before)
    new = {r["old_key"]: r["new_key"] for r in rows if r["accepted"] and r["kind"] == "username"}
    for table, column in columns_holding("users", "username"):
        names = sorted(str(new.get(r[0], r[0])) for r in before[table].select(column).collect())
        assert names == sorted(str(r[0]) for r in after[table].select(column).collect())
