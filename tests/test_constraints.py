import pytest

from hoverfleet.operators.constraints import enforce_constraints
from hoverfleet.operators.integrity import FOREIGN_KEYS, check_foreign_keys, check_unique_keys
from hoverfleet.plans.state_jobs import enforce_state_constraints_query, kept_rows
from hoverfleet.schema import PRIMARY_KEYS, STATE_SCHEMAS, STATE_TABLES
from hoverfleet.sources.state import read_state

UNIQUE = [("employees", "tax_id"), ("staff_roles", "license_id"), ("delivery_services", "manager")]


def key(table, row):
    return "|".join(str(row[c]) for c in PRIMARY_KEYS[table])


def holds(fk, row, tables):
    """Whether a row's reference matches something, by looking through all rows."""
    if any(row[c] is None for c in fk.child_cols) or fk.child_filter and row["role"] not in ("pilot", "worker"):
        return True
    role = fk.parent_filter and fk.parent_filter.split("'")[1]
    wanted = tuple(row[c] for c in fk.child_cols)
    return any(tuple(p[c] for c in fk.parent_cols) == wanted and (not role or p["role"] == role) for p in tables[fk.parent])


def plain(tables):
    """The same result by removing rows until nothing changes."""
    start, broken = tables, set()
    for table, column in UNIQUE:
        for r in start[table]:
            if r[column] is not None and (table != "staff_roles" or r["role"] == "pilot") and sum(q[column] == r[column] for q in start[table]) > 1:
                broken.add((table, key(table, r), column))
    gone = {b[:2] for b in broken}
    tables = {t: [r for r in rows if (t, key(t, r)) not in gone] for t, rows in start.items()}
    while True:
        kept = {t: [r for r in rows if all(holds(fk, r, tables) for fk in FOREIGN_KEYS if fk.child == t)] for t, rows in tables.items()}
        if kept == tables:
            break
        tables = kept
    return tables, broken | {(fk.child, key(fk.child, r), fk.name) for fk in FOREIGN_KEYS for r in start[fk.child] if not holds(fk, r, tables)}


def rows_of(state):
    return {t: [r.asDict() for r in state[t].collect()] for t in STATE_TABLES}


def same(state, tables):
    return all(sorted(map(str, rows)) == sorted(map(str, tables[t])) for t, rows in rows_of(state).items())


def test_given_state(spark, sf001):
    clean = kept_rows(read_state(spark, sf001))
    tables, broken = plain(rows_of(clean))
    assert {tuple(r) for r in enforce_state_constraints_query(spark, sf001).collect()} == broken and broken
    final, _ = enforce_constraints(clean)
    assert same(final, tables)
    assert check_unique_keys(final).count() == check_foreign_keys(final).count() == enforce_constraints(final)[1].count() == 0


@pytest.mark.parametrize("clear", [(), ("drone_leader",)])
def test_followers_of_followers(spark, clear):
    """A long chain that ends at a missing leader, one that ends well, and a ring."""
    drone = lambda tag, leader: ("s", tag, 1, 1, 0, None, None if leader is None else "s", leader, "home")
    rows = {t: [] for t in STATE_TABLES}
    rows["users"], rows["employees"] = [("m", "A", "B", "C", None)], [("m", "1", None, 1, 1)]
    rows["staff_roles"], rows["locations"] = [("m", "worker", None, None)], [("home", 0, 0, 99)]
    rows["delivery_services"] = [("s", "S", "home", "m")]
    rows["drones"] = [drone(k, k + 1) for k in range(20)] + [drone(k, k - 1) for k in range(31, 50)] + [drone(30, None), drone(60, 61), drone(61, 60)]
    final, broken = enforce_constraints({t: spark.createDataFrame(rows[t], STATE_SCHEMAS[t]) for t in STATE_TABLES}, clear)
    leaders = {r["tag"]: r["swarm_tag"] for r in final["drones"].collect()}
    lost = {} if not clear else {k: k + 1 for k in range(19)} | {19: None}
    assert leaders == lost | {k: k - 1 for k in range(31, 50)} | {30: None, 60: 61, 61: 60}
    assert {r["key_text"] for r in broken.collect()} == {f"s|{k}" for k in (range(20) if not clear else [19])}
