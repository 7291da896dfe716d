import unicodedata

import pytest

from hoverfleet.operators import integrity
from hoverfleet.sources.state import read_command_log, read_state
from tests.oracle import assert_same, spark_rows

CASES = [
    ("check_columns", integrity.check_columns, integrity.CHECK_COLUMNS_SQL),
    ("check_primary_keys", integrity.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    ("check_unique_keys", integrity.check_unique_keys, integrity.CHECK_UNIQUE_KEYS_SQL),
    ("check_foreign_keys", integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    ("check_location_space", integrity.check_location_space, integrity.CHECK_LOCATION_SPACE_SQL),
    ("check_swarms", integrity.check_swarms, integrity.CHECK_SWARMS_SQL),
    ("check_staff_assignments", integrity.check_staff_assignments, integrity.CHECK_STAFF_ASSIGNMENTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(read_state(spark, data_dir)), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(integrity.audit_fleet_state_query(spark, data_dir), data_dir, integrity.AUDIT_FLEET_STATE_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_blocked_and_cascade_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    state = read_state(spark, data_dir)
    requests = integrity.deletion_requests(read_command_log(spark, data_dir))
    assert_same(integrity.blocked_deletes(state, requests), data_dir, integrity.BLOCKED_DELETES_SQL)
    result, new_state = integrity.cascade_delete_users(state, requests)
    assert_same(result, data_dir, integrity.CASCADE_DELETE_USERS_SQL)
    deleted = {r.username for r in result.where("deleted").collect()}
    assert not deleted & {r.username for r in new_state["users"].collect()}


def test_collated_clashes_brute_force(spark, odd):
    state = read_state(spark, odd)
    got = spark_rows(integrity.collated_key_clashes(state))

    def fold(s):
        d = unicodedata.normalize("NFKD", s.strip(" "))
        return "".join(c for c in d if not unicodedata.combining(c)).lower()

    want = {}
    for table, col in integrity.COLLATED_KEYS:
        groups = {}
        for (v,) in state[table].select(col).where(f"{col} IS NOT NULL").distinct().collect():
            groups.setdefault(fold(v), set()).add(v)
        for k, vs in groups.items():
            if len(vs) > 1:
                want[(table, k, len(vs))] = 1
    assert dict(got) == want
    assert want, "the odd tables carry keys that differ only in case or accents"


def test_column_rules_on_built_rows(spark):
    rows = [("a" * 41, "pilot", None, 3), ("bob", "worker", None, None), ("cy", None, "L1", 2)]
    df = spark.createDataFrame(rows, "username string, role string, license_id string, experience int")
    state = {"staff_roles": df}
    got = {(r.column_name, r.problem): r.rows for r in integrity.column_violations(state, "staff_roles")
           .groupBy("column_name", "problem").count().withColumnRenamed("count", "rows").collect()}
    assert got == {("username", "too_long"): 1, ("license_id", "null"): 1, ("role", "null"): 1}
