import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hoverfleet.plans import state_jobs
from hoverfleet.schema import PRIMARY_KEYS, STATE_TABLES
from hoverfleet.sources.state import read_state
from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_fleet_state_counts_and_keys(spark, request, which):
    d = request.getfixturevalue(which)
    target = tempfile.mkdtemp(prefix="clean-", dir="/tmp")
    counts = {r.table_name: r for r in state_jobs.load_fleet_state(spark, d, target).collect()}
    con = duck(d)
    clean = read_state(spark, target)
    for t in STATE_TABLES:
        assert counts[t].rows_read == con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        distinct = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})").fetchall()[0][0]
        assert counts[t].rows_kept + counts[t].rows_quarantined == distinct
        key = list(PRIMARY_KEYS[t])
        assert clean[t].count() == counts[t].rows_kept
        assert clean[t].groupBy(*key).count().where("count > 1").count() == 0
    assert os.path.isdir(os.path.join(target, "_quarantine"))
    if which == "odd":
        assert sum(r.rows_quarantined for r in counts.values()) > 0


def test_snapshot_restores_multisets(spark, odd):
    rows = {r.table_name: r.rows for r in state_jobs.restore_state_snapshot_query(spark, odd, "odd-test").collect()}
    original = read_state(spark, odd)
    restored = state_jobs.restore_state(spark, "odd-test")
    for t in STATE_TABLES:
        assert rows[t] == original[t].count()
        assert restored[t].schema == original[t].schema
        assert restored[t].exceptAll(original[t]).count() == 0
        assert original[t].exceptAll(restored[t]).count() == 0
