import pytest
from pyspark.sql import functions as F

from hoverfleet.functions.expressions import fingerprint
from hoverfleet.operators import capture, commandlog
from hoverfleet.sources.state import read_state
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_capture_and_fingerprint_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    state = read_state(spark, d)
    assert_same(capture.capture_state_rows(state), d, capture.CAPTURE_STATE_ROWS_SQL)
    assert_same(capture.fingerprint_state_rows(state), d, capture.FINGERPRINT_STATE_ROWS_SQL)


def test_fingerprint_example(spark):
    df = spark.createDataFrame([(["North Pier", "4", None, "2"],)], "cells array<string>")
    assert df.select(fingerprint(F.col("cells"))).first()[0] == "northpier#4##2###########"


SQL_CASES = [
    ("dedupe_command_log", commandlog.dedupe_command_log_query, commandlog.DEDUPE_COMMAND_LOG_SQL),
    ("validate_command_args", commandlog.validate_command_args_query, commandlog.VALIDATE_COMMAND_ARGS_SQL),
    ("late_commands", commandlog.late_commands_query, commandlog.LATE_COMMANDS_SQL),
    ("drone_cargo_manifest", commandlog.drone_cargo_manifest_query, commandlog.DRONE_CARGO_MANIFEST_SQL),
    ("leg_fuel_cost", commandlog.leg_fuel_cost_query, commandlog.LEG_FUEL_COST_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_queries_match_sql(spark, request, which, name, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), d, sql)


APPROX_CASES = [
    (commandlog.approx_ingredients_per_location_query, commandlog.APPROX_INGREDIENTS_PER_LOCATION_SQL, 2),
    (commandlog.approx_distinct_row_hashes_query, commandlog.APPROX_DISTINCT_ROW_HASHES_SQL, 4),
]


@pytest.mark.parametrize("fn,sql,width", APPROX_CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_counts_within_five_percent(spark, request, which, fn, sql, width):
    d = request.getfixturevalue(which)
    got = {tuple(r[:width - 1]): r[width - 1] for r in fn(spark, d).collect()}
    want = {tuple(r[:width - 1]): r[width - 1] for r in duck(d).sql(sql).fetchall()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_median_rank_within_one_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.id: r.fuel_median for r in commandlog.approx_fuel_median_query(spark, d).collect()}
    fuels = {}
    for r in duck(d).sql("SELECT id, tag, min(fuel) FROM drones GROUP BY id, tag").fetchall():
        fuels.setdefault(r[0], []).append(r[2])
    assert got.keys() == fuels.keys()
    for k, vals in fuels.items():
        vals.sort()
        n = len(vals)
        mid = (n + 1) / 2
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[k]]
        assert ranks and min(abs(r - mid) for r in ranks) <= tol + 0.5, (k, got[k])


def command_rows(spark, rows):
    """A command log from dicts; arguments a row does not name are NULL."""
    from hoverfleet.schema import COMMAND_LOG_SCHEMA
    names = COMMAND_LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], COMMAND_LOG_SCHEMA)


def test_validate_on_built_rows(spark):
    import datetime
    t = datetime.datetime(2026, 3, 2)
    rows = [
        dict(seq=1, issued_at=t, op="add_ingredient", barcode="b1", iname="x", weight=3),
        dict(seq=2, issued_at=t, op="add_ingredient", barcode=None, iname="x", weight=3),
        dict(seq=3, issued_at=t, op="Add_Ingredient", barcode="b", iname="x", weight=3),
        dict(seq=4, issued_at=t, op="add_ingredient", barcode="b" * 41, iname="x", weight=1),
        dict(seq=4, issued_at=t, op="add_ingredient", barcode="b" * 41, iname="x", weight=1),
        dict(seq=5, issued_at=t, op="add_service", id="s1", long_name="n" * 100, home_base="h", manager="m"),
        dict(seq=6, issued_at=t, op="add_restaurant", long_name="n" * 41, rating=1, spent=0, location="h"),
    ]
    got = {r.seq: r.problem for r in commandlog.validate_command_args(command_rows(spark, rows)).collect()}
    assert got == {2: "missing_argument", 3: "unknown_op", 4: "too_long", 6: "too_long"}
