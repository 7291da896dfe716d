import pytest

from hoverfleet.operators import reconcile as R
from tests.oracle import assert_same, spark_rows

CASES = [
    ("count_diff", R.count_diff_query, R.COUNT_DIFF_SQL),
    ("content_diff", R.content_diff_query, R.CONTENT_DIFF_SQL),
    ("error_classes", R.error_classes_query, R.ERROR_CLASSES_SQL),
    ("case_attribution", R.case_attribution_query, R.CASE_ATTRIBUTION_SQL),
    ("pass_counts", R.pass_counts_query, R.PASS_COUNTS_SQL),
    ("weighted_score", R.weighted_score_query, R.WEIGHTED_SCORE_SQL),
    ("category_rollup", R.category_rollup_query, R.CATEGORY_ROLLUP_SQL),
    ("status_classify", R.status_classify_query, R.STATUS_CLASSIFY_SQL),
    ("status_rollup", R.status_rollup_query, R.STATUS_ROLLUP_SQL),
    ("snapshot_changes", R.snapshot_changes_query, R.SNAPSHOT_CHANGES_SQL),
    ("error_trace", R.error_trace_query, R.ERROR_TRACE_SQL),
    ("reconcile_captures", R.reconcile_captures_query, R.STATUS_CLASSIFY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reconcile_matches_sql(spark, request, which, name, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(fn(spark, data_dir), data_dir, sql)


def test_planted_differences(spark):
    rows = [
        ("expected", 0, 10, "a#1"), ("actual", 0, 10, "a#1"),
        ("expected", 10, 10, "b"), ("expected", 10, 10, "b"), ("actual", 10, 10, "b"),
        ("expected", 20, 11, "c"), ("actual", 20, 11, "d"),
        ("expected", 30, 12, "x"),
        ("actual", 0, None, "lost"),
    ]
    caps = spark.createDataFrame(rows, "side string, step_id int, query_id int, row_hash string")
    s = R.split_sides(caps)
    counts, contents = R.count_diff(s), R.content_diff(s)
    assert spark_rows(counts) == {(10, 10, 2, 1): 1, (12, 30, 1, None): 1}
    assert spark_rows(contents) == {(11, 20, "missing", "c"): 1, (11, 20, "extra", "d"): 1, (12, 30, "missing", "x"): 1}
    errs = R.error_classes(counts, contents)
    assert spark_rows(errs) == {(10, 10, "result_set_size"): 1, (20, 11, "attribute_values"): 1,
                                (30, 12, "result_set_size"): 1}
    cases = R.cases_frame(spark)
    score = {r.query_name: r.final_score for r in R.weighted_score(s, errs, cases).collect()}
    assert float(score["TOTAL SCORE"]) == 1.0
    assert score["REMAINING CORRECT CASES"] is not None
    st = {r.query_id: r.title for r in R.status_classify(s, counts, contents).collect()}
    assert st == {10: "row_count_errors_test_cases", 11: "column_errors_test_cases"}
