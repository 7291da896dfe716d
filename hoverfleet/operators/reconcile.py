"""Dataset reconciliation: compare expected and actual captured rows, classify and score the
differences per test case, and trace every differing row back to its case and table.

A check is one (step_id, query_id) pair; rows are compared by their text fingerprint. Both sides
are stacked with a side marker and aggregated once per key, so each comparison is a single
shuffle rather than a pair of anti joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverfleet.schema import CAPTURE_QUERY_IDS
from hoverfleet.session import publish
from hoverfleet.sources.state import read_row_captures

CHECK = ["step_id", "query_id"]


@dataclass(frozen=True)
class Case:
    base_step_id: int
    number_of_steps: int
    query_label: str
    query_name: str
    scoring_weight: int


def standard_cases() -> list[Case]:
    """The test cases of a standard run: one per block of ten steps from 0 to 350, labelled by
    the kind of work it tests, plus the six-step delivery scenario from step 360."""
    cases = []
    for s in range(0, 360, 10):
        k = s // 10
        kind = "V" if s == 0 or s >= 300 else "C" if s <= 90 else "R" if s >= 270 else "U"
        cases.append(Case(s, 10, f"[{kind}_{k}]", f"case_{s}", 1 + k % 3))
    cases.append(Case(360, 6, "[E_1]", "delivery_scenario", 10))
    return cases


# Score categories by the second character of a case label.
SCORE_GUIDE: tuple[tuple[str, str], ...] = (
    ("C", "Create Transactions"),
    ("U", "Use Case Transactions"),
    ("R", "Remove Transactions"),
    ("V", "Global Views/Queries"),
    ("E", "Event Scenarios/Sequences"),
)

STATUS_TITLES: tuple[str, ...] = (
    "row_count_errors_initial_state",
    "row_count_errors_test_cases",
    "column_errors_initial_state",
    "column_errors_test_cases",
    "fully_correct",
)

CASES_SCHEMA = T.StructType([
    T.StructField("base_step_id", T.IntegerType()),
    T.StructField("number_of_steps", T.IntegerType()),
    T.StructField("query_label", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("scoring_weight", T.IntegerType()),
])


def cases_frame(spark: SparkSession, cases: list[Case] | None = None) -> DataFrame:
    cases = standard_cases() if cases is None else cases
    return spark.createDataFrame(
        [(c.base_step_id, c.number_of_steps, c.query_label, c.query_name, c.scoring_weight) for c in cases],
        CASES_SCHEMA,
    )


def case_steps(cases: DataFrame) -> DataFrame:
    """One row per step a case covers, so checks meet their case by an equi-join rather than a
    nested-loop range join. Its size is the total number of case steps, a small parameter."""
    return F.broadcast(
        cases.select(
            F.explode(F.sequence("base_step_id", F.col("base_step_id") + F.col("number_of_steps") - 1)).alias("step_id"),
            "query_label", "query_name", "scoring_weight",
        )
    )


def split_sides(captures: DataFrame) -> DataFrame:
    """Captured rows that belong to a check, with an ``is_expected`` marker."""
    return (
        captures.where(F.col("query_id").isNotNull() & F.col("side").isin("expected", "actual"))
        .select("step_id", "query_id", "row_hash", (F.col("side") == "expected").alias("is_expected"))
    )


def count_diff(rows: DataFrame) -> DataFrame:
    """Checks whose expected and actual row counts differ; a side without the check gives NULL."""
    return (
        rows.groupBy(*CHECK)
        .agg(
            F.sum(F.when(F.col("is_expected"), F.lit(1))).cast("bigint").alias("answer_total"),
            F.sum(F.when(~F.col("is_expected"), F.lit(1))).cast("bigint").alias("result_total"),
        )
        .where(~F.col("answer_total").eqNullSafe(F.col("result_total")))
        .select("query_id", "step_id", "answer_total", "result_total")
    )


def content_diff(rows: DataFrame) -> DataFrame:
    """Distinct fingerprints found on only one side of a check: 'missing' or 'extra'."""
    return (
        rows.groupBy(*CHECK, "row_hash")
        .agg(F.max(F.col("is_expected").cast("int")).alias("e"), F.min(F.col("is_expected").cast("int")).alias("a"))
        .where(F.col("e") == F.col("a"))
        .select("query_id", "step_id",
                F.when(F.col("e") == 1, F.lit("missing")).otherwise(F.lit("extra")).alias("category"),
                "row_hash")
    )


def error_classes(counts: DataFrame, contents: DataFrame) -> DataFrame:
    """Each failing check once: 'result_set_size' if its counts differ, else 'attribute_values'."""
    sized = counts.select(*CHECK).distinct().withColumn("p", F.lit(1))
    valued = contents.select(*CHECK).distinct().withColumn("p", F.lit(2))
    return (
        sized.unionByName(valued).groupBy(*CHECK).agg(F.min("p").alias("p"))
        .select(*CHECK, F.when(F.col("p") == 1, F.lit("result_set_size"))
                .otherwise(F.lit("attribute_values")).alias("err_category"))
    )


def case_attribution(rows: DataFrame, cases: DataFrame) -> DataFrame:
    """Every distinct check on either side whose step lies in a case, with that case's label."""
    return rows.select(*CHECK).distinct().join(case_steps(cases), "step_id").select(
        "step_id", "query_id", "query_label", "query_name"
    )


def _pass_counts_weighted(rows: DataFrame, errors: DataFrame, cases: DataFrame) -> DataFrame:
    expected = rows.where(F.col("is_expected")).select(*CHECK).distinct()
    failed = errors.select(*CHECK).withColumn("failed", F.lit(True))
    return (
        expected.join(case_steps(cases), "step_id").join(failed, CHECK, "left")
        .groupBy("query_label", "query_name", "scoring_weight")
        .agg(F.count(F.lit(1)).alias("total_cases"), F.count_if(F.col("failed").isNull()).alias("passed_cases"))
    )


def pass_counts(rows: DataFrame, errors: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case with expected checks: how many it expects and how many passed."""
    return _pass_counts_weighted(rows, errors, cases).select("query_label", "query_name", "total_cases", "passed_cases")


def weighted_score(rows: DataFrame, errors: DataFrame, cases: DataFrame) -> DataFrame:
    """Weighted score of each failing case, then the remaining and total score."""
    dec = T.DecimalType(12, 2)
    scored = _pass_counts_weighted(rows, errors, cases).withColumn(
        "final_score",
        F.round(
            F.col("scoring_weight").cast("decimal(20,0)") * F.col("passed_cases").cast("decimal(20,0)")
            / F.col("total_cases").cast("decimal(20,0)"),
            2,
        ).cast(dec),
    )
    failing = scored.where(F.col("passed_cases") < F.col("total_cases")).select(
        "query_label", "query_name", "final_score", "scoring_weight"
    )
    totals = scored.agg(
        F.sum(F.when(F.col("passed_cases") == F.col("total_cases"), F.col("final_score"))).alias("remaining"),
        F.sum("final_score").alias("total"),
    )
    remaining = totals.select(F.lit(None).cast("string").alias("query_label"),
                              F.lit("REMAINING CORRECT CASES").alias("query_name"),
                              F.col("remaining").cast(dec).alias("final_score"),
                              F.lit(None).cast("int").alias("scoring_weight"))
    total = totals.select(F.lit(None).cast("string").alias("query_label"), F.lit("TOTAL SCORE").alias("query_name"),
                          F.col("total").cast(dec).alias("final_score"), F.lit(None).cast("int").alias("scoring_weight"))
    return failing.unionByName(remaining).unionByName(total)


def category_rollup(counts: DataFrame, spark: SparkSession) -> DataFrame:
    """Unweighted totals of checks and passes per score category."""
    guide = spark.createDataFrame(list(SCORE_GUIDE), "score_tag string, score_category string")
    return (
        counts.withColumn("score_tag", F.substring("query_label", 2, 1))
        .join(F.broadcast(guide), "score_tag")
        .groupBy("score_tag", "score_category")
        .agg(F.sum("total_cases").cast("bigint").alias("total_possible"),
             F.sum("passed_cases").cast("bigint").alias("total_passed"))
    )


def status_classify(rows: DataFrame, counts: DataFrame, contents: DataFrame) -> DataFrame:
    """One status per query captured on the actual side: its first kind of error, or fully correct."""
    flagged = (
        counts.select("query_id", F.when(F.col("step_id") == 0, 1).otherwise(2).alias("p"))
        .unionByName(contents.select("query_id", F.when(F.col("step_id") == 0, 3).otherwise(4).alias("p")))
        .groupBy("query_id").agg(F.min("p").alias("p"))
    )
    titles = F.array(*[F.lit(t) for t in STATUS_TITLES])
    return (
        rows.where(~F.col("is_expected")).select("query_id").distinct()
        .join(flagged, "query_id", "left")
        .select(F.element_at(titles, F.coalesce(F.col("p"), F.lit(5))).alias("title"), "query_id")
    )


def status_rollup(statuses: DataFrame, spark: SparkSession) -> DataFrame:
    """Per status: how many queries have it and their ids in numeric order."""
    titles = spark.createDataFrame([(t,) for t in STATUS_TITLES], "query_status_category string")
    grouped = statuses.groupBy(F.col("title").alias("query_status_category")).agg(
        F.count(F.lit(1)).alias("number_affected"),
        F.array_join(F.transform(F.sort_array(F.collect_list("query_id")), lambda x: x.cast("string")), ",")
        .alias("queries_affected"),
    )
    return titles.join(grouped, "query_status_category", "left").select(
        "query_status_category", "number_affected", "queries_affected"
    )


def snapshot_changes(rows: DataFrame, step: int) -> DataFrame:
    """Actual rows added or removed between step 0 and ``step``, for queries captured at ``step``."""
    actual = rows.where(~F.col("is_expected")).select(*CHECK, "row_hash").distinct()
    at = actual.where(F.col("step_id") == step).select("query_id", "row_hash")
    base = actual.where(F.col("step_id") == 0).select("query_id", "row_hash")
    present = at.select("query_id").distinct()
    added = at.join(base, ["query_id", "row_hash"], "left_anti").withColumn("category", F.lit("added"))
    removed = (
        base.join(present, "query_id", "left_semi").join(at, ["query_id", "row_hash"], "left_anti")
        .withColumn("category", F.lit("removed"))
    )
    return added.unionByName(removed).select("query_id", "category", "row_hash")


def error_trace(contents: DataFrame, cases: DataFrame) -> DataFrame:
    """Every differing row labelled with its case and the table or view it came from."""
    names = F.create_map(*[x for qid, name in CAPTURE_QUERY_IDS.items() for x in (F.lit(qid), F.lit(name))])
    return contents.join(case_steps(cases), "step_id").select(
        F.col("query_label").alias("test_category"),
        F.col("query_name").alias("test_name"),
        F.col("step_id").alias("test_step_counter"),
        names[F.col("query_id")].alias("table_or_view_name"),
        F.col("category").alias("error_category"),
        "row_hash",
    )


# DuckDB statements of the same comparisons, over a row_captures view.

_SIDES_SQL = """
e AS (SELECT step_id, query_id, row_hash FROM row_captures WHERE side = 'expected' AND query_id IS NOT NULL),
a AS (SELECT step_id, query_id, row_hash FROM row_captures WHERE side = 'actual' AND query_id IS NOT NULL)"""

_CASES_SQL = "cases AS (SELECT * FROM (VALUES " + ", ".join(
    f"({c.base_step_id}, {c.number_of_steps}, '{c.query_label}', '{c.query_name}', {c.scoring_weight})"
    for c in standard_cases()
) + ") t(base_step_id, number_of_steps, query_label, query_name, scoring_weight))"

_COUNT_DIFF_BODY = """
SELECT coalesce(x.query_id, y.query_id) AS query_id, coalesce(x.step_id, y.step_id) AS step_id,
       x.n::BIGINT AS answer_total, y.n::BIGINT AS result_total
FROM (SELECT step_id, query_id, count(*) AS n FROM e GROUP BY ALL) x
FULL JOIN (SELECT step_id, query_id, count(*) AS n FROM a GROUP BY ALL) y
  ON x.step_id = y.step_id AND x.query_id = y.query_id
WHERE x.n IS DISTINCT FROM y.n"""

_CONTENT_DIFF_BODY = """
SELECT query_id, step_id, 'missing' AS category, row_hash FROM (SELECT * FROM e EXCEPT SELECT * FROM a)
UNION ALL
SELECT query_id, step_id, 'extra', row_hash FROM (SELECT * FROM a EXCEPT SELECT * FROM e)"""

COUNT_DIFF_SQL = "WITH " + _SIDES_SQL + _COUNT_DIFF_BODY
CONTENT_DIFF_SQL = "WITH " + _SIDES_SQL + _CONTENT_DIFF_BODY

_ERRORS_SQL = (
    "cd AS (" + _COUNT_DIFF_BODY + "),\nct AS (" + _CONTENT_DIFF_BODY + "),\n"
    "errs AS (SELECT step_id, query_id, 'result_set_size' AS err_category FROM (SELECT DISTINCT step_id, query_id FROM cd)\n"
    " UNION ALL SELECT DISTINCT step_id, query_id, 'attribute_values' FROM ct\n"
    " WHERE (step_id, query_id) NOT IN (SELECT (step_id, query_id) FROM cd))"
)
ERROR_CLASSES_SQL = "WITH " + _SIDES_SQL + ",\n" + _ERRORS_SQL + "\nSELECT * FROM errs"

CASE_ATTRIBUTION_SQL = "WITH " + _SIDES_SQL + ",\n" + _CASES_SQL + """
SELECT DISTINCT k.step_id, k.query_id, c.query_label, c.query_name
FROM (SELECT step_id, query_id FROM e UNION SELECT step_id, query_id FROM a) k
JOIN cases c ON k.step_id BETWEEN c.base_step_id AND c.base_step_id + c.number_of_steps - 1"""

_PASS_SQL = _CASES_SQL + """,
pc AS (
  SELECT c.query_label, c.query_name, c.scoring_weight, count(*)::BIGINT AS total_cases,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM errs x WHERE x.step_id = k.step_id AND x.query_id = k.query_id))::BIGINT AS passed_cases
  FROM (SELECT DISTINCT step_id, query_id FROM e) k
  JOIN cases c ON k.step_id BETWEEN c.base_step_id AND c.base_step_id + c.number_of_steps - 1
  GROUP BY ALL)"""

PASS_COUNTS_SQL = "WITH " + _SIDES_SQL + ",\n" + _ERRORS_SQL + ",\n" + _PASS_SQL + \
    "\nSELECT query_label, query_name, total_cases, passed_cases FROM pc"

WEIGHTED_SCORE_SQL = "WITH " + _SIDES_SQL + ",\n" + _ERRORS_SQL + ",\n" + _PASS_SQL + """,
s AS (SELECT *, round(CAST(scoring_weight AS DECIMAL(20,0)) * passed_cases / total_cases, 2)::DECIMAL(12,2) AS final_score FROM pc)
SELECT query_label, query_name, final_score, scoring_weight FROM s WHERE passed_cases < total_cases
UNION ALL SELECT NULL, 'REMAINING CORRECT CASES', sum(final_score) FILTER (WHERE passed_cases = total_cases)::DECIMAL(12,2), NULL FROM s
UNION ALL SELECT NULL, 'TOTAL SCORE', sum(final_score)::DECIMAL(12,2), NULL FROM s"""

CATEGORY_ROLLUP_SQL = "WITH " + _SIDES_SQL + ",\n" + _ERRORS_SQL + ",\n" + _PASS_SQL + """,
g AS (SELECT * FROM (VALUES """ + ", ".join(f"('{t}', '{n}')" for t, n in SCORE_GUIDE) + """) t(score_tag, score_category))
SELECT g.score_tag, g.score_category, sum(total_cases)::BIGINT AS total_possible, sum(passed_cases)::BIGINT AS total_passed
FROM pc JOIN g ON g.score_tag = substring(pc.query_label, 2, 1) GROUP BY ALL"""

_STATUS_SQL = """
st AS (
  SELECT CASE
    WHEN q.query_id IN (SELECT query_id FROM cd WHERE step_id = 0) THEN 'row_count_errors_initial_state'
    WHEN q.query_id IN (SELECT query_id FROM cd WHERE step_id <> 0) THEN 'row_count_errors_test_cases'
    WHEN q.query_id IN (SELECT query_id FROM ct WHERE step_id = 0) THEN 'column_errors_initial_state'
    WHEN q.query_id IN (SELECT query_id FROM ct WHERE step_id <> 0) THEN 'column_errors_test_cases'
    ELSE 'fully_correct' END AS title, q.query_id
  FROM (SELECT DISTINCT query_id FROM a) q)"""

STATUS_CLASSIFY_SQL = "WITH " + _SIDES_SQL + ",\n" + _ERRORS_SQL + ",\n" + _STATUS_SQL + "\nSELECT * FROM st"

STATUS_ROLLUP_SQL = "WITH " + _SIDES_SQL + ",\n" + _ERRORS_SQL + ",\n" + _STATUS_SQL + """,
t AS (SELECT * FROM (VALUES """ + ", ".join(f"('{t}')" for t in STATUS_TITLES) + """) v(query_status_category))
SELECT t.query_status_category, g.n::BIGINT AS number_affected, g.ids AS queries_affected
FROM t LEFT JOIN (SELECT title, count(*) AS n, string_agg(CAST(query_id AS VARCHAR), ',' ORDER BY query_id) AS ids
                  FROM st GROUP BY title) g ON g.title = t.query_status_category"""

SNAPSHOT_CHANGES_STEP = 360
SNAPSHOT_CHANGES_SQL = "WITH " + _SIDES_SQL + f""",
now_rows AS (SELECT DISTINCT query_id, row_hash FROM a WHERE step_id = {SNAPSHOT_CHANGES_STEP}),
b0 AS (SELECT DISTINCT query_id, row_hash FROM a WHERE step_id = 0)
SELECT query_id, 'added' AS category, row_hash FROM (SELECT * FROM now_rows EXCEPT SELECT * FROM b0)
UNION ALL
SELECT query_id, 'removed', row_hash FROM (SELECT * FROM b0 WHERE query_id IN (SELECT query_id FROM now_rows) EXCEPT SELECT * FROM now_rows)"""

ERROR_TRACE_SQL = "WITH " + _SIDES_SQL + ",\n" + _CASES_SQL + ",\nct AS (" + _CONTENT_DIFF_BODY + """),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"({q}, '{n}')" for q, n in CAPTURE_QUERY_IDS.items()) + """) t(query_id, name))
SELECT c.query_label AS test_category, c.query_name AS test_name, ct.step_id AS test_step_counter,
       names.name AS table_or_view_name, ct.category AS error_category, ct.row_hash
FROM ct JOIN cases c ON ct.step_id BETWEEN c.base_step_id AND c.base_step_id + c.number_of_steps - 1
LEFT JOIN names ON names.query_id = ct.query_id"""


# Queries over a folder holding row_captures.

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_sides(read_row_captures(spark, data_dir))


def count_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, count_diff(_rows(spark, data_dir)), "reconcile", "count_diff")


def content_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, content_diff(_rows(spark, data_dir)), "reconcile", "content_diff")


def error_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return error_classes(count_diff(rows), content_diff(rows))


def case_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_attribution(_rows(spark, data_dir), cases_frame(spark))


def pass_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return pass_counts(rows, error_classes(count_diff(rows), content_diff(rows)), cases_frame(spark))


def weighted_score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return weighted_score(rows, error_classes(count_diff(rows), content_diff(rows)), cases_frame(spark))


def category_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return category_rollup(pass_counts(rows, error_classes(count_diff(rows), content_diff(rows)), cases_frame(spark)), spark)


def status_classify_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return status_classify(rows, count_diff(rows), content_diff(rows))


def status_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    return status_rollup(status_classify(rows, count_diff(rows), content_diff(rows)), spark)


def snapshot_changes_query(spark: SparkSession, data_dir: str, step: int = SNAPSHOT_CHANGES_STEP) -> DataFrame:
    return snapshot_changes(_rows(spark, data_dir), step)


def error_trace_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_trace(content_diff(_rows(spark, data_dir)), cases_frame(spark))


def reconcile_captures(spark: SparkSession, captures: DataFrame, cases: DataFrame) -> DataFrame:
    """The whole reconciliation: differences are written once and every later table reads them
    back, so the captured rows are shuffled only for the two comparisons."""
    rows = split_sides(captures)
    counts = publish(spark, count_diff(rows), "reconcile", "count_diff")
    contents = publish(spark, content_diff(rows), "reconcile", "content_diff")
    errors = publish(spark, error_classes(counts, contents), "reconcile", "error_classes")
    passes = publish(spark, pass_counts(rows, errors, cases), "reconcile", "pass_counts")
    publish(spark, weighted_score(rows, errors, cases), "reconcile", "weighted_score")
    publish(spark, category_rollup(passes, spark), "reconcile", "category_rollup")
    statuses = publish(spark, status_classify(rows, counts, contents), "reconcile", "status_classify")
    publish(spark, status_rollup(statuses, spark), "reconcile", "status_rollup")
    publish(spark, error_trace(contents, cases), "reconcile", "error_trace")
    return statuses


def reconcile_captures_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_captures(spark, read_row_captures(spark, data_dir), cases_frame(spark))
