"""Analytics over the command log: deduplication, argument validation, late arrivals,
approximate sizes and flight fuel costs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.functions.expressions import fuel_between
from hoverfleet.operators.scan import exclusive_running_max
from hoverfleet.schema import COMMAND_ARGS, COMMAND_NAMES, TEXT_ARGS, arg_text_length
from hoverfleet.sources.state import (
    State,
    distinct_drones,
    distinct_payload,
    read_command_log,
    read_row_captures,
    read_state,
)


def dedupe_command_log(log: DataFrame) -> DataFrame:
    """One row per seq. Rows that share a seq are repeated deliveries of one command."""
    return log.dropDuplicates(["seq"])


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def missing_argument(op: str) -> Column:
    return _any([F.col(a).isNull() for a in COMMAND_ARGS[op]])


def too_long_argument(op: str) -> Column:
    return _any([
        F.coalesce(F.length(a) > arg_text_length(op, a), F.lit(False))
        for a in COMMAND_ARGS[op] if a in TEXT_ARGS
    ])


def argument_problem(ops: tuple[str, ...] = COMMAND_NAMES) -> Column:
    """The first problem that rejects a command before any guard, or NULL: 'unknown_op',
    'missing_argument' or 'too_long'. Only commands of the kinds ``ops`` are known."""
    op = F.col("op")
    expr = F.when(~F.coalesce(op.isin(*ops), F.lit(False)), F.lit("unknown_op"))
    missing = _any([(op == name) & missing_argument(name) for name in ops])
    long = _any([(op == name) & too_long_argument(name) for name in ops])
    return expr.when(missing, F.lit("missing_argument")).when(long, F.lit("too_long"))


def validate_command_args(log: DataFrame) -> DataFrame:
    """Commands that must be rejected before any guard, with their first problem."""
    failing = log.select("seq", "op", argument_problem().alias("problem")).where(F.col("problem").isNotNull())
    return dedupe_command_log(failing)


def _validate_sql() -> str:
    def any_of(conds):
        return "(" + " OR ".join(conds) + ")" if conds else "FALSE"
    missing = " OR ".join(
        f"(op = '{n}' AND {any_of([f'{a} IS NULL' for a in COMMAND_ARGS[n]])})" for n in COMMAND_NAMES
    )
    long = " OR ".join(
        f"(op = '{n}' AND {any_of([f'length({a}) > {arg_text_length(n, a)}' for a in COMMAND_ARGS[n] if a in TEXT_ARGS])})"
        for n in COMMAND_NAMES
    )
    known = ", ".join(f"'{n}'" for n in COMMAND_NAMES)
    return f"""
SELECT seq, op, problem FROM (
  SELECT seq, op, CASE WHEN op NOT IN ({known}) THEN 'unknown_op'
                       WHEN {missing} THEN 'missing_argument'
                       WHEN {long} THEN 'too_long' END AS problem
  FROM (SELECT DISTINCT ON (seq) * FROM command_log)) WHERE problem IS NOT NULL"""


VALIDATE_COMMAND_ARGS_SQL = _validate_sql()
DEDUPE_COMMAND_LOG_SQL = "SELECT DISTINCT * FROM command_log"

LATE_AFTER_SECONDS = 3600


def late_commands(log: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Commands issued more than ``late_after_seconds`` before the latest command earlier in seq."""
    cmds = dedupe_command_log(log.select("seq", "issued_at"))
    scanned = exclusive_running_max(cmds, "seq", "issued_at", "latest_before")
    lateness = F.floor((F.unix_micros("latest_before") - F.unix_micros("issued_at")) / F.lit(1_000_000)).cast("bigint")
    return (
        scanned.select("seq", "issued_at", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > late_after_seconds)
    )


LATE_COMMANDS_SQL = f"""
WITH c AS (SELECT DISTINCT seq, issued_at FROM command_log),
m AS (SELECT seq, issued_at, max(issued_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM c)
SELECT seq, issued_at, floor((epoch_us(prev) - epoch_us(issued_at)) / 1000000)::BIGINT AS lateness_seconds
FROM m WHERE (epoch_us(prev) - epoch_us(issued_at)) / 1000000 > {LATE_AFTER_SECONDS}
"""

APPROX_RSD = 0.01


def approx_ingredients_per_location(state: State) -> DataFrame:
    """Approximate distinct barcodes on offer per drone location (HyperLogLog++)."""
    drones = distinct_drones(state["drones"]).select("id", "tag", "hover")
    return (
        state["payload"].select("id", "tag", "barcode").join(drones, ["id", "tag"])
        .groupBy("hover").agg(F.approx_count_distinct("barcode", APPROX_RSD).cast("double").alias("approx_barcodes"))
    )


APPROX_INGREDIENTS_PER_LOCATION_SQL = """
SELECT d.hover, count(DISTINCT p.barcode)::DOUBLE AS approx_barcodes
FROM payload p JOIN (SELECT DISTINCT ON (id, tag) id, tag, hover FROM drones) d ON d.id = p.id AND d.tag = p.tag
GROUP BY d.hover
"""


def approx_distinct_row_hashes(captures: DataFrame) -> DataFrame:
    """Approximate distinct fingerprints per side and check (NULL query ids are their own group)."""
    return captures.groupBy("side", "step_id", "query_id").agg(
        F.approx_count_distinct("row_hash", APPROX_RSD).cast("double").alias("approx_hashes")
    )


APPROX_DISTINCT_ROW_HASHES_SQL = """
SELECT side, step_id, query_id, count(DISTINCT row_hash)::DOUBLE AS approx_hashes FROM row_captures GROUP BY ALL
"""

MEDIAN_ACCURACY = 100_000


def approx_fuel_median(state: State) -> DataFrame:
    """Approximate median fuel per service over its distinct drones (smallest fuel of a repeated key)."""
    drones = state["drones"].groupBy("id", "tag").agg(F.min("fuel").alias("fuel"))
    return drones.groupBy("id").agg(F.percentile_approx("fuel", 0.5, MEDIAN_ACCURACY).alias("fuel_median"))


def drone_cargo_manifest(state: State) -> DataFrame:
    """Per drone: packages, value and weight aboard against its capacity."""
    drones = state["drones"].groupBy("id", "tag").agg(F.min("capacity").alias("capacity"))
    weights = state["ingredients"].select("barcode", "weight").dropDuplicates(["barcode"])
    cargo = (
        distinct_payload(state["payload"]).join(weights, "barcode", "left")
        .groupBy("id", "tag")
        .agg(
            F.sum("quantity").alias("packages"),
            F.sum(F.col("quantity").cast("bigint") * F.col("price")).alias("cargo_value"),
            F.sum(F.col("quantity").cast("bigint") * F.col("weight")).alias("cargo_weight"),
        )
    )
    packages = F.coalesce(F.col("packages"), F.lit(0)).cast("bigint")
    return drones.join(cargo, ["id", "tag"], "left").select(
        "id", "tag", "capacity", packages.alias("packages"),
        F.coalesce(F.col("cargo_value"), F.lit(0)).cast("bigint").alias("cargo_value"),
        F.coalesce(F.col("cargo_weight"), F.lit(0)).cast("bigint").alias("cargo_weight"),
        (packages > F.col("capacity")).alias("over_capacity"),
    )


DRONE_CARGO_MANIFEST_SQL = """
WITH d AS (SELECT id, tag, min(capacity) AS capacity FROM drones GROUP BY id, tag),
i AS (SELECT DISTINCT ON (barcode) barcode, weight FROM ingredients),
c AS (SELECT p.id, p.tag, sum(p.quantity) AS n, sum(p.quantity::BIGINT * p.price) AS v, sum(p.quantity::BIGINT * i.weight) AS w
      FROM (SELECT DISTINCT ON (id, tag, barcode) * FROM payload) p LEFT JOIN i ON i.barcode = p.barcode GROUP BY p.id, p.tag)
SELECT d.id, d.tag, d.capacity, coalesce(c.n, 0)::BIGINT AS packages, coalesce(c.v, 0)::BIGINT AS cargo_value,
       coalesce(c.w, 0)::BIGINT AS cargo_weight, coalesce(c.n, 0) > d.capacity AS over_capacity
FROM d LEFT JOIN c ON c.id = d.id AND c.tag = d.tag
"""


def leg_fuel_cost(commands: DataFrame, state: State) -> DataFrame:
    """Fuel each requested flight needs outbound, and back from the destination to home base."""
    flights = dedupe_command_log(commands.where(F.col("op") == "fly_drone")).select("seq", "id", "tag", "destination")
    drones = distinct_drones(state["drones"]).select("id", "tag", F.col("hover").alias("departure"))
    bases = state["delivery_services"].dropDuplicates(["id"]).select("id", "home_base")
    locs = state["locations"].dropDuplicates(["label"])

    def at(label_col: str, prefix: str) -> DataFrame:
        return locs.select(F.col("label").alias(label_col), F.col("x_coord").alias(prefix + "x"),
                           F.col("y_coord").alias(prefix + "y"))

    j = (
        flights.join(drones, ["id", "tag"], "left")
        .join(bases, "id", "left")
        .join(at("departure", "a_"), "departure", "left")
        .join(at("destination", "b_"), "destination", "left")
        .join(at("home_base", "h_"), "home_base", "left")
    )
    c = F.col
    return j.select(
        "seq", "departure", "destination",
        fuel_between(c("departure"), c("destination"), c("a_x"), c("a_y"), c("b_x"), c("b_y")).alias("outbound_fuel"),
        fuel_between(c("destination"), c("home_base"), c("b_x"), c("b_y"), c("h_x"), c("h_y")).alias("return_fuel"),
    )


LEG_FUEL_COST_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) seq, id, tag, destination FROM command_log WHERE op = 'fly_drone'),
d AS (SELECT DISTINCT ON (id, tag) id, tag, hover FROM drones),
s AS (SELECT DISTINCT ON (id) id, home_base FROM delivery_services),
l AS (SELECT DISTINCT ON (label) label, x_coord AS x, y_coord AS y FROM locations),
j AS (SELECT f.seq, d.hover AS departure, f.destination, s.home_base, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, h.x AS x3, h.y AS y3
      FROM f LEFT JOIN d ON d.id = f.id AND d.tag = f.tag LEFT JOIN s ON s.id = f.id
      LEFT JOIN l a ON a.label = d.hover LEFT JOIN l b ON b.label = f.destination LEFT JOIN l h ON h.label = s.home_base)
SELECT seq, departure, destination,
  CASE WHEN departure IS NULL OR destination IS NULL THEN NULL WHEN departure = destination THEN 0
       ELSE (1 + floor(sqrt(((x1 - x2)::BIGINT * (x1 - x2) + (y1 - y2)::BIGINT * (y1 - y2))::DOUBLE)))::INT END AS outbound_fuel,
  CASE WHEN destination IS NULL OR home_base IS NULL THEN NULL WHEN destination = home_base THEN 0
       ELSE (1 + floor(sqrt(((x2 - x3)::BIGINT * (x2 - x3) + (y2 - y3)::BIGINT * (y2 - y3))::DOUBLE)))::INT END AS return_fuel
FROM j
"""


# Queries over a folder of tables.

def dedupe_command_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_command_log(read_command_log(spark, data_dir))


def validate_command_args_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_command_args(read_command_log(spark, data_dir))


def late_commands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_commands(read_command_log(spark, data_dir))


def approx_ingredients_per_location_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ingredients_per_location(read_state(spark, data_dir))


def approx_distinct_row_hashes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_row_hashes(read_row_captures(spark, data_dir))


def approx_fuel_median_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_fuel_median(read_state(spark, data_dir))


def drone_cargo_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return drone_cargo_manifest(read_state(spark, data_dir))


def leg_fuel_cost_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return leg_fuel_cost(read_command_log(spark, data_dir), read_state(spark, data_dir))
