"""Snapshots of the state as captured result rows: text cells per row, and their fingerprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.functions.expressions import FINGERPRINT_WIDTH, cells, fingerprint
from hoverfleet.session import publish
from hoverfleet.sources.state import State, read_state

# query_id -> (table, row filter, captured columns in stored order)
CAPTURED_TABLES: dict[int, tuple[str, str | None, tuple[str, ...]]] = {
    10: ("users", None, ("username", "first_name", "last_name", "address", "birthdate")),
    11: ("staff_roles", "role = 'owner'", ("username",)),
    12: ("employees", None, ("username", "tax_id", "hired", "experience", "salary")),
    13: ("staff_roles", "role = 'pilot'", ("username", "license_id", "experience")),
    14: ("staff_roles", "role = 'worker'", ("username",)),
    15: ("ingredients", None, ("barcode", "iname", "weight")),
    16: ("locations", None, ("label", "x_coord", "y_coord", "space")),
    17: ("restaurants", None, ("long_name", "rating", "spent", "location", "funded_by")),
    18: ("delivery_services", None, ("id", "long_name", "home_base", "manager")),
    19: ("drones", None, ("id", "tag", "fuel", "capacity", "sales", "flown_by", "swarm_id", "swarm_tag", "hover")),
    20: ("payload", None, ("id", "tag", "barcode", "quantity", "price")),
    21: ("work_for", None, ("username", "id")),
}


def capture_state_rows(state: State, step_id: int = 0) -> DataFrame:
    """Every state row as (step_id, query_id, cells): values as text, NULL kept, repeats kept."""
    frames = []
    for qid, (table, cond, cols) in CAPTURED_TABLES.items():
        df = state[table]
        if cond:
            df = df.where(F.expr(cond))
        frames.append(df.select(F.lit(step_id).alias("step_id"), F.lit(qid).alias("query_id"), cells(*cols).alias("cells")))
    return reduce(DataFrame.unionByName, frames)


def fingerprint_state_rows(state: State, step_id: int = 0) -> DataFrame:
    """Every state row as (step_id, query_id, row_hash), comparable with captured fingerprints."""
    return capture_state_rows(state, step_id).select(
        "step_id", "query_id", fingerprint(F.col("cells")).alias("row_hash")
    )


def _capture_sql(hash_rows: bool) -> str:
    parts = []
    for qid, (table, cond, cols) in CAPTURED_TABLES.items():
        casts = [f"CAST({c} AS VARCHAR)" for c in cols]
        if hash_rows:
            body = " || '#' || ".join(f"coalesce({c}, '')" for c in casts) + \
                f" || repeat('#', {FINGERPRINT_WIDTH - len(cols)})"
            value = f"lower(replace({body}, ' ', '')) AS row_hash"
        else:
            value = "[" + ", ".join(casts) + "] AS cells"
        parts.append(f"SELECT 0 AS step_id, {qid} AS query_id, {value} FROM {table}" + (f" WHERE {cond}" if cond else ""))
    return "\nUNION ALL\n".join(parts)


CAPTURE_STATE_ROWS_SQL = _capture_sql(False)
FINGERPRINT_STATE_ROWS_SQL = _capture_sql(True)


def capture_state_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the state and write the captures partitioned by step."""
    return publish(spark, capture_state_rows(read_state(spark, data_dir)), "captures", "state_rows",
                   partition_by=("step_id",)).select("step_id", "query_id", "cells")


def fingerprint_state_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprint_state_rows(read_state(spark, data_dir))
