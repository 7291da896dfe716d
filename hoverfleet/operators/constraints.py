"""Reducing a state to the rows that a database enforcing all its keys would accept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoverfleet.operators.chains import broken_chains
from hoverfleet.operators.integrity import FOREIGN_KEYS, UNIQUE_COLUMNS, ForeignKey, foreign_key_orphans
from hoverfleet.schema import PRIMARY_KEYS, STATE_TABLES
from hoverfleet.session import materialize
from hoverfleet.sources.state import State


def parents_first() -> list[str]:
    """The state's tables, each after those it refers to."""
    order: list[str] = []
    while len(order) < len(STATE_TABLES):
        order += [t for t in STATE_TABLES if t not in order
                  and all(fk.parent in (t, *order) for fk in FOREIGN_KEYS if fk.child == t)]
    return order


def shared_values(state: State) -> DataFrame:
    """Rows that share a unique value with another key: table_name, key_text, rule (the column)."""
    frames = []
    for table, column, key, condition in UNIQUE_COLUMNS:
        rows = state[table].where(F.col(column).isNotNull())
        rows = rows.where(condition) if condition else rows
        shared = rows.groupBy(column).agg(F.count_distinct(key).alias("holders")).where("holders > 1")
        frames.append(rows.join(shared, column, "left_semi").select(
            F.lit(table).alias("table_name"), _key(table).alias("key_text"), F.lit(column).alias("rule")))
    return reduce(DataFrame.unionByName, frames)


def _key(table: str):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])


def _referring(fk: ForeignKey):
    """Whether a row of the child table has this reference at all."""
    some = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.child_cols])
    return some & F.expr(fk.child_filter) if fk.child_filter else some


def _without_orphans(rows: DataFrame, fk: ForeignKey, parent: DataFrame, clear: bool) -> DataFrame:
    """``rows`` without those whose reference matches nothing in ``parent``, or with that reference cleared."""
    parent = parent.where(fk.parent_filter) if fk.parent_filter else parent
    keys = parent.select([F.col(p).alias(f"_{c}") for p, c in zip(fk.parent_cols, fk.child_cols)]).distinct().withColumn("_found", F.lit(True))
    matched = rows.join(keys, reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_{c}") for c in fk.child_cols]), "left")
    orphan = _referring(fk) & F.col("_found").isNull()
    if not clear:
        return matched.where(~orphan).select(*rows.columns)
    return matched.select([F.when(~orphan, F.col(c)).alias(c) if c in fk.child_cols else F.col(c) for c in rows.columns])


def _without_lost_leaders(rows: DataFrame, fk: ForeignKey) -> DataFrame:
    """``rows`` of a table that refers to itself, without those whose chain of references ends at a missing row."""
    name = lambda columns: F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))
    there = rows.select(name(fk.parent_cols).alias("next"), _referring(fk).alias("goes_on"))
    links = rows.where(_referring(fk)).select(name(fk.parent_cols).alias("node"), name(fk.child_cols).alias("next")).join(there, "next", "left")
    lost = broken_chains(links.select("node", "next", F.when(F.col("goes_on").isNull(), False).when(~F.col("goes_on"), True).alias("holds")))
    return rows.withColumn("node", name(fk.parent_cols)).join(lost, "node", "left_anti").drop("node")


def enforce_constraints(state: State, clear: tuple[str, ...] = ()) -> tuple[State, DataFrame]:
    """The largest part of ``state`` in which no unique value is shared and every reference holds.

    Returns it with the constraints that the other rows break: table_name, key_text, rule (the name of the reference,
    or the unique column). Each key of ``state`` must have one row. References named in ``clear`` don't
    cost their row: they become NULL where they don't hold, and are reported alike.
    """
    spark = state["users"].sparkSession
    shared = materialize(spark, shared_values(state), "shared-values")
    final: State = {}
    for table in parents_first():
        rows = state[table]
        if any(t == table for t, *_ in UNIQUE_COLUMNS):
            taken = shared.where(F.col("table_name") == table).select(F.col("key_text").alias("_key")).distinct()
            rows = rows.withColumn("_key", _key(table)).join(taken, "_key", "left_anti").drop("_key")
        own = [fk for fk in FOREIGN_KEYS if fk.child == table]
        for fk in own:
            if fk.parent != table:
                rows = _without_orphans(rows, fk, final[fk.parent], fk.name in clear)
        for fk in own:
            if fk.parent == table:
                rows = materialize(spark, rows, f"enforced-{table}")
                rows = _without_orphans(rows, fk, rows, True) if fk.name in clear else _without_lost_leaders(rows, fk)
        final[table] = materialize(spark, rows, f"enforced-{table}")
    broken = [
        foreign_key_orphans(state[fk.child], final[fk.parent], fk).select(
            F.lit(fk.child).alias("table_name"), F.col("child_key").alias("key_text"), F.col("fk_name").alias("rule"))
        for fk in FOREIGN_KEYS
    ]
    return final, reduce(DataFrame.unionByName, [shared, *broken]).distinct()
