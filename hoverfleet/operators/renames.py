"""Renaming keys everywhere they are referenced, with all requests judged together.

A new name may be one that another request gives up, so requests form chains and rings: ``a`` may
become ``b`` if ``b`` becomes ``c``, and two keys may swap. A chain holds if it ends at a free name, a ring always.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoverfleet.operators.chains import broken_chains
from hoverfleet.operators.integrity import FOREIGN_KEYS
from hoverfleet.schema import text_length
from hoverfleet.session import checkpoint_dir, publish
from hoverfleet.sources.state import State, read_rename_requests, read_state

#: The column that each kind of request renames.
RENAMED = {"username": ("users", "username"), "label": ("locations", "label")}


def columns_holding(table: str, column: str) -> list[tuple[str, str]]:
    """``column`` and all columns that refer to it, directly or through another table."""
    found = [(table, column)]
    for parent in found:
        for fk in FOREIGN_KEYS:
            found += [
                (fk.child, c) for c, p in zip(fk.child_cols, fk.parent_cols)
                if (fk.parent, p) == parent and (fk.child, c) not in found
            ]
    return found


def _cells(state: State, kind: str) -> DataFrame:
    """Every value that keys of this ``kind`` have in the state, as often as it stands there."""
    return reduce(DataFrame.unionByName, [
        state[t].where(F.col(c).isNotNull()).select(F.col(c).alias("cell")) for t, c in columns_holding(*RENAMED[kind])
    ])


def _first_reasons(requests: DataFrame, state: State) -> DataFrame:
    """Different requests with a reason where one can be refused without looking at where its new name leads."""
    kind = F.col("kind")
    longest = F.when(kind == "username", text_length("users", "username")).otherwise(text_length("locations", "label"))
    known = _tagged(lambda k: state[RENAMED[k][0]].select(F.col(RENAMED[k][1]).alias("old_key"))).withColumn("known", F.lit(True))
    judged = requests.select("kind", "old_key", "new_key").distinct().join(known, ["kind", "old_key"], "left").withColumn("reason", (
        F.when(~F.coalesce(kind.isin(*RENAMED), F.lit(False)), "unknown_kind")
        .when(F.col("known").isNull(), "no_such_key").when(F.col("new_key").isNull(), "no_new_name")
        .when(F.length("new_key") > longest, "name_too_long").when(F.col("new_key") == F.col("old_key"), "same_name")
    ))
    # Requests that are refused already don't stand in the way of others.
    for shared, reason in (("old_key", "two_new_names"), ("new_key", "wanted_twice")):
        rivals = F.count_if(F.col("reason").isNull()).over(Window.partitionBy("kind", shared))
        judged = judged.withColumn("rivals", rivals).withColumn("reason", F.coalesce("reason", F.when(F.col("rivals") > 1, reason)))
    return judged.select("kind", "old_key", "new_key", "reason")


def _tagged(keys) -> DataFrame:
    """The different keys of every kind, with their kind."""
    return reduce(DataFrame.unionByName, [keys(k).distinct().withColumn("kind", F.lit(k)) for k in RENAMED])


def judge_renames(requests: DataFrame, state: State) -> DataFrame:
    """Every different request with the reason why it is refused (NULL if it is granted): kind, old_key, new_key, reason.

    Names count as used if any referring column holds them, also where the user or location itself is missing.
    """
    checkpoint_dir(requests.sparkSession)
    judged = _first_reasons(requests, state).checkpoint()
    used = _tagged(lambda k: _cells(state, k).select(F.col("cell").alias("new_key"))).withColumn("used", F.lit(True))
    asked = judged.where("reason IS NULL")
    name = lambda column: F.to_json(F.array("kind", column))
    given_up = asked.select("kind", F.col("old_key").alias("new_key"), F.lit(True).alias("leaves"))
    # A name in use is free only if its own key is renamed.
    ends = F.when(F.col("used").isNull(), True).when(F.col("leaves").isNull(), False)
    links = asked.join(used, ["kind", "new_key"], "left").join(given_up, ["kind", "new_key"], "left").select(
        name("old_key").alias("node"), name("new_key").alias("next"), ends.alias("holds"))
    refused = broken_chains(links).withColumn("blocked", F.lit("name_in_use"))
    return judged.where("reason IS NOT NULL").unionByName(
        asked.withColumn("node", name("old_key")).join(refused, "node", "left").select("kind", "old_key", "new_key", F.col("blocked").alias("reason")))


def rename_keys(requests: DataFrame, state: State) -> tuple[DataFrame, State]:
    """Rename what can be renamed, everywhere at once: (kind, old_key, new_key, accepted, reason, cells_changed) and the new state."""
    judged = judge_renames(requests, state).checkpoint()
    granted = judged.where("reason IS NULL").select("kind", "old_key", "new_key")
    changed = dict(state)
    for kind, key in RENAMED.items():
        names = granted.where(F.col("kind") == kind)
        for table, column in columns_holding(*key):
            new = names.select(F.col("old_key").alias(column), F.col("new_key").alias("_new"))
            changed[table] = changed[table].join(new, column, "left").withColumn(column, F.coalesce("_new", column)).select(*state[table].columns)
    counts = reduce(DataFrame.unionByName, [
        _cells(state, k).groupBy(F.col("cell").alias("old_key")).agg(F.count("*").alias("cells")).withColumn("kind", F.lit(k)) for k in RENAMED
    ])
    accepted = F.col("reason").isNull()
    outcome = judged.join(counts, ["kind", "old_key"], "left").select(
        "kind", "old_key", "new_key", accepted.alias("accepted"), "reason", F.when(accepted, F.col("cells")).otherwise(0).alias("cells_changed"))
    return outcome, changed


def cascade_rename_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant or refuse every rename request, and write the tables that hold renamed keys."""
    outcome, state = rename_keys(read_rename_requests(spark, data_dir), read_state(spark, data_dir))
    for table in sorted({t for key in RENAMED.values() for t, _ in columns_holding(*key)}):
        publish(spark, state[table], "renamed", "state", table)
    return publish(spark, outcome, "renamed", "requests")
