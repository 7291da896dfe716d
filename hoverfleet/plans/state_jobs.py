"""Jobs over the whole fleet state: typed load with quarantine, snapshots and published reports."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.operators.constraints import enforce_constraints
from hoverfleet.operators.drafts import OPTIONAL_REFERENCES, read_drafts, state_from_drafts
from hoverfleet.operators.integrity import _failed_rules
from hoverfleet.operators.reports import REPORTS
from hoverfleet.schema import PRIMARY_KEYS, STATE_SCHEMAS, STATE_TABLES
from hoverfleet.session import materialize, output_path, publish
from hoverfleet.sources.state import State, read_state, read_table, table_path


def classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``table`` with how many times each was read and the rules it breaks:
    column rules, and 'conflicting_key' where rows that are not all equal share its key."""
    cols = [f.name for f in STATE_SCHEMAS[table].fields]
    key = list(PRIMARY_KEYS[table])
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    conflicts = (
        distinct.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        .groupBy(*key).agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1).select(*key, F.lit(True).alias("conflict"))
    )
    conflict_rule = F.when(
        F.col("conflict"),
        F.array(F.struct(F.lit("|".join(key)).alias("column_name"), F.lit("conflicting_key").alias("problem"))),
    ).otherwise(F.array())
    return distinct.join(conflicts, key, "left").select(
        *cols, "copies", F.concat(_failed_rules(table), conflict_rule).alias("rules")
    )


def kept_rows(state: State) -> State:
    """The rows of each table that break no column rule and share their key with no other row, each once."""
    return {t: classify_rows(state[t], t).where(F.size("rules") == 0).select(*[f.name for f in STATE_SCHEMAS[t].fields]) for t in state}


def enforce_state_constraints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the part of the clean state in which all keys hold, and return why other rows were set aside."""
    clean = {t: materialize(spark, df, f"clean-{t}") for t, df in kept_rows(read_state(spark, data_dir)).items()}
    final, broken = enforce_constraints(clean)
    for table in STATE_TABLES:
        publish(spark, final[table], "constrained", "state", table)
    return publish(spark, broken, "constrained", "quarantine")


def normalize_drafts(drafts: dict[str, DataFrame]) -> tuple[State, DataFrame]:
    """The ten state tables that the draft tables hold, and what was set aside: table_name, key_text, rule, row_kept.

    Rules are those of a clean load ('column: problem'), the columns whose values must be unique, and the
    names of references. A restaurant, drone or follower whose funder, pilot or leader is unknown stays without it.
    """
    spark = drafts["draft_people"].sparkSession
    state, investments = state_from_drafts(drafts)
    rows = {t: materialize(spark, classify_rows(df, t), f"draft-{t}") for t, df in state.items()}
    clean = {t: df.where(F.size("rules") == 0).select(*STATE_SCHEMAS[t].fieldNames()) for t, df in rows.items()}
    final, broken = enforce_constraints(clean, clear=OPTIONAL_REFERENCES)
    faulty = [
        df.select(F.lit(t).alias("table_name"), F.concat_ws("|", *[F.col(k).cast("string") for k in PRIMARY_KEYS[t]]).alias("key_text"),
                  F.explode("rules").alias("r")).select("table_name", "key_text", F.concat_ws(": ", "r.column_name", "r.problem").alias("rule"))
        for t, df in rows.items()
    ]
    left_out = reduce(DataFrame.unionByName, [investments, broken, *faulty]).distinct()
    optional = F.col("rule").isin("funder_not_an_owner", *OPTIONAL_REFERENCES)
    return final, left_out.withColumn("row_kept", optional)


def normalize_draft_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten tables converted from the drafts, and return what was set aside and why."""
    state, left_out = normalize_drafts(read_drafts(spark, data_dir))
    for table in STATE_TABLES:
        publish(spark, state[table], "normalized", "state", table)
    return publish(spark, left_out, "normalized", "set_aside")


def load_fleet_state(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    """Read the ten tables with their declared schemas, write good rows (deduplicated, keys
    unique) as typed state under ``target_dir`` and bad rows with their rules to a quarantine
    table, and return per-table row counts."""
    summaries = []
    quarantine = []
    for table in STATE_TABLES:
        cols = [f.name for f in STATE_SCHEMAS[table].fields]
        rows = materialize(spark, classify_rows(read_table(spark, data_dir, table), table), f"load-{table}")
        good = rows.where(F.size("rules") == 0).select(*cols)
        good.write.mode("overwrite").parquet(table_path(target_dir, table))
        quarantine.append(
            rows.where(F.size("rules") > 0).select(
                F.lit(table).alias("table_name"), F.col("rules"),
                F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"), "copies",
            )
        )
        summaries.append(rows.agg(
            F.lit(table).alias("table_name"),
            F.sum("copies").cast("bigint").alias("rows_read"),
            F.count_if(F.size("rules") == 0).cast("bigint").alias("rows_kept"),
            F.count_if(F.size("rules") > 0).cast("bigint").alias("rows_quarantined"),
        ))
    reduce(DataFrame.unionByName, quarantine).write.mode("overwrite").parquet(target_dir.rstrip("/") + "/_quarantine")
    return reduce(DataFrame.unionByName, summaries).select(
        "table_name", F.coalesce("rows_read", F.lit(0)).alias("rows_read"), "rows_kept", "rows_quarantined"
    )


def load_fleet_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_fleet_state(spark, data_dir, output_path(spark, "state", "clean"))


def snapshot_state(spark: SparkSession, state: State, name: str) -> str:
    """Save every state table under the snapshot ``name``; returns the snapshot folder."""
    folder = output_path(spark, "snapshots", name)
    for table in STATE_TABLES:
        state[table].write.mode("overwrite").parquet(table_path(folder, table))
    return folder


def restore_state(spark: SparkSession, name: str) -> State:
    """Read back every table of the snapshot ``name`` with its declared schema."""
    return read_state(spark, output_path(spark, "snapshots", name))


def restore_state_snapshot_query(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Snapshot the state, restore all ten tables from the snapshot and count the restored rows."""
    name = name or f"initial-{uuid.uuid4().hex[:12]}"
    snapshot_state(spark, read_state(spark, data_dir), name)
    restored = restore_state(spark, name)
    return reduce(DataFrame.unionByName, [
        restored[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in STATE_TABLES
    ])


def publish_reports(spark: SparkSession, state: State, folder: tuple[str, ...] = ("reports",)) -> DataFrame:
    """Write each of the six reports as a table; return row counts."""
    counts = []
    for name, report in REPORTS.items():
        written = publish(spark, report(state), *folder, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def publish_fleet_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_reports(spark, read_state(spark, data_dir))
