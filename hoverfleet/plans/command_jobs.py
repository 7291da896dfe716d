"""Command jobs: apply one kind of command or the whole log, publish the changed state, keep
rejected commands as dead letters, and report on the outcomes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.operators.commands.engine import RunResult, apply_commands
from hoverfleet.operators.commands.feeds import daily_sales, location_history, state_changes
from hoverfleet.operators.commands.rows import CHANGES
from hoverfleet.operators.reports import service_view
from hoverfleet.schema import STATE_TABLES
from hoverfleet.session import output_path, publish
from hoverfleet.sources.state import read_command_log, read_state, table_path

DEAD_LETTERS = "dead_letters"


def write_dead_letters(spark: SparkSession, outcomes: DataFrame, source: str, run: str) -> None:
    """Add a run's rejected commands, with their reasons, to the dead-letter table.

    Each run has one folder there, which a repeat of the run replaces, so a stop before or during the
    write loses nothing and a repeat adds nothing twice.
    """
    rejected = outcomes.where(~F.col("accepted")).select(
        "seq", "op", "issued_at", "reason", F.lit(source).alias("source"), F.current_timestamp().alias("recorded_at")
    )
    rejected.write.mode("overwrite").parquet(output_path(spark, DEAD_LETTERS, f"run={run}"))


def input_fingerprint(spark: SparkSession, data_dir: str, ops: tuple[str, ...] | None) -> str:
    """A digest of the input files (paths, sizes, modification times) and the commands applied,
    naming the run folder: a job run again on unchanged inputs resumes the same run."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [",".join(ops) if ops else "*"]
    for t in (*STATE_TABLES, "command_log"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def run_log(spark: SparkSession, data_dir: str, ops: tuple[str, ...] | None, name: str,
            folder: str | None = None) -> RunResult:
    """Apply the log of ``data_dir`` (only ``ops`` if given) to its state; write the tables the
    commands change, and the rejected commands as dead letters."""
    state = read_state(spark, data_dir)
    key = "all" if ops is None else "-".join(ops)
    folder = folder or output_path(spark, "command_runs", f"{key}-{input_fingerprint(spark, data_dir, ops)}")
    result = apply_commands(spark, state, read_command_log(spark, data_dir), folder, ops)
    changed = STATE_TABLES if ops is None else sorted({t for o in ops for t in CHANGES[o]})
    for t in changed:
        publish(spark, result.state[t], "commands", name, "state", t)
    write_dead_letters(spark, result.outcomes, key, folder.rstrip("/").rsplit("/", 1)[-1])
    return result


def command_batch(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    """Outcomes (seq, accepted, reason) of the log's ``op`` commands applied in seq order."""
    return run_log(spark, data_dir, (op,), op).outcomes.select("seq", "accepted", "reason")


def add_owner_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_owner")


def add_employee_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_employee")


def add_pilot_role_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_pilot_role")


def add_worker_role_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_worker_role")


def add_ingredient_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_ingredient")


def add_drone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_drone")


def add_restaurant_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_restaurant")


def add_service_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_service")


def add_location_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "add_location")


def start_funding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "start_funding")


def hire_employee_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "hire_employee")


def fire_employee_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "fire_employee")


def manage_service_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "manage_service")


def takeover_drone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "takeover_drone")


def join_swarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "join_swarm")


def leave_swarm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "leave_swarm")


def load_drone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "load_drone")


def refuel_drone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "refuel_drone")


def fly_drone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "fly_drone")


def purchase_ingredient_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "purchase_ingredient")


def remove_ingredient_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "remove_ingredient")


def remove_drone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "remove_drone")


def remove_pilot_role_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_batch(spark, data_dir, "remove_pilot_role")


def apply_command_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole log; outcomes (seq, op, accepted, reason) of every distinct seq."""
    return run_log(spark, data_dir, None, "apply_command_log").outcomes.select("seq", "op", "accepted", "reason")


def dead_letter_commands_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole log and return its rejected commands, as written to the dead letters."""
    outcomes = run_log(spark, data_dir, None, "dead_letter_commands").outcomes
    return outcomes.where(~F.col("accepted")).select("seq", "op", "issued_at", "reason")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("op").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def command_outcome_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_summary(run_log(spark, data_dir, None, "command_outcome_summary").outcomes)


def replay_and_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole log, then publish the per-service report over the final state."""
    result = run_log(spark, data_dir, None, "replay_and_report")
    return publish(spark, service_view(result.state), "commands", "replay_and_report", "service_view")


def state_change_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole log and write every change it makes to a row of the state."""
    return publish(spark, state_changes(read_state(spark, data_dir), run_log(spark, data_dir, None, "state_change_feed")), "commands", "state_change_feed", "feed")


def drone_location_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole log and write where each drone was, from which command to which."""
    stays = location_history(read_state(spark, data_dir), run_log(spark, data_dir, None, "drone_location_history"))
    return publish(spark, stays, "commands", "drone_location_history", "stays")


def daily_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole log and write what its purchases sold on each day."""
    return publish(spark, daily_sales(run_log(spark, data_dir, None, "daily_sales")), "commands", "daily_sales", "report")
