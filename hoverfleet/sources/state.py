"""The fleet state: ten typed tables read from and written to Parquet folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hoverfleet.schema import COMMAND_LOG_SCHEMA, RENAME_REQUESTS_SCHEMA, ROW_CAPTURES_SCHEMA, STATE_SCHEMAS, STATE_TABLES

State = dict[str, DataFrame]


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one state table with its declared schema."""
    return spark.read.schema(STATE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_state(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = STATE_TABLES) -> State:
    return {t: read_table(spark, data_dir, t) for t in tables}


def read_command_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(COMMAND_LOG_SCHEMA).parquet(table_path(data_dir, "command_log"))


def read_row_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ROW_CAPTURES_SCHEMA).parquet(table_path(data_dir, "row_captures"))


def read_rename_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RENAME_REQUESTS_SCHEMA).parquet(table_path(data_dir, "rename_requests"))


def write_state(state: Mapping[str, DataFrame], folder: str) -> None:
    """Write every table of ``state`` to ``folder/<table>.parquet``."""
    for name in STATE_TABLES:
        if name in state:
            state[name].write.mode("overwrite").parquet(table_path(folder, name))


def distinct_drones(drones: DataFrame) -> DataFrame:
    """One row per drone key; repeated rows of a drone are copies."""
    return drones.dropDuplicates(["id", "tag"])


def distinct_payload(payload: DataFrame) -> DataFrame:
    """One row per payload key; repeated rows of a payload key are copies."""
    return payload.dropDuplicates(["id", "tag", "barcode"])


def distinct_users(users: DataFrame) -> DataFrame:
    return users.dropDuplicates(["username"])
