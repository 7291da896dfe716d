"""Converting the older, denormalised draft tables into the ten state tables.

A draft table stacks several kinds of row and repeats facts of one kind in others. Each fact is taken from the
kind that owns it; copies only fill gaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoverfleet.schema import DRAFT_SCHEMAS, STATE_SCHEMAS
from hoverfleet.sources.state import State, table_path

#: References that a row can do without.
OPTIONAL_REFERENCES = ("restaurant_funder", "drone_pilot", "drone_leader")


def read_drafts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: spark.read.schema(schema).parquet(table_path(data_dir, t)) for t, schema in DRAFT_SCHEMAS.items()}


def _rows(draft: DataFrame, kind: str, *columns: str | Column) -> DataFrame:
    """The different rows of one kind."""
    return draft.where(F.col("record") == kind).select(*columns).distinct()


def employees(people: DataFrame) -> DataFrame:
    """Pay facts of everyone on a payroll. What is missing there is taken from the person's own row, if those agree."""
    facts = ["tax_id", "hired", "experience", "salary"]
    copies = _rows(people, "user", "username", *facts).groupBy("username").agg(
        *[F.when(F.count_distinct(c) == 1, F.max(c)).alias(f"_{c}") for c in facts])
    own = _rows(people, "employee", "username", *facts)
    return own.join(copies, "username", "left").select("username", *[F.coalesce(c, f"_{c}").alias(c) for c in facts])


def staff_roles(people: DataFrame) -> DataFrame:
    none = F.lit(None)
    return reduce(DataFrame.unionByName, [
        _rows(people, "emp_pilot", "username", F.lit("pilot").alias("role"), "license_id", "experience"),
        _rows(people, "emp_worker", "username", F.lit("worker").alias("role"), none.cast("string").alias("license_id"), none.cast("int").alias("experience")),
        _rows(people, "owner", "username", F.lit("owner").alias("role"), none.cast("string").alias("license_id"), none.cast("int").alias("experience")),
    ])


def work_for(people: DataFrame) -> DataFrame:
    """Who works where: the services listed in an employee's cell, and the jobs that have rows of their own."""
    listed = people.where("record = 'employee'").select("username", F.explode(F.split("employed_by", ",")).alias("id"))
    jobs = people.where("record = 'work_for'").select("username", F.col("work_for").alias("id"))
    return listed.unionByName(jobs).select("username", F.trim("id").alias("id")).where("id <> ''").distinct()


def investments(business: DataFrame, people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who funds each restaurant now (long_name, funded_by), and the investments of people who own nothing.

    The latest investment counts, then the larger one, then the name that comes first. Those without a date come last.
    """
    made = _rows(business, "fund", "long_name", "funded_by", "dt_invested", "amount_invested").where("funded_by IS NOT NULL")
    owners = _rows(people, "owner", F.col("username").alias("funded_by"))
    latest = Window.partitionBy("long_name").orderBy(F.desc_nulls_last("dt_invested"), F.desc_nulls_last("amount_invested"), "funded_by")
    current = made.join(owners, "funded_by", "left_semi").withColumn("place", F.row_number().over(latest)).where("place = 1")
    return current.select("long_name", "funded_by"), made.join(owners, "funded_by", "left_anti")


def state_from_drafts(drafts: dict[str, DataFrame]) -> tuple[State, DataFrame]:
    """The ten tables, typed but not yet checked, and the investments that were set aside: table_name, key_text, rule.

    Rows are distinct. Where different rows claim one key, all of them are returned.
    """
    people, business, machines = drafts["draft_people"], drafts["draft_business"], drafts["draft_drones"]
    funders, strangers = investments(business, people)
    whole = lambda name: F.expr(f"try_cast({name} AS INT)").alias(name)
    named = lambda table: STATE_SCHEMAS[table].fieldNames()
    restaurants = _rows(business, "restaurant", "long_name", "rating", "spent", "location").join(funders, "long_name", "left")
    state = {
        "users": _rows(people, "user", *named("users")),
        "employees": employees(people),
        "staff_roles": staff_roles(people),
        "work_for": work_for(people),
        "locations": _rows(business, "location", *named("locations")),
        "ingredients": _rows(business, "ingredient", *named("ingredients")),
        "restaurants": restaurants,
        "delivery_services": _rows(business, "service", *named("delivery_services")),
        "drones": _rows(machines, "drone", *[whole(c) if c in ("tag", "swarm_tag") else c for c in named("drones")]),
        # A drone without cargo has a row without an ingredient.
        "payload": _rows(machines.where("barcode IS NOT NULL"), "drone_contain", *[whole(c) if c == "tag" else c for c in named("payload")]),
    }
    return state, strangers.select(F.lit("restaurants").alias("table_name"), F.col("long_name").alias("key_text"), F.lit("funder_not_an_owner").alias("rule")).distinct()
