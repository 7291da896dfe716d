"""Table rows after a batch of commands, from the last values of the facts they changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoverfleet.operators.commands.facts import DRONE_FACTS, PART, START
from hoverfleet.schema import PRIMARY_KEYS, STATE_SCHEMAS
from hoverfleet.sources.state import State

#: Per table: the fact that says which command created a row, and the commands that create some.
CREATED: dict[str, tuple[str, tuple[str, ...]]] = {
    "users": ("user", ("add_owner", "add_employee")),
    "employees": ("employee", ("add_employee",)),
    "staff_roles": ("role", ("add_owner", "add_pilot_role", "add_worker_role", "manage_service")),
    "work_for": ("works", ("hire_employee",)),
    "locations": ("place", ("add_location",)),
    "ingredients": ("ingredient", ("add_ingredient",)),
    "restaurants": ("restaurant", ("add_restaurant",)),
    "delivery_services": ("service", ("add_service",)),
    "drones": ("drone", ("add_drone",)),
    "payload": ("cargo", ("load_drone",)),
}

#: Tables whose rows each command changes.
CHANGES: dict[str, tuple[str, ...]] = {
    "add_owner": ("users", "staff_roles"), "add_employee": ("users", "employees"), "add_pilot_role": ("staff_roles",),
    "add_worker_role": ("staff_roles",), "add_ingredient": ("ingredients",), "add_drone": ("drones",), "add_restaurant": ("restaurants",),
    "add_service": ("delivery_services",), "add_location": ("locations",), "start_funding": ("restaurants",), "hire_employee": ("work_for",),
    "fire_employee": ("work_for",), "manage_service": ("delivery_services", "staff_roles"), "takeover_drone": ("drones",),
    "join_swarm": ("drones",), "leave_swarm": ("drones",), "load_drone": ("payload",), "refuel_drone": ("drones",), "fly_drone": ("drones",),
    "purchase_ingredient": ("payload", "restaurants", "drones"), "remove_ingredient": ("ingredients",), "remove_drone": ("drones",),
    "remove_pilot_role": ("users", "employees", "staff_roles", "work_for"),
}

#: Columns that commands change in existing rows, with their facts.
CHANGING: dict[str, dict[str, str]] = {
    "restaurants": {"spent": "spent", "funded_by": "funder"},
    "delivery_services": {"manager": "manager"},
    "drones": {column: kind for kind, column in DRONE_FACTS.items()},
    "payload": {"quantity": "quantity", "price": "price"},
}


def _name(table: str) -> Column:
    """A row's key as it ends the keys of its facts."""
    return F.concat(*[x for k in PRIMARY_KEYS[table] for x in (F.lit(PART), F.col(k).cast("string"))][1:])


def _new(kind: str, old: Column) -> Column:
    """The last value of a fact, or ``old`` if no command changed it."""
    return F.when(F.map_contains_key("new", F.lit(kind)), F.col("new")[kind]).otherwise(old)


def _from_command(table: str) -> Callable[[str], Column]:
    """The columns of a created row, as arguments of the command that creates it."""
    op = F.col("op")
    special = {
        ("employees", "experience"): F.col("employee_experience"),
        ("staff_roles", "role"): F.when(op == "add_owner", "owner").when(op == "add_pilot_role", "pilot").otherwise("worker"),
        ("staff_roles", "license_id"): F.when(op == "add_pilot_role", F.col("license_id")),
        ("staff_roles", "experience"): F.when(op == "add_pilot_role", F.col("pilot_experience")),
        ("payload", "quantity"): F.col("more_packages"),
        ("restaurants", "funded_by"): F.lit(None), ("drones", "hover"): F.lit(None),
        ("drones", "swarm_id"): F.lit(None), ("drones", "swarm_tag"): F.lit(None),
    }
    return lambda column: special[table, column] if (table, column) in special else F.col(column)


def kinds_of(table: str) -> list[str]:
    """The facts that say what becomes of a table's rows, the one for their creation first."""
    return [CREATED[table][0], *CHANGING.get(table, {}).values(), *(["leader"] if table == "drones" else [])]


def facts_of(known: DataFrame, table: str, *by: str) -> DataFrame:
    """Values of facts, gathered for each row of ``table``: row, ``by``, new (a map by kind)."""
    kind = F.split_part("key", F.lit(PART), F.lit(1))
    rest = F.expr(f"substr(key, locate('{PART}', key) + 1)")
    own = known.select(kind.alias("kind"), rest.alias("row"), "value", *by).where(F.col("kind").isin(kinds_of(table)))
    return own.groupBy("row", *by).agg(F.map_from_entries(F.collect_list(F.struct("kind", "value"))).alias("new"))


def created_rows(state: State, table: str, accepted: DataFrame) -> DataFrame:
    """Rows as they were first: those of ``state``, and one for each accepted command that may create one; with row and creator."""
    fields = STATE_SCHEMAS[table].fields
    made = accepted.where(F.col("op").isin(*CREATED[table][1]))
    made = made.select(F.col("seq").alias("creator"), *[_from_command(table)(f.name).cast(f.dataType).alias(f.name) for f in fields])
    old = state[table].select(F.lit(START).cast("long").alias("creator"), *[f.name for f in fields])
    return old.unionByName(made).withColumn("row", _name(table))


def current_columns(table: str) -> list[Column]:
    """The table's columns, with what ``new`` says about them."""
    values = {column: _new(k, F.col(column).cast("string")) for column, k in CHANGING.get(table, {}).items()}
    if table == "drones":
        follows = F.map_contains_key("new", F.lit("leader"))
        for at, column in enumerate(("swarm_id", "swarm_tag"), 1):
            values[column] = F.when(follows, F.nullif(F.split_part(F.col("new")["leader"], F.lit(PART), F.lit(at)), F.lit(""))).otherwise(F.col(column).cast("string"))
    return [values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in STATE_SCHEMAS[table].fields]


def departures(known: DataFrame) -> DataFrame:
    """When people left all their services at once: username, left (a seq)."""
    parts = lambda at: F.split_part("key", F.lit(PART), F.lit(at))
    return known.where(parts(1) == "left").select(parts(2).alias("username"), F.col("value").cast("long").alias("left"))


def table_after(state: State, table: str, accepted: DataFrame, ends: DataFrame) -> DataFrame:
    """``table`` after the ``accepted`` commands; ``ends`` holds the last value of each fact they changed: key, value."""
    rows = created_rows(state, table, accepted).join(facts_of(ends, table), "row", "left")
    rows = rows.where(_new(CREATED[table][0], F.lit(str(START))) == F.col("creator").cast("string"))
    if table == "work_for":
        # Who left may be hired again.
        rows = rows.join(departures(ends), "username", "left").where("left IS NULL OR creator > left")
    return rows.select(*current_columns(table))
