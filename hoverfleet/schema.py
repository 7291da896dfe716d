"""Declared schemas of the fleet state, the command log and the captured result rows.

Every table is read with an explicit schema; nothing is inferred. The constants here are the
single description of keys, text lengths, required columns and references between tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATE_SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(("username", S), ("first_name", S), ("last_name", S), ("address", S), ("birthdate", D)),
    "employees": _struct(("username", S), ("tax_id", S), ("hired", D), ("experience", I), ("salary", I)),
    "staff_roles": _struct(("username", S), ("role", S), ("license_id", S), ("experience", I)),
    "work_for": _struct(("username", S), ("id", S)),
    "locations": _struct(("label", S), ("x_coord", I), ("y_coord", I), ("space", I)),
    "ingredients": _struct(("barcode", S), ("iname", S), ("weight", I)),
    "restaurants": _struct(("long_name", S), ("rating", I), ("spent", I), ("location", S), ("funded_by", S)),
    "delivery_services": _struct(("id", S), ("long_name", S), ("home_base", S), ("manager", S)),
    "drones": _struct(
        ("id", S), ("tag", I), ("fuel", I), ("capacity", I), ("sales", I), ("flown_by", S),
        ("swarm_id", S), ("swarm_tag", I), ("hover", S),
    ),
    "payload": _struct(("id", S), ("tag", I), ("barcode", S), ("quantity", I), ("price", I)),
}

STATE_TABLES: tuple[str, ...] = tuple(STATE_SCHEMAS)

# Primary keys, in the order their values are joined for reports.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("username",),
    "employees": ("username",),
    "staff_roles": ("username", "role"),
    "work_for": ("username", "id"),
    "locations": ("label",),
    "ingredients": ("barcode",),
    "restaurants": ("long_name",),
    "delivery_services": ("id",),
    "drones": ("id", "tag"),
    "payload": ("id", "tag", "barcode"),
}

# Longest allowed text, in characters. Any text column not listed holds at most 40.
DEFAULT_TEXT_LENGTH = 40
TEXT_LENGTHS: dict[tuple[str, str], int] = {
    ("users", "address"): 500,
    ("users", "first_name"): 100,
    ("users", "last_name"): 100,
    ("ingredients", "iname"): 100,
    ("delivery_services", "long_name"): 100,
    ("staff_roles", "role"): 6,
}

# Columns that may hold NULL. staff_roles.license_id and experience are nullable only on
# rows whose role is not 'pilot'.
NULLABLE: dict[str, tuple[str, ...]] = {
    "restaurants": ("funded_by",),
    "drones": ("flown_by", "swarm_id", "swarm_tag"),
}
PILOT_ONLY_COLUMNS = ("license_id", "experience")

ROLES = ("pilot", "worker", "owner")


def text_length(table: str, column: str) -> int:
    return TEXT_LENGTHS.get((table, column), DEFAULT_TEXT_LENGTH)


COMMAND_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", L, True),
        T.StructField("issued_at", T.TimestampType(), True),
        T.StructField("op", S, True),
    ]
    + [
        T.StructField(n, t, True)
        for n, t in (
            ("username", S), ("first_name", S), ("last_name", S), ("address", S), ("birthdate", D),
            ("tax_id", S), ("hired", D), ("employee_experience", I), ("salary", I), ("license_id", S),
            ("pilot_experience", I), ("barcode", S), ("iname", S), ("weight", I), ("id", S), ("tag", I),
            ("fuel", I), ("capacity", I), ("sales", I), ("flown_by", S), ("long_name", S), ("rating", I),
            ("spent", I), ("location", S), ("home_base", S), ("manager", S), ("label", S), ("x_coord", I),
            ("y_coord", I), ("space", I), ("owner", S), ("swarm_leader_tag", I), ("swarm_tag", I),
            ("more_packages", I), ("price", I), ("more_fuel", I), ("destination", S), ("quantity", I),
        )
    ]
)
COMMAND_ARG_COLUMNS: tuple[str, ...] = tuple(f.name for f in COMMAND_LOG_SCHEMA.fields[3:])

# Arguments of each command, in the order the command takes them.
COMMAND_ARGS: dict[str, tuple[str, ...]] = {
    "add_owner": ("username", "first_name", "last_name", "address", "birthdate"),
    "add_employee": (
        "username", "first_name", "last_name", "address", "birthdate",
        "tax_id", "hired", "employee_experience", "salary",
    ),
    "add_pilot_role": ("username", "license_id", "pilot_experience"),
    "add_worker_role": ("username",),
    "add_ingredient": ("barcode", "iname", "weight"),
    "add_drone": ("id", "tag", "fuel", "capacity", "sales", "flown_by"),
    "add_restaurant": ("long_name", "rating", "spent", "location"),
    "add_service": ("id", "long_name", "home_base", "manager"),
    "add_location": ("label", "x_coord", "y_coord", "space"),
    "start_funding": ("owner", "long_name"),
    "hire_employee": ("username", "id"),
    "fire_employee": ("username", "id"),
    "manage_service": ("username", "id"),
    "takeover_drone": ("username", "id", "tag"),
    "join_swarm": ("id", "tag", "swarm_leader_tag"),
    "leave_swarm": ("id", "swarm_tag"),
    "load_drone": ("id", "tag", "barcode", "more_packages", "price"),
    "refuel_drone": ("id", "tag", "more_fuel"),
    "fly_drone": ("id", "tag", "destination"),
    "purchase_ingredient": ("long_name", "id", "tag", "barcode", "quantity"),
    "remove_ingredient": ("barcode",),
    "remove_drone": ("id", "tag"),
    "remove_pilot_role": ("username",),
}
COMMAND_NAMES: tuple[str, ...] = tuple(COMMAND_ARGS)

# Longest text per command argument; every text argument not listed holds at most 40.
ARG_TEXT_LENGTHS: dict[str, int] = {"address": 500, "first_name": 100, "last_name": 100, "iname": 100}
# add_service's long_name is a service name (100); a restaurant's long_name holds 40.
SERVICE_NAME_LENGTH = 100
TEXT_ARGS: frozenset[str] = frozenset(
    f.name for f in COMMAND_LOG_SCHEMA.fields[3:] if isinstance(f.dataType, T.StringType)
)


def arg_text_length(op: str, arg: str) -> int:
    if op == "add_service" and arg == "long_name":
        return SERVICE_NAME_LENGTH
    return ARG_TEXT_LENGTHS.get(arg, DEFAULT_TEXT_LENGTH)


ROW_CAPTURES_SCHEMA = _struct(("side", S), ("step_id", I), ("query_id", I), ("row_hash", S))

RENAME_REQUESTS_SCHEMA = _struct(("kind", S), ("old_key", S), ("new_key", S))

# The older export of the fleet. Column ``record`` names the kind of row.
DRAFT_SCHEMAS: dict[str, T.StructType] = {
    "draft_people": _struct(
        ("record", S), ("username", S), ("first_name", S), ("last_name", S), ("address", S), ("birthdate", D),
        ("tax_id", S), ("hired", D), ("experience", I), ("salary", I), ("employed_by", S), ("employee_role", S),
        ("license_id", S), ("work_for", S),
    ),
    "draft_business": _struct(
        ("record", S), ("label", S), ("x_coord", I), ("y_coord", I), ("space", I), ("id", S), ("long_name", S),
        ("home_base", S), ("manager", S), ("rating", I), ("spent", I), ("location", S), ("funded_by", S),
        ("amount_invested", I), ("dt_invested", D), ("barcode", S), ("iname", S), ("weight", I),
    ),
    "draft_drones": _struct(
        ("record", S), ("id", S), ("tag", L), ("fuel", I), ("capacity", I), ("sales", I), ("flown_by", S),
        ("swarm_id", S), ("swarm_tag", L), ("hover", S), ("hover_x_coord", I), ("hover_y_coord", I), ("barcode", S),
        ("quantity", I), ("price", I), ("iname", S), ("weight", I),
    ),
}

# Captured tables and the query id each carries in result captures.
CAPTURE_QUERY_IDS: dict[int, str] = {
    10: "users",
    11: "restaurant_owners",
    12: "employees",
    13: "pilots",
    14: "workers",
    15: "ingredients",
    16: "locations",
    17: "restaurants",
    18: "delivery_services",
    19: "drones",
    20: "payload",
    21: "work_for",
    30: "display_owner_view",
    31: "display_employee_view",
    32: "display_pilot_view",
    33: "display_location_view",
    34: "display_ingredient_view",
    35: "display_service_view",
}
