"""Integrity checks over the whole state: required columns, text lengths, keys and references.

The state tables are exported snapshots that no database has checked. Each check is one pass
(or one anti join per reference) over whole tables and reports only the violations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoverfleet.functions.expressions import fold_key
from hoverfleet.schema import (
    NULLABLE,
    PILOT_ONLY_COLUMNS,
    PRIMARY_KEYS,
    STATE_SCHEMAS,
    STATE_TABLES,
    text_length,
)
from hoverfleet.session import publish
from hoverfleet.sources.state import State, distinct_drones, read_command_log, read_state


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_text(cols: tuple[str, ...] | list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, problem, failing condition) for every column rule of ``table``."""
    rules: list[tuple[str, str, Column]] = []
    for field in STATE_SCHEMAS[table].fields:
        c = F.col(field.name)
        if field.name not in NULLABLE.get(table, ()):
            if table == "staff_roles" and field.name in PILOT_ONLY_COLUMNS:
                rules.append((field.name, "null", c.isNull() & F.coalesce(F.col("role") == "pilot", F.lit(False))))
            else:
                rules.append((field.name, "null", c.isNull()))
        if isinstance(field.dataType, T.StringType):
            rules.append((field.name, "too_long", F.coalesce(F.length(c) > text_length(table, field.name), F.lit(False))))
    return rules


def _failed_rules(table: str) -> Column:
    """An array of (column_name, problem) structs for the rules a row breaks."""
    hits = [
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(problem).alias("problem")))
        for col, problem, cond in column_rules(table)
    ]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def column_violations(state: State, table: str) -> DataFrame:
    """Rows of ``table`` that break a column rule: one row per (row, broken rule)."""
    df = state[table]
    row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return (
        df.select(row_json.alias("row"), _failed_rules(table).alias("rules"))
        .where(F.size("rules") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), "row")
        .select("table_name", "rule.column_name", "rule.problem", "row")
    )


def check_columns(state: State) -> DataFrame:
    """Per (table, column, problem): rows with a NULL in a required column or over-long text."""
    return (
        _union([column_violations(state, t) for t in STATE_TABLES])
        .groupBy("table_name", "column_name", "problem")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _check_columns_sql() -> str:
    parts = []
    for table in STATE_TABLES:
        for field in STATE_SCHEMAS[table].fields:
            c = field.name
            if c not in NULLABLE.get(table, ()):
                cond = f"{c} IS NULL"
                if table == "staff_roles" and c in PILOT_ONLY_COLUMNS:
                    cond += " AND role = 'pilot'"
                parts.append(f"SELECT '{table}' AS t, '{c}' AS c, 'null' AS p, count(*) AS n FROM {table} WHERE {cond}")
            if isinstance(field.dataType, T.StringType):
                parts.append(
                    f"SELECT '{table}', '{c}', 'too_long', count(*) FROM {table} "
                    f"WHERE length({c}) > {text_length(table, c)}"
                )
    return "SELECT t AS table_name, c AS column_name, p AS problem, n::BIGINT AS rows FROM (\n" + \
        "\nUNION ALL ".join(parts) + "\n) WHERE n > 0"


CHECK_COLUMNS_SQL = _check_columns_sql()


def check_primary_keys(state: State) -> DataFrame:
    """Per table: primary-key values held by two or more rows (NULL key parts are left out)."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        frames.append(
            state[table].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
            .groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), _key_text(key).alias("key_text"), "rows")
        )
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in k)}) AS key_text, "
    f"count(*)::BIGINT AS rows FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

# (table, unique column, key column, row filter)
UNIQUE_COLUMNS: tuple[tuple[str, str, str, str | None], ...] = (
    ("employees", "tax_id", "username", None),
    ("staff_roles", "license_id", "username", "role = 'pilot'"),
    ("delivery_services", "manager", "id", None),
)


def check_unique_keys(state: State) -> DataFrame:
    """Values of a unique column held by two or more distinct keys. NULL never clashes."""
    frames = []
    for table, col, key, cond in UNIQUE_COLUMNS:
        df = state[table]
        if cond:
            df = df.where(F.expr(cond))
        frames.append(
            df.where(F.col(col).isNotNull()).select(col, key).distinct()
            .groupBy(col).agg(F.count(F.lit(1)).alias("holders"))
            .where(F.col("holders") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("value"), "holders")
        )
    return _union(frames)


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(DISTINCT {k})::BIGINT AS holders FROM {t} WHERE {c} IS NOT NULL {('AND ' + f) if f else ''} "
    f"GROUP BY {c} HAVING count(DISTINCT {k}) > 1"
    for t, c, k, f in UNIQUE_COLUMNS
)


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]
    child_filter: str | None = None
    parent_filter: str | None = None


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("employee_user", "employees", ("username",), "users", ("username",)),
    ForeignKey("role_user", "staff_roles", ("username",), "users", ("username",)),
    ForeignKey("role_employee", "staff_roles", ("username",), "employees", ("username",),
               child_filter="role IN ('pilot', 'worker')"),
    ForeignKey("work_for_employee", "work_for", ("username",), "employees", ("username",)),
    ForeignKey("work_for_service", "work_for", ("id",), "delivery_services", ("id",)),
    ForeignKey("drone_service", "drones", ("id",), "delivery_services", ("id",)),
    ForeignKey("payload_drone", "payload", ("id", "tag"), "drones", ("id", "tag")),
    ForeignKey("payload_ingredient", "payload", ("barcode",), "ingredients", ("barcode",)),
    ForeignKey("restaurant_location", "restaurants", ("location",), "locations", ("label",)),
    ForeignKey("service_base", "delivery_services", ("home_base",), "locations", ("label",)),
    ForeignKey("drone_hover", "drones", ("hover",), "locations", ("label",)),
    ForeignKey("restaurant_funder", "restaurants", ("funded_by",), "staff_roles", ("username",),
               parent_filter="role = 'owner'"),
    ForeignKey("service_manager", "delivery_services", ("manager",), "staff_roles", ("username",),
               parent_filter="role = 'worker'"),
    ForeignKey("drone_pilot", "drones", ("flown_by",), "staff_roles", ("username",),
               parent_filter="role = 'pilot'"),
    ForeignKey("drone_leader", "drones", ("swarm_id", "swarm_tag"), "drones", ("id", "tag")),
)


def foreign_key_orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    if fk.child_filter:
        child = child.where(F.expr(fk.child_filter))
    child = child.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.child_cols]))
    if fk.parent_filter:
        parent = parent.where(F.expr(fk.parent_filter))
    parent = parent.select([F.col(p).alias(c) for p, c in zip(fk.parent_cols, fk.child_cols)])
    return (
        child.join(parent, list(fk.child_cols), "left_anti")
        .select(F.lit(fk.name).alias("fk_name"), _key_text(PRIMARY_KEYS[fk.child]).alias("child_key"),
                _key_text(fk.child_cols).alias("value"))
    )


def check_foreign_keys(state: State) -> DataFrame:
    """Child rows whose reference matches no parent; a reference with a NULL part is exempt."""
    return _union([foreign_key_orphans(state[fk.child], state[fk.parent], fk) for fk in FOREIGN_KEYS]).distinct()


def _fk_sql(fk: ForeignKey) -> str:
    def cat(cols, alias):
        return "concat_ws('|', " + ", ".join(f"CAST({alias}.{c} AS VARCHAR)" for c in cols) + ")"
    where = [f"c.{x} IS NOT NULL" for x in fk.child_cols]
    if fk.child_filter:
        where.append("c." + fk.child_filter)
    match = " AND ".join(f"p.{p} = c.{c}" for p, c in zip(fk.parent_cols, fk.child_cols))
    if fk.parent_filter:
        match += " AND p." + fk.parent_filter
    return (
        f"SELECT '{fk.name}' AS fk_name, {cat(PRIMARY_KEYS[fk.child], 'c')} AS child_key, "
        f"{cat(fk.child_cols, 'c')} AS value FROM {fk.child} c WHERE {' AND '.join(where)} "
        f"AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE {match})"
    )


CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_fk_sql(fk) for fk in FOREIGN_KEYS) + "\n)"


def check_location_space(state: State) -> DataFrame:
    """Locations holding more distinct drones than their space (or any drone if space is NULL)."""
    space = state["locations"].groupBy("label").agg(F.min("space").alias("space"))
    held = distinct_drones(state["drones"]).groupBy(F.col("hover").alias("label")).agg(
        F.count(F.lit(1)).alias("drones")
    )
    return (
        space.join(held, "label")
        .where(F.col("space").isNull() | (F.col("drones") > F.col("space")))
        .select("label", "space", "drones")
    )


CHECK_LOCATION_SPACE_SQL = """
WITH s AS (SELECT label, min(space) AS space FROM locations GROUP BY label),
d AS (SELECT hover, count(*) AS n FROM (SELECT DISTINCT id, tag, hover FROM
      (SELECT DISTINCT ON (id, tag) * FROM drones)) GROUP BY hover)
SELECT s.label, s.space, d.n::BIGINT AS drones FROM s JOIN d ON d.hover = s.label
WHERE s.space IS NULL OR d.n > s.space
"""


def check_swarms(state: State) -> DataFrame:
    """Followers that break a swarm rule, one row per broken rule."""
    d = distinct_drones(state["drones"])
    followers = d.where(F.col("swarm_id").isNotNull() | F.col("swarm_tag").isNotNull())
    leaders = d.select(
        F.col("id").alias("l_id"), F.col("tag").alias("l_tag"), F.col("hover").alias("l_hover"),
        F.col("swarm_id").alias("l_swarm_id"), F.col("swarm_tag").alias("l_swarm_tag"),
        F.col("flown_by").alias("l_flown_by"),
    )
    j = followers.join(
        leaders, (F.col("swarm_id") == F.col("l_id")) & (F.col("swarm_tag") == F.col("l_tag")), "left"
    )
    has_leader = F.col("l_id").isNotNull()
    rules = F.array(
        F.when(~has_leader, F.lit("no_leader")),
        F.when(F.col("swarm_id") != F.col("id"), F.lit("other_service")),
        F.when(F.col("flown_by").isNotNull(), F.lit("has_pilot")),
        F.when(has_leader & ~F.col("hover").eqNullSafe(F.col("l_hover")), F.lit("apart")),
        F.when(has_leader & (F.col("l_swarm_id").isNotNull() | F.col("l_swarm_tag").isNotNull()),
               F.lit("leader_follows")),
        F.when(has_leader & F.col("l_flown_by").isNull(), F.lit("leader_unpiloted")),
    )
    return (
        j.select("id", "tag", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
        .distinct()
    )


CHECK_SWARMS_SQL = """
WITH d AS (SELECT DISTINCT ON (id, tag) * FROM drones),
j AS (SELECT f.*, l.id AS l_id, l.hover AS l_hover, l.swarm_id AS l_sid, l.swarm_tag AS l_stag,
             l.flown_by AS l_pilot
      FROM d f LEFT JOIN d l ON l.id = f.swarm_id AND l.tag = f.swarm_tag
      WHERE f.swarm_id IS NOT NULL OR f.swarm_tag IS NOT NULL)
SELECT DISTINCT id, tag, rule FROM (
  SELECT id, tag, 'no_leader' AS rule FROM j WHERE l_id IS NULL
  UNION ALL SELECT id, tag, 'other_service' FROM j WHERE swarm_id <> id
  UNION ALL SELECT id, tag, 'has_pilot' FROM j WHERE flown_by IS NOT NULL
  UNION ALL SELECT id, tag, 'apart' FROM j WHERE l_id IS NOT NULL AND hover IS DISTINCT FROM l_hover
  UNION ALL SELECT id, tag, 'leader_follows' FROM j WHERE l_id IS NOT NULL
            AND (l_sid IS NOT NULL OR l_stag IS NOT NULL)
  UNION ALL SELECT id, tag, 'leader_unpiloted' FROM j WHERE l_id IS NOT NULL AND l_pilot IS NULL)
"""


def check_staff_assignments(state: State) -> DataFrame:
    """Pilots flying for services they do not work for, managers outside their service, and
    people holding both the pilot and the worker role."""
    work = state["work_for"].select("username", "id")
    pilots = (
        state["drones"].where(F.col("flown_by").isNotNull())
        .select(F.col("flown_by").alias("username"), "id").distinct()
        .join(work, ["username", "id"], "left_anti")
        .withColumn("rule", F.lit("pilot_not_employed"))
    )
    managers = (
        state["delivery_services"].where(F.col("manager").isNotNull())
        .select(F.col("manager").alias("username"), "id").distinct()
        .join(work, ["username", "id"], "left_anti")
        .withColumn("rule", F.lit("manager_not_employed"))
    )
    roles = state["staff_roles"]
    both = (
        roles.where(F.col("role") == "pilot").select("username").distinct()
        .join(roles.where(F.col("role") == "worker").select("username"), "username", "left_semi")
        .select("username", F.lit(None).cast("string").alias("id"), F.lit("pilot_and_worker").alias("rule"))
    )
    return pilots.unionByName(managers).unionByName(both)


CHECK_STAFF_ASSIGNMENTS_SQL = """
SELECT DISTINCT flown_by AS username, id, 'pilot_not_employed' AS rule FROM drones d
WHERE flown_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_for w WHERE w.username = d.flown_by AND w.id = d.id)
UNION ALL
SELECT DISTINCT manager, id, 'manager_not_employed' FROM delivery_services s
WHERE manager IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_for w WHERE w.username = s.manager AND w.id = s.id)
UNION ALL
SELECT DISTINCT username, NULL, 'pilot_and_worker' FROM staff_roles p WHERE role = 'pilot'
AND EXISTS (SELECT 1 FROM staff_roles w WHERE w.role = 'worker' AND w.username = p.username)
"""

COLLATED_KEYS: tuple[tuple[str, str], ...] = (
    ("users", "username"),
    ("restaurants", "long_name"),
    ("locations", "label"),
    ("ingredients", "barcode"),
)


def collated_key_clashes(state: State) -> DataFrame:
    """Keys that differ exactly but are equal once trimmed, stripped of accents and lower-cased."""
    frames = []
    for table, col in COLLATED_KEYS:
        keys = state[table].where(F.col(col).isNotNull()).select(F.col(col).alias("key")).distinct()
        frames.append(
            keys.select(F.lit(table).alias("table_name"), fold_key(F.col("key")).alias("folded"))
            .groupBy("table_name", "folded").agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1)
        )
    return _union(frames)


def _blocking_refs(state: State) -> DataFrame:
    """(username, blocker, ref): every row that refers to a user and so forbids deleting them."""
    work = state["work_for"].select("username", F.lit("work_for").alias("blocker"), _key_text(("username", "id")).alias("ref"))
    flown = state["drones"].where(F.col("flown_by").isNotNull()).select(
        F.col("flown_by").alias("username"), F.lit("drones").alias("blocker"), _key_text(("id", "tag")).alias("ref"))
    funded = state["restaurants"].where(F.col("funded_by").isNotNull()).select(
        F.col("funded_by").alias("username"), F.lit("restaurants").alias("blocker"), F.col("long_name").alias("ref"))
    managed = state["delivery_services"].where(F.col("manager").isNotNull()).select(
        F.col("manager").alias("username"), F.lit("delivery_services").alias("blocker"), F.col("id").alias("ref"))
    return work.unionByName(flown).unionByName(funded).unionByName(managed)


def deletion_requests(commands: DataFrame) -> DataFrame:
    """Usernames named by remove_pilot_role commands: the users whose removal is requested."""
    return (
        commands.where((F.col("op") == "remove_pilot_role") & F.col("username").isNotNull())
        .select("username").distinct()
    )


def blocked_deletes(state: State, requests: DataFrame) -> DataFrame:
    """Per requested user and kind of reference: how many distinct rows forbid the deletion."""
    return (
        _blocking_refs(state).join(requests, "username", "left_semi")
        .groupBy("username", "blocker").agg(F.count_distinct("ref").alias("refs"))
    )


BLOCKED_DELETES_SQL = """
WITH q AS (SELECT DISTINCT username FROM command_log WHERE op = 'remove_pilot_role' AND username IS NOT NULL),
b AS (
  SELECT username, 'work_for' AS blocker, username || '|' || id AS ref FROM work_for
  UNION ALL SELECT flown_by, 'drones', id || '|' || CAST(tag AS VARCHAR) FROM drones WHERE flown_by IS NOT NULL
  UNION ALL SELECT funded_by, 'restaurants', long_name FROM restaurants WHERE funded_by IS NOT NULL
  UNION ALL SELECT manager, 'delivery_services', id FROM delivery_services WHERE manager IS NOT NULL)
SELECT b.username, b.blocker, count(DISTINCT b.ref)::BIGINT AS refs FROM b JOIN q ON q.username = b.username
GROUP BY b.username, b.blocker
"""


def cascade_delete_users(state: State, requests: DataFrame) -> tuple[DataFrame, State]:
    """Delete each requested user that exists and nothing refers to, with their employee and role
    rows. Returns (username, deleted, rows_removed) and the updated state."""
    blocked = _blocking_refs(state).select("username").distinct()
    exists = state["users"].select("username").distinct()
    doomed = requests.join(exists, "username", "left_semi").join(blocked, "username", "left_anti")
    tables = ("users", "employees", "staff_roles")
    removed = _union([
        state[t].join(doomed, "username", "left_semi").distinct().groupBy("username").agg(F.count(F.lit(1)).alias("n"))
        for t in tables
    ]).groupBy("username").agg(F.sum("n").alias("rows_removed"))
    result = (
        requests.join(doomed.withColumn("deleted", F.lit(True)), "username", "left")
        .join(removed, "username", "left")
        .select("username", F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"),
                F.coalesce(F.col("rows_removed"), F.lit(0)).cast("bigint").alias("rows_removed"))
    )
    new_state = dict(state)
    for t in tables:
        new_state[t] = state[t].join(doomed, "username", "left_anti")
    return result, new_state


CASCADE_DELETE_USERS_SQL = """
WITH q AS (SELECT DISTINCT username FROM command_log WHERE op = 'remove_pilot_role' AND username IS NOT NULL),
b AS (
  SELECT username FROM work_for
  UNION SELECT flown_by FROM drones WHERE flown_by IS NOT NULL
  UNION SELECT funded_by FROM restaurants WHERE funded_by IS NOT NULL
  UNION SELECT manager FROM delivery_services WHERE manager IS NOT NULL),
d AS (SELECT username FROM q WHERE username IN (SELECT username FROM users) AND username NOT IN (SELECT username FROM b)),
r AS (
  SELECT username, count(*) AS n FROM (SELECT DISTINCT * FROM users) WHERE username IN (SELECT username FROM d) GROUP BY username
  UNION ALL SELECT username, count(*) FROM (SELECT DISTINCT * FROM employees) WHERE username IN (SELECT username FROM d) GROUP BY username
  UNION ALL SELECT username, count(*) FROM (SELECT DISTINCT * FROM staff_roles) WHERE username IN (SELECT username FROM d) GROUP BY username)
SELECT q.username, q.username IN (SELECT username FROM d) AS deleted,
       coalesce((SELECT sum(n) FROM r WHERE r.username = q.username), 0)::BIGINT AS rows_removed
FROM q
"""

AUDIT_CHECKS = ("check_columns", "check_primary_keys", "check_unique_keys", "check_foreign_keys")


def audit_counts(details: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (check, table) from the detail rows of the four checks."""
    fk_child = F.create_map(*[x for fk in FOREIGN_KEYS for x in (F.lit(fk.name), F.lit(fk.child))])
    frames = [
        details["check_columns"].groupBy("table_name").agg(F.sum("rows").alias("violations"))
        .withColumn("check_name", F.lit("check_columns")),
        details["check_primary_keys"].groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check_name", F.lit("check_primary_keys")),
        details["check_unique_keys"].groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check_name", F.lit("check_unique_keys")),
        details["check_foreign_keys"].select(fk_child[F.col("fk_name")].alias("table_name"))
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check_name", F.lit("check_foreign_keys")),
    ]
    return (
        _union(frames).where(F.col("violations") > 0)
        .select("check_name", "table_name", F.col("violations").cast("bigint"))
    )


AUDIT_FLEET_STATE_SQL = (
    "WITH cc AS (" + CHECK_COLUMNS_SQL + "), pk AS (" + CHECK_PRIMARY_KEYS_SQL + "), uk AS ("
    + CHECK_UNIQUE_KEYS_SQL + "), fk AS (" + CHECK_FOREIGN_KEYS_SQL + "), fkc AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{fk.name}', '{fk.child}')" for fk in FOREIGN_KEYS) + ") t(fk_name, child))\n"
    "SELECT * FROM (\n"
    "SELECT 'check_columns' AS check_name, table_name, sum(rows)::BIGINT AS violations FROM cc GROUP BY table_name\n"
    "UNION ALL SELECT 'check_primary_keys', table_name, count(*) FROM pk GROUP BY table_name\n"
    "UNION ALL SELECT 'check_unique_keys', table_name, count(*) FROM uk GROUP BY table_name\n"
    "UNION ALL SELECT 'check_foreign_keys', fkc.child, count(*) FROM fk JOIN fkc USING (fk_name) GROUP BY fkc.child\n"
    ") WHERE violations > 0"
)


# Queries over a folder of tables.

def check_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    state = read_state(spark, data_dir)
    publish(spark, _union([column_violations(state, t) for t in STATE_TABLES]), "quarantine", "column_rules")
    return check_columns(state)


def check_primary_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_primary_keys(read_state(spark, data_dir))


def check_unique_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique_keys(read_state(spark, data_dir))


def check_foreign_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_foreign_keys(read_state(spark, data_dir))


def check_location_space_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_location_space(read_state(spark, data_dir))


def check_swarms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_swarms(read_state(spark, data_dir))


def check_staff_assignments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_staff_assignments(read_state(spark, data_dir))


def collated_key_clashes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return collated_key_clashes(read_state(spark, data_dir))


def audit_fleet_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four integrity checks, write each one's detail rows and return the counts."""
    state = read_state(spark, data_dir)
    checks = {
        "check_columns": check_columns, "check_primary_keys": check_primary_keys,
        "check_unique_keys": check_unique_keys, "check_foreign_keys": check_foreign_keys,
    }
    details = {name: publish(spark, fn(state), "audit", name) for name, fn in checks.items()}
    return audit_counts(details)


def blocked_deletes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    state = read_state(spark, data_dir)
    return blocked_deletes(state, deletion_requests(read_command_log(spark, data_dir)))


def cascade_delete_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested users that nothing refers to and write the updated tables."""
    state = read_state(spark, data_dir)
    result, new_state = cascade_delete_users(state, deletion_requests(read_command_log(spark, data_dir)))
    for t in ("users", "employees", "staff_roles"):
        publish(spark, new_state[t], "cascade_delete_users", t)
    return result
