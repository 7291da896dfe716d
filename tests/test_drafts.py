import datetime

from hoverfleet.operators.drafts import read_drafts
from hoverfleet.operators.integrity import check_columns, check_foreign_keys, check_primary_keys, check_unique_keys
from hoverfleet.plans.state_jobs import normalize_draft_query, normalize_drafts
from hoverfleet.schema import DRAFT_SCHEMAS, STATE_SCHEMAS, STATE_TABLES

DAY = datetime.date(2024, 5, 1)


def drafts(spark, **tables):
    return {t: spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in tables[t]], schema) for t, schema in DRAFT_SCHEMAS.items()}


def person(name, **more):
    return dict(record="user", username=name, first_name="A", last_name="B", address="C", birthdate=DAY, **more)


def pay(name, **more):
    return dict(record="employee", username=name) | dict(tax_id=f"t-{name}", hired=DAY, experience=1, salary=10) | more


def test_each_kind_of_dirt(spark):
    """A small made-up fleet with one case of everything that drafts get wrong."""
    pilot = lambda name, **more: dict(record="emp_pilot", username=name, license_id=f"l-{name}", experience=2, **more)
    drone = lambda tag, **more: dict(record="drone", id="s1", tag=tag, fuel=1, capacity=9, sales=0, hover="home") | more
    cargo = lambda tag, barcode, quantity=1: dict(record="drone_contain", id="s1", tag=tag, barcode=barcode, quantity=quantity, price=2)
    fund = lambda restaurant, who, day, amount=5: dict(record="fund", long_name=restaurant, funded_by=who, dt_invested=day, amount_invested=amount)
    place = dict(record="restaurant", rating=3, spent=0, location="home")
    later = DAY + datetime.timedelta(days=1)
    state, left_out = normalize_drafts(drafts(
        spark,
        draft_people=[
            person("boss"), person("boss"), person("pia", salary=70), person("max", salary=99), person("own1"), person("own2"), person("two"),
            pay("boss", employed_by=" s1 ,"), pay("pia", salary=None, employed_by="s1, s2,,s1"), pay("max", employed_by="boss"), pay("ghost"), pay("two", tax_id="t-max2"),
            dict(record="emp_worker", username="boss"), dict(record="emp_worker", username="two"), pilot("pia"), pilot("ghost"),
            dict(record="work_for", username="two", work_for="s1"), dict(record="work_for", username="boss", work_for="nowhere"), dict(record="work_for", username="max"),
            dict(record="owner", username="own1"), dict(record="owner", username="own2"),
        ],
        draft_business=[
            dict(record="location", label="home", x_coord=0, y_coord=0, space=9), dict(record="location", label="odd", x_coord=1, y_coord=1),
            dict(record="service", id="s1", long_name="S", home_base="home", manager="boss"),
            dict(record="service", id="s2", long_name="S", home_base="home", manager="pia"),
            place | dict(long_name="latest"), place | dict(long_name="larger"), place | dict(long_name="dated"), place | dict(long_name="none"),
            place | dict(long_name="stranger"), place | dict(long_name="lost", location="odd"),
            fund("latest", "own1", DAY, 9), fund("latest", "own2", later), fund("larger", "own1", DAY, 9), fund("larger", "own2", DAY), fund("dated", "own1", None, 9),
            fund("dated", "own2", DAY), dict(record="fund", long_name="none"), fund("stranger", "max", later), fund("stranger", "own1", DAY),
            dict(record="ingredient", barcode="ib_1", iname="salt", weight=1), dict(record="ingredient", barcode="ib_2", iname="oil", weight=1),
        ],
        draft_drones=[
            drone(1, flown_by="pia"), drone(1, flown_by="pia"), drone(2, flown_by="max"), drone(3, swarm_id="s1", swarm_tag=1), drone(4, swarm_id="s1", swarm_tag=77), drone(5, hover="odd"),
            drone(2**40, flown_by="pia"),
            cargo(1, "ib_1"), cargo(1, "ib_1"), cargo(1, "ib_2", 4), cargo(1, "ib_2", 5), cargo(9, "ib_1"), dict(record="drone_contain", id="s1", tag=2),
        ],
    ))
    rows = {t: {tuple(r) for r in state[t].collect()} for t in STATE_TABLES}
    keys = {t: {r[: len(k)] for r in rows[t]} for t, k in (("users", "1"), ("work_for", "12"), ("locations", "1"), ("delivery_services", "1"), ("payload", "123"))}
    assert keys["users"] == {(u,) for u in ("boss", "pia", "max", "own1", "own2", "two")}
    assert {(r[0], r[4]) for r in rows["employees"]} == {("boss", 10), ("pia", 70), ("max", 10), ("two", 10)}
    assert keys["work_for"] == {("boss", "s1"), ("pia", "s1"), ("two", "s1")}
    assert keys["locations"] == {("home",)} and keys["delivery_services"] == {("s1",)} and keys["payload"] == {("s1", 1, "ib_1")}
    assert {(r[0], r[4]) for r in rows["restaurants"]} == {("latest", "own2"), ("larger", "own1"), ("dated", "own2"), ("none", None), ("stranger", "own1")}
    assert {(r[1], *r[5:8]) for r in rows["drones"]} == {(1, "pia", None, None), (2, None, None, None), (3, None, "s1", 1), (4, None, None, None)}
    assert {tuple(r) for r in left_out.collect()} == {
        ("employees", "ghost", "employee_user", False), ("staff_roles", "ghost|pilot", "role_user", False), ("staff_roles", "ghost|pilot", "role_employee", False),
        ("work_for", "pia|s2", "work_for_service", False), ("work_for", "max|boss", "work_for_service", False), ("work_for", "boss|nowhere", "work_for_service", False),
        ("locations", "odd", "space: null", False), ("delivery_services", "s2", "service_manager", False), ("restaurants", "lost", "restaurant_location", False),
        ("restaurants", "stranger", "funder_not_an_owner", True), ("drones", "s1|2", "drone_pilot", True), ("drones", "s1|4", "drone_leader", True),
        ("drones", "s1|5", "drone_hover", False), ("drones", "s1", "tag: null", False), ("payload", "s1|1|ib_2", "id|tag|barcode: conflicting_key", False),
        ("payload", "s1|9|ib_1", "payload_drone", False),
    }


def test_given_drafts(spark, sf001):
    left_out = normalize_draft_query(spark, sf001)
    assert left_out.count() == left_out.distinct().count() > 0
    state, _ = normalize_drafts(read_drafts(spark, sf001))
    assert all(state[t].schema == STATE_SCHEMAS[t] and state[t].count() > 0 for t in STATE_TABLES)
    for check in (check_columns, check_primary_keys, check_unique_keys, check_foreign_keys):
        assert check(state).count() == 0
