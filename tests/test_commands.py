import datetime
import random
import tempfile
from collections import Counter

import pytest

from hoverfleet.operators.commands import engine
from hoverfleet.operators.commands.engine import CommandRun, prepare_commands
from hoverfleet.operators.commands.effects import READS, changes, reads_of
from hoverfleet.operators.commands.facts import PART, kinds_in, start_facts
from hoverfleet.schema import COMMAND_ARGS, COMMAND_LOG_SCHEMA, COMMAND_NAMES, PRIMARY_KEYS, STATE_SCHEMAS, STATE_TABLES
from hoverfleet.sources.state import read_command_log, read_state
from tests.serial_model import Model


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _unique_commands(log, ops):
    seen = {}
    for r in _dicts(log):
        if ops is None or r["op"] in ops:
            seen.setdefault(r["seq"], r)
    return list(seen.values())


def _multiset(rows, table):
    cols = STATE_SCHEMAS[table].fieldNames()
    return Counter(tuple(r[c] for c in cols) for r in rows)


def check_against_model(spark, data_dir, ops):
    return compare(spark, read_state(spark, data_dir), read_command_log(spark, data_dir), ops)


def compare(spark, state, log, ops=None, **settings):
    """Apply a log by the engine and one command at a time, and compare outcomes and tables."""
    result = CommandRun(spark, tempfile.mkdtemp(prefix="cmd-", dir="/tmp"), **settings).run(state, log, ops)
    got = {r.seq: r.accepted for r in result.outcomes.collect()}
    model = Model({t: _dicts(state[t]) for t in STATE_TABLES})
    want = model.apply(_unique_commands(log, ops))
    assert got.keys() == want.keys()
    wrong = [s for s in want if got[s] != want[s]]
    assert not wrong, f"{len(wrong)} outcomes differ, first seqs {sorted(wrong)[:5]}"
    for t in STATE_TABLES:
        assert _multiset(_dicts(result.state[t]), t) == _multiset(model.rows(t), t), t
    return result


def _texts(state):
    """Every row by table and key, with its values as text."""
    text = lambda x: None if x is None else str(x)
    return {(t, "|".join(str(r[k]) for k in PRIMARY_KEYS[t])): [text(r[c]) for c in STATE_SCHEMAS[t].fieldNames()]
            for t in STATE_TABLES for r in _dicts(state[t])}


@pytest.mark.parametrize("op", COMMAND_NAMES)
def test_each_command_equals_serial(spark, sf001, op):
    result = check_against_model(spark, sf001, (op,))
    assert result.outcomes.count() > 0


def random_command(draw, seq):
    """A made-up command about very few people, drones and places, so that most depend on earlier ones."""
    op = draw.choice(COMMAND_NAMES + ("fly_drone", "load_drone", "purchase_ingredient", "join_swarm", "refuel_drone") * 3)
    small = lambda: draw.randint(-1, 9)
    values = {
        "first_name": lambda: "A", "last_name": lambda: "B", "address": lambda: "C", "iname": lambda: "salt", "birthdate": lambda: datetime.date(1990, 1, 1),
        "hired": lambda: datetime.date(2020, 1, 1), "tax_id": lambda: f"t{draw.randint(0, 5)}", "license_id": lambda: f"l{draw.randint(0, 5)}",
        "id": lambda: draw.choice(["s0", "s0", "s1", "s2"]), "barcode": lambda: f"b{draw.randint(0, 2)}", "fuel": lambda: draw.randint(0, 40),
        "more_fuel": lambda: draw.randint(0, 30), "capacity": lambda: draw.randint(3, 12), "price": lambda: draw.randint(1, 9), "space": lambda: draw.randint(1, 3),
        **{a: lambda: f"r{draw.randint(0, 3)}" for a in ("long_name",)},
        **{a: lambda: f"u{draw.randint(0, 7)}" for a in ("username", "flown_by", "manager", "owner")},
        **{a: lambda: f"p{draw.randint(0, 4)}" for a in ("location", "home_base", "label", "destination")},
        **{a: lambda: draw.randint(0, 4) for a in ("tag", "swarm_tag", "swarm_leader_tag")},
    }
    row = {"seq": seq, "op": op, "issued_at": datetime.datetime(2026, 3, 5, 12)}
    row |= {a: values.get(a, small)() for a in COMMAND_ARGS[op] if draw.random() > 0.005}
    return tuple(row.get(f) for f in COMMAND_LOG_SCHEMA.fieldNames())


def test_a_command_reads_only_facts_it_uses(spark, sf001):
    state = read_state(spark, sf001)
    used = kinds_in(reads_of("add_owner"), changes("add_owner"))
    found = {r.kind for r in start_facts(state, used).selectExpr(f"split_part(key, '{PART}', 1) AS kind").distinct().collect()}
    assert found == {"user", "role"}
    log = read_command_log(spark, sf001)
    run = CommandRun(spark, tempfile.mkdtemp(prefix="cmd-", dir="/tmp"), batch=1, batches=3)
    # However long the log, the state is read for so many batches only.
    assert run._cuts(log.dropDuplicates(["seq"])).count() == 4


def test_only_wanted_commands_are_compared_for_copies(spark, sf001):
    plan = prepare_commands(read_command_log(spark, sf001), ("load_drone",))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression") < plan.index("Filter")


def test_only_arguments_that_commands_take_are_kept(spark, sf001):
    kept = prepare_commands(read_command_log(spark, sf001), ("load_drone", "refuel_drone"))
    assert set(kept.columns) == {"seq", "op", "issued_at", "problem", *COMMAND_ARGS["load_drone"], *COMMAND_ARGS["refuel_drone"]}


@pytest.mark.parametrize("op, later", [("load_drone", {"quantity", "aboard"}), ("start_funding", None)])
def test_facts_that_no_command_changes_are_read_once(spark, sf001, monkeypatch, op, later):
    read, slots = engine.read_facts, []

    def noted(steps):
        slots.append({r.value for r in steps.where("act = 'read'").select("value").distinct().collect()})
        return read(steps)

    monkeypatch.setattr(engine, "read_facts", noted)
    check_against_model(spark, sf001, (op,))
    assert slots[0] == set(READS[op])
    assert all(s == later for s in slots[1:]) and (len(slots) > 1) == (later is not None)


def test_first_judgement_knows_distances(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cmd-", dir="/tmp")
    CommandRun(spark, folder, stop_after=1).run(read_state(spark, sf001), read_command_log(spark, sf001), ("fly_drone",))
    judged = spark.read.parquet(f"{folder}/rounds/batch=0/round=0").where("v['drone'] IS NOT NULL AND v['there'] IS NOT NULL")
    assert judged.count() > 0 == judged.where("leg_fuel IS NULL").count()


def test_late_rounds_read_only_what_changed(spark, sf001, monkeypatch):
    read, sizes = engine.read_facts, []

    def counted(steps):
        sizes.append(steps.count())
        return read(steps)

    monkeypatch.setattr(engine, "read_facts", counted)
    found = []
    for few in (engine.FEW, 0):
        run = CommandRun(spark, tempfile.mkdtemp(prefix="cmd-", dir="/tmp"), few=few).run(read_state(spark, sf001), read_command_log(spark, sf001), ("fly_drone",))
        found.append((run.rounds, sorted((r.seq, r.accepted, r.reason) for r in run.outcomes.collect())))
    assert found[0] == found[1]
    assert sizes[found[0][0] - 1] < sizes[0] / 4 < sizes[-1]
