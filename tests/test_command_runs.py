import datetime
import tempfile

from hoverfleet.operators.commands.engine import CommandRun, apply_commands
from hoverfleet.schema import COMMAND_LOG_SCHEMA, STATE_SCHEMAS, STATE_TABLES
from hoverfleet.sources.state import read_command_log, read_state
from tests.serial_model import Model


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_stopped_run_resumes_without_reapplying(spark, sf001):
    state = read_state(spark, sf001)
    log = read_command_log(spark, sf001)
    folder = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    stopped = CommandRun(spark, folder, stop_after=1).run(state, log, ("add_owner",))
    assert stopped.rounds == 1 and stopped.outcomes.count() == 0
    resumed = CommandRun(spark, folder).run(state, log, ("add_owner",))
    got = {r.seq: r.accepted for r in resumed.outcomes.collect()}
    assert len(got) == resumed.outcomes.count()
    commands = {}
    for r in _dicts(log):
        if r["op"] == "add_owner":
            commands.setdefault(r["seq"], r)
    want = Model({t: _dicts(state[t]) for t in STATE_TABLES}).apply(list(commands.values()))
    assert got == want


def test_late_rounds_keep_only_what_changed(spark, sf001):
    state, log = read_state(spark, sf001), read_command_log(spark, sf001)
    folder = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    stopped = CommandRun(spark, folder, stop_after=5).run(state, log, ("fly_drone",))
    assert stopped.rounds == 5 and stopped.outcomes.count() == 0
    run = CommandRun(spark, folder).run(state, log, ("fly_drone",))
    last = spark.read.parquet(f"{folder}/rounds/batch=0/round={4 + run.rounds}")
    assert 0 < last.count() < run.judged.count() / 4
    commands = {}
    for r in _dicts(log):
        if r["op"] == "fly_drone":
            commands.setdefault(r["seq"], r)
    model = Model({t: _dicts(state[t]) for t in STATE_TABLES})
    assert {r.seq: r.accepted for r in run.outcomes.collect()} == model.apply(list(commands.values()))
    assert sorted(map(str, _dicts(run.state["drones"]))) == sorted(map(str, model.rows("drones")))
    assert spark.conf.get("spark.sql.codegen.wholeStage") == "true"


def _row(seq, op, at, **args):
    base = {f.name: None for f in COMMAND_LOG_SCHEMA.fields}
    base.update(seq=seq, op=op, issued_at=at, **args)
    return tuple(base[f.name] for f in COMMAND_LOG_SCHEMA.fields)


def test_commands_on_shared_keys_equal_serial(spark):
    """Three places where a later command could overtake an earlier one, in one made-up log."""
    at = datetime.datetime(2026, 3, 5, 12, 0)

    def drone(service, tag, hover):
        return dict(id=service, tag=tag, fuel=500, capacity=9, sales=0, flown_by=f"p_{service}", swarm_id=None,
                    swarm_tag=None, hover=hover)

    def place(label, x, space):
        return dict(label=label, x_coord=x, y_coord=0, space=space)

    rows = {t: [] for t in STATE_TABLES}
    rows["locations"] = [place("home", 0, 50), place("away", 3, 50), place("one", 5, 1), place("b", 7, 1)]
    rows["delivery_services"] = [dict(id=s, long_name=s, home_base=h, manager=f"m_{s}")
                                 for s, h in (("s1", "home"), ("s2", "one"), ("s3", "home"))]
    rows["drones"] = [drone("s1", 1, "home"), drone("s1", 2, "home"), drone("s2", 1, "home"), drone("s3", 1, "home")]
    for user, role in (("p_s2", "pilot"), ("m_new", "worker"), ("p_new", "pilot")):
        rows["employees"].append(dict(username=user, tax_id=user, hired=None, experience=1, salary=1))
        rows["staff_roles"].append(dict(username=user, role=role, license_id=user, experience=1))
    rows["work_for"] = [dict(username="p_s2", id="s2")]
    state = {t: spark.createDataFrame([tuple(r[f] for f in STATE_SCHEMAS[t].fieldNames()) for r in rows[t]],
                                      STATE_SCHEMAS[t]) for t in STATE_TABLES}
    new_drone = dict(fuel=5, capacity=5, sales=0)
    log = spark.createDataFrame([
        # A follower that still joins flies away with its leader before it is refuelled.
        _row(1, "join_swarm", at, id="s1", tag=2, swarm_leader_tag=1),
        _row(2, "fly_drone", at, id="s1", tag=1, destination="away"),
        _row(3, "refuel_drone", at, id="s1", tag=2, more_fuel=5),
        # A flight takes the only place before a new drone arrives there.
        _row(4, "refuel_drone", at, id="s2", tag=1, more_fuel=5),
        _row(5, "fly_drone", at, id="s2", tag=1, destination="one"),
        _row(6, "add_drone", at, id="s2", tag=2, flown_by="p_s2", **new_drone),
        # A drone of a service that is itself new takes the only place before a flight.
        _row(7, "add_service", at, id="s4", long_name="s4", home_base="b", manager="m_new"),
        _row(8, "hire_employee", at, username="p_new", id="s4"),
        _row(9, "add_drone", at, id="s4", tag=1, flown_by="p_new", **new_drone),
        _row(10, "fly_drone", at, id="s3", tag=1, destination="b"),
    ], COMMAND_LOG_SCHEMA)
    run = apply_commands(spark, state, log, tempfile.mkdtemp(prefix="mixed-", dir="/tmp"))
    got = {r.seq: r.accepted for r in run.outcomes.collect()}
    model = Model({t: _dicts(state[t]) for t in STATE_TABLES})
    assert got == model.apply(_dicts(log))
    assert [s for s in got if not got[s]] and got[5] and not got[3] and not got[10]
    for t in STATE_TABLES:
        assert sorted(map(str, _dicts(run.state[t]))) == sorted(map(str, model.rows(t))), t
