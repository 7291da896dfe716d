"""Applies a command log so that the result equals running the commands one at a time.

All commands of a batch are judged at once: each reads the facts as they were at its place in the log, given
what the earlier commands did by their last verdicts. Then all are judged again, until nothing
changes. A verdict depends on earlier commands only, so the first verdict that is still wrong becomes
right in each round, and what no longer changes is what one command at a time would give. Once few commands
still change, all others are left as they are: a round then judges only commands that use a fact which these read or
change differently, and writes only what has changed since. Facts that no command of the batch changes are read in the
first round alone.

Batches are cut by seq. Every round's verdicts, and every batch's outcomes and tables, are written under the
run's folder. A run that was stopped goes on from its last round, which is as good a guess as any, so no command
counts twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.functions.expressions import fuel_between
from hoverfleet.operators.commandlog import argument_problem, dedupe_command_log
from hoverfleet.operators.commands.effects import changes, context, fixed_slots, for_kind, reads_of
from hoverfleet.operators.commands.facts import kinds_in, of_kinds, read_facts, start_facts, versions
from hoverfleet.operators.commands.guards import verdict
from hoverfleet.operators.commands.rows import CHANGES, table_after
from hoverfleet.schema import COMMAND_ARGS, COMMAND_LOG_SCHEMA, COMMAND_NAMES, STATE_SCHEMAS
from hoverfleet.sources.state import State

OUTCOME_COLUMNS = ["seq", "op", "issued_at", "accepted", "reason"]
#: Commands that are judged together. Each batch reads the state, so beyond so many batches they grow instead.
BATCH, BATCHES = 2_000_000, 8
#: Rounds follow changed facts once at most so many commands changed, and at most this share of the batch.
FEW, SHARE = 50_000, 0.1
FUSED = "spark.sql.codegen.wholeStage"


@contextmanager
def _small_methods(spark: SparkSession) -> Iterator[None]:
    """Has Spark compile expressions in small pieces. Fused with their whole stage, the rules of all commands make
    methods so large that the JVM only interprets them, which takes twice as long."""
    fused = spark.conf.get(FUSED) == "true"
    if fused:
        spark.conf.set(FUSED, "false")
    try:
        yield
    finally:
        if fused:
            spark.conf.unset(FUSED)


def prepare_commands(commands: DataFrame, ops: tuple[str, ...] | None = None) -> DataFrame:
    """One row per seq (repeats are copies), restricted to ``ops`` if given, with the argument
    problem that rejects it before any guard (NULL if none)."""
    # Copies of a command have the same op, so others needn't be compared.
    d = commands if ops is None else commands.where(F.col("op").isin(*ops)).select(*_columns_of(ops))
    # Small rows take long to judge, so their number, not their size, has to be shared out.
    dealt = d.repartition(int(d.sparkSession.conf.get("spark.sql.shuffle.partitions")), "seq")
    return dedupe_command_log(dealt).withColumn("problem", argument_problem(ops or COMMAND_NAMES))


def _columns_of(ops: Iterable[str]) -> list[str]:
    """The log's columns that commands of these kinds use."""
    used = {"seq", "op", "issued_at"}.union(*[COMMAND_ARGS[op] for op in ops])
    return [name for name in COMMAND_LOG_SCHEMA.fieldNames() if name in used]


def _with_all_columns(commands: DataFrame) -> DataFrame:
    """``commands`` with NULL for arguments that none of them takes, which are not stored."""
    return commands.withColumns({f.name: F.lit(None).cast(f.dataType) for f in COMMAND_LOG_SCHEMA.fields if f.name not in commands.columns})


def _is_in(slots: set[str]) -> str:
    return f"e.key IN ({', '.join(map(repr, sorted(slots)))})" if slots else "false"


def _by_op(ops: list[str], make: Callable[[str], str]) -> Column:
    return F.expr("CASE op " + " ".join(f"WHEN '{op}' THEN {for_kind(op, make(op))}" for op in ops) + " END")


#: What a judgement finds out about a command; ``was`` holds these as they were before, if they changed.
FOUND = ("v", "reason", "leg_fuel")
#: Facts by slot: those read anew in place of the old ones. A command that changed keeps only what is ``fixed``.
READ_ANEW = """map_from_entries(array_sort(concat(
    filter(map_entries(v), e -> (was IS NULL OR {fixed}) AND NOT coalesce(exists(fresh, f -> f.key = e.key), false)),
    coalesce(filter(fresh, f -> f.value IS NOT NULL), array()))))"""


def _steps(judged: DataFrame, *steps: Column, also: tuple[str, ...] = ()) -> DataFrame:
    """Changes and reads of all commands, as steps of facts. Reads come before the changes of the same command."""
    rows = judged.select("seq", *also, F.posexplode(F.concat(*steps)).alias("place", "s")).where("s.key IS NOT NULL")
    return rows.selectExpr("s.key", "seq", "if(s.act = 'read', 0, place + 1) AS place", "s.act", "s.value", "s.high", *also)


def _now_and_before(moved: DataFrame, *steps: Column) -> DataFrame:
    """The steps of commands as they are now (sign 1) and, where their last judgement differs from the one before, as they were (-1).

    ``own`` says whether it differs.
    """
    found = lambda sign, *of: F.struct(*[F.col(f"{at}{name}").alias(name) for at in of for name in FOUND], F.lit(sign).alias("sign"))
    both = F.filter(F.array(found(1, ""), F.when(F.col("was").isNotNull(), found(-1, "was."))), lambda x: x.isNotNull())
    rows = moved.select(*[c for c in moved.columns if c not in (*FOUND, "was")], F.col("was").isNotNull().alias("own"), F.explode(both).alias("at"))
    return _steps(rows.select("*", "at.*"), *steps, also=("own", "sign"))


def _touched(steps: DataFrame) -> DataFrame:
    """The facts used by commands that changed: key, and since, the first seq that changes it differently."""
    rows = steps.where("own").withColumn("each", F.xxhash64("seq", "place", "act", "value", "high").cast("decimal(38,0)"))
    each = rows.groupBy("key", "seq").agg((F.sum(F.when(F.col("act") != "read", F.col("each") * F.col("sign")).otherwise(0)) != 0).alias("moved"))
    return each.groupBy("key").agg(F.min(F.when(F.col("moved"), F.col("seq"))).alias("since"))


@dataclass
class RunResult:
    """What a run did.

    ``judged`` has every valid command with what it found (``v``), as it was last judged. ``versions`` has the value
    of each changed fact after every command that changed it: key, seq, value.
    """

    outcomes: DataFrame
    state: State
    rounds: int
    judged: DataFrame
    versions: DataFrame


class CommandRun:
    """One application of a command log to a state, kept under ``folder``.

    A run started again on the same folder, with the same state and log, resumes. ``stop_after`` ends
    a run early, after that many rounds, to be resumed later.
    """

    def __init__(self, spark: SparkSession, folder: str, stop_after: int | None = None, batch: int = BATCH, batches: int = BATCHES, few: int = FEW):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.stop_after = stop_after
        self.batch = batch
        self.batches = batches
        self.few = few

    def _path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def _complete(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _kept(self, path: str, make) -> DataFrame:
        """The table in ``path``, which is made and written first if no earlier run completed it."""
        if not self._complete(path):
            make().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def run(self, state: State, commands: DataFrame, ops: tuple[str, ...] | None = None) -> RunResult:
        with _small_methods(self.spark):
            return self._run(state, commands, ops)

    def _run(self, state: State, commands: DataFrame, ops: tuple[str, ...] | None) -> RunResult:
        prepared = _with_all_columns(self._kept(self._path("prepared"), lambda: prepare_commands(commands, ops)))
        cuts = [r["seq"] for r in self._kept(self._path("cuts"), lambda: self._cuts(prepared)).orderBy("seq").collect()]
        tables, rounds, outcomes, judged, known = dict(state), 0, [], [], []
        for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            part = prepared.where((F.col("seq") >= begin) & (F.col("seq") < end))
            last, done = self._settle(tables, part, f"batch={k}", rounds)
            rounds += done
            if last is None:
                break
            judged.append(last)
            outcomes.append(self._kept(self._path("outcomes", f"batch={k}"), lambda: self._outcomes(part, last)))
            known.append(self._kept(self._path("versions", f"batch={k}"), lambda: self._versions(last, f"batch={k}")))
            tables = self._tables_after(tables, last, known[-1], f"batch={k}")
        union = lambda frames, schema: reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)
        return RunResult(
            union(outcomes, "seq long, op string, issued_at timestamp, accepted boolean, reason string").select(*OUTCOME_COLUMNS), tables, rounds,
            reduce(DataFrame.unionByName, judged) if judged else self._unjudged(prepared.limit(0)), union(known, "key string, seq long, value string"))

    def _cuts(self, prepared: DataFrame) -> DataFrame:
        """The first seq of each batch, and one beyond the last."""
        found = prepared.agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")).first()
        parts = min(-(-found["n"] // self.batch), self.batches)
        inner = prepared.approxQuantile("seq", [k / parts for k in range(1, parts)], 0.001) if parts > 1 else []
        ends = [found["low"], found["high"] + 1] if found["n"] else []
        cuts = F.array(*[F.lit(s) for s in sorted({*ends, *map(int, inner)})]).cast("array<long>")
        return self.spark.range(1).select(F.explode(cuts).alias("seq"))

    @staticmethod
    def _unjudged(part: DataFrame) -> DataFrame:
        return part.where("problem IS NULL").drop("problem").select(
            "*", F.expr("CAST(map() AS map<string, string>)").alias("v"), F.lit("not_judged").alias("reason"), F.lit(None).cast("int").alias("leg_fuel"),
            F.expr("CAST(NULL AS struct<v: map<string, string>, reason: string, leg_fuel: int>)").alias("was"))

    def _settle(self, tables: State, part: DataFrame, name: str, before: int) -> tuple[DataFrame | None, int]:
        """The last verdicts on a batch, and how many rounds of this run they took; no verdicts if the run has to stop."""
        commands = self._unjudged(part)
        ops = sorted(r["op"] for r in commands.select("op").distinct().collect())
        if not ops:
            return commands, 0
        start = self._kept(self._path("start", name), lambda: start_facts(tables, kinds_in(*[text(op) for op in ops for text in (changes, reads_of)])))
        judged, rnd, made, fixed = commands, 0, 0, fixed_slots(ops)
        while True:
            path = self._path("rounds", name, f"round={rnd}")
            if not self._complete(path):
                if self.stop_after is not None and before + made >= self.stop_after:
                    return None, made
                self._judge(start, judged, ops, fixed if rnd else set()).write.mode("overwrite").parquet(path)
                made += 1
            judged = _with_all_columns(self.spark.read.parquet(path))
            total, changed = judged.agg(F.count("*"), F.count("was")).first()
            # Where nothing that commands read ever changes, the first verdicts are right.
            if not changed or not kinds_in(*[reads_of(op, fixed) for op in ops]):
                return judged, made
            if changed <= min(self.few, SHARE * total):
                last, more = self._follow(start, judged, ops, fixed, name, rnd + 1, before + made)
                return last, made + more
            rnd += 1

    def _follow(self, start: DataFrame, judged: DataFrame, ops: list[str], fixed: set[str], name: str, rnd: int, before: int) -> tuple[DataFrame | None, int]:
        """As ``_settle``, from round ``rnd`` on, when few commands still change. These are kept apart from all others."""
        read = kinds_in(*[reads_of(op, fixed) for op in ops])
        start = of_kinds(start, read)
        steps = self._kept(self._path("steps", name), lambda: _steps(judged, *self._parts(ops, read, fixed)))
        moved, made = judged.where("was IS NOT NULL"), 0
        while True:
            found = moved.groupBy("op").agg(F.count("was").alias("changed")).collect()
            if not any(r["changed"] for r in found):
                break
            path = self._path("rounds", name, f"round={rnd}")
            if not self._complete(path):
                if self.stop_after is not None and before + made >= self.stop_after:
                    return None, made
                late = sorted(r["op"] for r in found)
                theirs = self._kept(self._path("moved", name, f"round={rnd}"), lambda: _now_and_before(moved, *self._parts(late, read, fixed)))
                fresh = self._kept(self._path("fresh", name, f"round={rnd}"), lambda: self._found_anew(start, steps, moved, theirs))
                # Plans for fewer kinds of commands take less time to make.
                reached = kinds_in(*[changes(op, read) for op in late])
                near = [op for op in ops if op in late or kinds_in(reads_of(op, fixed)) & reached]
                self._judge_again(judged, moved, fresh, ops, near, fixed).write.mode("overwrite").parquet(path)
                made += 1
            # Chosen only when read, as Spark would work out each verdict twice to choose before writing.
            moved, rnd = _with_all_columns(self.spark.read.parquet(path).where("apart OR was IS NOT NULL").drop("apart")), rnd + 1
        return self._kept(self._path("settled", name), lambda: self._current(judged, moved)), made

    @staticmethod
    def _parts(ops: list[str], read: set[str], fixed: set[str]) -> tuple[Column, Column]:
        """What commands change of the facts that any of them read, and what they read."""
        return _by_op(ops, lambda op: changes(op, read)), _by_op(ops, lambda op: reads_of(op, fixed))

    @staticmethod
    def _current(judged: DataFrame, moved: DataFrame) -> DataFrame:
        """All commands, those that ``moved`` since as they are now."""
        return judged.join(F.broadcast(moved.select("seq")), "seq", "left_anti").unionByName(moved)

    @staticmethod
    def _found_anew(start: DataFrame, steps: DataFrame, moved: DataFrame, theirs: DataFrame) -> DataFrame:
        """What commands find in facts that changed, and all that those find which changed themselves: seq, fresh.

        ``steps`` are those of all commands before some ``moved``, whose own are ``theirs``.
        """
        others = start.unionByName(steps.join(F.broadcast(moved.select("seq")), "seq", "left_anti")).withColumn("own", F.lit(False))
        every = others.unionByName(theirs.where("sign = 1").drop("sign"))
        used = every.join(F.broadcast(_touched(theirs)), "key").where("act <> 'read' OR own OR seq > since")
        return read_facts(used.select(*start.columns)).groupBy("seq").agg(F.collect_list(F.struct(F.col("slot").alias("key"), F.col("found").alias("value"))).alias("fresh"))

    def _judge(self, start: DataFrame, judged: DataFrame, ops: list[str], fixed: set[str]) -> DataFrame:
        """All commands judged once more, each by what the last verdicts on earlier ones make it find. What is in the slots ``fixed`` stays."""
        read = kinds_in(*[reads_of(op, fixed) for op in ops])
        found = read_facts(of_kinds(start, read).unionByName(_steps(judged, *self._parts(ops, read, fixed)))).where("found IS NOT NULL").groupBy("seq").agg(
            F.collect_list(F.struct(F.col("slot").alias("key"), F.col("found").alias("value"))).alias("new"))
        new = F.expr(f"map_from_entries(array_sort(concat(filter(map_entries(v), e -> {_is_in(fixed)}), coalesce(new, array()))))")
        return self._verdicts(judged.join(found, "seq", "left"), ops, F.lit(True), new).select(*_columns_of(ops), *FOUND, "was")

    def _judge_again(self, judged: DataFrame, moved: DataFrame, fresh: DataFrame, ops: list[str], near: list[str], fixed: set[str]) -> DataFrame:
        """The commands that moved since all were ``judged`` (``apart``), and all with something ``fresh``, which are judged once more."""
        rows = self._current(judged.withColumn("apart", F.lit(False)), moved.withColumn("apart", F.lit(True))).join(fresh, "seq", "left")
        again = F.expr("fresh IS NOT NULL OR was IS NOT NULL")
        met = self._verdicts(rows.where("apart OR fresh IS NOT NULL"), near, again, F.expr(READ_ANEW.format(fixed=_is_in(fixed))))
        return met.select(*_columns_of(ops), *FOUND, "was", "apart")

    @staticmethod
    def _verdicts(rows: DataFrame, ops: list[str], again: Column, new: Column) -> DataFrame:
        """``rows`` with their verdicts, where they are judged ``again`` by what is ``new``, and with what they were before if that differs."""
        own = [c for c in rows.columns if c not in (*FOUND, "was", "new", "fresh")]
        met = rows.select(*own, F.struct(*FOUND).alias("last"), again.alias("again"), F.when(again, new).otherwise(F.col("v")).alias("v"))
        # Spelled out in each guard, so that a command only works out what its own guards need.
        names = context()
        spelled = lambda sql: re.sub(r"\bk_\w+", lambda name: f"({names[name[0]]})", sql)
        k = lambda name: F.expr(names[f"k_{name}"])
        xy = lambda place: (k(place + "x"), k(place + "y"))
        flight = lambda fuel: F.when(F.col("op") == "fly_drone", fuel)
        flown = met.withColumns({
            "leg_fuel": flight(fuel_between(k("hover"), F.col("destination"), *xy("h"), *xy("p"))),
            "back_fuel": flight(fuel_between(F.col("destination"), k("base"), *xy("p"), *xy("b"))),
        })
        verdicts = F.when(F.col("again"), _by_op(ops, lambda op: spelled(verdict(op)))).otherwise(F.col("last.reason"))
        same = F.expr("map_entries(v) = map_entries(last.v) AND reason <=> last.reason AND leg_fuel <=> last.leg_fuel")
        return flown.select(*own, "last", "v", verdicts.alias("reason"), "leg_fuel").select(*own, *FOUND, F.when(~same, F.col("last")).alias("was"))

    @staticmethod
    def _changes(judged: DataFrame, ops: list[str]) -> DataFrame:
        return _steps(judged, _by_op(ops, changes))

    @staticmethod
    def _outcomes(part: DataFrame, judged: DataFrame) -> DataFrame:
        refused = part.where("problem IS NOT NULL").select("seq", "op", "issued_at", F.col("problem").alias("reason"))
        return refused.unionByName(judged.select("seq", "op", "issued_at", "reason")).withColumn("accepted", F.col("reason").isNull())

    def _versions(self, judged: DataFrame, name: str) -> DataFrame:
        ops = self._accepted_ops(judged)
        if not ops:
            return self.spark.createDataFrame([], "key string, seq long, value string")
        start = of_kinds(self.spark.read.parquet(self._path("start", name)), kinds_in(*map(changes, ops)))
        return versions(start.unionByName(self._changes(judged, ops)))

    @staticmethod
    def _accepted_ops(judged: DataFrame) -> list[str]:
        return sorted(r["op"] for r in judged.where("reason IS NULL").select("op").distinct().collect())

    def _tables_after(self, tables: State, judged: DataFrame, known: DataFrame, name: str) -> State:
        after, ends = dict(tables), known.groupBy("key").agg(F.max_by("value", "seq").alias("value"))
        for table in sorted({t for op in self._accepted_ops(judged) for t in CHANGES[op]}):
            path = self._path("state", name, table)
            if not self._complete(path):
                table_after(tables, table, judged.where("reason IS NULL"), ends).write.mode("overwrite").parquet(path)
            after[table] = self.spark.read.schema(STATE_SCHEMAS[table]).parquet(path)
        return after


def apply_commands(spark: SparkSession, state: State, commands: DataFrame, folder: str,
                   ops: tuple[str, ...] | None = None) -> RunResult:
    """Apply ``commands`` (restricted to ``ops`` if given) to ``state`` in seq order."""
    return CommandRun(spark, folder).run(state, commands, ops)
