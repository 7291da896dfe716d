"""Facts about the fleet as they change along the command log.

A fact is one value, such as where a drone hovers or how many drones are at a place. The starting state and
the accepted commands change facts; commands read them as they were at their own place in the log. All changes
and reads of a fact meet in one task, in log order, and pass through it as a stream.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoverfleet.sources.state import State, distinct_drones, distinct_payload

#: Between the parts of a key, and between the followers of a drone.
PART, ITEM = "\x1f", "\x1e"
#: What rows of the starting state count as: created before the first command.
START = -1
UNKNOWN = -(1 << 63)


def fact(kind: str, *parts: str) -> str:
    """The key of a fact, as SQL; NULL if a part is."""
    return f"concat('{kind}'" + "".join(f", '{PART}', cast({p} AS string)" for p in parts) + ")"


def kinds_in(*texts: str) -> set[str]:
    """The kinds of all facts whose keys are made in these pieces of SQL."""
    return {kind for text in texts for kind in re.findall(r"concat\('(\w+)'", text)}


def of_kinds(facts: DataFrame, kinds: set[str]) -> DataFrame:
    return facts.where(F.split_part("key", F.lit(PART), F.lit(1)).isin(*kinds))


def step(key: str, act: str, value: str | int, high: str = "NULL") -> str:
    """One change, as SQL. ``act`` is one of:

    set: the value; add: an amount; fit: an amount, if what is there is at most ``high``; sell: an amount that
    must be there, and the fact ends with nothing left; join, leave: a member of a set.
    """
    return f"named_struct('key', {key}, 'act', '{act}', 'value', cast({value} AS string), 'high', cast({high} AS bigint))"


def point(x: str, y: str) -> str:
    return f"concat_ws(',', {x}, {y})"


def member(service: str, tag: str) -> str:
    """A drone's name among followers, which ends the keys of its facts."""
    return f"concat({service}, '{PART}', cast({tag} AS string))"


def leader(service: str, tag: str) -> str:
    """The drone that a follower follows; its tag is empty if it isn't known."""
    return f"concat({service}, '{PART}', coalesce(cast({tag} AS string), ''))"


#: Facts of a drone that are columns of its row.
DRONE_FACTS = {"hover": "hover", "fuel": "fuel", "capacity": "capacity", "pilot": "flown_by", "sales": "sales"}


def start_facts(state: State, kinds: set[str]) -> DataFrame:
    """The facts of these ``kinds`` in a state, as changes before the first command."""

    def of(df: DataFrame, *steps: str) -> DataFrame | None:
        wanted = [s for s in steps if kinds_in(s) <= kinds]
        return df.select(F.expr(f"inline(array({', '.join(wanted)}))")) if wanted else None

    drone, cargo = ("id", "tag"), ("id", "tag", "barcode")
    pilot = lambda key: f"if(role = 'pilot', {key}, NULL)"
    places = state["locations"].dropDuplicates(["label"]).select("label", F.expr(point("x_coord", "y_coord")).alias("point"))
    located = lambda df, place: df.join(places.withColumnRenamed("label", place), place)
    frames = [
        of(state["users"].select("username").distinct(), step(fact("user", "username"), "set", START)),
        of(state["employees"].select("username", "tax_id").distinct(), step(fact("employee", "username"), "set", START),
           step(fact("tax_of", "username"), "set", "tax_id"), step(fact("tax", "tax_id"), "add", 1)),
        of(state["staff_roles"].dropDuplicates(["username", "role"]), step(fact("role", "username", "role"), "set", START),
           step(pilot(fact("license_of", "username")), "set", "license_id"), step(pilot(fact("license", "license_id")), "add", 1)),
        of(state["work_for"].distinct(), step(fact("works", "username", "id"), "set", START), step(fact("employers", "username"), "add", 1)),
        of(state["locations"].dropDuplicates(["label"]), step(fact("place", "label"), "set", START), step(fact("point", "label"), "set", point("x_coord", "y_coord")),
           step(fact("space", "label"), "set", "space")),
        of(state["locations"].select("x_coord", "y_coord").distinct(), step(fact("taken", "x_coord", "y_coord"), "set", START)),
        of(state["ingredients"].select("barcode").distinct(), step(fact("ingredient", "barcode"), "set", START)),
        of(state["restaurants"].dropDuplicates(["long_name"]), step(fact("restaurant", "long_name"), "set", START), step(fact("located", "long_name"), "set", "location"),
           step(fact("spent", "long_name"), "set", "spent"), step(fact("funder", "long_name"), "set", "funded_by")),
        of(state["delivery_services"].dropDuplicates(["id"]), step(fact("service", "id"), "set", START), step(fact("base", "id"), "set", "home_base"),
           step(fact("manager", "id"), "set", "manager"), step(fact("manages", "manager"), "add", 1)),
        of(located(state["delivery_services"].dropDuplicates(["id"]), "home_base"), step(fact("home", "id"), "set", "point")),
        of(located(distinct_drones(state["drones"]), "hover"), step(fact("at", *drone), "set", "point")),
        of(distinct_drones(state["drones"]), step(fact("drone", *drone), "set", START), *[step(fact(k, *drone), "set", column) for k, column in DRONE_FACTS.items()],
           step(fact("leader", *drone), "set", leader("swarm_id", "swarm_tag")), step(fact("followers", "swarm_id", "swarm_tag"), "join", member(*drone)),
           step(fact("flies", "flown_by"), "add", 1), step(fact("flies_for", "flown_by", "id"), "add", 1), step(fact("occupied", "hover"), "add", 1)),
        of(distinct_payload(state["payload"]), step(fact("cargo", *cargo), "set", START), *[step(fact(k, *cargo), "set", k) for k in ("quantity", "price")],
           step(fact("aboard", *drone), "add", "quantity"), step(fact("items", *drone), "add", 1), step(fact("carried", "barcode"), "add", 1)),
    ]
    steps = reduce(DataFrame.unionByName, [f for f in frames if f is not None]).where("key IS NOT NULL")
    return steps.select("key", F.lit(START).cast("long").alias("seq"), F.lit(0).alias("place"), "act", "value", "high")


class Timeline:
    """The value of one fact while its changes pass."""

    def __init__(self):
        self.value: str | int | set[str] | None = None

    def change(self, act: str, value: str | None, high: int) -> None:
        if act == "set":
            self.value = value
        elif act in ("join", "leave"):
            held = self.value if isinstance(self.value, set) else set()
            self.value = held | {value} if act == "join" else held - {value}
        elif act == "sell":
            left = int(self.value or 0) - int(value)
            self.value = self.value if left < 0 else left or None
        elif value is not None:
            held = int(self.value or 0)
            if act == "add" or held <= high:
                self.value = held + int(value)

    def shown(self) -> str | None:
        if isinstance(self.value, set):
            return ITEM.join(sorted(self.value)) or None
        return None if self.value is None else str(self.value)


def _in_order(steps: DataFrame) -> DataFrame:
    """Each fact's steps in one partition, in log order. Reads have place 0, so a command never sees its own changes."""
    # Small rows take long here, so their number, not their size, has to be shared out.
    parts = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return steps.repartition(parts, "key").sortWithinPartitions("key", "seq", "place")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The steps of a batch; an unknown ``high`` is lower than any amount."""
    high = batch.column(5).fill_null(UNKNOWN)
    # Much faster than one Arrow value after the other.
    return zip(*[c.to_numpy(zero_copy_only=False).tolist() for c in (*batch.columns[:5], high)])


def read_facts(steps: DataFrame) -> DataFrame:
    """What the steps with the act ``read`` find: seq, slot (their value), found."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, line = None, Timeline()
        for batch in batches:
            found = []
            for key, seq, _, act, value, high in _rows(batch):
                if key != last:
                    last, line = key, Timeline()
                if act == "read":
                    found.append((seq, value, line.shown()))
                else:
                    line.change(act, value, high)
            seqs, slots, values = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), pa.array(slots, pa.string()), pa.array(values, pa.string())], names=["seq", "slot", "found"])

    return _in_order(steps).mapInArrow(run, "seq long, slot string, found string")


def versions(steps: DataFrame) -> DataFrame:
    """Each changed fact's value after every command that changes it: key, seq, value."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, line = (None, START), Timeline()
        for batch in batches:
            known = []
            for key, seq, _, act, value, high in _rows(batch):
                if (key, seq) != at:
                    if at[1] != START:
                        known.append((*at, line.shown()))
                    line = line if key == at[0] else Timeline()
                    at = key, seq
                line.change(act, value, high)
            yield _batch(known)
        if at[1] != START:
            yield _batch([(*at, line.shown())])

    def _batch(known: list[tuple[str, int, str | None]]) -> pa.RecordBatch:
        keys, seqs, values = zip(*known) if known else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(seqs, pa.int64()), pa.array(values, pa.string())], names=["key", "seq", "value"])

    return _in_order(steps).mapInArrow(run, "key string, seq long, value string")
