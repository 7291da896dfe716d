"""What each command reads and changes, as facts, and the context its guards are judged in. All is SQL text.

``v`` holds what a command found when it was last judged, by slot, and ``reason`` the verdict (NULL: accepted). Some
reads depend on earlier ones, such as where the place lies at which a drone hovers. They follow one judgement later.
"""

from __future__ import annotations

import re

from hoverfleet.operators.commands.facts import ITEM, fact, kinds_in, leader, member, point, step

#: The person, drone and place that a command is about. ``for_kind`` puts the arguments of one kind of command in their place.
PERSON_OF, TAG, PLACE = "person_of", "tag_of", "place_of"
ABOUT: dict[str, tuple[str, dict[str, str]]] = {
    PERSON_OF: ("username", {"add_drone": "flown_by", "add_service": "manager", "start_funding": "owner"}),
    TAG: ("tag", {"leave_swarm": "swarm_tag"}),
    PLACE: ("NULL", {"add_restaurant": "location", "add_service": "home_base", "add_location": "label", "fly_drone": "destination"}),
}


def for_kind(op: str, sql: str) -> str:
    """SQL about the person, drone and place of a command, for commands of the kind ``op``."""
    for name, (argument, special) in ABOUT.items():
        sql = re.sub(rf"\b{name}\b", special.get(op, argument), sql)
    return sql


def v(slot: str) -> str:
    return f"v['{slot}']"


def number(slot: str) -> str:
    return f"coalesce(cast(v['{slot}'] AS bigint), 0)"


def cargo(kind: str) -> str:
    return fact(kind, "id", "tag", "barcode")


def of_person(kind: str) -> str:
    return fact(kind, PERSON_OF)


def of_drone(kind: str) -> str:
    return fact(kind, "id", TAG)


def role(name: str) -> str:
    return fact("role", PERSON_OF, f"'{name}'")


#: The drones that fly along, as names that end the keys of their facts.
FOLLOWERS = f"coalesce(split(v['followers'], '{ITEM}'), cast(array() AS array<string>))"

PERSON = {"user": of_person("user"), "employee": of_person("employee"), "pilot": role("pilot"), "worker": role("worker"), "owner": role("owner")}
WORK = {"works": fact("works", PERSON_OF, "id"), "left": of_person("left")}
FLIES = {"flies": of_person("flies"), "flies_for": fact("flies_for", PERSON_OF, "id")}
MANAGES = {"manages": of_person("manages"), "manager": fact("manager", "id")}
SERVICE = {"service": fact("service", "id"), "base": fact("base", "id")}
DRONE = {"drone": of_drone("drone"), "hover": of_drone("hover"), "dpilot": of_drone("pilot"), "leader": of_drone("leader")}
CARGO = {k: cargo(k) for k in ("quantity", "price")}
SITE = {"place": fact("place", PLACE)}


def pick(slots: dict[str, str], *names: str) -> dict[str, str]:
    return {n: slots[n] for n in names}


#: The facts each command reads, by slot.
READS: dict[str, dict[str, str]] = {
    "add_owner": pick(PERSON, "user"),
    "add_employee": pick(PERSON, "user") | {"tax": fact("tax", "tax_id")},
    "add_pilot_role": pick(PERSON, "employee", "pilot", "worker") | {"license": fact("license", "license_id")},
    "add_worker_role": pick(PERSON, "employee", "pilot", "worker"),
    "add_ingredient": {"ingredient": fact("ingredient", "barcode")},
    "add_drone": {"drone": of_drone("drone")} | SERVICE | WORK | pick(PERSON, "pilot"),
    "add_restaurant": {"restaurant": fact("restaurant", "long_name")} | SITE,
    "add_service": pick(SERVICE, "service") | SITE | pick(PERSON, "worker") | pick(MANAGES, "manages"),
    "add_location": SITE | {"taken": fact("taken", "x_coord", "y_coord")},
    "start_funding": pick(PERSON, "owner") | {"restaurant": fact("restaurant", "long_name")},
    "hire_employee": WORK | pick(PERSON, "employee") | pick(SERVICE, "service") | MANAGES | FLIES,
    "fire_employee": WORK | pick(MANAGES, "manager") | pick(FLIES, "flies"),
    "manage_service": WORK | {"employers": of_person("employers")} | pick(FLIES, "flies") | MANAGES | pick(SERVICE, "service") | pick(PERSON, "worker"),
    "takeover_drone": WORK | pick(DRONE, "drone", "dpilot", "leader") | pick(MANAGES, "manages") | pick(PERSON, "pilot"),
    "join_swarm": DRONE | {"followers": of_drone("followers"), "first": fact("drone", "id", "swarm_leader_tag"),
                           "first_hover": fact("hover", "id", "swarm_leader_tag"), "first_pilot": fact("pilot", "id", "swarm_leader_tag")},
    "leave_swarm": pick(DRONE, "drone", "dpilot", "leader") | {"first_pilot": fact("pilot", v("leader"))},
    "load_drone": pick(DRONE, "drone", "hover") | pick(SERVICE, "base") | pick(CARGO, "quantity") | {
        "ingredient": fact("ingredient", "barcode"), "capacity": of_drone("capacity"), "aboard": of_drone("aboard")},
    "refuel_drone": pick(DRONE, "drone", "hover") | pick(SERVICE, "base"),
    "fly_drone": pick(DRONE, "drone", "hover", "dpilot") | pick(SERVICE, "base") | SITE | {
        "fuel": of_drone("fuel"), "followers": of_drone("followers"), "space": fact("space", "destination"), "occupied": fact("occupied", "destination"),
        "there": fact("point", "destination"), "at": of_drone("at"), "home": fact("home", "id"),
        # For drones and bases that came with the log.
        "here": fact("point", f"if({v('at')} IS NULL, {v('hover')}, NULL)"), "based": fact("point", f"if({v('home')} IS NULL, {v('base')}, NULL)")},
    "purchase_ingredient": pick(DRONE, "drone", "hover") | CARGO | {"restaurant": fact("restaurant", "long_name"), "located": fact("located", "long_name")},
    "remove_ingredient": {"ingredient": fact("ingredient", "barcode"), "carried": fact("carried", "barcode")},
    "remove_drone": DRONE | {"items": of_drone("items"), "followers": of_drone("followers")},
    "remove_pilot_role": pick(PERSON, "pilot", "worker", "owner") | {
        "flies": of_person("flies"), "license_of": of_person("license_of"), "tax_of": of_person("tax_of")},
}


def fixed_slots(ops: list[str]) -> set[str]:
    """The slots that every judgement fills alike, as no command of the kinds ``ops`` changes their facts."""
    changed = kinds_in(*[changes(op) for op in ops])
    slots = [(slot, "v[" in key or bool(kinds_in(key) & changed)) for op in ops for slot, key in READS[op].items()]
    return {slot for slot, _ in slots} - {slot for slot, varies in slots if varies}


def reads_of(op: str, known: set[str] = frozenset()) -> str:
    """An array of reads, without the slots ``known``; flights also read the fuel and place of every follower."""
    reads = [step(key, "read", f"'{slot}'") for slot, key in READS[op].items() if slot not in known]
    out = f"array({', '.join(reads)})" if reads else NOTHING
    if op == "fly_drone":
        each = [f"transform({FOLLOWERS}, m -> " + step(fact(kind, "m"), "read", f"concat('{kind}:', m)") + ")" for kind in ("fuel", "hover")]
        out = f"concat({out}, {', '.join(each)})"
    return out


def context() -> dict[str, str]:
    """The columns that guards are written in, from what a command found."""
    there = {f"k_{k}": f"{v(k)} IS NOT NULL" for k in ("user", "employee", "pilot", "worker", "owner", "ingredient", "taken")}
    counted = {"k_employers": "employers", "k_manages_n": "manages", "k_flies_n": "flies", "k_flies_it": "flies_for", "k_aboard": "aboard", "k_occ": "occupied",
               "k_licensed": "license", "k_taxed": "tax", "k_carriers": "carried", "k_items": "items"}
    texts = {"k_svc": "service", "k_base": "base", "k_drone": "drone", "k_hover": "hover", "k_dpilot": "dpilot", "k_leads": "leader", "k_leader": "first",
             "k_lhover": "first_hover", "k_lpilot": "first_pilot", "k_restaurant": "restaurant", "k_rloc": "located", "k_place_found": "place"}
    whole = {"k_fuel": "fuel", "k_cap": "capacity", "k_qty": "quantity", "k_space": "space"}
    points = {f"k_{k}{axis}": f"cast(split_part({found}, ',', {at}) AS int)" for at, axis in ((1, "x"), (2, "y"))
              for k, found in (("p", v("there")), ("h", f"coalesce({v('at')}, {v('here')})"), ("b", f"coalesce({v('home')}, {v('based')})"))}
    return {
        **there, **{k: number(slot) for k, slot in counted.items()}, **{k: v(slot) for k, slot in texts.items()},
        **{k: f"cast({v(slot)} AS int)" for k, slot in whole.items()}, **points,
        "k_works": f"coalesce({v('works')} IS NOT NULL AND ({v('left')} IS NULL OR cast({v('works')} AS bigint) > cast({v('left')} AS bigint)), false)",
        "k_manages_it": f"if({v('manager')} <=> {PERSON_OF}, 1, 0)", "k_followers": f"size({FOLLOWERS})",
        "k_min_ffuel": f"array_min(transform({FOLLOWERS}, m -> cast(v[concat('fuel:', m)] AS int)))",
    }


def only(condition: str, *steps: str) -> list[str]:
    return [f"if({condition}, {s}, NULL)" for s in steps]


def pilot_change(new: str | None) -> list[str]:
    """A drone gets another pilot, or none."""
    old = v("dpilot")
    out = [step(of_drone("pilot"), "set", new or "NULL"), step(fact("flies", old), "add", -1), step(fact("flies_for", old, "id"), "add", -1)]
    return out if new is None else [*out, step(fact("flies", new), "add", 1), step(fact("flies_for", new, "id"), "add", 1)]


def moves(drone: str, place: str) -> list[str]:
    """A drone flies from ``place`` to the command's destination."""
    return [step(fact("hover", drone), "set", "destination"), step(fact("at", drone), "set", v("there")), step(fact("fuel", drone), "add", "-leg_fuel"), step(fact("occupied", place), "add", -1)]


def changes_of(op: str) -> tuple[list[str], list[str]]:
    """The steps of an accepted command, and those that stand for a guard and are taken if all others hold."""
    seq, add, own = "seq", lambda key, n: step(key, "add", n), member("id", TAG)
    if op == "add_owner":
        return [step(of_person("user"), "set", seq), step(role("owner"), "set", seq)], []
    if op == "add_employee":
        return [step(of_person("user"), "set", seq), step(of_person("employee"), "set", seq), step(of_person("tax_of"), "set", "tax_id"),
                add(fact("tax", "tax_id"), 1)], []
    if op == "add_pilot_role":
        return [step(role("pilot"), "set", seq), step(of_person("license_of"), "set", "license_id"), add(fact("license", "license_id"), 1)], []
    if op == "add_worker_role":
        return [step(role("worker"), "set", seq)], []
    if op == "add_ingredient":
        return [step(fact("ingredient", "barcode"), "set", seq)], []
    if op == "add_drone":
        return [step(of_drone("drone"), "set", seq), step(of_drone("hover"), "set", v("base")), *[step(of_drone(k), "set", k) for k in ("fuel", "capacity", "sales")],
                step(of_drone("pilot"), "set", "flown_by"), step(of_drone("leader"), "set", "NULL"), add(of_person("flies"), 1),
                add(fact("flies_for", PERSON_OF, "id"), 1), add(fact("occupied", v("base")), 1)], []
    if op == "add_restaurant":
        name = lambda kind: fact(kind, "long_name")
        return [step(name("restaurant"), "set", seq), step(name("located"), "set", "location"), step(name("spent"), "set", "spent"),
                step(name("funder"), "set", "NULL")], []
    if op == "add_service":
        return [step(fact("service", "id"), "set", seq), step(fact("base", "id"), "set", "home_base"), step(fact("manager", "id"), "set", "manager"),
                add(of_person("manages"), 1)], []
    if op == "add_location":
        return [step(fact("place", "label"), "set", seq), step(fact("point", "label"), "set", point("x_coord", "y_coord")),
                step(fact("space", "label"), "set", "space"), step(fact("taken", "x_coord", "y_coord"), "set", seq)], []
    if op == "start_funding":
        return [step(fact("funder", "long_name"), "set", "owner")], []
    if op == "hire_employee":
        return [step(WORK["works"], "set", seq), add(of_person("employers"), 1)], []
    if op == "fire_employee":
        return [step(WORK["works"], "set", "NULL"), add(of_person("employers"), -1)], []
    if op == "manage_service":
        known = f"{v('service')} IS NOT NULL"
        return [*only(known, step(fact("manager", "id"), "set", PERSON_OF), add(fact("manages", v("manager")), -1), add(of_person("manages"), 1)),
                *only(f"{v('worker')} IS NULL", step(role("worker"), "set", seq))], []
    if op == "takeover_drone":
        return pilot_change("username"), []
    if op == "join_swarm":
        return [*pilot_change(None), step(fact("followers", v("leader")), "leave", own), step(of_drone("leader"), "set", leader("id", "swarm_leader_tag")),
                step(fact("followers", "id", "swarm_leader_tag"), "join", own)], []
    if op == "leave_swarm":
        return [*pilot_change(v("first_pilot")), step(of_drone("leader"), "set", "NULL"), step(fact("followers", v("leader")), "leave", own)], []
    if op == "load_drone":
        new = f"{v('quantity')} IS NULL"
        return [*only(new, step(cargo("cargo"), "set", seq), step(cargo("quantity"), "set", "more_packages"), step(cargo("price"), "set", "price"),
                      add(of_drone("items"), 1), add(fact("carried", "barcode"), 1)),
                *only(f"NOT ({new})", add(cargo("quantity"), "more_packages"))], [
                step(of_drone("aboard"), "fit", "more_packages", high=f"{v('capacity')} - more_packages")]
    if op == "refuel_drone":
        return [add(of_drone("fuel"), "more_fuel")], []
    if op == "fly_drone":
        size = f"(size({FOLLOWERS}) + 1)"
        return moves(own, v("hover")), [
            step(fact("occupied", "destination"), "fit", size, high=f"{v('space')} - {size}")]
    if op == "purchase_ingredient":
        amount = f"cast(quantity AS bigint) * {v('price')}"
        return [add(of_drone("aboard"), "-quantity"), add(of_drone("sales"), amount), add(fact("spent", "long_name"), amount),
                *only(f"{v('quantity')} = quantity", add(of_drone("items"), -1), add(fact("carried", "barcode"), -1), step(cargo("cargo"), "set", "NULL"))], [
                *only("quantity > 0", step(cargo("quantity"), "sell", "quantity"))]
    if op == "remove_ingredient":
        return [step(fact("ingredient", "barcode"), "set", "NULL")], []
    if op == "remove_drone":
        return [*pilot_change(None), *[step(of_drone(k), "set", "NULL") for k in ("drone", "hover", "at", "fuel", "capacity", "sales", "leader")],
                add(fact("occupied", v("hover")), -1), step(fact("followers", v("leader")), "leave", own)], []
    assert op == "remove_pilot_role"
    leaves, forgotten = f"{v('worker')} IS NULL", f"{v('worker')} IS NULL AND {v('owner')} IS NULL"
    return [step(role("pilot"), "set", "NULL"), add(fact("license", v("license_of")), -1), step(of_person("license_of"), "set", "NULL"),
            *only(leaves, step(of_person("left"), "set", seq), step(of_person("employers"), "set", 0), step(of_person("employee"), "set", "NULL"),
                  add(fact("tax", v("tax_of")), -1), step(of_person("tax_of"), "set", "NULL")),
            *only(forgotten, step(of_person("user"), "set", "NULL"))], []


#: No steps at all.
NOTHING = "cast(array() AS array<struct<key: string, act: string, value: string, high: bigint>>)"

#: The last guard of some commands, which the passing of the fact itself decides.
DECIDED_ON_THE_WAY = {"load_drone": "over_capacity", "fly_drone": "no_space", "purchase_ingredient": "bad_quantity"}


def changes(op: str, kinds: set[str] | None = None) -> str:
    """An array of what a command changes, by its last verdict; only facts of these ``kinds``, if given."""
    wanted = lambda steps: [s for s in steps if kinds is None or kinds_in(s) <= kinds]
    sure, decided = map(wanted, changes_of(op))
    out = f"array({', '.join(sure)})" if sure else NOTHING
    along = wanted(moves("m", "v[concat('hover:', m)]")) if op == "fly_drone" else []
    if along:
        out = f"concat({out}, flatten(transform({FOLLOWERS}, m -> array({', '.join(along)}))))"
    out = f"if(reason IS NULL, {out}, {NOTHING})"
    if decided:
        # First, so that the command's own other changes don't count.
        out = f"concat(if(reason IS NULL OR reason = '{DECIDED_ON_THE_WAY[op]}', array({', '.join(decided)}), {NOTHING}), {out})"
    return out
