"""A one-command-at-a-time model of the fleet commands, for checking the bulk engine.

It keeps each table as a mapping from primary key to the rows holding that key (repeated rows
are kept) and applies commands in ascending seq exactly as their rules state.
"""

import math
from collections import defaultdict

from hoverfleet.schema import COMMAND_ARGS, COMMAND_NAMES, PRIMARY_KEYS, TEXT_ARGS, arg_text_length


def _group(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[tuple(r[k] for k in key)].append(dict(r))
    return g


class Model:
    def __init__(self, tables):
        self.t = {name: _group(tables[name], PRIMARY_KEYS[name]) for name in PRIMARY_KEYS}

    # --- lookups
    def first(self, table, *key):
        rows = self.t[table].get(tuple(key))
        return rows[0] if rows else None

    def exists(self, table, *key):
        return bool(self.t[table].get(tuple(key)))

    def has_role(self, user, role):
        return self.exists("staff_roles", user, role)

    def insert(self, table, row):
        self.t[table][tuple(row[k] for k in PRIMARY_KEYS[table])].append(row)

    def delete(self, table, *key):
        self.t[table].pop(tuple(key), None)

    def drones_where(self, pred):
        return [rows[0] for rows in self.t["drones"].values() if rows and pred(rows[0])]

    def followers(self, i, tag):
        return self.drones_where(lambda d: d["swarm_id"] == i and d["swarm_tag"] == tag)

    def flies(self, user):
        return self.drones_where(lambda d: d["flown_by"] == user)

    def services_managed(self, user):
        return [k[0] for k, rows in self.t["delivery_services"].items() if any(r["manager"] == user for r in rows)]

    def employers(self, user):
        return {k[1] for k, rows in self.t["work_for"].items() if rows and k[0] == user}

    def cost(self, a, b):
        if a is None or b is None:
            return None
        if a == b:
            return 0
        la, lb = self.first("locations", a), self.first("locations", b)
        if la is None or lb is None:
            return None
        dx, dy = la["x_coord"] - lb["x_coord"], la["y_coord"] - lb["y_coord"]
        return 1 + math.floor(math.sqrt(dx * dx + dy * dy))

    def aboard(self, i, tag):
        return sum(rows[0]["quantity"] for k, rows in self.t["payload"].items() if rows and k[0] == i and k[1] == tag)

    # --- commands: each returns True if accepted
    def add_owner(self, c):
        if self.exists("users", c["username"]):
            return False
        self.insert("users", {k: c[k] for k in ("username", "first_name", "last_name", "address", "birthdate")})
        self.insert("staff_roles", {"username": c["username"], "role": "owner", "license_id": None, "experience": None})
        return True

    def add_employee(self, c):
        if self.exists("users", c["username"]):
            return False
        if any(r["tax_id"] == c["tax_id"] for rows in self.t["employees"].values() for r in rows):
            return False
        self.insert("users", {k: c[k] for k in ("username", "first_name", "last_name", "address", "birthdate")})
        self.insert("employees", {"username": c["username"], "tax_id": c["tax_id"], "hired": c["hired"],
                                  "experience": c["employee_experience"], "salary": c["salary"]})
        return True

    def add_pilot_role(self, c):
        u = c["username"]
        if not self.exists("employees", u) or self.has_role(u, "pilot") or self.has_role(u, "worker"):
            return False
        if any(r["license_id"] == c["license_id"] for k, rows in self.t["staff_roles"].items() if k[1] == "pilot"
               for r in rows):
            return False
        self.insert("staff_roles", {"username": u, "role": "pilot", "license_id": c["license_id"],
                                    "experience": c["pilot_experience"]})
        return True

    def add_worker_role(self, c):
        u = c["username"]
        if not self.exists("employees", u) or self.has_role(u, "worker") or self.has_role(u, "pilot"):
            return False
        self.insert("staff_roles", {"username": u, "role": "worker", "license_id": None, "experience": None})
        return True

    def add_ingredient(self, c):
        if self.exists("ingredients", c["barcode"]):
            return False
        self.insert("ingredients", {k: c[k] for k in ("barcode", "iname", "weight")})
        return True

    def add_drone(self, c):
        i, tag, pilot = c["id"], c["tag"], c["flown_by"]
        svc = self.first("delivery_services", i)
        if self.exists("drones", i, tag) or svc is None:
            return False
        if not (self.has_role(pilot, "pilot") and self.exists("work_for", pilot, i)):
            return False
        self.insert("drones", {"id": i, "tag": tag, "fuel": c["fuel"], "capacity": c["capacity"], "sales": c["sales"],
                               "flown_by": pilot, "swarm_id": None, "swarm_tag": None, "hover": svc["home_base"]})
        return True

    def add_restaurant(self, c):
        if self.exists("restaurants", c["long_name"]) or not self.exists("locations", c["location"]):
            return False
        if not 1 <= c["rating"] <= 5:
            return False
        self.insert("restaurants", {"long_name": c["long_name"], "rating": c["rating"], "spent": c["spent"],
                                    "location": c["location"], "funded_by": None})
        return True

    def add_service(self, c):
        if self.exists("delivery_services", c["id"]) or not self.exists("locations", c["home_base"]):
            return False
        if not self.has_role(c["manager"], "worker") or self.services_managed(c["manager"]):
            return False
        self.insert("delivery_services", {k: c[k] for k in ("id", "long_name", "home_base", "manager")})
        return True

    def add_location(self, c):
        if self.exists("locations", c["label"]):
            return False
        if any(r["x_coord"] == c["x_coord"] and r["y_coord"] == c["y_coord"]
               for rows in self.t["locations"].values() for r in rows):
            return False
        self.insert("locations", {k: c[k] for k in ("label", "x_coord", "y_coord", "space")})
        return True

    def start_funding(self, c):
        if not self.has_role(c["owner"], "owner") or not self.exists("restaurants", c["long_name"]):
            return False
        for r in self.t["restaurants"][(c["long_name"],)]:
            r["funded_by"] = c["owner"]
        return True

    def hire_employee(self, c):
        u, i = c["username"], c["id"]
        if self.exists("work_for", u, i) or not self.exists("employees", u) or not self.exists("delivery_services", i):
            return False
        if any(s != i for s in self.services_managed(u)) or any(d["id"] != i for d in self.flies(u)):
            return False
        self.insert("work_for", {"username": u, "id": i})
        return True

    def fire_employee(self, c):
        u, i = c["username"], c["id"]
        if not self.exists("work_for", u, i) or i in self.services_managed(u) or self.flies(u):
            return False
        self.delete("work_for", u, i)
        return True

    def manage_service(self, c):
        u, i = c["username"], c["id"]
        if self.employers(u) != {i} or self.flies(u) or any(s != i for s in self.services_managed(u)):
            return False
        for r in self.t["delivery_services"].get((i,), []):
            r["manager"] = u
        if not self.has_role(u, "worker"):
            self.insert("staff_roles", {"username": u, "role": "worker", "license_id": None, "experience": None})
        return True

    def takeover_drone(self, c):
        u, i, tag = c["username"], c["id"], c["tag"]
        d = self.first("drones", i, tag)
        if not self.exists("work_for", u, i) or d is None or d["swarm_id"] is not None:
            return False
        if self.services_managed(u) or not self.has_role(u, "pilot"):
            return False
        for r in self.t["drones"][(i, tag)]:
            r["flown_by"] = u
        return True

    def join_swarm(self, c):
        i, tag, lt = c["id"], c["tag"], c["swarm_leader_tag"]
        j, lead = self.first("drones", i, tag), self.first("drones", i, lt)
        if j is None or lead is None or tag == lt:
            return False
        if j["flown_by"] is None or lead["flown_by"] is None or self.followers(i, tag) or j["hover"] != lead["hover"]:
            return False
        for r in self.t["drones"][(i, tag)]:
            r.update(swarm_id=i, swarm_tag=lt, flown_by=None)
        return True

    def leave_swarm(self, c):
        i, tag = c["id"], c["swarm_tag"]
        d = self.first("drones", i, tag)
        if d is None or d["swarm_id"] is None:
            return False
        lead = self.first("drones", d["swarm_id"], d["swarm_tag"])
        pilot = lead["flown_by"] if lead else None
        for r in self.t["drones"][(i, tag)]:
            r.update(flown_by=pilot, swarm_id=None, swarm_tag=None)
        return True

    def load_drone(self, c):
        i, tag, b, n = c["id"], c["tag"], c["barcode"], c["more_packages"]
        d, svc = self.first("drones", i, tag), self.first("delivery_services", i)
        if d is None or not self.exists("ingredients", b):
            return False
        if svc is None or d["hover"] != svc["home_base"] or n <= 0 or self.aboard(i, tag) + n > d["capacity"]:
            return False
        rows = self.t["payload"].get((i, tag, b))
        if rows:
            for r in rows:
                r["quantity"] += n
        else:
            self.insert("payload", {"id": i, "tag": tag, "barcode": b, "quantity": n, "price": c["price"]})
        return True

    def refuel_drone(self, c):
        i, tag = c["id"], c["tag"]
        d, svc = self.first("drones", i, tag), self.first("delivery_services", i)
        if d is None or svc is None or d["hover"] != svc["home_base"]:
            return False
        for r in self.t["drones"][(i, tag)]:
            r["fuel"] += c["more_fuel"]
        return True

    def fly_drone(self, c):
        i, tag, dest = c["id"], c["tag"], c["destination"]
        d = self.first("drones", i, tag)
        if d is None or d["flown_by"] is None:
            return False
        loc = self.first("locations", dest)
        if loc is None or dest == d["hover"]:
            return False
        svc = self.first("delivery_services", i)
        out = self.cost(d["hover"], dest)
        back = self.cost(dest, svc["home_base"] if svc else None)
        members = [d] + self.followers(i, tag)
        if out is None or back is None or any(m["fuel"] < out + back for m in members):
            return False
        here = len(self.drones_where(lambda x: x["hover"] == dest))
        if loc["space"] is None or here + len(members) > loc["space"]:
            return False
        for m in members:
            for r in self.t["drones"][(m["id"], m["tag"])]:
                r["hover"] = dest
                r["fuel"] -= out
        return True

    def purchase_ingredient(self, c):
        i, tag, b, q = c["id"], c["tag"], c["barcode"], c["quantity"]
        rest, d = self.first("restaurants", c["long_name"]), self.first("drones", i, tag)
        if rest is None or d is None or rest["location"] != d["hover"]:
            return False
        p = self.first("payload", i, tag, b)
        if p is None or not 0 < q <= p["quantity"]:
            return False
        amount = q * p["price"]
        rows = self.t["payload"][(i, tag, b)]
        for r in rows:
            r["quantity"] -= q
        if rows[0]["quantity"] == 0:
            self.delete("payload", i, tag, b)
        for r in self.t["restaurants"][(c["long_name"],)]:
            r["spent"] += amount
        for r in self.t["drones"][(i, tag)]:
            r["sales"] += amount
        return True

    def remove_ingredient(self, c):
        b = c["barcode"]
        if not self.exists("ingredients", b) or any(k[2] == b and rows for k, rows in self.t["payload"].items()):
            return False
        self.delete("ingredients", b)
        return True

    def remove_drone(self, c):
        i, tag = c["id"], c["tag"]
        if not self.exists("drones", i, tag):
            return False
        if any(k[0] == i and k[1] == tag and rows for k, rows in self.t["payload"].items()) or self.followers(i, tag):
            return False
        self.delete("drones", i, tag)
        return True

    def remove_pilot_role(self, c):
        u = c["username"]
        if not self.has_role(u, "pilot") or self.flies(u):
            return False
        self.delete("staff_roles", u, "pilot")
        if not self.has_role(u, "worker"):
            for k in [k for k in self.t["work_for"] if k[0] == u]:
                del self.t["work_for"][k]
            self.delete("employees", u)
            if not self.has_role(u, "owner"):
                self.delete("users", u)
        return True

    # --- driving
    @staticmethod
    def argument_ok(c):
        op = c["op"]
        if op not in COMMAND_NAMES:
            return False
        for a in COMMAND_ARGS[op]:
            if c[a] is None:
                return False
        for a in COMMAND_ARGS[op]:
            if a in TEXT_ARGS and len(c[a]) > arg_text_length(op, a):
                return False
        return True

    def apply(self, commands):
        """Apply commands (dicts, one per seq) in seq order; returns {seq: accepted}."""
        out = {}
        for c in sorted(commands, key=lambda r: r["seq"]):
            out[c["seq"]] = self.argument_ok(c) and getattr(self, c["op"])(c)
        return out

    def rows(self, table):
        return [r for rows in self.t[table].values() for r in rows]
