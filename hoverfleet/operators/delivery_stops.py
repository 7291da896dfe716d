"""Where each loaded drone can best deliver next.

The nearest stop counts, so drones look close by first, and only those that find none look further. The plane is
cut into squares twice as wide as they look: each drone meets only the stops in four of them at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.functions.expressions import fuel_between
from hoverfleet.session import materialize
from hoverfleet.sources.state import State, distinct_drones, read_state

#: All that decides where a swarm can fly.
SITUATION = ["hover", "home_base", "members", "fuel"]
#: Fuel for the first flights that are looked at, as a power of two; each further look goes four times as far.
NEAR = 3


def loaded_swarms(state: State) -> DataFrame:
    """Every drone with a pilot whose swarm carries cargo: id, tag and its situation. ``fuel`` is that of the emptiest
    member, NULL if one is unknown."""
    cargo = state["payload"].where("quantity > 0").select("id", "tag", F.lit(True).alias("loaded")).distinct()
    drones = distinct_drones(state["drones"]).join(cargo, ["id", "tag"], "left")
    # A drone belongs to its own swarm and to that of the drone it follows.
    belongs = "array_distinct(array(named_struct('id', id, 'tag', tag), named_struct('id', swarm_id, 'tag', swarm_tag)))"
    members = drones.select("*", F.explode(F.expr(belongs)).alias("swarm")).withColumn("first", F.expr("swarm.id = id AND swarm.tag = tag"))
    own = lambda name: F.max(F.when(F.col("first"), F.col(name))).alias(name)
    swarms = members.where("swarm.id IS NOT NULL AND swarm.tag IS NOT NULL").groupBy("swarm").agg(
        own("hover"), own("flown_by"), F.count("*").alias("members"), F.bool_or("loaded").alias("loaded"),
        F.when(F.count("fuel") == F.count("*"), F.min("fuel")).alias("fuel"))
    bases = state["delivery_services"].dropDuplicates(["id"]).select("id", "home_base")
    return swarms.where("flown_by IS NOT NULL AND loaded").select("swarm.*", "hover", "members", "fuel").join(bases, "id", "left")


def open_stops(state: State) -> DataFrame:
    """Locations with a restaurant: label, x, y, how many restaurants are there, and ``room`` for so many more drones."""
    served = state["restaurants"].groupBy(F.col("location").alias("label")).agg(F.countDistinct("long_name").alias("restaurants"))
    present = distinct_drones(state["drones"]).groupBy(F.col("hover").alias("label")).agg(F.count("*").alias("present"))
    places = state["locations"].dropDuplicates(["label"]).join(served, "label").join(present, "label", "left")
    return places.selectExpr("label", "x_coord AS x", "y_coord AS y", "restaurants", "space - coalesce(present, 0) AS room").where("room > 0")


def best_stops(situations: DataFrame, stops: DataFrame, locations: DataFrame) -> DataFrame:
    """``situations`` from which a stop can be reached, with the ``best``: fuel_cost, destination, restaurants."""
    spark, places = situations.sparkSession, locations.dropDuplicates(["label"])
    at = lambda label, n: places.selectExpr(f"label AS {label}", f"x_coord AS x{n}", f"y_coord AS y{n}")
    placed = situations.where("fuel > 0").join(at("hover", 1), "hover").join(at("home_base", 2), "home_base")
    waiting, stops = materialize(spark, placed, "situations"), materialize(spark, stops, "stops")
    found, power = [], NEAR
    while True:
        found.append(materialize(spark, nearest_within(waiting, stops, power), "next-stops"))
        waiting = materialize(spark, waiting.where(F.col("fuel") > 2**power).join(found[-1], SITUATION, "left_anti"), "situations")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, found)
        power += 2


def nearest_within(placed: DataFrame, stops: DataFrame, power: int) -> DataFrame:
    """The best stops among those that take 2^``power`` fuel at most to get there."""
    boxes = placed
    for axis in "xy":
        # A stop on the way home lies no further than half the fuel from the middle between drone and base.
        here, middle = f"cast({axis}1 AS bigint)", f"cast({axis}1 AS bigint) + {axis}2"
        low = f"greatest({here} - {2**power}, shiftright({middle} - fuel, 1))"
        high = f"least({here} + {2**power}, shiftright({middle} + fuel, 1))"
        boxes = boxes.where(f"{low} <= {high}").withColumn(
            f"{axis}_square", F.explode(F.expr(f"sequence(shiftright({low}, {power + 1}), shiftright({high}, {power + 1}))")))
    squares = stops.selectExpr("*", *[f"shiftright(cast({axis} AS bigint), {power + 1}) AS {axis}_square" for axis in "xy"])
    met = boxes.join(squares, ["x_square", "y_square"]).where("label <> hover AND room >= members")
    c = F.col
    flights = met.withColumns({
        "there": fuel_between(c("hover"), c("label"), c("x1"), c("y1"), c("x"), c("y")),
        "back": fuel_between(c("label"), c("home_base"), c("x"), c("y"), c("x2"), c("y2")),
    }).where(f"there <= {2**power} AND cast(there AS bigint) + back <= fuel")
    return flights.groupBy(*SITUATION).agg(F.min(F.struct(c("there").alias("fuel_cost"), c("label").alias("destination"), "restaurants")).alias("best"))


def next_delivery_stop(state: State) -> DataFrame:
    """Per loaded drone with a pilot: the nearest other location with a restaurant to which its whole swarm can fly now
    and still get home, the fuel to get there, and the restaurants there. Ties go to the smallest label. Where no stop
    can be reached, the destination is NULL."""
    swarms = loaded_swarms(state)
    best = best_stops(swarms.select(*SITUATION).distinct(), open_stops(state), state["locations"])
    return swarms.join(best, SITUATION, "left").select(
        "id", "tag", "best.destination", "best.fuel_cost", F.coalesce("best.restaurants", F.lit(0)).cast("long").alias("restaurants"))


NEXT_DELIVERY_STOP_SQL = """
WITH d AS (SELECT DISTINCT ON (id, tag) * FROM drones),
l AS (SELECT DISTINCT ON (label) label, x_coord::DOUBLE AS x, y_coord::DOUBLE AS y, space FROM locations),
w AS (SELECT a.id, a.tag, a.hover, s.home_base, count(*) AS members, min(b.fuel) AS fuel
      FROM d a JOIN d b ON b.id = a.id AND b.tag = a.tag OR b.swarm_id = a.id AND b.swarm_tag = a.tag
      LEFT JOIN (SELECT DISTINCT ON (id) id, home_base FROM delivery_services) s ON s.id = a.id
      WHERE a.flown_by IS NOT NULL GROUP BY ALL
      HAVING bool_or(EXISTS (SELECT 1 FROM payload p WHERE p.id = b.id AND p.tag = b.tag AND p.quantity > 0))),
r AS (SELECT l.*, (SELECT count(*) FROM d WHERE hover = label) AS present, count(DISTINCT long_name) AS restaurants
      FROM l JOIN restaurants ON location = label GROUP BY ALL),
f AS (SELECT w.id, w.tag, r.label, r.restaurants, 1 + floor(sqrt((h.x - r.x) ** 2 + (h.y - r.y) ** 2)) AS there,
             CASE WHEN r.label = b.label THEN 0 ELSE 1 + floor(sqrt((b.x - r.x) ** 2 + (b.y - r.y) ** 2)) END AS back
      FROM w JOIN l h ON h.label = w.hover JOIN l b ON b.label = w.home_base JOIN r ON r.label <> w.hover AND r.present + w.members <= r.space
      WHERE there + back <= w.fuel),
n AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id, tag ORDER BY there, label) = 1)
SELECT w.id, w.tag, n.label AS destination, n.there::INT AS fuel_cost, coalesce(n.restaurants, 0) AS restaurants
FROM w LEFT JOIN n ON n.id = w.id AND n.tag = w.tag
"""


def next_delivery_stop_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next delivery stop of every loaded drone with a pilot."""
    return next_delivery_stop(read_state(spark, data_dir, ("drones", "payload", "restaurants", "locations", "delivery_services")))
