"""Which drones cannot fly home from where they hover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.functions.expressions import fuel_between
from hoverfleet.session import publish
from hoverfleet.sources.state import State, distinct_drones, read_state


def drone_fuel_needs(state: State) -> DataFrame:
    """Every drone with the fuel it needs to reach its service's home base (NULL if a place is unknown)."""
    places = state["locations"].dropDuplicates(["label"])
    bases = state["delivery_services"].dropDuplicates(["id"]).select("id", "home_base")
    at = lambda label, x, y: places.select(F.col("label").alias(label), F.col("x_coord").alias(x), F.col("y_coord").alias(y))
    drones = distinct_drones(state["drones"]).select("id", "tag", "fuel", "hover").join(bases, "id")
    found = drones.join(at("hover", "x1", "y1"), "hover", "left").join(at("home_base", "x2", "y2"), "home_base", "left")
    need = fuel_between(F.col("hover"), F.col("home_base"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    need = F.when((F.col("hover") == F.col("home_base")) | (F.col("x1").isNotNull() & F.col("x2").isNotNull()), need)
    return found.select("id", "tag", "hover", "home_base", "fuel", need.alias("need"))


def fleet_fuel_outlook(services: DataFrame, needs: DataFrame) -> DataFrame:
    """Per service: its drones, those stranded, those whose need is unknown, and the smallest fuel margin."""
    margin = F.col("fuel").cast("long") - F.col("need")
    counts = needs.groupBy("id").agg(
        F.count("*").alias("drones"), F.count_if(margin < 0).alias("stranded"), F.count_if(F.col("need").isNull()).alias("unknown"),
        F.min(margin).alias("smallest_margin"),
    )
    return services.select("id").join(counts, "id", "left").fillna(0, ["drones", "stranded", "unknown"])


FLEET_FUEL_OUTLOOK_SQL = """
WITH d AS (SELECT DISTINCT id, tag, fuel, hover FROM drones),
l AS (SELECT DISTINCT ON (label) label, x_coord::DOUBLE AS x, y_coord::DOUBLE AS y FROM locations),
n AS (SELECT d.id, d.fuel, CASE WHEN hover = home_base THEN 0
        ELSE 1 + floor(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) END AS need
      FROM d JOIN delivery_services s ON s.id = d.id LEFT JOIN l a ON a.label = hover LEFT JOIN l b ON b.label = home_base)
SELECT s.id, count(n.id) AS drones, count(*) FILTER (n.fuel < n.need) AS stranded,
       count(*) FILTER (n.id IS NOT NULL AND n.need IS NULL) AS unknown, min(n.fuel - n.need)::BIGINT AS smallest_margin
FROM delivery_services s LEFT JOIN n ON n.id = s.id GROUP BY s.id
"""


def fleet_fuel_outlook_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlook of every service; drones that cannot fly home are written as the table ``stranded_drones``."""
    state = read_state(spark, data_dir)
    needs = drone_fuel_needs(state)
    publish(spark, needs.where("fuel < need"), "stranded_drones")
    return fleet_fuel_outlook(state["delivery_services"], needs)
