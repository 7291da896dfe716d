from hoverfleet.operators import delivery_stops
from tests.oracle import assert_same, spark_rows


def test_matches_sql(spark, sf001, sf01, odd):
    for folder in (sf001, sf01, odd):
        assert_same(delivery_stops.next_delivery_stop_query(spark, folder), folder, delivery_stops.NEXT_DELIVERY_STOP_SQL)


def fleet(spark):
    drone = lambda tag, fuel, hover="home", pilot="p", leads=None: ("a", tag, fuel, hover, pilot, leads and "a", leads)
    rows = [
        drone(1, 30), drone(2, 21), drone(3, 30), drone(4, 10, pilot=None, leads=3), drone(5, 99, "nowhere"), drone(6, 99),
        drone(7, 900, "far"), drone(8, 30, "near"), drone(9, 900), drone(10, 900, pilot=None, leads=9),
    ]
    return {
        "drones": spark.createDataFrame(rows, "id string, tag int, fuel int, hover string, flown_by string, swarm_id string, swarm_tag int"),
        "payload": spark.createDataFrame([("a", t, b, q) for t, b, q in [(1, "x", 1), (2, "x", 1), (4, "x", 2), (5, "x", 1), (6, "x", 0), (7, "x", 1), (7, "y", 3), (8, "x", 1), (9, "x", 1)]],
                                         "id string, tag int, barcode string, quantity int"),
        "restaurants": spark.createDataFrame([("r1", "near"), ("r2", "near"), ("r3", "twin"), ("r4", "far"), ("r5", "full")], "long_name string, location string"),
        "locations": spark.createDataFrame([("home", 0, 0, 9), ("near", -10, 0, 2), ("twin", 0, 10, 2), ("far", 300, -5, 9), ("full", 1, 1, 0)],
                                           "label string, x_coord int, y_coord int, space int"),
        "delivery_services": spark.createDataFrame([("a", "home")], "id string, home_base string"),
    }


def test_by_hand(spark):
    state = fleet(spark)
    want = {
        ("a", 1, "near", 11, 2),  # as near as "twin", which comes later by label
        ("a", 2, None, None, 0),  # one short of the way there and back
        ("a", 3, None, None, 0),  # its follower has too little fuel
        ("a", 5, None, None, 0),  # hovers at an unknown place
        ("a", 7, "twin", 301, 1),
        ("a", 8, "twin", 15, 1),
        ("a", 9, "twin", 11, 1),  # "near" has room for one drone, not for two
    }
    assert set(spark_rows(delivery_stops.next_delivery_stop(state))) == want
    repeated = {name: table.unionByName(table) for name, table in state.items()}
    assert set(spark_rows(delivery_stops.next_delivery_stop(repeated))) == want
    assert delivery_stops.next_delivery_stop({name: table.limit(0) for name, table in state.items()}).count() == 0


def test_looks_close_by_first(spark):
    drones = spark.createDataFrame([("home", "home", 1, 900, 0, 0, 0, 0)], "hover string, home_base string, members long, fuel int, x1 int, y1 int, x2 int, y2 int")
    stops = spark.createDataFrame([(f"s{n}", n, 0, 1, 9) for n in (5, 20, 100)], "label string, x int, y int, restaurants long, room int")
    best = lambda power: [r.best.destination for r in delivery_stops.nearest_within(drones, stops, power).collect()]
    assert best(2) == [] and best(3) == ["s5"]
    assert delivery_stops.nearest_within(drones, stops.where("x > 5"), 3).count() == 0
