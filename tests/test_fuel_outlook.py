from hoverfleet.operators import fuel_outlook
from tests.oracle import assert_same


def test_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(fuel_outlook.fleet_fuel_outlook_query(spark, folder), folder, fuel_outlook.FLEET_FUEL_OUTLOOK_SQL)


def test_by_hand(spark):
    state = {
        "drones": spark.createDataFrame([("a", 1, 14, "far"), ("a", 2, 15, "far"), ("a", 3, 0, "home"), ("a", 4, 9, "nowhere"), ("b", 1, 0, "nowhere")], "id string, tag int, fuel int, hover string"),
        "locations": spark.createDataFrame([("home", 0, 0), ("far", 14, 0)], "label string, x_coord int, y_coord int"),
        "delivery_services": spark.createDataFrame([("a", "home"), ("b", "nowhere"), ("c", "home")], "id string, home_base string"),
    }
    rows = fuel_outlook.fleet_fuel_outlook(state["delivery_services"], fuel_outlook.drone_fuel_needs(state)).collect()
    assert {tuple(r) for r in rows} == {("a", 4, 1, 1, -1), ("b", 1, 0, 0, 0), ("c", 0, 0, 0, None)}
