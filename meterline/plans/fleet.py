"""Views of the whole fleet: vendors, vehicles, routes and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    hour,
    lit,
    stack,
    try_divide,
)

from meterline.functions.clock import HOUR
from meterline.functions.geo import (
    CELLS_PER_DEGREE,
    SERVICE_AREA,
    BoundingBox,
    grid_cell_index,
)
from meterline.functions.measures import (
    cost_per_mile,
    distance_band,
    paid_by_card,
    pickup_date,
    pickup_hour,
    ride_end,
)
from meterline.functions.rules import all_not_null, trip_rules
from meterline.operators.components import connected_components
from meterline.operators.ranking import top_n_per_group
from meterline.operators.series import fill_missing_hours, previous_value
from meterline.operators.trimming import trim_outliers
from meterline.plans.reports import hourly_counts, smooth_hourly_counts
from meterline.plans.rides import clean
from meterline.sources.scratch import materialise

# The cell numbers that make up a route, and the coordinates they come from.
_ROUTE_COLUMNS = {
    "from_x": "pickup_longitude",
    "from_y": "pickup_latitude",
    "to_x": "dropoff_longitude",
    "to_y": "dropoff_latitude",
}


def _revenue_aggregates() -> list[Column]:
    """Aggregates of rides that can be summed further."""
    return [
        count("*").alias("rides"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        count("tip_amount").alias("tip_records"),
    ]


def _mean_tip() -> Column:
    """The mean recorded tip over rows of `_takings`."""
    return try_divide(F.sum("tips"), F.sum("tip_records"))


def daily_vendor_summary(rides: DataFrame) -> DataFrame:
    """The table behind the dashboard: volume, revenue, card share and active fleet per date and vendor."""
    # Two distinct counts triple their input, so they get a row per licence and vehicle and not one per ride.
    crews = rides.groupBy(
        pickup_date().alias("date"), "vendor_id", "hack_license", "medallion"
    ).agg(
        *_revenue_aggregates(),
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_time_in_secs").alias("secs"),
        count_if(paid_by_card()).alias("card_rides"),
    )
    days = crews.groupBy("date", "vendor_id").agg(
        F.sum("rides").alias("rides"),
        F.sum("revenue").alias("revenue"),
        F.sum("miles").alias("miles"),
        (F.sum("secs") / F.sum("rides")).alias("avg_secs"),
        _mean_tip().alias("avg_tip"),
        (F.sum("card_rides") / F.sum("rides") * 100).alias("crd_percent"),
        count_distinct("hack_license").alias("drivers"),
        count_distinct("medallion").alias("vehicles"),
    )
    return days.withColumn(
        "rides_change",
        col("rides") - previous_value("rides", by=["vendor_id"], order="date"),
    )


def revenue_subtotals(rides: DataFrame) -> DataFrame:
    """Revenue and tips by vendor, payment type and distance band, with every subtotal and the grand total.

    `level` adds 4 where vendors are summed over, 2 for payment types and 1 for bands.
    """
    keys = ["vendor_id", "payment_type", "dist_cat"]
    # The cube multiplies its input by eight, so it gets the finest totals and not the rides.
    finest = (
        rides.withColumn("dist_cat", distance_band())
        .groupBy(*keys)
        .agg(*_revenue_aggregates())
    )
    return (
        finest.cube(*keys)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("rides").alias("rides"),
            F.sum("revenue").alias("total_revenue"),
            _mean_tip().alias("avg_tip"),
        )
        .select("level", *keys, "rides", "total_revenue", "avg_tip")
    )


def hourly_moving_average_filled(rides: DataFrame, hours: int = 3) -> DataFrame:
    """Rides per vendor and clock hour, with hours without rides counted as zero, smoothed over `hours` hours."""
    return smooth_hourly_counts(
        fill_missing_hours(
            hourly_counts(rides), "count", by=["vendor_id"], hour="time_hr"
        ),
        hours,
    )


def trimmed_cost_per_mile(rides: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Cost per mile by vendor and distance band, once repeated trimming has removed what faulty meters report."""
    costs = rides.select(
        "vendor_id", distance_band().alias("dist_cat"), cost_per_mile().alias("cost")
    )
    return trim_outliers(
        costs, "cost", by=["vendor_id", "dist_cat"], deviations=deviations
    ).withColumnsRenamed(
        {
            "rows": "rides",
            "mean": "avg_cost_per_mile",
            "low": "min_cost",
            "high": "max_cost",
        }
    )


def map_trips_to_cells(
    trips: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    area: BoundingBox = SERVICE_AREA,
) -> DataFrame:
    """The distinct valid raw trips with a time and both ends in `area`, with the map cells that they connect."""
    cells = {
        cell: grid_cell_index(col(degrees), cells_per_degree)
        for cell, degrees in _ROUTE_COLUMNS.items()
    }
    located = (
        all_not_null("pickup_datetime") & area.holds("pickup") & area.holds("dropoff")
    )
    return clean(trips, trip_rules()).filter(located).withColumns(cells)


def top_routes_by_hour(mapped: DataFrame, n: int = 10) -> DataFrame:
    """The `n` busiest routes of `mapped_trips` for each hour of day, with their speed."""
    speed = HOUR * F.sum("trip_distance") / F.sum("trip_time_in_secs")
    routes = mapped.groupBy(pickup_hour().alias("hour"), *_ROUTE_COLUMNS).agg(
        count("*").alias("trips"), speed.alias("speed_mph")
    )
    busiest = top_n_per_group(
        routes, n, by=["hour"], order=[desc("trips"), *_ROUTE_COLUMNS]
    )
    return busiest.select("hour", "position", *_ROUTE_COLUMNS, "trips", "speed_mph")


def cell_flow_balance(mapped: DataFrame) -> DataFrame:
    """The `pickups` and `dropoffs` of `mapped_trips` in each map cell and hour of day.

    A positive `shortfall` is the number of vehicles that had to come to the cell empty; where it is negative,
    free vehicles pile up.
    """
    ends = stack(
        lit(2),
        *(pickup_hour(), col("from_x"), col("from_y"), lit(True)),
        *(hour(ride_end()), col("to_x"), col("to_y"), lit(False)),
    )
    return (
        mapped.select(ends.alias("hour", "x", "y", "is_pickup"))
        .groupBy("hour", "x", "y")
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("shortfall", col("pickups") - col("dropoffs"))
    )


def driver_vehicle_fleets(rides: DataFrame) -> DataFrame:
    """The groups of licences and vehicles that shared vehicles link, each named after its smallest medallion."""
    pairs = materialise(rides.select("hack_license", "medallion").distinct())
    # Linking each of a licence's vehicles to its smallest one leaves a graph of vehicles alone.
    homes = materialise(
        pairs.groupBy("hack_license").agg(F.min("medallion").alias("home"))
    )
    roots = connected_components(pairs.join(homes, "hack_license"), "medallion", "home")

    drivers = homes.selectExpr(
        "'driver' AS kind", "hack_license AS member", "home AS node"
    )
    vehicles = pairs.selectExpr("'vehicle' AS kind", "medallion AS member").distinct()
    members = materialise(
        drivers.unionByName(vehicles.withColumn("node", col("member")))
        .join(roots, "node", "left")
        .select("kind", "member", coalesce("root", "node").alias("fleet"))
    )
    sizes = members.groupBy("fleet").agg(
        count_if(col("kind") == "driver").alias("fleet_drivers"),
        count_if(col("kind") == "vehicle").alias("fleet_vehicles"),
    )
    # One fleet may hold nearly everyone. As a table of its own, `sizes` is broadcast if it is small, and
    # otherwise gets a shuffle that adaptive execution can split.
    return members.join(materialise(sizes), "fleet").select(
        *members.columns, "fleet_drivers", "fleet_vehicles"
    )
