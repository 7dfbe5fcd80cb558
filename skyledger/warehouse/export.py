"""Tables for analysts, derived from the warehouse and the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import DEFAULT_ZONE, local_date
from skyledger.functions.columns import alias_exprs, all_not_null
from skyledger.lake.readings import CITY_DAY, values
from skyledger.operators.skew import join_dimension, rebalance
from skyledger.sources.lake import BY_DATE
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS
from skyledger.warehouse.store import TableSource


def denormalise_facts(warehouse: TableSource, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Left join facts to the city dimension and the stored daily aggregates, keeping unmatched facts."""
    facts = warehouse.read(MEASUREMENTS).select(
        "*", *alias_exprs(local_date=local_date("observed_at", zone))
    )
    daily_aggregates = warehouse.read(AGGREGATES).select(
        "city_id",
        *alias_exprs(
            local_date="aggregate_date",
            day_avg_temperature="avg_temperature",
            day_total_rainfall="total_rainfall",
        ),
    )
    facts_with_city = join_dimension(
        facts, warehouse.read(CITIES), CITIES.key, "measurement_id"
    )
    return join_dimension(
        facts_with_city, daily_aggregates, CITY_DAY, "measurement_id"
    ).selectExpr(
        "measurement_id",
        *CITIES.columns,
        "observed_at",
        "local_date",
        "temperature_celsius",
        "humidity_percent",
        "weather_condition",
        "day_avg_temperature",
        "day_total_rainfall",
        "temperature_celsius - day_avg_temperature AS temperature_deviation",
    )


def export_star(
    warehouse: TableSource, output_path: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Write the output of `denormalise_facts` to a new directory, partitioned by `local_date`, and read it back."""
    denormalised = denormalise_facts(warehouse, zone)
    rebalance(denormalised, *BY_DATE).write.partitionBy(*BY_DATE).parquet(output_path)
    return (
        denormalised.sparkSession.read.schema(denormalised.schema)
        .parquet(output_path)
        .selectExpr(*denormalised.columns)
    )


def build_city_history(lake: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the city name and location changes that the insert-only dimension omits.

    Each day uses its most frequent combination of name and coordinates, so outliers do not create a version.
    `valid_to` is the next version's start date, or null for the current version.
    """
    tracked_columns = ("city_name", "latitude", "longitude")
    city_window = "OVER (PARTITION BY city_id ORDER BY local_date)"
    return (
        values(lake, CITY_DAY, *tracked_columns)
        .filter(all_not_null(*tracked_columns))
        .groupBy(*CITY_DAY, *tracked_columns)
        .agg(*alias_exprs(rarity="-count(*)"))
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                identity=f"min(struct(rarity, struct({', '.join(tracked_columns)}) AS identity)).identity"
            )
        )
        .select(
            "*", *alias_exprs(changed=f"NOT identity <=> lag(identity) {city_window}")
        )
        .filter("changed")
        .selectExpr(
            "city_id",
            f"row_number() {city_window} AS version_number",
            "identity.*",
            "local_date AS valid_from",
            f"lead(local_date) {city_window} AS valid_to",
        )
    )
