"""Tables updated incrementally from a message stream. `start` runs the job, and `read` can be called at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import (
    MINUTE,
    EMPTY_DATE_RANGE,
    epoch_to_timestamp,
    local_date,
    period_index,
)
from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import kelvin_to_celsius
from skyledger.ingest.messages import (
    get_arrival_columns,
    arrival_order,
    parse_valid_messages,
)
from skyledger.ingest.observations import fill_missing, from_messages
from skyledger.operators.dedup import first_per_key
from skyledger.operators.extent import days_of
from skyledger.schemas import OBSERVATION, OBSERVATION_KEY, SchemaSpec
from skyledger.scratch import ScratchFolder
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.dedup import EAGER_WATERMARK_SETTINGS, deduplicate_stream
from skyledger.streaming.running import StreamSettings, discard_batch
from skyledger.warehouse.model import CITIES
from skyledger.warehouse.store import TableSource


def _build_observation_schema(*columns: str) -> SchemaSpec:
    return {
        "city_id": "bigint",
        "message_id": "bigint",
        **{name: OBSERVATION[name] for name in columns},
    }


def _parse_and_fill(
    messages: DataFrame, schema: SchemaSpec, time_zone: str
) -> DataFrame:
    return fill_missing(
        from_messages(
            messages, time_zone, [name for name in schema if name in OBSERVATION]
        )
    )


class CurrentConditions:
    """The latest observation for each city, enriched with its name from the city dimension."""

    _LATEST = _build_observation_schema(
        "observed_at",
        "temperature_celsius",
        "humidity_percent",
        "wind_speed_mps",
        "weather_condition",
    )

    def __init__(self, spark: SparkSession, path: str, settings: StreamSettings):
        self._spark = spark
        self._settings = settings
        self._table = VersionedTable(
            spark, path, {**self._LATEST, "stored_name": "string"}, ("city_id",)
        )

    def start(self, messages: DataFrame, warehouse: TableSource) -> StreamingQuery:
        """Start a query that upserts each batch's cities. State is one row per city, so no watermark is needed."""

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= self._table.last_batch():
                discard_batch(batch)
                return
            city_names = warehouse.read(CITIES).selectExpr(
                "city_id", "city_name AS stored_name"
            )
            self._table.upsert(batch.join(city_names, "city_id", "left"), batch_id)
            self._table.tidy()

        reverse_arrival_order = ", ".join(
            f"~{column}" for column in get_arrival_columns(messages)
        )
        latest_expr = f"max_by(struct({', '.join(self._LATEST)}), struct(observed_at, {reverse_arrival_order}))"
        latest_per_city = (
            _parse_and_fill(messages, self._LATEST, self._settings.zone)
            .groupBy("city_id")
            .agg(*alias_exprs(newest=latest_expr))
        )
        writer = (
            latest_per_city.select("newest.*")
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )
        return self._settings.start(self._spark, "current_conditions", writer)

    def read(self) -> DataFrame:
        """Return one row per city."""
        return self._table.read()


class DailyAggregates:
    """Daily aggregates per city that count each observation exactly once, however late it arrives.

    This rules out a watermark. To avoid unbounded streaming state, processed observation keys are stored by day.
    Each batch is deduplicated against the keys for its dates, then merged into the stored sums, minima and maxima.
    """

    _READ = _build_observation_schema(
        "observed_at",
        "temperature_celsius",
        "humidity_percent",
        "wind_gust_mps",
        "rain_1h_mm",
        "local_date",
    )
    _KEY = {"city_id": "bigint", "aggregate_date": "date"}
    # Maps each stored column to (aggregate function, expression for a single observation).
    _TOTALS = {
        "temperature_sum": ("sum", "temperature_celsius"),
        "max_temperature": ("max", "temperature_celsius"),
        "min_temperature": ("min", "temperature_celsius"),
        "humidity_sum": ("sum", "double(humidity_percent)"),
        "max_wind_gust": ("max", "wind_gust_mps"),
        "total_rainfall": ("sum", "rain_1h_mm"),
        "measurement_count": ("sum", "1L"),
    }

    def __init__(self, spark: SparkSession, path: str, settings: StreamSettings):
        processed_keys_schema = {
            name: OBSERVATION[name] for name in (*OBSERVATION_KEY, "local_date")
        }
        aggregates_schema = {
            **self._KEY,
            **dict.fromkeys(self._TOTALS, "double"),
            "measurement_count": "bigint",
        }
        self._spark = spark
        self._settings = settings
        self._counted = VersionedTable(
            spark, f"{path}/counted", processed_keys_schema, period="local_date"
        )
        self._table = VersionedTable(
            spark,
            f"{path}/aggregates",
            aggregates_schema,
            tuple(self._KEY),
            "aggregate_date",
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start a query that upserts the (city, day) aggregates affected by each batch."""
        writer = _parse_and_fill(
            messages, self._READ, self._settings.zone
        ).writeStream.foreachBatch(self._advance)
        return self._settings.start(self._spark, "daily_aggregates", writer)

    def read(self) -> DataFrame:
        """Return one row per city and day."""
        return self._table.read().selectExpr(
            *self._KEY,
            "temperature_sum / measurement_count AS avg_temperature",
            "max_temperature",
            "min_temperature",
            "humidity_sum / measurement_count AS avg_humidity",
            "max_wind_gust",
            "total_rainfall",
            "measurement_count",
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self._spark) as scratch:
            deduplicated = scratch.keep(
                first_per_key(batch, OBSERVATION_KEY, arrival_order(batch))
            )
            date_range = days_of(deduplicated, "local_date")
            new_observations = scratch.keep(
                deduplicated.join(
                    self._counted.read(date_range), list(OBSERVATION_KEY), "left_anti"
                )
            )
            batch_totals = new_observations.groupBy(
                "city_id", *alias_exprs(aggregate_date="local_date")
            ).agg(
                *alias_exprs(
                    **{
                        name: f"{agg_func}({value_expr})"
                        for name, (agg_func, value_expr) in self._TOTALS.items()
                    }
                )
            )
            stored_totals = self._table.read(date_range).join(
                batch_totals, list(self._KEY), "left_semi"
            )
            merge_exprs = alias_exprs(
                **{
                    name: f"{agg_func}({name})"
                    for name, (agg_func, _) in self._TOTALS.items()
                }
            )
            self._table.upsert(
                stored_totals.unionByName(batch_totals)
                .groupBy(*self._KEY)
                .agg(*merge_exprs),
                batch_id,
            )
            # Write the processed keys last, so a retried batch identifies the same observations as new.
            self._counted.append(new_observations, batch_id)
        self._table.tidy()
        self._counted.tidy()


class SlidingStatistics:
    """Per-country statistics over one-hour windows that slide every ten minutes.

    Each batch adds to running sums in the table, so a window can be read as soon as it has an observation.
    The only streaming state is for deduplication, and it is evicted by the watermark.
    """

    _STEP_SECONDS = 10 * MINUTE
    _KEY = {"country_code": "string", "window_start": "timestamp"}
    _SUMS = {
        "observations": "bigint",
        "temperatures": "bigint",
        "temperature_sum": "double",
    }

    def __init__(self, spark: SparkSession, path: str, settings: StreamSettings):
        self._spark = spark
        self._settings = settings
        self._day = local_date("window_start", settings.zone)
        schema = {**self._KEY, **self._SUMS, "max_wind_speed": "double"}
        self._table = VersionedTable(spark, path, schema, tuple(self._KEY), self._day)

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start a query that adds each new observation to its six overlapping windows."""
        observations = parse_valid_messages(messages, "sys", "main", "wind").select(
            *get_arrival_columns(messages),
            "city_id",
            "wind_speed",
            *alias_exprs(
                observed_at=epoch_to_timestamp("dt"),
                country_code="sys_country",
                temperature=kelvin_to_celsius("main_temp"),
            ),
        )
        deduplicated = deduplicate_stream(
            observations.filter("observed_at IS NOT NULL"), self._settings.delay
        )
        writer = (
            deduplicated.filter("country_code IS NOT NULL")
            .writeStream.outputMode("update")
            .foreachBatch(self._advance)
        )
        return self._settings.start(
            self._spark, "sliding_statistics", writer, EAGER_WATERMARK_SETTINGS
        )

    def read(self) -> DataFrame:
        """Return one row per country and non-empty window. Missing values are ignored, not imputed."""
        avg_temperature_expr = (
            "try_divide(temperature_sum, temperatures) AS avg_temperature"
        )
        return self._table.read().selectExpr(
            *self._KEY, "observations", avg_temperature_expr, "max_wind_speed"
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        step_start = f"timestamp_seconds({period_index('observed_at', self._STEP_SECONDS)} * {self._STEP_SECONDS})"
        step_totals = batch.groupBy(
            "country_code", *alias_exprs(step_start=step_start)
        ).agg(
            *alias_exprs(
                observations="count(*)",
                temperatures="count(temperature)",
                temperature_sum="sum(temperature)",
                max_wind_speed="max(wind_speed)",
            )
        )
        window = F.window("step_start", "1 hour", f"{self._STEP_SECONDS} seconds")
        with ScratchFolder(self._spark) as scratch:
            batch_totals = scratch.keep(
                step_totals.withColumn("window_start", window["start"]).drop(
                    "step_start"
                )
            )
            date_range = days_of(batch_totals, self._day)
            if date_range != EMPTY_DATE_RANGE:
                stored_totals = self._table.read(date_range).join(
                    batch_totals, list(self._KEY), "left_semi"
                )
                merge_exprs = alias_exprs(
                    **{name: f"sum({name})" for name in self._SUMS},
                    max_wind_speed="max(max_wind_speed)",
                )
                self._table.upsert(
                    stored_totals.unionByName(batch_totals)
                    .groupBy(*self._KEY)
                    .agg(*merge_exprs),
                    batch_id,
                )
        self._table.tidy()
