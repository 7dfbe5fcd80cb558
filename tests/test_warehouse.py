"""Tests for warehouse loads and repairs on the folder and database backends (in-memory Derby in the test JVM)."""

import math
from datetime import date
from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from skyledger.functions.clock import DateRange
from skyledger.plans.statements import expand_shared_queries
from skyledger.plans.warehouse import append_new_measurements
from skyledger.warehouse import export, load, repair, rules, salvage, twin_cities
from skyledger.warehouse.database import DatabaseWarehouse
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS, TABLES
from skyledger.warehouse.store import FolderWarehouse, Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import local_timestamp, lake, make_lake_row
from tests.support import assert_same_rows, connect_duckdb, collect_sorted

DAY, EVE = date(2024, 6, 10), date(2024, 6, 9)


@pytest.fixture
def folders(spark, tmp_path) -> FolderWarehouse:
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark) -> DatabaseWarehouse:
    properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    db_warehouse = DatabaseWarehouse(
        spark, f"jdbc:derby:memory:{uuid4().hex};create=true", properties, connections=2
    )
    db_warehouse.create()
    return db_warehouse


@pytest.fixture(params=["folders", "database"])
def warehouse(request) -> Warehouse:
    return request.getfixturevalue(request.param)


def test_retried_tasks_write_each_row_exactly_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    lake_df = lake(
        spark,
        *(
            make_lake_row(1, local_timestamp(f"10:{minute}"))
            for minute in range(10, 50)
        ),
    )
    warehouse.append(CITIES, lake_df.limit(1))
    warehouse.append(
        MEASUREMENTS,
        lake_df.repartition(2, "row_id").mapInArrow(
            fail_on_first_attempt, lake_df.schema
        ),
    )
    assert collect_sorted(
        warehouse.read(MEASUREMENTS), "count(*)", "count(DISTINCT measurement_id)"
    ) == [(40, 40)]


def test_rejected_rows_are_quarantined_with_their_reasons(spark, folders, quarantine):
    lake_df = lake(
        spark,
        make_lake_row(
            1, local_timestamp("10:00"), pressure_hpa=None, wind_gust_mps=1000.0
        ),
        make_lake_row(1, local_timestamp("10:00"), humidity_percent=1000),
        make_lake_row(2, local_timestamp("10:00"), city_name="x" * 101),
    )
    load.first_load(lake_df, folders, quarantine)

    def get_rejection_reasons(table):
        return collect_sorted(
            quarantine.read(spark, table.name), "city_id", "inline(reasons)"
        )

    assert get_rejection_reasons(CITIES) == [(2, "city_name", "too_long")]
    expected_reasons = [
        (1, "pressure_hpa", "null"),
        (1, "wind_gust_mps", "overflow"),
        (2, "city_id", "unknown_city"),
    ]
    assert get_rejection_reasons(MEASUREMENTS) == expected_reasons
    assert get_rejection_reasons(AGGREGATES) == [
        (1, f"{statistic}_humidity", "overflow") for statistic in ("avg", "max", "min")
    ]
    assert [folders.read(table).count() for table in TABLES] == [1, 1, 0]


def test_numbers_are_valid_unless_they_overflow_after_rounding(spark):
    temperatures = [999.95, -999.95, math.nextafter(999.95, 0), -20.25, math.nan]
    lake_df = lake(
        spark,
        *(
            make_lake_row(
                1,
                local_timestamp("10:00"),
                temperature_celsius=t,
                wind_gust_mps=math.inf,
            )
            for t in temperatures
        ),
    )
    lake_df = lake_df.drop("rain_1h_mm")
    valid_df = rules.conform_to_table(
        rules.filter_valid(lake_df, rules.build_rules(lake_df, MEASUREMENTS)),
        MEASUREMENTS,
    )
    expected = [(Decimal("-20.3"), None, 0), (Decimal("999.9"), None, 0)]
    assert (
        collect_sorted(valid_df, "temperature_celsius", "wind_gust_mps", "rain_1h_mm")
        == expected
    )


def test_repair_removes_duplicates_and_rebuilds_aggregates(
    spark, warehouse, quarantine
):
    lake_df = lake(
        spark,
        make_lake_row(1, local_timestamp("10:00")),
        make_lake_row(1, local_timestamp("11:00"), temperature_celsius=28.0),
    )
    warehouse.append(CITIES, lake_df.limit(1))
    warehouse.append(MEASUREMENTS, lake_df)
    warehouse.append(
        MEASUREMENTS,
        lake(
            spark,
            make_lake_row(1, local_timestamp("10:00")),
            make_lake_row(1, local_timestamp("11:00")),
        ),
    )

    removed_df = repair.remove_duplicate_facts(warehouse)
    assert collect_sorted(removed_df, "observed_at", "values_differ") == [
        (local_timestamp("10:00"), False),
        (local_timestamp("11:00"), True),
    ]
    repair.rebuild_aggregates(warehouse.read(MEASUREMENTS), warehouse, quarantine)
    denormalised_rows = collect_sorted(
        export.denormalise_facts(warehouse), "city_name", "temperature_deviation"
    )
    assert denormalised_rows == [
        ("Town 1", Decimal("-0.5")),
        ("Town 1", Decimal("0.5")),
    ]


def test_database_write_rolls_back_on_constraint_violation(spark, database):
    valid_row = make_lake_row(1, local_timestamp("10:00"))
    orphan_row = make_lake_row(2, local_timestamp("10:00"))
    database.append(CITIES, lake(spark, valid_row))
    database.append(MEASUREMENTS, lake(spark, valid_row))
    with pytest.raises(Exception, match="foreign key"):
        database.replace(MEASUREMENTS, lake(spark, valid_row, orphan_row))
    assert collect_sorted(database.read(MEASUREMENTS), "measurement_id", "city_id") == [
        (1, 1)
    ]


def test_new_measurements_are_appended_with_unique_ids(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    appended = append_new_measurements(spark, data_dir).toArrow()
    connection = connect_duckdb(data_dir)
    missing_facts_sql = """
        WITH incoming AS $lake, known AS (FROM cities)
        SELECT * EXCLUDE (row_id, local_date, observed_on)
        FROM $accepted_facts ANTI JOIN weather_measurements USING (city_id, observed_at)"""
    assert_same_rows(
        appended.drop(["measurement_id"]),
        connection.sql(expand_shared_queries(missing_facts_sql)).to_arrow_table(),
    )
    existing = connection.sql("FROM weather_measurements").to_arrow_table()
    ids = (
        appended["measurement_id"].to_pylist() + existing["measurement_id"].to_pylist()
    )
    assert len(set(ids) - {None}) == len(ids)


def test_deployed_warehouse_preserves_column_names_local_timestamps_and_ids(
    spark, tmp_path, quarantine
):
    column_names = {"observed_at": "timestamp", "aggregate_id": "id"}
    day = "2024-03-10"
    deployed = FolderWarehouse(
        spark,
        str(tmp_path / "in_use"),
        column_names=column_names,
        clock_columns=["observed_at"],
    )
    # These times fall in a daylight saving time gap in the session time zone.
    rows = [
        make_lake_row(1, local_timestamp("02:10", day)),
        make_lake_row(1, local_timestamp("02:30:09.5", day)),
    ]
    load.first_load(lake(spark, rows[0]), deployed, quarantine)
    (aggregate_id,) = collect_sorted(deployed.read(AGGREGATES), "aggregate_id")

    for expected_appended in (1, 0):
        report_df = load.backfill_warehouse(
            lake(spark, *rows), deployed, quarantine
        ).drop("city_id", "local_date")
        assert collect_sorted(report_df, *report_df.columns) == [
            (2, expected_appended, f"{day} 02:30:09", 2, aggregate_id)
        ]
    fact_schema, aggregate_schema = (
        pq.read_schema(next((tmp_path / "in_use" / table.name).rglob("*.parquet")))
        for table in TABLES[1:]
    )
    assert str(fact_schema.field("timestamp").type) == "timestamp[us]"
    assert aggregate_schema.names[0] == "id"


def test_rejected_rows_are_imputed_from_nearest_donor_within_three_hours(
    spark, folders, quarantine
):
    lake_df = lake(
        spark,
        make_lake_row(1, local_timestamp("06:00"), pressure_hpa=1001),
        make_lake_row(1, local_timestamp("06:00"), pressure_hpa=1002),
        make_lake_row(1, local_timestamp("08:00"), pressure_hpa=None),
        make_lake_row(1, local_timestamp("08:00"), pressure_hpa=1004),
        make_lake_row(1, local_timestamp("07:00"), pressure_hpa=None),
        make_lake_row(
            1, local_timestamp("11:00"), pressure_hpa=None, temperature_celsius=999.95
        ),
        make_lake_row(1, local_timestamp("11:00:01"), pressure_hpa=None),
        make_lake_row(
            1,
            local_timestamp("20:00"),
            weather_condition="é" * 51,
            wind_gust_mps=3276.7,
        ),
        make_lake_row(2, local_timestamp("07:00"), pressure_hpa=None, city_name=None),
    )
    load.first_load(lake_df, folders, quarantine)

    result_df = salvage.reload_rejected(lake_df, folders, quarantine)
    assert collect_sorted(
        result_df, "row_id", "status", "donor_row_id", "pressure_hpa", "wind_gust_mps"
    ) == [
        (5, "loaded", 1, 1001, Decimal("6.25")),
        (6, "loaded", 4, 1004, Decimal("6.25")),
        (7, "rejected", None, None, None),
        (8, "loaded", None, 1010, None),
    ]
    assert collect_sorted(
        quarantine.read(spark, salvage.CHANGED_VALUES),
        "row_id",
        "original",
        "repaired",
        "donor_row_id",
    ) == [
        (5, None, "1001", 1),
        (6, None, "1004", 4),
        (6, "999.95", "27.0", 4),
        (8, "3276.7", None, None),
        (8, "é" * 51, "é" * 50, None),
    ]
    assert collect_sorted(
        quarantine.read(spark, salvage.UNREPAIRABLE_ROWS), "row_id", "reason"
    ) == [(7, "no_donor")]

    assert collect_sorted(
        salvage.reload_rejected(lake_df, folders, quarantine), "row_id", "status"
    ) == [(7, "rejected")]
    ids = collect_sorted(folders.read(MEASUREMENTS), "measurement_id")
    assert len(ids) == len(set(ids)) == 5


def test_nearby_cities_are_merged_transitively_and_keep_all_facts(
    spark, warehouse, tmp_path, quarantine
):
    # Each city except the last is 2.2 km from the previous one.
    latitudes = (10.0, 10.02, 10.04, 10.08)
    temperatures = (-0.1, -0.2, -0.2, 5.0)
    rows = [
        make_lake_row(
            city_id,
            local_timestamp("10:00", str(day)),
            latitude=latitude,
            temperature_celsius=temperature,
        )
        for city_id, (latitude, temperature) in enumerate(
            zip(latitudes, temperatures), 1
        )
        for day in (EVE, DAY)
    ]
    load.first_load(lake(spark, *rows), warehouse, quarantine)
    count_expr = f"if(aggregate_date = DATE '{EVE}', {2**30}, if(city_id = 1, 2, 0)) AS measurement_count"
    aggregates_df = warehouse.read(AGGREGATES).selectExpr(
        "* EXCEPT (measurement_count)", count_expr
    )
    warehouse.store(AGGREGATES, aggregates_df, "replace")
    fact_ids = collect_sorted(warehouse.read(MEASUREMENTS), "measurement_id")

    merged_df = twin_cities.consolidate_cities(
        warehouse, str(tmp_path / "map"), quarantine
    )
    assert collect_sorted(
        merged_df,
        "city_id",
        "aggregate_date",
        "avg_temperature",
        "source_rows",
        "fact_rows",
    ) == [
        (1, DAY, Decimal("-0.2"), 3, 3),
        (4, EVE, 5, 1, 1),
        (4, DAY, 5, 1, 1),
    ]
    assert collect_sorted(warehouse.read(CITIES), "city_id") == [1, 4]
    assert collect_sorted(warehouse.read(MEASUREMENTS), "measurement_id") == fact_ids
    assert collect_sorted(
        quarantine.read(spark, twin_cities.UNMERGED_AGGREGATES), "city_id"
    ) == [1, 2, 3]

    snapshots = [warehouse.read(table).toArrow() for table in TABLES]
    twin_cities.consolidate_cities(warehouse, str(tmp_path / "map"), quarantine)
    for table, snapshot in zip(TABLES, snapshots):
        assert_same_rows(warehouse.read(table).toArrow(), snapshot)
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "map")), "removed_id", "surviving_id"
    ) == [(2, 1), (3, 1)]
