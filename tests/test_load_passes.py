"""Tests that warehouse loads avoid redundant scans while accounting for every input row."""

from datetime import date

import pytest

from skyledger.session import configured
from skyledger.warehouse import load
from skyledger.warehouse.model import AGGREGATES, MEASUREMENTS
from skyledger.warehouse.store import FolderWarehouse
from tests.builders import local_timestamp, lake, make_lake_row
from tests.support import collect_sorted

DAY, EVE = date(2024, 6, 10), date(2024, 6, 9)


@pytest.fixture
def warehouse(spark, tmp_path) -> FolderWarehouse:
    """Return a warehouse seeded with the first record of the `rows` fixture."""
    folder_warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    folder_warehouse.append(
        MEASUREMENTS, lake(spark, make_lake_row(1, local_timestamp("10:00")))
    )
    return folder_warehouse


@pytest.fixture
def rows(spark):
    # Synthetic edge-case rows.
    return lake(
        spark,
        make_lake_row(1, local_timestamp("10:00")),
        make_lake_row(1, local_timestamp("11:00")),
        make_lake_row(1, local_timestamp("11:00"), row_id=2),
        make_lake_row(1, local_timestamp("12:00"), local_date=EVE),
        make_lake_row(2, local_timestamp("10:00"), humidity_percent=1000),
        make_lake_row(2, local_timestamp("11:00"), local_date=None),
        make_lake_row(2, local_timestamp("12:00"), weather_description=None),
        make_lake_row(3, local_timestamp("10:00"), city_name=None),
        make_lake_row(None, local_timestamp("10:00")),
        make_lake_row(1, None),
    )


@pytest.mark.parametrize(
    "day, stored", [("local_date", [(1, EVE, 1), (1, DAY, 2)]), (None, [(1, DAY, 3)])]
)
def test_edge_case_rows_are_counted_by_local_date_despite_aggregate_overflow(
    spark, warehouse, quarantine, rows, day, stored
):
    report_df = load.Loader(warehouse, quarantine).load(rows, day).by_date()
    assert collect_sorted(report_df, *report_df.columns) == [
        (None, 2, 1, 0, 0, 1, 0, 1),
        (EVE, 1, 0, 0, 0, 1, 0, 1),
        (DAY, 7, 3, 1, 1, 2, 2, 2),
    ]
    assert (
        collect_sorted(warehouse.read(AGGREGATES), *AGGREGATES.key, "measurement_count")
        == stored
    )
    assert quarantine.read(spark, AGGREGATES.name).columns == [
        *AGGREGATES.columns,
        "reasons",
    ]


def test_empty_load_reports_and_writes_no_rows(spark, warehouse, quarantine):
    assert (
        load.Loader(warehouse, quarantine)
        .load(lake(spark), "local_date")
        .by_date()
        .isEmpty()
    )
    assert warehouse.read(MEASUREMENTS).count() == 1
    assert quarantine.read(spark, MEASUREMENTS.name).isEmpty()


def test_load_derives_dates_and_counts_from_summary(
    warehouse, quarantine, rows, monkeypatch
):
    scanned_files = set()

    def days_of_spy(df, day, original_days_of=load.days_of):
        scanned_files.update(df.inputFiles())
        return original_days_of(df, day)

    monkeypatch.setattr(load, "days_of", days_of_spy)
    result = load.Loader(warehouse, quarantine).load(rows, "local_date")
    fact_files = set(result.intake.facts.inputFiles())
    assert scanned_files and fact_files.isdisjoint(scanned_files)
    assert fact_files.isdisjoint(result.city_days.inputFiles())


def test_rejected_rows_scan_skips_fact_rows(spark, warehouse, quarantine):
    # City IDs and row IDs overlap here, so neither column separates rejected rows from fact rows.
    rows = [
        make_lake_row(
            city_id,
            local_timestamp("10:00"),
            pressure_hpa=1010 if city_id % 10 else None,
        )
        for city_id in range(2000)
    ]
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "2", "parquet.page.row.count.limit": "100"},
    ):
        rejected_df = (
            load.Loader(warehouse, quarantine)
            .load(lake(spark, *rows, rows[1]))
            .intake.rejected
        )
    assert len(rejected_df.collect()) == 200
    scan = rejected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 200 <= scan.metrics().apply("numOutputRows").value() <= 400


def test_backfill_is_idempotent_on_edge_case_rows(spark, warehouse, quarantine, rows):
    columns = "city_id", "fact_rows", "appended_rows", "measurement_count"
    assert collect_sorted(
        load.backfill_warehouse(rows, warehouse, quarantine), *columns
    ) == [(1, 3, 2, 3), (2, 2, 2, None)]
    assert collect_sorted(
        load.backfill_warehouse(rows, warehouse, quarantine), *columns
    ) == [(1, 3, 0, 3), (2, 2, 0, None)]
    assert collect_sorted(
        quarantine.read(spark, MEASUREMENTS.name), "row_id", "inline(reasons)"
    ) == [
        (7, "weather_description", "null"),
        (8, "city_id", "unknown_city"),
        (9, "city_id", "null"),
        (10, "observed_at", "null"),
    ]
