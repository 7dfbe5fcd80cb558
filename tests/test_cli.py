"""End-to-end tests for the CLI commands, chained as they are in a deployment."""

from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.plans.catalog import PLANS
from skyledger.schemas import RESPONSE
from skyledger.sources.lake import read_lake
from skyledger.warehouse.database import DatabaseWarehouse
from skyledger.warehouse.model import MEASUREMENTS
from tests.builders import local_timestamp, make_document, lake, make_lake_row, table
from tests.support import collect_sorted


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that expands ~ to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def write_responses(path, *bodies: dict) -> None:
    common_fields = {
        "fetched_at": local_timestamp("12:00"),
        "attempt": 1,
        "http_status": 200,
    }
    rows = (
        {"response_id": response_id, "body": body, **common_fields}
        for response_id, body in enumerate(bodies)
    )
    pq.write_table(table(RESPONSE, rows), path)


def test_pipeline_from_responses_to_export(spark, tmp_path, run, capsys):
    lake_options = "--lake ~/lake --quarantine ~/rejected"
    topic = "--topic lines:~/landing"
    write_responses(
        tmp_path / "first.parquet",
        make_document(1, local_timestamp("10:00")),
        make_document(1, local_timestamp("10:00")),
    )
    run(f"publish --responses ~/first.parquet {topic}")
    run(f"stream {topic} {lake_options} --checkpoint ~/checkpoint --attempts 1")
    run(f"load {lake_options} --warehouse ~/warehouse --date 2024-06-10 --attempts 1")

    write_responses(
        tmp_path / "late.parquet",
        make_document(2, local_timestamp("10:00", "2024-06-01")),
    )
    run(f"publish --responses ~/late.parquet {topic}")
    run(f"replay {topic} {lake_options}")
    run(
        f"follow {lake_options} --warehouse ~/warehouse --checkpoint ~/checkpoint --attempts 1"
    )
    run(f"check {lake_options} --target ~/checked")
    run(f"reload {lake_options} --warehouse ~/warehouse")
    run("remove-repeats --warehouse ~/warehouse")
    run("rebuild --warehouse ~/warehouse --quarantine ~/rejected")
    run("consolidate --warehouse ~/warehouse")
    run("export --warehouse ~/warehouse --target ~/wide")

    assert "removed 0 facts" in capsys.readouterr().out
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert collect_sorted(wide_df, "city_name", "day_avg_temperature") == [
        ("Town 1", 27),
        ("Town 2", 27),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "checked")), "temperature_flag"
    ) == ["ok", "ok"]

    run(
        "unite-cities --warehouse ~/warehouse --quarantine ~/rejected --id-map ~/id_map"
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "id_map")), "removed_id", "surviving_id"
    ) == [(2, 1)]


def test_live_table_is_printed_after_backlog_is_processed(spark, tmp_path, run, capsys):
    write_responses(
        tmp_path / "windy.parquet",
        make_document(1, local_timestamp("10:00"), wind={"speed": 17.25}),
    )
    run("publish --responses ~/windy.parquet --topic ~/topic")
    run(
        "live wind-alerts --topic ~/topic --target ~/alerts --checkpoint ~/checkpoint --attempts 1"
    )
    assert "17.25" in capsys.readouterr().out
    run(
        "conditions --topic ~/topic --warehouse ~/none --target ~/latest --checkpoint ~/checkpoint --attempts 1"
    )
    assert "17.25" in capsys.readouterr().out
    run(
        "audit --topic ~/topic --responses ~/windy.parquet --target ~/audit --checkpoint ~/checkpoint --attempts 1"
    )
    assert "matching_messages" in capsys.readouterr().out


def test_external_lake_is_imported_maintained_and_loaded_into_database(
    spark, tmp_path, run
):
    old_row = make_lake_row(1, local_timestamp("10:00", "2024-06-01"))
    new_row = make_lake_row(1, local_timestamp("10:00"))
    external_df = lake(spark, old_row, new_row, new_row).withColumnsRenamed(
        {"observed_at": "timestamp", "local_date": "date"}
    )
    external_df.drop("row_id").write.partitionBy("date", "city_name").parquet(
        str(tmp_path / "foreign")
    )
    run(
        "adopt --source ~/foreign --rename timestamp observed_at --rename date local_date --target ~/lake"
    )
    run("compact --lake ~/lake --quarantine ~/rejected --target ~/compact")
    run(
        "expire --lake ~/compact --quarantine ~/rejected --keep-from 2024-06-05 --summaries ~/hourly --target ~/recent"
    )
    assert collect_sorted(
        read_lake(spark, str(tmp_path / "recent")), "city_name", "observed_at"
    ) == [("Town 1", local_timestamp("10:00"))]

    url = f"jdbc:derby:memory:{uuid4().hex}"
    (tmp_path / "jdbc.properties").write_text(
        "# In memory, inside this JVM.\ncreate = true\n"
    )
    database_options = f"--warehouse {url} --jdbc-options ~/jdbc.properties"
    run(
        f"backfill --lake ~/recent --quarantine ~/rejected {database_options} --attempts 1"
    )
    assert collect_sorted(
        DatabaseWarehouse(spark, url).read(MEASUREMENTS), "observed_at"
    ) == [local_timestamp("10:00")]


def test_plans_are_listed_and_run(spark, tmp_path, sample_dir, run, capsys):
    run("plans")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    run(f"run temperature_trends --data {sample_dir} --output ~/trends")
    assert "slope_per_day" in spark.read.parquet(str(tmp_path / "trends")).columns


def test_ddl_declares_key_constraints(run, capsys):
    run("ddl")
    statements = capsys.readouterr().out
    assert [
        statements.count(constraint)
        for constraint in ("PRIMARY KEY", "FOREIGN KEY", "UNIQUE")
    ] == [3, 2, 1]
