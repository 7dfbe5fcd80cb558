"""Tests for the fault tolerance of versioned tables, scratch storage and retries."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.functions.clock import DateRange
from skyledger.scratch import ScratchFolder, get_shared_folder
from skyledger.session import configured, side_by_side
from skyledger.sources import versioned
from skyledger.sources.commits import CommitLog
from skyledger.sources.files import Folder
from skyledger.sources.versioned import VersionedTable
from tests.builders import make_dataframe
from tests.support import collect_sorted

SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), SCHEMA, ("key",))


@pytest.fixture
def rows(spark):
    return lambda value, *keys: make_dataframe(
        spark, SCHEMA, ({"key": key, "value": value} for key in keys)
    )


def test_append_upsert_and_replace(table, rows):
    assert table.read().isEmpty() and table.read().dtypes == list(SCHEMA.items())
    table.append(rows("a", 1, 2))
    table.upsert(rows(None, 2, 3))
    assert collect_sorted(table.read(), *SCHEMA) == [(1, "a"), (2, None), (3, None)]
    table.replace(table.read().filter("key = 1"))
    assert collect_sorted(table.read(), *SCHEMA) == [(1, "a")]


def test_replayed_write_is_idempotent(table, rows):
    table.append(rows("a", 1), batch=4)
    table.append(rows("b", 1), batch=4)
    assert collect_sorted(table.read(), *SCHEMA) == [(1, "a")]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows("a", 1))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(4).selectExpr(
                "id AS key", "if(id = 3, raise_error('disk full'), 'b') AS value"
            )
        )
    table.append(rows("c", 2))
    assert collect_sorted(table.read(), *SCHEMA) == [(1, "a"), (2, "c")]


def test_upserts_are_compacted_and_cleanup_removes_only_own_versions(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MOST_VERSIONS", 3)
    VersionedTable(spark, str(tmp_path), SCHEMA).append(rows("earlier run", 0, 9))
    for key in (1, 2, 3, 4):
        table.upsert(rows(str(key), 0, key))
    table.tidy()
    assert collect_sorted(table.read(), *SCHEMA) == [
        (0, "4"),
        (1, "1"),
        (2, "2"),
        (3, "3"),
        (4, "4"),
        (9, "earlier run"),
    ]
    assert [version.kind for version in table.versions()] == ["merge"]
    kinds = [
        folder.name.split("-")[1] for folder in sorted(tmp_path.glob("period=*/*"))
    ]
    assert kinds == ["append", "merge", "upsert", "upsert", "merge"]


def test_batch_lists_reads_and_compacts_only_its_own_partition(
    spark, rows, tmp_path, monkeypatch
):
    first_day = date(2024, 1, 1)
    partition_expr = f"date_add('{first_day}', int(key DIV 1000))"
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ("key",), partition_expr, serial="key"
    )
    table.append(rows("old", 999))
    # Simulate a history of 200 batches by copying a real one: two per day for 50 days, the rest on the first day.
    log = CommitLog(spark, str(tmp_path))
    source_file = next(tmp_path.glob("period=*/*/*.parquet"))
    for batch_id in range(1, 200):
        version_number = log.begin()
        day = first_day + timedelta(1 + batch_id % 50 if batch_id <= 100 else 0)
        folder = (
            tmp_path
            / versioned.Version(f"period={day}", version_number, "upsert").folder
        )
        folder.mkdir(parents=True)
        (folder / source_file.name).write_bytes(source_file.read_bytes())
        log.commit(version_number, batch=batch_id, earlier_serial=999)
    existing_paths = set(tmp_path.glob("period=*/*"))
    listings = []
    original_names = Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listings.append(original_names(*args)) or listings[-1],
    )

    for _ in range(2):
        table.upsert(rows("new", 7), batch=200)
    partition_df = table.read(DateRange(first_day, first_day))
    assert (table.last_batch(), table.greatest_serial()) == (200, 999)
    listed_partitions = {
        name.split("/")[0]
        for listing in listings
        for name in listing
        if name.startswith("period=")
    }
    assert listed_partitions == {f"period={first_day}"}
    new_paths = sorted(set(tmp_path.glob("period=*/*")) - existing_paths)
    assert [(path.parent.name, path.name.split("-")[1]) for path in new_paths] == [
        (f"period={first_day}", kind) for kind in ("upsert", "merge")
    ]
    assert all(new_paths[1].name in file for file in partition_df.inputFiles())
    assert collect_sorted(partition_df, *SCHEMA) == [(7, "new"), (999, "old")]


def test_version_partitioned_layout_raises_instead_of_reading_as_empty(table, tmp_path):
    (tmp_path / "version=0000000000-append-0").mkdir()
    with pytest.raises(ValueError, match="laid out by version"):
        table.read()


def test_preexisting_folder_is_never_removed(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create()
    with pytest.raises(PermissionError):
        folder.remove()
    assert tmp_path.exists()


def test_scratch_tables_use_shared_folder_and_are_removed_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        file = Path(scratch.keep(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_spark_conf_is_restored_after_failure(spark):
    with pytest.raises(ZeroDivisionError), configured(
        spark, {"spark.sql.shuffle.partitions": "3", "unset": "x"}
    ):
        side_by_side(spark, lambda: 1, lambda: 1 / 0)
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("unset", None),
    ) == ("8", None)
