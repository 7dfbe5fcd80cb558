"""What a large backlog costs on its way to the warehouse. The damaged payloads here are made up for the tests."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.ingest import documents
from skyledger.ingest.messages import validate_messages, get_rejected_messages
from skyledger.scratch import ScratchFolder
from skyledger.sources.lake import BY_DATE_AND_CITY, read_lake, write_lake
from skyledger.warehouse.load import first_load
from skyledger.warehouse.model import MEASUREMENTS
from skyledger.warehouse.store import FolderWarehouse
from tests.builders import local_timestamp, make_document, lake, make_lake_row, messages
from tests.support import collect_sorted, physical_plan, collect_records

NOON = local_timestamp("12:00")
STANDARD_DOCUMENT = make_document(1, NOON, name='Ås "x"')
REORDERED_DOCUMENT = dict(
    reversed(
        make_document(
            2, NOON, weather=[], rain=None, snow={"1h": 1e-7}, tags=["a", 1]
        ).items()
    )
)
WELL_FORMED_PAYLOADS = [
    json.dumps(STANDARD_DOCUMENT).encode(),
    json.dumps(REORDERED_DOCUMENT, indent=1).encode(),
    b'{"dt":0,"id":3}',
]


def make_corrupted_payloads(n_mutations: int) -> list[bytes]:
    """Build payloads with an extra field, plus `n_mutations` payloads mutated at a random position."""
    values = rb'-0 -0.0 1e99 1e999 0e0 1.0 01 2147483648 253402300800 null NaN [] [null] {} "" "1.50" "[1]"'.split()
    values += rb'"\ud83c\udf27" "\ud83c" "\u0000" "\x" [1,] {"a":1,} {"temp":1,"temp":null} {"temp":-0}'.split()
    values += [
        b"9" * 19,
        b"1" * 1200,
        b'"\xc3\xa5"',
        b'"\xc0\x80"',
        b'"\xed\xa0\x80"',
        b'"\xf4\x90\x80\x80"',
    ]
    names = rb"id dt name main weather i idx \u0069d".split()
    fields = [b'"%s": %s' % (name, value) for name in names for value in values]
    corrupted = [
        b"{%s, %s" % (field, payload[1:])
        for payload in WELL_FORMED_PAYLOADS
        for field in fields
    ]
    corrupted += [
        b"%s, %s}" % (payload[:-1], field)
        for payload in WELL_FORMED_PAYLOADS
        for field in fields
    ]
    rng = random.Random(1)
    fragments = [b"", *values, *(bytes([byte]) for byte in b'{}[],:"\\-.e07 \n\0\xff')]
    for payload in rng.choices(WELL_FORMED_PAYLOADS, k=n_mutations):
        pos = rng.randrange(len(payload) + 1)
        corrupted.append(
            payload[:pos] + rng.choice(fragments) + payload[pos + rng.randrange(3) :]
        )
    return corrupted


def test_well_formed_payloads_skip_per_row_parsing(spark, monkeypatch):
    monkeypatch.setattr(
        documents, "_PAYLOAD_TEXT", "string(raise_error('parsed singly'))"
    )
    parsed_df = documents.parse(messages(spark, *WELL_FORMED_PAYLOADS))
    assert collect_sorted(
        parsed_df, "city_id", "city_name", "weather_entries", "weather_main", "rain_1h"
    ) == [
        (1, 'Ås "x"', 1, "Rain", 0.5),
        (2, "Town 2", 0, None, None),
        (3, None, None, None, None),
    ]


def test_batch_parsing_matches_per_row_parsing(spark, monkeypatch):
    # Pad with empty objects so that no payload skips batch parsing because an adjacent one was rejected.
    padded_payloads = (
        x for payload in make_corrupted_payloads(1500) for x in (payload, *[b"{}"] * 8)
    )
    payloads_df = messages(spark, None, *padded_payloads).select("payload")
    batch_records = collect_records(documents.parse(payloads_df))

    def force_fallback(*args, original_read=documents.read_conforming):
        return F.when(F.lit(False), original_read(*args))

    monkeypatch.setattr(documents, "read_conforming", force_fallback)
    for batch_record, fallback_record in zip(
        batch_records, collect_records(documents.parse(payloads_df)), strict=True
    ):
        assert repr(batch_record) == repr(fallback_record)


def test_quarantine_parses_only_suspect_messages_and_finds_all_rejects(
    spark, monkeypatch
):
    messages_df = messages(
        spark, *WELL_FORMED_PAYLOADS, None, *make_corrupted_payloads(3000)
    )
    parsed_ids = []
    expected = collect_sorted(
        validate_messages(messages_df).filter("reason IS NOT NULL"),
        "message_id",
        "reason",
    )

    def spy_parse(df, columns):
        parsed_ids.extend(collect_sorted(df, "message_id"))
        return documents.parse(df, columns)

    monkeypatch.setattr("skyledger.ingest.messages.parse", spy_parse)
    assert (
        collect_sorted(get_rejected_messages(messages_df), "message_id", "reason")
        == expected
    )
    assert min(parsed_ids) == len(WELL_FORMED_PAYLOADS) + 1


def test_writes_parquet_statistics_only_for_large_files(spark, lake_path):
    write_lake(
        lake(spark, make_lake_row(1, NOON), *[make_lake_row(2, NOON)] * 300),
        lake_path,
        BY_DATE_AND_CITY,
    )
    row_groups = (
        pq.read_metadata(path).row_group(0)
        for path in Path(lake_path).rglob("*.parquet")
    )
    assert {group.num_rows: group.column(0).is_stats_set for group in row_groups} == {
        1: False,
        300: True,
    }


@pytest.mark.parametrize("copies", [1, 2])
def test_load_sorts_full_rows_only_when_keys_are_duplicated(
    spark, tmp_path, quarantine, monkeypatch, copies
):
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    plans = []

    def spy_keep(scratch, df, original_keep=ScratchFolder.keep):
        if "already_stored" in df.columns:
            plans.append(physical_plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchFolder, "keep", spy_keep)
    same_key_rows = (
        make_lake_row(1, NOON, pressure_hpa=1000 + i) for i in range(copies)
    )
    first_load(
        lake(
            spark,
            *same_key_rows,
            make_lake_row(2, NOON),
            make_lake_row(3, NOON, pressure_hpa=None)
        ),
        warehouse,
        quarantine,
    )
    assert ["Sort" in plan for plan in plans] == [copies > 1]
    assert collect_sorted(warehouse.read(MEASUREMENTS), "city_id", "pressure_hpa") == [
        (1, 1000),
        (2, 1010),
    ]
    assert collect_sorted(quarantine.read(spark, MEASUREMENTS.name), "city_id") == [3]
