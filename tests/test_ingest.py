"""From responses over messages to observations. The broken payloads here are made up for the tests."""

import json
import math
from datetime import date

import pytest

from skyledger.ingest import collector, documents
from skyledger.ingest.messages import get_invalid_messages, parse_valid_messages
from skyledger.plans.ingest import publish_observations
from skyledger.schemas import BROKER_TIME, DOCUMENT, MESSAGE, RESPONSE, to_ddl
from skyledger.sources.channels import (
    KafkaTopic,
    LandingFolder,
    MessageFolder,
    from_kafka_records,
)
from tests.brute_force import parse_payload_fields
from tests.builders import local_timestamp, make_document, make_dataframe, messages
from tests.support import connect_duckdb, collect_sorted, physical_plan, collect_records

NOON = local_timestamp("12:00")
VALID_PAYLOAD = json.dumps(make_document(1, NOON)).encode()
TEXTS = ["", "7", "NaN", "true", '["a"]', "Ås 🌧"]
MIXED_TYPE_VALUES = [
    None,
    True,
    7,
    -1.5,
    2**31,
    2**63,
    math.nan,
    *TEXTS,
    [],
    [1],
    {"a": {}},
]


def assert_parsed_like_python(spark, payloads: list) -> None:
    for record in collect_records(
        documents.parse(messages(spark, *payloads).select("payload"))
    ):
        payload = record.pop("payload")
        assert record == dict(
            zip(record, parse_payload_fields(payload), strict=True)
        ), payload


def make_response(
    response_id: int, body: dict | None, status: int | None = 200
) -> dict:
    return {
        "response_id": response_id,
        "fetched_at": local_timestamp("04:05:06.07"),
        "http_status": status,
        "body": body,
    }


def test_type_mismatch_in_one_field_does_not_affect_other_fields(spark):
    base_document, variants = make_document(1, NOON), []
    for name, field_schema in DOCUMENT.items():
        for value in MIXED_TYPE_VALUES:
            variants.append(base_document | {name: value})
            if isinstance(field_schema, dict):
                variants += [
                    base_document | {name: base_document[name] | {subfield: value}}
                    for subfield in field_schema
                ]
            if isinstance(field_schema, list):
                entry = base_document[name][0]
                variants += [
                    base_document | {name: [entry | {subfield: value}, entry]}
                    for subfield in field_schema[0]
                ]
                variants += [
                    base_document | {name: entries}
                    for entries in ([entry, value], [value, entry])
                ]
    assert_parsed_like_python(
        spark, [json.dumps(variant).encode() for variant in variants]
    )


def test_parser_accepts_only_single_complete_json_object(spark):
    mistyped = VALID_PAYLOAD.replace(b"1010", b'"1010"')
    truncated = [
        payload[:length]
        for payload in (VALID_PAYLOAD, mistyped)
        for length in range(len(payload))
    ]
    with_trailing_data = [
        VALID_PAYLOAD + suffix
        for suffix in (
            b" \n",
            b"x",
            b"}",
            b"]",
            b"]}",
            b",",
            VALID_PAYLOAD,
            b"," + VALID_PAYLOAD,
        )
    ]
    edge_cases = [
        None,
        b"null",
        b"1",
        b'"text"',
        b"[]",
        b"[%s]" % VALID_PAYLOAD,
        b"{}",
        b"{'id': 1}",
        b'{"id": 01}',
        b'{"id": 1,}',
    ]
    edge_cases += [
        b'{"id": "x", "dt": }',
        b'{"name": "\xff"}',
        b'{"name": "a\nb"}',
        b"\xef\xbb\xbf{}",
    ]
    edge_cases += [
        b'{"id": 1, "id": 2}',
        b'{"ID": 1, "end": 0, "body": 2, "trouble": "x"}',
        b'{"\\u0069d": 3}',
    ]
    assert_parsed_like_python(spark, [*truncated, *with_trailing_data, *edge_cases])


def test_json_injection_cannot_escape_parser_envelope(spark):
    key_payload = b'{"id":1,"dt":2}'
    suffixes = [
        b'],"x":[{}',
        b'],"end":1} junk',
        b',{}],"x":[{}',
        b'],"body":[' + key_payload,
        b",{}]}",
        b"," + key_payload + b"]}",
    ]
    injection_payloads = [
        prefix + suffix
        for prefix in (key_payload, b'{"id":1,"dt":2,"cod":"x"}', b'{"id":"1"}')
        for suffix in suffixes
    ]
    df = messages(spark, *injection_payloads, b'{"id":1,"dt":2,"main":{"temp":NaN}}')
    assert collect_sorted(documents.parse(df).filter("is_object"), "message_id") == [
        len(injection_payloads) + 1
    ]
    assert collect_sorted(get_invalid_messages(df), "reason") == ["malformed"] * len(
        injection_payloads
    )


def test_number_in_string_field_keeps_original_formatting(spark):
    literals = [b"1.50", b"1e3", b"-0.0", b"7", b'"2.50 \\"km\\""']
    df = messages(
        spark,
        *(
            b'{"id": 1, "name": %s, "sys": {"country": %s}}' % (literal, literal)
            for literal in literals
        ),
    )
    actual = collect_sorted(
        documents.parse(df), "message_id", "city_name", "sys_country"
    )
    assert [row[1:] for row in actual] == [
        (text, text) for text in ("1.50", "1e3", "-0.0", "7", '2.50 "km"')
    ]


def test_filters_on_parsed_fields_do_not_reparse_json(spark):
    df = messages(spark, VALID_PAYLOAD).repartition(1)
    filtered_df = parse_valid_messages(df, "main").filter(
        "main_temp > 0 AND main_humidity < 100"
    )
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        parse_valid_messages(df, "main")
    ).count("from_json")


@pytest.mark.parametrize("channel_type", [MessageFolder, LandingFolder])
def test_response_bodies_round_trip_through_channel(spark, tmp_path, channel_type):
    bodies = [
        make_document(1, NOON, name='Ås "🌧"\n', base="", weather=[]),
        make_document(2, NOON, rain=None),
        {"cod": 200},
    ]
    successful = [
        make_response(response_id, body) for response_id, body in enumerate(bodies)
    ]
    failed = [
        make_response(7, bodies[0], 400),
        make_response(8, bodies[0], None),
        make_response(9, None),
    ]
    channel = channel_type(str(tmp_path / "topic"))
    collector.publish(
        make_dataframe(spark, RESPONSE, [*successful, successful[0], *failed]), channel
    )

    received = [
        json.loads(payload)
        for payload in collect_sorted(channel.read(spark), "payload")
    ]
    assert {document.pop("timestamp") for document in received} == {
        "2024-06-10T04:05:06.070000"
    }
    without_nulls = [
        {name: value for name, value in body.items() if value is not None}
        for body in bodies
    ]
    assert sorted(received, key=len) == sorted(without_nulls, key=len)


def test_all_successful_sample_responses_round_trip(spark, sample_dir):
    published_df = publish_observations(spark, sample_dir).orderBy("response_id")
    parsed_df = published_df.selectExpr(
        "* EXCEPT (payload)", f"from_json(payload, '{to_ddl(DOCUMENT)}') AS body"
    )
    expected = connect_duckdb(sample_dir).sql(
        """SELECT DISTINCT response_id, body.id AS city_id, body.dt AS dt, body.name AS city_name, body,
               strftime(timezone('Asia/Ho_Chi_Minh', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS stamp
           FROM api_responses WHERE http_status < 400 AND body IS NOT NULL ORDER BY response_id"""
    )
    assert collect_records(parsed_df) == expected.to_arrow_table().to_pylist()


def test_publish_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "blocked").touch()
    with pytest.raises(Exception, match="blocked"):
        collector.publish(
            make_dataframe(spark, RESPONSE, [make_response(1, {"id": 1})]),
            MessageFolder(f"{tmp_path}/blocked/topic"),
        )


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    schema = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    positions = [
        (partition, offset) for offset in (0, 1, 2**40) for partition in (0, 1)
    ]
    messages_df = from_kafka_records(
        make_dataframe(
            spark, schema, (dict(zip(schema, position)) for position in positions)
        )
    )
    assert messages_df.dtypes == [*MESSAGE.items(), (BROKER_TIME, "bigint")]
    actual = collect_sorted(
        messages_df, "message_id", "topic_partition", "topic_offset"
    )
    assert [row[1:] for row in actual] == positions and len(
        {row[0] for row in actual}
    ) == len(positions)


def test_kafka_options_have_safe_overridable_defaults(spark):
    topic = KafkaTopic(
        "broker.invalid:9092", "weather", options={"failOnDataLoss": "true"}
    )
    read_options = topic.read_options(spark, topic.start)
    assert (
        read_options.items()
        >= {
            "subscribe": "weather",
            "startingOffsets": "latest",
            "failOnDataLoss": "true",
        }.items()
    )
    assert topic.write_options()["kafka.acks"] == "all"
