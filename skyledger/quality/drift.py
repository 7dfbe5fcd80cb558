"""Schema drift detection: profile the fields and JSON types in messages, including those the declared schema drops."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs, quoted
from skyledger.ingest.documents import list_field_paths, from_json, parse

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Keep keys and punctuation, and strip digits and the contents of string values. Each key, string and digit sequence
# is marked with a control character, which cannot appear unescaped in valid JSON.
_PAYLOAD_TEMPLATE = rf"""
    regexp_replace(
        string(payload), r'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}"|-?[0-9]++', concat('$1$2$2', char(1))
    )"""
# Build an example message from the template, with empty string values and 0 for each digit sequence.
_EXAMPLE_JSON = """replace(replace(replace(skeleton, '"' || char(1), '"'), ':' || char(1), ':'), char(1), '0')"""
# Prefix every JSON string with "s" to distinguish the string "1" from the number 1 after parsing.
_TAGGED_EXAMPLE_JSON = (
    rf"""regexp_replace({_EXAMPLE_JSON}, r'"({_STRING_BODY})"', '"s$1"')"""
)
_JSON_TYPE = """
    CASE
        WHEN {0} IS NULL THEN 'null'
        WHEN startswith({0}, 's') THEN 'string'
        WHEN startswith({0}, '{{') THEN 'object'
        WHEN startswith({0}, '[') THEN 'array'
        WHEN {0} IN ('true', 'false') THEN 'boolean'
        WHEN {0} RLIKE '^-?[0-9]+$' THEN 'integer'
        ELSE 'float'
    END"""


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count, arrival time range and declared flag per field path (up to two levels) and JSON type.

    Messages that differ only in their values share a template, so fields are extracted from one example per template.
    The example is rebuilt from the template, because keeping a payload per group would make Spark sort all messages.
    """
    templates = (
        parse(messages, ["id"])
        .filter("is_object")
        .groupBy(*alias_exprs(skeleton=_PAYLOAD_TEMPLATE))
        .agg(
            *alias_exprs(
                messages="count(*)", first="min(received_at)", last="max(received_at)"
            )
        )
    )
    outer_path = "substr(top.key, 2)"
    inner_path = f"concat({outer_path}, '.', substr(sub.key, 2))"
    inner_fields = f"transform({_members('top.value')}, sub -> {_field_struct(inner_path, 'sub.value')})"
    fields = f"array_prepend(coalesce({inner_fields}, array()), {_field_struct(outer_path, 'top.value')})"
    all_fields = (
        f"flatten(transform({_members(_TAGGED_EXAMPLE_JSON)}, top -> {fields}))"
    )
    return (
        templates.selectExpr(
            "messages", "first", "last", f"inline(array_distinct({all_fields}))"
        )
        .groupBy("field_path", "json_type")
        .agg(
            *alias_exprs(
                messages="sum(messages)",
                first_received_at="min(first)",
                last_received_at="max(last)",
                declared=f"field_path IN ({', '.join(map(quoted, list_field_paths()))})",
            )
        )
    )


def _members(json_object: str) -> str:
    return f"map_entries({from_json(json_object, 'map<string, string>')})"


def _field_struct(path: str, value: str) -> str:
    return (
        f"named_struct('field_path', {path}, 'json_type', {_JSON_TYPE.format(value)})"
    )
