"""Parse JSON payloads into one typed column per schema field.

A payload must be exactly one UTF-8 JSON object. A field that is missing, non-finite or of the wrong type
becomes null without affecting the others. `from_json` alone is more lenient: it ignores trailing text and
coerces arrays and objects into string fields. The extra checks here reparse a payload only when the first
pass indicates a possible problem. Payloads that clearly conform to the schema skip these checks and are
parsed in batches instead.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import finite_or_null
from skyledger.ingest.conforming import read_conforming
from skyledger.schemas import DOCUMENT, WEATHER_ENTRY, SchemaSpec, to_ddl

_PAYLOAD_TEXT = "try_validate_utf8(string(payload))"
_NUMBERS_QUOTED = rf"""regexp_replace({_PAYLOAD_TEXT}, r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*)', '"$1$2"')"""
_COLUMN_NAMES = {"id": "city_id", "name": "city_name", "timezone": "timezone_seconds"}
# A random field name, so producers cannot forge it.
_SENTINEL = f"seal_{uuid4().hex[:16]}"
_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'trouble')"
)


class _Field(NamedTuple):
    path: tuple[str, ...]
    type: str

    @property
    def column(self) -> str:
        flat_name = "_".join(self.path)
        return _COLUMN_NAMES.get(flat_name, flat_name)

    def within(self, document: str, weather: str | None = None) -> str:
        """Build an expression that extracts this field. Weather fields come from the array's first element."""
        if self.path[0] == "weather":
            return f"get({weather or f'{document}.weather'}, 0).{self.path[1]}"
        value = ".".join([document, *(f"`{name}`" for name in self.path)])
        return finite_or_null(value) if self.type == "double" else value


def parse(
    messages: DataFrame, field_names: Collection[str] = tuple(DOCUMENT)
) -> DataFrame:
    """Parse the `payload` column, adding is_object and the columns for the top-level `field_names`.

    The parser skips all other fields, which is cheaper than reading them.
    """
    schema = {name: spec for name, spec in DOCUMENT.items() if name in field_names}
    weather = "coalesce(parsed.document.weather, parsed.entries)"
    columns, paths = {}, {}
    for field in _fields(schema):
        if field.path[0] == "weather":
            columns["weather_entries"], paths["weather_entries"] = (
                f"array_size({weather})",
                ("weather",),
            )
        value = field.within("parsed.document", weather)
        columns[field.column] = (
            _string_or_null(field, value) if field.type == "string" else value
        )
        paths[field.column] = field.path
    fields = ", ".join(f"{value} AS {name}" for name, value in columns.items())
    fallback = (
        f"transform({_parse_complete_documents(schema)}, parsed -> struct({fields}))"
    )
    return (
        messages.select(
            "*", read_conforming("payload", schema, paths).alias("_conforming")
        )
        # The generator blocks predicate pushdown, which would duplicate the parsing expression in every filter.
        .selectExpr(
            "*",
            f"explode_outer(if(_conforming IS NULL, {fallback}, array(_conforming))) AS _fields",
        ).select(
            *messages.columns,
            *alias_exprs(is_object="_fields IS NOT NULL"),
            "_fields.*",
        )
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten the already typed `body` struct into the same field columns that `parse` adds."""
    return responses.select(
        "*",
        *alias_exprs(
            **{field.column: field.within("body") for field in _fields(DOCUMENT)}
        ),
    )


def list_field_paths() -> list[str]:
    """Return the dotted paths of the document's fields, without descending into arrays."""
    structs = [
        (parent, spec) for parent, spec in DOCUMENT.items() if isinstance(spec, dict)
    ]
    return [
        *DOCUMENT,
        *(f"{parent}.{name}" for parent, spec in structs for name in spec),
    ]


def from_json(text: str, shape: str | SchemaSpec) -> str:
    """Parse standard JSON, also allowing the unquoted token NaN."""
    return f"from_json({text}, '{to_ddl(shape)}', {_JSON_OPTIONS})"


def _parse_complete_documents(shape: SchemaSpec) -> str:
    """Parse the payload into a single-element array, or an empty array if it is not exactly one JSON object.

    The element holds `document`, plus fallback `entries` for a weather array that failed to parse.
    """
    # Wrap the payload in an array. The sentinel is the second element only if the payload is one complete value.
    # A payload that closes the array early can neither forge the sentinel nor reopen the array.
    wrapped_json = (
        f"""concat('{{"{_SENTINEL}":[', {_PAYLOAD_TEXT}, ',{{"{_SENTINEL}":1}}]}}')"""
    )
    envelope = from_json(
        wrapped_json, {_SENTINEL: [{**shape, _SENTINEL: "int"}], "trouble": "string"}
    )
    # A type mismatch can mask a later syntax error, so reparse with only the sentinel field to detect it.
    sentinel_only = from_json(wrapped_json, {_SENTINEL: [{_SENTINEL: "int"}]})
    sentinels = f"if(frame.trouble IS NULL, frame.{_SENTINEL}.{_SENTINEL}, {sentinel_only}.{_SENTINEL}.{_SENTINEL})"
    valid = f"filter(array({envelope}), frame -> get({sentinels}, 1) = 1 AND get(frame.{_SENTINEL}, 0) IS NOT NULL)"

    fields = [f"get(frame.{_SENTINEL}, 0) AS document"]
    if "weather" in shape:
        # A single non-object element makes the whole typed array null, so fall back to parsing each element.
        entries = f"{from_json(_PAYLOAD_TEXT, {'weather': 'array<variant>'})}.weather"
        parsed_entries = f"transform({entries}, entry -> {from_json('to_json(entry)', WEATHER_ENTRY)})"
        fields.append(f"if(frame.trouble IS NULL, NULL, {parsed_entries}) AS entries")
    return f"transform({valid}, frame -> struct({', '.join(fields)}))"


def _fields(shape: SchemaSpec) -> Iterator[_Field]:
    for name, spec in shape.items():
        if isinstance(spec, str):
            yield _Field((name,), spec)
        else:
            children = spec[0] if isinstance(spec, list) else spec
            yield from (
                _Field((name, child_name), type_)
                for child_name, type_ in children.items()
            )


def _string_or_null(field: _Field, value: str) -> str:
    """Return a string field's value, or null if the parser coerced it from an array, object, boolean or NaN.

    Numbers keep their original formatting, whereas the parser would turn 1.50 into 1.5.
    """

    def reparse_field(text: str, type_: str) -> str:
        schema: SchemaSpec = {field.path[-1]: type_}
        if len(field.path) > 1:
            schema = {field.path[0]: [schema] if field.path[0] == "weather" else schema}
        return field.within(from_json(text, schema))

    return f"""CASE
        WHEN substr({value}, 1, 1) IN ('[', '{{', '"') OR {value} IN ('true', 'false')
            THEN if(schema_of_variant({reparse_field(_PAYLOAD_TEXT, "variant")}) <> 'STRING', NULL, {value})
        WHEN contains({value}, '.') AND {value} RLIKE '^-?[0-9]+[.]' THEN {reparse_field(_NUMBERS_QUOTED, "string")}
        ELSE {value}
    END"""
