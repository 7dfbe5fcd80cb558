"""Vectorized parsing of JSON payloads that conform to the schema.

`from_json` creates a parser for every row. Arrow's JSON reader is much faster, but fails the whole batch on the first
error. A regex therefore selects the payloads that both parse identically, and the rest fall back to `from_json`.

The UDFs reference nothing else in this package, so it does not need to be installed on executors.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pj
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.schemas import SchemaSpec

_WHITESPACE = r"[ \t\r\n]*"
_CHAR_EXCLUDING = r'[^"\\\x00-\x1F\x80-\xFF{}]'.format
_UTF8_SEQUENCE = (
    r"(?:[\xC2-\xDF]|\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF])[\x80-\xBF]"
)
# The parsers disagree on escaped surrogates, a bare -0 and numeric overflow, so the patterns exclude those cases.
_ESCAPE = r'\\(?:["\\/bfnrt]|u(?:[0-9a-cefA-CEF][[:xdigit:]]|[dD][0-7])[[:xdigit:]]{2})'
_SCALARS = {
    "string": (pa.string(), f'"(?:{_CHAR_EXCLUDING("")}|{_UTF8_SEQUENCE}|{_ESCAPE})*"'),
    "int": (pa.int32(), r"0|-?[1-9]\d{0,8}"),
    "bigint": (pa.int64(), r"0|-?[1-9]\d{0,17}"),
    "double": (
        pa.float64(),
        r"0|-?(?:[1-9]\d{0,14}(?:\.\d{1,20})?|0\.\d{1,20})(?:[eE][+-]?\d\d?)?",
    ),
}
_ANY_SCALAR = f"true|false|null|{_SCALARS['string'][1]}|{_SCALARS['double'][1]}"
# A larger payload could contain a field name that exceeds the length limit of `from_json`.
_MAX_PAYLOAD_BYTES = 50_000
# If Arrow rejects a chunk (e.g. for a duplicate key or an extra comma), it is split and retried at the next size.
_CHUNK_SIZES = (2048, 128, 8)


def read_conforming(
    payload: str, shape: SchemaSpec, paths: Mapping[str, Sequence[str]]
) -> Column:
    """Extract `paths` into a struct if the payload is a single JSON object matching the schema `shape`.

    A null result means the payload was not parsed here; it may still be valid.
    A path through an array uses its first element, and a path that ends at an array returns its length.
    """
    arrow_type = _to_arrow_type(shape)
    conforms = _build_matcher(_value_pattern(shape, _any_value_pattern()))

    def parse_chunks(payloads: pa.Array, sizes: Sequence[int]) -> Iterator[pa.Array]:
        options = pj.ParseOptions(
            pa.schema(arrow_type),
            newlines_in_values=True,
            unexpected_field_behavior="ignore",
        )
        for start in range(0, len(payloads), sizes[0]):
            chunk = payloads.slice(start, sizes[0])
            text = pc.binary_join(
                pa.ListArray.from_arrays([0, len(chunk)], chunk),
                pa.scalar(b"\n", chunk.type),
            )
            reader = pa.BufferReader(text[0].as_buffer())
            try:
                table = pj.read_json(
                    reader,
                    pj.ReadOptions(use_threads=False, block_size=reader.size() + 1),
                    options,
                )
            except pa.ArrowInvalid:
                yield from (
                    parse_chunks(chunk, sizes[1:])
                    if sizes[1:]
                    else [pa.nulls(len(chunk), arrow_type)]
                )
            else:
                yield from table.to_struct_array().chunks

    def extract_path(values: pa.Array, path: Sequence[str]) -> pa.Array:
        for field_name in path:
            if pa.types.is_list(values.type):
                first_indices = pc.if_else(
                    pc.greater(values.value_lengths(), 0), values.offsets[:-1], None
                )
                values = values.values.take(first_indices)
            values = pc.struct_field(values, [field_name])
        return values.value_lengths() if pa.types.is_list(values.type) else values

    def flatten(documents: pa.Array) -> pa.Array:
        columns = [extract_path(documents, path) for path in paths.values()]
        return pa.StructArray.from_arrays(
            columns, list(paths), mask=documents.is_null()
        )

    def parse_batch(payloads: pa.Array) -> pa.Array:
        mask = conforms(payloads)
        documents = pa.chunked_array(
            parse_chunks(payloads.filter(mask), _CHUNK_SIZES), arrow_type
        ).combine_chunks()
        indices = pc.subtract(pc.cumulative_sum(mask.cast(pa.int64())), 1)
        return flatten(documents).take(pc.if_else(mask, indices, None))

    return F.arrow_udf(
        parse_batch, from_arrow_type(flatten(pa.nulls(0, arrow_type)).type)
    )(F.expr(f"binary({payload})"))


def has_integer_fields(payload: str, max_digits: Mapping[str, int]) -> Column:
    """Check that the payload is a single JSON object with both integer fields within their `max_digits` limits.

    `max_digits` must name exactly two fields. False negatives are possible, so only a true result is conclusive.
    """
    first, second = (
        _field_pattern(name, rf"0|[1-9]\d{{0,{limit - 1}}}")
        for name, limit in max_digits.items()
    )
    other = _field_pattern(_name_pattern_excluding(max_digits), _any_value_pattern())
    both_fields = f"{first},(?:{other},)*{second}|{second},(?:{other},)*{first}"
    matcher = _build_matcher(rf"\{{(?:{other},)*(?:{both_fields})(?:,{other})*\}}")
    return F.arrow_udf(matcher, "boolean")(F.expr(f"binary({payload})"))


def _build_matcher(value: str) -> Callable[[pa.Array], pa.Array]:
    def matches(payloads: pa.Array) -> pa.Array:
        is_full_match = pc.match_substring_regex(
            payloads, rf"\A{_WHITESPACE}{value}{_WHITESPACE}\z"
        )
        return pc.and_(
            is_full_match, pc.less(pc.binary_length(payloads), _MAX_PAYLOAD_BYTES)
        ).fill_null(False)

    return matches


def _to_arrow_type(shape: str | SchemaSpec | list[SchemaSpec]) -> pa.DataType:
    if isinstance(shape, str):
        return _SCALARS[shape][0]
    if isinstance(shape, list):
        return pa.list_(_to_arrow_type(shape[0]))
    return pa.struct({name: _to_arrow_type(spec) for name, spec in shape.items()})


def _value_pattern(
    shape: str | SchemaSpec | list[SchemaSpec], unknown_value: str = _ANY_SCALAR
) -> str:
    """Build a regex for a JSON value matching the schema `shape`.

    Object fields may be null, missing or in any order. Values of fields outside the schema must match `unknown_value`.
    """
    if isinstance(shape, str):
        return _SCALARS[shape][1]
    if isinstance(shape, list):
        return rf"\[{_comma_separated_pattern(_value_pattern(shape[0]))}\]"
    patterns = {
        name: f"null|{_value_pattern(spec)}" for name, spec in shape.items()
    } | {_name_pattern_excluding(shape): unknown_value}
    # Leave comma validation to the JSON reader, which keeps the regex much shorter.
    return rf"\{{(?:(?:{'|'.join(map(_field_pattern, patterns, patterns.values()))}),?)*{_WHITESPACE}\}}"


def _any_value_pattern() -> str:
    """Build a regex for a scalar, an object of scalars, or an array of either."""
    element = rf"{_ANY_SCALAR}|\{{{_comma_separated_pattern(_field_pattern(_CHAR_EXCLUDING('') + '*', _ANY_SCALAR))}\}}"
    return rf"{element}|\[{_comma_separated_pattern(element)}\]"


def _field_pattern(name: str, value: str) -> str:
    return f'{_WHITESPACE}"{name}"{_WHITESPACE}:{_WHITESPACE}(?:{value}){_WHITESPACE}'


def _comma_separated_pattern(element: str) -> str:
    return f"{_WHITESPACE}(?:(?:{element}){_WHITESPACE}(?:,{_WHITESPACE}(?:{element}){_WHITESPACE})*)?"


def _name_pattern_excluding(names: Collection[str]) -> str:
    """Build a regex for any field name except `names`, character by character since Arrow's regexes lack lookahead."""

    def build_mismatch_pattern(suffixes: Collection[str]) -> str:
        chars = sorted({s[0] for s in suffixes if s})
        branches = (
            char
            + build_mismatch_pattern([s[1:] for s in suffixes if s.startswith(char)])
            for char in chars
        )
        return f"(?:{'|'.join([_CHAR_EXCLUDING(''.join(chars)), *branches])})"

    prefixes = sorted(
        {name[:end] for name in names for end in range(len(name))} - set(names)
    )
    return f"(?:{'|'.join(prefixes)}|{build_mismatch_pattern(names)}{_CHAR_EXCLUDING('')}*)"
