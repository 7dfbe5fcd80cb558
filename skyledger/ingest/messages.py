"""Validate messages and identify those to quarantine.

A message is valid if its payload is a JSON object with an integer id and dt. Nothing else is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import epoch_to_timestamp
from skyledger.functions.columns import alias_exprs, all_not_null
from skyledger.ingest.conforming import has_integer_fields
from skyledger.ingest.documents import parse
from skyledger.schemas import BROKER_TIME

_KEY_FIELDS = ("id", "dt")
# Within these digit limits, id always fits in a bigint and dt is always in the supported date range.
_SAFE_DIGITS = {"id": 18, "dt": 11}
_INVALID_REASON = r"""
    CASE
        WHEN NOT is_object
            THEN if(payload IS NULL OR string(payload) RLIKE r'\A[ \t\r\n]*\z', 'empty', 'malformed')
        WHEN city_id IS NULL THEN 'no_city_id'
        WHEN dt IS NULL THEN 'no_time'
    END"""
_QUARANTINE_REASON = f"coalesce({_INVALID_REASON}, if({epoch_to_timestamp('dt')} IS NULL, 'time_out_of_range', NULL))"


def parse_valid_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the valid messages, with city_id, dt and the columns for the given top-level document fields."""
    return parse(messages, (*_KEY_FIELDS, *fields)).filter(
        all_not_null("city_id", "dt")
    )


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort messages, or rows derived from them, in arrival order."""
    return [BROKER_TIME, "message_id"] if BROKER_TIME in df.columns else ["message_id"]


def arrival_order(df: DataFrame) -> str:
    """Combine the arrival columns into a single sort key, with the earliest arrival first."""
    return (
        f"struct({BROKER_TIME}, message_id)"
        if BROKER_TIME in df.columns
        else "message_id"
    )


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the invalid messages unchanged, with a reason column: empty, malformed, no_city_id or no_time."""
    return _filter_rejected(messages, _INVALID_REASON)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be written to the lake because they are invalid or dt is out of range."""
    return _filter_rejected(messages, _QUARANTINE_REASON)


def validate_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse messages as `parse_valid_messages` does, but keep every row and set a reason on rejected ones."""
    return parse(messages, (*_KEY_FIELDS, *fields)).select(
        "*", *alias_exprs(reason=_QUARANTINE_REASON)
    )


def _filter_rejected(messages: DataFrame, reason_expr: str) -> DataFrame:
    candidates_df = messages.filter(~has_integer_fields("payload", _SAFE_DIGITS))
    validated_df = parse(candidates_df, _KEY_FIELDS).select(
        *messages.columns, *alias_exprs(reason=reason_expr)
    )
    return validated_df.filter("reason IS NOT NULL")
