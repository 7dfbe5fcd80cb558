"""Producer side of the topic: filter successful responses and serialize them as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import DEFAULT_ZONE, to_local_time
from skyledger.functions.columns import alias_exprs, quoted
from skyledger.sources.channels import Channel

IS_SUCCESSFUL = "(http_status < 400 AND body IS NOT NULL)"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def to_messages(
    responses: DataFrame, stamp_zone: str | None = DEFAULT_ZONE
) -> DataFrame:
    """Serialize successful responses as UTF-8 JSON for `Channel.send`, omitting null fields.

    If `stamp_zone` is set, add a "timestamp" field with the fetch time in that time zone. Messages are keyed by
    city and observation time, which keeps duplicates in order while spreading a high-volume city across all partitions.
    """
    document = "body"
    if stamp_zone:
        timestamp = f"date_format({to_local_time('fetched_at', stamp_zone)}, {quoted(_TIMESTAMP_FORMAT)})"
        document = f"struct(body.*, {timestamp} AS `timestamp`)"
    return responses.filter(IS_SUCCESSFUL).select(
        "response_id",
        "fetched_at",
        *alias_exprs(
            key="binary(concat_ws('@', string(body.id), string(body.dt)))",
            payload=f"binary(to_json({document}, map('ignoreNullFields', 'true')))",
        ),
    )


def publish(responses: DataFrame, channel: Channel, zone: str = DEFAULT_ZONE) -> None:
    """Publish one timestamped message per successful response, dropping duplicates."""
    channel.send(to_messages(responses, zone).distinct())


def publish_raw(responses: DataFrame, channel: Channel) -> None:
    """Publish the body of every successful response without adding a timestamp or deduplicating."""
    channel.send(to_messages(responses, stamp_zone=None))
