"""Health metrics for the collector and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import DEFAULT_ZONE, hour_start
from skyledger.functions.columns import alias_exprs, all_not_null
from skyledger.ingest.collector import IS_SUCCESSFUL
from skyledger.ingest.messages import parse_valid_messages
from skyledger.ingest.observations import from_messages
from skyledger.lake.readings import CITY_DAY
from skyledger.operators.dedup import first_per_key
from skyledger.operators.ranks import percentile, rank_values
from skyledger.operators.sequences import with_previous
from skyledger.operators.skew import join_dimension
from skyledger.schemas import OBSERVATION_KEY
from skyledger.scratch import materialize
from skyledger.streaming.running import WATERMARK_SECONDS

_OFFSETS_PER_BLOCK = 2**18
_DELAY_BAND_MS = 10_000


def compute_poll_reliability(sites: DataFrame, responses: DataFrame) -> DataFrame:
    """Count poll failures and successful retries per site, including sites missing from the site list."""
    poll_stats = (
        responses.filter("site_name IS NOT NULL")
        .selectExpr(
            "response_id",
            "site_name",
            "fetched_at",
            "attempt",
            "http_status",
            f"{IS_SUCCESSFUL} IS TRUE AS ok",
        )
        .distinct()
        .groupBy("site_name")
        .agg(
            *alias_exprs(
                polls="count_if(attempt = 1)",
                failed_polls="count_if(attempt = 1 AND NOT ok)",
                retries="count_if(attempt > 1)",
                successful_retries="count_if(attempt > 1 AND ok)",
                rate_limited="count_if(http_status = 429)",
                last_success_at="max(fetched_at) FILTER (WHERE ok)",
            )
        )
    )
    listed_sites = (
        sites.filter("site_name IS NOT NULL")
        .groupBy("site_name")
        .agg(*alias_exprs(listed="true"))
    )
    return listed_sites.join(poll_stats, "site_name", "full").fillna(0).fillna(False)


def resolve_site_cities(responses: DataFrame) -> DataFrame:
    """Map sites to the cities the API returns. Per city, all but the site with the most responses are flagged redundant."""
    site_cities = materialize(
        responses.filter(f"{IS_SUCCESSFUL} AND {all_not_null('site_name', 'body.id')}")
        .groupBy("site_name", *alias_exprs(city_id="body.id"))
        .agg(
            *alias_exprs(
                responses="count(DISTINCT response_id)",
                first_fetched_at="min(fetched_at)",
                last_fetched_at="max(fetched_at)",
            )
        )
    )
    # Site names have no length limit, so hash them to keep this side safe to broadcast.
    city_stats = site_cities.groupBy("city_id").agg(
        *alias_exprs(
            sites_of_city="count(*)",
            main_site="sha2(min_by(site_name, struct(-responses, site_name)), 256)",
        )
    )
    return join_dimension(
        site_cities, city_stats, ["city_id"], "site_name", "inner"
    ).selectExpr(
        *site_cities.columns,
        "sites_of_city",
        "sha2(site_name, 256) <> main_site AS redundant",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, which indicate silent message loss."""
    offsets = first_per_key(
        messages.drop("payload"), ["topic_partition", "topic_offset"], "message_id"
    )
    lagged_offsets = with_previous(
        offsets.drop("message_id"),
        ["topic_partition"],
        "topic_offset",
        block=f"topic_offset DIV {_OFFSETS_PER_BLOCK}",
        offset_before="topic_offset",
        received_before="received_at",
    )
    return lagged_offsets.filter("topic_offset > offset_before + 1").selectExpr(
        "topic_partition",
        "offset_before + 1 AS first_missing",
        "topic_offset - 1 AS last_missing",
        "topic_offset - offset_before - 1 AS lost_messages",
        "received_before",
        "received_at AS received_after",
    )


def summarise_duplicate_polls(messages: DataFrame) -> DataFrame:
    """Return the duplicate message rate and the number of observations with conflicting temperatures per city."""
    return (
        parse_valid_messages(messages, "main")
        .groupBy(
            "city_id",
            "dt",
            "main_temp",
            *alias_exprs(digest="unhex(sha2(payload, 256))"),
        )
        .agg(*alias_exprs(messages="count(*)"))
        .groupBy("city_id", "dt")
        .agg(
            *alias_exprs(
                messages="sum(messages)",
                payloads="count(*)",
                revised="min(main_temp) < max(main_temp)",
            )
        )
        .groupBy("city_id")
        .agg(
            *alias_exprs(
                messages="sum(messages)",
                observations="count(*)",
                exact_resends="sum(messages - payloads)",
                revised_observations="count_if(revised)",
                repeat_share="(sum(messages) - count(*)) / sum(messages)",
            )
        )
    )


def compute_first_arrival_delays(messages: DataFrame) -> DataFrame:
    """Return each observation's first arrival time and its delay from event time in milliseconds."""
    delay = "try_subtract(unix_millis(min(received_at)), try_multiply(dt, 1000))"
    return (
        parse_valid_messages(messages)
        .groupBy("city_id", "dt")
        .agg(*alias_exprs(arrived_at="min(received_at)", delay_ms=delay))
    )


def summarise_delay_by_hour(
    messages: DataFrame, watermark_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compute exact percentiles of first-arrival delay per hour, and count the delays that exceed the watermark."""
    delays = compute_first_arrival_delays(messages).filter("delay_ms IS NOT NULL")
    hourly_delays = delays.select(
        "delay_ms", *alias_exprs(hour_start=hour_start("arrived_at"))
    )
    return (
        rank_values(
            hourly_delays,
            ["hour_start"],
            "delay_ms",
            band=f"delay_ms DIV {_DELAY_BAND_MS}",
        )
        .groupBy("hour_start")
        .agg(
            *alias_exprs(
                observations="sum(copies)",
                **{
                    f"p{percent}_delay_ms": percentile("delay_ms", percent)
                    for percent in (50, 95, 99)
                },
                max_delay_ms="max(delay_ms)",
                beyond_watermark=f"sum(if(delay_ms > {watermark_seconds * 1000}, copies, 0))",
                ahead_of_clock="sum(if(delay_ms < 0, copies, 0))",
            )
        )
    )


def compute_zero_fill_bias(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compare temperature and humidity statistics per city and day with nulls zero-filled and with nulls ignored."""
    measure_aliases = {
        "temperature_celsius": "temperature",
        "humidity_percent": "humidity",
    }
    unfilled = from_messages(
        messages, zone, [*OBSERVATION_KEY, "local_date", *measure_aliases]
    ).withColumnsRenamed(measure_aliases)
    return (
        first_per_key(unfilled, OBSERVATION_KEY, "message_id")
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                observations="count(*)",
                missing_temperatures="count_if(temperature IS NULL)",
                missing_humidities="count_if(humidity IS NULL)",
                filled_avg_temperature="avg(coalesce(temperature, 0))",
                filled_min_temperature="min(coalesce(temperature, 0))",
                filled_avg_humidity="avg(coalesce(humidity, 0))",
                true_avg_temperature="avg(temperature)",
                true_min_temperature="min(temperature)",
                true_avg_humidity="avg(humidity)",
            )
        )
    )
