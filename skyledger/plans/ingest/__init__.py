"""Plans for ingesting sites, API responses and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.ingest import collector, documents, messages, sites
from skyledger.plans.workspace import Workspace
from skyledger.schemas import OBSERVATION
from skyledger.sources.channels import MessageFolder
from skyledger.sources.tables import DataFolder


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site dimension with typed coordinates, flagging entries that cannot be polled.

    The site list is maintained manually, so it is validated before a collector uses it. Duplicates are merged and
    counted, and each entry gets a status of ok, no_name, bad_number, out_of_range or conflict.
    """
    return sites.build_site_dimension(DataFolder(spark, data_dir).sites())


def publish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each successful response as a timestamped JSON message, and read the messages back.

    Runs the collector's final step against a directory instead of a broker. Failed requests are skipped. The city,
    time, name and timestamp are parsed from the written messages to verify that consumers can read them.
    """
    topic = MessageFolder(Workspace(spark, "publish").output)
    collector.publish(DataFolder(spark, data_dir).responses(), topic)
    parse_expr = documents.from_json(
        "payload",
        {"id": "bigint", "dt": "bigint", "name": "string", "timestamp": "string"},
    )
    return (
        topic.scan(spark)
        .selectExpr("message_id AS response_id", "string(payload) AS payload")
        .selectExpr(
            "*", f"inline(array({parse_expr})) AS (city_id, dt, city_name, stamp)"
        )
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into typed columns using the declared schema. Malformed messages are kept with null fields.

    Values keep their source units (Kelvin and epoch seconds), which helps when debugging a suspect lake row. The
    weather array is reduced to its length and first element.
    """
    return documents.parse(
        DataFolder(spark, data_dir).messages().select("message_id", "payload")
    ).drop("payload")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason.

    These would otherwise reach the lake as rows with no city or time. Raw payloads are kept in the quarantine for
    inspection and replay; the result includes only their size.
    """
    quarantine = Workspace(spark, "quarantine").quarantine
    quarantine.add(
        "messages",
        messages.get_invalid_messages(DataFolder(spark, data_dir).messages()),
    )
    return quarantine.read(spark, "messages").selectExpr(
        "* EXCEPT (payload)", "length(payload) AS payload_bytes"
    )
