"""Load the warehouse from streaming sources."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.sizing import in_small_tasks, get_small_split_settings
from skyledger.scratch import ScratchFolder
from skyledger.sources.lake import LakeStream, read_lake
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.running import StreamSettings
from skyledger.streaming.to_lake import run_lake_job
from skyledger.warehouse.load import Loader, first_load
from skyledger.warehouse.store import Warehouse


def start_warehouse_stream(
    lake: LakeStream,
    warehouse: Warehouse,
    quarantine: Quarantine,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that loads new cities, then new facts, from each micro-batch of lake rows.

    A new city is valid only from the row that inserts it, so the result is independent of batch boundaries.
    Those rows are recorded alongside the checkpoint before the cities are written: a replayed batch finds
    that the cities already exist, but must handle their earlier rows as it did on the first attempt.
    """
    spark = warehouse.spark
    schema = {"city_id": "bigint", "first_seen": "bigint", "fits": "boolean"}
    unknown_cities_table = VersionedTable(
        spark, settings.checkpoint_of("unknown_cities"), schema
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = lake.rows_of(batch)
        with in_small_tasks(rows), ScratchFolder(rows.sparkSession) as scratch:
            loader = Loader(warehouse, quarantine, scratch)
            unknown_cities, days, _ = loader.inspect(rows)
            unknown_cities_table.replace(unknown_cities, batch_id)
            if not unknown_cities.isEmpty():
                loader.add_cities(unknown_cities)
            validation = loader.screen(
                rows, unknown_cities_table.read(), until="if(fits, first_seen, NULL)"
            )
            loader.add_facts(loader.accept(validation, days))
        unknown_cities_table.tidy()
        warehouse.tidy()

    return settings.start(
        spark,
        "warehouse",
        lake.arrivals.writeStream.foreachBatch(load_batch),
        get_small_split_settings(spark),
    )


def messages_to_warehouse(
    messages: DataFrame,
    lake_path: str,
    warehouse: Warehouse,
    quarantine: Quarantine,
    settings: StreamSettings,
) -> None:
    """Ingest all available messages into the lake, then load the entire lake into the warehouse.

    Each city is stored with the attributes of its earliest observation.
    """
    run_lake_job(messages, lake_path, quarantine, replace(settings, trigger=None))
    with ScratchFolder(warehouse.spark) as scratch:
        # Materialise the lake: the load scans it twice, and it has a small file per city and day.
        lake = scratch.keep(read_lake(warehouse.spark, lake_path))
        first_load(lake, warehouse, quarantine, city_order="observed_at")
