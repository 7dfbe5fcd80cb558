"""Shared Spark helpers for document keys, materialization, skew joins and broadcast objects."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.operators.skew import is_broadcastable, get_shuffle_partitions
from skyledger.scratch import ScratchFolder
from skyledger.session import configured

T = TypeVar("T")

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1
# The columns produced by `doc_key`.
DOC_KEY_COLUMNS = ["doc", "variant"]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.expr("cast(coalesce(text, '') AS binary)")


def doc_key(*extra_cols: str) -> list[Column]:
    """Build non-null join keys: the id, and a hash of the text and `extra_cols` to distinguish rows sharing an id."""
    hash_inputs = ", ".join(
        [
            "coalesce(text, '')",
            *(f"isnull({column}), {column}" for column in extra_cols),
        ]
    )
    return alias_exprs(
        doc=f"coalesce(cast(doc_id AS bigint), {MAX_ID})",
        variant=f"xxhash64({hash_inputs})",
    )


def wrap_rows(rows: DataFrame, *temp_cols: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_cols`."""
    return rows.select(F.struct("*").alias("row"), *temp_cols)


def unwrap_rows(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Restore the columns nested in `row`, appending or replacing columns with `result_exprs`."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(columns | dict(zip(result_exprs, alias_exprs(**result_exprs)))).values()
    )


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, *extra_cols: str
) -> DataFrame:
    """Anti-join `docs` on `doc_key(*extra_cols)` to the materialized table `excluded`, broadcasting it if small."""
    keys = excluded.select(*DOC_KEY_COLUMNS)
    keys = F.broadcast(keys) if is_broadcastable(keys) else keys
    return unwrap_rows(
        wrap_rows(docs, *doc_key(*extra_cols)).join(keys, DOC_KEY_COLUMNS, "left_anti")
    )


def materialize(rows: DataFrame, scratch: ScratchFolder | None = None) -> DataFrame:
    """Materialize `rows` as a table in the shared scratch folder and clean up its upstream shuffle files."""
    spark = rows.sparkSession
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return (scratch or ScratchFolder(spark)).keep(rows)


def skew_join(
    rows: DataFrame, key_stats: DataFrame, join_keys: Sequence[str], salt_expr: str
) -> DataFrame:
    """Inner join to `key_stats`, a materialized table with one row per key and its count in `rows` as `n_rows`.

    Hot keys, which have more rows than an average shuffle partition, are salted using `salt_expr`.
    """
    total_rows = key_stats.agg(F.sum("n_rows")).first()[0] or 0
    rows_per_partition = total_rows // get_shuffle_partitions(rows) + 1
    n_salts_expr = f"ceil(n_rows / {rows_per_partition})"
    # There are fewer hot keys than shuffle partitions, so they are safe to broadcast.
    hot_keys = F.broadcast(
        key_stats.filter(f"n_rows > {rows_per_partition}").selectExpr(
            *join_keys, f"{n_salts_expr} AS splits"
        )
    )
    salted_rows = rows.join(hot_keys, list(join_keys), "left").selectExpr(
        *rows.columns, f"pmod(xxhash64({salt_expr}), coalesce(splits, 1)) AS salt"
    )
    replicated_stats = key_stats.selectExpr(
        "*", f"explode(sequence(0L, {n_salts_expr} - 1)) AS salt"
    )
    return salted_rows.join(replicated_stats, [*join_keys, "salt"]).drop("salt")


class WorkerSingleton(Generic[T]):
    """An object built once per Python worker by the broadcast factory `recipe` and cached across tasks.

    The caller must check that the data captured by the factory is small enough to broadcast.
    """

    def __init__(self, spark: SparkSession, recipe: Callable[[], T]):
        self._broadcast = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(recipe)}
        )

    def get(self) -> T:
        """Return this worker's instance, creating it on first use."""
        cache = self._broadcast.value
        if "made" not in cache:
            cache["made"] = pickle.loads(cache["recipe"])()
        return cache["made"]

    def __enter__(self) -> WorkerSingleton[T]:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._broadcast.destroy()
