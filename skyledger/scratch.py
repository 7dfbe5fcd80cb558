"""Scratch storage in the cluster's shared folder, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local
from skyledger.sources.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


class ScratchFolder:
    """A temporary folder for intermediate tables.

    It is deleted at the end of a `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, new_scratch_path(spark, "scratch"))
        self._folder.create()
        self._folder.remove_on_exit()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage."""
        path = f"{self._folder.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table that is kept until the application exits."""
    return ScratchFolder(df.sparkSession).keep(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitions and the row order within them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
