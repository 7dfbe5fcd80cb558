"""The data lake: Parquet partitioned by local_date and optionally by city_name.

Each file name includes its commit number, and readers load only committed files, so partial writes and untracked
files add no rows. Lakes produced by other writers are read in place, using the streaming file sink's metadata log
if there is one and reading all files otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DateRange
from skyledger.operators.skew import rebalance
from skyledger.schemas import LAKE_ROW, SchemaSpec, to_ddl
from skyledger.session import configured
from skyledger.sources.channels import stream_parquet
from skyledger.sources.commits import CommitLog, create_commit_log_writer
from skyledger.sources.files import Folder
from skyledger.sources.sink_log import SINK_LOG, committed_files
from skyledger.sources.small_files import (
    NULL_FOLDER,
    folder_value,
    list_files,
    read_files,
    write_files,
)

BY_DATE = ("local_date",)
BY_DATE_AND_CITY = ("local_date", "city_name")

# Marker file for a lake with files that predate its commit log. Those files remain visible as commit 0.
_HAS_OLDER_FILES = "_older_files"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_FILE_NAME_PATTERN = r"^write(\d+)-\d+-[\p{XDigit}-]{36}\.c\d+(\.(snappy|gz|zstd|lz4\w*|lzo|br))?\.parquet$"

# Columns present in only some lakes. The hourly lake has message_id instead of row_id.
_FALLBACK_COLUMNS: SchemaSpec = {"exact_city_name": "string", "message_id": "bigint"}
# Lakes partitioned by `date=` use these column names and have no row ids. The derived ids order rows by file
# modification time in seconds, then by a hash of the file path and row index.
_COLUMN_ALIASES = {"local_date": "date", "observed_at": "timestamp"}
_ROW_ID_FROM_FILE = (
    "shiftleft(unix_seconds(_metadata.file_modification_time), 30)"
    " + pmod(xxhash64(_metadata.file_path, _metadata.row_index), shiftleft(1L, 30))"
)

# File systems limit folder names to 255 bytes, and Spark percent-encodes each special character as three bytes.
_IS_VALID_PARTITION_NAME = (
    r"octet_length(regexp_replace(city_name, r'[\p{Punct}\p{Cntrl}]', '%XX')) <= 240"
    f" AND city_name NOT IN ('', '{NULL_FOLDER}') AND NOT contains(city_name, char(0))"
)


class LakeStream(NamedTuple):
    """A stream, `arrivals`, and a function, `rows_of`, that maps a micro-batch to lake rows (identity by default)."""

    arrivals: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


def write_lake(rows: DataFrame, path: str, layout: tuple[str, ...] = BY_DATE) -> None:
    """Rebalance and append rows, producing few files per partition. Large partitions still use multiple tasks."""
    write_prepartitioned(rebalance(rows, *layout), path, layout)


def write_prepartitioned(
    rows: DataFrame,
    path: str,
    layout: tuple[str, ...],
    rows_per_file: int = 0,
    announce: Callable[[int], None] = lambda commit_number: None,
) -> None:
    """Append and commit rows without repartitioning. `announce` is called with the commit number before writing.

    A city name that is not a valid partition value is replaced by its MD5 hash and preserved in exact_city_name.
    """
    if "city_name" in layout:
        rows = rows.selectExpr(
            "* EXCEPT (city_name)",
            f"if({_IS_VALID_PARTITION_NAME}, NULL, city_name) AS exact_city_name",
            f"if({_IS_VALID_PARTITION_NAME}, city_name, md5(city_name)) AS city_name",
        )
    root = Folder(rows.sparkSession, path)
    commit_log = CommitLog(rows.sparkSession, path)
    if not commit_log.exists() and root.holds_any("local_date="):
        root.write_text(_HAS_OLDER_FILES, "", overwrite=True)
    commit_number = commit_log.begin()
    announce(commit_number)
    if layout == BY_DATE_AND_CITY and root.is_mounted() and not rows_per_file:
        write_files(rows, path, layout, f"write{commit_number}").write.format(
            "noop"
        ).mode("append").save()
    else:
        writer = create_commit_log_writer(rows).option(
            "mapreduce.output.basename", f"write{commit_number}"
        )
        writer.option("maxRecordsPerFile", rows_per_file).partitionBy(*layout).parquet(
            path
        )
    commit_log.commit(commit_number)


def require_unused_paths(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any of the paths for a new lake already exists."""
    for path in paths:
        if Folder(spark, path).exists():
            raise FileExistsError(f"{path} already exists")


def append_observations(
    rows: DataFrame, path: str, layout: tuple[str, ...], attempts: Folder
) -> bool:
    """Append deduplicated rows exactly once, skipping the write if an attempt recorded in `attempts` has committed.

    Returns whether the rows were written. Does not rely on adaptive query execution, which stateful streams lack.
    Skew is bounded: a city has at most one observation per second, so one city-day always fits in a single task.
    """
    if any(
        int(number) in CommitLog(rows.sparkSession, path).committed()
        for number in attempts.names("")
    ):
        return False
    output_df = (
        rows.repartition("local_date", "city_id") if "city_name" in layout else rows
    )
    write_prepartitioned(
        output_df,
        path,
        layout,
        announce=lambda number: attempts.write_text(str(number), ""),
    )
    return True


def read_lake(
    spark: SparkSession,
    path: str,
    days: DateRange | None = None,
    shape: SchemaSpec = LAKE_ROW,
) -> DataFrame:
    """Read the committed rows of a lake in any layout. If `days` is given, other dates are pruned before listing."""
    commit_log = CommitLog(spark, path)
    return _read(
        spark,
        path,
        days,
        shape,
        commit_log.committed().hold if commit_log.exists() else None,
    )


def stream_lake(spark: SparkSession, path: str) -> LakeStream:
    """Stream the rows of a lake as they are committed."""
    root = Folder(spark, path)
    commit_log = CommitLog(spark, path)
    if commit_log.committed().last:

        def read_committed_rows(commits: DataFrame) -> DataFrame:
            commit_numbers = [row.number for row in commits.collect()]
            snapshot = commit_log.committed()
            # Files that predate the commit log are emitted with its first commit.
            if commit_numbers and not any(
                number in snapshot for number in range(1, min(commit_numbers))
            ):
                commit_numbers.append(0)
            in_list = ", ".join(map(str, commit_numbers)) or "NULL"
            return _read(
                commits.sparkSession,
                path,
                None,
                LAKE_ROW,
                lambda expr: f"{expr} IN ({in_list})",
            )

        return LakeStream(commit_log.stream(), read_committed_rows)
    # Spark discovers partition columns only once, when the stream is defined.
    aliases = _detect_column_aliases(root)
    if commit_log.exists() or not root.holds_any(
        f"{aliases.get('local_date', 'local_date')}="
    ):
        raise ValueError(f"{path} holds no date folder yet")
    return LakeStream(
        _project_to_schema(
            stream_parquet(spark, path, _get_storage_schema(LAKE_ROW, aliases)),
            LAKE_ROW,
            aliases,
        )
    )


def detect_layout(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Return the lake's partition columns, which every append must match, or None if the lake is empty."""
    root = Folder(spark, path)
    if root.holds(SINK_LOG):
        raise ValueError(
            f"{path} belongs to a streaming file sink, whose log would hide appended rows from readers"
        )
    if _detect_column_aliases(root):
        raise ValueError(
            f"{path} has other folder and column names, and can only be read"
        )
    # Skip empty partitions, which a failed write may have left behind.
    for partition in root.names("local_date="):
        if root.holds_any(f"{partition}/[!._]"):
            return (
                BY_DATE_AND_CITY
                if root.holds_any(f"{partition}/city_name=")
                else BY_DATE
            )
    return None


def _read(
    spark: SparkSession,
    path: str,
    days: DateRange | None,
    shape: SchemaSpec,
    is_wanted: Callable[[str], str] | None,
) -> DataFrame:
    """Read a lake. `is_wanted` builds a SQL predicate on the commit number, which prunes files before any is opened."""
    root = Folder(spark, path)
    aliases = _detect_column_aliases(root)
    storage_schema = _get_storage_schema(shape, aliases)
    date_col = aliases.get("local_date", "local_date")
    # For a lake written by a streaming file sink, only the metadata log at its root identifies the committed files.
    has_sink_log = root.holds(SINK_LOG)
    date_partitions = [] if has_sink_log else root.names(f"{date_col}=")
    selected_partitions = [
        name
        for name in date_partitions
        if not days or _is_partition_in_days(name, days)
    ]

    def filter_by_commit(df: DataFrame, file_name_expr: str) -> DataFrame:
        if not is_wanted:
            return df
        commit_number = f"try_cast(regexp_extract({file_name_expr}, r'{_FILE_NAME_PATTERN}') AS bigint)"
        fallback = (
            f"if(startswith({file_name_expr}, 'write'), NULL, 0)"
            if root.holds(_HAS_OLDER_FILES)
            else "NULL"
        )
        return df.filter(is_wanted(f"coalesce({commit_number}, {fallback})"))

    if (has_sink_log or is_wanted) and _has_small_files(
        root, [f"{date_col}=*"] if has_sink_log else selected_partitions
    ):
        if has_sink_log:
            files = committed_files(spark, path)
            files = (
                files.filter(days.hold(folder_value("local_path", date_col, "date")))
                if days
                else files
            )
        else:
            files = list_files(spark, path, selected_partitions)
        df = read_files(
            filter_by_commit(files, "substring_index(local_path, '/', -1)"),
            storage_schema,
            (date_col, "city_name"),
        )
    else:
        reader = spark.read.schema(to_ddl(storage_schema))
        # By default Spark launches one listing task per folder, which costs far more than the listing itself.
        with configured(
            spark,
            {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
        ):
            if days and date_partitions:
                df = reader.option("basePath", path).parquet(
                    *(f"{root.path}/{name}" for name in selected_partitions)
                )
            else:
                df = reader.parquet(path)
        df = filter_by_commit(df, "_metadata.file_name")
    df = _project_to_schema(df, shape, aliases)
    return df.filter(days.hold("local_date")) if days else df


def _has_small_files(root: Folder, date_partitions: list[str]) -> bool:
    """Return whether the lake is locally mounted and the first non-empty date partition is subpartitioned by city."""
    non_empty_partitions = (
        name for name in date_partitions if root.holds_any(f"{name}/[!._]")
    )
    first_partition = (
        root.is_mounted() and root.exists() and next(non_empty_partitions, None)
    )
    return bool(first_partition) and root.holds_any(f"{first_partition}/city_name=")


def _detect_column_aliases(root: Folder) -> dict[str, str]:
    return _COLUMN_ALIASES if root.holds_any("date=") else {}


def _get_storage_schema(shape: SchemaSpec, names: dict[str, str]) -> SchemaSpec:
    return {
        names.get(name, name): type_
        for name, type_ in {**shape, **_FALLBACK_COLUMNS}.items()
    }


def _project_to_schema(
    rows: DataFrame, shape: SchemaSpec, names: dict[str, str]
) -> DataFrame:
    exprs = {
        "city_name": "coalesce(exact_city_name, city_name)",
        **{name: f"`{names[name]}`" for name in names},
    }
    if names:
        exprs["row_id"] = _ROW_ID_FROM_FILE
    elif "local_hour" in rows.columns:
        exprs["row_id"] = "message_id"
    return rows.selectExpr(*(f"{exprs.get(name, name)} AS {name}" for name in shape))


def _is_partition_in_days(name: str, days: DateRange) -> bool:
    value = name.partition("=")[2]
    return value != NULL_FOLDER and date.fromisoformat(value) in days
