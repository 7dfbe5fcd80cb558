"""Tests for running the operators on a cluster: skew joins, task retries and shipping code to executors."""

import subprocess
import sys
from pathlib import Path
from random import Random

from pyspark import TaskContext, cloudpickle

import skyledger
from skyledger.llm import packing, prefix_free, simhash
from skyledger.llm.frames import skew_join
from skyledger.session import configured
from tests.llm.corpora import make_documents_df, sort_rows, generate_text


def test_skew_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id < 8000, 0, id) AS key")
    key_counts_df = (
        skewed_df.groupBy("key").count().withColumnRenamed("count", "n_rows")
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = skew_join(skewed_df, key_counts_df, ["key"], "id").selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for _, size in joined_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 4500


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    def inject_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    docs_df = make_documents_df(
        spark, [(k, generate_text(Random(k % 20), 30 * (k % 20))) for k in range(40)]
    ).select("doc_id", "text")
    expected_df = packing.pack(docs_df, pool_size=16)
    assert sort_rows(
        inject_failures(packing.pack(inject_failures(docs_df), pool_size=16)).collect()
    ) == sort_rows(expected_df.collect())
    components_df = simhash.find_near_duplicates(inject_failures(docs_df)).select(
        "doc_id", "component_id"
    )
    assert sort_rows(components_df.collect()) == [(k, k % 20) for k in range(40)]


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    worker_script = (
        "import pickle, sys, numpy; sys.modules['skyledger'] = None;"
        "print(pickle.load(sys.stdin.buffer)(numpy.frombuffer(b'banana', 'u1')).tolist())"
    )
    pickled_func = cloudpickle.dumps(prefix_free.suffix_array)
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_func,
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"[5, 3, 1, 0, 4, 2]", result.stderr


def test_core_library_does_not_depend_on_llm_subpackage():
    package_dir = Path(skyledger.__file__).parent
    core_files = (
        file for file in package_dir.rglob("*.py") if file.parent != package_dir / "llm"
    )
    assert [
        file
        for file in core_files
        if "skyledger.llm" in file.read_text(encoding="utf-8")
    ] == []
