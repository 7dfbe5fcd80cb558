"""Tests comparing each plan with its reference SQL on sample, edge-case and empty tables."""

import os
import threading
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from skyledger.operators.skew import BROADCAST_ROWS_SETTING
from skyledger.plans.catalog import PLANS
from skyledger.plans.statements import has_statement, load_statement
from tests.awkward import write_edge_case_tables
from tests.support import assert_same_rows, connect_duckdb, physical_plan

RUNNING_PLAN_KEY = "spark.skyledger.tests.runningPlan"
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if has_statement(plan)]
SETTINGS = {
    "sample": {"spark.sql.ansi.enabled": "false"},
    # Disable broadcasting to exercise the join strategies used for large tables.
    "awkward": {
        BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty": {},
}


class RunResult(NamedTuple):
    data_dir: str
    rows: pa.Table
    plans: list[str]


@pytest.fixture(scope="module", params=SETTINGS)
def outcomes(
    request, spark, tmp_path_factory
) -> Iterator[dict[str, Future[RunResult]]]:
    """Run the selected plans concurrently, since a single plan leaves most cores idle on such small inputs."""
    if request.param == "sample":
        data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    else:
        data_dir = write_edge_case_tables(
            tmp_path_factory.mktemp(request.param), empty=request.param == "empty"
        )

    def init_session() -> None:
        session = spark.newSession()
        for key, value in {
            "spark.sql.shuffle.partitions": "4",
            **SETTINGS[request.param],
        }.items():
            session.conf.set(key, value)
        thread_local.session = session

    def run_plan(name: str) -> RunResult:
        # Streaming queries copy the session config, so the plan name is also available in their micro-batches.
        thread_local.session.conf.set(RUNNING_PLAN_KEY, name)
        result_df = PLANS[name](thread_local.session, data_dir)
        return RunResult(
            data_dir,
            plans=[*write_plans[name], physical_plan(result_df)],
            rows=result_df.toArrow(),
        )

    def record_plan_and_write(
        writer: DataFrameWriter, *args, original_write=DataFrameWriter.parquet, **kwargs
    ) -> None:
        write_plans[writer._spark.conf.get(RUNNING_PLAN_KEY)].append(
            physical_plan(writer._df)
        )
        original_write(writer, *args, **kwargs)

    thread_local = threading.local()
    write_plans = defaultdict(list)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    selected_plans = dict.fromkeys(
        case["name"] for case in cases if case["outcomes"] == request.param
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        4, initializer=init_session
    ) as pool:
        if request.param == "awkward":
            patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield {name: pool.submit(run_plan, name) for name in selected_plans}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(outcomes, name):
    result = outcomes[name].result()
    assert_same_rows(
        result.rows,
        connect_duckdb(result.data_dir)
        .sql(load_statement(PLANS[name]))
        .to_arrow_table(),
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_and_its_writes_avoid_cross_joins_and_row_wise_python_udfs(outcomes, name):
    plan = "\n".join(outcomes[name].result().plans)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
