"""Tests for the generic operators, covering brute-force comparisons and data skew."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product
from random import Random
from statistics import median as true_median

import pytest

from skyledger.functions.clock import EMPTY_DATE_RANGE, DateRange
from skyledger.functions.columns import alias_exprs
from skyledger.functions.geo import to_cartesian
from skyledger.operators import proximity, sequences
from skyledger.operators.components import connected_components
from skyledger.operators.dedup import first_per_key
from skyledger.operators.extent import days_of
from skyledger.operators.numbering import sort_with_row_numbers, with_serial_ids
from skyledger.operators.ranks import median, percentile, rank_values
from skyledger.operators.skew import (
    BROADCAST_ROWS_SETTING,
    join_dimension,
    repartition_small_input,
    salted_join,
)
from skyledger.session import configured
from tests.brute_force import connected_groups, distance_km
from tests.builders import local_timestamp, make_dataframe
from tests.support import collect_sorted, physical_plan

NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def series() -> list[dict]:
    """Return an irregular two-week time series, ordered within each key, with repeated and null values."""
    rng, rows = Random(2), []
    for key, row_count in ((1, 300), (2, 12), (3, 1)):
        value = 0
        for position in sorted(rng.sample(range(-500, 500), row_count)):
            value = rng.choice([value, value, value, None, rng.randint(0, 9)])
            timestamp = local_timestamp("00:00") + timedelta(minutes=20 * position)
            rows.append(
                {"key": key, "position": position, "time": timestamp, "value": value}
            )
    return rows


@pytest.fixture(scope="module")
def series_frame(spark, series):
    return make_dataframe(
        spark,
        {"key": "int", "position": "bigint", "time": "timestamp", "value": "bigint"},
        series,
    )


@pytest.fixture(scope="module")
def positions() -> list[tuple[float, float]]:
    """Return coordinates clustered at the North Pole, the date line and the origin, plus a few isolated points."""
    rng = Random(3)
    clustered_points = [
        (90 - rng.random() / 8, rng.uniform(-180, 180)) for _ in range(40)
    ]
    for longitude in (180, 0):
        clustered_points += [
            (rng.uniform(-0.1, 0.1), longitude + rng.uniform(-0.1, 0.1))
            for _ in range(40)
        ]
    return [*clustered_points, clustered_points[0], (-60.0, 30.0), (45.0, -100.0)]


def make_points_df(spark, positions):
    df = spark.createDataFrame(
        [(point_id, *position) for point_id, position in enumerate(positions)],
        ["id", "a", "b"],
    )
    return df.select("id", *alias_exprs(point=to_cartesian("a", "b"))).coalesce(1)


def get_partition_sizes(df) -> list[int]:
    return list(Counter(collect_sorted(df, "spark_partition_id()")).values())


def collect_groups(assignments: list[tuple]) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize(
    "type_, before_shuffle", [("bigint", "partial_min_by"), ("string", "1, Partial")]
)
def test_first_per_key_keeps_whole_rows_and_deduplicates_before_shuffle(
    spark, type_, before_shuffle
):
    df = spark.range(900).selectExpr(
        "nullif(id % 3, 2) AS key", "id", f"CAST(if(id < 3, NULL, id) AS {type_}) AS v"
    )
    deduplicated_df = first_per_key(df, ["key"], "id")
    assert collect_sorted(deduplicated_df, "key", "id", "v") == [
        (None, 2, None),
        (0, 0, None),
        (1, 1, None),
    ]
    assert before_shuffle in physical_plan(deduplicated_df).split("Exchange")[-1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    dimension_df = spark.range(60).selectExpr(
        "nullif(id % 30, 0) AS key", "id AS detail"
    )
    expected_df = fact_df.join(dimension_df, "key", how)
    assert collect_sorted(
        salted_join(fact_df, dimension_df, ["key"], "id", how), *expected_df.columns
    ) == collect_sorted(expected_df, *expected_df.columns)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(48_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with configured(
        spark, {**NO_AQE_NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        partition_sizes = get_partition_sizes(
            salted_join(skewed_df, spark.range(48_000).toDF("key"), ["key"], "id")
        )
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) < 48_000 / 6


@pytest.mark.parametrize("bound, salted", [(100, False), (99, True)])
def test_join_dimension_broadcasts_only_up_to_threshold(spark, bound, salted):
    with configured(
        spark, {**NO_AQE_NO_BROADCAST_CONF, BROADCAST_ROWS_SETTING: str(bound)}
    ):
        assert (
            "_salt"
            in physical_plan(
                join_dimension(spark.range(10), spark.range(100), ["id"], "id")
            )
        ) == salted


def test_repartitions_only_inputs_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(0, 999, 1, 1)
    partitioned_df = spark.range(0, 999, 1, cores)
    assert (
        len(
            get_partition_sizes(
                repartition_small_input(single_partition_df, single_partition_df, "id")
            )
        )
        == cores
    )
    assert (
        repartition_small_input(partitioned_df, partitioned_df, "id") is partitioned_df
    )


def test_serial_ids_are_unique_and_independent_of_order_within_partitions(spark):
    df = spark.range(0, 500, 1, 20)
    numbered_rows = collect_sorted(
        with_serial_ids(df, "serial", ["id"], after=2**40), "serial", "id"
    )
    assert len(dict(numbered_rows)) == 500 and numbered_rows[0][0] == 2**40 + 1
    reversed_df = df.sortWithinPartitions(-df["id"])
    assert (
        collect_sorted(
            with_serial_ids(reversed_df, "serial", ["id"], after=2**40), "serial", "id"
        )
        == numbered_rows
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000)
    with configured(spark, NO_AQE_NO_BROADCAST_CONF):
        numbered_df = sort_with_row_numbers(df, "place", df["id"].desc())
        assert len(get_partition_sizes(numbered_df)) > 1
        assert [tuple(row) for row in numbered_df.collect()] == [
            (1000 - row_number, row_number) for row_number in range(1, 1001)
        ]


def test_days_of_lists_dates_or_falls_back_to_range(spark):
    date_expr = "date_from_unix_date(int(id))"
    epoch = date(1970, 1, 1)
    assert days_of(spark.range(0, 2000, 1000), date_expr).only == (
        epoch,
        epoch + timedelta(1000),
    )
    assert days_of(spark.range(1000), date_expr) == DateRange(
        epoch, epoch + timedelta(999)
    )
    assert days_of(spark.range(3), "date(NULL)") == EMPTY_DATE_RANGE


@pytest.mark.parametrize("band", [None, "coalesce(value DIV 3, 0)"])
def test_ranks_give_exact_medians_and_percentiles(series, series_frame, band):
    ranked_df = rank_values(series_frame, ["key"], "value", band=band).filter(
        "group_size > 0"
    )
    result_df = ranked_df.groupBy("key").agg(
        *alias_exprs(middle=median("value"), high=percentile("value", 90))
    )
    values_by_key = defaultdict(list)
    for row in series:
        if row["value"] is not None:
            values_by_key[row["key"]].append(row["value"])
    expected = [
        (key, true_median(values), sorted(values)[math.ceil(len(values) * 9 / 10) - 1])
        for key, values in values_by_key.items()
    ]
    assert collect_sorted(result_df, "key", "middle", "high") == expected


def test_previous_values_carry_forward_across_blocks(series, series_frame):
    expected, latest_by_key = [], {}
    for row in series:
        expected.append((row["key"], row["position"], latest_by_key.get(row["key"])))
        if row["value"] is not None:
            latest_by_key[row["key"]] = row["value"]
    result_df = sequences.with_previous(
        series_frame, ["key"], "position", "floor(position / 7)", before="value"
    )
    assert collect_sorted(result_df, "key", "position", "before") == expected


def test_lookback_window_spans_day_boundaries(series, series_frame):
    lookback = timedelta(hours=30)
    expected = []
    for row in series:
        ages = [
            row["time"] - other["time"]
            for other in series
            if other["key"] == row["key"]
        ]
        expected.append(
            (
                row["key"],
                row["time"],
                sum(timedelta(0) <= age <= lookback for age in ages),
            )
        )
    count_expr = (
        f"count(*) OVER ({{}} RANGE {lookback // timedelta(microseconds=1)} PRECEDING)"
    )
    result_df = sequences.with_lookback(
        series_frame, ["key"], "time", int(lookback.total_seconds()), recent=count_expr
    )
    assert collect_sorted(result_df, "key", "time", "recent") == expected


def test_runs_span_days_until_value_change_or_time_gap(series, series_frame):
    runs = []
    for row in series:
        previous_row = runs[-1][-1] if runs else None
        is_unchanged = previous_row and (
            previous_row["key"],
            previous_row["value"],
        ) == (row["key"], row["value"])
        if is_unchanged and row["time"] - previous_row["time"] <= timedelta(hours=30):
            runs[-1].append(row)
        else:
            runs.append([row])
    expected = [
        (run[0]["key"], run[0]["time"], run[-1]["time"], len(run))
        for run in runs
        if len(run) > 1
    ]
    result_df = sequences.find_consecutive_runs(
        series_frame,
        ["key"],
        "time",
        ["value"],
        "readings > 1",
        max_pause_seconds=30 * 3600,
    )
    assert (
        collect_sorted(result_df, "key", "run_start", "run_end", "readings") == expected
    )


def test_rolling_aggregates_respect_window_bounds(series, series_frame):
    expected = []
    for row in series:
        key_rows = [
            other
            for other in series
            if other["key"] == row["key"] and other["value"] is not None
        ]
        values = [
            other["value"]
            for other in key_rows
            if 0 <= row["position"] - other["position"] < 10
        ]
        total = sum(values) if values else None
        expected.append(
            (row["key"], row["position"], len(values), total, min(values, default=None))
        )
    aggregations = {
        "n": ("count", "value"),
        "total": ("sum", "value"),
        "lowest": ("min", "value"),
    }
    result_df = sequences.with_rolling_aggregates(
        series_frame, ["key"], "position", 10, aggregations
    )
    assert collect_sorted(result_df, "key", "position", *aggregations) == expected


def test_connected_components_handles_chains_stars_and_pairs_across_partitions(spark):
    edges = [(node, node + 1) for node in range(-100, 100)] + [
        (1000, 1000 + leaf) for leaf in range(1, 200)
    ]
    edges += [(2**62, -(2**62)), (5, 6), (6, 5), (7, 7)]
    Random(4).shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    )
    assignments = collect_sorted(result_df, "node", "component")
    assert len(assignments) == len(dict(assignments))
    assert collect_groups(assignments) == connected_groups(
        {node for edge in edges for node in edge}, edges
    )


def test_finds_pairs_within_radius(spark, positions):
    points_df = make_points_df(spark, positions)
    result_df = proximity.within(
        points_df, points_df.toDF("other_id", "other_point"), 5
    ).filter("id < other_id")
    pairs = combinations(range(len(positions)), 2)
    assert collect_sorted(result_df, "id", "other_id") == [
        (a, b) for a, b in pairs if distance_km(positions[a], positions[b]) <= 5
    ]


@pytest.mark.parametrize("radius_km", [5, 20])
def test_neighbourhood_parts_contain_each_neighbour_exactly_once(
    spark, positions, radius_km
):
    places_df = make_points_df(spark, positions).toDF("place", "point")
    neighbourhoods = proximity.Neighbourhoods(places_df, radius_km)
    members_df = neighbourhoods.by_part(places_df).agg(
        *alias_exprs(others="collect_list(place)")
    )
    pairs = product(range(len(positions)), repeat=2)
    expected = [
        (a, b) for a, b in pairs if distance_km(positions[a], positions[b]) <= radius_km
    ]
    assert (
        collect_sorted(
            neighbourhoods.parts.join(members_df, "part"), "place", "explode(others)"
        )
        == expected
    )


def test_dense_cluster_has_bounded_parts_per_point(spark):
    cluster_df = spark.range(10_000).select(
        *alias_exprs(
            place="id", point=to_cartesian("10 + id % 100 / 1e4", "20 + id / 1e6")
        )
    )
    assert proximity.Neighbourhoods(cluster_df, 50).parts.count() <= 8 * 10_000


def test_finds_nearest_neighbour_at_any_distance(spark, positions):
    rng = Random(5)
    query_points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)
    ] + [(0.0, 0.01), (90.0, 0.0)]
    query_df = make_points_df(spark, query_points)
    candidates_df = make_points_df(spark, positions).toDF("other_id", "other_point")
    result_df = (
        query_df.join(proximity.nearest(query_df, candidates_df, 0), "point")
        .groupBy("id")
        .agg(*alias_exprs(other="min(other_id)"))
    )
    expected = [
        positions.index(
            min(positions, key=lambda candidate: distance_km(point, candidate))
        )
        for point in query_points
    ]
    assert collect_sorted(result_df, "id", "other") == list(enumerate(expected))


def test_proximity_clusters_match_brute_force(spark, positions):
    ids = range(len(positions))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance_km(positions[a], positions[b]) <= 3
    ]
    result_df = proximity.with_proximity_clusters(make_points_df(spark, positions), 3)
    assert collect_groups(
        collect_sorted(result_df, "id", "chain_group")
    ) == connected_groups(ids, edges)
