"""Test shared operators against brute-force results, using small blocks to exercise every cross-block carry."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from runledger import filesystem
from runledger.functions.numbers import (
    floor_div,
    percent_change,
    min_change_for_threshold,
)
from runledger.operators.components import connected_components
from runledger.operators.intervals import count_active_intervals
from runledger.operators.ordered import (
    position_to_block,
    number_rows,
    running_max,
    running_sum,
)
from runledger.operators.percentiles import build_histogram, percentile, with_ranks
from runledger.operators.relational import repeat_rows
from runledger.schemas import LONG, TEXT, build_schema
from runledger.scratch import scratch_scope, shared_folder, stage
from runledger.session import run_concurrently, session_settings
from runledger.sources.split_table import PartitionedTable
from runledger.sources.tables import create_local_df
from tests.support import assert_same_rows, get_file_mtimes, values


def numbers(spark, rows, *columns):
    return create_local_df(spark, rows, build_schema(**dict.fromkeys(columns, LONG)))


@pytest.mark.parametrize(
    ("scan", "aggregate"), [(running_sum, F.sum), (running_max, F.max)]
)
def test_blocked_scan_matches_window_aggregate(spark, scan, aggregate):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 2, None]), pos, rng.choice([None, None, -3, pos]))
        for pos in range(-90, 90)
    ]
    df = numbers(spark, rows, "key", "place", "value")
    result_df = scan(
        df,
        {"so_far": col("value")},
        by=["key"],
        order=["place"],
        block=position_to_block("place", 2),
    )
    expected_df = df.withColumn(
        "so_far", aggregate("value").over(Window.partitionBy("key").orderBy("place"))
    )
    assert_same_rows(result_df, expected_df)


def test_rows_are_numbered_across_skewed_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=9).where("id < 50 OR id > 700")
    ids = values(df, "id")
    assert values(number_rows(df, "n"), "n", "id") == list(enumerate(ids, start=1))
    assert values(number_rows(df, "n", [desc("id")], start=0), "n", "id") == list(
        enumerate(reversed(ids))
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_active_interval_counts_match_brute_force(spark, by):
    rng = random.Random(2)
    intervals = [
        (None, rng.randrange(-30, 30), rng.choice([None, *range(-30, 40)]))
        for _ in range(150)
    ]
    probes_df = numbers(spark, [(None, t) for t in range(-35, 45)], "key", "at")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts_df = count_active_intervals(
            numbers(spark, intervals, "key", "start", "end"),
            by,
            probes_df,
            block_bits=2,
        )
    expected = [
        (t, sum(end is not None and start <= t < end for _, start, end in intervals))
        for t in range(-35, 45)
    ]
    assert values(counts_df, "at", "active") == expected


def test_percentiles_use_nearest_rank(spark):
    percents = [7, 50, 95, 99.9, 100]
    df = numbers(
        spark,
        [
            (n, value)
            for n in (1, 2, 20, 100, 1_000)
            for value in (None, *range(1, n + 1))
        ],
        "n",
        "ms",
    )
    ranked_df = with_ranks(build_histogram(df, ["n"], "ms"), ["n"], "ms")
    result_df = ranked_df.groupBy("n").agg(
        array(*(percentile("ms", percent) for percent in percents)).alias("found")
    )
    for n, actual in result_df.collect():
        assert actual == [
            math.ceil(Fraction(str(percent)) * n / 100) for percent in percents
        ]


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = list(range(300))
    random.Random(3).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    actual = dict(
        values(
            connected_components(numbers(spark, edges, "a", "b")), "node", "component"
        )
    )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    ) | {801: 800}


def test_repeat_rows_expands_counts_across_chunks(spark):
    repeated_df = repeat_rows(
        numbers(spark, [(1, 0), (2, 1), (3, 65_536), (4, 140_000)], "key", "copies"),
        "copies",
    )
    assert values(repeated_df.groupBy("key").count(), "key", "count") == [
        (2, 1),
        (3, 65_536),
        (4, 140_000),
    ]


def exact_percent(before: int, after: int) -> Fraction:
    basis_points = Fraction(10_000 * (after - before), before)
    return Fraction(math.floor(abs(basis_points) + Fraction(1, 2)), 100) * (
        1 if basis_points >= 0 else -1
    )


def test_percent_change_is_exact_for_any_magnitude_and_sign(spark):
    inputs = [-160, -1, 1, 3, 160, 183, 20_000, 33_999, 10**18 - 1, -(2**63)]
    cases = [(before, after) for before in inputs for after in inputs]
    change = percent_change(col("before"), col("after")).alias("change")
    for before, after, actual in (
        numbers(spark, [*cases, (0, 5)], "before", "after")
        .select("*", change)
        .collect()
    ):
        assert actual == (
            pytest.approx(float(exact_percent(before, after)), rel=1e-15)
            if before
            else None
        )


@pytest.mark.parametrize("threshold", [0.001, 14.38, 70, 250])
def test_min_change_is_smallest_delta_reaching_threshold(spark, threshold):
    baselines_df = numbers(
        spark, [(ms,) for ms in (*range(-20, 400), 20_000, 10**17) if ms], "before"
    )
    for before, min_change in baselines_df.select(
        "before", min_change_for_threshold(col("before"), threshold)
    ).collect():
        pct_at_min, pct_below_min = (
            abs(exact_percent(before, before + int(delta)))
            for delta in (min_change, min_change - 1)
        )
        assert pct_below_min < Fraction(str(threshold)) <= pct_at_min


def test_floor_div_rounds_toward_negative_infinity(spark):
    result_df = spark.range(-4, 4).withColumn("third", floor_div(col("id"), 3))
    assert values(result_df, "third") == [n // 3 for n in range(-4, 4)]


def test_partitioned_table_preserves_arbitrary_keys_and_replaces_only_target_partitions(
    spark, tmp_path
):
    names = ["007", "7", "", None, "a/b", "a b", "A B", "../up", "Énergie", "x" * 400]
    schema = build_schema(name=TEXT, version=LONG)
    table = PartitionedTable(spark, str(tmp_path), schema, ["name"])
    table.overwrite(create_local_df(spark, [(name, 1) for name in names], schema))
    initial_mtimes = get_file_mtimes(tmp_path)
    assert len({path.lower().rsplit("/", 1)[0] for path in initial_mtimes}) == len(
        names
    )

    table.replace(
        create_local_df(spark, [("007", 2)], schema),
        create_local_df(spark, [("", 0), ("absent", 0)], schema),
    )
    assert dict(values(table.read(), "name", "version")) == {
        name: 1 for name in names if name != ""
    } | {"007": 2}
    assert (
        len(initial_mtimes.items() & get_file_mtimes(tmp_path).items())
        == len(names) - 2
    )


def test_stage_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        (inner_files,) = run_concurrently(
            spark, lambda: stage(spark.range(3)).inputFiles()
        )
    assert outer_df.count() == 3 and not any(
        filesystem.exists(spark, path) for path in inner_files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
