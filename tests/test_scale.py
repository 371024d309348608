"""Tests for the large-scale and skew-handling utilities: brute-force comparisons and physical plan checks."""

import statistics
from collections import Counter
from random import Random
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    floor,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from accessgov.errors import GovernanceError, SourceError
from accessgov.plans import audit, reviews
from accessgov.scale import components, hierarchy, sequences
from accessgov.scale.concurrency import parallel_map
from accessgov.scale.joins import find_hot_keys, skew_join, with_totals
from accessgov.sources.filesystem import Location
from accessgov.sources.tables import MAX_CONFIG_ROWS, collect_config_rows
from accessgov.sources.workspace import (
    RollingCheckpoint,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.helpers import bag, collect_as_dict, make_df, get_physical_plan


@pytest.fixture
def skewed(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "absent", None, f"k{rng.randrange(30)}"]),
            rng.randrange(5),
        )
        for _ in range(300)
    ]
    return make_df(spark, "key string, x int", rows)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark,
        "key string, y int",
        [("hot", 1), ("hot", 2), (None, 3), *((f"k{n}", n) for n in range(20))],
    )
    assert bag(skew_join(skewed, lookup_df, "key", how, costly=True)) == bag(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_handles_hot_keys_on_both_sides(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark,
        "key string, y int",
        [("hot", 1)] * 30 + [("k1", n) for n in range(30)] + [("k2", 0), ("unused", 0)],
    )
    assert bag(skew_join(skewed, lookup_df, "key", how, repeated_keys=True)) == bag(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("frequent", ["hot", None])
def test_skew_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, configure, frequent
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        when(col("id") >= 0, frequent).otherwise("").alias("key")
    )
    joined_df = skew_join(
        duplicates_df, make_df(spark, "key string, y int", [("hot", 1)]), "key"
    )
    partition_counts = bag(joined_df.select(spark_partition_id(), "y"))
    assert (
        partition_counts.total() == 6400 and max(partition_counts.values()) < 6400 / 3
    )


def test_skew_join_respects_broadcast_threshold(spark, configure):
    df = spark.range(5000).toDF("key")
    lookup_df = spark.range(1000).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(skew_join(df, lookup_df, "key"))
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in get_physical_plan(skew_join(df, lookup_df, "key"))


def test_running_aggregates_carry_across_buckets(spark):
    rng = Random(2)
    rows = [
        (rng.choice(["a", "a", "b", None]), t, rng.choice([None, rng.randrange(100)]))
        for t in rng.sample(range(900), 200)
    ]
    value_col = col("v")
    result_df = sequences.with_running_aggregates(
        make_df(spark, "key string, t int, v int", rows),
        ["key"],
        ["t"],
        floor(col("t") / 20),
        before={"sum_before": (F.sum, value_col)},
        after={"least_after": (F.min, value_col)},
    )
    expected = []
    for key, t, v in rows:
        preceding = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < t and row[2] is not None
        ]
        following = [
            row[2]
            for row in rows
            if row[0] == key and row[1] > t and row[2] is not None
        ]
        expected.append(
            (
                key,
                t,
                v,
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )
    assert bag(result_df) == bag(expected)


def test_median_is_exact(spark):
    rng = Random(3)
    groups = {
        size: [rng.randrange(-9, 9) / 4 for _ in range(size)] for size in range(1, 40)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = sequences.exact_median(
        make_df(spark, "size int, v double", rows), ["size"], "v", step=1
    )
    assert collect_as_dict(medians_df, "size", "median") == {
        size: statistics.median(values) for size, values in groups.items()
    }


def test_row_numbers_are_global_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = sequences.with_row_number(spark.range(500), [desc("id")], "place")
    assert collect_as_dict(result_df, "id", "place") == {n: 500 - n for n in range(500)}


def test_connected_components_on_path_star_and_random_graphs(
    spark, as_if_large, configure, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rng = Random(4)
    edges = (
        [(f"p{n}", f"p{n + 1}") for n in range(150)]
        + [("hub", f"s{n}") for n in range(150)]
        + [("alone", "alone")]
    )
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(150)]
    rng.shuffle(edges)

    expected = {}
    for a, b in edges:
        component = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected |= dict.fromkeys(component, component)
    node_labels = components.connected_components(
        make_df(spark, "a string, b string", edges)
    ).collect()
    assert len(node_labels) == len(expected)
    assert {
        node: {other for other, other_label in node_labels if other_label == label}
        for node, label in node_labels
    } == expected


def make_parent_graph() -> dict[str, str | None]:
    """Build a parent map with a long chain, a long cycle with a tail, a self-loop, and random links, some dangling."""
    rng = Random(5)
    parents = {f"l{n}": f"l{n + 1}" for n in range(40)} | {
        f"o{n}": f"o{(n + 1) % 70}" for n in range(70)
    }
    parents |= {"t0": "t1", "t1": "o5", "self": "self"}
    return parents | {
        f"r{n}": rng.choice(
            [None, "unknown", *(f"r{rng.randrange(80)}" for _ in range(20))]
        )
        for n in range(80)
    }


def get_ancestor_chain(parents, node):
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain, node


def test_finds_first_external_ancestor(spark):
    parents = make_parent_graph()
    chains = {node: get_ancestor_chain(parents, node) for node in parents}
    expected = [
        (node, ancestor, len(chain))
        for node, (chain, ancestor) in chains.items()
        if ancestor not in parents
    ]
    assert bag(
        hierarchy.find_first_external_ancestor(
            make_df(spark, "node string, parent string", parents.items())
        )
    ) == bag(expected)


@pytest.mark.parametrize(
    "parents",
    [make_parent_graph(), {f"n{n}": f"n{n // 3}" for n in range(1, 100)}],
    ids=["loops", "tree"],
)
def test_subtree_totals_count_each_node_once(spark, parents):
    nodes = [
        (node, parent, weight)
        for weight, (node, parent) in enumerate(parents.items(), start=1)
    ]
    expected = Counter()
    for node, _, weight in nodes:
        expected.update(dict.fromkeys(get_ancestor_chain(parents, node)[0], weight))
    totals_df = hierarchy.compute_subtree_totals(
        make_df(spark, "node string, parent string, weight bigint", nodes), ["weight"]
    )
    assert bag(totals_df) == bag(expected.items())


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_dir = create_scratch_folder(spark)
        raise InterruptedError
    assert [
        Location(spark, path).exists()
        for path in (outer_dir, scoped_dir, create_scratch_folder(spark))
    ] == [True, False, True]


def test_parallel_map_runs_concurrently_and_inherits_caller_context(spark):
    start_barrier = Barrier(3, timeout=30)

    def run_step(index):
        start_barrier.wait()
        return (
            index,
            spark.sparkContext.getLocalProperty("audit"),
            create_scratch_folder(spark),
        )

    spark.sparkContext.setLocalProperty("audit", "weekly")
    with scratch_scope():
        results = parallel_map(spark, run_step, range(3))
    assert [result[:2] for result in results] == [
        (0, "weekly"),
        (1, "weekly"),
        (2, "weekly"),
    ]
    assert not any(
        Location(spark, scratch_dir).exists() for _, _, scratch_dir in results
    )


def test_parallel_map_raises_after_remaining_steps_finish(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        parallel_map(
            spark,
            lambda divisor: row_counts.append(spark.range(10 // divisor).count()),
            [0, 2],
        )
    assert row_counts == [5]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(GovernanceError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_config_rows_rejects_oversized_table(spark):
    with pytest.raises(SourceError, match="more than"):
        collect_config_rows(spark.range(MAX_CONFIG_ROWS + 1), "products")


def test_remediation_top20_prunes_columns_and_avoids_global_sort(spark, awkward_dir):
    plan = get_physical_plan(audit.remediation_top20(spark, awkward_dir))
    read_schemas = " ".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "connection_status" in read_schemas and not any(
        column in read_schemas for column in ("notes", "reviewed_by", "region")
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_all_gap_types_share_one_inventory_scan(spark, awkward_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    assert (
        get_physical_plan(audit.remediation_top20(spark, awkward_dir)).count(
            "app_inventory.parquet"
        )
        == 1
    )


def test_small_left_side_prefilters_large_table_with_broadcast_semi_join(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    joined_df = skew_join(
        spark.range(-1, 2).toDF("key"),
        spark.range(1000).selectExpr("id AS key", "id AS y"),
        "key",
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
    assert collect_as_dict(joined_df, "key", "y") == {-1: None, 0: 0, 1: 1}


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert "row_number(), 25, Partial" in get_physical_plan(
        reviews.audit_sample(spark, awkward_dir)
    )


def test_governance_kpis_scan_each_source_at_most_twice(spark, awkward_dir):
    scans = [
        line
        for line in get_physical_plan(
            audit.governance_kpis(spark, awkward_dir)
        ).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("connection_id" in scan for scan in scans) == 2 and len(scans) == 3


def test_rolling_checkpoint_keeps_only_latest_step_on_disk(spark):
    def run_step():
        file_lists.append(materialize(spark.range(len(file_lists))).inputFiles())
        return spark.range(len(file_lists))

    file_lists = []
    checkpoint = RollingCheckpoint(spark)
    for _ in range(2):
        file_lists.append(checkpoint.advance(run_step).inputFiles())
    assert [Location(spark, paths[0]).exists() for paths in file_lists] == [
        False,
        False,
        False,
        True,
    ]


def test_salting_handles_map_columns_and_mixed_int_and_long_keys(spark, as_if_large):
    df = spark.range(50).select(
        lit(1).alias("k"), struct(create_map("id", "id")).alias("nested")
    )
    assert skew_join(df, spark.range(3).toDF("k"), "k", "inner").count() == 50


def test_totals_are_correct_for_hot_and_regular_keys(spark, as_if_large):
    df = spark.range(30).select(least(floor(col("id") / 2), lit(2)).alias("k"))
    totals_df = with_totals(df, "k", find_hot_keys(df, "k"), {"rows": count("*")})
    assert bag(totals_df) == {(0, 2): 2, (1, 2): 2, (2, 26): 26}
