"""Test limits on disk usage, memory and redundant work in tree training and scoring, using small synthetic datasets."""

import itertools
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from spinney.arrays import mix64, pack_by_key
from spinney.storage import checkpoint
from spinney.trees import histograms, levels, scoring, subtrees, wide
from spinney.trees.binning import Binning
from spinney.trees.fitting import fit_forest
from spinney.trees.growth import grow_forest
from spinney.trees.recipe import TrainingConfig
from spinney.trees.routing import Router, create_leaves
from spinney.trees.spec import TreeSpec
from tests.helpers import assert_same_rows, collect_records, get_executed_plan
from tests.test_forest import FORMULA, ROWS, SCHEMA


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def forest(table):
    return fit_forest(table, FORMULA, seed=3, n_trees=20)


def track_shuffle_cleanup(monkeypatch, module_name):
    """Minimize the shuffle budget and record the checkpoints for which the module releases shuffle files."""
    checkpoints = []

    def checkpoint_spy(df, release_shuffles=False):
        checkpointed_df = checkpoint(df, release_shuffles)
        checkpoints.extend([checkpointed_df] if release_shuffles else [])
        return checkpointed_df

    monkeypatch.setattr("spinney.trees.columns.SHUFFLE_BYTES", 1)
    monkeypatch.setattr(f"spinney.trees.{module_name}.checkpoint", checkpoint_spy)
    return checkpoints


def test_training_limits_trees_per_shuffle_batch(table, forest, monkeypatch):
    batches = track_shuffle_cleanup(monkeypatch, "growth")
    batched_forest = fit_forest(
        table, FORMULA, seed=3, n_trees=20, bins=forest.recipe.binning
    )
    assert len(batches) >= 3
    assert all(
        batch_df.selectExpr("explode(tree)").distinct().count() <= 11
        for batch_df in batches
    )
    assert_same_rows(
        collect_records(batched_forest.nodes()), collect_records(forest.nodes())
    )


def test_batched_scoring_matches_broadcast_scoring(table, forest, monkeypatch):
    batches = track_shuffle_cleanup(monkeypatch, "scoring")
    monkeypatch.setattr("spinney.trees.scoring.BUNDLE_BYTES", 30_000)
    scored_df = replace(forest, broadcast_bytes=0).predict_proba(table, out_of_bag=True)
    assert len(batches) > 1
    assert sorted(scored_df.collect()) == sorted(
        forest.predict_proba(table, out_of_bag=True).collect()
    )


def make_binned_rows(n_rows, missing_rate=0.1):
    """Return the binning, bin codes and labels for two correlated numeric features and one categorical feature."""
    rng = np.random.default_rng(1)
    a = rng.integers(1, 17, n_rows)
    category = rng.integers(1, 13, n_rows)
    codes = np.array(
        [a, np.clip(17 - a + rng.integers(-2, 3, n_rows), 1, 16), category], np.uint8
    )
    labels = rng.random(n_rows) < 0.6 * (a > 12) + 0.3 * (category % 4 == 2)
    edges, centers = (
        {name: np.arange(size) for name in ("a", "echo")} for size in (15, 16)
    )
    binning = Binning(["a", "echo", "kind"], edges, {"kind": "abcdefghijk"}, centers)
    return binning, codes * (rng.random(codes.shape) >= missing_rate), labels


def grow_subtrees_locally(binning, codes, labels, spec=TreeSpec(), surrogates=0):
    config = TrainingConfig(
        [spec], binning, {0: (len(labels), labels.sum())}, False, None, surrogates
    )
    root = create_leaves(config.layout, np.arange(1), 1)
    node_indices = np.zeros(len(labels), np.intp)
    return subtrees.finish_subtrees(
        root, codes, node_indices, histograms.pack_counts(1, labels), config
    )


def record_argument_lengths(monkeypatch, target, name, arg_index):
    """Patch a function and return a list that records the length of one positional argument on each call."""
    lengths, original = [], getattr(target, name)

    def spy(*args):
        lengths.append(len(args[arg_index]))
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return lengths


@pytest.mark.parametrize("splitter", ["best", "random"])
def test_histogram_subtraction_avoids_recounting_larger_children(monkeypatch, splitter):
    dataset = make_binned_rows(5_000)
    row_counts = record_argument_lengths(monkeypatch, subtrees, "count_cells", 1)
    nodes = grow_subtrees_locally(*dataset, TreeSpec(splitter=splitter))
    rows_with_subtraction = sum(row_counts)
    assert rows_with_subtraction < 0.6 * nodes["n_rows"][nodes["left"] > 0].sum()
    monkeypatch.setattr(subtrees, "_ROWS_PER_BIN", 10_000)
    assert (
        nodes.tobytes()
        == grow_subtrees_locally(*dataset, TreeSpec(splitter=splitter)).tobytes()
    )


@pytest.mark.parametrize("missing", [0, 0.2, 0.75])
def test_batched_routing_of_large_nodes_matches_per_row_routing(monkeypatch, missing):
    binning, codes, labels = make_binned_rows(100_000, missing)
    router = Router(
        grow_subtrees_locally(
            binning, codes, labels, TreeSpec(max_depth=8), surrogates=2
        )
    )
    rows = np.arange(len(labels))
    expected_leaves = np.zeros(len(labels), np.intp)
    n_steps = sum(
        len(active_rows) for active_rows, _ in router.walk(codes, rows, expected_leaves)
    )
    lookup_counts = record_argument_lengths(monkeypatch, router, "turn", 1)
    assert (
        router.descend(codes, rows, np.zeros_like(rows)).tolist()
        == expected_leaves.tolist()
    )
    assert sum(lookup_counts) < n_steps / 5


def compute_root_histograms(specs, bootstrap):
    """Return the root node histograms that a single task with 1,000 rows emits for the given tree specs."""
    (binning, codes, labels), zeros = make_binned_rows(1_000), np.zeros(1_000, np.int32)
    config = TrainingConfig(
        specs, binning, {0: (1_000, labels.sum())}, bootstrap, None, 0
    )
    roots = np.arange(len(specs))
    nodes = create_leaves(config.layout, roots, 1)
    frontier = SimpleNamespace(
        value=(
            nodes,
            roots,
            0 * roots,
            levels._HistogramSources.of(nodes, roots, config),
        )
    )
    batch = pack_by_key(
        "address",
        zeros,
        {},
        id=np.arange(1_000),
        part=zeros,
        label=labels,
        codes=binning.pack(codes),
    )
    return pa.Table.from_batches(
        levels._FrontierLevel(frontier, config, for_splits=True)._count([batch])
    )


def test_nodes_with_identical_rows_share_one_histogram(monkeypatch):
    row_counts = record_argument_lengths(monkeypatch, levels, "count_cells", 1)
    compute_root_histograms(
        [TreeSpec(min_leaf=size) for size in range(1, 11)], bootstrap=False
    )
    assert sum(row_counts) == 1_000


def test_trees_sharing_histograms_respect_their_own_hyperparameters(table, forest):
    df = table.selectExpr("*", "int(id % 5 = 0) AS copy")
    param_grid = [
        {},
        {"min_leaf": 2},
        {"min_leaf": 40},
        {"min_leaf": 120},
        {"criterion": "entropy"},
    ]
    specs = [
        TreeSpec(max_depth=4, part=part, **params)
        for part in (0, 1)
        for params in param_grid
    ]
    options = {"surrogates": 2, "part_column": "copy", "bins": forest.recipe.binning}
    level_wise, task_local = (
        grow_forest(df, FORMULA, specs, task_rows=size, **options)
        for size in (100, 1_000)
    )
    assert_same_rows(
        collect_records(level_wise.nodes()), collect_records(task_local.nodes())
    )


def test_task_emits_histograms_as_one_row_of_arrays():
    counts = compute_root_histograms(
        [TreeSpec(seed=seed) for seed in range(20)], bootstrap=True
    )
    assert counts.num_rows == 1
    assert sum(counts["n"][0].as_py()) == pytest.approx(20 * 3 * 1_000, rel=0.05)


@pytest.mark.parametrize(
    ("n_features", "n_codes", "row_bytes"),
    [
        (64, 64, 48),
        (21, 64, 17),
        (7, 64, 7),
        (17, 2, 3),
        (9, 100, 8),
        (13, 256, 13),
        (9, 1_000, 18),
    ],
)
def test_bit_packing_drops_unused_bits_and_round_trips(n_features, n_codes, row_bytes):
    names = [f"x{i}" for i in range(n_features)]
    binning = Binning(names, dict.fromkeys(names, range(n_codes - 2)), {})
    for n_rows in (0, 1, 5_000):
        codes = (
            np.random.default_rng(1)
            .integers(n_codes, size=(n_features, n_rows))
            .astype(binning.code_type)
        )
        packed = binning.pack(codes)
        assert packed.shape == (n_rows, row_bytes)
        assert np.array_equal(binning.unpack(packed.ravel()), codes)


def test_entropy_is_computed_only_for_splits_that_can_be_optimal(monkeypatch):
    dataset = make_binned_rows(5_000)
    spec = TreeSpec(criterion="entropy", min_leaf=3)
    evaluation_counts = record_argument_lengths(monkeypatch, histograms, "_entropy", 0)
    nodes = grow_subtrees_locally(*dataset, spec)
    evaluations_with_pruning = sum(evaluation_counts)
    evaluation_counts.clear()
    monkeypatch.setattr(
        histograms,
        "_entropy_contenders",
        lambda cum_counts, gini, *_: np.flatnonzero(gini > 0),
    )
    assert nodes.tobytes() == grow_subtrees_locally(*dataset, spec).tobytes()
    assert evaluations_with_pruning < 0.7 * sum(evaluation_counts)


@pytest.mark.parametrize("n_rows", [3_000, 100_000])
def test_iter_sampled_rows_routes_only_rows_that_can_reach_target_nodes(
    monkeypatch, n_rows
):
    (binning, codes, labels), zeros, ids = (
        make_binned_rows(n_rows),
        np.zeros(n_rows, np.int32),
        np.arange(n_rows),
    )
    nodes = grow_subtrees_locally(
        binning, codes, labels, TreeSpec(max_depth=8), surrogates=2
    )
    config = TrainingConfig(
        [TreeSpec()], binning, {0: (n_rows, labels.sum())}, True, None, 2
    )
    leaves, [weights] = Router(nodes).descend(codes, ids, zeros), config.weights(
        np.arange(1), mix64(ids), zeros
    )
    is_target = np.isin(np.arange(len(nodes)), leaves[:2])
    batch = pack_by_key(
        "address",
        zeros,
        {},
        id=ids,
        part=zeros,
        label=labels,
        codes=binning.pack(codes),
    )

    step_counts = [
        record_argument_lengths(monkeypatch, Router, name, 2)
        for name in ("turn", "_turn_together")
    ]
    [(_, *actual)] = levels.iter_sampled_rows([batch], nodes, is_target, config)
    assert sorted(zip(*actual)) == [
        (row, leaves[row], weights[row])
        for row in ids[is_target[leaves] & (weights > 0)]
    ]
    ancestors = nodes["node"][:, None] >> np.arange(1, 9)
    assert (
        sum(map(sum, step_counts))
        == np.isin(
            ancestors[leaves[weights > 0]], np.setdiff1d(ancestors[is_target], 0)
        ).sum()
    )


def test_count_cells_skips_feature_lookup_for_contiguous_rows(monkeypatch):
    binning, codes, labels = make_binned_rows(30_000)
    config = TrainingConfig(
        [TreeSpec()], binning, {0: (len(labels), labels.sum())}, False, 2, 0
    )
    rows = np.arange(len(labels))
    counts = histograms.pack_counts(1, labels)
    features = np.array([[2, 0], [1, 2], [0, 1]])
    expected = histograms.count_cells(codes, rows, rows % 3, counts, features, config)
    lookup_counts = record_argument_lengths(monkeypatch, histograms, "_sum_by_cell", 0)
    rows = np.argsort(-(rows % 3))
    assert np.array_equal(
        histograms.count_cells(codes, rows, rows % 3, counts[rows], features, config),
        expected,
    )
    assert not lookup_counts


def test_parcels_in_prunes_batches_outside_requested_range(spark, forest):
    batches = [
        (range(start, start + 3), spark.range(start, start + 3).toDF("parcel"))
        for start in (0, 3, 6, 9)
    ]
    pruned_df = replace(forest.stands[0], lots=batches).parcels_in(range(3, 8))
    assert sorted(row.parcel for row in pruned_df.collect()) == [3, 4, 5, 6, 7]
    assert "Range (0, 3" not in get_executed_plan(
        pruned_df
    ) and "Range (9, 12" not in get_executed_plan(pruned_df)
    assert "Range (3, 6" in get_executed_plan(pruned_df)


def test_scoring_plan_avoids_node_replication_for_large_trees_and_limits_row_replication_for_small_trees():
    parcel_bytes = np.full(320, 2**20)
    sizes = [2**21, 2**23, 2**25]
    options = {"row_bytes": 31, "shard_rows": 2**18}
    large_tree_plan = scoring._plan_bundles(
        parcel_bytes, np.full(320, 100_000), 8_000_000, sizes=sizes, **options
    )
    assert large_tree_plan.shards.tolist() == [1] * 160
    small_tree_plan = scoring._plan_bundles(
        parcel_bytes, np.full(320, 300_000), 300_000, sizes=sizes, **options
    )
    assert small_tree_plan.shards.tolist() == [2] * 10


@pytest.mark.parametrize("n_rows", [0, 6])
def test_empty_shards_do_not_affect_predictions(table, forest, n_rows):
    df = table.sort("id").limit(n_rows)
    scored_df = replace(forest, broadcast_bytes=0, shard_rows=1).predict_proba(df)
    assert sorted(scored_df.collect()) == sorted(forest.predict_proba(df).collect())


@pytest.mark.parametrize("missing", [0, 0.3])
@pytest.mark.parametrize(
    ("features_per_node", "surrogates"), [(None, 0), (None, 2), (20, 0)]
)
def test_wide_table_path_scans_fewer_cells_and_builds_same_trees(
    monkeypatch, missing, features_per_node, surrogates
):
    rng = np.random.default_rng(2)
    names = [f"x{i}" for i in range(20)]
    codes = rng.integers(1, 32, (20, 16_000)).astype(np.uint8)
    labels = rng.random(16_000) < 0.05 + 0.9 * (codes[3] > 24)
    weights = rng.integers(1, 4, 16_000)
    codes *= rng.random(codes.shape) >= missing
    codes[7], codes[8], codes[9], codes[10] = codes[3], 0, 5, codes[10] % 3
    binning = Binning(
        names,
        dict.fromkeys(names, range(30)),
        {},
        dict.fromkeys(names, np.arange(31) ** 2),
    )
    grid = itertools.product(["gini", "entropy"], ["best", "random"], [1, 9])
    specs = [
        TreeSpec(criterion=criterion, splitter=splitter, min_leaf=size)
        for criterion, splitter, size in grid
    ]
    config = TrainingConfig(
        specs,
        binning,
        {0: (16_000, labels.sum())},
        False,
        features_per_node,
        surrogates,
    )
    args = (
        create_leaves(config.layout, np.arange(8), 1),
        codes,
        np.arange(16_000) % 8,
        histograms.pack_counts(weights, labels),
    )

    cell_counts = record_argument_lengths(monkeypatch, histograms, "gini_gain", 0)
    nodes = subtrees.finish_subtrees(*args, config)
    wide_path_cells = sum(cell_counts)
    cell_counts.clear()
    monkeypatch.setattr(wide, "LEAST_FEATURES", 21)
    assert nodes.tobytes() == subtrees.finish_subtrees(*args, config).tobytes()
    assert wide_path_cells < 0.1 * sum(cell_counts)


@pytest.mark.parametrize("splitter", ["best", "random"])
def test_cells_per_scan_are_bounded_regardless_of_level_width(monkeypatch, splitter):
    dataset = *make_binned_rows(20_000)[:2], np.arange(20_000) % 2 == 0
    cell_counts = record_argument_lengths(
        monkeypatch, histograms._CumulativeCounts, "_running", 1
    )
    nodes = grow_subtrees_locally(*dataset, TreeSpec(splitter=splitter), surrogates=2)
    full_level_cells = max(cell_counts)
    cell_counts.clear()
    monkeypatch.setattr(subtrees, "LEVEL_CELLS", 50)
    assert (
        nodes.tobytes()
        == grow_subtrees_locally(
            *dataset, TreeSpec(splitter=splitter), surrogates=2
        ).tobytes()
    )
    assert max(cell_counts) <= 50 + 3 * 17 < full_level_cells / 4
