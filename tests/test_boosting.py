"""Tests for gradient boosting on binned features, with MLlib's GBTClassifier on one-hot vectors as the reference."""

from collections import Counter

import numpy
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier

from visitodds.models import boosting
from visitodds.models.binning import BinnedBlock, build_binned_blocks, find_cuts
from visitodds.models.classifiers import BoostedTrees, fit_model, fit_models, predict
from visitodds.models.encoding import DesignEncoder, DesignEncoderModel
from visitodds.models.grown_trees import Tree
from visitodds.models.trees import attribute_predictions, tree_nodes
from visitodds.models.validation import (
    TreeGrid,
    cross_validate,
    score_holdout,
    search_trees,
)
from visitodds.operators.feature_tables import FeatureState, TrainingTable
from visitodds.operators.splits import assign_folds, count_classes, with_class_weights
from visitodds.operators.value_lists import ValueLists
from visitodds.schema import (
    CATEGORICAL_FEATURES,
    LISTED_COLUMNS,
    NUMERIC_FEATURES,
    OUTLIER_FEATURES,
)
from visitodds.sources import workspace
from visitodds.sources.tree_export import load_latest_export, publish_export
from visitodds.sources.workspace import materialize


def visits(spark, num_rows: int, models: int):
    """Generate synthetic features. The target depends on hit_range and the 'rare' car model; most models occur once."""
    columns = {name: f"pmod(hash(id, '{name}'), 9)" for name in NUMERIC_FEATURES}
    columns |= {
        name: f"nullif(string(pmod(hash(id, '{name}'), 5)), '0')"
        for name in CATEGORICAL_FEATURES
    }
    columns["hit_range"] = "int(pow(pmod(hash(id), 1000), 3) / 2e6)"
    columns["model"] = (
        f"CASE WHEN id % 50 = 0 THEN 'rare' WHEN id < {models} THEN string(id) ELSE string(id % 7) END"
    )
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id) AS session_id",
        *(f"{expr} AS {name}" for name, expr in columns.items()),
    )
    positive_pct = "10 + 30 * int(hit_range > 100) + 55 * int(model = 'rare')"
    return materialize(
        df.selectExpr(
            "*", f"int(pmod(xxhash64(session_id), 100) < {positive_pct}) AS target"
        ),
        "visits",
    )


@pytest.fixture(scope="module")
def rows(spark):
    return visits(spark, 3000, models=100)


@pytest.fixture
def without_dense_learner(monkeypatch):
    def fail_on_fit(estimator, dataset):
        raise AssertionError(
            "The learner that visits every slot of every row was used."
        )

    monkeypatch.setattr(GBTClassifier, "_fit", fail_on_fit)


def test_trees_match_mllib(rows):
    params = BoostedTrees(trees=6, depth=3)
    model = fit_model(rows, params)
    encoder, gbt_model = model.stages
    mllib_model = params.learner(3000).fit(
        encoder.transform(with_class_weights(rows, count_classes(rows)))
    )
    expected = PipelineModel([encoder, mllib_model])

    def get_tree_structures(fitted_model):
        return [
            {
                node_id: (node.slot, node.threshold, node.training_rows)
                for node_id, node in nodes.items()
            }
            for nodes in tree_nodes(fitted_model)
        ]

    def collect_scores(fitted_model):
        return dict(
            predict(fitted_model, rows)
            .select("session_id", "probability_of_1")
            .collect()
        )

    assert get_tree_structures(model) == get_tree_structures(expected)
    assert collect_scores(model) == pytest.approx(collect_scores(expected), abs=1e-10)
    assert gbt_model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )


def test_cross_validation_detects_predictive_category_at_high_cardinality(
    spark, without_dense_learner
):
    df = visits(spark, 60_000, models=50_000)
    rare_target_df = df.withColumn("target", (df.model == "rare").cast("int"))
    [result] = cross_validate(rare_target_df, [BoostedTrees(trees=2)], folds=2)
    assert result.mean_auc == 1 and sum(fold.n for fold in result.folds) == 60_000


def test_full_depth_trees_have_consistent_row_counts(rows, without_dense_learner):
    for nodes in tree_nodes(fit_model(rows, BoostedTrees(trees=2, depth=6))):
        assert nodes[1].training_rows == 3000 and 63 < max(nodes) < 128
        for node_id, node in nodes.items():
            assert node.training_rows >= 20
            if node.slot is not None:
                assert (
                    node.training_rows
                    == nodes[2 * node_id].training_rows
                    + nodes[2 * node_id + 1].training_rows
                )


def test_fit_is_independent_of_partitioning(rows, without_dense_learner, monkeypatch):
    params = BoostedTrees(trees=5)
    single_task_trees = tree_nodes(fit_model(rows, params))
    monkeypatch.setattr("visitodds.models.boosting._MAX_ROWS_PER_TASK", 1000)
    assert tree_nodes(fit_model(rows.repartition(5), params)) == single_task_trees


def test_grid_candidates_share_one_pass_per_tree_level(rows, monkeypatch):
    grid = [
        BoostedTrees(trees=5, depth=2, learning_rate=0.1),
        BoostedTrees(trees=2, depth=1),
    ]
    expected_trees = [tree_nodes(fit_model(rows, params)) for params in grid]
    passes, original_total = [], boosting._total
    monkeypatch.setattr(
        boosting, "_total", lambda sums: passes.append(sums) or original_total(sums)
    )
    assert [tree_nodes(model) for model in fit_models(rows, grid)] == expected_trees
    assert len(passes) == 5 * 2


def test_attributions_are_nonzero_only_for_split_features(rows, without_dense_learner):
    model = fit_model(rows, BoostedTrees(trees=3, depth=1))
    split_features = {
        model.stages[0].feature_at(nodes[1].slot) for nodes in tree_nodes(model)
    }
    attributions_df = attribute_predictions(model, rows, ["session_id"])
    assert attributions_df.count() == 3000 * 21
    assert {
        row.feature for row in attributions_df.filter("contribution != 0").collect()
    } == split_features


def test_binned_rows_use_about_one_byte_per_feature_at_high_cardinality(spark):
    df = spark.range(6000).selectExpr(
        "id % 2 AS target", "1D AS weight", "id % 9 AS size", "string(id % 3000) model"
    )
    encoder = DesignEncoder(["size", "model"]).fit(df)
    encoded_df = encoder.describe(df, ["target", "weight"])
    cuts = find_cuts(encoded_df, encoder, max_bins=32, min_leaf_rows=2)
    assert [len(feature.values) for feature in cuts] == [8, 3000]
    blocks = build_binned_blocks(encoded_df, cuts, partitions=2).collect()
    assert sum(codes.nbytes for block in blocks for codes in block.codes) == 6000 * 3
    assert {code for block in blocks for code in block.codes[1]} == set(range(1, 3001))


def test_saved_model_preserves_params_and_scores_unseen_categories(
    rows, without_dense_learner, tmp_path
):
    model = fit_model(rows, BoostedTrees(trees=2, depth=3, learning_rate=0.2))
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert (loaded.stages[1].getMaxDepth(), loaded.stages[1].treeWeights) == (
        3,
        [1, 0.2],
    )
    unseen_df = rows.replace("rare", "never seen", "model")
    assert predict(loaded, unseen_df).collect() == predict(model, unseen_df).collect()


def test_all_null_features_predict_probability_one_half(
    rows, without_dense_learner, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 4)
    null_exprs = [
        f"if(false, {name}, NULL) AS {name}"
        for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    ]
    null_features_df = rows.selectExpr("target", *null_exprs)
    scored_df = predict(
        fit_model(null_features_df, BoostedTrees(trees=9)), null_features_df
    )
    assert [
        row[0] for row in scored_df.select("probability_of_1").distinct().collect()
    ] == pytest.approx([0.5])


def test_rare_category_is_classified_correctly_in_holdout(rows, without_dense_learner):
    rare_target_df = rows.withColumn("target", (rows.model == "rare").cast("int"))
    holdout_rows = (
        score_holdout(rare_target_df, BoostedTrees(trees=2))
        .filter("held_out")
        .collect()
    )
    assert len(holdout_rows) == 900 and all(
        row.target == (row.probability_of_1 > 0.5) for row in holdout_rows
    )


def compute_root_sums(monkeypatch, is_first: bool):
    """Return root histogram sums, expected counts and the bincount call count for positive rows with six features."""
    sizes = [2, 5, 5, 9, 16, 300]
    rng = numpy.random.default_rng(1)
    block = BinnedBlock(
        1,
        [
            rng.integers(size, size=50_000, dtype=numpy.min_scalar_type(size))
            for size in sizes
        ],
    )
    counts = [
        count for codes in block.codes for count in numpy.bincount(codes)[1:].tolist()
    ] + [block.rows]
    calls, original_bincount = [], numpy.bincount
    monkeypatch.setattr(
        numpy, "bincount", lambda *args: calls.append(args) or original_bincount(*args)
    )
    shapes = [(False, size - 1) for size in sizes]
    request = boosting._HistogramRequest(0, Tree(1.0, []), [0], [], is_first)
    [[[sums]]] = boosting._partition_sums(
        shapes, 2.0**-30, [request], [(block, [numpy.zeros(block.rows)])]
    )
    return sums[:, 1].tolist(), counts, len(calls)


def test_feature_histograms_share_passes_and_are_exact(monkeypatch):
    sums, counts, num_passes = compute_root_sums(monkeypatch, is_first=True)
    assert sums == [counts, counts] and num_passes == 4


def test_grid_search_matches_cross_validation_without_assembling_vectors(
    rows, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(DesignEncoderModel, "assemble")
        grid_results = search_trees(
            rows, TreeGrid(depths=[1, 3], learning_rates=[0.3], trees=[1, 2]), folds=2
        )
    cv_results = cross_validate(
        rows, [result.candidate for result in grid_results], folds=2
    )
    assert [result.mean_auc for result in grid_results] == pytest.approx(
        [result.mean_auc for result in cv_results]
    )


def test_exported_model_scores_unseen_categories_without_higher_order_functions(
    spark, rows, tmp_path, capsys
):
    model = fit_model(rows, BoostedTrees(trees=2, depth=6))
    state = FeatureState(
        ValueLists(dict.fromkeys(LISTED_COLUMNS, [])),
        dict.fromkeys(OUTLIER_FEATURES, 1000.0),
    )
    publish_export(model, TrainingTable(rows, state), str(tmp_path))
    unseen_df = rows.replace("3", "never seen", ["model", "brand"])
    scored_df = load_latest_export(spark, str(tmp_path)).score(
        unseen_df, ["session_id"]
    )
    expected_df = predict(model, unseen_df).select("session_id", "probability_of_1")
    assert dict(scored_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-12
    )
    scored_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


@pytest.fixture
def feature_copies(monkeypatch):
    """Record the paths of scratch tables written during a test that contain all categorical features."""
    paths, original_write = [], workspace.write_table

    def record_write(df, path):
        if set(CATEGORICAL_FEATURES) <= set(df.columns):
            paths.append(path)
        return original_write(df, path)

    monkeypatch.setattr(workspace, "write_table", record_write)
    return paths


def test_fold_assignment_matches_on_small_and_large_data_paths(rows, request):
    duplicated_df = rows.union(rows.filter("hit_range = 0")).replace(
        "7", None, "session_id"
    )
    window_folds = Counter(assign_folds(duplicated_df).collect())
    request.getfixturevalue("as_if_large")
    assert Counter(assign_folds(duplicated_df).collect()) == window_folds
    assert assign_folds(rows.filter("target = 2")).isEmpty()


def test_cross_validation_materializes_features_once(rows, as_if_large, feature_copies):
    [result] = cross_validate(rows, [BoostedTrees(trees=1, depth=1)], folds=2)
    assert sum(fold.n for fold in result.folds) == 3000 and len(feature_copies) == 1


def test_root_histograms_after_first_tree_sum_only_residuals(monkeypatch):
    (_, residuals), counts, num_passes = compute_root_sums(monkeypatch, is_first=False)
    assert residuals == [2 * count for count in counts] and num_passes == 2


def test_split_thresholds_are_computed_without_category_join(rows, monkeypatch, capsys):
    params = BoostedTrees(trees=1)
    expected_trees = tree_nodes(fit_model(rows, params))
    monkeypatch.setattr("visitodds.operators.lookup.MAX_INLINE_CATEGORIES", 50)
    monkeypatch.setattr(
        boosting, "find_cuts", lambda df, *args: df.explain() or find_cuts(df, *args)
    )
    model = fit_model(rows, params)
    assert (
        model.stages[0].categories.joined == {"model"}
        and tree_nodes(model) == expected_trees
    )
    plan = capsys.readouterr().out
    assert "hit_range_scaled" in plan and "Join" not in plan


def test_holdout_materializes_features_once(rows, as_if_large, feature_copies):
    scored_rows = score_holdout(rows, BoostedTrees(trees=1, depth=1)).collect()
    split_counts = Counter(
        (row.held_out, row.probability_of_1 is not None) for row in scored_rows
    )
    assert (
        split_counts == {(True, True): 901, (False, False): 2099}
        and len(feature_copies) == 1
    )


def test_fit_with_long_tail_categories_does_not_materialize_features(
    rows, request, monkeypatch, feature_copies
):
    params = BoostedTrees(trees=2, min_leaf_rows=rows.filter("model = 'rare'").count())
    expected_trees = tree_nodes(fit_model(rows, params))
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr("visitodds.operators.lookup.MAX_INLINE_CATEGORIES", 50)
    model = fit_model(rows, params)
    assert tree_nodes(model) == expected_trees and not feature_copies
    slot_at_min_leaf_size = (
        model.stages[0].category_slots().filter("category = 'rare'").first().slot
    )
    assert slot_at_min_leaf_size in {
        node.slot for nodes in expected_trees for node in nodes.values()
    }


def test_scoring_looks_up_only_split_categories(rows, as_if_large, monkeypatch, capsys):
    monkeypatch.setattr("visitodds.operators.lookup.MAX_INLINE_CATEGORIES", 50)
    model = fit_model(rows, BoostedTrees(trees=2, depth=5))
    unseen_df = rows.replace("3", "never seen", ["model", "brand"])
    scored_df = predict(model, unseen_df).select("session_id", "probability_of_1")
    scored_df.explain()
    assert "Join" not in capsys.readouterr().out
    full_vector_scores = (
        model.transform(unseen_df).select("session_id", "probability").collect()
    )
    assert dict(scored_df.collect()) == {
        session_id: probs[1] for session_id, probs in full_vector_scores
    }
    assert model.stages[0].categories.joined == {"model"}
