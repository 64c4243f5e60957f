"""Check model-fitting queries against reference SQL and measure their accuracy on unseen sessions."""

import logging
import math
import statistics
from collections import Counter, defaultdict

import pytest

from tests.brute_force import auc_of, pairwise_auc
from tests.comparison import assert_same_rows, connect
from visitodds.models.linear import LinearModel
from visitodds.plans.definitions import resolve_sql_includes
from visitodds.plans.folder import DataFolder
from visitodds.plans.scoring.queries import calibrate_probabilities, score_new_sessions
from visitodds.plans.training import queries
from visitodds.schema import FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def ask(medium_dir):
    connection = connect(medium_dir)
    return lambda sql: connection.execute(resolve_sql_includes(sql)).fetchall()


@pytest.fixture(scope="module")
def training_rows(ask):
    return ask("SELECT session_id, target FROM $build_training_table")


@pytest.fixture(scope="module")
def new_outcomes(ask):
    return dict(
        ask("WITH hits AS (FROM new_hits) SELECT session_id, target FROM $hit_rollup")
    )


def test_boosted_trees_fit_training_rows_with_balanced_classes(
    spark, medium_dir, training_rows
):
    rows = queries.fit_boosted_trees(spark, medium_dir).collect()
    assert_same_rows([row[:2] for row in rows], training_rows)
    assert all(row.prediction == (row.probability_of_1 > 0.5) for row in rows)
    assert auc_of(rows) > 0.85
    class_means = [
        statistics.fmean(row.probability_of_1 for row in rows if row.target == label)
        for label in (0, 1)
    ]
    assert 0.4 < statistics.fmean(class_means) < 0.6


def test_cross_validation_covers_all_rows_and_selects_best_model(
    spark, medium_dir, training_rows
):
    rows = queries.cross_validate_models(spark, medium_dir).collect()
    for model_type in ("logistic", "boosted_trees"):
        folds = [row for row in rows if row.type == model_type]
        scores = [row.roc_auc for row in folds]
        assert [row.fold for row in folds] == [0, 1, 2, 3]
        assert sum(row.test_rows for row in folds) == len(training_rows)
        assert sum(row.test_positives for row in folds) == sum(
            target for _, target in training_rows
        )
        assert folds[0].mean_auc == pytest.approx(statistics.fmean(scores))
        assert folds[0].std_auc == pytest.approx(statistics.pstdev(scores))
        assert 0.75 < folds[0].mean_auc < 0.95
        assert folds[0].is_best == (
            folds[0].mean_auc == max(row.mean_auc for row in rows)
        )


def test_registered_weights_rank_new_sessions(spark, medium_dir, ask, new_outcomes):
    weights = queries.register_logistic_model(spark, medium_dir)
    terms = [(name, None) for name in ("intercept", *NUMERIC_FEATURES)]
    terms += ask("SELECT feature, category FROM $one_hot_categories")
    [(version,)] = ask("SELECT max(version) + 1 FROM saved_state")
    assert_same_rows(
        weights.select("version", "feature", "category").collect(),
        [(version, *term) for term in terms],
    )

    data = DataFolder(spark, medium_dir)
    rows = (
        LinearModel(weights)
        .score(data.new_features(data.training_table().state))
        .collect()
    )
    assert (
        pairwise_auc(
            (row.probability_of_1, new_outcomes.get(row.session_id)) for row in rows
        )
        > 0.75
    )


def test_training_run_returns_model_card(spark, medium_dir, training_rows):
    [card] = queries.train_conversion_model(spark, medium_dir).collect()
    assert list(card.asDict()) == [
        "version",
        "type",
        "roc_auc",
        "training_rows",
        "positive_rows",
    ]
    assert (
        card.version == 1
        and card.type in ("logistic", "boosted_trees")
        and 0.75 < card.roc_auc < 0.95
    )
    assert (card.training_rows, card.positive_rows) == (
        len(training_rows),
        sum(target for _, target in training_rows),
    )


def test_grid_search_includes_max_depth_and_flags_single_best_result(spark, small_dir):
    rows = queries.tune_boosted_trees(spark, small_dir).collect()
    assert list(rows[0].asDict()) == [
        "depth",
        "trees",
        "learning_rate",
        "mean_auc",
        "std_auc",
        "is_best",
    ]
    assert len({row[:3] for row in rows}) == len(rows) and (6, 60) in {
        row[:2] for row in rows
    }
    assert [row.mean_auc for row in rows if row.is_best] == [
        max(row.mean_auc for row in rows)
    ]
    assert all(0.5 < row.mean_auc < 1 and 0 <= row.std_auc < 0.3 for row in rows)


def test_feature_contributions_sum_to_each_prediction(spark, medium_dir, ask):
    rows = queries.explain_tree_predictions(spark, medium_dir).collect()
    ids = ask("SELECT session_id, client_id FROM new_sessions")
    assert_same_rows(
        [(*row[:2], row.feature) for row in rows],
        [(*pair, name) for pair in ids for name in FEATURES],
    )
    by_prediction = defaultdict(list)
    for row in rows:
        by_prediction[row[:4]].append(row.contribution)
    for (_, _, probability, base), contributions in by_prediction.items():
        assert 1 / (
            1 + math.exp(-base - len(FEATURES) * statistics.fmean(contributions))
        ) == pytest.approx(probability)
    importances = [
        importance
        for _, importance in sorted(
            {(row.influence_rank, row.influence) for row in rows}
        )
    ]
    assert len(importances) == len(FEATURES) and importances == sorted(
        importances, reverse=True
    )


def test_traversing_exported_trees_reproduces_node_row_counts(spark, medium_dir, ask):
    nodes = {
        row[:2]: row for row in queries.export_tree_model(spark, medium_dir).collect()
    }
    node_counts = Counter()
    scores = []
    design_matrix = ask("FROM $training_design_matrix")
    for row in design_matrix:
        vector = dict(enumerate(row[3:11])) | dict.fromkeys(row[11:], 1)
        log_odds = 0
        for tree in range(60):
            node = nodes[tree, 1]
            node_counts[node[:2]] += 1
            while node.leaf_value is None:
                node = nodes[
                    tree, 2 * node.node + (vector.get(node.slot, 0) > node.threshold)
                ]
                node_counts[node[:2]] += 1
            log_odds += node.leaf_value
        scores.append((1 / (1 + math.exp(-log_odds)), row[1]))
    assert node_counts == {key: node.training_rows for key, node in nodes.items()}
    assert (
        pairwise_auc(scores) > 0.9 and 63 < max(node_id for _, node_id in nodes) < 128
    )
    class_means = [
        statistics.fmean(prob for prob, target in scores if target == label)
        for label in (0, 1)
    ]
    assert 0.4 < statistics.fmean(class_means) < 0.6

    categories_by_slot = {row[0]: row for row in ask("FROM $one_hot_categories")}
    categorical_splits = [
        node for node in nodes.values() if node.slot in categories_by_slot
    ]
    assert all(
        node[2:5] == categories_by_slot[node.slot][:3] for node in categorical_splits
    )
    assert min(
        categories_by_slot[node.slot][3] for node in categorical_splits
    ) < 0.01 * len(design_matrix)


def test_out_of_fold_scores(spark, medium_dir, training_rows):
    rows = queries.out_of_fold_scores(spark, medium_dir).collect()
    assert_same_rows([row[:2] for row in rows], training_rows)
    assert (
        0.75
        < statistics.fmean(
            auc_of(row for row in rows if row.fold == fold) for fold in range(4)
        )
        < 0.95
    )


def test_holdout_scores_only_held_out_rows_and_logs_auc(
    spark, medium_dir, training_rows, caplog
):
    caplog.set_level(logging.INFO, "visitodds")
    rows = queries.holdout_evaluation(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert_same_rows([row[:2] for row in rows], training_rows)
    assert all(row.held_out == (row.probability_of_1 is not None) for row in rows)
    for target, count in Counter(row.target for row in rows).items():
        assert abs(sum(row.target == target for row in held_out) - 0.3 * count) < 1
    assert 0.75 < auc_of(held_out) < 0.95
    assert float(
        caplog.messages[-1].removeprefix("Held-out ROC AUC: ")
    ) == pytest.approx(auc_of(held_out))


def test_monthly_backtest(spark, medium_dir, caplog):
    caplog.set_level(logging.INFO, "visitodds")
    rows = queries.monthly_backtest(spark, medium_dir).collect()
    months = sorted(Counter((row.visit_month, row.fitted_rows) for row in rows).items())
    for ((_, train_count), test_count), ((_, next_train_count), _) in zip(
        months, months[1:], strict=False
    ):
        assert train_count + test_count == next_train_count
    assert len(caplog.messages) == len(months) > 1
    assert 0.7 < auc_of(rows) < 0.95


def test_pre_goal_model_has_predictive_power(spark, medium_dir, ask):
    rows = queries.pre_goal_model(spark, medium_dir).collect()
    expected = ask(
        "SELECT session_id, client_id, target FROM $new_scores WHERE target IS NOT NULL"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert 0.6 < auc_of(rows) < 0.95


def test_saved_trees_rank_new_sessions(spark, medium_dir, ask, new_outcomes):
    rows = score_new_sessions(spark, medium_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], ask("SELECT session_id, client_id FROM new_sessions")
    )
    assert all(
        0 <= row.probability_of_1 <= 1
        and row.prediction == (row.probability_of_1 > 0.5)
        for row in rows
    )
    assert (
        pairwise_auc(
            (row.probability_of_1, new_outcomes.get(row.session_id)) for row in rows
        )
        > 0.78
    )


def test_calibrated_probabilities_beat_constant_baseline(
    spark, medium_dir, ask, new_outcomes
):
    rows = calibrate_probabilities(spark, medium_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        ask("SELECT session_id, client_id, probability_of_1 FROM $new_scores"),
    )
    in_score_order = [
        row.calibrated_probability
        for row in sorted(rows, key=lambda row: row.probability_of_1)
    ]
    assert in_score_order == sorted(in_score_order)

    rows_with_hits = [row for row in rows if row.session_id in new_outcomes]
    labelled_scores = [
        (row.calibrated_probability, new_outcomes[row.session_id])
        for row in rows_with_hits
    ]
    base_rate = statistics.fmean(target for _, target in labelled_scores)
    assert statistics.fmean(prob for prob, _ in labelled_scores) == pytest.approx(
        base_rate, abs=0.03
    )
    assert statistics.fmean(
        (prob - target) ** 2 for prob, target in labelled_scores
    ) < base_rate * (1 - base_rate)
