"""Tests for ROC AUC, classification cutoffs, class weights and stratified splits."""

import math
import random
from collections import Counter

import numpy
import pytest

from tests.brute_force import pairwise_auc
from tests.comparison import assert_same_rows, connect
from tests.made_up import STATE_COLUMNS, WEIGHT_COLUMNS, make_df, version, weight
from visitodds.operators.metrics import (
    confusion_by_cutoff,
    gains_by_decile,
    roc_auc,
    roc_auc_with_error,
)
from visitodds.operators.splits import (
    assign_folds,
    assign_holdout,
    count_classes,
    with_class_weights,
)
from visitodds.plans.definitions import resolve_sql_includes
from visitodds.plans.encoding.queries import stratified_folds
from visitodds.plans.evaluation.queries import (
    saved_model_roc_auc,
    version_prediction_changes,
)
from visitodds.plans.folder import DataFolder
from visitodds.reports import model_quality
from visitodds.reports.model_quality import auc_by_version

SCORED_COLUMNS = {
    "session_id": "string",
    "probability_of_1": "double",
    "target": "bigint",
}


def scored(spark, records):
    return make_df(
        spark,
        [dict(zip(SCORED_COLUMNS, record, strict=True)) for record in records],
        SCORED_COLUMNS,
    )


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    df = scored(
        spark,
        [
            ("a", 0.8, 1),
            ("a", 0.4, 1),
            ("a", 0.4, 0),
            ("a", 0.1, 0),
            ("a", None, 0),
            ("b", 0.5, 1),
        ],
    )
    auc_by_session = roc_auc(df, groups=["session_id"]).collect()
    assert {row.session_id: row.roc_auc for row in auc_by_session} == {
        "a": 0.875,
        "b": None,
    }
    assert roc_auc(df.limit(0)).select("n", "roc_auc").first() == (0, None)


def test_auc_matches_pairwise_reference(spark, either_route):
    rng = random.Random(2)
    groups = ["big", "big", "big", "small", None]
    records = [
        (rng.choice(groups), round(rng.random(), 2), int(rng.random() < 0.3))
        for _ in range(900)
    ]
    expected = [
        (group, pairwise_auc(record[1:] for record in records if record[0] == group))
        for group in set(groups)
    ]
    actual_df = roc_auc(scored(spark, records), groups=["session_id"]).select(
        "session_id", "roc_auc"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_auc_standard_error_matches_pairwise_reference(spark, either_route):
    rng = random.Random(3)
    positives, negatives = (
        numpy.round([rng.gauss(mean, 1) for _ in range(n)], 1)
        for mean, n in ((1, 40), (0, 160))
    )
    concordance = (numpy.sign(positives[:, None] - negatives[None, :]) + 1) / 2
    std_error = math.sqrt(
        concordance.mean(axis=1).var(ddof=1) / 40
        + concordance.mean(axis=0).var(ddof=1) / 160
    )

    records = [("a", score, 1) for score in positives] + [
        ("a", score, 0) for score in negatives
    ]
    records += [
        ("one positive", 0.9, 1),
        ("one positive", 0.1, 0),
        ("one positive", 0.2, 0),
        (None, 0.5, 0),
    ]
    assert_same_rows(
        roc_auc_with_error(scored(spark, records), ["session_id"]).collect(),
        [
            ("a", 200, 40, float(concordance.mean()), std_error),
            ("one positive", 3, 1, 1.0, None),
            (None, 1, 0, None, None),
        ],
    )


def test_score_equal_to_cutoff_is_predicted_negative(spark):
    df = scored(spark, [("a", percent / 100, 1) for percent in range(101)])
    assert {row.cut_percent: row.tp for row in confusion_by_cutoff(df).collect()} == {
        cutoff: 100 - cutoff for cutoff in range(1, 100)
    }
    assert_same_rows(
        confusion_by_cutoff(df.limit(0)).collect(),
        [(cutoff, 0, 0, 0, 0, None, None, None) for cutoff in range(1, 100)],
    )


def test_tied_rows_share_a_decile(spark):
    df = scored(
        spark,
        [("a", 0.9, 1), *[("a", 0.5, 1), ("a", 0.5 + 1e-12, 0)] * 4, ("a", 0.1, 0)],
    )
    assert_same_rows(
        gains_by_decile(df).collect(),
        [(1, 1, 1, 2.0, 0.2), (2, 8, 4, 1.0, 1.0), (10, 1, 0, 0.0, 1.0)],
    )


@pytest.fixture(scope="module")
def scores_by_version(awkward_dir) -> dict[int, list[tuple]]:
    """Map each saved version to (probability, target) pairs for all new sessions, in the same row order."""
    connection = connect(awkward_dir)
    connection.execute("CREATE TABLE all_versions AS FROM saved_state")
    connection.execute(
        "CREATE TABLE numbered AS SELECT * REPLACE (row_number() OVER () AS client_id) FROM new_sessions"
    )
    connection.execute("CREATE OR REPLACE VIEW new_sessions AS FROM numbered")
    scores = {}
    for version_no in (1, 2, 3):
        connection.execute(
            f"CREATE OR REPLACE VIEW saved_state AS FROM all_versions WHERE version = {version_no}"
        )
        scores_sql = resolve_sql_includes(
            "SELECT probability_of_1, target FROM $new_scores ORDER BY client_id"
        )
        scores[version_no] = connection.execute(scores_sql).fetchall()
    return scores


def test_each_saved_version_is_compared_row_by_row(
    spark, awkward_dir, scores_by_version, either_route
):
    probabilities = {
        version_no: numpy.array([pair[0] for pair in pairs])
        for version_no, pairs in scores_by_version.items()
    }
    expected = []
    for version_no, scores in probabilities.items():
        positive, latest_positive, abs_diff = (
            scores > 0.5,
            probabilities[3] > 0.5,
            abs(scores - probabilities[3]),
        )
        counts = [
            int(mask.sum())
            for mask in (
                positive,
                positive & ~latest_positive,
                ~positive & latest_positive,
            )
        ]
        expected.append(
            (
                version_no,
                len(scores),
                *counts,
                float(abs_diff.mean()),
                float(abs_diff.max()),
            )
        )
    assert_same_rows(version_prediction_changes(spark, awkward_dir).collect(), expected)


def test_each_saved_version_is_evaluated_with_its_own_state(
    spark, awkward_dir, scores_by_version, either_route
):
    expected = []
    for version_no, pairs in scores_by_version.items():
        class_counts = Counter(target for _, target in pairs)
        expected.append(
            (
                version_no,
                class_counts[0] + class_counts[1],
                class_counts[1],
                pairwise_auc(pairs),
                0.8,
            )
        )
    best = max(expected, key=lambda row: row[3])
    assert_same_rows(
        saved_model_roc_auc(spark, awkward_dir).collect(),
        [(*row, row is best) for row in expected],
    )


def test_best_version_is_lowest_on_tie_and_unset_without_auc(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(model_quality, "_VERSIONS_AT_ONCE", 2)
    states = make_df(
        spark, [version(version_no) for version_no in (3, 2, 1)], STATE_COLUMNS
    )
    weights = make_df(
        spark,
        [weight("hit_range", 0.1, version=version_no) for version_no in (2, 3)],
        WEIGHT_COLUMNS,
    )
    sessions = DataFolder(spark, small_dir).sessions("train")
    hits = DataFolder(spark, small_dir).hits("train")
    auc_rows = sorted(auc_by_version(sessions, hits, states, weights).collect())
    assert [row.is_best for row in auc_rows] == [False, True, False]
    assert auc_rows[0].roc_auc == 0.5 < auc_rows[1].roc_auc == auc_rows[2].roc_auc

    null_auc_rows = auc_by_version(sessions.limit(0), hits, states, weights).collect()
    assert_same_rows(
        null_auc_rows,
        [(version_no, 0, 0, None, 0.8, False) for version_no in (1, 2, 3)],
    )
    assert auc_by_version(sessions, hits, states.limit(0), weights).collect() == []


def test_balanced_weights(spark):
    df = scored(spark, [("a", 0.0, 0)] * 8 + [("a", 0.0, 1)] * 2)
    weighted_df = with_class_weights(df, count_classes(df))
    assert dict(weighted_df.select("target", "weight").collect()) == {0: 0.625, 1: 2.5}


@pytest.fixture
def with_copies():
    """Return 101 negative records, including 40 identical ones, and 13 positive records."""
    return [(str(index), 0.0, int(index < 13)) for index in range(74)] + [
        ("copy", 0.0, 0)
    ] * 40


def test_folds_are_stratified_and_independent_of_input_order(
    spark, either_route, with_copies
):
    folds = assign_folds(scored(spark, with_copies)).collect()
    assert sorted(Counter(row.fold for row in folds if row.target == 0).items()) == [
        (0, 26),
        (1, 25),
        (2, 25),
        (3, 25),
    ]
    assert sorted(Counter(row.fold for row in folds if row.target == 1).items()) == [
        (0, 4),
        (1, 3),
        (2, 3),
        (3, 3),
    ]
    assert_same_rows(
        assign_folds(scored(spark, with_copies[::-1]).repartition(5)).collect(), folds
    )


def test_holdout_is_stratified_and_independent_of_input_order(
    spark, either_route, with_copies
):
    split = assign_holdout(scored(spark, with_copies)).collect()
    assert Counter(row.target for row in split if row.held_out) == {0: 31, 1: 4}
    assert_same_rows(
        assign_holdout(scored(spark, with_copies[::-1]).repartition(5)).collect(), split
    )


def test_small_and_large_data_paths_assign_same_folds(spark, small_dir, request):
    folds = stratified_folds(spark, small_dir).collect()
    training_rows = connect(small_dir).execute(
        resolve_sql_includes("SELECT session_id, target FROM $build_training_table")
    )
    assert_same_rows([row[:2] for row in folds], training_rows.fetchall())
    features_df = assign_folds(DataFolder(spark, small_dir).training_table().rows)
    assert_same_rows(
        features_df.select("session_id", "target", "fold").collect(), folds
    )
    request.getfixturevalue("as_if_large")
    assert_same_rows(stratified_folds(spark, small_dir).collect(), folds)
