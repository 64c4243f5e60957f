"""Encoder and classifier tests using hand-computed values, a Newton solver and synthetic data with known signal."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import expr

from tests.brute_force import auc_of, fit_logistic_coefficients, logistic_loss
from tests.comparison import assert_matches_sql, connect
from tests.made_up import make_df
from visitodds import TooFewExamplesError
from visitodds.models import classifiers
from visitodds.models.calibration import fit_calibration
from visitodds.models.classifiers import BoostedTrees, Logistic, fit_model, predict
from visitodds.models.encoding import DesignEncoder, Scaling, split_features_by_type
from visitodds.models.trees import attribute_predictions, staged_log_odds
from visitodds.models.validation import (
    TreeGrid,
    backtest_by_month,
    select_best_result,
    cross_validate,
    score_holdout,
    score_out_of_fold,
    search_trees,
)
from visitodds.operators import lookup
from visitodds.operators.splits import assign_folds
from visitodds.plans.definitions import load_query_sql
from visitodds.plans.folder import DataFolder
from visitodds.plans.training.queries import fit_logistic_model
from visitodds.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from visitodds.sources.workspace import materialize

SMALL_ENSEMBLE = BoostedTrees(trees=4, depth=2)


@pytest.fixture(scope="module")
def planted(spark):
    """Return three months of synthetic feature rows where the target depends only on hit_range and brand."""
    rng = random.Random(4)
    rows = []
    for index in range(600):
        row = {name: rng.choice([None, *range(9)]) for name in NUMERIC_FEATURES}
        row |= {name: rng.choice([None, "a", "b"]) for name in CATEGORICAL_FEATURES}
        log_odds = (
            -4 + 3.5 * ((row["hit_range"] or 0) > 4) + 2.5 * (row["brand"] == "a")
        )
        target = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
        row |= {
            "session_id": str(index),
            "target": target,
            "model": f"rare{index % 300}",
            "month": index % 3,
        }
        rows.append(row)
    columns = {
        name: "bigint" if name in NUMERIC_FEATURES else "string"
        for name in ("session_id", *FEATURES)
    }
    df = make_df(spark, rows, columns | {"target": "bigint", "month": "bigint"})
    dated_df = df.withColumn(
        "visit_date", expr("make_date(2024, int(month) + 1, 15)")
    ).drop("month")
    return materialize(dated_df.coalesce(1), "planted")


@pytest.fixture(scope="module")
def trees(planted):
    return fit_model(planted, SMALL_ENSEMBLE)


def collect_probabilities(df) -> dict:
    return dict(df.select("session_id", "probability_of_1").collect())


def test_encoder_matches_hand_computed_values(spark):
    columns = {"size": "bigint", "flag": "bigint", "blank": "bigint", "kind": "string"}
    values = zip(
        [1, 2, 3, 10, 11, 12],
        [0, 0, 0, 0, 0, 1],
        [None] * 6,
        ["b", "a", None, "b", "a", "b"],
        strict=True,
    )
    encoder = DesignEncoder(list(columns)).fit(
        make_df(spark, [dict(zip(columns, row)) for row in values], columns)
    )
    assert encoder.scaling == {
        "size": Scaling(6, 1, 2.25, 6.5, 10.75),
        "flag": Scaling(6),
        "blank": Scaling(),
    }

    test_df = make_df(
        spark,
        [
            {"size": 15, "flag": 1, "blank": 4, "kind": "b"},
            {"kind": "unseen"},
            {"size": 15},
        ],
        columns,
    )
    assert [list(row.features) for row in encoder.transform(test_df).collect()] == [
        [1, 1, 4, 0, 1, 0],
        [-5.5 / 8.5, 0, 0, 0, 0, 0],
        [1, 0, 0, 0, 0, 1],
    ]
    assert encoder.describe(test_df, keep=[]).collect() == [
        (6, 1, 1, 4, 4),
        (6, -5.5 / 8.5, 0, 0, None),
        (6, 1, 0, 0, 5),
    ]


def test_high_cardinality_categories_are_not_stored_in_schema(spark):
    df = spark.range(50_000).selectExpr("id", "lpad(string(id), 5, '0') AS model")
    encoded_df = DesignEncoder(["model"]).fit(df).transform(df)
    assert len(encoded_df.schema.json()) < 2000
    assert encoded_df.filter("id = 31234").first().features == SparseVector(
        50_000, {31_234: 1.0}
    )


def test_ids_and_label_are_excluded_from_features(planted):
    assert split_features_by_type(planted) == (
        list(NUMERIC_FEATURES),
        list(CATEGORICAL_FEATURES),
    )


def test_logistic_coefficients_minimise_the_objective(spark, small_dir):
    connection = connect(small_dir)
    encoded_rows = connection.execute(
        load_query_sql("training_design_matrix")
    ).fetchall()
    design_matrix = numpy.zeros((len(encoded_rows), 1 + encoded_rows[0][2]))
    for vector, row in zip(design_matrix, encoded_rows, strict=True):
        vector[:9] = [1, *row[3:11]]
        vector[[slot + 1 for slot in row[11:]]] = 1
    targets = numpy.array([row[1] for row in encoded_rows])
    training_data = (
        design_matrix,
        targets,
        len(targets) / (2 * numpy.bincount(targets)[targets]),
    )

    coefficients = sorted(fit_logistic_model(spark, small_dir).collect())
    expected_layout = [
        (slot, name, None)
        for slot, name in enumerate(["intercept", *NUMERIC_FEATURES], start=-1)
    ]
    expected_layout += sorted(
        row[:3]
        for row in connection.execute(load_query_sql("one_hot_categories")).fetchall()
    )
    assert [row[:3] for row in coefficients] == expected_layout
    loss = logistic_loss(
        numpy.array([row.weight for row in coefficients]), *training_data
    )
    assert loss == pytest.approx(
        logistic_loss(fit_logistic_coefficients(*training_data), *training_data),
        rel=0.002,
    )


def test_tree_model_one_hot_encodes_every_category(spark, small_dir):
    encoder, classifier = fit_model(
        DataFolder(spark, small_dir).training_table().rows, BoostedTrees(trees=1)
    ).stages
    assert_matches_sql(
        encoder.category_slots(), load_query_sql("one_hot_categories"), small_dir
    )
    assert classifier.numFeatures == encoder.width


def test_trees_learn_rare_category(spark):
    constant_exprs = [
        f"{'0' if name in NUMERIC_FEATURES else 'string(NULL)'} AS {name}"
        for name in FEATURES
        if name != "model"
    ]
    model_expr = "if(id % 1000 = 0, 'rare', string(id % 7)) AS model"
    df = spark.range(30_000).selectExpr(
        *constant_exprs,
        model_expr,
        "int(id % 1000 = 0 OR pmod(hash(id), 10) = 0) AS target",
    )
    scored_df = predict(fit_model(df, BoostedTrees(trees=3)), df)
    mean_probabilities = dict(
        scored_df.groupBy("model").avg("probability_of_1").collect()
    )
    assert (
        mean_probabilities.pop("rare") > 0.85 and max(mean_probabilities.values()) < 0.6
    )


def test_trees_find_split_thresholds_without_sampling(spark):
    assert BoostedTrees().learner(10**9).getMaxBins() ** 2 >= 10**9


@pytest.mark.parametrize(
    "candidate",
    [Logistic(max_iterations=5), SMALL_ENSEMBLE],
    ids=lambda candidate: candidate.name,
)
def test_save_load_round_trip_preserves_probabilities(
    planted, candidate, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_INLINE_CATEGORIES", 100)
    model = fit_model(planted, candidate)
    model.save(str(tmp_path / "model"))
    unseen_category_df = planted.withColumn(
        "model", expr("if(target = 1, model, 'never seen')")
    )
    expected = collect_probabilities(predict(model, unseen_category_df))
    assert all(0 < probability < 1 for probability in expected.values())
    assert (
        collect_probabilities(
            predict(PipelineModel.load(str(tmp_path / "model")), unseen_category_df)
        )
        == expected
    )


def test_contributions_sum_to_log_odds_and_rank_informative_features_first(
    planted, trees
):
    attributions = attribute_predictions(trees, planted, ["session_id"]).collect()
    assert len(attributions) == 600 * len(FEATURES)
    log_odds = defaultdict(lambda: attributions[0].base_log_odds)
    for row in attributions:
        log_odds[row.session_id] += row.contribution
    probabilities = {
        session_id: 1 / (1 + math.exp(-value)) for session_id, value in log_odds.items()
    }
    assert probabilities == pytest.approx(
        collect_probabilities(predict(trees, planted))
    )

    ranking = {row.influence_rank: row.feature for row in attributions}
    assert sorted(ranking) == list(range(1, len(FEATURES) + 1))
    assert [ranking[1], ranking[2]] == ["hit_range", "brand"]


def test_staged_predictions_match_smaller_ensemble(planted, trees):
    staged_df = staged_log_odds(trees, planted, [2], ["session_id"])
    two_tree_model = fit_model(planted, BoostedTrees(trees=2, depth=2))
    staged_scores = collect_probabilities(
        staged_df.withColumn("probability_of_1", expr("1 / (1 + exp(-log_odds))"))
    )
    assert staged_scores == pytest.approx(
        collect_probabilities(predict(two_tree_model, planted))
    )


def test_out_of_fold_scoring_trains_only_on_other_folds(planted):
    scored_df = score_out_of_fold(planted, SMALL_ENSEMBLE, folds=2)
    folds_df = assign_folds(planted, 2)
    expected_df = predict(
        fit_model(folds_df.filter("fold = 1"), SMALL_ENSEMBLE),
        folds_df.filter("fold = 0"),
    )
    assert collect_probabilities(scored_df.filter("fold = 0")) == pytest.approx(
        collect_probabilities(expected_df)
    )
    assert auc_of(scored_df.collect()) > 0.8


def test_random_labels_give_chance_auc_with_one_encoder_fit_per_fold(
    planted, monkeypatch
):
    fit_calls, original_fit = [], DesignEncoder._fit
    monkeypatch.setattr(
        DesignEncoder,
        "_fit",
        lambda encoder, df: fit_calls.append(encoder) or original_fit(encoder, df),
    )
    random_label_df = planted.withColumn(
        "target", expr("int(pmod(xxhash64(session_id), 3) = 0)")
    )
    for result in cross_validate(
        random_label_df, [Logistic(), SMALL_ENSEMBLE], folds=2
    ):
        assert 0.4 < result.mean_auc < 0.6
    assert len(fit_calls) == 2


def test_grid_search_selects_settings_that_capture_both_features(planted):
    results = search_trees(
        planted, TreeGrid(depths=[1], learning_rates=[0.3], trees=[1, 4]), folds=2
    )
    assert [result.candidate.trees for result in results] == [1, 4]
    assert select_best_result(results) is results[1]
    assert select_best_result([results[0], results[0]]) is results[0]


def test_backtest_does_not_leak_test_month_labels(planted):
    candidate = Logistic(max_iterations=5)
    scored_df = backtest_by_month(planted, candidate)
    monthly_train_sizes = {
        (row.visit_month, row.fitted_rows) for row in scored_df.collect()
    }
    assert monthly_train_sizes == {(date(2024, 2, 1), 200), (date(2024, 3, 1), 400)}

    flipped_df = planted.filter("month(visit_date) < 3").withColumn(
        "target", expr("abs(month(visit_date) - 1 - target)")
    )
    february_scores = collect_probabilities(scored_df.filter("fitted_rows = 200"))
    assert collect_probabilities(
        backtest_by_month(flipped_df, candidate)
    ) == pytest.approx(february_scores)

    empty_result_df = backtest_by_month(planted.filter("target = 0"), candidate)
    assert empty_result_df.dtypes == scored_df.dtypes and empty_result_df.isEmpty()


def test_too_few_examples_raise_descriptive_error(planted):
    def limit_positives(count: int):
        return planted.filter("target = 0").unionByName(
            planted.filter("target = 1").limit(count)
        )

    with pytest.raises(TooFewExamplesError, match="found 0 converting"):
        fit_model(limit_positives(0), SMALL_ENSEMBLE)
    with pytest.raises(TooFewExamplesError, match="at least 4 .* found 3 converting"):
        cross_validate(limit_positives(3), [SMALL_ENSEMBLE])
    with pytest.raises(TooFewExamplesError):
        score_holdout(limit_positives(1), SMALL_ENSEMBLE)


def fit_and_calibrate(
    spark, counts_by_score: dict[float, tuple[int, int]], scores: list[float]
) -> list[float]:
    """Fit a calibration on (positive, negative) counts per score and apply it to the given scores."""
    columns = {"probability_of_1": "double", "target": "bigint"}
    training_rows = [
        {"probability_of_1": score, "target": target}
        for score, (positives, negatives) in counts_by_score.items()
        for target in [1] * positives + [0] * negatives
    ]
    test_df = make_df(spark, [{"probability_of_1": score} for score in scores], columns)
    calibration = fit_calibration(make_df(spark, training_rows, columns))
    return [row.calibrated_probability for row in calibration.apply(test_df).collect()]


def test_calibration_corrects_for_class_balancing(spark):
    # The scores overestimate the odds by a factor of 9.
    actual = fit_and_calibrate(
        spark, {0.5: (10, 90), 0.9: (50, 50)}, [0.0, 0.5, 0.75, 0.9, 1.0]
    )
    assert actual == pytest.approx([0, 0.1, 0.25, 0.5, 1], abs=0.01)


def test_calibration_never_reverses_the_ranking(spark):
    assert fit_and_calibrate(
        spark, {0.2: (30, 20), 0.8: (10, 40)}, [0.1, 0.9]
    ) == pytest.approx([0.4, 0.4], abs=0.01)
    assert fit_and_calibrate(spark, {0.2: (0, 99)}, [0.1, 0.9]) == pytest.approx(
        [0.005, 0.005]
    )
    assert fit_and_calibrate(spark, {}, [0.1, 0.9]) == pytest.approx([0.1, 0.9])


def test_logistic_fits_that_saturate_the_cluster_run_sequentially(planted, monkeypatch):
    monkeypatch.setattr(
        classifiers,
        "_fit_partitions",
        lambda spark, rows: spark.sparkContext.defaultParallelism + 1,
    )
    events, original_fit = [], LogisticRegression._fit

    def record_fit(estimator, design_df):
        events.append("start")
        model = original_fit(estimator, design_df)
        events.append("end")
        return model

    monkeypatch.setattr(LogisticRegression, "_fit", record_fit)
    cross_validate(planted, [Logistic(max_iterations=3)], folds=2)
    assert events == ["start", "end"] * 2
