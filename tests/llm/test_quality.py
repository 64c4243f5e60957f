"""Test quality rules against SQL and hand-built cases, and the classifier on held-out labels. Bad text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import pairwise_auc
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from visitodds.llm.definitions import DOCUMENT_RULE_VERDICTS_SQL
from visitodds.llm.quality_classifier import (
    HashedNgrams,
    QualityModel,
    FtrlOptimiser,
    TrainingConfig,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from visitodds.llm.quality_rules import (
    Rule,
    apply_quality_rules,
    filter_by_quality_rules,
)
from visitodds.llm.queries import (
    document_quality_scores,
    document_quality_rule_results,
    is_held_out,
    train_quality_model_from_dir,
    read_table,
)

WORDS = generate_words(1, 60)
CLEAN_TEXT = " ".join(WORDS)
LINES = [" ".join(WORDS[start : start + 4]) for start in range(0, 60, 4)]
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(WORDS[:9]),
    "repeated_passages": " ".join(WORDS + WORDS[:7]),
    "word_length": " ".join(word * 9 for word in WORDS[:20]),
    "symbols": CLEAN_TEXT + " #*$%&|<",
    "capitals": " ".join(WORDS[:20]).upper(),
    "stop_words": " ".join(word + "x" for word in WORDS),
    "repeated_lines": "\n".join(WORDS[:11] + WORDS[10::-1] + WORDS[:11:2]),
    "bullet_lines": "\n".join(f"- {line}" for line in LINES),
    "ellipsis_lines": "\n".join(f"{line}..." for line in LINES),
}
LABEL_SCHEMA = "doc_id long, label int"


def test_rules_match_sql_on_sample_documents(spark, medium_dir, capsys):
    results_df = document_quality_rule_results(spark, medium_dir)
    assert_matches_sql(results_df, DOCUMENT_RULE_VERDICTS_SQL, medium_dir)
    results_df.filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and plan.count("p{Lu}") == 1


def test_rules_match_sql_on_edge_case_texts(spark, tmp_path):
    at_repetition_threshold = " ".join(WORDS[:45] + WORDS[:5])
    repetitive_texts = ["a " * count for count in range(4, 8)] + [
        "a b c d e f x a b c d e f",
        "l\n \nl\n \n\nl \nl\r",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        *repetitive_texts,
        at_repetition_threshold,
        CLEAN_TEXT,
        CLEAN_TEXT,
        " ".join(generate_words(2, 40_000) * 2),
    ]
    with_conflicting_columns(
        documents(spark, texts), "kept", "n_words", "words"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        document_quality_rule_results(spark, str(tmp_path)),
        DOCUMENT_RULE_VERDICTS_SQL,
        tmp_path,
    )


def test_each_rule_flags_only_its_own_violation(spark):
    results = (
        apply_quality_rules(
            documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in results] == [
        *([name] for name in FAILING_TEXT_BY_RULE),
        [],
    ]
    assert [row.base_failed for row in results[:3]] == [True, True, False]


def test_custom_rules_filter_rows_and_preserve_columns(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [CLEAN_TEXT, CLEAN_TEXT, CLEAN_TEXT + " more", None],
            [None, None, 1, 2],
        ),
        "kept",
        "row",
    )
    filtered_df = filter_by_quality_rules(
        docs_df, [Rule("too_long", "n_words", at_most=60)]
    )
    assert (filtered_df.columns, filtered_df.collect()) == (
        docs_df.columns,
        [(None, CLEAN_TEXT, "extra", "extra")] * 2,
    )
    assert filter_by_quality_rules(docs_df.limit(0), []).collect() == []
    with pytest.raises(ValueError, match="not n_vowels"):
        apply_quality_rules(docs_df, [Rule("vowels", "n_vowels")])


def test_classifier_is_accurate_on_held_out_documents(spark, medium_dir):
    scores_df = document_quality_scores(spark, medium_dir)
    rows = (
        scores_df.filter("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert pairwise_auc((row.score, row.quality) for row in rows) > 0.99
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.97


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, small_dir, tmp_path
):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert np.array_equal(
        train_quality_model_from_dir(spark, str(tmp_path)).weights,
        train_quality_model_from_dir(spark, small_dir).weights,
    )


def test_features_have_unit_norm_and_do_not_cross_documents():
    vectoriser = HashedNgrams()
    row_indices, feature_indices, values = vectoriser.vectors(
        pa.array(["b", "", "b a, b a", "a"])
    )
    assert np.bincount(row_indices, values**2).tolist() == pytest.approx([1, 0, 1, 1])
    assert sorted(9 * values[row_indices == 2] ** 2) == pytest.approx(
        [1, 1, 1, 2, 2, 2]
    )
    assert (
        feature_indices[row_indices == 2].tolist()
        == vectoriser.vectors(pa.array(["b a, b a"]))[1].tolist()
    )


def test_ftrl_matches_adagrad_without_regularisation():
    config = TrainingConfig(HashedNgrams(bits=2), l1=0, l2=0)
    optimiser = FtrlOptimiser(config)
    l1_optimiser = FtrlOptimiser(TrainingConfig(HashedNgrams(bits=2), l1=20))
    weights = np.zeros(4)
    squared_gradient_sums = np.zeros(4)
    feature_indices = np.arange(4)
    for values in np.random.default_rng(1).normal(size=(200, 4)):
        label = int(values[0] > 0)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradient_sums += gradient**2
        weights -= (
            config.alpha / (config.beta + np.sqrt(squared_gradient_sums)) * gradient
        )
        optimiser.learn(feature_indices, values, label)
        l1_optimiser.learn(feature_indices, values, label)
    assert optimiser.weights(feature_indices) == pytest.approx(weights)
    assert np.flatnonzero(l1_optimiser.weights(feature_indices)).tolist() == [0]


def test_sharded_training_handles_edge_cases_and_model_round_trips(spark, tmp_path):
    texts = [
        (" " if seed % 2 else "!!! ").join(generate_words(seed, 40))
        for seed in range(140)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    train_df = documents(spark, [*texts[:119], None])
    model = train_quality_model(
        train_df,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        TrainingConfig(shard_examples=40),
    )
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model.json")
    assert np.array_equal(loaded_model.weights, model.weights)

    held_out_df = with_conflicting_columns(
        documents(spark, texts[120:] * 2, [None] * 40), "score", "predicted"
    )
    clean_rows = [(None, text, "extra", "extra") for text in texts[121::2]]
    assert_same_rows(
        filter_by_quality_score(held_out_df, loaded_model).collect(), clean_rows * 2
    )
    edge_case_rows = score_quality(
        documents(spark, [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 100_000))]),
        model,
    ).collect()
    assert (
        all(0 <= row.score <= 1 for row in edge_case_rows)
        and edge_case_rows[-1].predicted == 1
    )
    assert (
        edge_case_rows[0].score
        == edge_case_rows[1].score
        == pytest.approx(1 / (1 + np.exp(-model.weights[-1])))
    )


def test_empty_training_set_gives_neutral_scores_and_filters_nothing(spark):
    docs_df = documents(spark, [CLEAN_TEXT, None])
    model = train_quality_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0.5]
    assert filter_by_quality_score(docs_df, model).count() == 2
    assert score_quality(documents(spark, []), model).collect() == []
