"""Out-of-sample evaluation of classifiers: cross-validation, grid search, holdout scoring and backtesting.

Class weights, scaling and encoding are refitted on the training set of every split. Fits within an evaluation
run concurrently, since a single boosting run leaves the cluster idle between stages.
"""

from __future__ import annotations

import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, trunc

from visitodds.models.classifiers import (
    BoostedTrees,
    Candidate,
    fit_model,
    fit_models,
    predict,
    predict_each,
)
from visitodds.models.trees import staged_log_odds_of_each
from visitodds.operators.metrics import class_counts_by, roc_auc
from visitodds.operators.splits import (
    DEFAULT_FOLDS,
    DEFAULT_HOLDOUT_SHARE,
    assign_folds,
    assign_holdout,
    count_classes,
    require_both_classes,
)
from visitodds.session import in_parallel
from visitodds.sources.workspace import materialize, make_scratch_path, write_table


@dataclass(frozen=True)
class CrossValidationResult:
    """A candidate's per-fold metrics: ``fold``, ``n``, ``positives`` and ``roc_auc``."""

    candidate: Candidate
    folds: Sequence[Row]

    @property
    def mean_auc(self) -> float:
        return statistics.fmean(fold.roc_auc for fold in self.folds)

    @property
    def std_auc(self) -> float:
        return statistics.pstdev(fold.roc_auc for fold in self.folds)


@dataclass(frozen=True)
class TreeGrid:
    """Hyperparameter grid for gradient-boosted trees."""

    depths: Sequence[int] = (2, 6)
    learning_rates: Sequence[float] = (0.1, 0.3)
    trees: Sequence[int] = (20, 40, 60)


def select_best_result(
    results: Sequence[CrossValidationResult],
) -> CrossValidationResult:
    """Return the result with the highest mean ROC AUC, choosing the first on a tie."""
    return max(results, key=lambda result: result.mean_auc)


def _run_fits_in_parallel(
    spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    """Run fits concurrently and return their combined scores, materialized to truncate the models' lineage."""
    paths = [make_scratch_path(spark, "scores") for _ in jobs]

    def run_and_write(job: Callable[[], DataFrame], path: str) -> DataFrame:
        return write_table(job(), path)

    score_dfs = in_parallel(
        spark,
        *(
            partial(run_and_write, job, path)
            for job, path in zip(jobs, paths, strict=True)
        ),
    )
    return spark.read.schema(score_dfs[0].schema).parquet(*paths)


def _prepare_folds(df: DataFrame, folds: int) -> DataFrame:
    require_both_classes(count_classes(df), folds, f"Validation in {folds} folds")
    return assign_folds(df, folds)


def _score_folds(
    df: DataFrame, candidates: Sequence[Candidate], folds: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return out-of-fold scores for every candidate, fitting one encoder and encoding each row once per fold."""
    folds_df = _prepare_folds(df, folds)

    def score_fold(fold: int) -> DataFrame:
        models = fit_models(folds_df.filter(f"fold != {fold}"), candidates)
        return predict_each(
            models, folds_df.filter(f"fold = {fold}"), [*keep, "target", "fold"]
        )

    return _run_fits_in_parallel(
        df.sparkSession, [partial(score_fold, fold) for fold in range(folds)]
    )


def score_out_of_fold(
    df: DataFrame, candidate: Candidate, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return each row's ``fold`` and its ``probability_of_1`` from a model fitted on the other folds."""
    return _score_folds(df, [candidate], folds, keep=["session_id"]).drop("candidate")


def cross_validate(
    df: DataFrame, candidates: Sequence[Candidate], folds: int = DEFAULT_FOLDS
) -> list[CrossValidationResult]:
    """Evaluate each candidate by ROC AUC on the same stratified folds."""
    fold_metrics = sorted(
        roc_auc(
            _score_folds(df, candidates, folds), groups=["candidate", "fold"]
        ).collect()
    )
    return [
        CrossValidationResult(
            candidate, [row for row in fold_metrics if row.candidate == index]
        )
        for index, candidate in enumerate(candidates)
    ]


def search_trees(
    df: DataFrame, grid: TreeGrid = TreeGrid(), folds: int = DEFAULT_FOLDS
) -> list[CrossValidationResult]:
    """Cross-validate every hyperparameter combination in the grid, listing cheaper configurations first.

    Only the largest tree count is fitted; smaller counts are evaluated using staged predictions from those models.
    """
    folds_df = _prepare_folds(df, folds)
    tree_counts = sorted(set(grid.trees))
    candidates = [
        BoostedTrees(trees=tree_counts[-1], depth=depth, learning_rate=rate)
        for depth, rate in product(sorted(grid.depths), sorted(grid.learning_rates))
    ]

    def score_fold(fold: int) -> DataFrame:
        models = fit_models(folds_df.filter(f"fold != {fold}"), candidates)
        return staged_log_odds_of_each(
            models,
            folds_df.filter(f"fold = {fold}"),
            tree_counts,
            keep=["target", "fold"],
        )

    jobs = [partial(score_fold, fold) for fold in range(folds)]
    fold_metrics = sorted(
        roc_auc(
            _run_fits_in_parallel(df.sparkSession, jobs),
            "log_odds",
            ["candidate", "trees", "fold"],
        ).collect()
    )
    return [
        CrossValidationResult(
            replace(candidate, trees=num_trees),
            [
                row
                for row in fold_metrics
                if (row.candidate, row.trees) == (index, num_trees)
            ],
        )
        for num_trees, (index, candidate) in product(tree_counts, enumerate(candidates))
    ]


def score_holdout(
    df: DataFrame, candidate: Candidate, holdout_share: float = DEFAULT_HOLDOUT_SHARE
) -> DataFrame:
    """Return all rows with a ``held_out`` flag, scoring only holdout rows with a model fitted on the rest."""
    split_df = assign_holdout(df, holdout_share)
    train_df = split_df.filter("NOT held_out")
    holdout_df = split_df.filter("held_out")
    require_both_classes(count_classes(holdout_df), 1, "The held-out side")
    scored_df = predict(fit_model(train_df, candidate), holdout_df).unionByName(
        train_df, allowMissingColumns=True
    )
    return materialize(
        scored_df.select("session_id", "target", "held_out", "probability_of_1"),
        "scores",
    )


def backtest_by_month(df: DataFrame, candidate: Candidate) -> DataFrame:
    """Score each month of ``visit_date`` with a model fitted on all earlier months.

    Testing starts at the first month whose training data contains both classes. Rows with a null date are excluded.
    """
    dated_df = df.filter("visit_date IS NOT NULL").withColumn(
        "visit_month", trunc("visit_date", "month")
    )
    output_cols = (
        "session_id",
        "visit_month",
        "target",
        "fitted_rows",
        "probability_of_1",
    )

    def score_month(month: Row, class_counts: dict[int, int]) -> DataFrame:
        month_start = f"DATE '{month.visit_month.isoformat()}'"
        model = fit_model(
            dated_df.filter(f"visit_date < {month_start}"), candidate, class_counts
        )
        test_df = dated_df.filter(
            f"visit_date BETWEEN {month_start} AND last_day({month_start})"
        )
        return (
            predict(model, test_df)
            .withColumn("fitted_rows", expr(f"{sum(class_counts.values())}L"))
            .select(*output_cols)
        )

    jobs, cumulative_counts = [], {0: 0, 1: 0}
    for month in sorted(class_counts_by(dated_df, "visit_month").collect()):
        if all(cumulative_counts.values()):
            jobs.append(partial(score_month, month, cumulative_counts))
        cumulative_counts = {
            0: cumulative_counts[0] + month.negatives,
            1: cumulative_counts[1] + month.positives,
        }
    if not jobs:
        return (
            dated_df.selectExpr("*", "0L AS fitted_rows", "0D AS probability_of_1")
            .select(*output_cols)
            .limit(0)
        )
    return _run_fits_in_parallel(df.sparkSession, jobs)
