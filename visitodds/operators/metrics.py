"""Ranking and classification metrics for a score against ``target``. Rows are aggregated to counts before sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide, when

from visitodds.operators.ranking import with_running_counts
from visitodds.operators.reshape import constant_table

# Human-readable reports treat probabilities that match to this many decimal places as ties.
RANKING_DECIMALS = 9


def class_counts_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Count ``positives`` and ``negatives`` grouped by the given keys."""
    return rows.groupBy(*keys).agg(
        expr("count_if(target = 1) AS positives"),
        expr("count_if(target = 0) AS negatives"),
    )


def roc_auc(
    rows: DataFrame, score: str = "probability_of_1", groups: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, unweighted ROC AUC per group, with ``n``, ``positives``, ``negatives`` and ``mean_score``.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    It is null if either class is absent. Pairs are counted from the cumulative negatives below each distinct
    score rather than enumerated. Rows with a null score are ignored.
    """
    # Null out the label instead of filtering: a filter would be pushed down and compute every score twice.
    masked = rows.withColumn("target", when(col(score).isNotNull(), col("target")))
    return roc_auc_from_counts(class_counts_by(masked, *groups, score), score, groups)


def roc_auc_from_counts(
    class_counts: DataFrame, score: str, groups: Sequence[str]
) -> DataFrame:
    """Compute ``roc_auc`` from pre-aggregated ``positives`` and ``negatives`` per group and distinct score."""
    score_sum = f"sum(double({score}) * (positives + negatives))"
    concordant_pairs = "sum(positives * (running_negatives - negatives / 2))"
    return (
        with_running_counts(class_counts, groups, [score], ["negatives"])
        .groupBy(*groups)
        .agg(
            expr("coalesce(sum(positives + negatives), 0) AS n"),
            expr("coalesce(sum(positives), 0) AS positives"),
            expr("coalesce(sum(negatives), 0) AS negatives"),
            expr(f"try_divide({score_sum}, sum(positives + negatives)) AS mean_score"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
            ),
        )
    )


def roc_auc_with_error(predictions: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``positives``, exact ``roc_auc`` and its ``standard_error`` per group (DeLong et al., 1988).

    A row's placement value is the fraction of the other class that scores lower, with ties counting as half. The
    AUC is the mean placement of the positives, and its variance is the sum of the variances of the two class
    means. The standard error is null unless both classes have at least two rows.
    """
    class_counts = class_counts_by(predictions, *groups, "probability_of_1")
    ranked = with_running_counts(
        class_counts, groups, ["probability_of_1"], ["positives", "negatives"]
    )

    def moment_sql(own: str, other: str, power: int) -> str:
        placement = f"try_divide(running_{other} - {other} / 2, total_{other})"
        return f"try_divide(sum({own} * pow({placement}, {power})), sum({own}))"

    variance = " + ".join(
        f"try_divide({moment_sql(own, other, 2)} - pow({moment_sql(own, other, 1)}, 2), sum({own}) - 1)"
        for own, other in (("positives", "negatives"), ("negatives", "positives"))
    )
    return ranked.groupBy(*groups).agg(
        expr("sum(positives + negatives) AS n"),
        expr("sum(positives) AS positives"),
        expr(moment_sql("positives", "negatives", 1)).alias("roc_auc"),
        expr(f"sqrt(abs({variance})) AS standard_error"),
    )


def confusion_by_cutoff(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and false-positive rate at every cutoff from 1% to 99%."""
    nearest_percent = "int(rint(probability_of_1 * 100))"
    highest_cutoff_exceeded = expr(
        f"{nearest_percent} - int(probability_of_1 <= {nearest_percent} / 100)"
    )
    class_counts = class_counts_by(
        predictions.withColumn("level", highest_cutoff_exceeded), "level"
    )
    zero_counts = constant_table(
        predictions.sparkSession,
        [(0, 0, 0)],
        "level int, positives bigint, negatives bigint",
    )
    confusion_counts = (
        class_counts.unionByName(zero_counts)
        .selectExpr("*", "explode(sequence(1, 99)) AS cut_percent")
        .groupBy("cut_percent")
        .agg(
            expr("sum(if(level >= cut_percent, positives, 0)) AS tp"),
            expr("sum(if(level >= cut_percent, negatives, 0)) AS fp"),
            expr("sum(if(level < cut_percent, positives, 0)) AS fn"),
            expr("sum(if(level < cut_percent, negatives, 0)) AS tn"),
        )
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_positive_rate",
    )


def gains_by_decile(predictions: DataFrame) -> DataFrame:
    """Compute lift and the cumulative share of conversions per score decile, highest scores first.

    Tied rows share a decile, so deciles can differ in size and some may be absent.
    """
    rounded = predictions.withColumn(
        "level", F.round("probability_of_1", RANKING_DECIMALS)
    )
    score_counts = class_counts_by(rounded, "level").selectExpr(
        "level", "positives", "positives + negatives AS n"
    )
    deciles = (
        with_running_counts(score_counts, [], [desc("level")], ["n"])
        .groupBy(expr("int(1 + 10 * (running_n - n) DIV total_n) AS decile"))
        .agg(expr("sum(n) AS n"), expr("sum(positives) AS positives"))
    )
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.sum("positives").over(full_window)
    return deciles.withColumns(
        {
            "lift": try_divide(
                expr("positives / n"), total_positives / F.sum("n").over(full_window)
            ),
            "captured_share": try_divide(
                F.sum("positives").over(running_window), total_positives
            ),
        }
    )


def calibration_bins(predictions: DataFrame) -> DataFrame:
    """Compute mean probability, observed conversion rate and Brier score in ten equal-width probability bins."""
    return predictions.groupBy(expr("least(int(probability_of_1 * 10), 9) AS bin")).agg(
        expr("count(*) AS n"),
        expr("count_if(target = 1) AS positives"),
        expr("avg(probability_of_1) AS mean_probability"),
        expr("avg(target) AS conversion_rate"),
        expr(
            "avg((probability_of_1 - target) * (probability_of_1 - target)) AS brier_score"
        ),
    )
