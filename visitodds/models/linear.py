"""A logistic model defined by a weights table and scored with column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from visitodds.functions.literals import is_one_of, sql_literal
from visitodds.operators.lookup import CategoryLookup
from visitodds.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

INTERCEPT = "intercept"
TERM_COLUMNS = ("feature", "category", "fill_value", "center", "scale", "weight")


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 where ``probability_of_1`` exceeds 0.5, otherwise 0."""
    return scored_df.withColumn("prediction", expr("int(probability_of_1 > 0.5D)"))


class LinearModel:
    """Logistic model that computes a row's log-odds as the intercept plus one contribution per feature.

    A numeric feature contributes ``weight * (value - center) / scale``, with nulls imputed as ``fill_value``
    and a zero scale treated as 1. A categorical feature contributes the weight of the row's category, or 0
    if that category has no weight. Terms for unknown features are ignored.
    """

    def __init__(self, terms_df: DataFrame):
        known_terms_df = terms_df.filter(is_one_of("feature", (INTERCEPT, *FEATURES)))
        self._terms = CategoryLookup(known_terms_df.selectExpr(*TERM_COLUMNS))
        oversized_terms = self._terms.joined.difference(CATEGORICAL_FEATURES)
        if oversized_terms:
            raise ValueError(
                f"Too many weights for the non-categorical term(s) {', '.join(sorted(oversized_terms))}."
            )

    @property
    def is_empty(self) -> bool:
        """Whether the model has no applicable terms."""
        return not (self._terms.inline or self._terms.joined)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_contribution`` for all features, ``probability_of_1`` and ``prediction``."""
        with_weights_df = self._terms.attach(df, CATEGORICAL_FEATURES, "weight")
        contributions_df = with_weights_df.selectExpr(
            *df.columns,
            *(
                f"{self._numeric_sql(feature)} AS {feature}_contribution"
                for feature in NUMERIC_FEATURES
            ),
            *(
                f"coalesce({feature}_weight, 0D) AS {feature}_contribution"
                for feature in CATEGORICAL_FEATURES
            ),
        )
        return self.add_up(contributions_df)

    def add_up(self, contributions_df: DataFrame) -> DataFrame:
        """Compute ``probability_of_1`` and ``prediction`` from the intercept and the contribution columns.

        The summation order is fixed, so rows with equal contributions get identical scores.
        """
        intercept = float(
            sum(term.weight for term in self._terms.inline.get(INTERCEPT, ()))
        )
        log_odds = " + ".join(
            [
                sql_literal(intercept),
                *(f"{feature}_contribution" for feature in FEATURES),
            ]
        )
        return with_prediction(
            contributions_df.withColumn(
                "probability_of_1", expr(f"1 / (1 + exp(-({log_odds})))")
            )
        )

    def _numeric_sql(self, feature: str) -> str:
        def build_term_sql(term: Row) -> str:
            fill_value, center, scale = map(
                sql_literal, (term.fill_value, term.center, term.scale or 1.0)
            )
            return f"{sql_literal(term.weight)} * ((coalesce({feature}, {fill_value}) - {center}) / {scale})"

        return " + ".join(
            ["0D", *map(build_term_sql, self._terms.inline.get(feature, ()))]
        )


def with_top_contributors(scored_df: DataFrame) -> DataFrame:
    """Add the features with the highest (``top_``) and lowest (``bottom_``) contribution to a ``LinearModel`` score.

    Ties are broken by feature name in ascending order.
    """
    names = sorted(FEATURES)
    with_array_df = scored_df.withColumn(
        "_all", expr(f"array({', '.join(f'{name}_contribution' for name in names)})")
    )
    contributor_cols = {}
    for prefix, extremum_sql in (
        ("top", "array_max(_all)"),
        ("bottom", "array_min(_all)"),
    ):
        contributor_cols[f"{prefix}_feature"] = expr(
            f"elt(int(array_position(_all, {extremum_sql})), {', '.join(map(repr, names))})"
        )
        contributor_cols[f"{prefix}_contribution"] = expr(extremum_sql)
    return with_array_df.withColumns(contributor_cols).drop("_all")
