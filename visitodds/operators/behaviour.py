"""Aggregate the hit log into one label and five behaviour features per session.

The roll-up has two stages. Hits are first reduced to *partial aggregates*, one per session and car, and then
to one row per session. Both stages use map-side aggregation with fixed-size state, so a bot with a third of
all hits and millions of distinct URLs needs no special handling. Partial aggregates from different batches
can be merged, which the incremental and streaming jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.hits import extract_car_path, is_car_page, is_goal
from visitodds.operators.ranking import with_running_totals, with_window_totals
from visitodds.operators.reshape import union_all, with_column_no_pushdown
from visitodds.operators.skew import (
    find_hot_keys,
    is_hot,
    is_small,
    materialize_if_needed,
    skew_join,
    split_by_possible_match,
)
from visitodds.schema import NOT_SET

_FULL_MODEL = "replace(_car, '/', ' ')"

# The paths "a b/c" and "a/b c" map to the same full_model and share an aggregate row, so that row must record where
# the brand of its last hit ends. The hit number (nulls last) and the slash position are packed into the integer and
# fractional parts of one decimal. This allows hash aggregation, whereas max() of a struct would force a sort of the
# whole log. Paths without a space skip this, because the brand ends at the only space in full_model.
_HIT_NUMBER_NULLS_LAST = (
    "coalesce(CAST(hit_number AS decimal(20, 0)), 10000000000000000000BD)"
)
_LAST_SLASH = f"if(contains(_car, ' '), {_HIT_NUMBER_NULLS_LAST} + instr(_car, '/') * 0.0000000001BD, NULL)"
_BRAND_END = "coalesce(int((last_slash - floor(last_slash)) * 10000000000BD), instr(full_model, ' '))"


def with_car_columns(hits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add ``brand``, ``model`` and ``full_model``, all null unless the hit is on a car page."""
    return _split_car(hits.withColumn("_car", extract_car_path(rules)))


def _split_car(hits: DataFrame) -> DataFrame:
    car_columns = {
        "brand": expr("substring_index(_car, '/', 1)"),
        "model": expr("substring_index(_car, '/', -1)"),
        "full_model": expr(_FULL_MODEL),
    }
    return hits.withColumns(car_columns).drop("_car")


def car_hits(hits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Return car page hits that have a session id, with the car columns added."""
    hits_with_car = with_column_no_pushdown(
        hits.filter("session_id IS NOT NULL"), "_car", extract_car_path(rules)
    )
    return _split_car(hits_with_car.filter("_car IS NOT NULL"))


def goal_hits(hits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Return goal hits that have a session id. Both predicates are pushed down to the scan."""
    return hits.filter(col("session_id").isNotNull() & is_goal(rules))


def ordered_car_views(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return car hits with their ``position`` in the session, ordered by hit number (nulls last), brand and model.

    Most sessions use a single window. Only skewed sessions incur the cost of range-partitioned numbering.
    """

    def select_car_views(session_filter: Column) -> DataFrame:
        return car_hits(hits.filter(session_filter), rules).select(
            "session_id", "hit_number", "brand", "model"
        )

    order_by = [asc_nulls_last("hit_number"), "brand", "model"]
    hot_keys = find_hot_keys(hits.filter("session_id IS NOT NULL"), "session_id")
    numbered = with_window_totals(
        select_car_views(~is_hot("session_id", hot_keys)), ["session_id"], order_by
    )
    if hot_keys:
        skewed_views = materialize_if_needed(
            select_car_views(is_hot("session_id", hot_keys)), "views"
        )
        numbered = numbered.unionByName(
            with_running_totals(skewed_views, ["session_id"], order_by)
        )
    return numbered.selectExpr(
        "session_id",
        "position",
        "hit_number",
        "brand",
        "model",
        "concat(brand, ' ', model) AS full_model",
    )


def roll_up_hits_basic(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute only the ``target``, ``is_car_page`` and ``hit_range`` columns of ``roll_up_hits``.

    Intended for jobs that need no per-car features. Takes one shuffle instead of two, and reads URLs only if
    ``is_car_page`` is used.
    """
    return (
        hits.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.max(is_goal(rules).cast("int")).alias("target"),
            F.max(is_car_page(rules).cast("int")).alias("is_car_page"),
            expr("try_subtract(max(hit_number), min(hit_number)) AS hit_range"),
        )
    )


def to_hit_aggregates(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Map each hit with a session id to a partial aggregate. Labels are null if there is no ``event_action`` column."""
    goal_flag = is_goal(rules) if "event_action" in hits.columns else lit(None)
    enriched = hits.filter("session_id IS NOT NULL").withColumns(
        {"_car": extract_car_path(rules), "_goal": goal_flag}
    )
    return _to_partial_aggregates(enriched, n_hits="1", target="_goal")


def _to_partial_aggregates(hits: DataFrame, n_hits: str, target: str) -> DataFrame:
    return hits.selectExpr(
        "session_id",
        f"{_FULL_MODEL} AS full_model",
        f"bigint({n_hits}) AS n_hits",
        f"int({target}) AS target",
        "hit_number AS first_number",
        "hit_number AS last_number",
        "hit_number IS NULL AS unnumbered",
        f"{_LAST_SLASH} AS last_slash",
    )


def _merge_agg_exprs() -> list[Column]:
    return [
        expr("sum(n_hits) AS n_hits"),
        expr("max(target) AS target"),
        expr("min(first_number) AS first_number"),
        expr("max(last_number) AS last_number"),
    ]


def merge_hit_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per session and car. Non-car hits group under a null ``full_model``."""
    return aggregates.groupBy("session_id", "full_model").agg(
        *_merge_agg_exprs(),
        expr("bool_or(unnumbered) AS unnumbered"),
        expr("max(last_slash) AS last_slash"),
    )


def aggregate_hits(hits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate a batch of hits by session and car."""
    return merge_hit_aggregates(to_hit_aggregates(hits, rules))


def summarise_hit_aggregates(
    aggregates: DataFrame, car_count_sql: str = "count(full_model)"
) -> DataFrame:
    """Compute ``n_hits``, ``target`` and the behaviour features for each session.

    ``car_count_sql`` is the aggregate expression that counts distinct cars. The default assumes merged aggregates.
    """
    car_fields = "left(full_model, _brand_end - 1) AS brand, substr(full_model, _brand_end + 1) AS model"
    view_struct = (
        f"struct(unnumbered, if(unnumbered, 0, last_number) AS number, {car_fields})"
    )
    sessions = (
        aggregates.withColumn("_brand_end", expr(_BRAND_END))
        .withColumn("_view", expr(f"if(full_model IS NULL, NULL, {view_struct})"))
        .groupBy("session_id")
        .agg(
            *_merge_agg_exprs(),
            expr("max(_view) AS last_car"),
            expr(f"{car_count_sql} AS n_unique_cars"),
        )
    )
    return sessions.selectExpr(
        "session_id",
        "n_hits",
        "target",
        "int(n_unique_cars > 0) AS is_car_page",
        "try_subtract(last_number, first_number) AS hit_range",
        f"coalesce(last_car.brand, '{NOT_SET}') AS brand",
        f"coalesce(last_car.model, '{NOT_SET}') AS model",
        "n_unique_cars",
    )


def roll_up_hits(hits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate hits into one row per session in a single scan of the log.

    ``target`` flags a conversion and ``is_car_page`` flags a car page view. ``hit_range`` is the session
    depth (max minus min hit number). ``brand`` and ``model`` identify the last car viewed, and
    ``n_unique_cars`` counts the distinct cars viewed.
    """
    return summarise_hit_aggregates(aggregate_hits(hits, rules))


def roll_up_hits_before_goal(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``roll_up_hits`` using only hits before each session's first goal, to prevent target leakage.

    Sessions without a goal use all their hits. Converting sessions use the hits numbered strictly below their
    first numbered goal, which may be none. ``n_hits`` counts the hits used.
    """
    first_goals = (
        goal_hits(hits, rules)
        .groupBy("session_id")
        .agg(expr("min(hit_number) AS first_goal"), expr("1 AS target"))
    )
    first_goals = materialize_if_needed(first_goals, "goals")
    session_hits = hits.filter("session_id IS NOT NULL")
    # Few sessions convert, so let hits that cannot match skip the join's shuffle and be aggregated map-side.
    splits = (
        [session_hits]
        if is_small(first_goals)
        else split_by_possible_match(session_hits, first_goals, "session_id")
    )
    # Extract the car path before the join to avoid shuffling the full URL.
    to_join, *without_goal = (
        df.select("session_id", "hit_number", extract_car_path(rules).alias("_car"))
        for df in splits
    )
    flagged = union_all(
        [skew_join(to_join, first_goals, "session_id", "left"), *without_goal]
    ).withColumn(
        "used", expr("target IS NULL OR coalesce(hit_number < first_goal, false)")
    )
    # Null out unused hits instead of dropping them, so that a session with no usable hits keeps its row.
    masked = flagged.withColumns(
        {name: expr(f"if(used, {name}, NULL)") for name in ("hit_number", "_car")}
    )
    aggregates = _to_partial_aggregates(
        masked, n_hits="used", target="coalesce(target, 0)"
    )
    return summarise_hit_aggregates(merge_hit_aggregates(aggregates))
