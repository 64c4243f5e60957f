"""Individual steps and end-to-end jobs that derive the 21 features from raw sessions and hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitodds.jobs.scoring import write_scoring_table
from visitodds.jobs.training import write_feature_state, write_training_table
from visitodds.operators.behaviour import (
    ordered_car_views,
    roll_up_hits_basic,
    roll_up_hits_before_goal,
)
from visitodds.operators.feature_tables import (
    inner_join_behaviour,
    with_calendar_features,
    with_device_features,
)
from visitodds.operators.outliers import outlier_impact
from visitodds.operators.reshape import constant_table, union_all
from visitodds.operators.value_lists import bucket_values, fit_value_lists, rank_values
from visitodds.plans.folder import DataFolder
from visitodds.schema import (
    AD_COLUMNS,
    BEHAVIOUR_FEATURES,
    CALENDAR_FEATURES,
    ID_COLUMNS,
)
from visitodds.sources.workspace import make_scratch_path


def _bucketed_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    sessions = DataFolder(spark, data_dir).sessions("train")
    return bucket_values(sessions, fit_value_lists(sessions, columns=columns))


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each historical session by whether any of its hits is a goal action."""
    return roll_up_hits_basic(DataFolder(spark, data_dir).hits("train")).select(
        "session_id", "target"
    )


def car_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract car page views from the hit log, with brand and model, numbered within each session."""
    return ordered_car_views(DataFolder(spark, data_dir).hits("train"))


def session_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's car page flag, depth, last viewed car and distinct car count."""
    return (
        DataFolder(spark, data_dir)
        .behaviour("train")
        .select("session_id", *BEHAVIOUR_FEATURES)
    )


def pre_goal_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behaviour features using only the hits before each session's first goal action."""
    behaviour_df = roll_up_hits_before_goal(DataFolder(spark, data_dir).hits("train"))
    return behaviour_df.selectExpr(
        "session_id", "target", "n_hits AS used_hits", *BEHAVIOUR_FEATURES
    )


def labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session rows that have hits, with their label and behaviour features. Outliers are included."""
    labelled_df = DataFolder(spark, data_dir).labelled("train")
    return labelled_df.select(
        *ID_COLUMNS, "visit_number", "target", *BEHAVIOUR_FEATURES
    )


def ad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null advertising tags and bucket all but the most frequent values as ``other``."""
    return _bucketed_history(spark, data_dir, *AD_COLUMNS).select(
        "session_id", *AD_COLUMNS
    )


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket rare device brands, impute missing operating systems and derive screen size features."""
    device_df = with_device_features(_bucketed_history(spark, data_dir, "device_brand"))
    return device_df.select(
        "session_id", "device_brand_new", "device_os_new", "pixels", "resolution_class"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, hour, month, weekday and day of each visit. Unparseable values become null."""
    sessions = DataFolder(spark, data_dir).sessions("train")
    return with_calendar_features(sessions).select(
        "session_id", "visit_date", *CALENDAR_FEATURES
    )


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's country and city, bucketing all but the most frequent values as ``other``."""
    bucketed_df = _bucketed_history(spark, data_dir, "geo_country", "geo_city")
    return bucketed_df.select("session_id", "geo_country_new", "geo_city_new")


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full frequency tables and cumulative coverage of the bucketed columns, for tuning value list sizes."""
    return rank_values(DataFolder(spark, data_dir).sessions("train")).selectExpr(
        "column_name",
        "value",
        "n",
        "n / total_n AS share",
        "position",
        "running_n / total_n AS running_share",
    )


def outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier thresholds for visit number and session depth, and how many rows would be dropped or capped."""
    data = DataFolder(spark, data_dir)
    return outlier_impact(
        inner_join_behaviour(
            data.sessions("train"), roll_up_hits_basic(data.hits("train"))
        )
    )


def learn_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit value lists and outlier thresholds on historical data, save them as JSON and return the reloaded state."""
    data = DataFolder(spark, data_dir)
    state = write_feature_state(
        spark, *data.log_paths("train"), make_scratch_path(spark, "state")
    )
    entries_df = state.lists.entries(spark).selectExpr(
        "column_name AS entry", "int(position) AS position", "value"
    )
    limit_rows = [(feature, 1, limit) for feature, limit in state.limits.items()]
    return union_all(
        [
            entries_df,
            constant_table(
                spark, limit_rows, "entry string, position int, threshold double"
            ),
        ]
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled 21-feature table without outliers and write it with the fitted feature state."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "training")
    return write_training_table(spark, *data.log_paths("train"), output_path)


def build_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 21 features for new sessions using the active model version's value lists and outlier thresholds."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "scoring")
    return write_scoring_table(
        spark, *data.log_paths("new"), data.path("saved_state"), output_path
    )
