"""Streaming attribution of goal hits to the visitor and UTM tags of their session."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, spark_partition_id, when
from pyspark.sql.streaming import StreamingQuery

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.errors import StoredTableError
from visitodds.functions.literals import is_one_of
from visitodds.operators.behaviour import goal_hits
from visitodds.operators.skew import find_hot_keys, shuffle_partitions
from visitodds.operators.value_lists import fill_ad_tags
from visitodds.schema import HIT_COLUMNS, SESSION_COLUMNS, ddl
from visitodds.session import set_default
from visitodds.sources import files
from visitodds.streaming.runner import start

_GOAL_HIT_COLUMNS = ("hit_number", "event_action")
_UTM_COLUMNS = ("utm_source", "utm_medium", "utm_campaign")
_OUTPUT_COLUMNS = {
    name: {**SESSION_COLUMNS, **HIT_COLUMNS}[name]
    for name in ("session_id", "client_id", *_GOAL_HIT_COLUMNS, *_UTM_COLUMNS)
}
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def attribute_goals(
    sessions: DataFrame,
    hits: DataFrame,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    interval: str | None = None,
    hot_ids: Collection[str] | None = None,
    lanes: int | None = None,
) -> StreamingQuery:
    """Join goal hits to their session rows and append each match to ``<output>/attributions`` exactly once.

    Either side can arrive arbitrarily late, so the join has no watermark. Its state holds only goal hits and five
    columns per session, in RocksDB unless the Spark session configures another state store.

    Goal hits for ``hot_ids`` (e.g. bots) are salted across ``lanes`` buckets, by default one per shuffle partition.
    Only the session rows for those ids are replicated to every bucket. Both settings are fixed on the first run
    for a given output.
    """
    spark = sessions.sparkSession
    for key, value in _STATE_STORE_CONF.items():
        set_default(spark, key, value)
    salting = _load_or_init_salting_config(spark, output, hot_ids, lanes)
    num_salts = when(
        is_one_of("session_id", salting["hot_ids"]), salting["lanes"]
    ).otherwise(1)

    goals = goal_hits(hits, rules).select("session_id", *_GOAL_HIT_COLUMNS)
    salted_goals = goals.withColumn(
        "lane", pmod(F.hash(*_GOAL_HIT_COLUMNS, spark_partition_id()), num_salts)
    )
    session_tags = fill_ad_tags(
        sessions.filter("session_id IS NOT NULL").select(
            "session_id", "client_id", *_UTM_COLUMNS
        )
    )
    replicated_sessions = session_tags.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    attributions = salted_goals.join(
        replicated_sessions, ["session_id", "lane"]
    ).select(*_OUTPUT_COLUMNS)
    return start(
        attributions.writeStream.format("parquet").option(
            "path", f"{output}/attributions"
        ),
        output,
        interval,
    )


def find_hot_session_ids(
    historical_hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> list[str]:
    """Return session ids whose goal hits in a batch log would fill half a shuffle partition, for use as ``hot_ids``."""
    return sorted(find_hot_keys(goal_hits(historical_hits, rules), "session_id"))


def _load_or_init_salting_config(
    spark: SparkSession, output: str, hot_ids: Collection[str] | None, lanes: int | None
) -> dict:
    """Load the salting config, creating it on the first run.

    State keys include the salt, so a resumed stream must use its original config.
    """
    path = f"{output}/lanes.json"
    requested_config = {
        "hot_ids": None if hot_ids is None else sorted(hot_ids),
        "lanes": lanes,
    }
    if not files.exists(spark, path):
        initial_config = {
            "hot_ids": requested_config["hot_ids"] or [],
            "lanes": lanes or shuffle_partitions(spark),
        }
        files.publish_json(spark, path, initial_config)
    stored_config = files.read_json(spark, path)
    if any(
        value not in (None, stored_config[key])
        for key, value in requested_config.items()
    ):
        raise StoredTableError(
            f"{output} was started with other hot ids or lanes. Leave them out to resume it."
        )
    return stored_config


def read_attributions(spark: SparkSession, output: str) -> DataFrame:
    """Read the attributions from all committed micro-batches."""
    return spark.read.schema(ddl(_OUTPUT_COLUMNS)).parquet(f"{output}/attributions")
