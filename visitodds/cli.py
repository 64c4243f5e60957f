"""Command-line interface. Run ``python -m visitodds <command> --help`` for a description of each job."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.errors import VisitOddsError
from visitodds.jobs import backfill, incremental, loading, scoring, training
from visitodds.models.classifiers import BoostedTrees, Logistic
from visitodds.models.validation import TreeGrid
from visitodds.operators.splits import DEFAULT_FOLDS
from visitodds.plans.catalog import discover_queries
from visitodds.schema import (
    DELIVERY_COLUMNS,
    HIT_COLUMNS,
    SCORING_HIT_COLUMNS,
    SESSION_COLUMNS,
    TRAINING_HIT_COLUMNS,
)
from visitodds.session import build_session
from visitodds.sources import files
from visitodds.sources.inputs import read_raw_lines, read_log
from visitodds.sources.registry import SavedModel
from visitodds.streaming.attribution import attribute_goals
from visitodds.streaming.behaviour import track_session_behaviour
from visitodds.streaming.daily_counts import track_daily_goals, track_fallback_rates
from visitodds.streaming.finished_sessions import (
    flush_open_sessions,
    score_finished_sessions,
)
from visitodds.streaming.live_scores import score_live_sessions
from visitodds.streaming.runner import read_log_stream

Command = Callable[[SparkSession, Namespace], None]

_INPUT_FORMATS_HELP = "headed CSV or Parquet files, or table:NAME"
_OPTIONS = {
    "sessions": {"required": True, "help": f"the sessions: {_INPUT_FORMATS_HELP}"},
    "hits": {"required": True, "help": f"the hits: {_INPUT_FORMATS_HELP}"},
    "session-files": {
        "required": True,
        "help": "folder of delivered session CSV files",
    },
    "hit-files": {"required": True, "help": "folder of delivered hit CSV files"},
    "session-stream": {
        "required": True,
        "help": "folder in which Parquet files of sessions land",
    },
    "hit-stream": {
        "required": True,
        "help": "folder in which Parquet files of hits land",
    },
    "files": {"required": True, "help": "folder of delivered CSV files"},
    "kind": {
        "required": True,
        "choices": list(DELIVERY_COLUMNS),
        "help": "what the files hold",
    },
    "state": {
        "required": True,
        "help": "a feature_state.json, or the table of saved versions",
    },
    "models": {"required": True, "help": "the output folder of train"},
    "saved-state": {
        "required": True,
        "help": "table with the feature state of each stored version",
    },
    "saved-weights": {
        "required": True,
        "help": "table with the weights of each stored version",
    },
    "version": {"type": int, "help": "stored version to use (default: the highest)"},
    "candidates": {
        "nargs": "+",
        "choices": [Logistic.name, BoostedTrees.name],
        "default": [Logistic.name, BoostedTrees.name],
        "help": "classifiers to compare; the earlier wins a tie",
    },
    "folds": {
        "type": int,
        "default": DEFAULT_FOLDS,
        "help": "folds of the cross-validation",
    },
    "tree-settings": {"help": "JSON file of boosted-tree settings, as tune writes it"},
    "logistic-settings": {"help": "JSON file of logistic regression settings"},
    "author": {"help": "who to name on the model's card"},
    "depths": {"nargs": "+", "type": int, "default": TreeGrid.depths},
    "learning-rates": {"nargs": "+", "type": float, "default": TreeGrid.learning_rates},
    "trees": {"nargs": "+", "type": int, "default": TreeGrid.trees},
    "runs": {"type": int, "default": 1, "help": "apply the files in this many commits"},
    "days": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "only these visit days",
    },
    "days-per-step": {
        "type": int,
        "default": backfill.DEFAULT_DAYS_PER_STEP,
        "help": "most days that a stop undoes",
    },
    "replace": {
        "action": "store_true",
        "help": "write days again that are already done",
    },
    "interval": {
        "help": "keep running with a batch this often, such as '5 minutes' (default: drain and stop)"
    },
    "hot-ids": {
        "nargs": "+",
        "metavar": "ID",
        "help": "sessions, such as robots, whose goal hits are spread out",
    },
    "lanes": {
        "type": int,
        "help": "over how many keys to spread each (default: the shuffle partitions)",
    },
    "final": {
        "action": "store_true",
        "help": "after draining, also score the sessions that are still open",
    },
    "name": {
        "required": True,
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "output": {"required": True, "help": "folder to write to"},
    "rules": {
        "help": "JSON file that overrides feature rules, such as goal_actions or car_page_pattern"
    },
}
_SAVED_MODEL_OPTIONS = ("saved-state", "saved-weights", "version", "rules")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, (*options, "output"))
        return handler

    return register


def _load_settings(spark: SparkSession, path: str | None) -> dict:
    return files.read_json(spark, path) if path else {}


def _load_custom_rules(spark: SparkSession, args: Namespace) -> FeatureRules | None:
    return (
        FeatureRules.from_json(_load_settings(spark, args.rules))
        if args.rules
        else None
    )


def _resolve_rules(spark: SparkSession, args: Namespace) -> FeatureRules:
    return _load_custom_rules(spark, args) or DEFAULT_RULES


def _load_model(spark: SparkSession, args: Namespace) -> SavedModel:
    rules = _load_custom_rules(spark, args)
    return scoring.load_model_version(
        spark, args.saved_state, args.saved_weights, args.version, rules
    )


def _sessions(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_log(spark, args.sessions, SESSION_COLUMNS, "sessions", args.output)


def _read_session_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_log_stream(spark, args.session_stream, SESSION_COLUMNS)


def _read_hit_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_log_stream(spark, args.hit_stream, HIT_COLUMNS)


@_command("training-table", "sessions", "hits", "rules")
def _write_training_table(spark: SparkSession, args: Namespace) -> None:
    """Build the labelled feature table and save the fitted feature state (value lists and thresholds)."""
    training.write_training_table(
        spark, args.sessions, args.hits, args.output, _resolve_rules(spark, args)
    )


@_command(
    "train",
    "sessions",
    "hits",
    "candidates",
    "folds",
    "tree-settings",
    "logistic-settings",
    "author",
    "rules",
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the classifiers, refit the best and save it as the next model version."""
    classifiers = {
        Logistic.name: Logistic(**_load_settings(spark, args.logistic_settings)),
        BoostedTrees.name: BoostedTrees(**_load_settings(spark, args.tree_settings)),
    }
    candidates = [classifiers[name] for name in args.candidates]
    model_card = training.train_model(
        spark,
        args.sessions,
        args.hits,
        args.output,
        _resolve_rules(spark, args),
        candidates,
        args.folds,
        author=args.author,
    )
    print(json.dumps(model_card, indent=2))


@_command("register", "models")
def _register(spark: SparkSession, args: Namespace) -> None:
    """Add the latest logistic model saved by train to the model registry tables."""
    training.register_model(spark, args.models, args.output)


@_command(
    "tune", "sessions", "hits", "depths", "learning-rates", "trees", "folds", "rules"
)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Grid-search boosted-tree hyperparameters and save the best for train --tree-settings."""
    grid = TreeGrid(args.depths, args.learning_rates, args.trees)
    training.tune_trees(
        spark,
        args.sessions,
        args.hits,
        args.output,
        _resolve_rules(spark, args),
        grid,
        args.folds,
    )


@_command("export-trees", "sessions", "hits", "tree-settings", "rules")
def _export_trees(spark: SparkSession, args: Namespace) -> None:
    """Fit boosted trees, by default 60 of depth 6, and publish them as plain tables with their feature state."""
    settings = replace(
        training.FULL_DEPTH_TREES, **_load_settings(spark, args.tree_settings)
    )
    training.export_trees(
        spark,
        args.sessions,
        args.hits,
        args.output,
        _resolve_rules(spark, args),
        settings,
    )


@_command("scoring-table", "sessions", "hits", "state", "rules")
def _write_scoring_table(spark: SparkSession, args: Namespace) -> None:
    """Build features for new sessions using the saved feature state."""
    scoring.write_scoring_table(
        spark,
        args.sessions,
        args.hits,
        args.state,
        args.output,
        _load_custom_rules(spark, args),
    )


@_command("score", "sessions", "hits", "models")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Write predictions with the latest model saved by train."""
    scoring.score_with_trained_model(
        spark, args.sessions, args.hits, args.models, args.output
    )


@_command("score-saved", "sessions", "hits", *_SAVED_MODEL_OPTIONS)
def _score_saved(spark: SparkSession, args: Namespace) -> None:
    """Write predictions with a logistic model stored as tables."""
    scoring.score_with_weights(
        spark, args.sessions, args.hits, _load_model(spark, args), args.output
    )


@_command("score-deliveries", "session-files", "hit-files", *_SAVED_MODEL_OPTIONS)
def _score_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Write predictions for delivered CSV files, quarantining malformed records."""
    scoring.score_deliveries(
        spark, args.session_files, args.hit_files, _load_model(spark, args), args.output
    )


@_command("score-feeds", "sessions", "hits", *_SAVED_MODEL_OPTIONS)
def _score_feeds(spark: SparkSession, args: Namespace) -> None:
    """Write a prediction for the latest record of each session in a collector's Parquet or catalog tables."""
    scoring.score_feeds(
        spark, args.sessions, args.hits, _load_model(spark, args), args.output
    )


@_command("validate", "session-files", "hit-files")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Account for every line of the delivered CSV files, in <output>/file_report."""
    report = loading.validate_deliveries(spark, args.session_files, args.hit_files)
    report.write.parquet(f"{args.output}/file_report", mode="overwrite")


@_command("load", "kind", "files")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV files into a typed table."""
    loading.load_delivery(spark, args.kind, args.files, args.output)


@_command("upsert-sessions", "sessions", "session-files", "runs")
def _upsert_sessions(spark: SparkSession, args: Namespace) -> None:
    """Upsert delivered sessions into a stored table, initialised from --sessions on the first run."""
    if not incremental.is_store_initialised(spark, args.output):
        incremental.init_session_store(_sessions(spark, args), args.output)
    for lines in incremental.split_backlog(
        read_raw_lines(spark, args.session_files), args.runs
    ):
        incremental.upsert_sessions(lines, args.output)


@_command("merge-hits", "hits", "hit-files", "runs", "rules")
def _merge_hits(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered hits into the session behaviour table, initialised from --hits on the first run."""
    rules = _resolve_rules(spark, args)
    if not incremental.is_store_initialised(spark, args.output):
        hits = read_log(spark, args.hits, TRAINING_HIT_COLUMNS, "hits", args.output)
        incremental.init_behaviour_store(hits, args.output, rules)
    for lines in incremental.split_backlog(
        read_raw_lines(spark, args.hit_files), args.runs
    ):
        incremental.merge_hits(lines, args.output, rules)


@_command(
    "rescore", "sessions", "hits", "session-files", "hit-files", *_SAVED_MODEL_OPTIONS
)
def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Update stored predictions after a delivery; the first run initialises them from --sessions and --hits."""
    model = _load_model(spark, args)
    if not incremental.is_store_initialised(spark, args.output):
        hits = read_log(spark, args.hits, SCORING_HIT_COLUMNS, "hits", args.output)
        incremental.init_prediction_store(
            _sessions(spark, args), hits, model, args.output
        )
    lines = read_raw_lines(spark, args.session_files), read_raw_lines(
        spark, args.hit_files
    )
    incremental.rescore_deliveries(*lines, model, args.output)


@_command(
    "backfill", "sessions", "hits", "state", "days", "days-per-step", "replace", "rules"
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing days of the scoring feature table, which is partitioned by visit date."""
    hits = read_log(spark, args.hits, SCORING_HIT_COLUMNS, "hits", args.output)
    sessions = _sessions(spark, args)
    state = scoring.load_feature_state(
        spark, args.state, _load_custom_rules(spark, args)
    )
    backfill.backfill_features(
        sessions, hits, state, args.output, args.days, args.replace, args.days_per_step
    )


@_command("stream-behaviour", "hit-stream", "interval", "rules")
def _stream_behaviour(spark: SparkSession, args: Namespace) -> None:
    """Update each session's label and behaviour features as hits arrive."""
    hits = _read_hit_stream(spark, args)
    track_session_behaviour(
        hits, args.output, _resolve_rules(spark, args), args.interval
    ).awaitTermination()


@_command("stream-goal-counts", "hit-stream", "interval", "rules")
def _stream_goal_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily counts of hits, car views, goals and converting sessions."""
    track_daily_goals(
        _read_hit_stream(spark, args),
        args.output,
        _resolve_rules(spark, args),
        args.interval,
    ).awaitTermination()


@_command("stream-fallback-rates", "session-stream", "state", "interval")
def _stream_fallback_rates(spark: SparkSession, args: Namespace) -> None:
    """Track the daily share of sessions with values outside the saved value lists."""
    value_lists = scoring.load_feature_state(spark, args.state).lists
    track_fallback_rates(
        _read_session_stream(spark, args), value_lists, args.output, args.interval
    ).awaitTermination()


@_command(
    "stream-attribution",
    "session-stream",
    "hit-stream",
    "interval",
    "hot-ids",
    "lanes",
    "rules",
)
def _stream_attribution(spark: SparkSession, args: Namespace) -> None:
    """Join each goal hit to the visitor and advertising tags of its session."""
    streams = _read_session_stream(spark, args), _read_hit_stream(spark, args)
    query = attribute_goals(
        *streams,
        args.output,
        _resolve_rules(spark, args),
        args.interval,
        args.hot_ids,
        args.lanes,
    )
    query.awaitTermination()


@_command(
    "stream-scores", "session-stream", "hit-stream", "interval", *_SAVED_MODEL_OPTIONS
)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score sessions as they arrive, and update the scores as hits come in."""
    streams = _read_session_stream(spark, args), _read_hit_stream(spark, args)
    score_live_sessions(
        *streams, _load_model(spark, args), args.output, args.interval
    ).awaitTermination()


@_command(
    "stream-finished",
    "session-stream",
    "hit-stream",
    "interval",
    "final",
    *_SAVED_MODEL_OPTIONS,
)
def _stream_finished(spark: SparkSession, args: Namespace) -> None:
    """Score each session once, after it becomes inactive."""
    streams = (_read_session_stream(spark, args), _read_hit_stream(spark, args))
    model = _load_model(spark, args)
    score_finished_sessions(
        *streams, model, args.output, args.interval
    ).awaitTermination()
    if args.final:
        flush_open_sessions(spark, model, args.output)


@_command("query", "name", "data")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder and write its result to <output>/<name>."""
    discover_queries()[args.name](spark, args.data).write.parquet(
        f"{args.output}/{args.name}", mode="overwrite"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="visitodds", description="Predict which web visits convert, on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 after printing a ``VisitOddsError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("visitodds").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except VisitOddsError as error:
        print(f"visitodds: {error}", file=sys.stderr)
        return 1
    return 0
