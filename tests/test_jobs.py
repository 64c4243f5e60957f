"""End-to-end job tests using the CLI and real files. The malformed lines are synthetic test data."""

import csv
import gzip
import json
import logging
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet
import pytest

from tests.command_line import log_paths, run, saved_model_paths, write_lines
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.made_up import (
    STATE_COLUMNS,
    WEIGHT_COLUMNS,
    to_csv_lines,
    make_df,
    hit,
    make_line_records,
    session,
    version,
    weight,
)
from visitodds import MissingColumnsError, MissingModelError
from visitodds.errors import StoredTableError, VisitOddsError
from visitodds.jobs.loading import load_delivery, validate_deliveries
from visitodds.jobs.scoring import load_model_version, score_with_weights
from visitodds.jobs.training import (
    export_trees,
    register_model,
    train_model,
    write_feature_state,
    write_training_table,
)
from visitodds.models.classifiers import BoostedTrees
from visitodds.plans.definitions import resolve_sql_includes, load_query_sql
from visitodds.schema import HIT_COLUMNS, LINE_COLUMNS, SESSION_COLUMNS
from visitodds.sources import model_store, tree_export, workspace
from visitodds.sources.deliveries import (
    EMPTY_FILE,
    NOT_CSV,
    validate_delivery,
    read_lines,
)
from visitodds.sources.inputs import read_log
from visitodds.sources.predictions import read_predictions
from visitodds.sources.registry import append_version, load_saved_model


def test_lines_are_numbered_across_splits_line_endings_and_compression(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    lines = ["" if index % 50 == 7 else f"line {index}" for index in range(3000)]
    write_lines(tmp_path / "day" / "plain.csv", lines)
    (tmp_path / "windows.csv").write_bytes(("﻿" + "\r\n".join(lines)).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    actual = [
        (Path(row.file_name).name, *row[1:])
        for row in read_lines(spark, str(tmp_path)).collect()
    ]
    names = ("plain.csv", "windows.csv", "packed.csv.gz")
    assert_same_rows(
        actual,
        [
            (name, line_no, line)
            for name in names
            for line_no, line in enumerate(lines, 1)
        ],
    )


def test_every_delivered_file_is_loaded_or_reported(spark, tmp_path):
    lines = to_csv_lines([hit("a", 1)], HIT_COLUMNS)
    input_dir = tmp_path / "in coming"
    for name in ("a.csv", "b.CSV", "a.csv.bak", "c.csv.tmp", "notes é.txt", "_SUCCESS"):
        write_lines(input_dir / name, lines)
    write_lines(input_dir / "zero %.csv", [])
    (input_dir / "hollow.csv.gz").write_bytes(gzip.compress(b""))
    rejected = dict.fromkeys(["a.csv.bak", "c.csv.tmp", "notes é.txt"], NOT_CSV)
    rejected |= dict.fromkeys(["zero %.csv", "hollow.csv.gz"], EMPTY_FILE)

    def collect_by_file_name(df, column: str) -> dict:
        return {Path(unquote(row.file_name)).name: row[column] for row in df.collect()}

    loaded_df = load_delivery(spark, "hits", str(input_dir), str(tmp_path))
    assert collect_by_file_name(loaded_df, "session_id") == {"a.csv": "a", "b.CSV": "a"}
    assert (
        collect_by_file_name(
            spark.read.parquet(f"{tmp_path}/quarantine/hits"), "reason"
        )
        == rejected
    )
    assert (
        read_log(spark, str(input_dir), HIT_COLUMNS, "hits", str(tmp_path)).count() == 2
    )

    non_csv_dir = write_lines(tmp_path / "strays" / "sessions.csv.part", lines).parent
    report = validate_deliveries(spark, str(non_csv_dir), str(input_dir))
    expected = {
        "a.csv": False,
        "b.CSV": False,
        **dict.fromkeys([*rejected, "sessions.csv.part"], True),
    }
    assert (
        report.count() == len(expected)
        and collect_by_file_name(report, "refused") == expected
    )


def test_rejected_lines_are_quarantined_with_their_reason(spark, tmp_path):
    header = ",".join(HIT_COLUMNS)
    lines = make_line_records(
        "good", [header, "1.10,,+7", "", 'a,"cut off', "1,2,3,4,5,6,7,8"]
    )
    lines += make_line_records(
        "renamed", [header.replace("session_id", "sid"), "1"]
    ) + make_line_records("headless", ["1"], first=2)
    for _ in range(2):
        loaded_df = load_delivery(
            spark, "hits", make_df(spark, lines, LINE_COLUMNS), str(tmp_path)
        )
    assert loaded_df.collect() == [("good", 2, "1.10", None, 7, None, None, None, None)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "hits"))
        .drop("line")
        .collect(),
        [
            ("good", 4, "invalid quoting"),
            ("good", 5, "more fields than the header"),
            ("renamed", 1, "header lacks session_id"),
            ("renamed", 2, "header lacks session_id"),
            ("headless", 2, "file has no header"),
        ],
    )


def test_filtered_lines_are_parsed_once_without_shuffle(spark, small_dir, capsys):
    lines = spark.read.parquet(f"{small_dir}/hit_csv_lines.parquet")
    validate_delivery(lines, HIT_COLUMNS).rows().filter(
        "session_id IS NOT NULL"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all(") == 2
    ), "once for the headers and once for the lines"
    assert "hashpartitioning" not in plan


def test_builds_training_table_from_csv_and_reuses_state_for_scoring(
    spark, small_dir, tmp_path
):
    files = {}
    for name, path in log_paths(small_dir, "train").items():
        table = pyarrow.parquet.read_table(path)
        lines = to_csv_lines(
            table.to_pylist(), [*reversed(table.column_names), "target"]
        )
        files[name] = write_lines(tmp_path / f"{name}.csv", [*lines, '"cut off'])
    assert run("training-table", **files, output=tmp_path) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/training_table"),
        load_query_sql("build_training_table"),
        small_dir,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/sessions").first().reason
        == "invalid quoting"
    )

    assert (
        run(
            "scoring-table",
            **log_paths(small_dir, "new"),
            state=tmp_path / "feature_state.json",
            output=tmp_path,
        )
        == 0
    )
    features = spark.read.parquet(f"{tmp_path}/scoring_table")
    expected_sql = resolve_sql_includes(
        f"SELECT {', '.join(features.columns)} FROM $relearned_features"
    )
    assert_matches_sql(features, expected_sql, small_dir)


def test_missing_column_fails_job_and_is_named_in_error(spark, tmp_path, capsys):
    sessions = make_df(spark, [session("a")], SESSION_COLUMNS)
    hits = make_df(spark, [hit("a", 1)], HIT_COLUMNS)
    with pytest.raises(
        MissingColumnsError, match="hits input lacks the column.* event_action"
    ):
        write_training_table(spark, sessions, hits.drop("event_action"), str(tmp_path))

    hits.createOrReplaceTempView("made_up_hits")
    incomplete_csv = write_lines(
        tmp_path / "sessions.csv",
        to_csv_lines([session("a")], list(SESSION_COLUMNS)[:-1]),
    )
    assert (
        run(
            "training-table",
            sessions=incomplete_csv,
            hits="table:made_up_hits",
            output=tmp_path,
        )
        == 1
    )
    assert (
        "sessions.csv cannot be read: header lacks geo_city" in capsys.readouterr().err
    )


def test_load_saved_model_raises_on_missing_state_or_weights(spark):
    states = make_df(spark, [version(1), version(2)], STATE_COLUMNS)
    weights = make_df(spark, [weight("intercept", 1.0, version=1)], WEIGHT_COLUMNS)
    assert load_saved_model(states, weights, 1).version.number == 1
    with pytest.raises(MissingModelError, match="weights of version 2"):
        load_saved_model(states, weights)
    with pytest.raises(MissingModelError, match="feature state"):
        load_saved_model(states.limit(0), weights)


def test_deliveries_are_scored_to_csv_and_rerun_overwrites_output(
    spark, small_dir, delivered, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "visitodds")
    assert (
        run(
            "score-saved",
            **log_paths(small_dir, "new"),
            **saved_model_paths(small_dir),
            version=1,
            output=tmp_path,
        )
        == 0
    )
    assert (
        run(
            "score-deliveries",
            **delivered,
            **saved_model_paths(small_dir),
            output=tmp_path,
        )
        == 0
    )

    expected_sql = resolve_sql_includes(
        "SELECT * EXCLUDE (file_name, line_no) FROM $score_csv_deliveries"
    )
    assert_matches_sql(
        read_predictions(spark, f"{tmp_path}/predictions"), expected_sql, small_dir
    )
    for part_file in (tmp_path / "predictions").glob("*.csv"):
        with part_file.open(encoding="utf-8") as csv_file:
            assert next(csv.reader(csv_file)) == [
                "session_id",
                "client_id",
                "Prediction",
                "Probability_of_1",
            ]
    [(card_roc_auc,)] = (
        connect(small_dir)
        .execute("SELECT arg_max(card_roc_auc, version) FROM saved_state")
        .fetchall()
    )
    assert str(card_roc_auc) in caplog.messages[-1]


def test_tune_train_and_score(spark, small_dir, tmp_path, capsys):
    train_paths = log_paths(small_dir, "train")
    models_dir = tmp_path / "models"
    rules = write_lines(tmp_path / "rules.json", ['{"top_countries": 2}'])
    assert (
        run("score", **log_paths(small_dir, "new"), models=models_dir, output=tmp_path)
        == 1
    )
    assert (
        run(
            "tune",
            **train_paths,
            depths=[2],
            learning_rates=[0.3],
            trees=[1, 3],
            folds=2,
            output=tmp_path,
        )
        == 0
    )
    settings = tmp_path / "tree_settings.json"
    assert (
        run(
            "train",
            **train_paths,
            tree_settings=settings,
            folds=2,
            author="A Team",
            rules=rules,
            output=models_dir,
        )
        == 0
    )

    card = json.loads(capsys.readouterr().out)
    best = max(card["candidates"], key=lambda candidate: candidate["mean_auc"])
    assert [candidate["type"] for candidate in card["candidates"]] == [
        "logistic",
        "boosted_trees",
    ]
    assert (card["version"], card["author"]) == (1, "A Team")
    assert (card["type"], card["roc_auc"]) == (best["type"], best["mean_auc"])
    counts = connect(small_dir).execute(
        resolve_sql_includes("SELECT count(*), sum(target) FROM $build_training_table")
    )
    assert [(card["training_rows"], card["positive_rows"])] == counts.fetchall()
    assert (
        len(
            model_store.load_model(spark, str(models_dir)).state.lists.by_column[
                "geo_country"
            ]
        )
        == 2
    )

    assert (
        run("score", **log_paths(small_dir, "new"), models=models_dir, output=tmp_path)
        == 0
    )
    ids = read_predictions(spark, f"{tmp_path}/predictions").select(
        "session_id", "client_id"
    )
    assert_matches_sql(ids, "SELECT session_id, client_id FROM new_sessions", small_dir)


def test_interrupted_training_preserves_previous_model(
    spark, small_dir, tmp_path, monkeypatch
):
    def train(period: str) -> dict:
        train_paths = log_paths(small_dir, period).values()
        return train_model(
            spark, *train_paths, str(tmp_path), candidates=[BoostedTrees(1)], folds=0
        )

    def interrupt(*_):
        raise KeyboardInterrupt

    train("train")
    first_model = model_store.load_model(spark, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(model_store, "publish_commit", interrupt)
        train("new")
    reloaded_model = model_store.load_model(spark, str(tmp_path))
    assert (reloaded_model.card, reloaded_model.state) == (
        first_model.card,
        first_model.state,
    )

    assert train("new")["version"] == 2
    assert model_store.load_model(spark, str(tmp_path)).state != first_model.state
    with pytest.raises(MissingModelError, match="not logistic"):
        register_model(spark, str(tmp_path), str(tmp_path / "registry"))


def test_registered_model_matches_trained_predictions_and_rejects_other_rules(
    spark, awkward_dir, tmp_path, capsys
):
    models_dir = tmp_path / "models"
    registry = tmp_path / "registry"
    new_paths = log_paths(awkward_dir, "new")
    make_df(spark, [version(1)], STATE_COLUMNS).write.parquet(
        saved_model_paths(registry)["saved_state"]
    )
    orphaned_weights = make_df(
        spark, [weight("intercept", 9.0, version=2)], WEIGHT_COLUMNS
    )
    orphaned_weights.write.parquet(saved_model_paths(registry)["saved_weights"])
    rules = {"medium_screen_pixels": 100, "car_page_pattern": "/cars/(all/[^/]+)"}
    options = {
        "candidates": ["logistic"],
        "rules": write_lines(tmp_path / "rules.json", [json.dumps(rules)]),
    }
    for folds, exit_code in ((0, 1), (2, 0)):
        assert (
            run(
                "train",
                **log_paths(awkward_dir, "train"),
                **options,
                folds=folds,
                output=models_dir,
            )
            == 0
        )
        assert run("register", models=models_dir, output=registry) == exit_code
    assert "was not validated" in capsys.readouterr().err
    assert sorted(
        spark.read.parquet(saved_model_paths(registry)["saved_state"])
        .select("version")
        .collect()
    ) == [(1,), (3,)]

    assert (
        run("score", **new_paths, models=models_dir, output=tmp_path / "trained") == 0
    )
    assert (
        run(
            "score-saved",
            **new_paths,
            **saved_model_paths(registry),
            output=tmp_path / "stored",
        )
        == 0
    )
    trained_df, stored_df = (
        read_predictions(spark, f"{tmp_path}/{name}/predictions")
        for name in ("trained", "stored")
    )
    assert_same_rows(stored_df.collect(), trained_df.collect())
    other_rules = write_lines(tmp_path / "other.json", ["{}"])
    assert (
        run(
            "score-saved",
            **new_paths,
            **saved_model_paths(registry),
            rules=other_rules,
            output=tmp_path / "stored",
        )
        == 1
    )


def test_large_major_cities_list_is_saved_in_full_and_used_for_scoring(spark, tmp_path):
    cities = [f"city {index:05}" for index in range(12_000)]
    sessions = make_df(
        spark, [session(city, geo_city=city) for city in cities], SESSION_COLUMNS
    )
    hits = make_df(spark, [hit(cities[0], 1)], HIT_COLUMNS)
    state = write_feature_state(spark, sessions, hits, f"{tmp_path}/state")
    [state_file] = (tmp_path / "state").glob("[!.]*")
    assert (
        json.loads(state_file.read_text(encoding="utf-8"))["major_cities"]
        == cities[:10_800]
    )

    table_paths = saved_model_paths(tmp_path).values()
    weights = make_df(spark, [weight("geo_city_new", 1.0, "other")], WEIGHT_COLUMNS)
    assert append_version(state, weights, 0.8, *table_paths) == 1
    scored_df = score_with_weights(
        spark, sessions, hits, load_model_version(spark, *table_paths), str(tmp_path)
    )
    assert (
        sorted(row.session_id for row in scored_df.filter("prediction = 1").collect())
        == cities[10_800:]
    )


def test_export_is_published_only_if_scores_match_fitted_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def export(period: str) -> tree_export.TreeExport:
        return export_trees(
            spark,
            *log_paths(awkward_dir, period).values(),
            str(tmp_path),
            settings=BoostedTrees(trees=2),
        )

    settings = write_lines(
        tmp_path / "settings.json", ['{"trees": 3, "min_leaf_rows": 1}']
    )
    assert (
        run(
            "export-trees",
            **log_paths(awkward_dir, "train"),
            tree_settings=settings,
            output=tmp_path,
        )
        == 0
    )
    first_export = tree_export.load_latest_export(spark, str(tmp_path))
    original_tree_nodes = tree_export.tree_nodes
    with monkeypatch.context() as patched, pytest.raises(
        StoredTableError, match="not published"
    ):
        patched.setattr(
            tree_export, "tree_nodes", lambda model: original_tree_nodes(model)[:1]
        )
        export("new")
    assert tree_export.load_latest_export(spark, str(tmp_path)) == first_export

    second_export = export("new")
    assert second_export.state() != first_export.state() and {
        row.tree for row in second_export.nodes().collect()
    } == {0, 1}


def test_query_runs_by_name(spark, small_dir, tmp_path):
    assert run("query", name="session_labels", data=small_dir, output=tmp_path) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/session_labels"),
        load_query_sql("session_labels"),
        small_dir,
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file, *_] = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert file.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(VisitOddsError, match="spark.checkpoint.dir"):
        workspace.make_scratch_path(spark, "anything")
