"""Tests that stored tables are consistent across batched, replayed and interrupted deliveries."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import (
    GOAL_ACTION,
    to_csv_lines,
    make_hit_range_model,
    make_df,
    hit,
    make_line_records,
    session,
)
from visitodds import FeatureRules
from visitodds.errors import StoredTableError
from visitodds.jobs import backfill, incremental
from visitodds.jobs.incremental import read_store_table
from visitodds.operators.behaviour import roll_up_hits
from visitodds.schema import (
    HIT_COLUMNS,
    LINE_COLUMNS,
    PREDICTION_COLUMNS,
    SESSION_COLUMNS,
)
from visitodds.sources import table_set
from visitodds.sources.table_set import TableSet, updating


def delivery(spark, columns, **files):
    lines = [
        line
        for name, rows in files.items()
        for line in make_line_records(name, to_csv_lines(rows, columns))
    ]
    return make_df(spark, lines, LINE_COLUMNS)


def stop(*_):
    raise KeyboardInterrupt


def make_keyed_df(spark, *pairs):
    return make_df(
        spark,
        [{"key": key, "n": n} for key, n in pairs],
        {"key": "string", "n": "bigint"},
    )


def test_upserts_replace_by_key_and_survive_compaction(
    spark, tmp_path, either_route, monkeypatch
):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 2)
    steps = [
        (
            [("a", 1), ("a", 1), ("b", 1), (None, 1)],
            [("a", 1), ("a", 1), ("b", 1), (None, 1)],
        ),
        (
            [("b", 2), ("b", 3), (None, 2)],
            [("a", 1), ("a", 1), ("b", 2), ("b", 3), (None, 1), (None, 2)],
        ),
        ([("b", 4)], [("a", 1), ("a", 1), ("b", 4), (None, 1), (None, 2)]),
        ([("a", 5)], [("a", 5), ("b", 4), (None, 1), (None, 2)]),
    ]
    for updates, expected in steps:
        tables = TableSet(spark, str(tmp_path))
        tables.upsert("rows", make_keyed_df(spark, *updates), "key")
        tables.commit()
        assert_same_rows(
            read_store_table(spark, str(tmp_path), "rows").collect(), expected
        )


def test_compaction_skips_large_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 3)
    with updating(spark, str(tmp_path)) as tables:
        base_files = tables.replace(
            "rows", spark.range(50_000).selectExpr("string(id) AS key", "id AS n")
        ).inputFiles()
    for n in range(5):
        with updating(spark, str(tmp_path)) as tables:
            tables.upsert("rows", make_keyed_df(spark, ("7", -n)), "key")
    df = read_store_table(spark, str(tmp_path), "rows")
    assert (
        set(base_files) < set(df.inputFiles())
        and len({Path(file).parent for file in df.inputFiles()}) <= 3
    )
    assert (df.count(), df.filter("key = '7'").collect()) == (50_000, [("7", -4)])


def count_scanned_rows(df) -> int:
    """Return the number of rows read by file scans. The plan must be executed and have no shuffles."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def test_lookup_scan_does_not_scale_with_table_size(
    spark, as_if_large, tmp_path, monkeypatch
):
    def make_table(size: int):
        return spark.range(size).selectExpr("md5(string(id)) AS session_id", "id")

    tables = TableSet(spark, str(tmp_path))
    keys_df = make_table(20).select("session_id")
    scanned_counts = []
    for size in (60_000, 600_000):
        tables.replace("rows", make_table(size))
        matched_df = tables.read("rows", only=keys_df)
        assert sorted(row.id for row in matched_df.collect()) == list(range(20))
        scanned_counts.append(count_scanned_rows(matched_df))
    assert scanned_counts[1] < 1.25 * scanned_counts[0] < 15_000

    assert tables.read("rows", only=keys_df.limit(0)).isEmpty()
    monkeypatch.setattr(table_set, "MAX_LOOKUP_IDS", 19)
    assert sorted(
        row.id for row in tables.read("rows", only=keys_df).collect()
    ) == list(range(20))


def test_changes_are_visible_only_after_commit_and_concurrent_commit_fails(
    spark, tmp_path
):
    first_writer = TableSet(spark, str(tmp_path))
    second_writer = TableSet(spark, str(tmp_path))
    first_writer.append("rows", make_keyed_df(spark, ("first", 1)))
    second_writer.append("rows", make_keyed_df(spark, ("second", 1)))
    with pytest.raises(StoredTableError, match="no table"):
        read_store_table(spark, str(tmp_path), "rows")
    first_writer.commit()
    with pytest.raises(StoredTableError, match="Another run"):
        second_writer.commit()
    assert read_store_table(spark, str(tmp_path), "rows").collect() == [("first", 1)]


def test_backlog_is_split_into_ordered_batches_of_whole_files(spark, either_route):
    lines = delivery(spark, HIT_COLUMNS, **{name: [hit("a", 1)] for name in "dbca"})
    batches = incremental.split_backlog(lines, 2)
    assert [sorted(row.file_name for row in batch.collect()) for batch in batches] == [
        list("aabb"),
        list("ccdd"),
    ]
    assert incremental.split_backlog(lines.limit(0), 2) == []


def test_upsert_keeps_latest_delivery_regardless_of_run_order(spark, tmp_path):
    store = str(tmp_path)
    initial = [
        session("kept"),
        session("kept"),
        session("fixed", geo_city="Town"),
        session("fixed"),
        session(None),
    ]
    day1_rows = [
        session("fixed", visit_number=2),
        session("added", visit_number=2),
        session(None),
    ]
    day2_rows = [session("fixed", visit_number=3), session("fixed", visit_number=4)]
    incremental.init_session_store(make_df(spark, initial, SESSION_COLUMNS), store)
    for files in (
        {"day2": day2_rows},
        {"day1": day1_rows, "day2": day2_rows},
        {"day1": day1_rows},
    ):
        incremental.upsert_sessions(delivery(spark, SESSION_COLUMNS, **files), store)
    incremental.init_session_store(make_df(spark, initial, SESSION_COLUMNS), store)

    merged_df = read_store_table(spark, store, "sessions")
    assert_same_rows(
        merged_df.select(
            "session_id", "visit_number", "geo_city", "file_name", "line_no"
        ).collect(),
        [
            *[("kept", 1, None, None, None)] * 2,
            (None, 1, None, None, None),
            ("fixed", 4, None, "day2", 3),
            ("added", 2, None, "day1", 3),
        ],
    )
    assert read_store_table(spark, store, "sessions_quarantine").drop(
        "line"
    ).collect() == [("day1", 4, "no session_id")]


def test_late_hits_are_merged_exactly_once_after_interruption_and_replay(
    spark, tmp_path, monkeypatch
):
    store = str(tmp_path)
    initial_hits = [hit("a", 5, "kia/rio"), hit("quiet", 1)]
    late_hits = [
        hit("a", 2, "vw/polo"),
        hit("a", 1, "kia/rio", GOAL_ACTION),
        hit("new", 1),
    ]
    incremental.init_behaviour_store(make_df(spark, initial_hits, HIT_COLUMNS), store)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(table_set, "publish_commit", stop)
        incremental.merge_hits(delivery(spark, HIT_COLUMNS, late=late_hits), store)
    assert read_store_table(spark, store, "behaviour").count() == 2

    for _ in range(2):
        incremental.merge_hits(delivery(spark, HIT_COLUMNS, late=late_hits), store)
    merged_rows = read_store_table(spark, store, "behaviour").collect()
    assert ("a", 3, 1, 1, 4, "kia", "rio", 2) in merged_rows
    assert_same_rows(
        merged_rows,
        roll_up_hits(make_df(spark, initial_hits + late_hits, HIT_COLUMNS)).collect(),
    )


def test_rejected_file_is_applied_exactly_once_after_correction(spark, tmp_path):
    store, late_hits = str(tmp_path), [hit("a", 1)]
    for columns in [list(HIT_COLUMNS)[1:]] * 2 + [HIT_COLUMNS] * 2:
        incremental.merge_hits(delivery(spark, columns, late=late_hits), store)
    assert read_store_table(spark, store, "behaviour").select(
        "session_id", "n_hits"
    ).collect() == [("a", 1)]
    assert read_store_table(spark, store, "hits_files").select(
        "file_name", "refused"
    ).collect() == [("late", False)]
    assert read_store_table(spark, store, "hits_quarantine").count() == 2


def test_incremental_rescoring_with_lookups_matches_full_scoring(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_set, "is_small", lambda df: False)
    monkeypatch.setattr(table_set, "BYTES_PER_LOOKUP", 1)
    store = str(tmp_path)
    model = make_hit_range_model(spark)
    sessions = [
        session("untouched"),
        session("deeper"),
        session("deeper"),
        session(None),
    ]
    hits = [hit("untouched", 1), hit("untouched", 4), hit("deeper", 1)]
    late_hits = [
        hit("deeper", 9),
        hit("row comes later", 1),
        hit("row comes later", 3),
        hit("no row", 1),
    ]
    late_sessions = [session("row comes later")]
    initial_dfs = make_df(spark, sessions, SESSION_COLUMNS), make_df(
        spark, hits, HIT_COLUMNS
    )
    incremental.init_prediction_store(*initial_dfs, model, store)
    hit_lines = delivery(spark, HIT_COLUMNS, monday=late_hits)
    for session_files in ({}, {"tuesday": late_sessions}):
        incremental.rescore_deliveries(
            delivery(spark, SESSION_COLUMNS, **session_files), hit_lines, model, store
        )

    behaviour = roll_up_hits(make_df(spark, hits + late_hits, HIT_COLUMNS))
    full_df = model.score(
        make_df(spark, sessions + late_sessions, SESSION_COLUMNS), behaviour
    ).select(*PREDICTION_COLUMNS)
    expected = [
        (*row, row.session_id in ("deeper", "row comes later"))
        for row in full_df.collect()
    ]
    assert_same_rows(read_store_table(spark, store, "predictions").collect(), expected)
    with pytest.raises(StoredTableError, match="version 1, not 2"):
        incremental.rescore_deliveries(
            hit_lines.limit(0), hit_lines, make_hit_range_model(spark, 2), store
        )


@pytest.fixture
def fill(spark, tmp_path):
    """Return a function that backfills sessions for the given days and visit number, two days per step."""
    state = make_hit_range_model(spark).version.state
    hits = make_df(spark, [hit("a", 1)], HIT_COLUMNS)

    def run_backfill(days, visit_number=1, rules=None, **options):
        rows = [
            session("a", visit_date=f"2024-04-{day}", visit_number=visit_number)
            for day in days
        ]
        sessions = make_df(spark, rows, SESSION_COLUMNS)
        return backfill.backfill_features(
            sessions,
            hits,
            state.under(rules),
            str(tmp_path),
            days_per_step=2,
            **options,
        )

    return run_backfill


def collect_backfilled_days(spark, tmp_path):
    return (
        backfill.read_backfill(spark, str(tmp_path))
        .selectExpr("day(visit_date)", "visit_number")
        .collect()
    )


def test_backfill_resumes_from_last_commit(spark, tmp_path, fill, monkeypatch):
    days = [1, 2, 2, 3, 4, "bad"]
    original_publish = backfill.publish_commit

    def interrupt_second_step(spark, output, progress):
        if len(progress["days"]) > 2:
            stop()
        original_publish(spark, output, progress)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(backfill, "publish_commit", interrupt_second_step)
        fill(days)
    assert fill(days, visit_number=2) == ["2024-04-03", "2024-04-04", "undated"]
    assert fill(days, visit_number=3) == []
    assert_same_rows(
        collect_backfilled_days(spark, tmp_path),
        [(1, 1), (2, 1), (2, 1), (3, 2), (4, 2), (None, 2)],
    )


def test_backfill_rejects_mixed_feature_states(spark, tmp_path, fill):
    other_rules = FeatureRules(high_screen_pixels=10**7)
    fill([1, 2])
    for options in (
        {},
        {"replace": True, "day_range": (date(2024, 4, 2), date(2024, 4, 3))},
    ):
        with pytest.raises(StoredTableError, match="another feature state"):
            fill([1, 2, 3], rules=other_rules, **options)
    assert len(fill([1, 2, 3], rules=other_rules, replace=True)) == 3
    assert fill([1, 2, 3, 4], rules=other_rules) == ["2024-04-04"]


def test_backfill_overwrites_only_the_given_date_range(spark, tmp_path, fill):
    assert fill([]) == collect_backfilled_days(spark, tmp_path) == []
    fill([1, 2, 3, 4, "bad"])
    fill(
        [1, 2, 2, 4, "bad"],
        visit_number=2,
        day_range=(date(2024, 4, 2), date(2024, 4, 3)),
        replace=True,
    )
    assert_same_rows(
        collect_backfilled_days(spark, tmp_path),
        [(1, 1), (2, 2), (2, 2), (4, 1), (None, 1)],
    )
