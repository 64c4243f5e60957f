"""Test data builders. All IDs, locations, URLs and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from visitodds.config import GOAL_ACTIONS
from visitodds.schema import (
    AD_COLUMNS,
    ARRIVAL_COLUMNS,
    HIT_COLUMNS,
    LINE_COLUMNS,
    NUMERIC_FEATURES,
    SESSION_COLUMNS,
    Columns,
)
from visitodds.sources.registry import SavedModel, load_saved_model

GOAL_ACTION = "sub_submit_success"
CAR_PAGE_PREFIX = "rental.example/cars/all/"
BIGGEST, SMALLEST = 2**63 - 1, -(2**63)

RAW_SESSION_COLUMNS = {
    **SESSION_COLUMNS,
    "utm_keyword": "string",
    "device_model": "string",
}
RAW_HIT_COLUMNS = {
    **HIT_COLUMNS,
    "hit_time": "double",
    "hit_referer": "string",
    "event_label": "string",
    "event_value": "double",
}
STATE_COLUMNS = {
    "version": "bigint",
    "top_15_ad_features": "ad lists",
    "device_brand_top": "list",
    "top_country": "list",
    "major_cities": "list",
    "visit_number_threshold": "double",
    "hit_range_threshold": "double",
    "card_roc_auc": "double",
}
WEIGHT_COLUMNS = {
    "version": "bigint",
    "feature": "string",
    "category": "string",
} | dict.fromkeys(("fill_value", "center", "scale", "weight"), "double")

_STRING_LIST_TYPE = pyarrow.list_(pyarrow.string())
_ARROW_TYPES = {
    "string": pyarrow.string(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "list": _STRING_LIST_TYPE,
    "ad lists": pyarrow.struct([(column, _STRING_LIST_TYPE) for column in AD_COLUMNS]),
}


def _to_arrow_table(rows: Iterable[Mapping], columns: Columns) -> pyarrow.Table:
    schema = pyarrow.schema(
        [(name, _ARROW_TYPES[column_type]) for name, column_type in columns.items()]
    )
    return pyarrow.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], columns: Columns
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, columns))


def write_parquet(path: Path, rows: Iterable[Mapping], columns: Columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(_to_arrow_table(rows, columns), path)


def session(session_id: str | None, **fields) -> dict:
    return {
        "session_id": session_id,
        "client_id": "1.10",
        "visit_date": "2024-04-01",
        "visit_number": 1,
        **fields,
    }


def hit(
    session_id: str | None,
    number: int | None,
    car_path: str | None = None,
    action: str | None = None,
    **fields,
) -> dict:
    page_path = CAR_PAGE_PREFIX + car_path if car_path else "rental.example/"
    return {
        "session_id": session_id,
        "hit_number": number,
        "hit_page_path": page_path,
        "event_action": action,
        **fields,
    }


def weight(
    feature: str, value: float, category: str | None = None, version: int = 1, **fields
) -> dict:
    defaults = {"fill_value": 0.0, "center": 0.0, "scale": 1.0}
    return {
        "version": version,
        "feature": feature,
        "category": category,
        "weight": value,
        **defaults,
        **fields,
    }


def version(model_version: int = 1, **fields) -> dict:
    numeric_defaults = {
        "visit_number_threshold": 30.0,
        "hit_range_threshold": 84.0,
        "card_roc_auc": 0.8,
    }
    category_defaults = {
        "top_15_ad_features": {},
        "device_brand_top": [],
        "top_country": [],
        "major_cities": [],
    }
    return {"version": model_version, **category_defaults, **numeric_defaults, **fields}


def make_hit_range_model(spark: SparkSession, model_version: int = 1) -> SavedModel:
    """Build a saved model whose log-odds are 0.1 * hit_range."""
    weights_df = make_df(
        spark, [weight("hit_range", 0.1, version=model_version)], WEIGHT_COLUMNS
    )
    return load_saved_model(
        make_df(spark, [version(model_version)], STATE_COLUMNS), weights_df
    )


def format_csv_line(values: Iterable, quote_all: bool = False) -> str:
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or '"' in field or "," in field
            else field
        )
        for field in fields
    )


def to_csv_lines(rows: Iterable[Mapping], columns: Iterable[str]) -> list[str]:
    """Return a CSV header followed by one line per row."""
    columns = list(columns)
    return [
        format_csv_line(columns),
        *(format_csv_line(row.get(name) for name in columns) for row in rows),
    ]


def make_line_records(
    file_name: str, lines: Iterable[str], first: int = 1
) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, first)
    ]


_EDGE_CASE_TEXTS = [
    "",
    " ",
    "a ",
    "A",
    "other",
    "(none)",
    "(not set)",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f697",
]
_EDGE_CASE_TEXTS += [
    "it's",
    "a\\b",
    'say "x"',
    "x,y",
    "${env:HOME}",
    "NA",
    "null",
    "tag" * 1200,
]
_EDGE_CASE_IDS = [
    "",
    " 7 ",
    "#7",
    'q"7',
    "7,8",
    "7\n8",
    "7\r\n8",
    "7\\",
    "NA",
    "7.10",
    "\ufeff7",
    "\U0001f697",
]
_EDGE_CASE_DATES = [
    "2024-2-29",
    "2023-02-29",
    "2024-04",
    " 2024-04-01",
    "2024-04-01\n",
    "2024-04-01 10:00",
    "0000-01-01",
]
_EDGE_CASE_DATES += [
    "1500-03-01",
    "1582-10-10",
    "9999-12-31",
    "01.04.2024",
    "\uff12024-04-01",
    "",
]
_EDGE_CASE_TIMES = [
    "9:5:3",
    "24:00:00",
    "23:60:00",
    "23:59:60",
    "13:45",
    "07:00:00\n",
    "007:00:00",
    "0:0:0",
    "",
]
_EDGE_CASE_RESOLUTIONS = [
    "480x800",
    "479x800",
    "1920x1080",
    " +8 x -6 ",
    "1920X1080",
    "1x2x3",
    "12x",
    "1.5x2",
    "1x1\n",
    "\t1x1",
]
_EDGE_CASE_RESOLUTIONS += [
    "4294967296x4294967296",
    "99999999999999999999x1",
    "0" * 30 + "7x7",
]
_EDGE_CASE_CAR_PATHS = [
    "a b/c",
    "a/b c",
    "a/b",
    "a/b?x=1",
    "\uff5e/m",
    "\U0001f697/m",
    "(not set)/(not set)",
]
_EDGE_CASE_CAR_PATHS += ["x/y\nz", "x//y", "x"]
_EDGE_CASE_NUMBERS = [
    "+5",
    " 6 ",
    "-0",
    "7.0",
    "1e3",
    "\t8",
    "9223372036854775808",
    "\u0663",
    "NaN",
    "x",
]


def _sample_value(
    rng: random.Random,
    typical_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.25,
):
    if rng.random() < edge_case_rate:
        return rng.choice([*edge_cases, None, None])
    return typical_values[int(len(typical_values) * rng.random() ** 2)]


def _make_edge_case_session(
    rng: random.Random, session_id: str | None, months: list[str]
) -> dict:
    def sample_category(prefix: str, cardinality: int) -> str | None:
        return _sample_value(
            rng, [f"{prefix}{index}" for index in range(cardinality)], _EDGE_CASE_TEXTS
        )

    return {
        "session_id": session_id,
        "client_id": _sample_value(
            rng, [f"{index}.1700000000" for index in range(90)], _EDGE_CASE_IDS, 0.1
        ),
        "visit_date": _sample_value(
            rng,
            [f"{month}-0{day}" for day in (1, 2, 3) for month in months],
            _EDGE_CASE_DATES,
            0.15,
        ),
        "visit_time": _sample_value(
            rng, [f"{hour:02}:00:00" for hour in range(24)], _EDGE_CASE_TIMES
        ),
        "visit_number": _sample_value(rng, list(range(1, 40)), [0, -3, 2**40], 0.02),
        **{column: sample_category("ad", 20) for column in AD_COLUMNS},
        "device_category": _sample_value(
            rng, ["mobile", "desktop", "tablet"], ["Desktop"]
        ),
        "device_os": _sample_value(rng, [None, "Windows"], ["(not set)", ""]),
        "device_brand": _sample_value(
            rng,
            ["Apple", "Samsung", "Meizu", *map(str, range(15))],
            ["apple", "(not set)"],
        ),
        "device_screen_resolution": _sample_value(
            rng, ["390x844", "1366x768", "2560x1440"], _EDGE_CASE_RESOLUTIONS
        ),
        "device_browser": (
            sample_category("browser", 5)
            if rng.random() < 0.9
            else f"browser of {months[0]}"
        ),
        "geo_country": sample_category("country", 12),
        "geo_city": sample_category("city", 25),
    }


def _make_edge_case_hit(
    rng: random.Random, session_id: str | None, months: list[str]
) -> dict:
    typical_pages = [
        "rental.example/",
        *(f"{CAR_PAGE_PREFIX}b{index % 3}/m{index}/7" for index in range(8)),
    ]
    edge_case_pages = [
        *(CAR_PAGE_PREFIX + car_path for car_path in _EDGE_CASE_CAR_PATHS),
        "rental\nexample/cars/all/n/l",
        "RENTAL.example/cars/all/u/c",
    ]
    return {
        "session_id": session_id,
        "hit_date": _sample_value(
            rng,
            [f"{month}-0{day}" for day in (1, 2, 3) for month in months],
            _EDGE_CASE_DATES,
            0.1,
        ),
        "hit_time": rng.choice([None, 0.0, -0.0, 1.5, float("nan")]),
        "hit_number": _sample_value(
            rng,
            list(range(1, rng.randint(2, 60))),
            [None] * 20 + [-1, BIGGEST, SMALLEST],
            0.04,
        ),
        "hit_type": "event",
        "hit_page_path": _sample_value(rng, typical_pages, edge_case_pages),
        "event_action": _sample_value(
            rng, ["view"], [*GOAL_ACTIONS, GOAL_ACTION.upper(), GOAL_ACTION + " "], 0.1
        ),
    }


def _make_edge_case_files(
    rng: random.Random, table_name: str, rows: list[dict], columns: Columns
) -> list[dict]:
    """Return the rows as line records of CSV files in several dialects, including malformed lines and invalid files."""
    [integer_column] = [
        name for name, column_type in columns.items() if column_type == "bigint"
    ]
    column_names = list(columns)
    headers = [
        column_names,
        sorted(column_names),
        [*column_names, "extra", "session_id"],
        column_names,
        column_names[1:],
        column_names,
    ]
    line_records = []
    for file_index, header in enumerate(headers):
        lines = [format_csv_line(header, quote_all=file_index == 3)]
        for row in rows[file_index :: len(headers)]:
            row = {
                **row,
                integer_column: _sample_value(
                    rng, [row[integer_column]], _EDGE_CASE_NUMBERS, 0.15
                ),
            }
            values = [
                row.get(name) if position < len(column_names) else "surplus"
                for position, name in enumerate(header)
            ]
            line = (
                format_csv_line(values, quote_all=file_index == 3)
                .replace("\n", " ")
                .replace("\r", " ")
            )
            malformed_lines = [
                "",
                ",",
                line + ",",
                line + '"',
                f'"x"y,{line}',
                f' "x",{line}',
                format_csv_line(values[:3]),
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.15 else line)
        omit_header = file_index == 5
        line_records += make_line_records(
            f"{table_name}/{file_index}.csv",
            lines[1:] if omit_header else lines,
            first=2 if omit_header else 1,
        )
    return [
        *line_records,
        *make_line_records(
            f"{table_name}/only header.csv", [format_csv_line(column_names)]
        ),
        *make_line_records(
            f"{table_name}/blank header.csv", ["", format_csv_line(column_names)]
        ),
        *make_line_records(
            f"{table_name}/broken header.csv",
            ['"' + format_csv_line(column_names), "1,2"],
        ),
    ]


def _make_edge_case_model(
    rng: random.Random, model_version: int
) -> tuple[dict, list[dict]]:
    top_ad_values = ["ad0", "ad1", "ad1", None, *_EDGE_CASE_TEXTS[: model_version * 6]]
    state = version(
        model_version,
        top_15_ad_features={
            "utm_source": top_ad_values,
            "utm_medium": None,
            "utm_campaign": [],
            "utm_adcontent": top_ad_values[:3],
        },
        device_brand_top=["Apple", "0"],
        top_country=["country0", "\u00e9"],
        major_cities=["city0", "city1", "gone", "it's"],
        visit_number_threshold=9.0 + model_version,
        hit_range_threshold=20.5 * model_version,
    )
    weights = [
        weight("intercept", -0.4),
        weight("intercept", 0.1, "second"),
        weight("retired_feature", 9.0),
    ]
    for feature in NUMERIC_FEATURES[:-1]:
        weights.append(
            weight(
                feature,
                rng.gauss(0, 0.3),
                fill_value=1.0,
                center=2.0,
                scale=rng.choice([4.0, 9.0]),
            )
        )
    weights.append(weight("is_car_page", 0.3, "second", scale=0.0))
    categories = {
        "utm_source": [*dict.fromkeys(["other", *top_ad_values])],
        "device_browser": ["browser0", None, *_EDGE_CASE_TEXTS],
        "device_os_new": ["iOS", "Android", "(not set)"],
        "geo_city_new": ["city0", "other", "it's"],
        "model": ["m1", "b c", "c", "(not set)"],
    }
    weights += [
        weight(name, rng.gauss(0, 0.5), value)
        for name, values in categories.items()
        for value in values
    ]
    return state, [{**row, "version": model_version} for row in weights]


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Write a small, skewed edge-case dataset where one session ID has a third of the hits and of the new sessions."""
    rng = random.Random(seed)

    def generate_logs(
        session_ids: list, months: list[str], hot_key_duplicates: int = 0
    ) -> tuple[list[dict], list[dict]]:
        session_ids = [*session_ids, *_EDGE_CASE_IDS, None]
        sessions = [
            _make_edge_case_session(rng, session_id, months)
            for session_id in [
                "robot",
                *session_ids[10:],
                *rng.choices(session_ids, k=20),
            ]
        ]
        hit_session_ids = rng.choices(
            session_ids[:10] + session_ids[20:], k=4 * len(session_ids)
        ) + ["robot"] * 2 * len(session_ids)
        hits = [
            _make_edge_case_hit(rng, session_id, months)
            for session_id in hit_session_ids
        ]
        tables = (
            sessions + sessions[-10:] + sessions[:1] * hot_key_duplicates,
            hits + hits[::20],
        )
        return tuple(rng.sample(rows, len(rows)) for rows in tables)

    def write_table(table_name: str, rows: list[dict], columns: Columns) -> None:
        for part in range(3):
            write_parquet(
                data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
                rows[part::3],
                columns,
            )

    for period, session_count, months, hot_key_duplicates in (
        ("train", 300, ["2023-12", "2024-01"], 0),
        ("new", 150, ["2024-04"], 90),
    ):
        sessions, hits = generate_logs(
            [f"{period}.{index}" for index in range(session_count)],
            months,
            hot_key_duplicates,
        )
        write_table(f"{period}_sessions", sessions, RAW_SESSION_COLUMNS)
        write_table(f"{period}_hits", hits, RAW_HIT_COLUMNS)
    sessions, hits = generate_logs(
        [f"new.{index}" for index in range(110, 190)], ["2024-05"]
    )
    write_table(
        "session_csv_lines",
        _make_edge_case_files(rng, "sessions", sessions, SESSION_COLUMNS),
        LINE_COLUMNS,
    )
    write_table(
        "hit_csv_lines",
        _make_edge_case_files(rng, "hits", hits, HIT_COLUMNS),
        LINE_COLUMNS,
    )
    states, weights = zip(
        *(_make_edge_case_model(rng, model_version) for model_version in (1, 3, 2)),
        strict=True,
    )
    write_table("saved_state", list(states), STATE_COLUMNS)
    write_table(
        "saved_weights", [row for rows in weights for row in rows], WEIGHT_COLUMNS
    )
    sessions, hits = generate_logs(
        [f"live.{index}" for index in range(80)], ["2024-05"], hot_key_duplicates=40
    )
    for table_name, rows, columns in (
        ("session_feed", sessions, RAW_SESSION_COLUMNS),
        ("hit_feed", hits, RAW_HIT_COLUMNS),
    ):
        arrival_seconds = [
            300 * rng.randrange(-5, 60) + rng.randrange(-1, 2) for _ in rows
        ]
        feed_records = [
            {**row, "record_id": record_id, "arrived_at": arrival_seconds[record_id]}
            for record_id, row in enumerate(rows)
        ]
        write_table(table_name, feed_records, {**ARRIVAL_COLUMNS, **columns})
    return str(data_dir)
