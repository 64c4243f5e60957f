"""Tests for column expressions against hand-computed expected values."""

import csv
import random
from datetime import date

import pytest
from pyspark.sql.functions import expr

from tests.made_up import CAR_PAGE_PREFIX, make_df
from visitodds import FeatureRules
from visitodds.functions.csv_fields import (
    null_if_missing,
    split_fields,
    unquote_field_sql,
    parse_integer,
)
from visitodds.functions.dates import format_month, parse_date, parse_hour
from visitodds.functions.devices import (
    infer_operating_system,
    classify_screen_size,
    parse_screen_pixels,
)
from visitodds.functions.hits import extract_car_path, is_goal
from visitodds.functions.literals import is_one_of, map_to_number


@pytest.fixture(params=["true", "false"], autouse=True, ids=["ansi", "lenient"])
def in_both_sql_modes(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def assert_expression_results(spark, column, expression, expected):
    df = make_df(spark, [{column: text} for text in expected], {column: "string"})
    assert dict(df.select(column, expression).collect()) == expected


def test_is_goal_requires_exact_match(spark):
    expected = {
        "sub_submit_success": True,
        "SUB_SUBMIT_SUCCESS": False,
        "sub_submit_success ": False,
        None: False,
    }
    assert_expression_results(spark, "event_action", is_goal(), expected)
    assert_expression_results(
        spark,
        "event_action",
        is_goal(FeatureRules(goal_actions=("buy",))),
        {"buy": True, "view": False},
    )


def test_extract_car_path(spark):
    expected = {
        CAR_PAGE_PREFIX + "kia/rio/7": "kia/rio",
        CAR_PAGE_PREFIX + "kia/rio?x=1": "kia/rio?x=1",
        f"m.{CAR_PAGE_PREFIX}a/b/{CAR_PAGE_PREFIX}c/d": "a/b",
        "rental\nexample/cars/all/a/b": "a/b",
        CAR_PAGE_PREFIX + "kia": None,
        CAR_PAGE_PREFIX + "kia/": None,
        CAR_PAGE_PREFIX.upper() + "kia/rio": None,
        None: None,
    }
    assert_expression_results(spark, "hit_page_path", extract_car_path(), expected)
    custom_rules = FeatureRules(car_page_pattern="/(?:autos|vans)/([^/]+/[^/?]+)")
    expected = {
        "x/autos/a/b": "a/b",
        "x/vans/a/b?c=1": "a/b",
        CAR_PAGE_PREFIX + "a/b": None,
    }
    assert_expression_results(
        spark, "hit_page_path", extract_car_path(custom_rules), expected
    )


def test_parse_date_and_format_month(spark):
    expected = {"2024-02-29": date(2024, 2, 29), "2024-3-5": date(2024, 3, 5)}
    invalid = [
        "2021-02-30",
        "2023-11",
        "2024-03-05 ",
        "2024-03-05\n",
        "05.03.2024",
        "0000-01-01",
        "12024-01-01",
        None,
    ]
    assert_expression_results(
        spark, "day", parse_date("day"), expected | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark,
        "day",
        format_month(parse_date("day")),
        {"2024-3-5": "2024-03", "soon": "unknown"},
    )


def test_parse_hour(spark):
    invalid = [
        "24:00:00",
        "11:00",
        "11:60:00",
        "11:00:60",
        " 1:00:00",
        "1:00:00\n",
        None,
    ]
    assert_expression_results(
        spark,
        "time",
        parse_hour("time"),
        {"9:5:3": 9, "00:00:00": 0, "23:59:59": 23} | dict.fromkeys(invalid),
    )


def test_classify_screen_size(spark):
    expected = {
        "479x800": "low",
        "480x800": "medium",
        "1919x1080": "medium",
        "1920x1080": "high",
        "0x0": "low",
    }
    expected |= {" +800 x +600 ": "medium", "-1x800": "low", "99999x99999": "high"}
    invalid = [
        "(not set)",
        "1920X1080",
        "1x2x3",
        "1.5x2",
        "12x",
        "4294967296x4294967296",
        None,
    ]
    expected |= dict.fromkeys(invalid, "unknown")
    df = make_df(spark, [{"screen": text} for text in expected], {"screen": "string"})
    result_df = df.withColumn("pixels", parse_screen_pixels("screen")).select(
        "screen", classify_screen_size("pixels")
    )
    assert dict(result_df.collect()) == expected


def test_operating_system_is_inferred_only_when_null(spark):
    expected = {
        (None, "Apple", "mobile"): "iOS",
        (None, "Apple", "desktop"): "Macintosh",
        (None, "Apple", None): "iOS",
        (None, "Samsung", None): "Android",
        (None, "Samsung", "desktop"): "(not set)",
        (None, None, "mobile"): "(not set)",
        ("(not set)", "Apple", "mobile"): "(not set)",
        ("Linux", "Samsung", "mobile"): "Linux",
    }
    schema = dict.fromkeys(["device_os", "device_brand", "device_category"], "string")
    df = make_df(
        spark, [dict(zip(schema, case, strict=True)) for case in expected], schema
    )
    assert {
        row[:3]: row[3] for row in df.select("*", infer_operating_system()).collect()
    } == expected


def test_literals_preserve_special_characters_and_double_values(spark):
    mapping = {
        "it's": 0.1,
        "a\\b": -1e-300,
        "${env:HOME}": float("inf"),
        "": 2.0,
        "\U0001f697": 1 / 3,
        None: 7.0,
    }
    assert_expression_results(
        spark,
        "text",
        map_to_number("text", mapping, "double"),
        mapping | {"absent": None},
    )
    assert_expression_results(
        spark, "text", map_to_number("text", {}, "int"), {"a": None, None: None}
    )
    assert_expression_results(
        spark,
        "text",
        is_one_of("text", mapping),
        dict.fromkeys(mapping, True) | {None: False, "a": False},
    )
    assert_expression_results(spark, "text", is_one_of("text", []), {"a": False})


def test_field_parsing_matches_stdlib_csv_reader(spark):
    rng = random.Random(3)

    def generate_field() -> str:
        text = "".join(rng.choices('ab," é', k=rng.randint(0, 4)))
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or "," in text or rng.random() < 0.3
            else text
        )

    lines = {
        ",".join(generate_field() for _ in range(rng.randint(2, 5))) for _ in range(300)
    }
    lines.add('"' + 'x""' * 30_000 + '"' + ",y" * 30_000)
    df = make_df(spark, [{"line": line} for line in lines], {"line": "string"})
    parsed_df = df.withColumn("fields", split_fields("line")).select(
        "line", expr(f"transform(fields, field -> {unquote_field_sql('field')})")
    )
    expected = {line: next(csv.reader([line], strict=True)) for line in lines}
    assert dict(parsed_df.collect()) == expected


def test_split_fields_returns_null_for_invalid_quoting(spark):
    # Synthetic CSV lines with intentionally malformed quoting.
    invalid = dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c', 'a, "b"', '"'])
    assert_expression_results(spark, "line", split_fields("line"), invalid)


def test_parse_integer_and_null_if_missing(spark):
    invalid = ["7.0", "1e3", "\t8", "9223372036854775808", "٣", "", "+", None]
    expected = {
        " +5 ": 5,
        "-9223372036854775808": -(2**63),
        "007": 7,
    } | dict.fromkeys(invalid)
    assert_expression_results(spark, "text", parse_integer("text"), expected)
    assert_expression_results(
        spark,
        "text",
        null_if_missing("text"),
        {"": None, "NA": None, "nan": None, "na": "na", " ": " "},
    )
