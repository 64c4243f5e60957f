"""Line-by-line ingestion of CSV files with headers, so that every line is either loaded or accounted for.

Files are represented as a DataFrame of (``file_name``, ``line_no``, ``line``). Line 1 of each file is its
header, so column order may differ between files. Multiline records are not supported.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, lit, regexp_replace

from visitodds.functions.csv_fields import (
    null_if_missing,
    split_fields,
    unquote_field_sql,
    parse_integer,
)
from visitodds.operators.reshape import (
    constant_table,
    union_all,
    with_column_no_pushdown,
)
from visitodds.operators.skew import materialize_if_needed, skew_join
from visitodds.schema import Columns
from visitodds.sources.workspace import materialize, make_scratch_path

EMPTY_FILE = "file is empty"
NOT_CSV = "file name doesn't end in .csv"
_COMPRESSION_SUFFIXES = ("", ".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")


def is_csv_name(file_name: str) -> bool:
    """Return whether a file name ends in ``.csv`` (case-insensitive), with an optional compression suffix."""
    return any(
        file_name.endswith(suffix)
        and file_name.removesuffix(suffix).lower().endswith(".csv")
        for suffix in _COMPRESSION_SUFFIXES
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a CSV file, or recursively from a directory. Files may be compressed.

    Non-CSV and empty files each yield one empty placeholder line with a ``file_problem``. As usual in Spark,
    only files whose names start with a dot or an underscore are ignored.

    Large files are read in splits. Lines are numbered within each split, then offset by the line count of the
    preceding splits. This avoids sorting the lines or processing a whole file in a single task.
    """
    input_files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    csv_glob = f"*.[cC][sS][vV]{{{','.join(_COMPRESSION_SUFFIXES)}}}"
    text_df = spark.read.text(
        path, pathGlobFilter=csv_glob, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS counter",
        "value AS line",
    )
    # Materialize to keep splits and counters stable, since another scan might split the files differently.
    indexed_df = materialize(text_df, "lines")
    splits_df = indexed_df.groupBy("file_name", "split").agg(
        count("*").alias("n"), F.min("counter").alias("first")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("n")
    offsets_df = splits_df.select(
        "file_name", "split", (lines_before + 1 - col("first")).alias("shift")
    )
    offsets_df = materialize(offsets_df, "splits")
    lines_df = indexed_df.join(offsets_df, ["file_name", "split"]).selectExpr(
        "file_name", "counter + shift AS line_no", "line"
    )

    candidate_errors = [
        (name, EMPTY_FILE if is_csv_name(name) else NOT_CSV) for name in input_files
    ]
    files_df = constant_table(
        spark, candidate_errors, "file_name string, file_problem string"
    )
    unread_df = files_df.join(
        offsets_df,
        _normalise_uri(files_df.file_name) == _normalise_uri(offsets_df.file_name),
        "anti",
    )
    if unread_df.isEmpty():
        return lines_df
    return union_all(
        [lines_df, unread_df.selectExpr("*", "1L AS line_no", "'' AS line")]
    )


def _normalise_uri(uri: Column) -> Column:
    """Collapse the slashes after the URI scheme, since Spark emits both ``file:///`` and ``file:/``."""
    return regexp_replace(uri, "^([^/]*:)/+", "$1/")


@dataclass(frozen=True)
class Delivery:
    """Input lines with their validation results, as returned by ``validate_delivery``."""

    checked: DataFrame
    columns: Columns

    def stored(self, path: str | None = None) -> Delivery:
        """Materialize the delivery in a single write partitioned by ``verdict``, so it is parsed only once.

        Overwrites ``path``, or writes to a scratch table if no path is given.
        """
        spark = self.checked.sparkSession
        path = path or make_scratch_path(spark, "delivery")
        self.checked.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partitionBy="verdict"
        )
        return replace(
            self, checked=spark.read.schema(self.checked.schema).parquet(path)
        )

    def rows(self) -> DataFrame:
        """Return the valid, typed rows with their source file name and line number."""
        return self.checked.filter("verdict = 'loaded'").selectExpr(
            "file_name", "line_no", *self.columns
        )

    def quarantine(self) -> DataFrame:
        """Return invalid lines and all lines of rejected files, including headers, with the rejection reason."""
        return self.checked.filter("verdict = 'quarantined'").select(
            "file_name", "line_no", "line", "reason"
        )

    def unusable_headers(self) -> DataFrame:
        """Return (``file_name``, ``reason``) for each non-empty CSV file that was rejected."""
        rejected_df = (
            self.checked.filter("refused AND verdict != 'loaded'")
            .select("file_name", "reason")
            .distinct()
        )
        return rejected_df.filter(~col("reason").isin(EMPTY_FILE, NOT_CSV))

    def file_report(self) -> DataFrame:
        """Return the rejection status and data quality counts for each file."""
        is_loaded = "verdict = 'loaded'"
        return self.checked.groupBy("file_name").agg(
            expr("bool_or(refused) AS refused"),
            expr("count_if(is_data) AS data_lines"),
            expr(f"count_if({is_loaded}) AS loaded_lines"),
            expr("count_if(is_data AND reason IS NOT NULL) AS quarantined_lines"),
            expr(f"count_if({is_loaded} AND is_short) AS short_lines"),
            expr(f"count_if({is_loaded} AND session_id IS NULL) AS null_ids"),
            expr(f"count_if({is_loaded} AND has_bad_number) AS bad_numbers"),
        )


def validate_delivery(
    lines_df: DataFrame, columns: Columns, require_id: bool = False
) -> Delivery:
    """Join each line to its file's header and validate it against the declared schema.

    A file is rejected entirely if its header is missing or lacks a declared column. A line is rejected if it has
    invalid quoting, more fields than its header or, when ``require_id`` is set, no ``session_id``.
    Missing trailing fields, missing-value markers and counters that aren't 64-bit integers become null.
    """
    # Once materialized into a few files, the headers are usually small enough to broadcast, which avoids a shuffle.
    headers_df = materialize_if_needed(
        _parse_headers(lines_df, columns).hint("rebalance"), "headers"
    )
    joined_df = skew_join(lines_df, headers_df, "file_name", "left")
    fields_df = with_column_no_pushdown(
        joined_df, "fields", split_fields("line")
    ).withColumn("line_size", array_size("fields"))
    file_problem_sql = "file_problem" if "file_problem" in lines_df.columns else "NULL"
    raw_df = fields_df.selectExpr(
        "file_name",
        "line_no",
        "line",
        "line_no != 1 AND line != '' AS is_data",
        "header_problem IS NOT NULL OR has_header IS NULL AS refused",
        "line_size < header_size AS is_short",
        f"""CASE WHEN has_header IS NULL THEN coalesce({file_problem_sql}, 'file has no header')
                WHEN header_problem IS NOT NULL THEN header_problem
                WHEN line_size <= header_size THEN NULL
                WHEN line_size IS NULL THEN 'invalid quoting'
                ELSE 'more fields than the header'
           END AS reason""",
        *(
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(columns)
        ),
    )
    cleaned_df = raw_df.withColumns(
        {name: expr(unquote_field_sql(name)) for name in columns}
    ).withColumns({name: null_if_missing(name) for name in columns})
    if require_id:
        cleaned_df = cleaned_df.withColumn(
            "reason",
            expr("coalesce(reason, if(session_id IS NULL, 'no session_id', NULL))"),
        )

    integer_columns = {
        name: parse_integer(name)
        for name, dtype in columns.items()
        if dtype == "bigint"
    }
    has_bad_number = lit(False)
    for name, parsed_value in integer_columns.items():
        has_bad_number |= col(name).isNotNull() & parsed_value.isNull()
    rejected_line = expr("if(reason IS NULL, NULL, line)")
    verdict_sql = """CASE WHEN is_data AND reason IS NULL THEN 'loaded'
                      WHEN reason IS NOT NULL AND (is_data OR line_no = 1) THEN 'quarantined'
                      ELSE 'skipped' END"""
    result_columns = {
        "has_bad_number": has_bad_number,
        "line": rejected_line,
        **integer_columns,
        "verdict": expr(verdict_sql),
    }
    return Delivery(cleaned_df.withColumns(result_columns), columns)


def _parse_headers(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Return one row per file header, with the position of each declared column and any validation error."""
    expected_names_sql = f"array({', '.join(map(repr, columns))})"
    headers_df = (
        lines_df.filter("line_no = 1 AND line != ''")
        .withColumn("fields", split_fields("line"))
        .selectExpr(
            "file_name",
            f"transform(fields, field -> {unquote_field_sql('field')}) AS names",
        )
        .withColumn(
            "absent",
            expr(f"array_join(array_except({expected_names_sql}, names), ', ')"),
        )
    )
    return headers_df.selectExpr(
        "file_name",
        "true AS has_header",
        "array_size(names) AS header_size",
        f"transform({expected_names_sql}, name -> int(array_position(names, name)) - 1) AS places",
        """CASE WHEN names IS NULL THEN 'invalid quoting in the header'
                WHEN absent != '' THEN concat('header lacks ', absent)
           END AS header_problem""",
    )
