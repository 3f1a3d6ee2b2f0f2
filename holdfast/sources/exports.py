"""Strict parser for customer CSV exports with a header. Each line is accepted, skipped, or rejected with a reason.

Spark's CSV reader silently repairs stray quotes and supports only one null token, so lines are split by regex instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from holdfast.functions.parsing import parse_double, parse_integer
from holdfast.functions.sql import literal, string_array
from holdfast.operators.ordering import BUCKET_COLUMN, bucketed_running_sums
from holdfast.runtime import materialize
from holdfast.schema import CUSTOMER_TYPES, ID_COLUMN, LABEL_COLUMN

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one row per line: ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are read and numbered in parallel, with each split offset by the line count of the preceding splits.
    """
    lines_df = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias(BUCKET_COLUMN),
        col("value").alias("line_text"),
        lit(1).alias("line"),
    )
    numbered_df = bucketed_running_sums(
        materialize(lines_df), ["file_name"], ["line_id"], ["line"]
    )
    return numbered_df.selectExpr(
        "line_id", "file_name", "line_so_far as line_no", "line_text"
    )


def _parse_fields_expr(column_types: Mapping[str, str]) -> str:
    """Build a SQL expression that splits a line into one struct per field.

    Each struct holds the field's ``text`` and, for numeric columns, its value in ``whole`` (bigint) or ``real`` (double).
    """
    fields_expr = f"regexp_extract_all(concat(line_text, ','), {literal(rf'\G({_CSV_FIELD_PATTERN}),')})"
    unquote_expr = """if(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    type_expr = f"get({string_array(column_types.values())}, place)"
    return f"""transform(transform({fields_expr}, raw -> {unquote_expr}), (field, place) -> (
        if(field in ({", ".join(map(literal, NULL_TOKENS))}), null, field) as text,
        if({type_expr} = 'bigint', {parse_integer("trim(field)")}, null) as whole,
        if({type_expr} = 'double', {parse_double("trim(field)")}, null) as real))"""


def parse_export_lines(
    lines_df: DataFrame, column_types: Mapping[str, str] = CUSTOMER_TYPES
) -> DataFrame:
    """Add the typed customer columns, a ``status`` (accepted, rejected or skipped) and a rejection ``reason``."""
    field_by_type = {"string": "text", "bigint": "whole", "double": "real"}
    value_exprs = [
        f"get(cells, {i}).{field_by_type[dtype]} as {name}"
        for i, (name, dtype) in enumerate(column_types.items())
    ]
    invalid_number_cases = " ".join(
        f"when {name} is null and cells[{i}].text is not null then 'unreadable number in {name}'"
        for i, (name, dtype) in enumerate(column_types.items())
        if dtype != "string"
    )
    reason_expr = f"""case when skipped then null
        when line_text not rlike {literal(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")} then 'unclosed or stray quote'
        when size(cells) != {len(column_types)} then concat(size(cells), ' fields instead of {len(column_types)}')
        {invalid_number_cases}
        when {ID_COLUMN} is null then 'no {ID_COLUMN}'
        when ({LABEL_COLUMN} in (0, 1)) is not true then '{LABEL_COLUMN} is not 0 or 1' end"""
    status_expr = "case when skipped then 'skipped' when reason is null then 'accepted' else 'rejected' end"
    return (
        lines_df.selectExpr(
            "*",
            "line_no = 1 or line_text = '' as skipped",
            f"{_parse_fields_expr(column_types)} as cells",
        )
        .selectExpr("*", *value_exprs)
        .selectExpr("*", f"{reason_expr} as reason")
        .selectExpr(
            *lines_df.columns, f"{status_expr} as status", "reason", *column_types
        )
    )


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer table from CSV files, raising ``ValueError`` if any line is rejected."""
    parsed_df = materialize(
        parse_export_lines(read_export_lines(spark, path)).drop("line_text")
    )
    rejected_row = parsed_df.filter("status = 'rejected'").first()
    if rejected_row is not None:
        raise ValueError(
            f"Line {rejected_row.line_no} of {rejected_row.file_name} is unusable: {rejected_row.reason}."
        )
    return parsed_df.filter("status = 'accepted'").select(*CUSTOMER_TYPES)
