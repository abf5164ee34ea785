"""Validate and parse the raw lines of submitted CSV reports, row by row and without a shuffle.

Spark's CSV reader accepts stray quotes, exponents and padded numbers, and does not report why it rejected
a line. Submitters need the rejection reason, so lines are validated against a strict regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    element_at,
    greatest,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    substring,
    when,
)

from weekbook.config import FIRST_MONDAY
from weekbook.sources.schemas import DATE, DOUBLE, LONG, WEEKLY_OPS

LOADED, SKIPPED = "loaded", "skipped"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
BAD_KEY = "bad_key"
REJECTED_STATUSES = [BAD_SHAPE, BAD_VALUE, BAD_KEY]

_HEADER_PREFIX = "week_num,"
_REGION_INDEX = WEEKLY_OPS.names.index("region")

# Possessive quantifiers never backtrack, so a line of any length is matched in linear time.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_VALUE_PATTERNS = {
    LONG: r"[0-9]++",
    DOUBLE: r"-?[0-9]++(?:\.[0-9]++)?",
    DATE: r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_TYPED_FIELD_PATTERNS = {
    data_type: f'(?:{pattern}|"{pattern}"|"")?+'
    for data_type, pattern in _VALUE_PATTERNS.items()
}
_VALID_LINE_PATTERN = (
    r"\A"
    + ",".join(
        _TYPED_FIELD_PATTERNS.get(field.dataType, _ANY_FIELD_PATTERN)
        for field in WEEKLY_OPS
    )
    + r"\z"
)
_REGION_PATTERN = rf"\A(?:[^,]*+,){{{_REGION_INDEX}}}({_ANY_FIELD_PATTERN})"


def is_complete_record(line: Column, num_fields: int) -> Column:
    """Check that a line has exactly ``num_fields`` CSV fields and no stray or unclosed quotes."""
    return line.rlike(r"\A" + ",".join([_ANY_FIELD_PATTERN] * num_fields) + r"\z")


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_report_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed report columns and add a validation ``status``.

    The first failed check determines the status: ``skipped`` (blank line or header), ``bad_shape`` (wrong
    field count or a stray quote), ``bad_value`` (a value that is invalid for its type) or ``bad_key``
    (missing week or region, or a date that is not that week's Monday). All other rows are ``loaded``.
    The report columns are null unless the row is ``loaded``.
    """
    line = col("line_text")
    tokens = col("_pieces")
    tokenized_df = lines_df.withColumns(
        {
            "_pieces": when(
                line.rlike(_VALID_LINE_PATTERN), split(replace(line, lit('"')), ",")
            ),
            "_region": regexp_extract(line, _REGION_PATTERN, 1),
        }
    )
    # Only the region can contain commas, so the fields after it are indexed from the end of the line.
    raw_cols = {
        name: element_at(
            tokens, index + 1 if index < _REGION_INDEX else index - len(WEEKLY_OPS)
        )
        for index, name in enumerate(WEEKLY_OPS.names)
    } | {"region": _unquote_field(col("_region"))}
    typed_cols = {
        field.name: raw_cols[field.name].try_cast(field.dataType)
        for field in WEEKLY_OPS
    }

    # A value can match the regex and still fail the cast: a long can overflow, and a date may not exist.
    range_checked_names = [
        field.name for field in WEEKLY_OPS if field.dataType in (LONG, DATE)
    ]
    out_of_range = [
        typed_cols[name].isNull() & (raw_cols[name] != "")
        for name in range_checked_names
    ]
    expected_week_num = datediff(typed_cols["week_start"], lit(FIRST_MONDAY)) / 7 + 1
    status = (
        when(line.isNull() | (line == "") | line.startswith(_HEADER_PREFIX), SKIPPED)
        .when(tokens.isNull() & ~is_complete_record(line, len(WEEKLY_OPS)), BAD_SHAPE)
        .when(tokens.isNull() | greatest(*out_of_range), BAD_VALUE)
        .when(
            (expected_week_num == typed_cols["week_num"]) & (raw_cols["region"] != ""),
            LOADED,
        )
        .otherwise(BAD_KEY)
    )
    is_loaded = col("status") == LOADED
    return tokenized_df.withColumn("status", status).select(
        *lines_df.columns,
        "status",
        *[when(is_loaded, value).alias(name) for name, value in typed_cols.items()],
    )


def loaded_reports(parsed: DataFrame) -> DataFrame:
    """Return the valid rows in the ``weekly_ops`` schema."""
    return parsed.filter(col("status") == LOADED).select(*WEEKLY_OPS.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, raw text and rejection reason."""
    return parsed.filter(col("status").isin(REJECTED_STATUSES)).select(
        "line_id", "file_name", "line_text", col("status").alias("reason")
    )
