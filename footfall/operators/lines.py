"""Parse log lines into typed events and serialize events back to log lines.

The line format is ``user_id,item_id,category_id,behavior,ts``. It is not CSV: quotes and whitespace
are treated as literal characters, and fields after the fifth are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.rows import explode_rows
from footfall.sources.logs import number_lines
from footfall.sources.tables import EVENT_FIELDS, EVENT_FIELD_TYPES

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Matches nearly all lines. The digit limits rule out integer overflow.
_FAST_PATH_LINE_PATTERN = (
    r"\A[0-9]{1,18}+,[0-9]{1,18}+,[0-9]{1,9}+,[^,]*+,[0-9]{1,18}+\z"
)


def parse_lines(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Add the five event fields and ``reason``, the first validation error of an invalid line."""
    fields = F.col("fields")
    parsed_columns = {"field_count": F.array_size(fields)}
    reason = F.when(F.col(text).isNull(), "no_text").when(
        F.col("field_count") < len(EVENT_FIELDS), "too_few_fields"
    )
    for position, (name, data_type) in enumerate(EVENT_FIELD_TYPES.items()):
        field = F.get(fields, position)
        if data_type == "string":
            parsed_columns[name] = field
        else:
            parsed_columns[name] = F.when(
                field.rlike(_INTEGER_PATTERN), field.try_cast(data_type)
            )
            reason = reason.when(F.col(name).isNull(), f"bad_{name}")
    # The generator blocks predicate pushdown, so each line is parsed once regardless of filters.
    return (
        lines.withColumn("fields", F.split(text, ",", len(EVENT_FIELDS) + 1))
        .select(*lines.columns, explode_rows(parsed_columns))
        .select(*lines.columns, *EVENT_FIELDS, reason.alias("reason"))
    )


def parse_compactly(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse like :func:`parse_lines`, but keep the raw text only for invalid lines."""
    return parse_lines(lines, text).withColumn(
        text, F.when(F.isnotnull("reason"), F.col(text))
    )


def parse_valid_events(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Return the valid lines, replacing the raw text with the five event fields."""
    return parse_lines(lines, text).filter("reason IS NULL").drop(text, "reason")


def find_invalid_lines(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Return the lines rejected by :func:`parse_valid_events`, each with its ``reason``."""
    candidates = lines.filter(_may_be_invalid(text))
    return (
        parse_lines(candidates, text).filter("reason IS NOT NULL").drop(*EVENT_FIELDS)
    )


def build_reject_records(lines: DataFrame) -> DataFrame:
    """Return invalid lines from newly read log files: ``file_name, line_no, line_text, reason``."""
    return find_invalid_lines(number_lines(lines, _may_be_invalid("line_text")))


def _may_be_invalid(text: str) -> Column:
    return ~F.col(text).rlike(_FAST_PATH_LINE_PATTERN).eqNullSafe(True)


def events_or_fail(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse like :func:`parse_valid_events`, but fail the query when it reads an invalid line."""
    parse_error = F.raise_error(
        F.format_string("invalid log line (%s): %s", "reason", text)
    )
    validity_check = F.when(F.col("reason").isNull(), True).otherwise(parse_error)
    return parse_lines(lines, text).filter(validity_check).drop(text, "reason")


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's total and invalid line counts, and whether a strict load accepts it."""
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    reject_stats = (
        build_reject_records(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line_no")
        )
    )
    return (
        line_counts.join(reject_stats, "file_name", "left")
        .fillna(0, "bad_lines")
        .withColumn(
            "status", F.when(F.col("bad_lines") == 0, "loaded").otherwise("failed")
        )
    )


def render_lines(events: DataFrame) -> DataFrame:
    """Serialize each event to ``line_text``, or set ``reason`` if it cannot round-trip."""
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in EVENT_FIELDS),
        F.when(F.col("behavior").rlike(r"[,\r\n]"), "separator_in_behavior"),
    )
    return events.withColumn("reason", reason).withColumn(
        "line_text", F.when(F.col("reason").isNull(), F.concat_ws(",", *EVENT_FIELDS))
    )
