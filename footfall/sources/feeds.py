"""Generic event feeds that store the item ID in a JSON properties column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType, TimestampNTZType

from footfall.functions.rows import explode_rows
from footfall.functions.time import DAY, HOUR, MINUTE

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_feed_views(
    feed: DataFrame, view_type: str = "view", item_key: str = "k"
) -> DataFrame:
    """Extract ``item_id`` and ``ts`` for the view events in a feed of ``event_type, ts, props``.

    ``item_id`` is null unless ``props`` is valid JSON with a plain integer under ``item_key``.
    Timestamps without a time zone are interpreted as UTC.
    """
    if isinstance(feed.schema["ts"].dataType, TimestampNTZType):
        day_start = F.unix_date(F.to_date("ts")).cast("bigint") * DAY
        epoch_secs = (
            day_start + F.hour("ts") * HOUR + F.minute("ts") * MINUTE + F.second("ts")
        )
    else:
        epoch_secs = F.unix_seconds("ts")
    # The generator blocks predicate pushdown, so the JSON is parsed only once.
    return feed.filter(
        (F.col("event_type") == view_type) & F.col("ts").isNotNull()
    ).select(
        explode_rows({"item_id": _extract_json_integer("props", item_key)}),
        epoch_secs.alias("ts"),
    )


def _extract_json_integer(json_col: str, key: str) -> Column:
    """Extract a top-level integer field from a JSON object.

    Spark's parser ignores trailing content after the first value. To reject such input, the text
    is parsed as the first element of an array and accepted only if its checksum is the next one.
    """
    checksum = F.xxhash64(json_col)
    sentinel = F.to_json(F.struct(checksum.alias(key)))
    elements = F.from_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]")),
        ArrayType(StructType().add(key, LongType())),
        _STRICT_JSON,
    )[key]
    return F.when(F.get(elements, 1) == checksum, F.get(elements, 0))
