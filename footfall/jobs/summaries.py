"""Write mergeable visitor summaries and compute rollups from those summaries alone.

The output directory must not already exist.
"""

from pyspark.sql import DataFrame

from footfall.functions.bitmap import SIZE_LOG2
from footfall.operators import bitmaps, sketches
from footfall.storage import write_and_read


def roll_up_bitmaps(
    events: DataFrame, output: str, size_log2: int = SIZE_LOG2
) -> DataFrame:
    """Write hourly visitor bitmaps and roll them up to daily unique and returning visitors."""
    hourly = bitmaps.build_visitor_bitmaps(events, size_log2=size_log2)
    return bitmaps.count_daily_visitors(
        write_and_read(hourly, f"{output}/hourly_bitmaps")
    )


def roll_up_sketches(events: DataFrame, output: str) -> DataFrame:
    """Write daily visitor sketches per category and roll them up to weekly visitor estimates."""
    daily = sketches.build_daily_category_sketches(events)
    return sketches.estimate_weekly_category_visitors(
        write_and_read(daily, f"{output}/daily_sketches")
    )
