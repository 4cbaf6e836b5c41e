"""Console output for monitoring job results."""

import sys

from pyspark.sql import Column, DataFrame

# Maximum records to print per batch. The job's table contains the full output.
MAX_RECORDS = 100_000


def print_records(df: DataFrame, text_col: Column, *sort_cols: Column | str) -> None:
    """Print ``text_col`` for up to ``MAX_RECORDS`` sorted rows and report the number omitted."""
    records = df.orderBy(*sort_cols).limit(MAX_RECORDS).select(text_col).collect()
    for (record,) in records:
        print(record)
    if len(records) == MAX_RECORDS and (omitted_count := df.count() - MAX_RECORDS):
        print(
            f"{omitted_count} more records of this batch are in the job's table",
            file=sys.stderr,
        )
