"""Streaming sliding-window item counts, with state per pane instead of per window.

Spark's built-in sliding window keeps a count for every window that contains an event. Here, an
item's views in one pane are stored as a single span of windows, which is split at the watermark
into closed and open windows.
"""

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import SlidingWindow
from footfall.operators import sliding
from footfall.streaming.job import StreamJob

SPAN_SCHEMA = "item_id bigint, first_end bigint, last_end bigint, cnt bigint"


class OpenWindowState:
    """Open spans and commit metadata (``note``) carried over from the previous micro-batch.

    State is stored in the ``open_spans`` table. Only its latest batch is ever read.
    """

    def __init__(self, job: StreamJob, window: SlidingWindow, batch_id: int):
        self._table = job.table("open_spans", SPAN_SCHEMA)
        self._window, self._batch_id = window, batch_id
        self._previous = list(islice(self._table.batch_ids(before=batch_id), 1))
        self.note = (
            self._table.note(*self._previous) if self._previous else {"watermark": -1}
        )

    def advance(
        self, spans: DataFrame, watermark: int, **metadata: int | None
    ) -> DataFrame:
        """Add new spans and return item totals for windows ending at or before ``watermark``.

        A late span only contributes to windows that were still open.
        """

        def first_open_end(cutoff: int) -> Column:
            return self._window.first_end(F.lit(cutoff))

        def clip_to_open_windows(df: DataFrame, cutoff: int) -> DataFrame:
            clipped = df.withColumn(
                "first_end", F.greatest("first_end", first_open_end(cutoff))
            )
            return clipped.filter("first_end <= last_end")

        watermark = max(watermark, self.note["watermark"])
        new_spans = clip_to_open_windows(
            spans.to(self._table.schema), self.note["watermark"]
        )
        spans = new_spans.union(self._table.read(self._previous))
        metadata["watermark"] = watermark
        self._table.commit(
            clip_to_open_windows(spans, watermark), self._batch_id, metadata
        )
        last_closed_end = first_open_end(watermark) - self._window.step
        closed_spans = spans.withColumn(
            "last_end", F.least("last_end", last_closed_end)
        )
        return sliding.sum_overlapping_spans(
            closed_spans.filter("first_end <= last_end"), self._window, ["item_id"]
        )
