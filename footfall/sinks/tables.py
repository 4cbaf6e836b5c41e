"""Parquet tables with idempotent writes keyed by batch ID.

Each batch is written to a staging directory and renamed to ``batch_id=N``, so commits are atomic.
Committed files are never rewritten or deleted. Like a streaming checkpoint, this requires a file
system with atomic renames and a single writer per table.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.time import DAY, MILLIS, period_index
from footfall.storage import Location

# Batch ID for a table's initial data; micro-batch IDs start at 0.
SEED_BATCH = -1

_BATCH_PREFIX = "batch_id="
_PART_PREFIX = "part="
_METADATA_FILE = "_note.json"


class BatchTable:
    """An append-only table whose directory can be queried by any Parquet reader.

    If ``part``, an integer column expression, is given, each batch is partitioned by its value.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.part = part
        self._stored_schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self.schema = self._stored_schema[:-1]

    def batch_ids(self, before: int | None = None) -> Iterator[int]:
        """Return committed batch IDs, newest first, optionally only those less than ``before``."""
        names = self.folder.names_descending(f"{_BATCH_PREFIX}*")
        committed_ids = (int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        return (
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def next_batch_id(self) -> int:
        return next(self.batch_ids(), SEED_BATCH) + 1

    def parts(self, batch_id: int) -> list[int]:
        names = self.location(batch_id).names_descending(f"{_PART_PREFIX}*")
        return [int(name.removeprefix(_PART_PREFIX)) for name in names]

    def location(self, batch_id: int, part: int | None = None) -> Location:
        """Return a batch or partition directory. Batch IDs are zero-padded to sort numerically."""
        name = f"{_BATCH_PREFIX}{batch_id:09d}"
        return self.folder / (name if part is None else f"{name}/{_PART_PREFIX}{part}")

    def commit(self, df: DataFrame, batch_id: int, metadata: Any = None) -> bool:
        """Commit a batch with small, optional JSON ``metadata``. Return False if it exists."""
        target_dir = self.location(batch_id)
        if target_dir.exists():
            return False
        staging_dir = self.folder / f"_staging/{uuid.uuid4().hex}"
        df = df.to(self.schema)
        if self.part is None:
            df.write.parquet(staging_dir.path)
        else:
            df.withColumn("part", self.part).write.partitionBy("part").parquet(
                staging_dir.path
            )
        if metadata is not None:
            (staging_dir / _METADATA_FILE).write_text(json.dumps(metadata))
        staging_dir.rename(target_dir)
        return True

    def note(self, batch_id: int) -> Any:
        return json.loads((self.location(batch_id) / _METADATA_FILE).read_text())

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        return self.read_numbered(map(self.location, batch_ids)).drop("batch_id")

    def read_numbered(self, locations: Iterable[Location]) -> DataFrame:
        """Read the given batch or partition directories, including the ``batch_id`` column."""
        paths = [location.path for location in locations]
        if not paths:
            null_row = F.lit(None).cast(self._stored_schema).alias("row")
            return self.spark.range(0).select(null_row).select("row.*").limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).drop("part")


class KeyedTable:
    """A merge-on-read table that resolves each key to the row from its latest batch.

    Keys are partitioned by ``part``, which defaults to the day of ``window_end``. An upsert writes
    only the changed rows. Once a partition spans ``GENERATION`` batches, its next upsert compacts
    it. Each batch's metadata lists the earlier batches that each partition still depends on, so
    reads and upserts can prune unrelated partitions.
    """

    GENERATION = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column | None = None,
    ):
        part = period_index(DAY * MILLIS, "window_end") if part is None else part
        self.batches = BatchTable(spark, path, schema, part)
        self.keys = list(keys)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        Reading the preceding snapshot keeps a batch's result deterministic on replay.
        ``matching`` filters the result with a semi join. Its columns must determine the partition.
        """
        manifest = self._holders(before)
        if matching is not None:
            manifest = self._touched(manifest, matching)
        return self._current(manifest, matching)

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert ``df``, which must have one row per key. Return False if the batch exists."""
        manifest = self._holders(batch_id)
        fragmented = {
            part: ids for part, ids in manifest.items() if len(ids) >= self.GENERATION
        }
        if to_compact := self._touched(fragmented, df):
            unchanged_df = self._current(to_compact).join(df, self.keys, "anti")
            df = unchanged_df.unionByName(df.select(unchanged_df.columns))
        rebalanced_df = df.withColumn("part", self.batches.part).hint(
            "rebalance", "part"
        )
        retained_entries = [
            (part, ids) for part, ids in manifest.items() if part not in to_compact
        ]
        return self.batches.commit(rebalanced_df, batch_id, retained_entries)

    def _holders(self, before: int | None) -> dict[int, list[int]]:
        """Return a manifest mapping each partition to the batches containing its current rows."""
        latest_batch_id = next(self.batches.batch_ids(before), None)
        if latest_batch_id is None:
            return {}
        manifest = dict(self.batches.note(latest_batch_id))
        for part in self.batches.parts(latest_batch_id):
            manifest.setdefault(part, []).append(latest_batch_id)
        return manifest

    def _touched(
        self, manifest: dict[int, list[int]], df: DataFrame
    ) -> dict[int, list[int]]:
        partitions = (
            df.select(self.batches.part).distinct().collect() if manifest else []
        )
        return {part: manifest[part] for (part,) in partitions if part in manifest}

    def _current(
        self, manifest: dict[int, list[int]], matching: DataFrame | None = None
    ) -> DataFrame:
        versions = self.batches.read_numbered(
            self.batches.location(batch, part)
            for part, ids in manifest.items()
            for batch in ids
        )
        if matching is not None:
            versions = versions.join(matching, matching.columns, "semi").select(
                versions.columns
            )
        if any(len(ids) > 1 for ids in manifest.values()):
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
            versions = versions.withColumn("age", F.row_number().over(dedup_window))
            versions = versions.filter("age = 1").drop("age")
        return versions.drop("batch_id")
