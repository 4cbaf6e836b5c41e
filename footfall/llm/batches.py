"""Helpers for running this package's Python code over size-bounded Arrow batches."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.storage import Location, new_shared_folder

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package: WeakSet = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this package so that executors do not need it installed.

    If the session has no Arrow batch byte limit, set one that is suitable for long texts.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set(_MAX_BATCH_BYTES_KEY, spark.conf.get(_MAX_BATCH_BYTES_KEY, "2m"))
    return df.mapInArrow(func, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to the executors, once per SparkContext.

    Skipped if the package was imported from a zip, since the executors already have it.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(spark, new_shared_folder(spark, "sources") + ".zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_package.add(spark.sparkContext)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Batches:
    """Split batches into slices of about ``limit`` bytes or list elements of ``column``.

    A slice can exceed the limit by the size of one row.
    """
    for batch in filter(len, batches):
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // limit)) + 1),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in column.cast("large_binary").tolist()
    ]


def flat(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and per-row lengths. Nulls count as empty lists."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Build a list array from flattened values and per-row lengths. Inverse of :func:`flat`."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32), values)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
