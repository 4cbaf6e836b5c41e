"""File system helpers and materialization of intermediate results to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import is_local, get_shuffle_partitions

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Lookup tables here have only a few numeric columns, so this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_temp_staging_dirs: ContextVar[list["Location"]] = ContextVar("temporary_stages")


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme that non-Spark libraries require."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Return the child names matching a glob in descending order, fetching each lazily."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return (status.getPath().getName() for status in reversed(matches))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        temp_file = (
            Location(self._spark, self.path.rpartition("/")[0]) / f"_{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._hadoop_path)) as stream:
            stream.write(content)
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets one that ends with the process.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that the whole cluster shares"
            )
        root = f"file:{_get_local_temp_dir().name}"
    return f"{root.rstrip('/')}/footfall/{label}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="footfall-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and truncate their lineage.

    If ``bucket_by`` is given, later joins on that column do not need to shuffle the result.
    """
    path = new_shared_folder(rows.sparkSession, "stage")
    result = (
        _write_bucketed_table(rows, path, bucket_by)
        if bucket_by
        else write_and_read(rows, path)
    )
    if (staging_dirs := _temp_staging_dirs.get(None)) is not None:
        staging_dirs.append(Location(rows.sparkSession, path))
    return result


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the staging directories that :func:`materialize` created in the block."""
    staging_dirs: list[Location] = []
    token = _temp_staging_dirs.set(staging_dirs)
    try:
        yield
    finally:
        _temp_staging_dirs.reset(token)
        for staging_dir in staging_dirs:
            staging_dir._fs.delete(staging_dir._hadoop_path, True)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_bucketed_table(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``rows`` bucketed by ``key`` and read them back.

    Bucketing metadata exists only in the catalog, so the table is registered there temporarily.
    """
    spark = rows.sparkSession
    table_name = f"footfall_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def fits_broadcast(row_count: int) -> bool:
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to the lookup side of a join if it is small enough.

    If ``row_count`` is omitted, the rows are materialized and counted first. Larger inputs fall
    back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    if row_count is None:
        rows = materialize(rows)
        row_count = rows.count()
    return F.broadcast(rows) if fits_broadcast(row_count) else rows
