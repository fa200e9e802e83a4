"""Writing tables so that readers never see a partial result.

Tables are written as Parquet folders. A group of tables (a mart, a set of stored
summaries) is written into a version folder and made current by creating a new,
time-ordered marker file, so readers see the previous complete version or the new one,
never a mix. A version folder whose table already holds a ``_SUCCESS`` marker is
complete; a restarted run skips it, which makes stopped runs resumable.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, table_dir: str) -> bool:
    """True when a Spark write of ``table_dir`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{table_dir.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file under a new name: write a sibling, then rename it."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{id(text)}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Write a new Parquet table folder, optionally partitioned and sorted within files.

    The folder must not exist yet: nothing already at ``path`` is replaced or removed. Rows of one
    table partition are brought together first, in tasks of even size, so that each task writes
    few files.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_together(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions from threads so the scheduler overlaps their stages;
    return their results in order (the first failure is raised)."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def create_table(spark: SparkSession, path: str, schema) -> None:
    """Create an empty table with ``schema`` at ``path`` unless one is already there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` as new files of the table at ``path``; existing files stay."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_rows(spark: SparkSession, rows: list[tuple], schema, path: str) -> None:
    """Append literal rows (for small reference data and corrections) with a declared schema."""
    append_table(spark.createDataFrame(rows, schema), path)


def check_unique_grain(df: DataFrame, key: list[str], what: str) -> None:
    """Raise when two rows share ``key``. One distributed aggregation; only a flag returns."""
    dup = df.groupBy(*key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{what} is not unique on {key}")


def _complete_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of subfolders of ``folder`` that hold a committed Spark write, sorted."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath) if st.isDirectory())
    return [n for n in names if is_complete(spark, f"{folder}/{n}")]


def new_version() -> str:
    """A name for a load that no earlier load has."""
    return f"{time.time_ns():020d}"


class VersionedTables:
    """A group of tables published together under ``root``.

    ``root/_v/<version>/<table>/<attempt>`` holds the data: every write goes to a fresh
    attempt folder, so nothing is ever overwritten or removed. A table is complete when
    one attempt committed; ``write`` skips tables a previous, stopped run at the same
    version already completed. The newest marker in ``root/_published`` names the
    current version, and ``publish`` adds one marker, which switches readers over.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, version: str, name: str) -> str:
        """The committed attempt of a table, or the attempts folder when none committed."""
        folder = f"{self.root}/_v/{version}/{name}"
        done = _complete_children(self.spark, folder)
        return f"{folder}/{done[0]}" if done else folder

    def is_written(self, version: str, name: str) -> bool:
        return bool(_complete_children(self.spark, f"{self.root}/_v/{version}/{name}"))

    def write(self, version: str, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> str:
        if not self.is_written(version, name):
            attempt = f"{self.root}/_v/{version}/{name}/{time.time_ns():020d}"
            write_table(build(), attempt, partition_by, sort_within)
        return self.table_dir(version, name)

    def publish(self, version: str) -> None:
        """Make ``version`` current by creating a new, time-ordered marker file.

        A version is published once: running an older load again leaves the current one alone.

        Creating a file under a fresh name is atomic on every Hadoop file system, so
        readers see either the previous marker or the new one.
        """
        if not self.was_published(version):
            write_text(self.spark, f"{self.root}/{PUBLISHED}/{time.time_ns():020d}-{version}", version)

    def was_published(self, version: str) -> bool:
        return version in self.published()

    def current(self) -> str | None:
        return next(reversed(self.published()), None)

    def published(self) -> list[str]:
        """Versions in the order in which they became current."""
        fs, jpath = _fs(self.spark, f"{self.root}/{PUBLISHED}")
        if not fs.exists(jpath):
            return []
        names = sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath)
                       if not str(st.getPath().getName()).startswith((".", "_"))
                       and ".tmp-" not in str(st.getPath().getName()))
        return [n.split("-", 1)[1] for n in names]

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current()
        if version is None or not self.is_written(version, name):
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(self.table_dir(version, name))
