"""Sinks: Parquet tables written idempotently, quarantine tables and JSON export."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import work_path

_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: str = "table") -> None:
    """Write Parquet at ``path``.

    ``replace='table'`` overwrites the whole table; ``'partitions'`` replaces
    only the partitions present in ``df`` (dynamic overwrite), so a rerun of a
    failed load or a replayed micro-batch rewrites its own partitions only.
    ``'rows'`` replaces nothing and appends.
    """
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")
    elif replace == "table":
        writer = writer.mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialized`` writes in this block when it ends.

    Those made with ``lasting`` stay, so a block may return a plan that reads only them.
    """
    made: list[str] = []
    before = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(before)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def materialized(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Used where a plan reads the same rows twice and they must be the same
    rows both times (for example after a sampled range partitioning); it also
    cuts the lineage, so a lost executor never recomputes them differently.
    """
    path = work_path(df.sparkSession, name)
    if not lasting and (made := _PASSING.get()) is not None:
        made.append(path)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Set rejected rows aside with their reason, replacing an earlier attempt."""
    write_table(rejected, path, replace="table")


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row: decimals as numbers, timestamps as ISO text (UTC)."""
    out = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        c = F.col(f"`{f.name}`")
        if t == "decimal":
            c = c.cast("double")
        elif t in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        out.append(c.alias(f.name))
    return df.select(F.to_json(F.struct(*out), {"ignoreNullFields": "false"}).alias("value"))


def export_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as JSON lines; ``single_file`` for small reports read by a page."""
    lines = to_json_lines(df)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)
