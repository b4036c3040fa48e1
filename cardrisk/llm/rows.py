"""Numbers for the rows of a table, so that decisions about texts can be brought back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.sources.sinks import materialized

#: Plan nodes that keep each row of a stored table once at most.
_PLAIN = {"Project", "Filter", "SubqueryAlias", "LogicalRelation"}
#: Rows that a file may have.
_FILE_ROWS = 1 << 40


def _reads_one_table(rows: DataFrame) -> bool:
    """Whether ``rows`` are those of one table of files, chosen and renamed at most."""
    node = rows._jdf.queryExecution().analyzed()
    while node.getClass().getSimpleName() in _PLAIN:
        if not node.children().size():
            return "_metadata" not in rows.columns and bool(rows.inputFiles())
        node = node.children().apply(0)
    return False


def numbered(rows: DataFrame) -> DataFrame:
    """Every row as the struct ``doc``, with a number ``row`` that no other row has and that stays the same whenever it is read.

    Rows of a stored table are numbered by their file and their place in it, so nothing is
    copied.  Other rows are written once with their numbers.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("doc")
    if not _reads_one_table(rows):
        return materialized(rows.select(F.monotonically_increasing_id().alias("row"), doc), "numbered-rows")
    # One row per file.
    files = rows.select(F.col("_metadata.file_path").alias("path")).distinct().withColumn("file", F.row_number().over(Window.orderBy("path")) - 1)
    files = materialized(files, "numbered-files")
    placed = rows.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"), doc)
    return placed.join(F.broadcast(files), "path").select((F.col("file") * F.lit(_FILE_ROWS) + F.col("place")).alias("row"), "doc")


def flagged(rows: DataFrame, flags: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with the boolean columns ``names`` of ``flags``; both have a column ``row``.

    A row that ``flags`` does not hold gets false.  Flags go to the rows as bitmaps, of one bit per row
    and flag, so the rows themselves, with all their text, stay where they are.
    """
    bucket, place = F.bitmap_bucket_number("row").alias("_bucket"), F.bitmap_bit_position("row")
    # Dealt by bucket first, as a bitmap of 4 KB takes more room than the few rows that a task may have for it.
    dealt = flags.select(bucket, place.alias("_place"), *names).repartition("_bucket")
    bits = dealt.groupBy("_bucket").agg(*[F.bitmap_construct_agg(F.when(F.col(n), F.col("_place"))).alias(n) for n in names])
    found = rows.select("*", bucket).join(F.broadcast(materialized(bits, "row-flags")), "_bucket", "left")
    byte = lambda n: F.conv(F.hex(F.substring(n, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return found.select(*rows.columns, *[F.coalesce(F.getbit(byte(n), (place % 8).cast("int")) == 1, F.lit(False)).alias(n) for n in names])
