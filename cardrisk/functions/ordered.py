"""Running sums over a global order without funnelling rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row to a
single task.  Instead the rows are range-partitioned on the order (Spark
samples the keys, so hot values are split), summed within each range, and
each range gets the total of the ranges before it from a table with one row
per range, which is small by construction and broadcast.

Range bounds are sampled, so the ranged rows are written once and both the
per-range totals and the rows are read from that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.sources.sinks import materialized

RANGE_COL = "_range"


def running_sums(
    df: DataFrame,
    order: list[Column],
    values: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each name in ``values``, the inclusive running sum in ``order``.

    ``order`` must be a total order (include a unique tie-breaker), so the
    running sums are deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tmp = {f"_v_{k}": v for k, v in values.items()}
    ranged = df.withColumns(tmp).repartitionByRange(n, *order).withColumn(RANGE_COL, F.spark_partition_id())
    local = Window.partitionBy(RANGE_COL).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = materialized(
        ranged.withColumns({f"_c_{k}": F.sum(f"_v_{k}").over(local) for k in values}), "running-sums"
    )
    totals = with_local.groupBy(RANGE_COL).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        RANGE_COL, *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values]
    )
    joined = with_local.join(F.broadcast(offsets), RANGE_COL, "left")
    return joined.select(
        *df.columns, *[(F.col(f"_c_{k}") + F.col(f"_o_{k}")).alias(k) for k in values]
    )
