"""Daily totals beside the scored store, from which the dashboard reports follow without reading the store again.

The totals are kept as generations under one folder: each update writes a whole new
generation and never touches an older one, so readers and a repeated run always find a complete table.  The
newest generation with a success mark counts.  It remembers up to when the store was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.numeric import ratio_half_up, units
from cardrisk.operators.scoring import LABELS
from cardrisk.sources.sinks import write_table
from cardrisk.sources.tables import table_exists

KEY = ("day", "merchant", "merchant_category", "country", "fraud_label")
_ADDED = {"total": "bigint", "amounts": "bigint", "total_amount": "decimal(20,2)", "total_score": "decimal(15,3)"}


def _newest(spark: SparkSession, path: str) -> int:
    """The number of the newest whole generation; 0 if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    whole = [int(n.removeprefix("generation=")) for n in names if n.startswith("generation=") and table_exists(spark, f"{path}/{n}")]
    return max(whole, default=0)


def totals_of(store: DataFrame) -> DataFrame:
    """The totals of some store rows."""
    return store.groupBy(F.to_date("processed_at").alias("day"), *KEY[1:]).agg(
        F.count("*").alias("total"), F.count("amount").alias("amounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.coalesce(F.sum("fraud_score"), F.lit(0)).cast("decimal(15,3)").alias("total_score"), F.max("processed_at").alias("last_processed_at"),
    )


def update_totals(store: DataFrame, path: str) -> DataFrame:
    """Add to the totals at ``path`` the store's rows processed after those that they hold; returns them with ``new_rows``.

    Rows of one processing time belong to one micro-batch, so call this between batches.
    """
    spark = store.sparkSession
    number = _newest(spark, path)
    if not number:
        merged = totals_of(store).withColumn("new_rows", F.col("total"))
    else:
        held = spark.read.parquet(f"{path}/generation={number}").drop("new_rows")
        since = held.agg(F.max("last_processed_at")).first()[0]
        # The time becomes a literal, so the scan reads only newer rows.
        fresh = totals_of(store if since is None else store.where(F.col("processed_at") > F.lit(since)))
        both = held.withColumn("new_rows", F.lit(0).cast("bigint")).unionByName(fresh.withColumn("new_rows", F.col("total")))
        sums = [F.sum(c).cast(kind).alias(c) for c, kind in (_ADDED | {"new_rows": "bigint"}).items()]
        merged = both.groupBy(*KEY).agg(*sums, F.max("last_processed_at").alias("last_processed_at"))
    target = f"{path}/generation={number + 1}"
    write_table(merged.select(*KEY, *_ADDED, "last_processed_at", "new_rows"), target)
    return spark.read.parquet(target)


def _figures(totals: DataFrame, *by: str) -> DataFrame:
    of = lambda label: F.coalesce(F.sum(F.when(F.col("fraud_label") == label, F.col("total"))), F.lit(0))
    fraud, suspicious, legit = map(of, LABELS)
    everything = F.coalesce(F.sum("total"), F.lit(0))
    return totals.groupBy(*by).agg(
        everything.alias("total"), fraud.alias("fraud"), suspicious.alias("suspicious"), legit.alias("legit"),
        ratio_half_up(fraud * 100, everything, 2).alias("fraud_pct"),
        ratio_half_up(units(F.sum("total_score"), 3), everything * 1000, 3).alias("avg_score"),
        ratio_half_up(units(F.sum("total_amount"), 2), F.sum("amounts") * 100, 2).alias("avg_amount"), F.max("last_processed_at").alias("last_updated"),
    )


def overall_stats(totals: DataFrame) -> DataFrame:
    """The report of the same name over the store, from its totals."""
    return _figures(totals)


def label_distribution(totals: DataFrame) -> DataFrame:
    standard = totals.sparkSession.createDataFrame([(label, 0) for label in LABELS], "fraud_label string, total bigint")
    counts = totals.select("fraud_label", "total").union(standard).groupBy("fraud_label").agg(F.sum("total").alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_first("fraud_label"))


def top_merchants(totals: DataFrame, n: int = 10) -> DataFrame:
    by = ("merchant", "merchant_category")
    rows = _figures(totals, *by).withColumnsRenamed({"fraud": "fraud_count", "suspicious": "suspicious_count"})
    rows = rows.select(*by, "total", "fraud_count", "suspicious_count", "fraud_pct", "avg_amount", "avg_score")
    return rows.orderBy(F.desc("fraud_count"), F.desc("fraud_pct"), *[F.asc_nulls_first(c) for c in by]).limit(n)


def top_countries(totals: DataFrame, n: int = 10) -> DataFrame:
    rows = _figures(totals, "country").select("country", "total", F.col("fraud").alias("fraud_count"), "fraud_pct")
    return rows.orderBy(F.desc("fraud_count"), F.asc_nulls_first("country")).limit(n)
