import os
import random
import shutil
import time

import pytest
from pyspark.sql import functions as F
from cardrisk.operators import reports
from cardrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def split_dir(spark, sf_dir, tmp_path_factory):
    """The topic archive cut into four files (four micro-batches), with the side tables beside it."""
    folder = tmp_path_factory.mktemp("topic")
    msgs = read_table(spark, sf_dir, "txn_messages")
    top = msgs.agg(F.max("offset")).first()[0] + 1
    # Contiguous offset ranges, as a topic delivers them.
    parts = msgs.withColumn("_part", F.floor(F.col("offset") * 4 / F.lit(top)))
    for i in range(4):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(folder / f"part{i}"))
    topic = folder / "txn_messages.parquet"
    topic.mkdir()
    for i in range(4):
        for name in os.listdir(folder / f"part{i}"):
            if name.endswith(".parquet"):
                shutil.copy(folder / f"part{i}" / name, topic / f"batch-{i}.parquet")
                # A file stream takes files oldest first; space the times so the order is certain.
                os.utime(topic / f"batch-{i}.parquet", (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    for table in ("risk_lists", "card_profiles"):
        shutil.copy(os.path.join(sf_dir, f"{table}.parquet"), folder / f"{table}.parquet")
    return str(folder)


def write_topic(batches, folder):
    """One file per batch, in this order, and an empty risk table beside the topic."""
    topic = folder / "txn_messages.parquet"
    topic.mkdir(parents=True)
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(str(folder / f"part{i}"))
        part = next(n for n in os.listdir(folder / f"part{i}") if n.endswith(".parquet"))
        shutil.copy(folder / f"part{i}" / part, topic / f"batch-{i}.parquet")
        os.utime(topic / f"batch-{i}.parquet", (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    batches[0].sparkSession.createDataFrame([], "name string, kind string, tier string").write.parquet(str(folder / "risk_lists.parquet"))
    return str(folder)


def made_up_messages(spark, rows):
    """Messages of one made-up card: (offset, id, seconds of event time, amount)."""
    table = spark.createDataFrame(rows, "offset long, transaction_id string, s long, amount double")
    value = F.to_json(F.struct(
        "transaction_id", "amount", F.lit("Shop").alias("merchant"), F.lit("Food").alias("merchant_category"),
        F.lit("card").alias("card_number"), F.lit("France").alias("country"), F.lit("France").alias("home_country"),
        F.date_format(F.timestamp_seconds("s"), "yyyy-MM-dd HH:mm:ss").alias("timestamp"), F.col("s").cast("double").alias("produced_at"),
        F.lit("FRAUD").alias("producer_label"),
    ))
    return table.select(
        F.lit("card").cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("offset")).alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def test_merchant_windows_average_tiny_and_huge_amounts(spark):
    rows = [("a", 0.006), ("a", 0.006), ("a", 0.0), ("b", 1e30), ("b", None), ("c", float("nan")), ("c", 2.5)]
    table = spark.createDataFrame(rows, "merchant string, amount double").withColumns({
        "timestamp": F.timestamp_seconds(F.lit(0)), "merchant_category": F.lit("x"), "fraud_label": F.lit("legit"), "fraud_score": F.lit(0.1)})
    means = {r["merchant"]: r["avg_amount"] for r in reports.merchant_window_stats(table).collect()}
    assert means == {"a": 0.0, "b": 1e30, "c": 2.5}
