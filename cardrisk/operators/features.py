"""The labelled feature table: class facts, scaling, weights and the percentile rules.

The table holds ``row_id``, the 30 features ``Time, V1..V28, Amount`` and the
0/1 label ``Class``.  Fitted statistics (means, deviations, percentiles) are a
handful of numbers computed by distributed aggregates and brought to the
driver as one small row; they are then applied to every row as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import round_binary
from cardrisk.functions.ordered import running_sums

FEATURES = ("Time", *[f"V{i}" for i in range(1, 29)], "Amount")
LABEL = "Class"
ID = "row_id"


def class_balance(df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(LABEL) == 1).alias("fraud_rows"),
        F.count_if(F.col(LABEL) == 0).alias("legit_rows"),
    )
    pct = F.try_divide(F.lit(100.0) * F.col("fraud_rows").cast("double"), F.col("total_rows").cast("double"))
    return counts.withColumn("fraud_rate_pct", round_binary(pct, 3))


def split_by_class(df: DataFrame) -> DataFrame:
    side = F.when(F.col(LABEL) == 1, F.lit("positive")).when(F.col(LABEL) == 0, F.lit("negative"))
    return df.select(ID, LABEL, side.alias("side"))


def balanced_weights(df: DataFrame) -> DataFrame:
    """Weight per class: total rows / (classes present * class rows)."""
    per = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class present, so a window over all of them is tiny.
    every = Window.partitionBy()
    total = F.sum("rows").over(every).cast("double")
    classes = F.count(F.lit(1)).over(every)
    return per.select(LABEL, "rows", (total / (classes * F.col("rows")).cast("double")).alias("weight"))


def weight_column(df: DataFrame, out: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight (the per-class table is tiny and broadcast)."""
    return df.join(F.broadcast(balanced_weights(df).select(LABEL, F.col("weight").alias(out))), LABEL)


def fit_standardizer(df: DataFrame, features: tuple[str, ...] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (0 replaced by 1) per feature, from one aggregate."""
    row = df.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    out = {}
    for f in features:
        sd = row[f"s_{f}"]
        out[f] = (row[f"m_{f}"], 1.0 if not sd else sd)
    return out


def standardized(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``row_id``, ``features`` (the z values as an array in feature order) and ``Class``."""
    z = [(F.col(f) - F.lit(m)) / F.lit(s) for f, (m, s) in stats.items()]
    return df.select(ID, F.array(*z).alias("features"), LABEL)


def exact_quantiles(df: DataFrame, col: str, qs: tuple[float, ...], id_col: str = ID) -> dict[float, float | None]:
    """Linear-interpolation quantiles: position q * (n - 1) in the sorted values.

    The rank of each value comes from a range-partitioned running count, and
    only the rows at the needed positions (two per quantile) reach the driver.
    """
    vals = df.select(F.col(col).alias("_x"), F.col(id_col).alias("_id")).where(F.col("_x").isNotNull())
    n = vals.count()
    if n == 0:
        return {q: None for q in qs}
    positions = {q: q * (n - 1) for q in qs}
    wanted = sorted({int(p) for p in positions.values()} | {min(int(p) + 1, n - 1) for p in positions.values()})
    ranked = running_sums(vals, [F.col("_x"), F.col("_id")], {"_r": F.lit(1)})
    at = {r["_r"] - 1: r["_x"] for r in ranked.where((F.col("_r") - 1).isin(wanted)).collect()}
    out = {}
    for q, p in positions.items():
        lo = int(p)
        hi = min(lo + 1, n - 1)
        frac = p - lo
        out[q] = at[lo] + (at[hi] - at[lo]) * frac
    return out


# Percentile rule baseline: (feature, quantile, direction, weight), added in this order.
PERCENTILE_RULES = (
    ("Amount", 0.95, ">", 0.3),
    ("V1", 0.05, "<", 0.3),
    ("V3", 0.05, "<", 0.2),
    ("V14", 0.05, "<", 0.2),
)
RULE_CUT = 0.5


def percentile_rules(df: DataFrame) -> DataFrame:
    """Score rows by the percentile rules, with percentiles taken from the same rows."""
    score: Column = F.lit(0.0)
    for feature, q, direction, weight in PERCENTILE_RULES:
        cut = exact_quantiles(df, feature, (q,))[q]
        hit = F.col(feature) > F.lit(cut) if direction == ">" else F.col(feature) < F.lit(cut)
        score = score + F.when(F.lit(cut).isNotNull() & hit, F.lit(weight)).otherwise(F.lit(0.0))
    return df.select(
        ID, LABEL, score.alias("rule_score"), (score >= F.lit(RULE_CUT)).cast("int").alias("prediction")
    )
