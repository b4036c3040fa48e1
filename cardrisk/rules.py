"""Risk rules: tiers of countries and merchant categories, rule weights and label cuts.

Tiers come from a ``risk_lists`` table (name, kind, tier) of any size, which is
joined to the transactions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def with_tiers(df: DataFrame, risk_lists: DataFrame, country: str = "country_tier", category: str = "category_tier") -> DataFrame:
    """Add the tier of each row's country and merchant category: 'high', 'medium' or 'low'.

    Names match exactly; null, empty and unlisted ones are low, and a name listed
    twice has its higher tier.  The planner broadcasts the lists only while they are small.
    """
    for column, kind, out in (("country", "country", country), ("merchant_category", "category", category)):
        # 'high' sorts before 'medium'.
        listed = risk_lists.where((F.col("kind") == kind) & F.col("tier").isin("high", "medium")).groupBy(
            F.col("name").alias("_name")
        ).agg(F.min("tier").alias("_tier"))
        df = df.join(listed, F.col(column) == F.col("_name"), "left").withColumn(
            out, F.coalesce("_tier", F.lit("low"))
        ).drop("_name", "_tier")
    return df


@dataclass(frozen=True)
class ScoreRules:
    """Weights of the additive live scorer and its label cuts."""

    amount_steps: tuple[tuple[float, float], ...] = ((8000.0, 0.40), (5000.0, 0.25), (2000.0, 0.10), (1000.0, 0.05))
    country_high: float = 0.30
    country_medium: float = 0.10
    category_high: float = 0.20
    category_medium: float = 0.05
    anomaly_weight: float = 0.25
    away_from_home: float = 0.15
    cap: float = 1.0
    digits: int = 3
    fraud_cut: float = 0.65
    suspicious_cut: float = 0.35


@dataclass(frozen=True)
class RuleSet:
    """The tier table and the weights that score with it."""

    risk_lists: DataFrame
    score: ScoreRules = ScoreRules()
