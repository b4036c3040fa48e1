"""Rule scoring of transactions.

Every score is a sum of ``when`` chains over native column expressions, so it
stays inside whole-stage code generation and works unchanged on batch and
streaming DataFrames.  Terms are added as doubles in a fixed order, because
the order of floating-point additions decides the last bit and with it the
rounding at the third decimal.  Null and NaN inputs add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numeric import clean_double, round_binary
from cardrisk.functions.timeparse import epoch_seconds
from cardrisk.rules import RuleSet, ScoreRules, with_tiers

LABEL_FRAUD = "FRAUD"
LABEL_SUSPICIOUS = "SUSPICIOUS"
LABEL_LEGIT = "LEGIT"
LABELS = (LABEL_FRAUD, LABEL_SUSPICIOUS, LABEL_LEGIT)


def _steps(value: Column, steps: tuple[tuple[float, float], ...]) -> Column:
    """First matching ``value > threshold`` wins; 0.0 when none does or value is null."""
    expr = None
    for threshold, weight in steps:
        cond = value > F.lit(threshold)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def tier_weight(tier: Column, high: float, medium: float, low: float = 0.0) -> Column:
    """The weight of a tier, as ``with_tiers`` names it."""
    return F.when(tier == "high", F.lit(high)).when(tier == "medium", F.lit(medium)).otherwise(F.lit(low))


def fraud_score(amount: Column, country: Column, anomaly: Column, home: Column, country_tier: Column, category_tier: Column, r: ScoreRules) -> Column:
    """The live scorer's terms in their fixed order, capped at ``cap`` (no lower clamp) and rounded from the exact binary value."""
    terms = [
        _steps(clean_double(amount), r.amount_steps),
        tier_weight(country_tier, r.country_high, r.country_medium),
        tier_weight(category_tier, r.category_high, r.category_medium),
        F.coalesce(clean_double(anomaly) * F.lit(r.anomaly_weight), F.lit(0.0)),
        F.when((country_tier == "high") & (F.length(home) > 0) & (country != home), F.lit(r.away_from_home)).otherwise(F.lit(0.0)),
    ]
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return round_binary(F.least(total, F.lit(r.cap)), r.digits)


def classify(score: Column, fraud_cut: float = 0.65, suspicious_cut: float = 0.35) -> Column:
    """Inclusive cuts; a null score is LEGIT."""
    return (
        F.when(score >= F.lit(fraud_cut), F.lit(LABEL_FRAUD))
        .when(score >= F.lit(suspicious_cut), F.lit(LABEL_SUSPICIOUS))
        .otherwise(F.lit(LABEL_LEGIT))
    )


def score_transactions(
    df: DataFrame,
    rules: RuleSet,
    anomaly_col: str = "anomaly_score",
    home_col: str = "home_country",
    amount_col: str = "amount",
) -> DataFrame:
    """Add ``fraud_score``, ``fraud_label`` and ``is_fraud`` (the live scorer)."""
    score = fraud_score(
        F.col(amount_col), F.col("country"), F.col(anomaly_col), F.col(home_col),
        F.col("_country_tier"), F.col("_category_tier"), rules.score,
    )
    label = classify(F.col("fraud_score"), rules.score.fraud_cut, rules.score.suspicious_cut)
    tiered = with_tiers(df, rules.risk_lists, "_country_tier", "_category_tier")
    return tiered.withColumn("fraud_score", score).withColumn("fraud_label", label).withColumn(
        "is_fraud", F.col("fraud_label") == F.lit(LABEL_FRAUD)
    ).drop("_country_tier", "_category_tier")


def fraud_propensity(df: DataFrame, risk_lists: DataFrame, in_burst: Column | bool = False) -> DataFrame:
    """The sender's probability of fraud given context, capped at 0.95, unrounded."""
    amt = clean_double(F.col("amount"))
    burst = in_burst if isinstance(in_burst, Column) else F.lit(bool(in_burst))
    terms = [
        _steps(amt, ((8000.0, 0.15), (5000.0, 0.08), (2000.0, 0.03))),
        tier_weight(F.col("_country_tier"), 0.12, 0.04),
        tier_weight(F.col("_category_tier"), 0.10, 0.02),
        F.coalesce(clean_double(F.col("anomaly_score")) * F.lit(0.20), F.lit(0.0)),
        F.when(F.coalesce(burst, F.lit(False)), F.lit(0.35)).otherwise(F.lit(0.0)),
    ]
    total = F.lit(0.03)
    for t in terms:
        total = total + t
    tiered = with_tiers(df, risk_lists, "_country_tier", "_category_tier")
    return tiered.withColumn("fraud_probability", F.least(total, F.lit(0.95))).drop("_country_tier", "_category_tier")


# Categories that raise the suspicious propensity on their own.
SUSPICIOUS_CATEGORIES = ("Jewelry", "Gift Cards")


def suspicious_propensity(df: DataFrame, risk_lists: DataFrame) -> DataFrame:
    """The sender's probability of the middle label, capped at 0.70, unrounded."""
    amt = clean_double(F.col("amount"))
    terms = [
        _steps(amt, ((3000.0, 0.10), (1500.0, 0.05))),
        tier_weight(F.col("_country_tier"), 0.05, 0.08),
        F.when(F.col("merchant_category").isin(*SUSPICIOUS_CATEGORIES), F.lit(0.06)).otherwise(F.lit(0.0)),
        F.coalesce(clean_double(F.col("anomaly_score")) * F.lit(0.15), F.lit(0.0)),
    ]
    total = F.lit(0.08)
    for t in terms:
        total = total + t
    tiered = with_tiers(df, risk_lists, "_country_tier", "_category_tier")
    return tiered.withColumn("suspicious_probability", F.least(total, F.lit(0.70))).drop("_country_tier", "_category_tier")


def card_anomaly(df: DataFrame, risk_lists: DataFrame, out: str = "card_anomaly_score") -> DataFrame:
    """Add how unusual a row is for its card, from avg_before, rapid, home_country and usual_categories."""
    amt = F.col("amount").cast("double")
    usable = (F.col("avg_before") > 0) & amt.isNotNull() & ~F.isnan(amt)
    ratio = F.try_divide(amt, F.col("avg_before"))
    spend = F.when(usable & (ratio > 10), F.lit(0.45)).when(usable & (ratio > 5), F.lit(0.30)).when(
        usable & (ratio > 3), F.lit(0.15)
    ).otherwise(F.lit(0.0))
    home = F.col("country").eqNullSafe(F.col("home_country"))
    place = F.when(home, F.lit(0.0)).otherwise(
        tier_weight(F.col("_country_tier"), 0.35, 0.15, 0.05)
    )
    speed = F.when(F.col("rapid"), F.lit(0.20)).otherwise(F.lit(0.0))
    usual = F.coalesce(F.array_contains(F.coalesce("usual_categories", F.array().cast("array<string>")),
                                        F.col("merchant_category")), F.lit(False))
    category = F.when(usual, F.lit(0.0)).otherwise(
        tier_weight(F.col("_category_tier"), 0.25, 0.05)
    )
    total = F.lit(0.0) + spend + place + speed + category
    tiered = with_tiers(df, risk_lists, "_country_tier", "_category_tier")
    return tiered.withColumn(out, F.least(round_binary(total, 3), F.lit(1.0))).drop("_country_tier", "_category_tier")


# The configured second rule set: extra category counted as risky, and label cuts.
VELOCITY_EXTRA_CATEGORY = "Electronics"
VELOCITY_FRAUD_CUT = 0.7
VELOCITY_SUSPICIOUS_CUT = 0.4


def velocity_weighted_score(df: DataFrame, risk_lists: DataFrame, flag_col: str = "velocity_flag") -> DataFrame:
    """0.4 for amount over 5000, 0.4 for a velocity flag, 0.2 for a risky category."""
    amt = clean_double(F.col("amount"))
    risky = (F.col("_category_tier") == "high") | (F.col("merchant_category") == F.lit(VELOCITY_EXTRA_CATEGORY))
    total = (
        F.lit(0.0)
        + F.when(amt > F.lit(5000.0), F.lit(0.4)).otherwise(F.lit(0.0))
        + F.when(F.coalesce(F.col(flag_col), F.lit(False)), F.lit(0.4)).otherwise(F.lit(0.0))
        + F.when(F.coalesce(risky, F.lit(False)), F.lit(0.2)).otherwise(F.lit(0.0))
    )
    tiered = with_tiers(df, risk_lists, "_country_tier", "_category_tier")
    return tiered.withColumn("velocity_score", total).withColumn(
        "velocity_label", classify(F.col("velocity_score"), VELOCITY_FRAUD_CUT, VELOCITY_SUSPICIOUS_CUT)
    ).drop("_country_tier", "_category_tier")


def latency_ms(processed_at: Column, produced_at: Column) -> Column:
    """Send-to-process latency in milliseconds; null without a send time, may be negative."""
    return (epoch_seconds(processed_at) - produced_at.cast("double")) * F.lit(1000.0)


def stamp_latency(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``processed_at`` (from ``clock``, default now) when absent, and the latency."""
    if clock is not None or "processed_at" not in df.columns:
        df = df.withColumn("processed_at", clock if clock is not None else F.current_timestamp())
    return df.withColumn("processing_latency_ms", latency_ms(F.col("processed_at"), F.col("produced_at")))
