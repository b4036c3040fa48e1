"""How closely shared merchants tie each card to defrauded cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.sources.sinks import materialized, passing_tables

#: Rounds between two looks at whether the risks still move.
ROUNDS = 6


def card_exposure(visits: DataFrame, precision: float = 1e-6) -> DataFrame:
    """One row per card of ``visits`` (distinct card_number and merchant, with the card's ``defrauded``).

    A merchant's risk is the mean of its cards' risks; a card's risk is half the mean of its merchants' risks, plus a half
    if it was defrauded.  Risks start at that half and only grow, and what is still missing at least halves with each
    round.  Rounds end when no merchant's risk moved by more than ``precision`` of itself in the last ``ROUNDS``, so a long
    chain of shared merchants is followed to its end.

    Visits are dealt by card once and kept.  A round then moves one risk per merchant and writes it down, so plans stay
    short.  Visits stand on the left of outer joins, so that Spark does not broadcast them, however small their files are.
    """
    own = F.when(F.col("defrauded"), 0.5).otherwise(0.0)
    of_card = Window.partitionBy("card_number")
    with passing_tables(visits.sparkSession):
        pairs = materialized(visits, "exposure-visits").repartition("card_number").sortWithinPartitions("card_number").persist()
        try:
            pairs.count()
            shared = materialized(pairs.groupBy("merchant").agg(F.avg(own).alias("shared")), "exposure-risks")
            moving = True
            while moving:
                before = shared.withColumnRenamed("shared", "before")
                for _ in range(ROUNDS):
                    risks = pairs.join(shared, "merchant", "left").select("merchant", (own + F.avg("shared").over(of_card) / 2).alias("risk"))
                    shared = materialized(risks.groupBy("merchant").agg(F.avg("risk").alias("shared")), "exposure-risks")
                moved = F.col("shared") - F.col("before") > precision * F.col("shared")
                moving = not shared.join(before, "merchant").where(moved).isEmpty()
            cards = pairs.join(shared, "merchant", "left").groupBy("card_number", "defrauded").agg(F.count("*").alias("merchants"), F.avg("shared").alias("shared"))
            return materialized(cards.select("card_number", "defrauded", "merchants", (own + F.col("shared") / 2).alias("risk")), "card-exposure", lasting=True)
        finally:
            pairs.unpersist()
