"""How far the values of some fields have moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import clean_double
from cardrisk.functions.ordered import running_sums
from cardrisk.sources.sinks import materialized


def _gap() -> Column:
    """The difference between two shares; null where a side has no values."""
    return F.abs(F.try_divide("old", "old_values") - F.try_divide("new", "new_values"))


def field_distances(old: DataFrame, new: DataFrame, numbers: tuple[str, ...], texts: tuple[str, ...]) -> DataFrame:
    """One row per field: the values and gaps of both sides, and the distance (0 to 1) between their values.

    For a number it is the greatest difference between the two sides' shares of values up to any
    point, for a text half the sum of the differences between each value's shares.  Null and NaN are gaps.
    Rows are reduced to distinct values first, so a value that most rows share costs no more than a rare one.
    """
    nothing = F.lit(None)
    fields = [F.struct(F.lit(n).alias("field"), clean_double(F.col(n)).alias("number"), nothing.cast("string").alias("text")) for n in numbers]
    fields += [F.struct(F.lit(t).alias("field"), nothing.cast("double").alias("number"), F.col(t).cast("string").alias("text")) for t in texts]
    sides = [rows.select(F.inline(F.array(*fields))).withColumn("is_new", F.lit(side)) for rows, side in ((old, False), (new, True))]
    counts = sides[0].unionByName(sides[1]).groupBy("field", "number", "text").agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    counts = materialized(counts, "field-values")

    held = F.col("number").isNotNull() | F.col("text").isNotNull()
    each = [F.coalesce(F.sum(F.when(test, F.col(side))), F.lit(0)).alias(f"{side}_{name}") for side in ("old", "new") for name, test in (("values", held), ("missing", ~held))]
    totals = counts.groupBy("field").agg(*each)
    before = Window.orderBy("field").rowsBetween(Window.unboundedPreceding, -1)  # one row per field
    base = totals.where(F.col("field").isin(*numbers)).select(
        "field", "old_values", "new_values", *[F.coalesce(F.sum(f"{side}_values").over(before), F.lit(0)).alias(f"{side}_base") for side in ("old", "new")])
    ranked = running_sums(counts.where("number is not null").select("field", "number", F.col("old").alias("o"), F.col("new").alias("n")),
                          [F.col("field"), F.col("number")], {"old_upto": F.col("o"), "new_upto": F.col("n")})
    upto = ranked.join(F.broadcast(base), "field").withColumns({side: F.col(f"{side}_upto") - F.col(f"{side}_base") for side in ("old", "new")})
    apart = upto.groupBy("field").agg(F.max(_gap()).alias("distance"))
    words = counts.where("text is not null").join(F.broadcast(totals), "field").groupBy("field").agg((F.sum(_gap()) / 2).alias("distance"))

    all_fields = old.sparkSession.createDataFrame([(f,) for f in (*numbers, *texts)], "field string")
    return all_fields.join(F.broadcast(totals), "field", "left").join(F.broadcast(apart.unionByName(words)), "field", "left").fillna(
        0, ["old_values", "old_missing", "new_values", "new_missing"])
