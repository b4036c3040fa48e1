"""Mixing sources to target weights with whole-number quotas of equal word blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.rows import flagged, numbered
from cardrisk.llm.words import WORD
from cardrisk.sources.sinks import materialized


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and the words it should give (``target``).

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``total_share`` of all words.  No target is above ``most`` times its source's size:
    in order of size by weight, sources are full as long as an even share by weight
    would overfill them, and the others share what is left.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy("_ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    before = lambda c: F.coalesce(F.sum(c).over(fullest), F.lit(0.0))
    all_words = F.lit(total_share) * F.sum("source_size").over(Window.partitionBy())
    full = lambda c, flag: F.sum(F.when(F.col("_full") == F.lit(flag), F.col(c)).otherwise(0.0)).over(Window.partitionBy())
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.get(cycle, ((F.row_number().over(turn) - 1) % len(weights)).cast("int")))
        .withColumn("_most", F.col("source_size") * F.lit(float(most)))
        .withColumn("_ratio", F.col("_most") / F.col("_weight"))
        .withColumn("_full", F.col("_ratio") * (F.sum("_weight").over(Window.partitionBy()) - before("_weight")) <= all_words - before("_most"))
        .withColumn("target", F.when(F.col("_full"), F.col("_most")).otherwise((all_words - full("_most", True)) * F.col("_weight") / full("_weight", False)))
        .select("source", "source_size", "target")
    )


def apportion(claims: DataFrame, key: list[str], claim: str, seats: Column) -> DataFrame:
    """Add ``quota``: ``seats`` whole blocks dealt by Sainte-Laguë, each to the highest quotient ``claim / (2 * quota + 1)``.

    Rounding every claim measured in blocks deals nearly all of them; the few that
    are missing or too many are settled by the next or last quotients.  The order of
    ``key`` breaks ties.  ``claims`` has one row per shard, and so have the windows.
    """
    started = claims.withColumns({"_seats": seats.cast("long"), "_all": F.sum(claim).over(Window.partitionBy())})
    started = started.withColumn("_start", F.when(F.col(claim) > 0, F.floor(F.col(claim) * F.col("_seats") / F.col("_all") + 0.5)).otherwise(0).cast("long"))
    started = started.withColumn("_missing", F.col("_seats") - F.sum("_start").over(Window.partitionBy()))
    most = F.ceil(F.abs("_missing") * F.col(claim) / F.col("_all")).cast("int") + 1
    steps = started.where(F.col(claim) > 0).withColumn("_step", F.explode(F.sequence(F.lit(1), most)))
    next_up = F.col(claim) / (2 * (F.col("_start") + F.col("_step")) - 1)
    last_in = F.col(claim) / (2 * (F.col("_start") - F.col("_step")) + 1)
    steps = steps.withColumn("_quotient", F.when(F.col("_missing") > 0, -next_up).when(F.col("_start") >= F.col("_step"), last_in)).where("_quotient is not null")
    settled = steps.withColumn("_place", F.row_number().over(Window.orderBy("_quotient", *key))).where("_place <= abs(_missing)")
    changed = settled.groupBy(*key).agg(F.sum(F.signum("_missing")).cast("long").alias("_change"))
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key]
    joined = started.alias("a").join(changed.alias("b"), same, "left")
    return joined.select(*[f"a.{c}" for c in claims.columns], (F.col("_start") + F.coalesce("_change", F.lit(0))).alias("quota"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: int = 2,
        block_words: int = 32, shard_docs: int = 50_000, seed: int = 17) -> DataFrame:
    """How much of each document a mix of all sources takes.

    Each source is dealt by hash into shards of about ``shard_docs`` documents, so a
    source of any size is spread over many tasks.  Sainte-Laguë gives every shard a
    quota of blocks of ``block_words`` words.  Within a shard, documents lie end to end
    in seeded order; the quota is taken as whole passes over the shard and then a run
    of neighbouring blocks from a seeded start, so few documents are cut.

    Returns per row ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target`` (of its
    source), ``passes`` (times the whole text is taken), ``cuts`` (word ranges taken once
    more, end exclusive) and ``taken`` (words taken, repeats counted).  A null or empty
    text has 0 words; a null source is a source of its own; repeated rows count each.
    """
    rows = docs.select(F.col("doc_id"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return mix_sizes(materialized(rows, "mix-sizes"), weights, total_share, most, block_words, shard_docs, seed)


def mix_sizes(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: int, block_words: int, shard_docs: int, seed: int) -> DataFrame:
    """``mix`` over a written table of ``doc_id``, ``source`` and ``size``; other columns are kept."""
    targets = source_targets(sizes, weights, total_share, most).alias("t")
    shards = sizes.groupBy("source").agg(F.ceil(F.count("*") / shard_docs).cast("int").alias("_shards")).alias("n")
    known = sizes.alias("d").join(shards, F.col("d.source").eqNullSafe(F.col("n.source")))
    lot = F.xxhash64(F.lit(seed), "d.doc_id", "d.size")
    dealt = known.select("d.*", F.pmod(lot, F.col("_shards")).cast("int").alias("_shard"), F.xxhash64(F.lit(seed + 1), "d.doc_id").alias("_lot"))
    claims = dealt.groupBy("source", "_shard").agg(F.sum("size").alias("_words")).alias("c").join(targets, F.col("c.source").eqNullSafe(F.col("t.source")))
    claims = claims.select("c.*", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") * F.col("_words") / F.col("source_size")).otherwise(0.0).alias("_claim"))
    seats = F.greatest(F.round(F.sum("_claim").over(Window.partitionBy()) / block_words), F.lit(1.0))
    quotas = apportion(claims, ["source", "_shard"], "_claim", seats)
    quotas = quotas.withColumn("_take", F.least(F.col("quota") * block_words, F.col("_words") * most))
    quotas = quotas.withColumns({
        "_passes": F.when(F.col("_words") > 0, F.floor(F.col("_take") / F.col("_words"))).otherwise(0).cast("long"),
        "_from": F.when(F.col("_words") > 0, F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), F.ceil(F.col("_words") / block_words)) * block_words).otherwise(0).cast("long"),
    }).withColumn("_run", F.col("_take") - F.col("_passes") * F.col("_words"))

    ahead = Window.partitionBy("source", "_shard").orderBy("_lot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_at", F.coalesce(F.sum("size").over(ahead), F.lit(0))).alias("p").join(
        quotas.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p._shard") == F.col("q._shard")))
    # The run may pass the shard's end and go on at its beginning: two ranges at most meet a document.
    span = lambda shift: F.struct(
        F.greatest(F.col("_from") - shift - F.col("_at"), F.lit(0)).alias("start"),
        F.least(F.col("_from") - shift + F.col("_run") - F.col("_at"), F.col("size")).alias("end"),
    )
    cuts = F.filter(F.array(span(F.col("_words")), span(F.lit(0))), lambda c: c["start"] < c["end"])
    return placed.withColumns({"cuts": cuts, "passes": F.col("_passes")}).select(
        *[f"p.{c}" for c in sizes.columns], "source_size", "target", "passes", "cuts",
        (F.col("passes") * F.col("size") + F.aggregate("cuts", F.lit(0).cast("long"), lambda s, c: s + c["end"] - c["start"])).alias("taken"),
    )


def taken_texts(text: Column, passes: Column, cuts: Column, size: Column) -> Column:
    """The texts that a mix takes of a document: whole copies, then the cut ranges with their white space."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = lambda c: F.when(c["end"] - c["start"] == size, text).otherwise(
        F.array_join(F.slice(words, (c["start"] + 1).cast("int"), (c["end"] - c["start"]).cast("int")), ""))
    return F.concat(F.array_repeat(text, passes.cast("int")), F.transform(cuts, cut))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: int = 2,
                    block_words: int = 32, shard_docs: int = 50_000, seed: int = 17) -> DataFrame:
    """The columns of ``docs`` with one row for each text that ``mix`` takes; documents of which it takes nothing have none."""
    names = docs.columns
    rows = numbered(docs)
    sizes = rows.select("row", "doc.doc_id", "doc.source", F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    taken = mix_sizes(materialized(sizes, "mix-sizes"), weights, total_share, most, block_words, shard_docs, seed).where("taken > 0")
    taken = materialized(taken.select("row", "size", "passes", "cuts"), "mix-taken")
    # Most documents are taken whole, so a few flags tell how often.  Only those at the ends of a shard's run are cut.
    partly = F.exists("cuts", lambda c: c["end"] - c["start"] < F.col("size"))
    times = {f"_taken_{n}": n for n in range(1, math.ceil(most) + 1)}
    whole = taken.where(~partly).select("row", *[(F.col("passes") + F.size("cuts") >= n).alias(c) for c, n in times.items()])
    texts = flagged(rows, whole, list(times)).join(materialized(taken.where(partly), "mix-cut"), "row", "left")
    copies = F.array_repeat("doc.text", sum(F.col(c).cast("int") for c in times))
    cut = taken_texts(F.col("doc.text"), F.col("passes"), F.col("cuts"), F.col("size"))
    texts = texts.withColumn("text", F.explode(F.when(F.col("size").isNull(), copies).otherwise(cut)))
    return texts.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in names])
