"""Token totals for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.words import WordEncoder, column, encoder, in_batches, prepare, tokenizer_path
from cardrisk.sources.sinks import materialized

#: Lengths that share a stripe are summed in one task; stripes meet as one row each.
STRIPE = 4096


def encoded_lengths(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text") -> DataFrame:
    """One row ``n_tokens`` per document; a null or empty text has 0 tokens."""
    prepare(docs.sparkSession)
    path = tokenizer_path(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(encoder(WordEncoder, path).counts(column(batch, "text")), pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What each context limit costs, for every length that occurs.

    Per distinct ``n_tokens``: ``n_docs`` of that length; ``docs_longer`` and
    ``tokens_longer`` of the documents beyond it; ``truncated_tokens``, the tokens
    kept when every document is cut at that length; ``lost_tokens``, those cut off;
    and ``docs_share``, the share of documents no longer than it, so that the first
    row with ``docs_share >= q`` holds the quantile q.  An empty table gives no rows.

    Documents are counted per length before they are shuffled, and the counts are written, so each text is encoded once.  The suffix sums run
    within stripes of lengths; only one row per stripe is put in order as a whole.
    """
    counts = materialized(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "length-counts")
    counts = counts.withColumn("_stripe", F.floor(F.col("n_tokens") / STRIPE)).withColumn("_tokens", F.col("n_tokens") * F.col("n_docs"))
    beyond = Window.orderBy(F.desc("_stripe")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    stripes = counts.groupBy("_stripe").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
    stripes = stripes.select(
        "_stripe",
        F.coalesce(F.sum("_d").over(beyond), F.lit(0)).alias("_docs_beyond"),
        F.coalesce(F.sum("_t").over(beyond), F.lit(0)).alias("_tokens_beyond"),
        F.sum("_d").over(everything).alias("_all_docs"),
        F.sum("_t").over(everything).alias("_all_tokens"),
    )
    within = Window.partitionBy("_stripe").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumns({
            "_docs": F.coalesce(F.sum("n_docs").over(within), F.lit(0)),
            "_longer": F.coalesce(F.sum("_tokens").over(within), F.lit(0)),
        })
        .join(stripes, "_stripe")
        .withColumns({"docs_longer": F.col("_docs") + F.col("_docs_beyond"), "tokens_longer": F.col("_longer") + F.col("_tokens_beyond")})
        .withColumn("truncated_tokens", F.col("_all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens"))
        .select(
            "n_tokens", "n_docs", "docs_longer", "tokens_longer", "truncated_tokens",
            (F.col("_all_tokens") - F.col("truncated_tokens")).alias("lost_tokens"),
            (1 - F.col("docs_longer") / F.col("_all_docs")).alias("docs_share"),
        )
    )


def at_limits(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """The tokens kept when documents are cut at any ``limit`` (0 or more), also one that no document has.

    Between two lengths that occur, each longer document adds one token per step,
    so the row of the longest length within the limit is enough.
    """
    shorter = histogram.crossJoin(F.broadcast(limits.select("limit").distinct())).where("n_tokens <= limit")
    least = histogram.agg(F.sum("n_docs").alias("docs"))
    best = shorter.groupBy("limit").agg(F.max(F.struct("n_tokens", "truncated_tokens", "docs_longer")).alias("at"))
    return (
        limits.select("limit").distinct().join(best, "limit", "left").crossJoin(least)
        .select("limit", F.coalesce(F.expr("at.truncated_tokens + (limit - at.n_tokens) * at.docs_longer"), F.expr("limit * docs"), F.lit(0)).alias("truncated_tokens"))
    )
