"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.sources.sinks import materialized


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b`` that is not itself the smallest.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Links never
    outnumber those given, and the number of rounds grows with the logarithm of the
    longest chain.  A node's smallest neighbour is an aggregate, so a node with very
    many links is spread over tasks.
    """
    small, large = F.least("a", "b"), F.greatest("a", "b")
    links = links.where("a <> b").select(large.alias("a"), small.alias("b")).distinct()
    links, before = materialized(links, "links"), None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        links = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m")).distinct()
        links = materialized(links, "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def named(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``component_id``, the smallest ``name`` in its ``group``, and ``kept``, true for one row of that name.

    Null names come last.  ``row`` tells rows of one name apart and ``group`` is dropped.
    """
    rows = materialized(rows, "groups", lasting=True)
    first = rows.groupBy("group").agg(F.min(F.struct(F.col(name).isNull().alias("none"), name, "row")).alias("first"))
    joined = rows.join(first, "group").withColumns({"component_id": F.col(f"first.{name}"), "kept": F.col("row") == F.col("first.row")})
    return joined.drop("group", "first")
