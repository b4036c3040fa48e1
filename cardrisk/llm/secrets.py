"""Credentials in texts, judged by how many owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.rows import numbered
from cardrisk.sources.sinks import materialized

#: Kind, pattern, the group that holds the credential, and its least length.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
    # Any other long run that mixes cases and digits; it counts only where its owners say that it is live.
    ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}+", 0, 24),
)
MARK = "[SECRET]"
#: Characters on each side of a match that tell one use of a credential from a copy of it.
AROUND = 40


def _by_kind(values: list[int]) -> Column:
    """The value that belongs to the row's kind."""
    return F.create_map(*[F.lit(x) for k, v in zip(KINDS, values) for x in (k[0], v)])[F.col("kind")]


def _hits(text: Column, kind: str, pattern: str, group: int) -> Column:
    """The matches of one kind in order, each with the length of the text between it and the one before."""
    pieces, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    hit = lambda z, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(z["pieces"]).alias("gap"), F.length(z["matches"]).alias("length"),
        F.length(z["values"]).alias("value_length"), F.sha2(z["values"], 256).alias("value"),
        F.xxhash64(F.right(z["pieces"], F.lit(AROUND)), F.left(z["after"], F.lit(AROUND))).alias("around"),
    )
    zipped = F.arrays_zip(
        F.slice(pieces, F.lit(1), F.size(matches)).alias("pieces"), F.slice(pieces, F.lit(2), F.size(matches)).alias("after"),
        matches.alias("matches"), values.alias("values"),
    )
    none = F.array().cast("array<struct<kind:string,nth:int,gap:int,length:int,value_length:int,value:string,around:bigint>>")
    return F.when(text.rlike(pattern), F.transform(zipped, hit)).otherwise(none)


def scan(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id", keep: tuple[str, ...] = (), row: str | None = None) -> DataFrame:
    """Read every text once and write down its matches: ``row``, ``owner``, ``repository``, ``hits`` and the ``keep`` columns.

    ``row`` numbers the rows, so repeated rows and repeated ids stay apart; the numbers come from the column named so, if any.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hits = F.concat(*[_hits(whole, kind, pattern, group) for kind, pattern, group, _ in KINDS])
    number = F.monotonically_increasing_id() if row is None else F.col(row)
    rows = docs.select(number.alias("row"), F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), *keep, hits.alias("hits"))
    return materialized(rows, "secret-hits")


def judge(scanned: DataFrame, max_owners: int = 3, max_repositories: int = 10, owner_share: float = 0.05, repository_share: float = 0.0001) -> DataFrame:
    """One row per found credential: ``row``, ``kind``, ``start``, ``end`` (code points, end exclusive), ``n_owners``, ``n_repositories``, ``live``.

    A credential's hash is counted over the whole corpus by distinct owners and
    repositories.  Where the text around it is the same, it is one use that was copied, and only
    the first owner and repository count.  It looks ``live`` if few hold it: at most ``max_owners`` owners, or
    ``owner_share`` of all if that is more, and likewise for repositories.  A value that
    more owners or repositories use is an example.  Matches of the three named kinds are all
    returned; an ``opaque`` run is returned only if it is live and no named match overlaps it.
    """
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = scanned.where(F.size("hits") > 0).select("row", "owner", "repository", F.explode("hits").alias("hit")).select("row", "owner", "repository", "hit.*")
    found = found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).where(F.col("value_length") >= _by_kind([k[3] for k in KINDS]))
    found = found.select("row", "owner", "repository", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value", "around")
    uses = found.groupBy("value", "around").agg(F.min(F.struct("owner", "repository")).alias("_first")).select("value", "_first.*")
    held = uses.groupBy("value", "owner", "repository").agg(F.lit(1).alias("_one")).groupBy("value", "owner").agg(F.count("*").alias("_repositories"))
    held = held.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("_repositories").alias("n_repositories"))
    total = scanned.agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories")).first()
    few = (F.col("n_owners") <= max(max_owners, owner_share * total["owners"])) & (F.col("n_repositories") <= max(max_repositories, repository_share * total["repositories"]))
    rated = found.join(held, "value").withColumn("live", few)
    near = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start").rowsBetween(1, Window.unboundedFollowing)
    named = F.col("kind") != "opaque"
    rated = rated.withColumns({
        "_reach": F.max(F.when(named, F.col("end"))).over(near), "_next": F.min(F.when(named, F.col("start"))).over(after),
    })
    alone = (F.coalesce("_reach", F.lit(0)) <= F.col("start")) & (F.coalesce("_next", F.col("end")) >= F.col("end"))
    return rated.where(named | (F.col("live") & alone)).select("row", "kind", "start", "end", "n_owners", "n_repositories", "live")


def by_row(judged: DataFrame) -> DataFrame:
    """The credentials of each row that has any, as ``spans`` sorted by start and then kind."""
    span = F.struct("start", _by_kind(list(range(len(KINDS)))).alias("order"), "end", "kind", "live", "n_owners", "n_repositories")
    return judged.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def redact(docs: DataFrame, max_owners: int = 3) -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``[SECRET]``; copied examples and all other text stay."""
    names = docs.columns
    rows = numbered(docs)
    judged = judge(scan(rows.select("row", "doc.text", "doc.source", "doc.doc_id"), row="row"), max_owners).where("live")
    ahead = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = judged.withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(ahead), F.lit(0)))).where("start < end")
    cuts = apart.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = materialized(cuts, "secret-cuts")  # so that Spark knows its size and moves the texts only for a large one
    text = F.col("doc.text")
    begin = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts.end"))
    until = F.concat(F.col("cuts.start"), F.array(F.length(text).cast("long")))
    pieces = F.transform(F.arrays_zip(begin.alias("b"), until.alias("e")), lambda z: F.substring(text, (z["b"] + 1).cast("int"), (z["e"] - z["b"]).cast("int")))
    clean = F.when(F.col("cuts").isNull(), text).otherwise(F.array_join(pieces, MARK))
    return rows.join(cuts, "row", "left").select(*[(clean if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in names])
