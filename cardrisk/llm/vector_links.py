"""All pairs of vectors above a cosine, by cover trees that are walked two at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import components, named
from cardrisk.llm.vectors import matrix, usable
from cardrisk.llm.words import prepare
from cardrisk.sources.sinks import materialized

#: Rows in a block; bytes of vectors compared together; links kept before they are merged.
BLOCK, STEP_BYTES, MAX_LINKS = 4_000, 32_000_000, 1_000_000
#: Radii of the nested levels; below the last one, nodes open into their vectors.
RADII = (2.0, 1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125)


class CoverTree:
    """Nested levels of centres with halving radii over unit vectors.

    ``points`` are in an order in which every node is a run ``low[l][i] .. high[l][i]`` of
    them; ``centre[l][i]`` is one of its vectors, and none of them is further from it than ``reach[l][i]``.
    """

    def __init__(self, points: np.ndarray):
        order, cuts = np.arange(len(points)), [np.array([0, len(points)])]
        for radius in RADII[1:]:
            borders = [0]
            for low, high in zip(cuts[-1][:-1], cuts[-1][1:]):
                rest, parts = order[low:high], []
                while len(rest) > 1:
                    near = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1) <= radius**2
                    parts.append(rest[near])
                    rest = rest[~near]
                if len(rest):
                    parts.append(rest)
                order[low:high] = np.concatenate(parts)
                borders.extend(low + np.cumsum([len(p) for p in parts]))
            cuts.append(np.array(borders))
        cuts.append(np.arange(len(points) + 1))
        self.order, self.points, self.cuts = order, points[order], cuts
        self.low, self.high = [c[:-1] for c in cuts], [c[1:] for c in cuts]
        self.reach = [np.sqrt(np.maximum.reduceat(((self.points - np.repeat(self.points[c[:-1]], np.diff(c), axis=0)) ** 2).sum(axis=1), c[:-1])) for c in cuts]

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and the number of the next level's nodes below each node."""
        first = np.searchsorted(self.cuts[level + 1], self.low[level][nodes])
        return first, np.searchsorted(self.cuts[level + 1], self.high[level][nodes]) - first


def _pairs(first: np.ndarray, many: np.ndarray, first_other: np.ndarray, many_other: np.ndarray, step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a child of one node with a child of the other, for each pair of nodes, at most ``step`` at a time."""
    total = np.concatenate([[0], np.cumsum(many * many_other)])
    for low in range(0, int(total[-1]), step):
        at = np.arange(low, min(low + step, int(total[-1])))
        which = np.searchsorted(total, at, "right") - 1
        place = at - total[which]
        yield first[which] + place // many_other[which], first_other[which] + place % many_other[which]


def _distinct(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places, in order, and where each of ``places`` is among them."""
    held = np.zeros(size, bool)
    held[places] = True
    return np.flatnonzero(held), (np.cumsum(held) - 1)[places]


def cosines(x: np.ndarray, i: np.ndarray, y: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The products of the vectors ``x[i]`` and ``y[j]``, by one matrix product where that saves work."""
    (a, at), (b, bt) = _distinct(i, len(x)), _distinct(j, len(y))
    if len(a) * len(b) <= 4 * len(i):
        return (x[a] @ y[b].T)[at, bt]
    return np.einsum("ij,ij->i", x[i], y[j])


class Links:
    """Which points belong together, from any number of links, in bounded memory."""

    def __init__(self, size: int):
        self.label, self.held, self.waiting = np.arange(size), [], 0

    def add(self, one: np.ndarray, two: np.ndarray) -> None:
        self.held.append((one, two))
        self.waiting += len(one)
        if self.waiting > MAX_LINKS:
            self.least()

    def least(self) -> np.ndarray:
        """The smallest point that links connect each point with."""
        one, two = (np.concatenate([np.zeros(0, np.int64), *[h[s] for h in self.held]]) for s in (0, 1))
        label, before = self.label, None
        one, two = label[one], label[two]
        while before is None or (label != before).any():
            before = label.copy()
            low = np.minimum(label[one], label[two])
            np.minimum.at(label, one, low)
            np.minimum.at(label, two, low)
            label = label[label]
        self.label, self.held, self.waiting = label, [], 0
        return label


def linked(left: CoverTree, right: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many of the other tree's vectors each vector is linked with, and the smallest point that each belongs with.

    Points are those of the left tree and then, if it is another one, those of the right.
    A pair of nodes is left out when even its nearest vectors are too far apart, and
    taken as a whole when even its furthest are near enough.  For one tree twice,
    each vector is linked with itself too.
    """
    limit, margin = np.sqrt(2 - 2 * cosine), 1e-6
    counts = np.zeros(len(left.points) + 1, np.int64), np.zeros(len(right.points) + 1, np.int64)
    more = 0 if left is right else len(left.points)
    links, step = Links(more + len(right.points)), max(1, STEP_BYTES // (16 * left.points.shape[1]))
    todo = [iter([(np.array([0]), np.array([0]))])]  # one portion of node pairs per level is open at a time
    while todo:
        level, (a, b) = len(todo) - 1, next(todo[-1], (None, None))
        if a is None:
            todo.pop()
            continue
        last = level == len(RADII)
        i, j = left.low[level][a], right.low[level][b]
        product = cosines(left.points, i, right.points, j)
        if last:
            close = np.flatnonzero(np.abs(product - cosine) < margin)
            product[close] = np.einsum("ij,ij->i", left.points[i[close]], right.points[j[close]])
            near = whole = product >= cosine
        else:
            apart, reach = np.sqrt(np.maximum(2 - 2 * product, 0)), left.reach[level][a] + right.reach[level][b]
            near, whole = apart - reach <= limit + margin, apart + reach <= limit - margin
        for tree, nodes, others, held, count in ((left, a[whole], b[whole], right, counts[0]), (right, b[whole], a[whole], left, counts[1])):
            size = held.high[level][others] - held.low[level][others]
            np.add.at(count, tree.low[level][nodes], size)
            np.add.at(count, tree.high[level][nodes], -size)
        if last:
            links.add(left.low[level][a[whole]], right.low[level][b[whole]] + more)
            continue
        for i, j in zip(a[whole], b[whole]):
            l, r = np.arange(left.low[level][i], left.high[level][i]), np.arange(right.low[level][j], right.high[level][j]) + more
            links.add(l, np.full(len(l), r[0]))
            links.add(np.full(len(r), l[0]), r)
        a, b = a[near & ~whole], b[near & ~whole]
        todo.append(_pairs(*left.children(level, a), *right.children(level, b), step))
    return np.cumsum(counts[0])[:-1], np.cumsum(counts[1])[:-1], links.least()


def vector_groups(vectors: DataFrame, cosine: float = 0.98, max_centres: int = 2048) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has ``id``, ``label`` and ``vector``.  Large labels are cut into the cells of at most
    ``max_centres`` hash-chosen centres in all.  A vector also visits those cells of its label
    whose border is near enough for a link, so no link is lost; cells are split into blocks.
    Tasks return a count and one link per vector, never pairs.

    Returns per row ``id``, ``label``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (one row of each group, with that id).  Null, zero or non-finite vectors
    and null labels link with nothing; so do vectors of unequal length.
    """
    prepare(vectors.sparkSession)
    double = F.col("vector").cast("array<double>")
    norm = F.sqrt(F.aggregate(double, F.lit(0.0), lambda s, x: s + x * x))
    fine = usable(double) & F.col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
    kind = F.concat_ws("/", F.col("label").cast("string"), F.size("vector").cast("string"))
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "id", "label", F.when(fine, kind).alias("kind"), F.when(fine, F.transform(double, lambda x: x / norm)).alias("v"))
    rows = materialized(rows, "unit-vectors")
    full = rows.where("kind is not null").select("row", "kind", "v")
    n = full.count()
    share = max(BLOCK, -(-2 * n // max_centres))
    large = full.groupBy("kind").agg(F.ceil(F.count("*") / share).alias("centres")).where("centres > 1")  # no more than n / share rows
    ranked = full.join(F.broadcast(large), "kind").where(F.pmod(F.xxhash64("row"), F.lit(share)) < 2).toPandas() if n > share else pd.DataFrame({"kind": [], "v": []})
    centres = {kind: matrix(g["v"].iloc[: int(g["centres"].iloc[0])]) for kind, g in ranked.groupby("kind")}
    limit = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def visit(batches):
        gaps: dict[str, np.ndarray] = {}
        for batch in batches:
            for kind, g in batch.groupby("kind"):
                c = centres.get(kind)
                if c is None:
                    yield g.assign(cell=0, guest=False)
                    continue
                x = matrix(g["v"])
                away = (x**2).sum(axis=1)[:, None] + (c**2).sum(axis=1) - 2 * x @ c.T
                home = away.argmin(axis=1)
                if kind not in gaps:
                    size = (c**2).sum(axis=1)
                    gaps[kind] = np.sqrt(np.maximum(size[:, None] + size - 2 * c @ c.T, 0))
                # Of two linked vectors, the one with the higher home visits the other's cell.
                near = (away - away.min(axis=1)[:, None] <= 2 * limit * gaps[kind][home] + 1e-7) & (np.arange(len(c)) < home[:, None])
                who, cell = np.nonzero(near)
                yield g.assign(cell=home, guest=False)
                yield g.iloc[who].assign(cell=cell, guest=True)

    placed = materialized(full.mapInPandas(visit, "row long, kind string, v array<double>, cell int, guest boolean"), "vector-visits")
    sizes = placed.groupBy("kind", "cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK).cast("int").alias("homes"), F.ceil(F.count_if("guest") / BLOCK).cast("int").alias("guests"))
    placed = placed.join(sizes, ["kind", "cell"]).withColumn("own", F.pmod(F.xxhash64("row"), F.greatest(F.lit(1), F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes")))).cast("int"))
    task = lambda side, i, j: F.struct(F.lit(side).alias("side"), i.alias("i"), j.alias("j"))
    own, upto = F.col("own"), lambda low, high: F.when(high >= low, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
    at_home = F.concat(
        F.transform(upto(own, F.col("homes") - 1), lambda j: task(0, own, j)),
        F.transform(upto(F.lit(0), own - 1), lambda i: task(1, i, own)),
        F.transform(upto(F.lit(0), F.col("guests") - 1), lambda j: task(0, own, -j - 1)),
    )
    visiting = F.transform(upto(F.lit(0), F.col("homes") - 1), lambda i: task(1, i, -own - 1))
    met = placed.select("kind", "cell", "row", "v", F.explode(F.when(F.col("guest"), visiting).otherwise(at_home)).alias("t")).select("kind", "cell", "t.*", "row", "v")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [g for _, g in rows.sort_values(["side", "row"]).groupby("side")]
        same = rows["i"].iloc[0] == rows["j"].iloc[0]
        if len(sides) < 2 and not same:
            return pd.DataFrame({"row": [], "n": [], "other": []}, dtype="int64")
        trees = [CoverTree(matrix(g["v"])) for g in sides]
        a, b, label = linked(trees[0], trees[-1], cosine)
        ids = np.concatenate([g["row"].to_numpy()[t.order] for g, t in zip(sides, trees)])
        return pd.DataFrame({"row": ids, "n": a - 1 if same else np.concatenate([a, b]), "other": ids[label]}).query("n > 0")

    found = materialized(met.groupBy("kind", "cell", "i", "j").applyInPandas(run, "row long, n long, other long"), "vector-links")
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    grouped = components(found.select(F.col("row").alias("a"), F.col("other").alias("b")))
    placed = rows.select("row", "id", "label").join(counts, "row", "left").join(grouped.withColumnRenamed("node", "row"), "row", "left")
    placed = placed.select("row", "id", "label", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("group"))
    return named(placed, "id").drop("row")
