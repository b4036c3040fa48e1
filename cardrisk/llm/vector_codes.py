"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

Codebooks are learnt by Lloyd's rounds over all vectors.  Most entries soon stand
still.  So each vector keeps the exact distance of its assigned entries.  As long as an
assigned entry has not moved, only the entries that did move can be nearer, and
only those are compared; parts whose own entry moved are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.vectors import matrix, usable
from cardrisk.llm.words import prepare
from cardrisk.sources.sinks import materialized, passing_tables

STATE = "vec_id long, label string, vector binary, codes binary, distances binary"


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between whole-numbered rows, exact below 2**53."""
    return (points**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * points @ entries.T


def assign(points: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lower one of equals, and its squared distance."""
    away = _distances(points, codebook)
    code = away.argmin(axis=1)
    return code, away[np.arange(len(points)), code]


def reassign(points: np.ndarray, code: np.ndarray, distance: np.ndarray, codebook: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``assign``, given the result for the codebook before the entries ``moved`` changed."""
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    code[lost], distance[lost] = assign(points[lost], codebook)
    active, fixed = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(fixed):
        best, away = assign(points[fixed], codebook[active])
        best = active[best]
        nearer = (away < distance[fixed]) | ((away == distance[fixed]) & (best < code[fixed]))
        code[fixed[nearer]], distance[fixed[nearer]] = best[nearer], away[nearer]
    return code, distance


def _parts(rows: pd.Series, parts: int, kind: str) -> np.ndarray:
    """Binary values as an array of (row, part, rest)."""
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), parts, -1)


def _first(codebooks: np.ndarray) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, _, width = codebooks.shape
        for batch in batches:
            if len(batch):
                whole = matrix(batch["vector"])
                cut = whole.reshape(len(whole), parts, width)
                found = [assign(cut[:, p], codebooks[p]) for p in range(parts)]
                yield _state(batch, whole, found)

    return run


def _next(codebooks: np.ndarray, moved: np.ndarray) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = len(codebooks)
        for batch in batches:
            if len(batch):
                cut = _parts(batch["vector"], parts, "<i4").astype(np.float64)
                code, distance = _parts(batch["codes"], parts, "<u2")[:, :, 0], _parts(batch["distances"], parts, "<f8")[:, :, 0]
                found = [reassign(cut[:, p], code[:, p].astype(np.int64), distance[:, p], codebooks[p], moved[p]) for p in range(parts)]
                yield _state(batch, cut.reshape(len(batch), -1), found)

    return run


def _state(batch: pd.DataFrame, whole: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    code, distance = (np.stack([f[i] for f in found], axis=1) for i in (0, 1))
    as_bytes = lambda rows, kind: [r.tobytes() for r in rows.astype(kind)]
    return pd.DataFrame({
        "vec_id": batch["vec_id"], "label": batch["label"], "vector": as_bytes(whole, "<i4"), "codes": as_bytes(code, "<u2"), "distances": as_bytes(distance, "<f8"),
    })


def means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the mean of the parts assigned to it, every component rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                cut = _parts(batch["vector"], parts, "<i4")
                place = (_parts(batch["codes"], parts, "<u2")[:, :, 0] + np.arange(parts) * entries).ravel()
                for i in range(width):
                    total[:, i] += np.bincount(place, cut[:, :, i].ravel(), parts * entries).astype(np.int64)
                total[:, width] += np.bincount(place, minlength=parts * entries)
        if len(used := np.flatnonzero(total[:, width])):
            yield pd.DataFrame({"place": used, "total": list(total[used])})

    sums = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width + 1)]
    rows = state.select("vector", "codes").mapInPandas(add, "place long, total array<long>").groupBy("place").agg(*sums).collect()  # a row per entry
    result = codebooks.copy().reshape(-1, width)
    for place, *sum_of, count in rows:
        result[place] = [s // count for s in sum_of]
    return result.reshape(codebooks.shape)


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256.0) -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its ``parts``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``.  Components are taken in steps of 1 / ``scale``, rounded down.  Each
    part's codebook starts as that part of the ``entries`` vectors with the smallest ids (null last) and is
    moved ``rounds`` times to the means of what is assigned to it.  Distances are exact for steps below 2**24 in size.

    Returns ``vec_id``, ``label``, ``codes`` (an entry number per part), ``error`` (squared distances summed over parts),
    ``label_error`` (error summed over equal labels, nulls together) and ``codebooks_sha256``, a digest of the final
    entries.  Vectors that are null or hold null or non-finite components are left out, and so are those whose length differs
    from the first one's.  Repeated rows are coded each.  An empty table gives no rows.
    """
    prepare(vectors.sparkSession)
    vector = F.col("vector").cast("array<double>")
    steps = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(usable(vector)).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), steps.alias("vector"))
    chosen = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toPandas()["vector"]  # ``entries`` rows
    length = len(chosen[0]) if len(chosen) else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    start = matrix(chosen[chosen.map(len) == length]) if len(chosen) else np.zeros((1, length))
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    with passing_tables(vectors.sparkSession):
        state = materialized(rows.mapInPandas(_first(codebooks), STATE), "vector-codes")
        for number in range(rounds):
            before, codebooks = codebooks, means(state, codebooks)
            state = state.mapInPandas(_next(codebooks, (codebooks != before).any(axis=2)), STATE)
            if number < rounds - 1:
                state = materialized(state, "vector-codes")
        listed = ",".join(str(int(x)) for x in codebooks.ravel())
        final = materialized(state.mapInPandas(_summed(parts), "vec_id long, label string, codes array<int>, error long"), "vector-errors", lasting=True)
    errors = final.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    joined = final.join(errors, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
    return joined.withColumn("codebooks_sha256", F.lit(hashlib.sha256(listed.encode()).hexdigest()))


def _summed(parts: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                error = _parts(batch["distances"], parts, "<f8").sum(axis=(1, 2)).astype(np.int64)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "codes": list(_parts(batch["codes"], parts, "<u2")[:, :, 0].astype(np.int32)), "error": error})

    return run
