"""Clusters of embeddings around centroids, exact in whole numbers, found by a Walsh-Hadamard progressive search.

Components become whole numbers (``floor(256 * x)``). The Walsh-Hadamard transform of a vector of 64 whole numbers is
again whole, and the squared distance of two transforms is 64 times that of the vectors. Its first coefficients, in order
of their sign changes, hold the coarse outline. So the search adds up squared differences from coarse to fine, and
drops a centroid as soon as its part alone is more than the whole distance of another one. Equally near centroids are
never dropped; the one with the smaller number wins after all 64 coefficients.

Each round sends the centroids to the tasks (a fixed number of vectors, whatever the size of the data) and gets back
sums per cluster, added up in each task and then by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.session import saved

SIZE = 64
SCALE = 256
CENTROIDS = 40
ROUNDS = 5
SEED = 2
STEPS = (4, 16, SIZE)  # coefficients known after each step of the search
_SAFE = 1 << 21  # components up to this size keep all sums within 64 bits; others are handled as Python integers
_ROWS = 4096
_LARGEST = (1 << 63) - 1


def _sign_changes() -> np.ndarray:
    rows = np.ones((1, 1), np.int64)
    while len(rows) < SIZE:
        rows = np.block([[rows, rows], [rows, -rows]])
    return np.argsort((np.diff(rows) != 0).sum(1), kind="stable")


COARSE_TO_FINE = _sign_changes()


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)``: vectors of exactly 64 components, none null or non-finite, as whole numbers; others are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce((c > float("-inf")) & (c < float("inf")), F.lit(False)))
    return (vectors.filter((F.size(x) == SIZE) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * SCALE).cast("long")).alias("v")))


def clustered(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for every kept vector, and the final centroids.

    The first centroids are the vectors whose hashed vec_id comes first (fewer if there are fewer vectors; a null vec_id is never one). Each
    round takes every vector to its nearest centroid and moves the centroids to the floor of their vectors' means;
    one without vectors stays. Repeated rows count as often as they come. A distance too large for a long is the largest long.
    """
    whole = saved(whole_vectors(vectors), "whole-vectors")
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.filter("vec_id is not null").withColumn("turn", turn).orderBy("turn", "v").limit(centroids).collect()
    center = np.array([r.v for r in first], object).reshape(len(first), SIZE)
    if not len(center):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), center
    for _ in range(rounds):
        sums = whole.mapInArrow(_with(center, _sums), "cluster int, place int, total decimal(38,0)")
        found: dict[int, dict[int, int]] = {}
        for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            found.setdefault(r.cluster, {})[r.place] = int(r.total)
        center = center.copy()
        for cluster, total in found.items():
            center[cluster] = [total[i] // total[SIZE] for i in range(SIZE)]
    return whole.mapInArrow(_with(center, _nearest), "vec_id long, cluster int, distance long"), center


def cluster_report(vectors: DataFrame) -> DataFrame:
    """``clustered`` with the summed distances of each cluster and of all, and a digest of each final centroid."""
    found, center = clustered(vectors)
    found = saved(found, "clusters")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in center]
    of = lambda values: F.array(*map(F.lit, values or [None]))[F.col("cluster")]
    fits = lambda x: min(x, _LARGEST)
    return found.select("vec_id", "cluster", "distance", of([fits(inertia.get(i, 0)) for i in range(len(center))]).cast("long").alias("cluster_inertia"),
                        F.lit(fits(sum(inertia.values()))).cast("long").alias("inertia"), of(digests).cast("string").alias("centroid_sha256"))


def _with(center: np.ndarray, step):
    """A task's function, which sees its rows as matrices of a bounded number of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(center)
        return step(((batch.column("vec_id").slice(i, _ROWS), batch.column("v").slice(i, _ROWS).flatten().to_numpy().reshape(-1, SIZE))
                     for batch in batches for i in range(0, len(batch), _ROWS)), search)

    return run


def _nearest(rows, search: Search) -> Iterator[pa.RecordBatch]:
    for ids, v in rows:
        cluster, distance = search.nearest(v)
        distance = np.minimum(distance, _LARGEST).astype(np.int64)
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def _sums(rows, search: Search) -> Iterator[pa.RecordBatch]:
    """For each cluster of the task the sum of each component, and in place SIZE the number of vectors."""
    total = np.zeros((len(search.center), SIZE + 1), object)
    for _, v in rows:
        cluster, _ = search.nearest(v)
        v = _exact(np.hstack([v, np.ones((len(v), 1), np.int64)]))
        for i in np.unique(cluster):
            total[i] += v[cluster == i].sum(0)
    used = np.flatnonzero(total[:, SIZE])
    cluster, place = np.repeat(used, SIZE + 1), np.tile(np.arange(SIZE + 1), len(used))
    values = [Decimal(int(x)) for x in total[used].ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(values, pa.decimal128(38, 0))],
                                     ["cluster", "place", "total"])


class Search:
    """Finds the nearest centroid of each vector."""

    def __init__(self, center: np.ndarray):
        self.center = center
        self.coefficients = transform(_exact(center))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller on a tie, and its squared distance."""
        v, c = transform(_exact(vectors)), self.coefficients
        if object in (v.dtype, c.dtype):
            v, c = v.astype(object), c.astype(object)
        part = np.zeros((len(v), len(c)), v.dtype)
        row, column = np.indices(part.shape).reshape(2, -1)
        known = 0
        for more in STEPS:
            part[row, column] += ((v[row, known:more] - c[column, known:more]) ** 2).sum(1)
            known = more
            if known == SIZE:
                break
            seen = np.full(part.shape, _LARGEST if v.dtype != object else 1 << 200, v.dtype)
            seen[row, column] = part[row, column]
            whole = ((v - c[seen.argmin(1)]) ** 2).sum(1)
            open_ = part[row, column] <= whole[row]
            row, column = row[open_], column[open_]
        last = np.full(part.shape, _LARGEST if v.dtype != object else 1 << 200, v.dtype)
        last[row, column] = part[row, column]
        best = last.argmin(1)
        return best, last[np.arange(len(v)), best] // SIZE


def _exact(x: np.ndarray) -> np.ndarray:
    """64-bit integers where no later sum can leave their range, else Python integers."""
    if x.dtype == object:
        return x.astype(np.int64) if all(-_SAFE <= i <= _SAFE for i in x.flat) else x
    return x if not x.size or (x.min() >= -_SAFE and x.max() <= _SAFE) else x.astype(object)


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, coarse coefficients first."""
    x, half = x.copy(), 1
    while half < SIZE:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), SIZE)
        half *= 2
    return x[:, COARSE_TO_FINE]
