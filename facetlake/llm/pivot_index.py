"""Near-duplicate vectors by a pivot-permutation index.

Reference vectors (pivots) are drawn once, far from each other, so that a crowded group does not own many of them
and its members agree on their nearest. Each vector is described by its nearest pivots in order of
distance, and stands in the inverted lists of the first few of them. Of vectors that meet in a list, those whose
descriptions have enough pivots in common are candidates, and only these are compared exactly: of random pairs
that is about one in 500. Lists are cut into tiles, and every pair of tiles is one piece of
work, so a crowded list is spread over many tasks; a pair of tiles returns link counts and a
spanning forest, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.llm.components import Forest, connected_components
from facetlake.session import stash

#: Fewest and most pivots; between them there are twice as many as the square root of the vectors.
PIVOTS, MOST_PIVOTS = 512, 2048
#: Nearest pivots that describe a vector, the first of them whose lists it stands in, and how many candidates share.
NEAREST, LISTED, SHARED = 12, 6, 3
#: Vectors in a tile.
TILE = 1024
#: Vectors looked at for each pivot, and the highest cosine between two pivots.
LOOKED_AT, APART = 8, 0.6


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_pivots(rows: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` pivots, each the farthest from those before it; random directions once all ``rows`` are close to one."""
    drawn = np.random.default_rng(0).normal(size=(LOOKED_AT * most, rows.shape[1]))
    drawn /= np.linalg.norm(drawn, axis=1, keepdims=True)
    pivots: list[np.ndarray] = []
    for source in (rows, drawn):
        closest = np.max(source @ np.array(pivots).T, axis=1) if pivots else np.full(len(source), -1.0)
        while len(pivots) < most and closest.min() <= APART:
            pivots.append(source[closest.argmin()])
            closest = np.maximum(closest, source @ pivots[-1])
    return np.array(pivots)


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each row, closest first."""
    close = rows @ pivots.T
    nearest = min(nearest, len(pivots))
    some = np.argpartition(-close, nearest - 1, axis=1)[:, :nearest]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(close, some, 1), axis=1, kind="stable"), 1)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can be compared: finite throughout, and not zero."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(whole & F.exists("embedding", lambda x: x != 0))


def _describe(pivots: dict[int, np.ndarray], nearest: int):
    """Adds each vector's nearest pivots among those of its own length, numbered through all lengths."""
    before = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"])
            for size in sizes.unique().to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                found = (nearest_pivots(unit_rows(part["embedding"]), pivots[size], nearest) + before[size]).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "pivots"])

    return run


def shared_pivots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many pivots each row of ``a`` has in common with each of ``b``."""
    common = np.intersect1d(a, b)
    one_hot = [np.zeros((len(x), len(common)), np.float32) for x in (a, b)]
    for hot, x in zip(one_hot, (a, b), strict=True):
        row, column = np.nonzero(np.isin(x, common))
        hot[row, np.searchsorted(common, x[row, column])] = 1
    return one_hot[0] @ one_hot[1].T


def candidates(a: np.ndarray, b: np.ndarray, pivot: int) -> np.ndarray:
    """Which descriptions in ``a`` and ``b`` share enough pivots, and meet in no list before that of ``pivot``."""
    earlier = [np.where(x[:, :LISTED] < pivot, x[:, :LISTED], gone) for x, gone in ((a, -1), (b, -2))]
    return (shared_pivots(a, b) >= min(SHARED, a.shape[1])) & (shared_pivots(*earlier) == 0)


def linked_pairs(rows: list[np.ndarray], near: list[np.ndarray], pivot: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Candidates with a cosine of ``least`` or more, as row numbers of both sides."""
    close = candidates(*near, pivot)
    a, b = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    found = np.nonzero((rows[0][a] @ rows[1][b].T >= least) & close[np.ix_(a, b)])
    return a[found[0]], b[found[1]]


def _link(least: float):
    """Exact links in a pair of tiles of one pivot's list.

    A pair of vectors may meet in several lists, and is counted in the first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [pa.array(batch[side][row].values) for side in ("left", "right")]
                ids, copies = ([s.field(name).to_numpy() for s in sides] for name in ("vec_id", "copies"))
                rows = [unit_rows(s.field("embedding")) for s in sides]
                near = [s.field("pivots").flatten().to_numpy().reshape(len(s), -1) for s in sides]
                same = batch["same"][row].as_py()
                a, b = linked_pairs(rows, near, batch["pivot"][row].as_py(), least)
                if same:
                    a, b = a[a < b], b[a < b]
                n = len(ids[0])
                links = np.bincount(a, copies[1][b], n + len(ids[1])) + np.bincount(b + n, copies[0][a], n + len(ids[1]))
                forest = Forest(len(links))
                forest.link(a, b + n)
                every = np.concatenate(ids)
                child = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[child]), pa.array(links[child].astype(np.int64)), pa.array(every[forest.label[child]])],
                    ["vec_id", "links", "near"],
                )

    return run


def near_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Links and groups of vectors with a cosine of ``least_cosine`` or more.

    ``vectors`` has vec_id and embedding (an array of numbers). Returns vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable through links, itself included) and kept (whether
    that is itself), one row for each input row. Vectors are compared with those of their own length; null, zero
    and not finite ones link with nothing, and neither do rows without an id. Rows that repeat an id count as one vector.
    Links found are exact; the index may miss some.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = _usable(rows.where("vec_id is not null"))
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies"))
    classes = stash(classes, "vector-classes")
    sizes = dict(sorted(map(tuple, classes.groupBy(F.size("embedding")).count().collect())))
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not sizes:
        return alone
    chosen = {}
    for size, count in sizes.items():
        pivots = min(max(PIVOTS, 2 * math.isqrt(count)), MOST_PIVOTS)
        alike = classes.where(F.size("embedding") == size).orderBy(F.xxhash64("vec_id"), "vec_id")
        sample = alike.select("embedding").limit(LOOKED_AT * pivots).toArrow()
        chosen[size] = spread_pivots(unit_rows(sample["embedding"].combine_chunks()), pivots)
    kind = dict(classes.dtypes)["embedding"]
    described = classes.mapInArrow(
        _describe(chosen, NEAREST), f"embedding {kind}, vec_id long, copies long, pivots array<int>"
    )
    described = stash(described, "described-vectors")
    lists = F.explode(F.slice("pivots", 1, LISTED)).alias("pivot")
    listed = described.select(lists, F.struct("vec_id", "copies", "embedding", "pivots").alias("entry"))
    parts = described.select(lists).groupBy("pivot").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = (
        listed.join(F.broadcast(parts), "pivot")  # one row for each pivot
        .withColumn("part", F.pmod(F.xxhash64("entry.vec_id"), "parts"))
        .groupBy("pivot", "parts", "part")
        .agg(F.collect_list("entry").alias("entries"))
    )
    tiles = stash(tiles, "pivot-lists")
    # Each tile goes to all from its own number on, so the pairs of a crowded list have keys of their own.
    left = tiles.select("pivot", F.col("part").alias("from_part"), F.col("entries").alias("left"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("part"))
    pairs = left.join(tiles.select("pivot", "part", F.col("entries").alias("right")), ["pivot", "part"])
    pairs = pairs.select("pivot", (F.col("from_part") == F.col("part")).alias("same"), "left", "right")
    found = stash(pairs.mapInArrow(_link(least_cosine), "vec_id long, links long, near long"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    named = (
        classes.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    # Each input row looks up its own vector, so rows that repeat an id don't meet each other.
    found = rows.join(stash(named, "vector-groups"), "embedding", "left")
    known = F.col("vec_id").isNotNull()
    return found.select(
        "vec_id",
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("component_id") == F.col("vec_id"))
