"""Near-duplicate vectors: exact threshold pairs by a dual traversal of cover trees.

All vectors hang below a bounded number of pivots, each the root of a node with
a covering radius.  Large nodes are cut into chunks, and each chunk builds its
own cover tree: nested levels of centres whose radii halve.  Pairs of chunks,
then pairs of tree nodes, are dropped when the distance of their centres exceeds
both covering radii and the distance at the threshold.  What remains is compared
in double precision.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import gather
from mercato.llm.components import connected_components
from mercato.llm.frames import map_batches
from mercato.llm.ngrams import linked_rows
from mercato.session import materialize

THRESHOLD = 0.9
CHUNK = 4096  # vectors in one chunk, about
MOST_PIVOTS = 1024
RADII = (0.5, 0.25, 0.125)  # of the nested levels below a chunk's root
FEW_PAIRS = 1024  # compared at once instead of going down the trees
_SLACK = 1e-5  # more than the rounding error of distances in single precision


def _unit_vectors(batch: pa.RecordBatch) -> dict:
    """Vectors of length one as packed doubles; null where there is no direction."""
    sizes = np.asarray(pc.list_value_length(batch.column(1)).fill_null(0))
    numbers = np.asarray(batch.column(1).flatten(), dtype=np.float64)  # a null in a vector becomes NaN
    starts = np.cumsum(sizes) - sizes
    units = [None] * len(batch)
    for n in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == n)
        x = numbers[starts[rows][:, None] + np.arange(n)]
        top = np.abs(x).max(axis=1)
        usable = np.isfinite(top) & (top > 0)
        x = x[usable] / top[usable, None]
        x /= np.sqrt(x[:, None, :] @ x[:, :, None])[:, 0]
        for row, unit in zip(rows[usable].tolist(), x, strict=True):
            units[row] = unit.tobytes()
    return {"vec_id": batch.column(0), "unit": units}


def _matrix(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(np.asarray(column)), dtype=np.float64).reshape(-1, dimensions)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def cover_levels(x: np.ndarray, radii: tuple[float, ...] = RADII) -> np.ndarray:
    """For every vector its centre at each level, as a row number.

    The centres of a level are also centres of the next.  Each vector lies
    within the level's radius of its centre.
    """
    x = x.astype(np.float32)
    centres, levels = np.zeros(0, dtype=np.int64), []
    for radius in radii:
        least = 1 - radius * radius / 2
        best, owner = np.full(len(x), -2, dtype=np.float32), np.zeros(len(x), dtype=np.int64)
        new = centres
        while True:
            if len(new):
                close = x @ x[new].T
                at = close.argmax(axis=1)
                close = close[np.arange(len(x)), at]
                nearer = close > best
                best[nearer], owner[nearer] = close[nearer], new[at[nearer]]
                best[new], owner[new] = 2, new
            free = np.flatnonzero(best < least)[:512]
            if not len(free):
                break
            among, chosen = x[free] @ x[free].T >= least, []
            covered = np.zeros(len(free), dtype=bool)
            for i in range(len(free)):
                if not covered[i]:
                    chosen.append(i)
                    covered |= among[i]
            new = free[chosen]
            centres = np.concatenate([centres, new])
        levels.append(owner)
    return np.stack(levels, axis=1)


def _nodes(x: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node of each vector, a member of each node as its centre, and the covering radii."""
    _, centre, node = np.unique(owner, return_index=True, return_inverse=True)
    radius = np.zeros(len(centre))
    np.maximum.at(radius, node, _distance(np.einsum("ij,ij->i", x, x[centre[node]])))
    return node, centre, radius


def _members(own: np.ndarray, node: np.ndarray) -> Callable[[int], np.ndarray]:
    """The rows of ``own`` in a given node, in their order."""
    rows, ends = own[np.argsort(node, kind="stable")], np.cumsum(np.bincount(node)).tolist()
    return lambda k: rows[ends[k - 1] if k else 0:ends[k]]


def close_blocks(a: np.ndarray, b: np.ndarray, tree_a: np.ndarray, tree_b: np.ndarray, reach: float):
    """Rows of ``a`` and of ``b`` in each pair of finest nodes that may hold vectors within ``reach``."""
    rows_a, rows_b = np.arange(len(a)), np.arange(len(b))
    todo, done = [(rows_a, rows_b)], []
    for level in range(tree_a.shape[1]):
        found = []
        for own_a, own_b in todo:
            if len(own_a) * len(own_b) <= FEW_PAIRS:
                done.append((own_a, own_b))
                continue
            node_a, centre_a, radius_a = _nodes(a[own_a], tree_a[own_a, level])
            node_b, centre_b, radius_b = _nodes(b[own_b], tree_b[own_b, level])
            near = a[own_a][centre_a].astype(np.float32) @ b[own_b][centre_b].astype(np.float32).T
            far = np.minimum(2, radius_a + radius_b.max() + reach + _SLACK)
            # Few pairs are left of very many: these are found much faster in one dimension than in two.
            i, j = np.divmod(np.flatnonzero(near >= (1 - far * far / 2 - _SLACK)[:, None]), near.shape[1])
            keep = _distance(near[i, j]) <= radius_a[i] + radius_b[j] + reach + 1e-2
            if keep.sum() > len(own_a) + len(own_b):  # hardly anything can be dropped here
                found.append((own_a, own_b))
                continue
            parts_a, parts_b = _members(own_a, node_a), _members(own_b, node_b)
            found += [(parts_a(p), parts_b(q)) for p, q in zip(i[keep].tolist(), j[keep].tolist(), strict=True)]
        todo = found
    return done + todo


def _compare(threshold: float, dimensions: int):
    reach = float(_distance(np.float64(threshold)))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        own = np.asarray(table["chunk"].combine_chunks())
        sides = []
        for chunk in (i, j):
            part = table.filter(pa.array(own == chunk))
            levels = np.asarray(part["levels"].combine_chunks().flatten()).reshape(-1, len(RADII))
            sides.append((np.asarray(part["vec_id"].combine_chunks()), _matrix(part["unit"], dimensions), levels))
        (ids_a, a, tree_a), (ids_b, b, tree_b) = sides
        found = {"vec_id": [], "links": [], "root": []}
        for rows_a, rows_b in close_blocks(a, b, tree_a, tree_b, reach) if len(a) and len(b) else ():
            links = a[rows_a] @ b[rows_b].T >= threshold
            if i == j:
                links &= rows_a[:, None] != rows_b[None, :]
            if not links.any():
                continue
            for side, (ids, root) in enumerate(zip((ids_a[rows_a], ids_b[rows_b]),
                                                   linked_rows(links, ids_a[rows_a], ids_b[rows_b]), strict=True)):
                n = links.sum(axis=1 - side)
                if side == 0 or i != j:
                    found["vec_id"].append(ids[n > 0])
                    found["links"].append(n[n > 0])
                    found["root"].append(root[n > 0])
        return pa.table({k: pa.array(np.concatenate(v) if v else [], pa.int64()) for k, v in found.items()})

    return compare


def _pivots(units: DataFrame, count: int) -> np.ndarray:
    """About one pivot for each chunk of vectors, chosen by a hash of the id."""
    wanted = min(MOST_PIVOTS, -(-count // CHUNK))
    rows = units.orderBy(F.xxhash64("vec_id", "unit")).limit(wanted).collect()
    return np.array([np.frombuffer(r["unit"]) for r in rows])


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Vectors with a cosine of at least ``threshold``: ``vec_id, n_links, component_id``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable by links.  ``embeddings`` needs ``vec_id`` and
    ``embedding``; other columns are ignored.  A vector that is null, empty,
    zero, or holds nulls or numbers that aren't finite links with nothing, and
    neither does one without id; vectors of different lengths never link.  Rows
    repeated with the same id link with each other and share the id's result.
    """
    source = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    units = materialize(map_batches(source, _unit_vectors, "vec_id bigint, unit binary"))
    usable = units.where("unit IS NOT NULL AND vec_id IS NOT NULL")
    sizes = {r["n"]: r["count"] for r in usable.groupBy(F.length("unit").alias("n")).count().collect()}
    linked = [_linked(usable.where(F.length("unit") == n), n // 8, count, threshold) for n, count in sizes.items()]
    every = source.sparkSession.createDataFrame([], "vec_id bigint, links bigint, root bigint")
    for one in linked:
        every = every.union(one)
    every = materialize(every)
    parts = connected_components(every.select("vec_id", "root"))
    return (units.select("vec_id").join(every.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
            .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


def _linked(units: DataFrame, dimensions: int, count: int, threshold: float) -> DataFrame:
    pivots = _pivots(units, count)

    def hang(batch):
        close = _matrix(batch.column(1), dimensions) @ pivots.T
        node = close.argmax(axis=1)
        return {"vec_id": batch.column(0), "unit": batch.column(1), "node": node,
                "distance": _distance(close[np.arange(len(node)), node])}

    hung = materialize(map_batches(units, hang, "vec_id bigint, unit binary, node int, distance double"))
    nodes = hung.groupBy("node").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).orderBy("node").collect()
    at, radius = np.array([r["node"] for r in nodes]), np.array([r["radius"] for r in nodes])
    chunks = np.array([-(-r["n"] // CHUNK) for r in nodes])
    first = np.cumsum(chunks) - chunks
    near = _distance(pivots[at] @ pivots[at].T) <= radius[:, None] + radius[None, :] + float(
        _distance(np.float64(threshold))) + _SLACK
    np.fill_diagonal(near, True)
    place = F.create_map(*[F.lit(x) for k, a, n in zip(at.tolist(), first.tolist(), chunks.tolist(), strict=True)
                           for x in (k, F.struct(F.lit(a), F.lit(n)))])[F.col("node")]
    chunked = hung.select("vec_id", "unit", (
        place["col1"] + F.pmod(F.xxhash64("vec_id", "unit"), place["col2"])).cast("int").alias("chunk"))

    def grow(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        levels = cover_levels(_matrix(table["unit"], dimensions))
        close = near[np.searchsorted(first, key[0].as_py(), side="right") - 1]
        others = gather(first[close], chunks[close])
        return table.append_column("levels", pa.array(list(levels), pa.list_(pa.int64()))).append_column(
            "others", pa.array([others] * len(table), pa.list_(pa.int32())))

    grown = chunked.groupBy("chunk").applyInArrow(
        grow, "vec_id bigint, unit binary, chunk int, levels array<bigint>, others array<int>")
    paired = grown.select("vec_id", "unit", "chunk", "levels", F.explode("others").alias("other"))
    return paired.groupBy(F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j")).applyInArrow(
        _compare(threshold, dimensions), "vec_id bigint, links bigint, root bigint")
