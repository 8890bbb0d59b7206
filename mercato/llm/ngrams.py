"""N-gram Jaccard join: MinHash signatures in bands, with exact verification.

A text is its set of word 5-grams.  Texts with equal sets form a class, of which
one member goes on.  Members meet where all MinHash values of a band are equal.
Bands are as long as a pair at the similarity threshold still meets in at least
one of them with the target recall.
Texts that meet are gathered in groups, and all pairs of a group are compared
exactly, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import gather, mix, pack, slices, unpack, utf8_buffer, word_hashes
from mercato.llm.components import connected_components
from mercato.llm.frames import document_texts, map_batches
from mercato.session import materialize

WORDS = 5
THRESHOLD = 0.8
TREES = 20  # bands
LONGEST = 8  # MinHash values in a band, at most
RECALL = 0.999
BLOCK_TEXTS, BLOCK_GRAMS = 512, 1 << 20  # bounds of one block of a group

_STEP = np.uint64(0x9E3779B97F4A7C15)
# One hash function per MinHash value: a set has its minimum at unrelated members.
_FACTORS, _SHIFTS = np.random.default_rng(41).integers(0, 1 << 63, (2, TREES * LONGEST), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest band by which a pair at ``threshold`` still meets in some band with the target recall."""
    length = LONGEST
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def word_grams(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each text the index of its first.

    A text of fewer words, but not none, has a single run of all of them.
    """
    words, first = word_hashes(data, offsets)
    runs = np.zeros(len(words), dtype=np.uint64)
    whole = max(0, len(words) - size + 1)
    for i in range(size):
        runs[:whole] = runs[:whole] * _STEP + words[i:i + whole]
    n = np.diff(first)
    for i in np.flatnonzero((n > 0) & (n < size)).tolist():
        run = n[i:i + 1].astype(np.uint64)
        for at in range(first[i], first[i + 1]):
            run = run * _STEP + words[at:at + 1]
        runs[first[i]] = run[0]
    count = np.where(n >= size, n - size + 1, n > 0).astype(np.int64)
    return mix(runs[gather(first[:-1], count)]), np.concatenate([[0], np.cumsum(count)])


def _gram_sets(column: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8_buffer(column)
    found = []
    for a, b in slices(offsets):
        grams, first = word_grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        found += [np.unique(grams[first[i]:first[i + 1]]) for i in range(b - a)]
    return found


def _sketches(texts: DataFrame, depth: int) -> DataFrame:
    """For each text the size and digest of its set and its label in every band."""

    def sketch(batch):
        sets = _gram_sets(batch.column(1))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        labels = np.zeros((len(sets), TREES), dtype=np.uint64)
        for a, b in slices(np.concatenate([[0], np.cumsum(sizes[full])]), 1 << 18):
            part = np.concatenate([sets[i] for i in full[a:b]])
            starts = np.cumsum(sizes[full[a:b]]) - sizes[full[a:b]]
            for tree in range(TREES):
                label = np.full(b - a, tree + 1, dtype=np.uint64)
                for i in range(tree * LONGEST, tree * LONGEST + depth):
                    label = mix(label * _STEP + np.minimum.reduceat(part * _FACTORS[i] + _SHIFTS[i], starts))
                labels[full[a:b], tree] = label
        digest = [np.array([s.sum(), mix(s ^ _STEP).sum()], dtype=np.uint64).tobytes() if len(s) else None for s in sets]
        return {"doc_id": batch.column(0), "size": sizes, "digest": digest, "prefixes": list(labels.view(np.int64))}

    return map_batches(texts, sketch, "doc_id bigint, size int, digest binary, prefixes array<bigint>")


def _groups(classes: DataFrame) -> DataFrame:
    """Groups to compare: ``class_id, copies, groups``, each group with its number of blocks.

    Texts with a label in common belong to the group of the smallest.  Sending that
    one's groups on to the smallest it meets itself merges most groups of a
    cluster; texts that met stay together.
    """
    nodes = classes.select("class_id", F.explode("prefixes").alias("node"))
    shared = nodes.groupBy("node").agg(F.min("class_id").alias("group"), F.count("*").alias("n")).where("n > 1")
    met = materialize(nodes.join(shared, "node").select("class_id", "group").distinct())
    onward = met.groupBy(F.col("class_id").alias("group")).agg(F.min("group").alias("onward"))
    met = met.join(onward, "group").select("class_id", F.col("onward").alias("group")).distinct().join(
        classes.select("class_id", "copies", "size"), "class_id")
    blocks = met.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    return met.join(blocks, "group").groupBy("class_id").agg(
        F.first("copies").alias("copies"), F.sort_array(F.collect_list(F.struct("group", "blocks"))).alias("groups"))


def _shared_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set on the left with every set on the right."""
    values, n = np.concatenate(left + right), len(left) + len(right)
    owner = np.repeat(np.arange(n), [len(s) for s in left + right])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    keep = count[column] > 1
    owner, column = owner[keep], (np.cumsum(count > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width, total = max(1, (1 << 22) // n), np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held[:len(left)] @ held[len(left):].T
    return total


def linked_rows(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id reachable by ``links`` within this matrix, for its rows and columns.

    ``left`` and ``right`` are the ids of rows and columns; those without a link
    keep their own.
    """
    none = np.iinfo(np.int64).max
    while True:
        up = np.minimum(left, np.where(links, right[None, :], none).min(axis=1, initial=none))
        down = np.minimum(right, np.where(links, up[:, None], none).min(axis=0, initial=none))
        if (up == left).all() and (down == right).all():
            return left, right
        left, right = up, down


def _compare(threshold: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group, i, j = (k.as_py() for k in key)
        rows = sorted(table.select(["class_id", "copies", "own", "others", "grams"]).to_pylist(), key=lambda r: r["class_id"])
        sides = [[r for r in rows if r["own"] == k] for k in (i, j)]
        ids, copies = ([np.array([r[c] for r in s], dtype=np.int64) for s in sides] for c in ("class_id", "copies"))
        found = {"class_id": [], "links": [], "root": []}
        if all(sides):
            sets = [[unpack(r["grams"], np.uint64) for r in s] for s in sides]
            shared = _shared_sizes(*sets)
            sizes = [np.array([len(x) for x in s]) for s in sets]
            # Sets of equal size n share 2tn/(1+t); the exact ratio decides.
            links = shared >= threshold * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-6
            links &= ids[0][:, None] != ids[1][None, :]
            others = [[set(r["others"]) for r in s] for s in sides]
            for a, b in zip(*np.nonzero(links), strict=True) if any(map(any, others)) else ():
                if not others[0][a].isdisjoint(others[1][b]):  # counted in an earlier group that both are in
                    links[a, b] = False
            roots = linked_rows(links, *ids)
            for side in range(1 if i == j else 2):
                n = (links @ copies[1] if side == 0 else copies[0] @ links).astype(np.int64)
                some = np.flatnonzero(n)
                found["class_id"] += ids[side][some].tolist()
                found["links"] += n[some].tolist()
                found["root"] += roots[side][some].tolist()
        return pa.table({k: pa.array(v, pa.int64()) for k, v in found.items()})

    return compare


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Texts whose word 5-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id, class_id, n_links, component_id``: the smallest id of the
    texts with the same set, the number of other texts linked directly, and the
    smallest id reachable by links.  ``documents`` needs ``doc_id`` and
    ``text``; other columns are ignored.  A null text, or one without words,
    links with nothing, and neither does a row without id.  Repeated rows count
    as copies of each other and each get their row.
    """
    texts = document_texts(documents)
    sketches = materialize(_sketches(texts, prefix_length(threshold, recall)))
    classes = sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("prefixes").alias("prefixes"))
    groups = _groups(classes)

    def grams(batch):
        return {"class_id": batch.column(0), "copies": batch.column(2), "groups": batch.column(3),
                "grams": [pack(s) for s in _gram_sets(batch.column(1))]}

    held = map_batches(
        texts.join(groups, texts["doc_id"] == groups["class_id"]).select("doc_id", "text", "copies", "groups"), grams,
        "class_id bigint, copies bigint, groups array<struct<group: bigint, blocks: int>>, grams binary")
    earlier = F.transform(F.slice("groups", 1, F.col("at")), lambda g: g["group"])
    placed = (held.select("class_id", "copies", "grams", "groups", F.posexplode("groups").alias("at", "g"))
              .select("class_id", "copies", "grams", earlier.alias("others"), "g.*")
              .withColumn("own", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("i", F.least("own", "block")).withColumn("j", F.greatest("own", "block")))
    linked = materialize(placed.groupBy("group", "i", "j").applyInArrow(
        _compare(threshold), "class_id bigint, links bigint, root bigint"))
    parts = connected_components(linked.select("class_id", "root"))
    counts = linked.groupBy("class_id").agg(F.sum("links").alias("links"))
    found = (classes.select("digest", "class_id", "copies").join(counts, "class_id", "left")
             .join(parts.withColumnRenamed("node", "class_id"), "class_id", "left"))
    return sketches.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")).join(
        found, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "class_id", "doc_id").alias("component_id"))
