"""Short codes for vectors: one codebook for each part of a vector, found by Lloyd's rounds on cover trees.

Vectors are cut into equal parts, and each part is coded by the nearest entry of
its codebook. Blocks of vectors build a cover tree over each part once. A node
stands for a range of points around its centre, and running sums give the sum
of any range. In each round a task walks down its trees: if one entry is nearer
to the centre than all others by more than twice the node's radius, it is
nearest to every point below, and the whole subtree goes to it. Only the other
nodes are opened, down to single points, whose distances are compared exactly.

All arithmetic is on whole numbers, so results don't depend on how rows are
dealt out. The driver holds only the codebooks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import stored
from logloom.llm.vector_join import _matrix

#: Vectors that share one set of trees; a task holds the distances among so many points.
BLOCK_ROWS = 1024
#: Components must stay below this size, so that squared distances are exact.
LARGEST = 1 << 22


class Tree(NamedTuple):
    """A cover tree over the distinct ``points`` of a block.

    Node i covers the points from ``first[i]`` to ``last[i]`` (exclusive), all
    within ``radius[i]`` of point ``centre[i]``; its children are the nodes from
    ``child[i]`` to ``end[i]``. ``sums`` and ``counts`` run on over the points,
    each with its number of copies. Row j of the block is point ``place[j]``.
    """

    points: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    end: np.ndarray


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries**2).sum(axis=1)


def build_tree(rows: np.ndarray) -> Tree:
    """The cover tree of the rows; children lie within half their parent's radius of their own centres."""
    points, place, copies = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    apart = np.sqrt(np.maximum(0, squared_distances(points, points)))
    order = np.arange(len(points))
    nodes, children, at = [(0, len(order), 0, apart[0].max())], [], 0
    while at < len(nodes):
        first, last, centre, radius = nodes[at]
        begin, left = len(nodes), order[first:last].copy()
        if radius > 0:
            here, next_centre = first, centre
            while len(left):
                distance = apart[next_centre, left]
                near = distance <= radius / 2
                inside = left[near]
                order[here:here + len(inside)] = inside
                nodes.append((here, here + len(inside), next_centre, distance[near].max()))
                here, left = here + len(inside), left[~near]
                next_centre = left[0] if len(left) else -1
        children.append((begin, len(nodes)))
        at += 1
    first, last, centre, radius = (np.array(x) for x in zip(*nodes))
    child, end = np.array(children).T
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    points, copies = points[order], copies[order]
    sums = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points * copies[:, None], axis=0)])
    return Tree(points.astype(np.float32), sums, np.concatenate([[0], np.cumsum(copies)]), moved[place.ravel()], first, last, moved[centre], radius, child, end)


def assign_ranges(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges (first, last, entry) of points that share their nearest entry; ties go to the first entry."""
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        squares = squared_distances(tree.points[tree.centre[nodes]].astype(np.float64), entries)
        nearest = squares.argmin(axis=1)
        whole = tree.radius[nodes] == 0
        if len(entries) > 1:
            two = np.sqrt(np.maximum(0, np.partition(squares, 1, axis=1)[:, :2]))
            whole |= two[:, 1] - two[:, 0] > 2 * tree.radius[nodes] * (1 + 1e-9) + 1e-6
        else:
            whole[:] = True
        yield tree.first[nodes[whole]], tree.last[nodes[whole]], nearest[whole]
        nodes = nodes[~whole]
        counts = tree.end[nodes] - tree.child[nodes]
        nodes = np.repeat(tree.child[nodes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def plant_trees(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """(ids, trees): blocks of vectors with the trees of their parts."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                rows = _matrix(block.column(1), width)
                if len(rows) and np.abs(rows).max(initial=0) >= LARGEST:
                    raise ValueError(f"vector components must be below {LARGEST} in size for exact distances")
                trees = pickle.dumps([build_tree(part) for part in np.split(rows, parts, axis=1)])
                yield pa.RecordBatch.from_arrays([pa.array([block.column(0).to_numpy()], pa.list_(pa.int64())), pa.array([trees], pa.binary())], ["ids", "trees"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "ids array<long>, trees binary")


def improve(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry moved to the whole-number mean of the points nearest to it."""
    parts, entries, width = codebooks.shape

    def run(batches):
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for packed in batch.column(0):
                for part, tree in enumerate(pickle.loads(packed.as_py())):
                    for first, last, entry in assign_ranges(tree, codebooks[part]):
                        np.add.at(sums[part], entry, (tree.sums[last] - tree.sums[first]).astype(np.int64))
                        np.add.at(counts[part], entry, tree.counts[last] - tree.counts[first])
        used = np.argwhere(counts > 0)
        totals = sums[counts > 0]
        columns = [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0])]
        yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, totals.T)], ["part", "entry", "n", *(f"s{i}" for i in range(width))])

    names = [f"s{i}" for i in range(width)]
    found = trees.select("trees").mapInArrow(run, ", ".join(f"{c} long" for c in ["part", "entry", "n", *names]))
    means = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in names)).toArrow()
    out = codebooks.copy()
    totals = np.stack([means[c].to_numpy() for c in names], axis=1)
    out[means["part"].to_numpy(), means["entry"].to_numpy()] = totals // means["n"].to_numpy()[:, None]
    return out


def encode(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, codes, error): the nearest entry of each part, and the squared distances to them, summed."""
    def run(batches):
        for batch in batches:
            for ids, packed in zip(batch.column(0), batch.column(1)):
                codes, error = [], 0
                for part, tree in enumerate(pickle.loads(packed.as_py())):
                    code = np.empty(len(tree.points), np.int64)
                    for first, last, entry in assign_ranges(tree, codebooks[part]):
                        code[np.repeat(first - np.cumsum(last - first) + last - first, last - first) + np.arange((last - first).sum())] = np.repeat(entry, last - first)
                    distance = ((tree.points - codebooks[part][code]) ** 2).sum(axis=1).astype(np.int64)
                    codes.append(code[tree.place])
                    error = error + distance[tree.place]
                flat = np.stack(codes, axis=1)
                bounds = pa.array(np.arange(0, flat.size + 1, len(codes)), pa.int32())
                yield pa.RecordBatch.from_arrays([ids.values, pa.ListArray.from_arrays(bounds, pa.array(flat.ravel(), pa.int32())), pa.array(error)], ["vec_id", "codes", "error"])

    return trees.mapInArrow(run, "vec_id long, codes array<int>, error long")


def train_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, as ``encode`` gives them, and the codebooks as an array (part, entry, component).

    ``vectors`` has vec_id, a unique long, and vector, an array of whole numbers
    as doubles without nulls. A vector shorter than the longest counts as filled
    up with zeros. Codebooks start from the vectors of the smallest ids, fewer
    than ``entries`` if there are fewer vectors; entries that no part is nearest
    to stay as they are. An empty table gives no codes and empty codebooks.
    """
    vectors = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector"), "vectors")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts) * parts
    start = vectors.orderBy("vec_id", "vector").limit(entries).toArrow()
    first = _matrix(start["vector"], width) if len(start) else np.zeros((0, width))
    codebooks = np.stack(np.split(first, parts, axis=1))
    trees = stored(plant_trees(vectors, parts, width), "cover-trees")
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improve(trees, codebooks)
    return encode(trees, codebooks), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()
