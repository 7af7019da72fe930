"""Exact top-k inner products by a Voronoi partition of the vectors.

A few vectors serve as pivots. Every vector goes to the cell of its nearest
pivot, and a cell is summed up by its size and radius. For a query q and a cell
with pivot p and radius r, no product is above q.p + |q| r. The pivots' own
products are a floor under the query's k-th best. So a query is sent only to the
cells that can reach its floor, and only products above the floor come back.

Cells are cut into blocks of bounded size, so that very many equal vectors are
shared out like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import stored
from logloom.llm.textbytes import mix

#: Vectors drawn as pivots; they are held by the driver and every task.
PIVOTS = 128
#: Vectors and queries that one task compares at a time, about.
BLOCK_ROWS = 4096


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def deal_queries(ids: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each query, evenly whatever pattern the ids follow."""
    return (mix(ids.astype(np.uint64)) % np.uint64(max(1, blocks))).astype(np.int64)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row, ties to the first columns."""
    n = scores.shape[1]
    if n <= k:
        return np.divmod(np.arange(scores.size), n)
    order = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    last = np.take_along_axis(scores, order, 1).min(axis=1, keepdims=True)
    above, equal = scores > last, scores == last
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | equal & (np.cumsum(equal, axis=1) <= room))


def top_products(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products with other vectors.

    ``vectors`` has vec_id and vector, an array of whole numbers as doubles
    without nulls. Products must stay below 2**53 to be exact. Ties go to the
    smaller id. With fewer than ``k`` others, all are returned; a repeated id is
    several vectors, of which none is a candidate for its own id.
    """
    vectors = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("is_query")), "vectors")
    size = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width"), F.count(F.when(F.col("is_query"), 1)).alias("queries")).first()
    width = size.width
    drawn = vectors.dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vec_id", "vector").toArrow()
    centres = _matrix(drawn["vector"], width) if len(drawn) else np.zeros((0, width))
    centre_ids = drawn["vec_id"].to_numpy()

    def assign(batches):
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            radius = np.sqrt(np.maximum(0, squares[np.arange(len(rows)), cell]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(radius)], [*batch.schema.names, "cell", "radius"])

    cells = stored(vectors.mapInArrow(assign, "vec_id long, vector array<double>, is_query boolean, cell int, radius double"), "vector-cells")
    summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius")).toPandas()
    radii, blocks = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    radii[summary["cell"]], blocks[summary["cell"]] = summary["radius"], -(-summary["n"] // BLOCK_ROWS)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    query_blocks = -(-size.queries // BLOCK_ROWS)

    def send(batches):
        """One row for each query and block of a cell that can hold one of its best."""
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            products = rows @ centres.T
            others = np.where(ids[:, None] == centre_ids, -np.inf, products)
            floor = np.partition(others, -k, axis=1)[:, -k] if len(centres) > k else np.full(len(rows), -np.inf)
            reach = products + np.sqrt((rows**2).sum(axis=1))[:, None] * radii
            query, cell = np.nonzero(reach * (1 + 1e-12 * np.sign(reach)) + 1e-6 >= floor[:, None])
            copies = blocks[cell]
            query, cell = np.repeat(query, copies), np.repeat(cell, copies)
            block = first_block[cell] + np.arange(len(cell)) - np.repeat(np.cumsum(copies) - copies, copies)
            for start in range(0, len(query), BLOCK_ROWS):
                part = slice(start, start + BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[part]), pa.array(deal_queries(ids[query[part]], query_blocks)), pa.array(ids[query[part]]), batch.column(1).take(pa.array(query[part])), pa.array(floor[query[part]])],
                    ["block", "query_block", "query_id", "vector", "floor"])

    queries = cells.where("is_query").select("vec_id", "vector").mapInArrow(send, "block long, query_block long, query_id long, vector array<double>, floor double")
    met = stored(queries.select("block", "query_block").distinct(), "block-pairs")
    starts = F.array(*(F.lit(int(x)) for x in first_block))
    counts = F.array(*(F.lit(int(x)) for x in blocks), F.lit(1))
    data = cells.select(
        (F.get(starts, "cell") + F.pmod(F.xxhash64("vec_id"), F.get(counts, "cell"))).cast("long").alias("block"),
        "vec_id", "vector").join(met, "block")

    def solve(left, right):
        right = right.sort_by("vec_id")
        ids, rows = right["vec_id"].to_numpy(), _matrix(right["vector"], width)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for start in range(0, len(left) if len(ids) else 0, 512):
            part = left.slice(start, 512)
            asked, floor = part["query_id"].to_numpy(), part["floor"].to_numpy()
            scores = _matrix(part["vector"], width) @ rows.T
            scores[asked[:, None] == ids] = -np.inf
            i, j = _best(scores, k)
            keep = (scores[i, j] >= floor[i]) & (scores[i, j] > -np.inf)
            found.append((asked[i[keep]], ids[j[keep]], scores[i, j][keep].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    best = (queries.groupBy("block", "query_block").cogroup(data.groupBy("block", "query_block"))
            .applyInArrow(solve, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
