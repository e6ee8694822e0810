"""Exact nearest vectors by inner product over a bit-sliced index.

Components are quantised to whole numbers.  The index cuts the table into blocks
of rows and stores, for each component and each binary digit, one bitmap with a
bit for every row.  A search adds up the bitmaps of all components, weighted by
the query, with full adders on whole bitmaps; the sums are bitmaps again, one
for each digit.  Going from the highest digit down, these split the rows into
those surely among the best and those that still tie; ties that remain at the
end are settled by the smaller identifier.

Every block of queries meets every block of the index where that block is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.operators.joins import BROADCAST_BYTE_LIMIT, materialise

SCALE = 256
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 256
LARGEST = 1 << 62
"""Quantised components stay below this, so that the difference of any two fits 64 bits."""

_ALL = ~np.uint64(0)


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that takes no part.

    A finite component that is too large for 64 bits is an error.
    """
    too_large = F.raise_error(F.lit("a component of a vector is too large for scores of 64 bits")).cast("long")
    values = F.transform(vector, lambda x: F.when(F.abs(x.cast("double")) * scale < LARGEST, F.floor(x.cast("double") * scale)).otherwise(too_large))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, values)


def _matrix(lists: pa.Array) -> np.ndarray:
    """Rows of whole numbers; shorter ones end in zeros."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths, default=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each ``BLOCK_ROWS`` vectors: their identifiers in order, smallest components and bitmaps."""
    waiting = [pa.record_batch({"id": pa.array([], pa.int64()), "vector": pa.array([], pa.list_(pa.int64()))})]

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("id").combine_chunks().to_batches()[0]
        matrix = _matrix(rows["vector"])
        lowest = matrix.min(axis=0)
        above = np.zeros((-(-len(matrix) // 64) * 64, matrix.shape[1]), np.int64)
        above[: len(matrix)] = matrix - lowest
        digits = range(max(1, int(above.max(initial=0)).bit_length()))
        bitmaps = [np.packbits((above.T >> digit & 1).astype(np.uint8), axis=1, bitorder="little") for digit in digits]
        return pa.record_batch({
            "ids": [rows["id"].to_numpy().tobytes()], "lowest": [lowest.tobytes()], "bitmaps": [np.stack(bitmaps).tobytes()],
        })

    for batch in batches:
        waiting.append(pa.record_batch({"id": batch["id"], "vector": batch["vector"].cast(pa.list_(pa.int64()))}))
        while sum(x.num_rows for x in waiting) >= BLOCK_ROWS:
            rows = pa.Table.from_batches(waiting)
            yield block(rows.slice(0, BLOCK_ROWS))
            waiting = [*waiting[:1], *rows.slice(BLOCK_ROWS).to_batches()]
    if sum(x.num_rows for x in waiting):
        yield block(pa.Table.from_batches(waiting))


def _added_up(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Binary digits, lowest first, of the sum of bitmaps; those in ``columns[n]`` count 2 ** n."""
    digits, digit = [], 0
    while digit <= max(columns, default=-1):
        maps = np.concatenate(columns.get(digit) or [np.zeros((1, digits[0].shape[0]), np.uint64)])
        carried = columns.setdefault(digit + 1, []) if len(maps) > 1 else []
        while len(maps) > 1:
            third = len(maps) // 3
            if not third:
                carried.append(maps[:1] & maps[1:])
                maps = maps[:1] ^ maps[1:]
                break
            a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
            half = a ^ b
            carried.append((a & b) | (half & c))
            maps = np.concatenate((half ^ c, maps[3 * third :]))
        digits.append(maps[0])
        digit += 1
    return digits


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(query: np.ndarray, lowest: np.ndarray, bitmaps: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``count`` allowed rows with the highest inner products, first rows first in ties."""
    size = np.abs(query)
    # A negative weight counts what is missing to the largest number of the bitmaps' digits.
    turned = bitmaps ^ np.where(query < 0, _ALL, np.uint64(0))[:, None]
    columns: dict[int, list[np.ndarray]] = {0: [np.zeros((1, bitmaps.shape[2]), np.uint64)]}
    for bit in range(int(size.max(initial=0)).bit_length()):
        weighted = np.flatnonzero(size >> bit & 1)
        for digit in range(len(bitmaps)):
            columns.setdefault(bit + digit, []).append(turned[digit, weighted])
    sums = _added_up({n: maps for n, maps in columns.items() if any(map(len, maps))})

    sure, tied = np.zeros_like(allowed), allowed
    for digit in reversed(sums):
        better = sure | (tied & digit)
        found = int(np.bitwise_count(better).sum())
        if found <= count:
            sure, tied = better, tied & ~digit
        else:
            tied = tied & digit
    sure = _positions(sure)
    rows = np.concatenate((sure, _positions(tied)[: max(0, count - len(sure))]))
    # Large numbers are added up without a limit of 64 bits, which only the score itself has to keep.
    reach = max(len(bitmaps), int(np.abs(lowest).max(initial=0)).bit_length())
    kind = np.int64 if int(size.max(initial=0)).bit_length() + reach + len(query).bit_length() < 62 else object
    scores = sum((digit[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(kind) << n for n, digit in enumerate(sums))
    below = int(size[query < 0].astype(kind).sum()) * ((1 << len(bitmaps)) - 1)
    scores = scores + int(query.astype(kind) @ lowest.astype(kind)) - below
    if any(abs(int(x)) >= 1 << 63 for x in scores):
        raise OverflowError("the inner product of two vectors does not fit 64 bits")
    return rows, scores.astype(np.int64)


def _search(count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lowest = (np.frombuffer(batch[name][row].as_buffer(), np.int64) for name in ("ids", "lowest"))
                bitmaps = np.frombuffer(batch["bitmaps"][row].as_buffer(), np.uint8)
                words = -(-len(ids) // 64)
                bitmaps = bitmaps.view(np.uint64).reshape(-1, len(lowest), words) if len(lowest) else np.zeros((1, 0, words), np.uint64)
                queries = batch["queries"][row].values
                asked, vectors = queries.field("id").to_numpy(), _matrix(queries.field("vector"))
                width = max(len(lowest), vectors.shape[1])
                vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))[:, : len(lowest)]
                found = []
                for query, vector in zip(asked, vectors, strict=True):
                    allowed = np.packbits(np.pad(ids != query, (0, words * 64 - len(ids))), bitorder="little").view(np.uint64)
                    rows, scores = best_rows(vector, lowest, bitmaps, allowed, count)
                    found.append((np.full(len(rows), query), ids[rows], scores))
                query_id, vec_id, score = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.record_batch({"query_id": query_id, "vec_id": vec_id, "score": score})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, scale: int = SCALE) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the highest inner products for every row of ``queries``.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id and
    score, the inner product of the quantised vectors.  Ties go to the smaller
    vec_id; rows with the query's own vec_id are left out.  A shorter vector counts
    as if it ended in zeros.  Rows with a null id take no part, nor do vectors that
    are null or have a component that is null or not finite.  Of several queries with
    one vec_id, the one with the smallest vector counts.  A score that does not fit 64
    bits is an error.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding"), scale).alias("vector")).dropna()

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    groups = -(-asked.count() // BLOCK_QUERIES) or 1
    asked = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups).cast("long")).alias("part")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    asked, size = materialise(asked)
    # Stored once and in even parts; the queries come to the index, as many at a time as may be broadcast.
    index = usable(vectors).mapInArrow(_index_blocks, "ids binary, lowest binary, bitmaps binary")
    index = index.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    at_once = max(1, groups * BROADCAST_BYTE_LIMIT // max(size, 1))
    found = []
    for first in range(0, groups, at_once):
        last = min(first + at_once, groups) - 1
        parts = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))
        pairs = index.withColumn("part", parts).join(F.broadcast(asked.where(F.col("part").between(first, last))), "part")
        found.append(pairs.mapInArrow(_search(count), "query_id long, vec_id long, score long"))
    found = reduce(DataFrame.unionByName, found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
