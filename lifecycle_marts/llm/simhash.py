"""Near duplicates by SimHash: fingerprints that differ in few bits.

Fingerprints that differ in at most ``distance`` bits agree in all but
``distance`` of any blocks into which their bits are cut.  They are therefore
brought together once for each choice of blocks that might agree.  Each such
group is sorted by Gray rank, which puts similar fingerprints side by side, and
indexed by a tree: a node holds the bits that all fingerprints below it share
and that no node above holds already.  On the way down, a search adds up the
differences to these bits.  It leaves a node as soon as there are too many, and
takes all of it if even the free bits could not add too many.

A group gives only the links that hold it together, never all its pairs.  One
with very many fingerprints is brought together anew by more of its bits, until
every group fits a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecycle_marts.llm.components import component_roots
from lifecycle_marts.operators.joins import checked_join
from lifecycle_marts.workspace import checkpoint_root

SHINGLE_WORDS = 3
DISTANCE = 3
"""Most bits in which linked fingerprints differ."""

GROUP_LIMIT = 1 << 17
"""Different fingerprints in a group from which on it is split."""

_FREE_BITS = 15
"""A group whose fingerprints differ in so few bits at most is small in any case."""

_HASH_SEED = 42
_SPAN_BYTES = 1 << 20
_FANOUT = 16
_SEARCHES = 2048
_BITS = 64


def _word_spans(data: bytes, shingle: int) -> Iterator[list[bytes]]:
    """The words of ``data``, a bounded number at a time; each list repeats the last ``shingle - 1`` words before it."""
    start, words = 0, []
    while start < len(data):
        stop = min(start + _SPAN_BYTES, len(data))
        while stop < len(data) and not data[stop : stop + 1].isspace():
            stop += 1
        words = words[max(0, len(words) - shingle + 1) :] + data[start:stop].split()
        start = stop
        yield words


def fingerprint(data: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: the bits set in over half of its shingles' hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle has one shingle of all; without words, it is 0.
    """
    ones, shingles, first = np.zeros(_BITS, np.int64), 0, []
    for words in _word_spans(data.lower(), shingle):
        first = words
        hashes = [xxhash.xxh64_intdigest(b" ".join(x), _HASH_SEED) for x in zip(*(words[k:] for k in range(shingle)), strict=False)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, _BITS)
            ones += bits.sum(axis=0, dtype=np.int32)
            shingles += len(hashes)
    if not shingles:
        return xxhash.xxh64_intdigest(b" ".join(first), _HASH_SEED) if first else 0
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def text_fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text as a long with the same bits; null counts as empty."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint((x.as_py() or "").encode(), shingle) for x in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return compute(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the order of the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """A tree over different fingerprints in Gray order.

    ``levels`` go from the leaves, which are the fingerprints, to a single root;
    each has the nodes' shared bits, which bits these are, and how many bits are
    still free below.
    """

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values))]
        ones, fixed = self.values, np.full(len(values), ~np.uint64(0))
        levels = [(ones, fixed)]
        while len(ones) > 1:
            first = np.arange(0, len(ones), _FANOUT)
            same = np.bitwise_and.reduceat(fixed, first)
            all_ones, any_ones = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(ones, first)
            fixed = same & (all_ones | ~any_ones)
            ones = all_ones & fixed
            levels.append((ones, fixed))
        self.levels = []
        for depth, (ones, fixed) in enumerate(levels):
            above = np.repeat(levels[depth + 1][1], _FANOUT)[: len(fixed)] if depth + 1 < len(levels) else np.uint64(0)
            self.levels.append((ones, fixed & ~above, _BITS - np.bitwise_count(fixed).astype(np.int64)))

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``values`` of fingerprints that are linked.

        Where all below a node is linked to one fingerprint, it is linked to each.
        """
        for start in range(0, len(self.values), _SEARCHES):
            searched = np.arange(start, min(start + _SEARCHES, len(self.values)))
            waiting = [(len(self.levels) - 1, 0, searched, np.zeros(len(searched), np.int64))]
            while waiting:
                depth, first, searches, differences = waiting.pop()
                ones, own, free = self.levels[depth]
                nodes = np.arange(first, min(first + _FANOUT, len(ones)))
                gone = (self.values[searches, None] ^ ones[nodes]) & own[nodes]
                total = differences[:, None] + np.bitwise_count(gone)
                near = total <= distance
                whole = near & (total + free[nodes] <= distance)
                for column in np.flatnonzero(whole.any(axis=0)):
                    found, width = searches[whole[:, column]], _FANOUT**depth
                    below = np.arange(nodes[column] * width, min((nodes[column] + 1) * width, len(self.values)))
                    # The first search holds the node's fingerprints together, the node's first holds the searches.
                    yield np.full(len(below), found[0]), below
                    yield found, np.full(len(found), below[0])
                for column in np.flatnonzero((near & ~whole).any(axis=0)):
                    on = near[:, column] & ~whole[:, column]
                    waiting.append((depth - 1, int(nodes[column]) * _FANOUT, searches[on], total[on, column]))


def join_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each the smallest position of its component) after linking ``a`` and ``b``."""
    while True:
        first, second = labels[a], labels[b]
        apart = first != second
        if not apart.any():
            return labels
        a, b, first, second = a[apart], b[apart], first[apart], second[apart]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _held_together(distance: int):
    """Links of groups of fingerprints that come sorted by mask and key; one for each row but a component's first."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            part = batch if rest is None else pa.concat_batches([rest, batch]) if batch else rest
            mask, key = part["mask"].to_numpy(), part["key"].to_numpy()
            starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])))
            ends = np.append(starts[1:], len(key))
            if batch:  # the last group may go on
                rest, starts, ends = part.slice(starts[-1]), starts[:-1], ends[:-1]
            values, nodes = part["value"].to_numpy().view(np.uint64), part["node"].to_numpy()
            found = [_group_links(values[s:e], nodes[s:e], distance) for s, e in zip(starts, ends, strict=True) if e - s > 1]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.record_batch({"a": a, "b": b})

    return find


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches with rows and, if there was one, None."""
    some = False
    for batch in batches:
        if batch.num_rows:
            some = True
            yield batch
    if some:
        yield None


def _group_links(values: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(gray_rank(values))
    labels = np.arange(len(values))
    for a, b in GrayIndex(values).links(distance):
        labels = join_components(labels, a, b)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    nodes = nodes[order]
    return nodes[linked], nodes[labels[linked]]


def _block_masks(distance: int, fixed: int = 0) -> list[int]:
    """``fixed`` bits and, of the others, every choice of two blocks out of ``distance + 2``; one choice has no difference in it."""
    free = [bit for bit in range(_BITS) if not fixed >> bit & 1]
    edges = [len(free) * k // (distance + 2) for k in range(distance + 3)]
    blocks = [sum(1 << bit for bit in free[low:high]) for low, high in zip(edges, edges[1:], strict=False)]
    return [fixed | a | b for a, b in combinations(blocks, 2)]


def _long(mask: int) -> Column:
    """The literal with the bits of ``mask``."""
    return F.lit(mask - (1 << _BITS if mask >> (_BITS - 1) else 0)).cast("long")


def _groups(different: DataFrame, distance: int, limit: int) -> DataFrame:
    """Each fingerprint (value, node) under every mask and key by which it meets others.

    A group of more than ``limit`` is split by finer masks.  Fingerprints that
    differ in few bits still meet, since these bits miss one choice of blocks again.
    """
    least_free, fixed, done = max(_FREE_BITS, distance + 1), [0], None
    rows = different.select("value", "node", F.lit(0).cast("long").alias("mask"))
    while fixed:
        finer = F.create_map(*(x for mask in fixed for x in (_long(mask), F.array(*map(_long, _block_masks(distance, mask))))))
        rows = rows.select("value", "node", F.explode(finer[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("key", F.col("value").bitwiseAND(F.col("mask")))
        counts = rows.where(F.bit_count("mask") < _BITS - least_free).groupBy("mask", "key").agg(F.count("*").alias("n"))
        crowded = counts.where(F.col("n") > limit).select("mask", "key").checkpoint()
        # Masks are few: so many for each level, however many rows there are.
        fixed = sorted(row["mask"] % (1 << _BITS) for row in crowded.select("mask").distinct().collect())
        small = checked_join(rows, crowded, ["mask", "key"], "left_anti") if fixed else rows
        done = small if done is None else done.unionByName(small)
        rows = checked_join(rows, crowded, ["mask", "key"], "left_semi") if fixed else rows
    return done


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Fingerprint and component of every row of ``docs`` (doc_id: long, text).

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id that
    can be reached over fingerprints with at most ``distance`` different bits.  Rows
    with equal fingerprints, such as all without words, are linked too.  A row with
    a null doc_id has the component of the rows with its fingerprint.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", text_fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    different = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    known = different.where("node IS NOT NULL").select(F.col("fingerprint").alias("value"), "node")
    met = _groups(known, distance, group_limit).repartition("mask", "key").sortWithinPartitions("mask", "key")
    roots = component_roots(met.mapInArrow(_held_together(distance), "a long, b long"))
    parts = different.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(parts, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with the smallest doc_id of each component only.

    Rows with a null doc_id stay, and so do all rows of a doc_id of which any row stays.
    """
    found = near_duplicates(docs, shingle, distance).where("doc_id IS NOT NULL")
    gone = found.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")).where("NOT stays")
    return checked_join(docs, gone.select("doc_id"), "doc_id", "left_anti")
