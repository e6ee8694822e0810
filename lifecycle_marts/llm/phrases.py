"""Word phrases that occur together more often than their parts would suggest.

Frequent phrases are found in two passes over all texts.  The first one keeps
Misra-Gries summaries: phrases are dealt out by hash, and each part has a summary
with more counters than its phrases can fill with frequent ones.  Whenever it
overflows, all counters go down until enough are free.  As long as they have gone
down by less than the threshold altogether, every phrase that reaches the threshold
still has a counter.  The second pass counts only phrases with a counter, by their
words, so that its counts are exact.

A phrase is as long as one to four words of the same piece of text; punctuation and
line breaks separate pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.llm.textblocks import text_bytes
from lifecycle_marts.workspace import checkpoint_root

LONGEST = 4
COUNTERS = 1 << 22
"""Counters of one summary at the expected number of phrases."""

FILTER_BITS = 1 << 27
"""Size of the table that tells the second pass which phrases have a counter."""

_BLOCK_BYTES = 1 << 20
_PHRASES_AT_ONCE = 1 << 21

# Kinds of bytes: of a word, between words, between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Successive words of some texts."""

    names: pa.Array
    """The different words."""
    ids: np.ndarray
    """Where in ``names`` each word is."""
    places: np.ndarray
    """How many words stand before each one in its piece."""


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``_BLOCK_BYTES`` that together cover ``data`` and end where a piece does."""
    start = 0
    while start < len(data):
        stop = min(start + _BLOCK_BYTES, len(data))
        text_end = int(offsets[np.searchsorted(offsets, stop)])
        for at in range(stop, text_end, _BLOCK_BYTES):
            ends = np.flatnonzero(_KIND[data[at : min(at + _BLOCK_BYTES, text_end)]] == 2)
            if len(ends):
                text_end = at + int(ends[0])
                break
        yield start, text_end
        start = text_end


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of all texts in lower case (A to Z only), some megabytes at a time."""
    data, offsets = text_bytes(texts)
    for start, stop in _blocks(data, offsets):
        part = _LOWER[data[start:stop]]
        kind = _KIND[part]
        inside = kind == 0
        new_text = offsets[(offsets >= start) & (offsets < stop)] - start
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[new_text] = inside[new_text]
        at = np.flatnonzero(begins)
        if not len(at):
            continue
        edges = np.append(np.cumsum(inside) [at] - 1, np.count_nonzero(inside))
        packed = pa.py_buffer(np.ascontiguousarray(part[inside]))
        words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(edges.astype(np.int64)), packed]).dictionary_encode()
        breaks = np.union1d(np.flatnonzero(kind == 2), new_text)
        piece = np.searchsorted(breaks, at, "right")
        first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        places = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        yield Words(words.dictionary, words.indices.to_numpy().astype(np.int64), places)


def phrase_hashes(words: Words, seed: int) -> np.ndarray:
    """Hashes of the phrases that end at each word; row ``n`` has those of ``n + 1`` words.

    Where a piece has too few words before, the hash means nothing.
    """
    names = np.fromiter((xxhash.xxh64_intdigest(name.as_buffer(), seed) for name in words.names), np.uint64, len(words.names))
    hashes = np.zeros((LONGEST, len(words.ids)), np.uint64)
    hashes[0] = names[words.ids]
    for size in range(1, LONGEST):
        mixed = hashes[size - 1, :-1] * np.uint64(3) + hashes[0, 1:]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        hashes[size, 1:] = mixed ^ (mixed >> np.uint64(32))
    return hashes


def _each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[Words]]]:
    """Words of the texts of each group in each batch."""
    for batch in batches:
        groups = batch["group"].dictionary_encode()
        numbers = groups.indices.to_numpy()
        texts = batch["text"].cast(pa.large_string()).take(pa.array(np.argsort(numbers, kind="stable")))
        ends = np.cumsum(np.bincount(numbers, minlength=len(groups.dictionary)))
        for group, start, stop in zip(groups.dictionary.to_pylist(), np.append(0, ends), ends, strict=False):
            yield group, words_of(texts.slice(start, stop - start))
        # A worker lives on after its task, and other stages need the memory.
        del texts
        pa.default_memory_pool().release_unused()


def _seed(group: str) -> int:
    return xxhash.xxh64_intdigest(group)


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, each with the sum of its counts; sums stop at the largest 32-bit number."""
    pairs = np.sort(keys.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64))
    keys = pairs >> np.uint64(32)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sums = np.add.reduceat(pairs & np.uint64(0xFFFFFFFF), first) if len(first) else pairs
    return keys[first].astype(np.uint32), np.minimum(sums, np.uint64(0xFFFFFFFF)).astype(np.uint32)


class Summary:
    """Misra-Gries counters of the phrases of one part.

    A phrase that occurs ``least`` times has a counter, whatever the order in which
    counts are added.  More than ``capacity`` counters are kept only if fewer would
    not ensure this.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.lowered = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(keys) for keys, _ in self.waiting) > self.capacity:
            self._merge()

    def _merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting, strict=True))
        self.keys, self.counts = _added_up(keys, counts)
        self.waiting = []
        while (excess := len(self.keys) - self.capacity) > 0:
            down = int(np.partition(self.counts, excess - 1)[excess - 1])
            if self.lowered + down >= self.least:
                self.capacity *= 2
                continue
            stays = self.counts > down
            self.keys, self.counts = self.keys[stays], self.counts[stays] - np.uint32(down)
            self.lowered += down

    def frequent(self) -> np.ndarray:
        """Keys that may have been counted ``least`` times, among them all that were."""
        self._merge()
        return self.keys[self.counts.astype(np.int64) + self.lowered >= self.least]


def _summarised(parts: int):
    """Count phrases by hash, some millions at a time: one row for each part, with sorted keys of 32 bits."""
    part_bits = parts.bit_length() - 1

    def counted(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(hashes)
        hashes.clear()
        # The part and the key within it, next to each other.
        found >>= np.uint64(32 - part_bits)
        found.sort()
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        counts, found = np.diff(np.append(first, len(found))).astype(np.uint32), found[first]
        ends = np.searchsorted(found, np.arange(1, parts + 1, dtype=np.uint64) << np.uint64(32))
        rows = [(part, found[a:b].astype(np.uint32).tobytes(), counts[a:b].tobytes()) for part, (a, b) in enumerate(zip(np.append(0, ends), ends)) if a < b]
        yield pa.record_batch([list(column) for column in zip(*rows, strict=True)], ["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for group, blocks in _each_group(batches):
            for words in blocks:
                hashes = phrase_hashes(words, _seed(group))
                waiting += [hashes[size][words.places >= size] for size in range(LONGEST)]
                if sum(map(len, waiting)) >= _PHRASES_AT_ONCE:
                    yield from counted(waiting)
        if sum(map(len, waiting)):
            yield from counted(waiting)

    return run


def _filtered(parts: int, capacity: int, least: int):
    """Merge the summaries of each part and return the bits of the filter that its frequent phrases set."""
    bits = FILTER_BITS // parts
    shift = np.uint32(33 - bits.bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["part"].to_pylist(), batch["keys"], batch["counts"], strict=True))
        for part, own in groupby(rows, itemgetter(0)):
            summary = Summary(capacity, least)
            for _, keys, counts in own:
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32))
            marks = np.zeros(bits, np.uint8)
            marks[summary.frequent() >> shift] = 1
            yield pa.record_batch([[part], [np.packbits(marks, bitorder="little").tobytes()]], ["part", "bits"])

    return run


def frequent_phrase_filter(texts: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for every phrase of ``texts`` (group, text) with ``least`` occurrences, and for few others.

    The bits take 16 MB, whatever the number of texts.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A text has at most half as many words as bytes, and as many phrases of each length.
    phrases = LONGEST * size // 2
    wanted = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), phrases // (least * COUNTERS))
    parts = 1 << min(20, max(1, wanted - 1).bit_length())
    summaries = texts.mapInArrow(_summarised(parts), "part long, keys binary, counts binary")
    merged = summaries.repartition("part").sortWithinPartitions("part").mapInArrow(_filtered(parts, phrases // parts // least + 1, least), "part long, bits binary")
    bits = np.zeros((parts, FILTER_BITS // parts // 8), np.uint8)
    for part, own in merged.collect():
        bits[part] = np.frombuffer(own, np.uint8)
    return bits.reshape(-1)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


def _exact_counts(words: Words, passes: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, text and count of each different phrase that ``passes``, in the layout of ``phrase_hashes``."""

    def texts(*ids: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(*(words.names.take(pa.array(x)) for x in ids), pa.scalar(b" ", pa.large_binary()))

    ids = words.ids
    single, counts = np.unique(ids[passes[0]], return_counts=True)
    yield 1, words.names.take(pa.array(single)), counts
    at = np.flatnonzero(passes[1])
    pairs, numbers, counts = np.unique(_pairs(ids[at - 1], ids[at]), return_inverse=True, return_counts=True)
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    yield 2, texts(first, second), counts
    # Both pairs of a frequent longer phrase are frequent too, and so have a number.
    pair = np.full(len(ids), -1)
    pair[at] = numbers
    for size, last in ((3, ids), (4, pair)):
        at = np.flatnonzero(passes[size - 1])
        begin = pair[at - size + 2]
        known = (begin >= 0) & (pair[at] >= 0)
        found, counts = np.unique(_pairs(begin[known], last[at[known]]), return_counts=True)
        begin, end = found >> 32, found & 0xFFFFFFFF
        yield size, texts(first[begin], second[begin], *((end,) if size == 3 else (first[end], second[end]))), counts


def _counted(bits: np.ndarray):
    """Count the phrases that pass the filter by their words, and all words under the empty phrase."""
    shift = np.uint64(65 - (len(bits) * 8).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, blocks in _each_group(batches):
            for words in blocks:
                at = phrase_hashes(words, _seed(group)) >> shift
                passes = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                passes &= words.places >= np.arange(LONGEST)[:, None]
                for size, phrases, counts in [(0, pa.array([b""], pa.large_binary()), np.array([len(words.ids)])), *_exact_counts(words, passes)]:
                    same = [pa.array([x], kind).take(pa.array(np.zeros(len(phrases), np.int8))) for x, kind in ((group, pa.string()), (size, pa.int32()))]
                    yield pa.record_batch([same[0], phrases.cast(pa.large_string()).cast(pa.string()), same[1], pa.array(counts, pa.int64())], ["group", "phrase", "words", "count"])

    return run


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Every phrase of one to four words that occurs ``least`` times or more in a group of ``texts`` (group, text).

    Returns group, phrase, words and count.  The empty phrase has the number of all words.
    """
    counted = texts.mapInArrow(_counted(frequent_phrase_filter(texts, least)), "group string, phrase string, words int, count long")
    totals = counted.groupBy("group", "phrase").agg(F.max("words").alias("words"), F.sum("count").alias("count"))
    return totals.where((F.col("count") >= least) | (F.col("words") == 0))


def _wide(count: str) -> Column:
    """A count as a decimal, whose products do not overflow."""
    return F.col(count).cast("decimal(20,0)")


def _part(start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of two to four words in each language of ``docs`` (text, lang).

    A phrase that occurs ``a`` times is cut in two, whose parts occur ``l`` and ``r``
    times, where that gives the lowest score, 2,000,000 * a / (l + r) without fraction.
    Phrases are left out if a longer one that contains them occurs at least 80% as
    often.  Returns lang, rank (from 1), phrase, a, l, r, n (the language's words) and
    score.  Phrases with equal scores come by ``a``, then by their bytes.

    Case is ignored for A to Z.  Texts with a null language count as ``und``; null texts
    have no words.  Repeated rows count as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("group"), "text")
    frequent = frequent_phrases(texts, least).checkpoint()
    phrases = frequent.where("words > 1").select("group", "phrase", "words", F.col("count").alias("a"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("cut")), "right": _part(F.col("cut") + 1, F.col("words"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("group", F.col("phrase").alias(side), F.col("count").alias(count)), ["group", side])
    score = F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) DIV (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    scored = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part(start, size)),
    )))
    longer = phrases.where("words > 2").select("group", inner.alias("phrase"), "a").groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["group", "phrase"], "left").where(F.coalesce(_wide("longer") * 100 < _wide("a") * 80, F.lit(True)))

    order = Window.partitionBy("group").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = frequent.where("words = 0").select("group", F.col("count").alias("n"))
    return ranked.join(totals, "group").select(
        F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )
