"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to ``order`` bytes deep, counts
which byte follows which context in sample texts.  With the counts frozen, the
tree gives every text an exact code length in bits: a byte is coded in the
longest known context, and where it is new there, an escape leads to the next
shorter one, in which the bytes already ruled out no longer count.  The
language whose tree codes a text in the fewest bits is the prediction.

The contexts are counted on the executors; only the counts of the bounded
sample reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecycle_marts.llm.textblocks import blocks, text_bytes

ORDER = 4
"""Context bytes; at most 7, so that a context and its next byte fit 64 bits."""

SAMPLE_DOCUMENTS = 1_000
"""Texts learned from for each language, about; all of them where there are fewer."""

UNDETERMINED = "und"
_SPACES = np.uint64(int.from_bytes(b" " * 8, "big"))


def _newest(count: int) -> np.uint64:
    """Mask of the newest ``count`` bytes of a gram."""
    return np.uint64((1 << 64) - (1 << (64 - 8 * count)))


def grams(data: np.ndarray, offsets: np.ndarray, start: int, stop: int, order: int) -> np.ndarray:
    """For each byte from ``start`` to ``stop``: the byte itself and the ``order`` bytes before it, as one number.

    The byte itself is the highest, the oldest the lowest, so that grams with the
    same end are neighbours when sorted.  Spaces stand before the beginning of a text.
    """
    keys = np.zeros(stop - start, np.uint64)
    for back in range(order + 1):
        skip = max(0, back - start)
        keys[skip:] |= data[start + skip - back : stop - back].astype(np.uint64) << np.uint64(56 - 8 * back)
    for done in range(order):
        at = offsets[:-1] + done
        at = at[(at < offsets[1:]) & (at >= start) & (at < stop)] - start
        keys[at] = (keys[at] & _newest(done + 1)) | (_SPACES & _newest(order + 1) & ~_newest(done + 1))
    return keys


def _context(grams: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes before the newest one."""
    return (grams << np.uint64(8)) & _newest(length)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` in the sorted ``table`` and whether they are there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class ContextTree:
    """Frozen byte statistics of one language, by length of context."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[tuple[np.ndarray, ...]] = []
        shorter: tuple[np.ndarray, np.ndarray] | None = None
        for length in range(order + 1):
            seen, at = np.unique(keys & _newest(length + 1), return_inverse=True)
            count = np.bincount(at, counts)
            contexts, at, kinds = np.unique(_context(seen, length), return_inverse=True, return_counts=True)
            total = np.bincount(at, count)
            # What the bytes known here weigh in the next shorter context, where an escape rules them out.
            ruled_out = np.zeros(len(contexts))
            if shorter:
                ruled_out = np.bincount(at, shorter[1][_find(shorter[0], seen & _newest(length))[0]])
            self.levels.append((seen, count, contexts, total, kinds, ruled_out))
            shorter = seen, count

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Code length of the newest byte of each gram after the bytes before it; fast where ``keys`` are sorted."""
        bits = np.zeros(len(keys))
        weight_out, kinds_out = np.zeros(len(keys)), np.zeros(len(keys))
        left = np.arange(len(keys))
        for length in range(len(self.levels) - 1, -1, -1):
            seen, count, contexts, total, kinds, ruled_out = self.levels[length]
            context, known = _find(contexts, _context(keys[left], length))
            at, hit = _find(seen, keys[left] & _newest(length + 1))
            new_kinds = np.where(known, kinds[context] - kinds_out, 0)
            used = new_kinds > 0
            both = np.where(used, total[context] - weight_out + new_kinds, 1)
            bits[left] += np.log2(both / np.where(hit, count[at], np.where(used, new_kinds, 1)))
            left, context, known = left[~hit], context[~hit], known[~hit]
            weight_out = np.where(known, ruled_out[context], 0)
            kinds_out = np.where(known, kinds[context], 0)
        bits[left] += np.log2(256 - kinds_out)
        return bits


def _count_grams(order: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                data, offsets = text_bytes(batch["text"].filter(pa.compute.equal(langs.indices, code)))
                for block in blocks(offsets):
                    keys, counts = np.unique(grams(data, offsets, block.start, block.stop, order), return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(keys), pa.string()), "gram": keys.view(np.int64), "times": counts})

    return count


def learn_languages(
    docs: DataFrame, order: int = ORDER, sample_documents: int = SAMPLE_DOCUMENTS
) -> dict[str, ContextTree]:
    """Context trees by language, from the columns doc_id, text and lang of ``docs``.

    Rows without an id, text or language teach nothing.  The sample holds about
    ``sample_documents`` whole texts for each language, chosen by a hash of the id.
    """
    known = docs.select("doc_id", "text", "lang").dropna()
    shares = known.groupBy("lang").agg((F.lit(float(sample_documents)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # One row for each language code.
    sample = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text")
    counted = sample.mapInArrow(_count_grams(order), "lang string, gram long, times long")
    table = counted.groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow()
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        own = table.filter(pa.compute.equal(table["lang"], lang))
        trees[lang] = ContextTree(own["gram"].to_numpy().view(np.uint64), own["times"].to_numpy(), order)
    return trees


def code_lengths(texts: pa.Array, trees: dict[str, ContextTree], order: int = ORDER) -> np.ndarray:
    """Bits that each tree (column) needs for each text (row)."""
    data, offsets = text_bytes(texts)
    bits = np.zeros((len(texts), len(trees)))
    for block in blocks(offsets):
        # A block has far fewer different grams than bytes, so each is looked up once.
        found = pa.array(grams(data, offsets, block.start, block.stop, order)).dictionary_encode()
        keys = found.dictionary.to_numpy()
        order_of_keys, each = np.argsort(keys), np.empty(len(keys))
        keys = keys[order_of_keys]
        for column, tree in enumerate(trees.values()):
            each[order_of_keys] = tree.bits(keys)
            bits[block.rows, column] += np.add.reduceat(each[found.indices.to_numpy()], block.begins)
    return bits


def predicted_language(text: Column, trees: dict[str, ContextTree], order: int = ORDER) -> Column:
    """Struct of ``lang`` and ``score`` for each text.

    ``score`` is the probability of the language if all were equally likely
    before.  A text that is null or has no letter, and every text when nothing
    was learned, is ``und`` with score 0.  Ties go to the first language code.
    """
    names = np.array([*trees, UNDETERMINED], object)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not trees:
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        else:
            bits = code_lengths(texts, trees, order)
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)
