"""Exact duplicates found by inserting whole texts into compressed radix tries.

Texts are equal if they end at the same node of a trie; the node remembers the
identifier that stays and how many rows had the text.  Every task first merges
its own rows, so a text with very many copies leaves it a few times at most.
Texts then meet by length and content hash, in sorted order: once a hash has
passed, its subtree is complete and makes room.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIE_BYTES = 32 << 20
"""Bytes of text that a trie holds before subtrees leave it."""

_ROW_BYTES = 200


class Node:
    """The end of an edge; ``rows`` is 0 where no text ends."""

    __slots__ = ("edge", "children", "owner", "rows", "owner_rows")

    def __init__(self, edge: bytes):
        self.edge, self.children = edge, {}
        self.owner, self.rows, self.owner_rows = None, 0, 0


def _common_length(edge: bytes, text: bytes, start: int) -> int:
    """How many bytes ``edge`` shares with ``text`` from ``start`` on, by halving."""
    same, differs = 0, len(edge)
    while differs - same > 0:
        half = (same + differs + 1) // 2
        if text.startswith(edge[same:half], start + same):
            same = half
        else:
            differs = half - 1
    return same


class OwnerTrie:
    """A radix trie of byte strings with the owner of each: the largest identifier, or the smallest."""

    def __init__(self, largest: bool):
        self.root, self.size, self.largest = Node(b""), 0, largest

    def _wins(self, new, old) -> bool:
        return old is None or new is not None and (new > old if self.largest else new < old)

    def add(self, text: bytes, owner, rows: int = 1, owner_rows: int = 1) -> None:
        """Add ``rows`` rows with this text, ``owner_rows`` of them with the identifier ``owner``."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(text) - at + _ROW_BYTES
            elif not text.startswith(child.edge, at):
                same = _common_length(child.edge, text, at)
                upper = node.children[text[at]] = Node(child.edge[:same])
                child.edge = child.edge[same:]
                upper.children[child.edge[0]] = child
                child = upper
            node, at = child, at + len(child.edge)
        if node.rows and owner == node.owner:
            node.owner_rows += owner_rows
        elif not node.rows or self._wins(owner, node.owner):
            node.owner, node.owner_rows = owner, owner_rows
        node.rows += rows

    def take(self) -> Iterator[tuple[bytes, Node]]:
        """Remove one subtree after the other and return its texts with their end nodes."""
        top, self.root, self.size = self.root, Node(b""), 0
        if top.rows:
            yield b"", top
        while top.children:
            waiting = [(b"", top.children.popitem()[1])]
            while waiting:
                before, node = waiting.pop()
                text = before + node.edge
                if node.rows:
                    yield text, node
                waiting += [(text, child) for child in node.children.values()]


def _batches(texts: Iterator[tuple[bytes, Node]], kind: pa.DataType, digest: bool) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a few MB from the texts of a trie; ``digest``: their SHA-256 in their place."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        keys, nodes = zip(*rows, strict=True)
        return pa.record_batch({
            "text": pa.array(keys, pa.string() if digest else pa.binary()), "owner": pa.array([n.owner for n in nodes], kind),
            "rows": pa.array([n.rows for n in nodes], pa.int64()), "owner_rows": pa.array([n.owner_rows for n in nodes], pa.int64()),
        })

    for text, node in texts:
        rows.append((hashlib.sha256(text).hexdigest() if digest else text, node))
        size += len(text)
        if size > 4 << 20 or len(rows) >= 10_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _merge(largest: bool, final: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge equal texts of a task. ``final``: rows come sorted by ``hash``, so that no text is in two results."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind, last = OwnerTrie(largest), pa.null(), None
        for batch in batches:
            kind = batch.schema.field("owner").type
            columns = [batch[name].to_pylist() for name in ("owner", "rows", "owner_rows", "hash")]
            for text, owner, rows, owner_rows, key in zip(batch["text"], *columns, strict=True):
                if trie.size > TRIE_BYTES and (not final or key != last):
                    yield from _batches(trie.take(), kind, final)
                trie.add(text.as_py(), owner, rows, owner_rows)
                last = key
        yield from _batches(trie.take(), kind, final)

    return merge


def distinct_texts(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row for each different text of ``docs`` (doc_id, text); null counts as empty.

    Returns text_sha256, keep_id (the ``largest`` or ``smallest`` doc_id that has the
    text; null only if no other exists), group_size (rows with the text) and
    keep_rows (how many of them repeat keep_id).
    """
    owner = docs.schema["doc_id"].dataType.simpleString()
    one, text = F.lit(1).cast("long"), F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(text.alias("text"), F.col("doc_id").alias("owner"), one.alias("rows"), one.alias("owner_rows"), F.lit(0).cast("long").alias("hash"))
    merged = rows.mapInArrow(_merge(keep == "largest", False), f"text binary, owner {owner}, rows long, owner_rows long")
    keyed = merged.withColumn("length", F.octet_length("text")).withColumn("hash", F.xxhash64("text"))
    met = keyed.repartition("length", "hash").sortWithinPartitions("length", "hash").drop("length")
    found = met.mapInArrow(_merge(keep == "largest", True), f"text string, owner {owner}, rows long, owner_rows long")
    return found.select(
        F.col("text").alias("text_sha256"), F.col("owner").alias("keep_id"), F.col("rows").alias("group_size"), F.col("owner_rows").alias("keep_rows")
    )


def text_sha256(text: Column) -> Column:
    """SHA-256 of the text in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def without_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row for each different text; rows that repeat both id and text count as copies too."""
    owners = distinct_texts(docs, keep).select("text_sha256", "keep_id", "keep_rows")
    kept = docs.join(owners, (text_sha256(docs["text"]) == owners["text_sha256"]) & docs["doc_id"].eqNullSafe(owners["keep_id"]))
    rows = kept.select(F.struct(docs["*"]).alias("row"), owners["text_sha256"].alias("digest"), owners["keep_rows"].alias("copies"))
    once = rows.where("copies = 1").unionByName(rows.where("copies > 1").dropDuplicates(["digest"]))
    return once.select("row.*")
