"""Packing of tokenised texts into training sequences of a fixed size.

Each task packs its own pieces by best fit, the longest first: a piece goes where it
leaves the least room.  Nearly full sequences are done.  The emptiest ones of every
task go on as pieces themselves, and are packed together in rounds, each with fewer
tasks.  After best fit, a task has at most one sequence that is no more than half
full, and only such sequences can still move into others.  It is therefore enough
to pass on a few of each task, whatever the number of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lifecycle_marts.llm.textblocks import text_bytes
from lifecycle_marts.operators.joins import checked_join
from lifecycle_marts.workspace import checkpoint_root

_TEXT_AT_ONCE = 1 << 22
_KNOWN_WORDS = 1 << 20
_KNOWN_BYTES = 1 << 24
_WORDS_AT_ONCE = 1 << 12
_PIECES_AT_ONCE = 1 << 18
_BYTES_AT_ONCE = 1 << 26
PASSED_ON = 64
"""Sequences that a task passes on to the next round, where as many tasks' ones are packed together."""

# A space before one of these bytes begins a word, which no token reaches across.  White
# space beyond ASCII begins with a byte left out here, and a special token with "<".
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[*range(0x21), ord("<"), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class TokenLists:
    """Cuts texts into tokens of a byte-level vocabulary; words met before are not cut again.

    Words are kept until they are too many, or too long; those of the next texts then take their place.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, vocabulary = tokenizer, tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # Each character in the name of a token stands for one byte.
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.known, self.pool, self.counts = pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _tokens(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, one word after the other, and how many each has.

        Words that begin with a space are cut as one long text, in which they stay apart.
        """
        data, offsets = text_bytes(words)
        begins, padded = offsets[:-1], np.append(data, 0)
        apart = (padded[begins] != 0x20) | ~_WORD_BYTES[padded[begins + 1]] | (np.diff(offsets) < 2)
        joined, alone = np.flatnonzero(~apart), np.flatnonzero(apart)
        parts = [words.take(pa.array(joined[at : at + _WORDS_AT_ONCE])) for at in range(0, len(joined), _WORDS_AT_ONCE)]
        tokens = np.concatenate([np.zeros(0, np.uint32), *self._tokens([text_bytes(part)[0].tobytes().decode() for part in parts])])
        word_ends = np.cumsum(np.diff(offsets)[joined])
        ends = np.searchsorted(np.cumsum(self.widths[tokens]), word_ends) + 1
        single = self._tokens(words.take(pa.array(alone)).cast(pa.large_string()).to_pylist())
        counts = np.zeros(len(words), np.int64)
        counts[joined], counts[alone] = np.diff(ends, prepend=0), [len(x) for x in single]
        owner = np.repeat(np.append(joined, alone), counts[np.append(joined, alone)])
        return np.concatenate((tokens, *single))[np.argsort(owner, kind="stable")], counts

    def _known_places(self, words: pa.Array) -> np.ndarray:
        """Where each of these different words is among the known ones, after cutting those that are new."""
        found = pc.index_in(words, value_set=self.known)
        places, new = found.fill_null(0).to_numpy().astype(np.int64), np.flatnonzero(found.is_null())
        if len(new):
            places[new] = len(self.known) + np.arange(len(new))
            added = words.take(pa.array(new))
            tokens, counts = self._cut_words(added)
            self.known = pa.concat_arrays([self.known, added])
            self.pool, self.counts = np.append(self.pool, tokens), np.append(self.counts, counts)
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, one text after the other, and the place where each text ends."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 0x20) & _WORD_BYTES[data[1:]]
        begins[offsets[1:][offsets[1:] > 0] - 1] = False
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(begins), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        at = self._known_places(words.dictionary)[words.indices.to_numpy()]
        pool, counts = self.pool, self.counts
        lengths = counts[at]
        ends = np.cumsum(lengths)
        tokens = pool[np.repeat((np.cumsum(counts) - counts)[at] - ends + lengths, lengths) + np.arange(ends[-1])]
        if len(self.known) > _KNOWN_WORDS or self.known.nbytes > _KNOWN_BYTES:
            self._forget()
        return tokens, np.append(0, ends)[np.searchsorted(starts, offsets[1:])]


@lru_cache(maxsize=1)
def _token_lists(vocabulary: str) -> TokenLists:
    """Kept from one task of a worker to the next, with the words met so far."""
    return TokenLists(Tokenizer.from_str(vocabulary))


def _batches_of(texts: pa.Array) -> Iterator[slice]:
    """Rows with some megabytes of text together; a longer text comes alone."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _TEXT_AT_ONCE, "right")) - 1)
        yield slice(first, last)
        first = last


def token_pieces(docs: DataFrame, tokenizer: Tokenizer, room: int, end_token: int) -> DataFrame:
    """The tokens of every text of ``docs`` (doc_id, text), then ``end_token``, in pieces of at most ``room`` tokens.

    Returns doc_id, piece (from 0), start (the text's tokens before the piece), length
    and tokens (unsigned, 32 bits, little-endian).  Only a text that is too long has more
    than one piece, all of them full but perhaps the first.  Null counts as empty.
    """
    vocabulary = tokenizer.to_str()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        lists = _token_lists(vocabulary)
        for batch in batches:
            for rows in _batches_of(batch["text"]):
                tokens, ends = lists.encode(batch["text"][rows])
                tokens, ends = np.insert(tokens, ends, end_token), ends + np.arange(1, len(ends) + 1)
                lengths = np.diff(ends, prepend=0)
                pieces = -(-lengths // room)
                text = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.maximum(0, lengths[text] - (pieces[text] - piece) * room)
                edges = np.append((ends - lengths)[text] + start, len(tokens))
                content = pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(edges * 4), pa.py_buffer(tokens.astype("<u4"))])
                yield pa.record_batch(
                    [batch["doc_id"][rows].take(pa.array(text)), piece.astype(np.int32), start, np.diff(edges), content.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "tokens"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, tokens binary")


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each item, and how full each sequence is; no item may be longer than ``room``."""
    sequence, offset, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    # Sequences by the room left in them; bit ``n`` is set where there is one with room for n.
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    rooms = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            into = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            left, into = room, len(filled)
            filled.append(0)
        sequence[item], offset[item] = into, room - left
        left -= length
        filled[into] = room - left
        by_room[left].append(into)
        rooms |= 1 << left
    return sequence, offset, np.array(filled, np.int64)


def _emptiest(filled: np.ndarray, room: int, count: int) -> np.ndarray:
    """Which sequences go on to the next round."""
    passed_on = np.zeros(len(filled), bool)
    passed_on[np.argsort(filled, kind="stable")[:count]] = True
    return passed_on & (filled < room)


def _packed_locally(room: int, passed_on: int):
    """Add to each row the sequence that it goes into, its offset there, how full that gets and whether it is passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = pa.Table.from_batches(waiting)
            sequence, offset, filled = best_fit(rows["length"].to_numpy(), room)
            added = {"sequence_id": sequence + number, "offset": offset, "filled": filled[sequence], "passed_on": _emptiest(filled, room, passed_on)[sequence]}
            for name, values in added.items():
                rows = rows.append_column(name, pa.array(values))
            number += len(filled)
            yield from rows.to_batches()

        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= _PIECES_AT_ONCE or sum(x.nbytes for x in waiting) >= _BYTES_AT_ONCE:
                yield from packed()
                waiting = []
        if waiting:
            yield from packed()

    return run


def _merged(room: int, passed_on: int):
    """Pack sequences into each other: where each one goes, and whether the sequence there is passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(x.num_rows for x in rows):
            return
        rows = pa.Table.from_batches(rows)
        ids = rows["sequence_id"].to_numpy()
        into, offset, filled = best_fit(rows["filled"].to_numpy(), room)
        hosts = np.zeros(len(filled), np.int64)
        hosts[into[offset == 0]] = ids[offset == 0]
        yield pa.record_batch([ids, hosts[into], offset, filled[into], _emptiest(filled, room, passed_on)[into]], ["sequence_id", "host", "shift", "filled", "passed_on"])

    return run


def packed_pieces(pieces: DataFrame, room: int, passed_on: int = PASSED_ON) -> DataFrame:
    """Every row of ``pieces`` with the sequence that it goes into and its offset there.

    ``length`` (from 1 to ``room``) says how much room a row takes; the other columns
    are kept.  Every task passes on ``passed_on`` sequences, two or more.  Adds
    sequence_id and offset.  The rows of a sequence follow each other
    without gaps.
    """
    checkpoint_root(pieces.sparkSession)
    added = T.StructType.fromDDL("sequence_id long, offset long, filled long, passed_on boolean")
    packed = pieces.mapInArrow(_packed_locally(room, passed_on), T.StructType([*pieces.schema.fields, *added.fields])).checkpoint()
    waiting = packed.where("passed_on").select("sequence_id", "filled").distinct()
    moves = None
    while True:
        tasks = -(-waiting.count() // passed_on**2)
        merged = waiting.repartition(max(1, tasks), "sequence_id").mapInArrow(
            _merged(room, passed_on), "sequence_id long, host long, shift long, filled long, passed_on boolean"
        ).checkpoint()
        moved = merged.where("sequence_id != host").select("sequence_id", "host", "shift")
        if moves is not None:
            further = moved.select(F.col("sequence_id").alias("host"), F.col("host").alias("last"), F.col("shift").alias("more"))
            moves = moves.join(further, "host", "left").select(
                "sequence_id", F.coalesce("last", "host").alias("host"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            ).unionByName(moved)
        else:
            moves = moved
        if tasks <= 1:
            break
        waiting = merged.where("passed_on AND sequence_id = host").select("sequence_id", "filled")
    placed = checked_join(packed, moves, "sequence_id", "left")
    return placed.select(
        *pieces.columns, F.coalesce("host", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
    )
