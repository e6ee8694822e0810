"""SentencePiece encoding with merge-dropout, and its decoding.

A text starts as single characters, and an agenda holds every pair of neighbours
that make a piece of the vocabulary.  The best pair is merged first.  With
dropout, a keyed hash decides for each candidate taken from the agenda whether it
is skipped, so the same word is cut in different ways, while the same seed always
cuts a text alike.  Every way decodes to the original text.

No piece goes on after white space has followed another character.  Texts can
thus be cut there into words, and the agendas of many words are worked off side by
side.  Every occurrence of a word has a key of its own, from the seed, the text and
its place there.  Occurrences in which no merge is skipped share one cut.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lifecycle_marts.llm.textblocks import text_bytes

DROPOUT = 0.1
_SPACE_MARK = "▁"
_TEXT_AT_ONCE = 1 << 20
"""Bytes of texts that are encoded together; a longer text is taken alone, a part of its words at a time."""

_PIECES_AT_ONCE = 1 << 19
_WORDS_AT_ONCE = 1 << 20
_CUT_AT_ONCE = 1 << 16
_COPIED_AT_ONCE = 1 << 18
_LONG_WORD = 200
"""Characters from which on a word has an agenda of its own, whose time hardly grows with length."""

_64_BITS = (1 << 64) - 1
_NEVER = np.int64(1 << 30)
_SLOT_BITS = 20


def _is_skipped(keys: np.ndarray, places: np.ndarray, numbers: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merges that begin at ``places`` and make the pieces ``numbers`` are skipped under ``keys``."""
    mixed = (keys ^ (places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + numbers.astype(np.uint64))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return mixed >> np.uint64(11) < np.uint64(int(dropout * (1 << 53)))


def _word_keys(seeds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys of the words at ``places`` of the texts with the hashes ``seeds``."""
    mixed = seeds + places.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``begins``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces that merges can make, with rank and number, and the pieces for single bytes."""

    merges: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    """What each piece stands for in a text; nothing for control pieces."""

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model of merge type with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scores, byte_ids, surfaces = {}, [0] * 256, []
        for number in range(model.get_piece_size()):
            piece, surface = model.id_to_piece(number), b""
            if model.is_byte(number):
                value = int(piece[3:5], 16)
                byte_ids[value], surface = number, bytes([value])
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                scores[piece] = model.get_score(number), number
                surface = piece.replace(_SPACE_MARK, " ").encode()
            surfaces.append(surface)
        ranks = {score: rank for rank, score in enumerate(sorted({score for score, _ in scores.values()}, reverse=True))}
        return cls({piece: (ranks[score], number) for piece, (score, number) in scores.items()}, tuple(byte_ids), tuple(surfaces))

    def byte_pieces(self, character: str) -> list[int]:
        """Pieces for the bytes of a character that has none of its own."""
        return [self.byte_ids[x] for x in character.replace(_OWN_MARK, _SPACE_MARK).encode()]


# A space mark in the text itself is no space; while words are cut, a private character stands for it.
_OWN_MARK = "\U0010fffe"


def segment_long(word: str, key: int, vocabulary: PieceVocabulary, dropout: float) -> list[int]:
    """Numbers of the pieces of one word, from an agenda kept as a heap."""
    merges, symbols = vocabulary.merges, list(word)
    before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
    agenda: list[tuple[int, int, int, str, int]] = []

    def offer(left: int, right: int) -> None:
        piece = symbols[left] + symbols[right]
        if found := merges.get(piece):
            heappush(agenda, (found[0], left, right, piece, found[1]))

    for left in range(len(word) - 1):
        offer(left, left + 1)
    while agenda:
        _, left, right, piece, number = heappop(agenda)
        if not symbols[right] or symbols[left] + symbols[right] != piece:
            continue
        if dropout and _is_skipped(np.array([key], np.uint64), np.array([left]), np.array([number]), dropout)[0]:
            continue
        symbols[left], symbols[right] = piece, ""
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
            offer(left, after[left])
        if before[left] >= 0:
            offer(before[left], left)
    pieces = ([merges[x][1]] if x in merges else vocabulary.byte_pieces(x) for x in symbols if x)
    return [number for some in pieces for number in some]


class Segmenter:
    """Cuts many words at a time into pieces."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary, merges = vocabulary, vocabulary.merges
        self.unknown = len(vocabulary.surfaces)
        # The symbol of every character: its piece, or a number of its own beyond all pieces.
        self.characters = np.arange(self.unknown, self.unknown + sys.maxunicode + 1, dtype=np.int32)
        for piece, (_, number) in merges.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = number
        pairs = sorted(
            (merges[piece[:cut]][1] << 32 | merges[piece[cut:]][1], rank, number)
            for piece, (rank, number) in merges.items() for cut in range(1, len(piece)) if piece[:cut] in merges and piece[cut:] in merges
        )
        self.pairs, ranks, made = np.array([*pairs, (1 << 62, _NEVER, 0)], np.int64).T.copy()
        self.merged = ranks << 32 | made
        # Where each pair is, by a hash; pairs that share a slot are looked up by search.
        slots = self._slot(self.pairs)
        self.at_slot = np.full(1 << _SLOT_BITS, len(self.pairs) - 1, np.int32)
        self.at_slot[slots] = np.where(np.bincount(slots)[slots] > 1, -1, np.arange(len(self.pairs)))

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of the piece that each pair of symbols makes; ``_NEVER`` where there is none."""
        keys = left << 32 | right
        at = self.at_slot.take(self._slot(keys))
        shared = np.flatnonzero(at < 0)
        at[shared] = np.searchsorted(self.pairs, keys[shared])
        merged = np.where(self.pairs.take(at) == keys, self.merged.take(at), _NEVER << 32)
        return merged >> 32, merged & 0xFFFFFFFF

    def segment(
        self, points: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float, merges: list[np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all words, one word after the other, and how many each word has.

        ``points`` has the characters of words with the given ``lengths``.  ``merges`` receives arrays with the word, place and piece of every merge.

        In each round, every word takes the best candidate from its agenda: the one
        of the lowest rank, and of these the first.  Symbols are linked to their
        neighbours; once half of the words are done, the others are moved together.
        """
        words = len(lengths)
        symbols = self.characters.take(points).astype(np.int64)
        word, ends = np.arange(words), np.cumsum(lengths)
        places = np.arange(len(symbols)) - np.repeat(ends - lengths, lengths)
        ranks, made = self._candidates(symbols, np.append(symbols[1:], 0)[: len(symbols)])
        ranks[ends - 1] = _NEVER
        done_words, done_symbols = [], []
        while len(word):
            ends, nowhere = np.cumsum(lengths), len(symbols)
            begins = ends - lengths
            # One more symbol stands for what lies before and after a word.
            symbols, made = np.append(symbols, -1), np.append(made, 0)
            agenda = np.append(ranks, _NEVER) << 32 | np.arange(nowhere + 1)
            after, before = np.arange(1, nowhere + 2), np.arange(-1, nowhere)
            after[ends - 1] = before[begins] = nowhere
            while True:
                best = np.minimum.reduceat(agenda[:-1], begins)
                busy = np.flatnonzero(best < _NEVER << 32)
                if 2 * len(busy) < len(word) or not len(busy):
                    break
                best = best.take(busy) & 0xFFFFFFFF
                if dropout:
                    skipped = _is_skipped(keys.take(word.take(busy)), places.take(best), made.take(best), dropout)
                    agenda[best[skipped]] |= _NEVER << 32
                    best, busy = best[~skipped], busy[~skipped]
                if merges is not None:
                    merges.append(np.stack((word[busy], places[best], made[best])))
                gone = after.take(best)
                following, previous = after.take(gone), before.take(best)
                symbols[best], symbols[gone] = made.take(best), -1
                agenda[gone] |= _NEVER << 32
                after[best], before[following] = following, best
                for left, right in ((best, following), (previous, best)):
                    rank, made[left] = self._candidates(symbols.take(left), symbols.take(right))
                    agenda[left] = rank << 32 | left
            stays, busy_words = symbols[:-1] >= 0, np.zeros(len(word), bool)
            busy_words[busy] = True
            lengths, busy_symbols = np.add.reduceat(stays, begins, dtype=np.int64), np.repeat(busy_words, lengths)
            done = stays & ~busy_symbols
            done_words.append(np.repeat(word[~busy_words], lengths[~busy_words]))
            done_symbols.append(symbols[:-1][done])
            stays &= busy_symbols
            symbols, made, places, ranks = symbols[:-1][stays], made[:-1][stays], places[stays], agenda[:-1][stays] >> 32
            word, lengths = word[busy_words], lengths[busy_words]
        if not done_words:
            return np.zeros(0, np.int32), lengths
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        other = np.flatnonzero(symbols >= self.unknown)
        if len(other):
            pieces = [self.vocabulary.byte_pieces(chr(x - self.unknown)) for x in symbols[other].tolist()]
            widths = np.ones(len(symbols), np.int64)
            widths[other] = [len(x) for x in pieces]
            strange = np.repeat(symbols >= self.unknown, widths)
            word, symbols = np.repeat(word, widths), np.repeat(symbols, widths)
            symbols[strange] = [number for some in pieces for number in some]
        return symbols.astype(np.int32), np.bincount(word, minlength=words)


class Encoder:
    """Encodes Arrow arrays of texts."""

    def __init__(self, vocabulary: PieceVocabulary, seed: int, dropout: float):
        self.segmenter, self.seed, self.dropout = Segmenter(vocabulary), seed, dropout

    def _cut_alone(self, points: np.ndarray, begins: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the words that begin at ``begins`` of ``points`` under their keys, one after the other, and how many each has."""
        cut = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for part in range(0, len(begins), _CUT_AT_ONCE):
            some = slice(part, part + _CUT_AT_ONCE)
            cut.append(self._pieces(points, begins[some], lengths[some], keys[some]))
        pools, counts = zip(*cut, strict=True)
        return np.concatenate(pools), np.concatenate(counts)

    def _pieces(self, points: np.ndarray, begins: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        long, short = np.flatnonzero(lengths >= _LONG_WORD), np.flatnonzero(lengths < _LONG_WORD)
        pool, counts = self.segmenter.segment(points[_ranges(begins[short], lengths[short])], lengths[short], keys[short], self.dropout)
        if not len(long):
            return pool, counts
        words = ("".join(map(chr, points[begins[n] : begins[n] + lengths[n]].tolist())) for n in long)
        parts = [np.array(segment_long(word, int(keys[n]), self.segmenter.vocabulary, self.dropout), np.int32) for word, n in zip(words, long, strict=True)]
        owner = np.repeat(np.append(short, long), np.append(counts, [len(x) for x in parts]))
        order = np.argsort(owner, kind="stable")
        return np.concatenate((pool, *parts))[order], np.bincount(owner, minlength=len(begins))

    def _cut_words(self, names: pa.Array, name: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of different cuts, one after the other, how many each has, and the cut of every occurrence.

        ``name`` has each occurrence's place in ``names``, and ``keys`` its key.
        """
        data, offsets = text_bytes(names)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        points[points == ord(_SPACE_MARK)] = ord(_OWN_MARK)
        points[points == ord(" ")] = ord(_SPACE_MARK)
        lengths = np.add.reduceat(data & 0xC0 != 0x80, offsets[:-1], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        if not self.dropout:
            return *self._cut_alone(points, starts, lengths, np.zeros(len(names), np.uint64)), name
        # In a long word some merge is nearly always skipped, so that it has no cut to share.
        alone = lengths >= _LONG_WORD
        short, pools, counts = np.flatnonzero(~alone), [np.zeros(0, np.int32)], np.zeros(len(names), np.int64)
        merges = [np.zeros((3, 0), np.int64)]
        for part in range(0, len(short), _CUT_AT_ONCE):
            some, made = short[part : part + _CUT_AT_ONCE], []
            pool, counts[some] = self.segmenter.segment(points[_ranges(starts[some], lengths[some])], lengths[some], keys[:0], 0, made)
            pools.append(pool)
            merges += [np.stack((some[word], places, numbers)) for word, places, numbers in made]
        word, places, numbers = np.concatenate(merges, axis=1)
        order, widths = np.argsort(word, kind="stable"), np.bincount(word, minlength=len(names))
        places, numbers, begins = places[order], numbers[order], np.cumsum(widths) - widths

        own = alone[name]
        for part in range(0, len(name), _COPIED_AT_ONCE):
            some = name[part : part + _COPIED_AT_ONCE]
            occurrence, at = np.repeat(np.arange(part, part + len(some)), widths[some]), _ranges(begins[some], widths[some])
            own[occurrence[_is_skipped(keys[occurrence], places[at], numbers[at], self.dropout)]] = True
        own = np.flatnonzero(own)
        pool, own_counts = self._cut_alone(points, starts[name[own]], lengths[name[own]], keys[own])
        cut = name.astype(np.int64)
        cut[own] = len(names) + np.arange(len(own))
        return np.concatenate((*pools, pool)), np.append(counts, own_counts), cut

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of piece numbers; a null or empty text has none."""
        _, offsets = text_bytes(texts)
        first, done = 0, [pa.array([], pa.list_(pa.int32()))]
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _TEXT_AT_ONCE, "right")) - 1)
            done.append(self._encode_together(texts.slice(first, last - first)))
            first = last
        whole = pa.concat_arrays(done)
        # A worker lives on after its task, and other stages need the memory.
        del done
        pa.default_memory_pool().release_unused()
        return whole

    def _encode_together(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string()).fill_null("")
        led = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, led))
        begins = data == 0x20
        begins[1:] &= data[:-1] != 0x20
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.append(np.flatnonzero(begins), len(data))
        seeds = np.fromiter(
            (xxhash.xxh64_intdigest(data[a:b], self.seed & _64_BITS) for a, b in pairwise(offsets.tolist())), np.uint64, len(texts)
        )
        first_words = np.searchsorted(starts, offsets)

        parts, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for first in range(0, len(starts) - 1, _WORDS_AT_ONCE):
            edges = starts[first : first + _WORDS_AT_ONCE + 1]
            words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
            text = np.searchsorted(offsets, edges[:-1], "right") - 1
            keys = _word_keys(seeds[text], np.arange(first, first + len(text)) - first_words[text])
            pool, lengths, at = self._cut_words(words.dictionary, words.indices.to_numpy(), keys)
            begin, count = np.cumsum(lengths) - lengths, lengths[at]
            for part in range(0, len(at), _COPIED_AT_ONCE):
                parts.append(pool[_ranges(begin[at[part : part + _COPIED_AT_ONCE]], count[part : part + _COPIED_AT_ONCE])])
            counts.append(count)
        total = np.cumsum(np.concatenate(counts))
        return pa.ListArray.from_arrays(total[np.searchsorted(starts, offsets)].astype(np.int32), np.concatenate(parts))


def decoded_texts(lists: pa.Array, surfaces: tuple[bytes, ...]) -> pa.Array:
    """Texts of lists of piece numbers, without the space that encoding puts before a text.

    Bytes that are no UTF-8, which encoding never gives, become replacement characters.
    """
    ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
    known, first, done = pa.array(surfaces, pa.large_binary()), 0, [pa.array([], pa.string())]
    while first < len(lists):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _PIECES_AT_ONCE, "right")) - 1)
        done.append(_decoded_together(known.take(lists.slice(first, last - first).flatten()), ends[first : last + 1] - ends[first]))
        first = last
    return pa.concat_arrays(done)


def _decoded_together(pieces: pa.Array, ends: np.ndarray) -> pa.Array:
    """Texts from what their pieces stand for; ``ends`` has the place of the first piece and of the end of each text."""
    _, offsets, content = pieces.buffers()
    edges = np.frombuffer(offsets, np.int64)[ends] if len(pieces) else ends
    texts = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(edges.copy()), content or pa.py_buffer(b"")])
    try:
        texts = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([x.as_py().decode("utf-8", "replace") for x in texts], pa.large_string())
    return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts).cast(pa.string())


def encoded(text: Column, vocabulary: PieceVocabulary, seed: int = 0, dropout: float = DROPOUT) -> Column:
    """Piece numbers of each whole text; empty for a null or empty text."""
    encoders: list[Encoder] = []

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary, seed, dropout))
        return encoders[0].encode(texts)

    return encode(text)


def decoded(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """The text that piece numbers stand for; null counts as no pieces."""
    surfaces = vocabulary.surfaces

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return decoded_texts(lists, surfaces)

    return decode(ids)
