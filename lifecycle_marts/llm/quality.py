"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

Every whole text becomes a vector of term frequencies.  Terms are hashed words,
pairs and triples of neighbouring character classes (which show shouting, symbol
noise and tables), and words that repeat one of the two before them.  A singular
value decomposition of a bounded sample of labelled texts gives the latent
space; the labelled vectors are broadcast, and each text is compared with all of
them in blocks.  The labels of the nearest ones, weighted by cosine similarity,
are its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecycle_marts.llm.textblocks import blocks, text_bytes

SAMPLE_DOCUMENTS = 4_000
"""Labelled texts learned from, about; all of them where there are fewer."""

DIMENSIONS = 64
NEIGHBOURS = 10
KEEP_SCORE = 0.7
"""Texts with at least this score count as good."""

_CLASSES, _WORDS = 16, 1024
_GROUPS = ((0, _CLASSES**3), (_CLASSES**3, _CLASSES**3 + _WORDS), (_CLASSES**3 + _WORDS, _CLASSES**3 + _WORDS + 2))
"""Terms by kind: triples of character classes, hashed words, and words new or repeated."""
_TERMS = _GROUPS[-1][1]
_BLOCK_BYTES, _BLOCK_ROWS = 1 << 20, 1_000


def _byte_classes() -> np.ndarray:
    """Class of each byte: letters, digits, white space, kinds of marks, and the rest of UTF-8."""
    marks = (".", ",;:", "!?", "'\"", "()[]{}<>", "|", "-_/\\", "#*=+~^", "$%&@`")
    groups = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", *marks)
    classes = np.full(256, len(groups), np.int64)
    for number, group in enumerate(groups):
        classes[list(group.encode())] = number
    return classes


_CLASS_OF = _byte_classes()
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _word_hashes(part: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each word of ``part`` from its bytes and their places; ``first`` has where the words begin."""
    begin = np.zeros(len(part), np.int64)
    begin[first] = first
    place = (np.arange(len(part)) - np.maximum.accumulate(begin)).astype(np.uint64)
    mixed = (part.astype(np.uint64) + (place << np.uint64(8)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed[_IS_SPACE[part]] = 0
    return np.add.reduceat(mixed, first) if len(first) else mixed[:0]


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each term occurs in each text; a text counts whole, however long."""
    data, offsets = text_bytes(texts)
    counts = np.zeros((len(texts), _TERMS), np.float32)
    for block in blocks(offsets, _BLOCK_BYTES):
        part = data[block.start : block.stop]
        row = np.repeat(np.arange(len(block.rows)), np.diff(np.append(block.begins, len(part))))
        shapes = _CLASS_OF[part]
        classes = shapes.copy()
        shapes[1:] += _CLASSES * classes[:-1]
        shapes[2:] += _CLASSES**2 * classes[:-2]

        space, edge = _IS_SPACE[part], np.zeros(len(part), bool)
        edge[block.begins] = True
        first = np.flatnonzero(~space & (edge | np.append(True, space[:-1])))
        word, word_row = _word_hashes(part, first), row[first]
        repeated = np.zeros(len(word), bool)
        for back in (1, 2):
            repeated[back:] |= (word[back:] == word[:-back]) & (word_row[back:] == word_row[:-back])
        terms = (shapes, _GROUPS[1][0] + (word >> np.uint64(40)).astype(np.int64) % _WORDS, _GROUPS[2][0] + repeated)
        at = np.concatenate((row, word_row, word_row)) * _TERMS + np.concatenate(terms)
        counts[block.rows] += np.bincount(at, minlength=len(block.rows) * _TERMS).reshape(-1, _TERMS)
    return counts


def term_weights(texts: pa.Array) -> np.ndarray:
    """Square roots of the terms' shares, for each kind of term on its own, so that length has no part."""
    weights = term_counts(texts)
    for start, stop in _GROUPS:
        weights[:, start:stop] /= np.maximum(weights[:, start:stop].sum(axis=1, keepdims=True), 1)
    return np.sqrt(weights, out=weights)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """Labelled texts in the latent space; ``axes`` takes term weights there."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Labels of each text's nearest neighbours, weighted by cosine similarity.

        A text without terms has no neighbours and gets the mean label.  Without
        labelled texts there is nothing against a text, and every score is 1.
        """
        if not len(self.labels):
            return np.ones(len(texts))
        scores, count = [], min(neighbours, len(self.labels))
        for start in range(0, len(texts), _BLOCK_ROWS):
            weights = term_weights(texts.slice(start, _BLOCK_ROWS))
            cosines = _unit(weights @ self.axes) @ self.vectors.T
            nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(float)
            vote = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
            scores.append(np.where(weights.any(axis=1), vote, self.labels.mean()))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def latent_axes(weights: np.ndarray, dimensions: int = DIMENSIONS, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors of ``weights``, by orthogonal iteration."""
    axes = np.random.default_rng(0).standard_normal((weights.shape[1], min(dimensions, *weights.shape)))
    for _ in range(rounds):
        axes, _ = np.linalg.qr(weights.T @ (weights @ axes.astype(np.float32)))
    return axes.astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from the text of ``docs`` (doc_id, text) and the ``labels`` (doc_id, label: 0 or 1) of some of them.

    About ``sample_documents`` labelled texts are used, chosen by a hash of the
    id and read whole; rows with a null id or label, and ids without a text,
    teach nothing.
    """
    labels = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    share = sample_documents / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The chosen labels are few by the sample's bound, so the texts stay where they are.
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")

    @F.arrow_udf("binary")
    def packed(text: pa.Array) -> pa.Array:
        parts = (text.slice(start, _BLOCK_ROWS) for start in range(0, len(text), _BLOCK_ROWS))
        return pa.array([row.tobytes() for part in parts for row in term_weights(part).astype(np.float16)], pa.binary())

    rows = texts.orderBy("doc_id", "label").select("label", packed("text").alias("weights")).toArrow()
    known = rows["label"].to_numpy()
    if not len(known):
        return QualityModel(np.zeros((_TERMS, 0), np.float32), np.zeros((0, 0), np.float32), known)
    weights = np.stack([np.frombuffer(row.as_buffer(), np.float16) for row in rows["weights"]]).astype(np.float32)
    axes = latent_axes(weights)
    return QualityModel(axes, _unit(weights @ axes), known)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of each whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
