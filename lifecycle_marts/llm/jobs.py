"""The corpus operators applied to whole tables of a source folder.

Each function takes ``(spark, source_dir)`` and returns one row per input row
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.llm import (
    bitsliced_search, exact_dedup, language, licenses, mixing, packing, phrases, quality, sharding, simhash, subword, warc,
)
from lifecycle_marts.sources import read_table
from lifecycle_marts.workspace import new_work_dir


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of them by checksum of the id, none with a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    trees = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.predicted_language(F.col("text"), trees).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def learned_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> quality.QualityModel:
    """Quality as the folder's ``labels`` mark it, learned from documents that are not held out."""
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.learn_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    docs = read_table(spark, source_dir, "documents")
    model = learned_quality(spark, docs, source_dir)
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score"))
    passes = (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", passes)


def shard_documents(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; the shards' row counts are at most one apart and match the mix of sources."""
    placed = sharding.interleaved_shards(read_table(spark, source_dir, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mixture of all sources takes from every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.with_times_taken(docs, mixing.plan_mixture(docs))
    size = mixing.word_count(F.col("text"))
    taken = (size * F.col("mixture.times")).alias("taken")
    return mixed.select("doc_id", size.alias("size"), "mixture.source_size", "mixture.target", taken)


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licences that make up a document or one of its lines."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of all that have its text."""
    docs = read_table(spark, source_dir, "documents")
    digests = docs.select("doc_id", exact_dedup.text_sha256(F.col("text")).alias("text_sha256"))
    found = digests.join(exact_dedup.distinct_texts(docs), "text_sha256")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to a web archive in the work folder and read its records back."""
    folder = new_work_dir(spark, "web-archive")
    warc.write_archive(read_table(spark, source_dir, "pages"), folder)
    return warc.archived_pages(spark, folder)


def link_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it is in."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others: up to five rows for each query."""
    vectors = read_table(spark, source_dir, "embeddings")
    return bitsliced_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), count=5)


def piece_vocabulary(folder: str | None = None) -> subword.PieceVocabulary:
    """The vocabulary ``piece_bpe_32k.model`` in ``folder``, or in the one that TOKENIZER_DIR names."""
    return subword.PieceVocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document under merge-dropout, and whether they decode to its text."""
    docs, vocabulary = read_table(spark, source_dir, "documents"), piece_vocabulary()
    pieces = docs.select("doc_id", "text", subword.encoded(F.col("text"), vocabulary).alias("token_ids"))
    restored = subword.decoded(F.col("token_ids"), vocabulary) == F.coalesce("text", F.lit(""))
    return pieces.select("doc_id", "token_ids", F.size("token_ids").alias("tokens"), restored.alias("restored"))


def mine_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, source_dir, "documents"))


def pack_documents(spark: SparkSession, source_dir: str, room: int = 1024, folder: str | None = None) -> DataFrame:
    """Where each document's tokens go in sequences of ``room`` tokens; ``folder`` or TOKENIZER_DIR has ``byte_bpe_50k.json``."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(read_table(spark, source_dir, "documents"), tokenizer, room, end_token=2)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.packed_pieces(pieces, room)
