"""Turn raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that it
keeps; ``run`` writes every stage's result as a table in the shared checkpoint
folder and reads it again for the next one, so that a lost executor never sends
the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecycle_marts.llm import exact_dedup, jobs, mixing, quality, simhash, subword
from lifecycle_marts.sources import read_table
from lifecycle_marts.workspace import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.quality_score(F.col("text"), jobs.learned_quality(spark, docs, source_dir))
    return docs.where(score >= quality.KEEP_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each group with similar fingerprints."""
    return simhash.without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out until every source has its share of the words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' pieces in place of their text, and whether they decode to it."""
    vocabulary = jobs.piece_vocabulary()
    pieces = docs.select("doc_id", "lang", "source", "text", subword.encoded(F.col("text"), vocabulary).alias("token_ids"))
    restored = subword.decoded(F.col("token_ids"), vocabulary) == F.coalesce("text", F.lit(""))
    return pieces.select("doc_id", "lang", "source", "token_ids", restored.alias("restored"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_by_source),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, one after the other, on the ``documents`` of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
