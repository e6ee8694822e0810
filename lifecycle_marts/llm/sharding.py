"""Shards that each hold every source in its share of the whole corpus.

The rows of a source are shuffled by a seeded hash and ranked.  A row's rank
divided by the size of its source says where it belongs in the corpus: sorting
all rows by this fraction interleaves the sources in proportion, and cutting the
order into equal pieces gives shards that match the mixture, with row counts at
most one apart.

Both rankings go by buckets: counts of small buckets give every bucket's first
rank, and only the rows of one bucket are sorted together.  A source with most
of the rows is thus spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.workspace import checkpoint_root

BUCKET_BITS = 12
"""Buckets for each ranking, as a power of two."""

ROW_OVERHEAD = 16
"""Bytes that a row takes besides its text."""


def text_crc32(text: Column) -> Column:
    """Unsigned CRC-32 of the text's UTF-8 bytes; null counts as empty."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def _first_ranks(counts: DataFrame, order: str, within: str | None = None) -> DataFrame:
    """Adds ``before``, the rows in the earlier buckets, to rows with a bucket's count ``n``."""
    earlier = (Window.partitionBy(within) if within else Window).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (bytes of text plus ``ROW_OVERHEAD``), text_crc32, shard
    (from 0) and slot (the place in its shard, from 0 without gaps).  Rows
    without a source form a source of their own.  Repeated rows each get a slot;
    rows that agree in id and text may take each other's.  With fewer rows than
    shards, some shards stay empty.
    """
    checkpoint_root(docs.sparkSession)
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    bucket = F.shiftrightunsigned("shuffled", 64 - BUCKET_BITS)
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source")
    places = docs.select("doc_id", source, shuffled.alias("shuffled"), "text").withColumn("bucket", bucket)

    counts = places.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("source")).alias("total")
    firsts = _first_ranks(counts, "bucket", "source").select("source", "bucket", "before", total)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    rows = places.select("doc_id", "source", "bucket", "shuffled", size.alias("size"), text_crc32(F.col("text")).alias("text_crc32"))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("shuffled", "doc_id", "text_crc32", "size")
    rank = F.col("before") + F.row_number().over(in_bucket)
    ranked = rows.join(firsts, ["source", "bucket"]).withColumn("fraction", (rank - 0.5) / F.col("total"))
    # Counted and then numbered; stored, so that the texts are read once and both see the same rows.
    ranked = ranked.select(
        "doc_id", "size", "text_crc32", "source", "fraction", F.floor(F.col("fraction") * (1 << BUCKET_BITS)).alias("piece")
    ).checkpoint()

    pieces = _first_ranks(ranked.groupBy("piece").agg(F.count("*").alias("n")), "piece")
    everything = Window.partitionBy()
    pieces = pieces.select("piece", "before", F.sum("n").over(everything).alias("total"))
    in_piece = Window.partitionBy("piece").orderBy("fraction", "source", "doc_id", "text_crc32", "size")
    # As many rows as there are pieces: at most 2 ** BUCKET_BITS.
    placed = ranked.join(F.broadcast(pieces), "piece").withColumn("place", F.col("before") + F.row_number().over(in_piece) - 1)
    shard = F.expr(f"place * {shards} div total")
    placed = placed.withColumn("shard", shard)
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot")
    )
