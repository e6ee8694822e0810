"""A mixture of sources that meets a word budget for each of them.

Documents have a fixed place on a line, given by a seeded hash of their id.  For
each source, a histogram of words by place shows up to where its budget reaches.
Only the bucket in which the budget ends is split further, a few times over, so
that the cut falls within about one document of the target.  A document is taken
if it lies before its source's cut: nothing is sorted, and a larger budget only
ever adds documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifecycle_marts.operators.joins import checked_join
from lifecycle_marts.workspace import checkpoint_root

BUCKET_BITS = 12
LEVELS = 3
"""Histograms, each inside one bucket of the one before."""

_SOURCE = "_mixture_source"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A key that is never null and differs from every name for rows without a source."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _place(doc_id: Column, seed: int, levels: int) -> Column:
    """The first ``levels`` digits, of ``BUCKET_BITS`` bits each, of the document's place."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - BUCKET_BITS * levels)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_passes: int) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size).

    The sources, by code point and null last, have the ``weights`` in turn, again
    and again.  Together they get ``share`` times all words.  A source stops at
    ``most_passes`` times its size, and what it leaves goes to the others by
    weight: all that do not stop get the same number of words for each unit of
    weight, the highest that the budget allows.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn % len(weights)])
    limit = F.col("source_size") * float(most_passes)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    budget = F.sum("source_size").over(Window.partitionBy()) * share
    level = (budget - stopped) / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighted.withColumn("level", level)
    target = F.least(limit, F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return leveled.withColumn("target", F.greatest(target, F.lit(0.0))).drop("weight", "level")


def plan_mixture(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_passes: int = 2, seed: int = 0
) -> DataFrame:
    """For each source of ``docs`` (doc_id, text, source): its target, its full passes and its cut.

    A document is taken ``passes`` times, and once more if its place lies before ``cut``.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", _source_key(F.col("source")).alias(_SOURCE), word_count(F.col("text")).alias("size")).checkpoint()
    sources = sized.groupBy(_SOURCE, "source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sources, weights, share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("passes", passes.cast("long"))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    plan = plan.withColumn("rest", rest).withColumn("cut", F.lit(0).cast("long")).drop("source").checkpoint()

    for level in range(1, LEVELS + 1):
        place = _place(F.col("doc_id"), seed, level)
        inside = checked_join(sized.select("doc_id", _SOURCE, "size"), plan.select(_SOURCE, "cut"), _SOURCE)
        inside = inside.where(F.shiftright(place, BUCKET_BITS) == F.col("cut"))
        words = inside.groupBy(_SOURCE, place.alias("bucket")).agg(F.sum("size").alias("words"))
        up_to = F.sum("words").over(Window.partitionBy(_SOURCE).orderBy("bucket"))
        filled = words.withColumn("up_to", up_to).join(plan.select(_SOURCE, "rest"), _SOURCE)
        # The buckets that fit whole; the next one holds the cut. In the last round it goes to the nearer side.
        room = F.col("rest") + (F.col("words") / 2 if level == LEVELS else 0)
        fits = (F.col("rest") > 0) & (F.col("up_to") <= room)
        ends = filled.groupBy(_SOURCE).agg(
            F.min(F.when(~fits, F.col("bucket"))).alias("next"),
            F.coalesce(F.max(F.when(fits, F.col("up_to"))), F.lit(0)).alias("used"),
        )
        past_all = F.shiftleft(F.col("cut") + 1, BUCKET_BITS)
        plan = plan.join(ends, _SOURCE, "left").select(
            _SOURCE, "source_size", "target", "passes",
            (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
            F.coalesce("next", past_all).alias("cut"),
        ).checkpoint()
    return plan.drop("rest")


def with_times_taken(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with the struct ``mixture``: source_size, target and times (how often the row is taken).

    A column of that name is replaced.
    """
    keyed = docs.drop("mixture").withColumn(_SOURCE, _source_key(F.col("source")))
    more = (_place(F.col("doc_id"), seed, LEVELS) < F.col("mixture.cut")).cast("long")
    packed = plan.select(_SOURCE, F.struct("source_size", "target", "passes", "cut").alias("mixture"))
    times = (F.col("mixture.passes") + more).alias("times")
    return checked_join(keyed, packed, _SOURCE).drop(_SOURCE).withColumn(
        "mixture", F.struct("mixture.source_size", "mixture.target", times)
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mixture takes them: some rows not at all, some repeated; ``options`` as in ``plan_mixture``."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    taken = with_times_taken(rows, plan_mixture(docs, **options), options.get("seed", 0)).where("mixture.times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "mixture.times"))).select("row.*")
