"""Fast estimates and review samples.

``approx_vocabulary_counts`` trades exactness for speed with HyperLogLog++
sketches of a few kilobytes each.  The distinct spellings are shuffled once, since
computing a key for every row would cost more than moving them; the distinct keys
then only meet the lookup table and are never counted exactly.
``sample_match_review`` draws a uniform sample of new matches for a person to
check, with a bounded top-k rather than a full sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.operators.vocabulary import nonempty_keys
from lexitag.plans.context import MatchContext

# Relative standard deviation of the sketches.  1.5% (8,192 registers, a
# standard error of about 1.15%) keeps estimates inside a 5% tolerance with a
# margin of about four standard deviations, with half the registers (and
# merge work) that 1% would need.
SKETCH_RSD = 0.015
REVIEW_SAMPLE_SIZE = 1000


def approx_vocabulary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys per source, over all sources, and pending.

    One pass: the distinct spellings of each source are keyed, flagged when
    the lookup table already holds the key (one left join against its
    distinct names), and a single aggregate then fills five sketches,
    one per stage; nulls are ignored by the sketches.
    """
    ctx = MatchContext(spark, folder)
    frames = ctx.source_frames()
    keyed = reduce(
        DataFrame.unionByName,
        [nonempty_keys(df).select(F.lit(name).alias("source"), "strain") for name, df in frames.items()],
    )
    handled = (
        ctx.state().select("strain").where(F.col("strain").isNotNull()).distinct()
        .withColumn("_handled", F.lit(True))
    )
    flagged = keyed.join(handled, "strain", "left")
    stages = list(frames) + ["vocabulary", "pending"]
    sketches = [
        F.approx_count_distinct(F.when(F.col("source") == name, F.col("strain")), SKETCH_RSD).alias(name)
        for name in frames
    ] + [
        F.approx_count_distinct("strain", SKETCH_RSD).alias("vocabulary"),
        F.approx_count_distinct(F.when(F.col("_handled").isNull(), F.col("strain")), SKETCH_RSD).alias(
            "pending"
        ),
    ]
    row = flagged.agg(*sketches)
    rows = F.array(
        *[F.struct(F.lit(n).alias("stage"), F.col(n).cast("double").alias("n_estimate")) for n in stages]
    )
    return row.select(F.explode(rows).alias("r")).select("r.stage", "r.n_estimate")


def sample_match_review(spark: SparkSession, folder: str, size: int = REVIEW_SAMPLE_SIZE) -> DataFrame:
    """A uniform random sample of ``min(size, matches)`` new matches.

    Every match gets an independent random number and the ``size`` smallest
    are kept, which is a uniform draw without replacement.  Spark runs this as
    a top-k per partition, so no task ever holds more than ``size`` rows.
    """
    hits = MatchContext(spark, folder).hits()
    return hits.orderBy(F.rand()).limit(size).select("strain", "master_strain")
