"""Follow listings and dictionary entries over time: prices, shelf periods and reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitag.operators.asof import add_last_known
from lexitag.operators.skew import spread_join
from lexitag.plans.context import MatchContext
from lexitag.plans.market import _KEY_SQL, _keyed_spellings, _price
from lexitag.sources.shared_folder import shared_folder
from lexitag.sources.tables import read_table

#: Days without a snapshot after which an entry counts as gone from a store.
LONGEST_GAP = 30

#: Sketches have 2 to this power cells, which gives counts within 1 percent (one
#: standard deviation).
_SKETCH_SIZE = 14


def relisting_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The price of each listing beside the last archived one known when it went up.

    Listings sent again are reduced in the scan tasks first.
    """
    menu = read_table(spark, folder, "retail_menu", ["listing_id", "listed_at", "loaded_at", "unit_price"])
    archive = read_table(spark, folder, "retail_archive", ["listing_id", "snapshot_date", "archived_at", "unit_price"])
    # Of equal times the largest minus price wins; null is smaller than any number.
    newest = F.max(F.struct("loaded_at", (-_price()).alias("minus_price")))
    listed = menu.groupBy("listing_id", "listed_at").agg(newest.alias("newest"))
    old = F.struct("snapshot_date", "archived_at", (-_price()).alias("minus_price")).alias("old")
    priced = archive.where(_price().isNotNull()).select("listing_id", "archived_at", old)
    return add_last_known(listed, priced, "listing_id", "listed_at", "archived_at", "old").select(
        "listing_id",
        "listed_at",
        (-F.col("newest.minus_price")).alias("price"),
        (-F.col("old.minus_price")).alias("old_price"),
        F.col("old.snapshot_date").alias("old_date"),
    )


RELISTING_PRICE_CHANGES_SQL = """
WITH menu AS (
  SELECT listing_id, listed_at, min(CASE WHEN NOT isnan(unit_price) THEN unit_price END) AS price
  FROM retail_menu m
  WHERE loaded_at = (SELECT max(loaded_at) FROM retail_menu n
                     WHERE n.listing_id = m.listing_id AND n.listed_at = m.listed_at)
  GROUP BY ALL),
known AS (
  SELECT m.listing_id, m.listed_at, a.unit_price, a.snapshot_date,
         row_number() OVER (PARTITION BY m.listing_id, m.listed_at
                            ORDER BY a.snapshot_date DESC, a.archived_at DESC, a.unit_price) AS n
  FROM menu m JOIN retail_archive a ON a.listing_id = m.listing_id AND a.archived_at <= m.listed_at
  WHERE NOT isnan(a.unit_price))
SELECT m.*, k.unit_price AS old_price, k.snapshot_date AS old_date
FROM menu m LEFT JOIN known k ON k.listing_id = m.listing_id AND k.listed_at = m.listed_at AND k.n = 1"""


def tagged_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``(store_license, master_strain, snapshot_date, listing_id)`` of the archive, each once.

    The lookup table says which entries a name has.  Rows of a popular name are
    shared out over several tasks.  Repeated rows go last: nearly all rows differ, so
    looking for repeats while reading would fill the memory of a task and save nothing.
    """
    archive = read_table(spark, folder, "retail_archive", ["store_license", "strain", "snapshot_date", "listing_id"])
    lookup = MatchContext(spark, folder).state().where(F.col("master_strain") != "").distinct()
    tags = _keyed_spellings(archive).join(lookup.withColumnRenamed("strain", "key"), "key").drop("key")
    rows = spread_join(archive, tags, "strain")
    return rows.select("store_license", "master_strain", "snapshot_date", "listing_id").distinct()


def strain_shelf_periods(spark: SparkSession, folder: str) -> DataFrame:
    """In which periods each store carried each entry, and how long it was gone before.

    A period ends when more than ``LONGEST_GAP`` days pass without a snapshot.  Only
    distinct days are put in order, so no group is longer than the calendar.
    """
    rows = tagged_archive(spark, folder).where("store_license IS NOT NULL AND snapshot_date IS NOT NULL")
    # The count and the filter keep the rows below the same, so Spark computes them once for both uses.
    days = rows.groupBy("store_license", "master_strain", "snapshot_date").agg(F.count("listing_id").alias("n"))
    pair = Window.partitionBy("store_license", "master_strain")
    in_order = pair.orderBy("snapshot_date")
    gap = F.datediff("snapshot_date", F.lag("snapshot_date").over(in_order))
    starts = F.when(gap.isNull() | (gap > LONGEST_GAP), F.col("snapshot_date"))
    dated = days.where("n > 0").withColumn("starts", starts)
    dated = dated.withColumn("first_day", F.max("starts").over(in_order)).drop("starts", "n")
    group = ["store_license", "master_strain", "first_day"]
    periods = dated.groupBy(*group).agg(F.max("snapshot_date").alias("last_day"), F.count("*").alias("n_days"))
    before = F.lag("last_day").over(pair.orderBy("first_day"))
    periods = periods.withColumn("days_gone", F.datediff("first_day", before))
    listings = rows.join(dated, ["store_license", "master_strain", "snapshot_date"]).select(*group, "listing_id")
    counted = listings.distinct().groupBy(*group).agg(F.count("*").alias("n_listings"))
    return periods.join(counted, group).select(*group, "last_day", "n_days", "n_listings", "days_gone")


_TAGGED_SQL = f"""
WITH lookup AS (SELECT DISTINCT strain, master_strain FROM strain_matches WHERE master_strain <> '' AND strain <> ''),
tagged AS (
  SELECT DISTINCT store_license, master_strain, snapshot_date, listing_id
  FROM retail_archive r JOIN lookup l ON l.strain = {_KEY_SQL.format(c='r.strain')})"""

STRAIN_SHELF_PERIODS_SQL = _TAGGED_SQL + f""",
days AS (SELECT DISTINCT store_license, master_strain, snapshot_date FROM tagged),
marked AS (
  SELECT *, coalesce(snapshot_date - lag(snapshot_date) OVER w > {LONGEST_GAP}, true) AS starts
  FROM days WINDOW w AS (PARTITION BY store_license, master_strain ORDER BY snapshot_date)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY store_license, master_strain ORDER BY snapshot_date) AS number
  FROM marked),
periods AS (
  SELECT store_license, master_strain, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
         count(DISTINCT snapshot_date) AS n_days, count(DISTINCT listing_id) AS n_listings
  FROM numbered JOIN tagged USING (store_license, master_strain, snapshot_date)
  GROUP BY store_license, master_strain, number)
SELECT *, first_day - lag(last_day) OVER (PARTITION BY store_license, master_strain ORDER BY first_day) AS days_gone
FROM periods"""


def monthly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """A summary of each entry and month: sketches of its stores and of its listings.

    Months in which the archive has rows, but none of an entry, stand there once
    with a null entry.
    """
    month = F.trunc("snapshot_date", "month").alias("month")
    sketches = [F.hll_sketch_agg(c, F.lit(_SKETCH_SIZE)).alias(c) for c in ("store_license", "listing_id")]
    tagged = tagged_archive(spark, folder).groupBy("master_strain", month).agg(*sketches)
    months = read_table(spark, folder, "retail_archive", ["snapshot_date"]).select(month).distinct()
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in tagged.dtypes if name != "month"]
    return tagged.unionByName(months.select("month", *empty))


def reach_between(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Stores and listings of each entry over a range of months, from stored summaries."""
    chosen = summaries.where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    return chosen.where(F.col("master_strain").isNotNull()).groupBy("master_strain").agg(*_merged())


def _merged() -> list:
    names = {"store_license": "n_stores", "listing_id": "n_listings"}
    return [F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(n) for c, n in names.items()]


def trailing_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The reach of each entry in the ``months`` that end with each month of the archive."""
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    counted = (
        summaries.where(F.col("master_strain").isNotNull())
        .withColumn("month", ends)
        .groupBy("master_strain", "month")
        .agg(*_merged())
    )
    known = summaries.where(F.col("master_strain").isNull()).select("month")
    return counted.join(known, "month", "left_semi").select("master_strain", "month", "n_stores", "n_listings")


def strain_trailing_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How many stores and listings carried each entry in the last twelve months.

    The monthly summaries are stored first, and the report reads only those.
    """
    path = f"{shared_folder(spark)}/monthly-reach-{uuid.uuid4().hex}"
    monthly_reach(spark, folder).write.parquet(path)
    return trailing_reach(spark.read.parquet(path))
