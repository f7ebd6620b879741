"""What the matches are for: offers of a product, and prices of a strain over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitag.operators.containment import containment_join
from lexitag.operators.skew import spread_join
from lexitag.operators.vocabulary import count_spellings, key_of_counted
from lexitag.plans.context import MatchContext
from lexitag.sources.schemas import SCHEMAS
from lexitag.sources.tables import read_table

_KEY_SQL = "regexp_replace(lower({c}), '[^a-zA-Z0-9]', '', 'g')"


def _keyed_spellings(raw: DataFrame) -> DataFrame:
    """``(strain, key)`` for every different spelling with a key."""
    counted = count_spellings(raw.select("strain").where(F.col("strain").isNotNull()))
    return counted.select("strain", key_of_counted().alias("key")).where(F.col("key") != "")


def _price() -> Column:
    return F.when(~F.isnan("unit_price"), F.col("unit_price"))


def current_listings(menu: DataFrame) -> DataFrame:
    """The latest rows of each listing with their lowest price; all rows of a tie.

    Rows sent again are reduced in the scan tasks first, to the latest time
    and the lowest price at that time for each spelling and store.
    """
    latest = F.max(F.struct("loaded_at", (-_price()).alias("minus_price")))
    reduced = menu.groupBy("listing_id", "store_license", "strain").agg(latest.alias("latest"))
    newest = F.max("latest.loaded_at").over(Window.partitionBy("listing_id"))
    current = reduced.withColumn("newest", newest).where(F.col("latest.loaded_at") == F.col("newest"))
    return current.select("listing_id", "store_license", "strain", (-F.col("latest.minus_price")).alias("price"))


def product_retail_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, stores and lowest price of the strain of every catalogue product.

    A listing offers a product if both names contain the same set of
    dictionary entries.  Products whose name contains none are left out.
    """
    ctx = MatchContext(spark, folder)
    products = read_table(spark, folder, "product_catalog", ["product_id", "strain"])
    menu = read_table(
        spark, folder, "retail_menu", ["listing_id", "store_license", "strain", "unit_price", "loaded_at"]
    )
    spellings = _keyed_spellings(products.select("strain").unionByName(menu.select("strain")))
    entries = ctx.masters().where(F.col("master_strain") != "").distinct()
    sets = (
        containment_join(spellings.select(F.col("key").alias("strain")).distinct(), entries)
        .groupBy(F.col("strain").alias("key"))
        .agg(F.array_sort(F.collect_set("master_strain")).alias("masters"))
    )
    sets = spellings.join(sets, "key").select("strain", "masters").checkpoint()
    offers = (
        spread_join(current_listings(menu), sets, "strain")
        .groupBy("masters")
        .agg(
            F.count_distinct("listing_id").alias("n_listings"),
            F.count_distinct("store_license").alias("n_stores"),
            F.min("price").alias("lowest_price"),
        )
    )
    by_spelling = sets.join(offers, "masters", "left").drop("masters").fillna(0, ["n_listings", "n_stores"])
    return spread_join(products, by_spelling, "strain").select("product_id", "n_listings", "n_stores", "lowest_price")


PRODUCT_RETAIL_OFFERS_SQL = f"""
WITH entries AS (SELECT DISTINCT strain AS e FROM master_strains WHERE strain <> ''),
keys AS (
  SELECT DISTINCT {_KEY_SQL.format(c='strain')} AS key
  FROM (SELECT strain FROM product_catalog UNION SELECT strain FROM retail_menu)),
sets AS (SELECT key, list(e ORDER BY e) AS masters FROM keys JOIN entries ON contains(key, e) GROUP BY key),
newest AS (SELECT *, max(loaded_at) OVER (PARTITION BY listing_id) AS newest FROM retail_menu),
listings AS (
  SELECT n.*, s.masters FROM newest n JOIN sets s ON s.key = {_KEY_SQL.format(c='n.strain')}
  WHERE loaded_at = newest),
offers AS (
  SELECT masters, count(DISTINCT listing_id) AS n_listings, count(DISTINCT store_license) AS n_stores,
         min(unit_price) FILTER (NOT isnan(unit_price)) AS lowest_price
  FROM listings GROUP BY masters)
SELECT p.product_id, coalesce(n_listings, 0), coalesce(n_stores, 0), lowest_price
FROM product_catalog p JOIN sets s ON s.key = {_KEY_SQL.format(c='p.strain')}
LEFT JOIN offers o ON o.masters = s.masters"""


def master_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, stores and median price of every entry by category and month.

    Archive rows find their entries in the lookup table.  Rows archived more
    than once count once.  They are dealt out before repeats are looked for: nearly
    all rows differ, so doing that while reading would fill the memory of a task.
    """
    archive = read_table(spark, folder, "retail_archive", SCHEMAS["retail_archive"].names)
    lookup = MatchContext(spark, folder).state().where(F.col("master_strain") != "").distinct()
    tags = _keyed_spellings(archive).join(lookup.withColumnRenamed("strain", "key"), "key").drop("key")
    rows = spread_join(archive.repartition("listing_id", "snapshot_date").distinct(), tags, "strain")
    return rows.groupBy("master_strain", "category", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct("store_license").alias("n_stores"),
        F.median(_price()).alias("median_price"),
    )


MASTER_PRICE_HISTORY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM retail_archive),
lookup AS (SELECT DISTINCT strain, master_strain FROM strain_matches WHERE master_strain <> '')
SELECT master_strain, category, CAST(date_trunc('month', snapshot_date) AS DATE) AS month,
       count(DISTINCT listing_id), count(DISTINCT store_license),
       median(unit_price) FILTER (NOT isnan(unit_price))
FROM rows r JOIN lookup l ON l.strain = {_KEY_SQL.format(c='r.strain')} AND l.strain <> ''
GROUP BY ALL"""
