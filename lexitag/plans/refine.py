"""Improve what the plain match returns: drop fragments, suggest near misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitag.functions.normalize import name_key
from lexitag.operators.containment import containment_join
from lexitag.operators.skew import spread_join
from lexitag.plans.context import MatchContext
from lexitag.plans.stages import MATCH_STAGES_SQL
from lexitag.sources.tables import read_table

#: Shorter entries resemble too many names by chance to be suggested.
LEAST_SUGGESTED = 8


def most_specific_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of each name that stand somewhere outside all longer ones."""
    ctx = MatchContext(spark, folder)
    return specific_entries(ctx.vocabulary(), ctx.masters())


def specific_entries(names: DataFrame, masters: DataFrame) -> DataFrame:
    """The entries of distinct names, without those that only stand inside longer ones.

    An occurrence is covered if one that starts no later ends no earlier.  In
    order of start, longest first, that is a running maximum of the ends.
    Names without any entry get one row with ''.
    """
    entries = masters.where(F.col("master_strain") != "").distinct()
    pairs = containment_join(names, entries, how="left")
    name, entry = F.col("strain"), F.col("master_strain")
    size = F.length(entry)
    starts = F.when(size == 0, F.array(F.lit(1))).otherwise(
        F.filter(F.sequence(F.lit(1), F.length(name) - size + 1), lambda i: F.substring(name, i, size) == entry)
    )
    placed = pairs.select(name, entry, F.explode(starts).alias("start")).withColumn("end", F.col("start") + size)
    before = Window.partitionBy("strain").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    reached = placed.withColumn("reached", F.max("end").over(before))
    free = reached.where(F.col("reached").isNull() | (F.col("reached") < F.col("end")))
    return free.select("strain", "master_strain").distinct()


MOST_SPECIFIC_MATCHES_SQL = MATCH_STAGES_SQL + """,
entries AS (SELECT DISTINCT master_strain FROM master WHERE master_strain <> ''),
found AS (SELECT v.strain, e.master_strain FROM vocab v JOIN entries e ON contains(v.strain, e.master_strain)),
placed AS (
  SELECT strain, master_strain, s, s + length(master_strain) AS t FROM (
    SELECT *, unnest(range(1, length(strain) + 1)) AS s FROM found)
  WHERE substring(strain, s, length(master_strain)) = master_strain)
SELECT DISTINCT strain, master_strain FROM placed o WHERE NOT EXISTS (
  SELECT 1 FROM placed p WHERE p.strain = o.strain AND p.s <= o.s AND p.t >= o.t AND p.t - p.s > o.t - o.s)
UNION ALL SELECT strain, '' FROM vocab v WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.strain = v.strain)"""


def _one_edit_away(name: Column, entry: Column) -> Column:
    """Whether some part of ``name`` becomes ``entry`` by one edit."""

    def at_size(more: int) -> Column:
        size = F.length(entry) + F.lit(more)
        starts = F.sequence(F.lit(1), F.length(name) - size + 1)
        near = F.exists(starts, lambda i: F.levenshtein(F.substring(name, i, size), entry, 1) == 1)
        return F.when(F.length(name) >= size, near).otherwise(F.lit(False))

    return at_size(-1) | at_size(0) | at_size(1)


def near_miss_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that one character kept from matching an unmatched pending key.

    One edit leaves one half of an entry as it was, so keys are first matched
    with halves of entries, and only those pairs are compared in full.
    """
    ctx = MatchContext(spark, folder)
    unmatched = containment_join(ctx.pending(), ctx.masters(), how="left", no_match=None)
    unmatched = unmatched.where(F.col("master_strain").isNull()).select("strain")
    entry = F.col("master_strain")
    middle = F.floor(F.length(entry) / 2).cast("int")
    halves = F.array(F.substring(entry, F.lit(1), middle), F.substring(entry, middle + 1, F.length(entry)))
    entries = ctx.masters().where(F.length(entry) >= LEAST_SUGGESTED).distinct()
    entries = entries.select(entry, F.explode(F.array_distinct(halves)).alias("half"))
    pairs = containment_join(unmatched, entries.select("half").distinct(), master_col="half")
    candidates = spread_join(pairs, entries, "half").select("strain", "master_strain").distinct()
    return candidates.where(_one_edit_away(F.col("strain"), entry))


_LITERAL = r"regexp_replace({}, '([%_\\])', '\\\1', 'g')"
_HEAD, _TAIL, _REST = (
    _LITERAL.format(part) for part in ("substring(e, 1, i)", "substring(e, i + 1)", "substring(e, i + 2)")
)
NEAR_MISS_SUGGESTIONS_SQL = MATCH_STAGES_SQL + rf""",
entries AS (SELECT DISTINCT master_strain AS e FROM master WHERE length(master_strain) >= {LEAST_SUGGESTED}),
places AS (SELECT e, unnest(range(0, length(e) + 1)) AS i FROM entries),
patterns AS (
  SELECT e, '%' || {_HEAD} || '_' || {_TAIL} || '%' AS pattern FROM places
  UNION SELECT e, '%' || {_HEAD} || '_' || {_REST} || '%' FROM places WHERE i < length(e)
  UNION SELECT e, '%' || {_HEAD} || {_REST} || '%' FROM places WHERE i < length(e))
SELECT DISTINCT m.strain, p.e AS master_strain FROM misses m JOIN patterns p ON m.strain LIKE p.pattern ESCAPE '\'"""


def recover_product_strains(spark: SparkSession, folder: str) -> DataFrame:
    """The entries that the display names of products without a usable strain hold.

    The brand in front of a display name is left out, as brands can contain
    entries.  A product whose display name holds none gets one row with ''.
    """
    products = read_table(spark, folder, "product_catalog", ["product_id", "brand", "strain", "product_name"])
    nameless = products.where(F.coalesce(name_key("strain"), F.lit("")) == "")
    title, brand = F.coalesce(name_key("product_name"), F.lit("")), F.coalesce(name_key("brand"), F.lit(""))
    keyed = nameless.select("product_id", title.alias("title"), brand.alias("brand"))
    rest = F.when(F.startswith("title", "brand"), F.substring("title", F.length("brand") + 1, F.length("title")))
    titled = keyed.select("product_id", F.coalesce(rest, "title").alias("strain"))
    found = specific_entries(titled.select("strain").distinct(), MatchContext(spark, folder).masters())
    return spread_join(titled, found, "strain").select("product_id", "master_strain")


RECOVER_PRODUCT_STRAINS_SQL = """
WITH keyed AS (
  SELECT product_id, regexp_replace(lower(product_name), '[^a-zA-Z0-9]', '', 'g') AS title,
         regexp_replace(lower(brand), '[^a-zA-Z0-9]', '', 'g') AS brand
  FROM product_catalog WHERE coalesce(regexp_replace(lower(strain), '[^a-zA-Z0-9]', '', 'g'), '') = ''),
titled AS (
  SELECT product_id, CASE WHEN starts_with(title, brand) THEN substring(title, length(brand) + 1) ELSE title END AS title
  FROM keyed),
entries AS (SELECT DISTINCT strain AS master_strain FROM master_strains WHERE strain <> ''),
placed AS (
  SELECT product_id, master_strain, s, s + length(master_strain) AS t FROM (
    SELECT *, unnest(range(1, length(title) + 1)) AS s FROM titled JOIN entries ON contains(title, master_strain))
  WHERE substring(title, s, length(master_strain)) = master_strain)
SELECT DISTINCT product_id, master_strain FROM placed o WHERE NOT EXISTS (
  SELECT 1 FROM placed p WHERE p.product_id = o.product_id AND p.s <= o.s AND p.t >= o.t AND p.t - p.s > o.t - o.s)
UNION ALL SELECT product_id, '' FROM titled WHERE product_id NOT IN (SELECT product_id FROM placed)"""
