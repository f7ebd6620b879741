"""Curation and validation reports over the sources, dictionary and lookup table.

These answer the questions a data team asks around the matching job: which
raw names get dropped, which keys collapse many spellings, which dictionary
entries can never match or are never used, which lookup rows break the
table's rules, and how the incrementally kept table drifts from a rebuild.
Each function takes a Spark session and the folder of named tables; SQL
stating the same result (DuckDB dialect) sits next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.functions.normalize import name_key
from lexitag.operators.containment import containment_join, master_names
from lexitag.operators.skew import spread_join
from lexitag.operators.state import pending_names
from lexitag.operators.vocabulary import count_spellings, key_of_counted
from lexitag.plans.context import MatchContext
from lexitag.plans.stages import MATCH_STAGES_SQL
from lexitag.sources.tables import read_table

_KEY_SQL = "regexp_replace(lower({c}), '[^a-zA-Z0-9]', '', 'g')"


def dropped_raw_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names the match drops silently: null, or a key of ''.

    One row per source and dropped value with the number of rows holding it.
    """
    spellings = MatchContext(spark, folder).spelling_counts()
    dropped = spellings.where(F.col("strain").isNull() | (F.col("key") == ""))
    return dropped.select("source", "strain", "n_rows")


DROPPED_RAW_NAMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, strain, count(*) AS n_rows FROM {t} "
    f"WHERE strain IS NULL OR {_KEY_SQL.format(c='strain')} = '' GROUP BY strain"
    for t in ("retail_menu", "retail_archive", "product_catalog")
)


def name_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that at least two distinct raw spellings collapse into.

    Rows are first counted per raw spelling and source, then per spelling
    over all sources, then per key.
    """
    spellings = MatchContext(spark, folder).spelling_counts()
    kept = spellings.where(F.col("strain").isNotNull() & (F.col("key") != ""))
    per_spelling = kept.groupBy("strain", "key").agg(F.sum("n_rows").alias("n"))
    per_key = per_spelling.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("n").cast("bigint").alias("n_rows")
    )
    return per_key.where(F.col("n_spellings") >= 2)


NAME_SPELLING_VARIANTS_SQL = f"""
WITH rows AS (
  SELECT strain FROM retail_menu UNION ALL SELECT strain FROM retail_archive
  UNION ALL SELECT strain FROM product_catalog),
keyed AS (SELECT strain, {_KEY_SQL.format(c='strain')} AS key FROM rows WHERE strain IS NOT NULL)
SELECT key, count(DISTINCT strain) AS n_spellings, count(*) AS n_rows
FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT strain) >= 2"""


def unmatchable_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary rows that can never match a key, or that match every key."""
    masters = read_table(spark, folder, "master_strains", ["master_id", "strain"])
    reason = (
        F.when(F.col("strain").isNull(), "null")
        .when(F.col("strain") == "", "empty")
        .when(F.col("strain") != name_key("strain"), "not_normalised")
    )
    return masters.withColumn("reason", reason).where(F.col("reason").isNotNull())


UNMATCHABLE_MASTERS_SQL = f"""
SELECT master_id, strain, reason FROM (
  SELECT master_id, strain, CASE
    WHEN strain IS NULL THEN 'null'
    WHEN strain = '' THEN 'empty'
    WHEN strain <> {_KEY_SQL.format(c='strain')} THEN 'not_normalised' END AS reason
  FROM master_strains) WHERE reason IS NOT NULL"""


def duplicate_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary names listed more than once, compared exactly."""
    masters = read_table(spark, folder, "master_strains", ["master_id", "strain"])
    grouped = masters.where(F.col("strain").isNotNull()).groupBy("strain").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("master_id").alias("first_master_id")
    )
    return grouped.where(F.col("n_rows") >= 2)


DUPLICATE_MASTERS_SQL = """
SELECT strain, count(*) AS n_rows, min(master_id) AS first_master_id
FROM master_strains WHERE strain IS NOT NULL GROUP BY strain HAVING count(*) >= 2"""


def _distinct_entries(masters: DataFrame) -> DataFrame:
    return masters.where(F.col("master_strain").isNotNull()).distinct()


def unused_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary rows that no key of the vocabulary contains."""
    ctx = MatchContext(spark, folder)
    rows = ctx.master_rows(["master_id", "strain"]).where(F.col("strain").isNotNull())
    used = containment_join(ctx.vocabulary(), _distinct_entries(ctx.masters()))
    used_names = used.select(F.col("master_strain").alias("strain")).distinct()
    return rows.join(used_names, "strain", "left_anti").select("master_id", "strain")


UNUSED_MASTERS_SQL = MATCH_STAGES_SQL + """
SELECT master_id, strain FROM master_strains m
WHERE strain IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab v WHERE contains(v.strain, m.strain))"""


def master_containment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of distinct dictionary names where one contains the other."""
    entries = _distinct_entries(
        master_names(read_table(spark, folder, "master_strains", ["strain"]))
    ).where(F.col("master_strain") != "")
    outer = entries.select(F.col("master_strain").alias("outer"))
    pairs = containment_join(outer, entries, name_col="outer", master_col="master_strain")
    return pairs.where(F.col("outer") != F.col("master_strain")).select(
        F.col("master_strain").alias("inner"), "outer"
    )


MASTER_CONTAINMENT_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT strain FROM master_strains WHERE strain IS NOT NULL AND strain <> '')
SELECT i.strain AS inner, o.strain AS outer FROM e i JOIN e o
  ON contains(o.strain, i.strain) AND i.strain <> o.strain"""


def containment_join_normalized_master(spark: SparkSession, folder: str) -> DataFrame:
    """Pending keys matched against normalised dictionary keys, misses as ''."""
    ctx = MatchContext(spark, folder)
    master_keys = (
        ctx.master_rows()
        .where(F.col("strain").isNotNull())
        .select(name_key("strain").alias("master_strain"))
        .where(F.col("master_strain") != "")
        .distinct()
    )
    return containment_join(ctx.pending(), master_keys, how="left")


CONTAINMENT_JOIN_NORMALIZED_MASTER_SQL = MATCH_STAGES_SQL + f""",
mkeys AS (
  SELECT DISTINCT {_KEY_SQL.format(c='strain')} AS master_strain FROM master_strains
  WHERE strain IS NOT NULL AND {_KEY_SQL.format(c='strain')} <> '')
SELECT p.strain, coalesce(k.master_strain, '') AS master_strain
FROM pending p LEFT JOIN mkeys k ON contains(p.strain, k.master_strain)"""


def stale_state_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup names that no source offers any more, with their row counts."""
    ctx = MatchContext(spark, folder)
    names = ctx.state().where(F.col("strain").isNotNull()).groupBy("strain").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return names.join(ctx.vocabulary(), "strain", "left_anti")


STALE_STATE_KEYS_SQL = MATCH_STAGES_SQL + """
SELECT strain, count(*) AS n_rows FROM strain_matches s
WHERE strain IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v.strain = s.strain)
GROUP BY strain"""


def rematch_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that lookup names contain but their lookup rows lack.

    These are the matches a rerun would add, for example for entries added to
    the dictionary after the name was first matched.
    """
    ctx = MatchContext(spark, folder)
    state = ctx.state()
    names = state.select("strain").where(F.col("strain").isNotNull()).distinct()
    entries = (
        ctx.master_rows(["strain", "added_at"])
        .where(F.col("strain").isNotNull() & (F.col("strain") != ""))
        .groupBy(F.col("strain").alias("master_strain"))
        .agg(F.min("added_at").alias("master_added_at"))
    )
    found = containment_join(names, entries.select("master_strain"))
    recorded = state.select("strain", "master_strain").where(F.col("master_strain").isNotNull())
    missing = found.join(recorded, ["strain", "master_strain"], "left_anti")
    return missing.join(entries, "master_strain").select("strain", "master_strain", "master_added_at")


REMATCH_CANDIDATES_SQL = """
WITH names AS (SELECT DISTINCT strain FROM strain_matches WHERE strain IS NOT NULL),
entries AS (
  SELECT strain AS master_strain, min(added_at) AS master_added_at FROM master_strains
  WHERE strain IS NOT NULL AND strain <> '' GROUP BY strain)
SELECT n.strain, e.master_strain, e.master_added_at
FROM names n JOIN entries e ON contains(n.strain, e.master_strain)
WHERE NOT EXISTS (
  SELECT 1 FROM strain_matches s WHERE s.strain = n.strain AND s.master_strain = e.master_strain)"""


def repair_erased_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh matches for lookup names whose every row lost its entry (null)."""
    ctx = MatchContext(spark, folder)
    erased = (
        ctx.state()
        .where(F.col("strain").isNotNull())
        .groupBy("strain")
        .agg(F.count("master_strain").alias("n_entries"))
        .where(F.col("n_entries") == 0)
        .select("strain")
    )
    return ctx.delta(erased)


REPAIR_ERASED_MATCHES_SQL = """
WITH erased AS (
  SELECT strain FROM strain_matches WHERE strain IS NOT NULL
  GROUP BY strain HAVING count(master_strain) = 0),
hits AS (
  SELECT e.strain, m.strain AS master_strain FROM erased e
  JOIN master_strains m ON contains(e.strain, m.strain))
SELECT * FROM hits
UNION ALL SELECT strain, '' FROM erased e WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.strain = e.strain)"""


def state_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows that break the table's rules, one row per pair and rule.

    Rules: ``null_strain``; ``not_normalised`` (the name is '' or differs from
    its key); ``not_contained`` (a non-empty entry the name does not contain);
    ``mixed_markers`` (a name with two or more distinct entry values, null
    counted, one of them '' or null; every pair of that name is flagged).
    """
    state = MatchContext(spark, folder).state()
    pairs = state.groupBy("strain", "master_strain").agg(F.count(F.lit(1)).alias("n_rows"))
    marker = (F.col("master_strain").isNull() | (F.col("master_strain") == "")).cast("int")
    per_name = pairs.where(F.col("strain").isNotNull()).groupBy("strain").agg(
        F.count(F.lit(1)).alias("n_values"), F.max(marker).alias("has_marker")
    )
    mixed = per_name.where((F.col("n_values") >= 2) & (F.col("has_marker") == 1)).select(
        "strain", F.lit(True).alias("mixed")
    )
    flagged = pairs.join(mixed, "strain", "left")
    strain, master = F.col("strain"), F.col("master_strain")
    rules = F.array(
        F.when(strain.isNull(), F.lit("null_strain")),
        F.when((strain == "") | (strain != name_key(strain)), F.lit("not_normalised")),
        F.when(
            strain.isNotNull() & master.isNotNull() & (master != "") & ~strain.contains(master),
            F.lit("not_contained"),
        ),
        F.when(F.col("mixed"), F.lit("mixed_markers")),
    )
    return flagged.select(
        "strain", "master_strain", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), "n_rows"
    )


STATE_ANOMALIES_SQL = f"""
WITH pairs AS (SELECT strain, master_strain, count(*) AS n_rows FROM strain_matches GROUP BY ALL),
mixed AS (
  SELECT strain FROM pairs WHERE strain IS NOT NULL GROUP BY strain
  HAVING count(*) >= 2 AND max(CASE WHEN master_strain IS NULL OR master_strain = '' THEN 1 ELSE 0 END) = 1)
SELECT strain, master_strain, 'null_strain' AS rule, n_rows FROM pairs WHERE strain IS NULL
UNION ALL SELECT strain, master_strain, 'not_normalised', n_rows FROM pairs
  WHERE strain = '' OR strain <> {_KEY_SQL.format(c='strain')}
UNION ALL SELECT strain, master_strain, 'not_contained', n_rows FROM pairs
  WHERE strain IS NOT NULL AND master_strain IS NOT NULL AND master_strain <> ''
    AND NOT contains(strain, master_strain)
UNION ALL SELECT p.strain, p.master_strain, 'mixed_markers', p.n_rows FROM pairs p
  JOIN mixed m ON p.strain = m.strain"""


def incremental_vs_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose row counts differ between the kept table and a rebuild.

    An incremental run gives names that the table lacks the rebuild's own
    rows, so only names the table already holds can differ and are matched.
    """
    ctx = MatchContext(spark, folder)
    state = ctx.state().select("strain", "master_strain")
    handled = state.select("strain").where(F.col("strain").isNotNull()).distinct()
    rebuild = ctx.delta(ctx.vocabulary().join(handled, "strain", "left_semi"))
    tagged = state.select("*", F.lit(1).alias("i"), F.lit(0).alias("r")).unionByName(
        rebuild.select("strain", "master_strain", F.lit(0).alias("i"), F.lit(1).alias("r"))
    )
    counts = tagged.groupBy("strain", "master_strain").agg(
        F.sum("i").cast("bigint").alias("n_incremental"), F.sum("r").cast("bigint").alias("n_rebuild")
    )
    return counts.where(F.col("n_incremental") != F.col("n_rebuild"))


INCREMENTAL_VS_REBUILD_DIFF_SQL = MATCH_STAGES_SQL + """,
vhits AS (SELECT v.strain, m.master_strain FROM vocab v JOIN master m ON contains(v.strain, m.master_strain)),
rebuild AS (
  SELECT * FROM vhits
  UNION ALL SELECT strain, '' FROM vocab v WHERE NOT EXISTS (SELECT 1 FROM vhits h WHERE h.strain = v.strain)),
incremental AS (SELECT strain, master_strain FROM strain_matches UNION ALL SELECT * FROM delta),
tagged AS (
  SELECT strain, master_strain, 1 AS i, 0 AS r FROM incremental
  UNION ALL SELECT strain, master_strain, 0, 1 FROM rebuild)
SELECT strain, master_strain, sum(i)::BIGINT AS n_incremental, sum(r)::BIGINT AS n_rebuild
FROM tagged GROUP BY strain, master_strain HAVING sum(i) <> sum(r)"""


def misses_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Pending keys that match nothing, with the sources that offer them."""
    ctx = MatchContext(spark, folder)
    keyed = ctx.spelling_counts().where(F.col("strain").isNotNull() & (F.col("key") != ""))
    flags = keyed.groupBy(F.col("key").alias("strain")).agg(
        F.max((F.col("source") == "retail_menu").cast("int")).cast("boolean").alias("in_menu"),
        F.max((F.col("source") == "retail_archive").cast("int")).cast("boolean").alias("in_archive"),
        F.max((F.col("source") == "product_catalog").cast("int")).cast("boolean").alias("in_catalog"),
    )
    pending = pending_names(flags.select("strain"), ctx.state())
    misses = pending.join(ctx.hits(pending).select("strain"), "strain", "left_anti")
    return misses.join(flags, "strain")


MISSES_BY_SOURCE_SQL = MATCH_STAGES_SQL + f""",
keyed AS (
  SELECT 'm' AS src, {_KEY_SQL.format(c='strain')} AS key FROM retail_menu WHERE strain IS NOT NULL
  UNION ALL SELECT 'a', {_KEY_SQL.format(c='strain')} FROM retail_archive WHERE strain IS NOT NULL
  UNION ALL SELECT 'c', {_KEY_SQL.format(c='strain')} FROM product_catalog WHERE strain IS NOT NULL)
SELECT x.strain, bool_or(src = 'm') AS in_menu, bool_or(src = 'a') AS in_archive,
       bool_or(src = 'c') AS in_catalog
FROM misses x JOIN keyed k ON k.key = x.strain GROUP BY x.strain"""


def listing_lookup_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each current listing tagged with the entries the lookup table holds.

    Listings whose key has no lookup row get one row with a null entry and
    ``in_lookup`` false.  Re-sent and corrected listing rows add nothing.
    """
    ctx = MatchContext(spark, folder)
    menu = read_table(spark, folder, "retail_menu", ["listing_id", "strain"])
    listings = (
        count_spellings(menu.where(F.col("strain").isNotNull()), by=("listing_id",))
        .select("listing_id", key_of_counted().alias("key"))
        .where(F.col("key") != "")
        .distinct()
    )
    lookup = (
        ctx.state()
        .where(F.col("strain").isNotNull())
        .select(F.col("strain").alias("key"), "master_strain")
        .distinct()
        .withColumn("in_lookup", F.lit(True))
    )
    tagged = listings.join(lookup, "key", "left")
    return tagged.select(
        "listing_id", "key", "master_strain", F.coalesce("in_lookup", F.lit(False)).alias("in_lookup")
    )


LISTING_LOOKUP_TAGS_SQL = f"""
WITH listings AS (
  SELECT DISTINCT listing_id, {_KEY_SQL.format(c='strain')} AS key FROM retail_menu
  WHERE strain IS NOT NULL AND {_KEY_SQL.format(c='strain')} <> ''),
lookup AS (SELECT DISTINCT strain AS key, master_strain FROM strain_matches WHERE strain IS NOT NULL)
SELECT l.listing_id, l.key, k.master_strain, k.key IS NOT NULL AS in_lookup
FROM listings l LEFT JOIN lookup k ON k.key = l.key"""


def catalog_master_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue product with every distinct entry its key contains.

    Each spelling is keyed once and each key matched once.  The products of a
    popular name are then shared out over several tasks.
    """
    ctx = MatchContext(spark, folder)
    products = read_table(spark, folder, "product_catalog", ["product_id", "strain"])
    spellings = (
        count_spellings(products.where(F.col("strain").isNotNull()))
        .select("strain", key_of_counted().alias("key"))
        .where(F.col("key") != "")
    )
    keys = spellings.select(F.col("key").alias("strain")).distinct()
    tags = containment_join(keys, _distinct_entries(ctx.masters()), how="left")
    by_spelling = spellings.join(tags.withColumnRenamed("strain", "key"), "key")
    return spread_join(products, by_spelling, "strain").select("product_id", "key", "master_strain")


CATALOG_MASTER_TAGS_SQL = f"""
WITH products AS (
  SELECT product_id, {_KEY_SQL.format(c='strain')} AS key FROM product_catalog
  WHERE strain IS NOT NULL AND {_KEY_SQL.format(c='strain')} <> ''),
entries AS (SELECT DISTINCT strain AS master_strain FROM master_strains WHERE strain IS NOT NULL)
SELECT p.product_id, p.key, coalesce(e.master_strain, '') AS master_strain
FROM products p LEFT JOIN entries e ON contains(p.key, e.master_strain)"""


def master_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How much each dictionary name tags: vocabulary keys and source rows.

    Rows are counted per spelling and then per key before the match, so the
    join with the matches moves one row per key, not one per listing.
    """
    ctx = MatchContext(spark, folder)
    keyed = ctx.spelling_counts().where(F.col("strain").isNotNull() & (F.col("key") != ""))
    rows_per_key = keyed.groupBy(F.col("key").alias("strain")).agg(F.sum("n_rows").alias("n"))
    entries = _distinct_entries(ctx.masters())
    hits = containment_join(rows_per_key.select("strain"), entries)
    return hits.join(rows_per_key, "strain").groupBy("master_strain").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n").cast("bigint").alias("n_rows")
    )


MASTER_USAGE_SQL = f"""
WITH keyed AS (
  SELECT {_KEY_SQL.format(c='strain')} AS key FROM retail_menu WHERE strain IS NOT NULL
  UNION ALL SELECT {_KEY_SQL.format(c='strain')} FROM retail_archive WHERE strain IS NOT NULL
  UNION ALL SELECT {_KEY_SQL.format(c='strain')} FROM product_catalog WHERE strain IS NOT NULL),
per_key AS (SELECT key, count(*) AS n FROM keyed WHERE key <> '' GROUP BY key),
entries AS (SELECT DISTINCT strain AS master_strain FROM master_strains WHERE strain IS NOT NULL)
SELECT e.master_strain, count(*) AS n_keys, sum(p.n)::BIGINT AS n_rows
FROM per_key p JOIN entries e ON contains(p.key, e.master_strain) GROUP BY e.master_strain"""


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows by what the lookup table says about their key.

    ``matched``: some lookup row names a dictionary entry; ``erased``: no
    entry but a null marker from a keys-only run; ``unmatched``: only ''
    markers; ``unknown``: the key has no lookup row yet; ``dropped``: the
    name is null or its key is ''.
    """
    ctx = MatchContext(spark, folder)
    status_of_key = (
        ctx.state()
        .where(F.col("strain").isNotNull())
        .groupBy(F.col("strain").alias("key"))
        .agg(
            F.max((F.col("master_strain") != "").cast("int")).alias("has_entry"),
            F.max(F.col("master_strain").isNull().cast("int")).alias("has_null"),
        )
        .select(
            "key",
            F.when(F.col("has_entry") == 1, "matched")
            .when(F.col("has_null") == 1, "erased")
            .otherwise("unmatched")
            .alias("known"),
        )
    )
    per_key = ctx.spelling_counts().groupBy("source", "key").agg(F.sum("n_rows").alias("n"))
    status = (
        F.when(F.col("key").isNull() | (F.col("key") == ""), "dropped")
        .when(F.col("known").isNull(), "unknown")
        .otherwise(F.col("known"))
    )
    tagged = per_key.join(status_of_key, "key", "left").select("source", status.alias("status"), "n")
    return tagged.groupBy("source", "status").agg(F.sum("n").cast("bigint").alias("n_rows"))


LOOKUP_COVERAGE_SQL = f"""
WITH keyed AS (
  SELECT 'retail_menu' AS source, {_KEY_SQL.format(c='strain')} AS key FROM retail_menu
  UNION ALL SELECT 'retail_archive', {_KEY_SQL.format(c='strain')} FROM retail_archive
  UNION ALL SELECT 'product_catalog', {_KEY_SQL.format(c='strain')} FROM product_catalog),
known AS (
  SELECT strain AS key, CASE
    WHEN max(CASE WHEN master_strain <> '' THEN 1 ELSE 0 END) = 1 THEN 'matched'
    WHEN max(CASE WHEN master_strain IS NULL THEN 1 ELSE 0 END) = 1 THEN 'erased'
    ELSE 'unmatched' END AS status
  FROM strain_matches WHERE strain IS NOT NULL GROUP BY strain)
SELECT source, CASE WHEN k.key IS NULL OR k.key = '' THEN 'dropped'
                    WHEN s.status IS NULL THEN 'unknown' ELSE s.status END AS status,
       count(*) AS n_rows
FROM keyed k LEFT JOIN known s ON s.key = k.key GROUP BY ALL"""
