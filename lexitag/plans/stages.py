"""Queries that expose each stage of one incremental run.

Every function takes a Spark session and the folder holding the named tables
and returns a lazy DataFrame.  Next to each query is SQL stating the same
result over the same tables (DuckDB dialect, tables registered as views under
their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.functions.normalize import lower_name, name_key
from lexitag.functions.normalize import strip_non_alnum as keep_ascii_alnum
from lexitag.operators.containment import candidate_pairs, master_names, unmatched_names
from lexitag.operators.containment import match_positions as add_positions
from lexitag.operators.containment import tag_unmatched as mark_unmatched
from lexitag.operators.stage_counts import pending_with_counts, stage_sizes
from lexitag.operators.state import union_missing_columns as stack_missing_columns
from lexitag.operators.vocabulary import distinct_per_source, nonempty_keys
from lexitag.plans.context import MatchContext
from lexitag.sources.schemas import SOURCE_TABLES
from lexitag.sources.shared_folder import shared_folder
from lexitag.sources.tables import read_table

# The stages of one run, as common table expressions over the named tables.
MATCH_STAGES_SQL = """
WITH raw_names AS (
  SELECT strain FROM retail_menu
  UNION SELECT strain FROM retail_archive
  UNION SELECT strain FROM product_catalog),
vocab AS (
  SELECT DISTINCT regexp_replace(lower(strain), '[^a-zA-Z0-9]', '', 'g') AS strain
  FROM raw_names
  WHERE strain IS NOT NULL
    AND regexp_replace(lower(strain), '[^a-zA-Z0-9]', '', 'g') <> ''),
master AS (SELECT strain AS master_strain FROM master_strains),
seen AS (SELECT DISTINCT strain FROM strain_matches),
pending AS (
  SELECT strain FROM vocab v
  WHERE NOT EXISTS (SELECT 1 FROM strain_matches s WHERE s.strain = v.strain)),
hits AS (
  SELECT p.strain, m.master_strain FROM pending p
  JOIN master m ON contains(p.strain, m.master_strain)),
misses AS (
  SELECT strain FROM pending p
  WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.strain = p.strain)),
delta AS (SELECT strain, master_strain FROM hits UNION ALL SELECT strain, '' FROM misses)
"""


def scan_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The raw name column of the current retail listings, every row kept."""
    return read_table(spark, folder, "retail_menu", ["strain"])


SCAN_COLUMNS_SQL = "SELECT strain FROM retail_menu"


def scan_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw names of each source table, as a per-table load reads them."""
    return distinct_per_source(MatchContext(spark, folder).source_frames())


SCAN_DISTINCT_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS source, strain FROM {t}" for t in SOURCE_TABLES
)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary's name column as ``master_strain``, every row kept."""
    return master_names(read_table(spark, folder, "master_strains", ["strain"]))


PROJECT_RENAME_SQL = "SELECT strain AS master_strain FROM master_strains"


def pending_misses(ctx: MatchContext) -> DataFrame:
    pending = ctx.pending()
    return unmatched_names(pending, ctx.hits(pending))


def tag_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Pending keys that contain no dictionary entry, marked with ''."""
    return mark_unmatched(pending_misses(MatchContext(spark, folder)))


TAG_UNMATCHED_SQL = MATCH_STAGES_SQL + "SELECT strain, '' AS master_strain FROM misses"


def filter_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """The key of each distinct raw name, dropping names whose key is empty."""
    return nonempty_keys(MatchContext(spark, folder).raw_names())


FILTER_NONEMPTY_SQL = MATCH_STAGES_SQL + """
SELECT regexp_replace(lower(strain), '[^a-zA-Z0-9]', '', 'g') AS strain FROM raw_names
WHERE strain IS NOT NULL AND regexp_replace(lower(strain), '[^a-zA-Z0-9]', '', 'g') <> ''"""


def containment_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each pending key with every dictionary entry it literally contains."""
    return MatchContext(spark, folder).hits()


CONTAINMENT_MATCHES_SQL = MATCH_STAGES_SQL + "SELECT * FROM hits"


def anti_join_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary keys that no earlier run handled."""
    return MatchContext(spark, folder).pending()


ANTI_JOIN_SEEN_SQL = MATCH_STAGES_SQL + "SELECT * FROM pending"


def anti_join_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Pending keys for which the containment match found no entry."""
    return pending_misses(MatchContext(spark, folder))


ANTI_JOIN_UNMATCHED_SQL = MATCH_STAGES_SQL + "SELECT * FROM misses"


def containment_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every vocabulary key with all entries it contains, or one '' row."""
    ctx = MatchContext(spark, folder)
    return ctx.delta(ctx.vocabulary())


CONTAINMENT_LEFT_JOIN_SQL = MATCH_STAGES_SQL + """
SELECT v.strain, coalesce(m.master_strain, '') AS master_strain
FROM vocab v LEFT JOIN master m ON contains(v.strain, m.master_strain)"""


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names already handled, read from the lookup table."""
    return MatchContext(spark, folder).seen()


DISTINCT_KEYS_SQL = "SELECT DISTINCT strain FROM strain_matches"


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every stage of one run, as ``(stage, n)`` rows.

    Distinct raw names per source (null counted once), the vocabulary, the
    handled names, the pending keys, and the rows the run would publish.  Each
    table is read once; what the counts need is kept in the checkpoint folder.
    """
    ctx = MatchContext(spark, folder)
    sources = ctx.source_frames()
    shared_folder(spark)
    found = pending_with_counts(sources, ctx.state()).checkpoint()
    sizes = stage_sizes(found, sources)
    new_rows = ctx.delta(found.where(F.col("strain").isNotNull()).select("strain"))
    output = new_rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit("output").alias("stage"), "n")
    # The run publishes its new rows behind those of the lookup table.
    stage = F.when(F.col("stage") == "state", "output").otherwise(F.col("stage"))
    return sizes.unionByName(output).groupBy(stage.alias("stage")).agg(F.sum("n").alias("n"))


RUN_COUNTS_SQL = MATCH_STAGES_SQL + """
SELECT 'retail_menu' AS stage, count(*) AS n FROM (SELECT DISTINCT strain FROM retail_menu)
UNION ALL SELECT 'retail_archive', count(*) FROM (SELECT DISTINCT strain FROM retail_archive)
UNION ALL SELECT 'product_catalog', count(*) FROM (SELECT DISTINCT strain FROM product_catalog)
UNION ALL SELECT 'vocabulary', count(*) FROM vocab
UNION ALL SELECT 'seen', count(*) FROM seen
UNION ALL SELECT 'pending', count(*) FROM pending
UNION ALL SELECT 'output', (SELECT count(*) FROM strain_matches) + (SELECT count(*) FROM delta)"""


def sort_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary in ascending code-point order."""
    return MatchContext(spark, folder).vocabulary().orderBy(F.col("strain").asc_nulls_last())


SORT_VOCABULARY_SQL = MATCH_STAGES_SQL + "SELECT * FROM vocab ORDER BY strain"


def sort_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The matches of pending keys, ordered by key, then entry."""
    return MatchContext(spark, folder).hits().orderBy("strain", "master_strain")


SORT_MATCHES_SQL = MATCH_STAGES_SQL + "SELECT * FROM hits ORDER BY strain, master_strain"


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct raw names of all source tables together, null once."""
    return MatchContext(spark, folder).raw_names()


UNION_SOURCES_SQL = MATCH_STAGES_SQL + "SELECT * FROM raw_names"


def union_hits_misses(spark: SparkSession, folder: str) -> DataFrame:
    """The new rows of a run: matches of pending keys plus their '' misses."""
    return MatchContext(spark, folder).delta()


UNION_HITS_MISSES_SQL = MATCH_STAGES_SQL + "SELECT * FROM delta"


def union_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Handled names with a null entry, stacked on the run's new rows."""
    ctx = MatchContext(spark, folder)
    return stack_missing_columns(ctx.seen(), ctx.delta())


UNION_MISSING_COLUMNS_SQL = MATCH_STAGES_SQL + """
SELECT strain, CAST(NULL AS VARCHAR) AS master_strain FROM seen
UNION ALL SELECT * FROM delta"""


def lowercase_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw name with its full Unicode lower-casing."""
    return MatchContext(spark, folder).raw_names().withColumn("lowered", lower_name("strain"))


def strip_non_alnum(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw name with all but ASCII letters and digits deleted."""
    return MatchContext(spark, folder).raw_names().withColumn("stripped", keep_ascii_alnum("strain"))


STRIP_NON_ALNUM_SQL = MATCH_STAGES_SQL + """
SELECT strain, regexp_replace(strain, '[^a-zA-Z0-9]', '', 'g') AS stripped FROM raw_names"""


def normalize_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names of all sources as distinct, non-empty matching keys."""
    return MatchContext(spark, folder).vocabulary()


NORMALIZE_VOCABULARY_SQL = MATCH_STAGES_SQL + "SELECT * FROM vocab"


def match_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each match of a pending key with the zero-based position of its entry."""
    return add_positions(MatchContext(spark, folder).hits())


MATCH_POSITIONS_SQL = MATCH_STAGES_SQL + """
SELECT strain, master_strain, CAST(instr(strain, master_strain) - 1 AS INTEGER) AS pos FROM hits"""


def raw_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw spelling of each source with its matching key."""
    frames = MatchContext(spark, folder).source_frames()
    per_source = distinct_per_source(frames).where(F.col("strain").isNotNull())
    return per_source.withColumn("key", name_key("strain"))


RAW_NAME_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS source, strain, "
    f"regexp_replace(lower(strain), '[^a-zA-Z0-9]', '', 'g') AS key "
    f"FROM {t} WHERE strain IS NOT NULL"
    for t in SOURCE_TABLES
)


def index_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs of pending key and dictionary entry the substring index tests.

    Every true match is among them; the pairs that fail the containment test
    show how selective the index is for this dictionary.
    """
    ctx = MatchContext(spark, folder)
    return candidate_pairs(ctx.pending(), ctx.masters(), gram_length=ctx.options.gram_length)
