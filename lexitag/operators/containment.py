"""The containment join: pair each name key with every dictionary entry it contains.

An entry matches a key when it occurs in the key as a literal, case-sensitive
substring: '%', '_' and '.' are ordinary characters, '' occurs in every key,
and an entry occurring several times in a key still gives one row.  Entries
are used as stored, so a repeated entry repeats its rows, and a null entry
matches nothing.  Every contained entry counts, not only the longest.

Catalyst cannot turn ``contains`` into an equi-join, so a plain join becomes a
nested loop that tests every key against every entry.  This
module turns the test into an equi-join on a short substring:

* every entry is keyed by its first ``k`` characters (an entry shorter than
  ``k`` is its own key, '' included);
* every name is exploded into its distinct substrings of exactly the key
  lengths that occur among the entries;
* the two sides are joined on that substring and each candidate pair is
  confirmed with ``contains``.

An entry that occurs in a name has its prefix in the name, so no match is
lost; each entry has one key and each name's substrings are distinct, so no
pair is produced twice.  The entry side is broadcast only if its counted rows
and bytes prove it small; otherwise both sides are shuffled on the substring
plus a salt, so a substring that occurs in a large share of all names is
split over many tasks.

To keep names without a match, every name also gets one key of its own that
always joins.  Names therefore enter the plan once, and hits and misses come
out of the same join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitag.functions.normalize import match_position

DEFAULT_GRAM_LENGTH = 5
# Entry rows above which the entry side is shuffled rather than broadcast.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# Text of the entry side, in bytes, above which it is shuffled as well.
BROADCAST_MAX_BYTES = 256 << 20
# Salts of the shuffled index: a hot substring is split this many ways.
DEFAULT_SKEW_SALTS = 16

_GRAM = "_gram"
_SALT = "_salt"
# Keys that join every name once; several, so that no single key is hot.
_OWN_KEYS = 1024


def master_names(masters: DataFrame, column: str = "strain", alias: str = "master_strain") -> DataFrame:
    """The dictionary column renamed so it cannot clash with name keys.

    Every row is kept: nulls, repeats, capitals and trailing blanks included.
    """
    return masters.select(F.col(column).alias(alias))


def _index_profile(index: DataFrame, master_col: str) -> tuple[list[int], int, int]:
    """The key lengths present, and the rows and bytes of the entries, in one pass.

    The result has at most k + 1 rows, one per key length, so collecting it
    is bounded whatever the size of the dictionary.
    """
    size = F.sum(F.octet_length(master_col))
    rows = index.groupBy(F.length(_GRAM).alias("n")).agg(F.count(F.lit(1)).alias("c"), size.alias("b")).collect()
    return sorted(int(r.n) for r in rows), sum(int(r.c) for r in rows), sum(int(r.b) for r in rows)


def _substrings_of_length(name: Column, n: int) -> Column:
    positions = F.sequence(F.lit(1), F.length(name) - F.lit(n - 1))
    return F.transform(positions, lambda i: F.substring(name, i, F.lit(n)))


def _grams_of(name: Column, lengths: list[int]) -> Column:
    arrays = []
    for n in lengths:
        if n == 0:
            arrays.append(F.array(F.lit("")))
            continue
        grams = _substrings_of_length(name, n)
        # sequence(1, 0) would count down, so short names emit nothing.
        arrays.append(F.when(F.length(name) >= n, grams).otherwise(F.array().cast("array<string>")))
    combined = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    return F.array_distinct(combined)


def _own_key(number: Column, gram_length: int) -> Column:
    """A key longer than any substring key, so the two never meet."""
    return F.lpad(number.cast("string"), gram_length + len(str(_OWN_KEYS)), "0")


def _spread(names: DataFrame, name_col: str, partitions: int | None) -> DataFrame:
    if partitions is None:
        partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(partitions, name_col)


def candidate_pairs(
    names: DataFrame,
    masters: DataFrame,
    *,
    name_col: str = "strain",
    master_col: str = "master_strain",
    gram_length: int = DEFAULT_GRAM_LENGTH,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    partitions: int | None = None,
    skew_salts: int = DEFAULT_SKEW_SALTS,
    keep_names: bool = False,
) -> DataFrame:
    """Pairs that share an entry's key substring, before the containment test.

    These are the only pairs the join ever tests; every true match is among
    them.  With ``keep_names`` every name also gets one row with a null
    entry.  Returns ``(name_col, master_col)``.
    """
    if gram_length < 1:
        raise ValueError("gram_length must be at least 1")
    name = F.col(name_col)
    index = masters.select(master_col).where(F.col(master_col).isNotNull()).withColumn(
        _GRAM, F.substring(F.col(master_col), 1, gram_length)
    )
    lengths, n_entries, n_bytes = _index_profile(index, master_col)
    keyed_names = _spread(names.select(name_col), name_col, partitions)
    if not lengths:
        return keyed_names.select(name_col, F.lit(None).cast("string").alias(master_col)).where(F.lit(keep_names))
    grams = _grams_of(name, lengths)
    if keep_names:
        grams = F.array_append(grams, _own_key(F.pmod(F.xxhash64(name), F.lit(_OWN_KEYS)), gram_length))
        own = names.sparkSession.range(_OWN_KEYS).select(
            F.lit(None).cast("string").alias(master_col), _own_key(F.col("id"), gram_length).alias(_GRAM)
        )
        index = index.unionByName(own)
    exploded = keyed_names.select(name, F.explode(grams).alias(_GRAM))
    if n_entries <= broadcast_max_rows and n_bytes <= BROADCAST_MAX_BYTES:
        return exploded.join(F.broadcast(index), _GRAM).select(name_col, master_col)
    # Too large to broadcast: shuffle both sides on (gram, salt).  Every entry
    # is copied to each salt and every name takes one salt by hash, so each
    # pair still meets exactly once while a substring found in a third of
    # all names is split over ``skew_salts`` tasks.
    salted_index = index.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(skew_salts - 1))))
    salted_names = exploded.withColumn(_SALT, F.pmod(F.xxhash64(name), F.lit(skew_salts)))
    return salted_names.join(salted_index, [_GRAM, _SALT]).select(name_col, master_col)


def containment_join(
    names: DataFrame,
    masters: DataFrame,
    *,
    name_col: str = "strain",
    master_col: str = "master_strain",
    how: str = "inner",
    gram_length: int = DEFAULT_GRAM_LENGTH,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    partitions: int | None = None,
    no_match: str | None = "",
    skew_salts: int = DEFAULT_SKEW_SALTS,
) -> DataFrame:
    """Pair every name with every dictionary entry it contains.

    ``names`` holds a set of names in ``name_col``; ``masters`` holds the
    entries, repeats kept, in ``master_col``.  ``how="inner"`` returns the
    matches only; ``how="left"`` adds one ``(name, no_match)`` row for every
    name that contains no entry, so every name appears at least once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    name, entry = F.col(name_col), F.col(master_col)
    pairs = candidate_pairs(
        names,
        masters,
        name_col=name_col,
        master_col=master_col,
        gram_length=gram_length,
        broadcast_max_rows=broadcast_max_rows,
        partitions=partitions,
        skew_salts=skew_salts,
        keep_names=how == "left",
    )
    if how == "inner":
        return pairs.where(name.contains(entry))
    # Names are still partitioned by name after a broadcast join, so the
    # grouping then needs no shuffle.  A name's list holds only the entries it
    # contains, so it is bounded by the dictionary, not by the data.
    entries = "_entries"
    grouped = (
        pairs.where(entry.isNull() | name.contains(entry)).groupBy(name_col).agg(F.collect_list(entry).alias(entries))
    )
    chosen = F.when(F.size(entries) == 0, F.array(F.lit(no_match))).otherwise(F.col(entries))
    return grouped.select(name_col, F.explode(chosen).alias(master_col))


def unmatched_names(names: DataFrame, hits: DataFrame, *, name_col: str = "strain") -> DataFrame:
    """Names with no row in ``hits`` (a left anti join on the name)."""
    return names.select(name_col).join(hits.select(name_col), name_col, "left_anti")


def tag_unmatched(misses: DataFrame, *, name_col: str = "strain", master_col: str = "master_strain", no_match: str = "") -> DataFrame:
    """Mark each unmatched name with the 'no match' entry ''."""
    return misses.select(name_col, F.lit(no_match).alias(master_col))


def match_positions(pairs: DataFrame, *, name_col: str = "strain", master_col: str = "master_strain") -> DataFrame:
    """Add ``pos``, the zero-based first position of the entry in the name."""
    return pairs.withColumn("pos", match_position(F.col(name_col), F.col(master_col)))
