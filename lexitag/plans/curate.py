"""Help to curate the dictionary: new entries, misspelt names, and what names are made of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitag.functions.normalize import name_key
from lexitag.operators.components import connected_components, keep
from lexitag.operators.containment import containment_join
from lexitag.operators.skew import spread_join
from lexitag.operators.vocabulary import key_of_counted
from lexitag.plans.context import MatchContext

#: Proposed entries have at least this many characters and match this many names.
LEAST_PROPOSED = 5
LEAST_NAMES = 3

#: Names are alike if their sets of 3-character substrings share this much of their union.
GRAM = 3
LEAST_SHARED_PERCENT = 70

# Pairs of signature values that find alike names.  Two names that just reach the
# similarity agree in one of the pairs with a chance of 0.99998.
_BANDS = 16
# Names of each band that all others in it are compared with.
_PIVOTS = 4
# Words of 64 bits in the bit map of a name's substrings.
_WORDS = 2

_WHITE_SPACE = r"\p{IsWhite_Space}+"


def _entries(ctx: MatchContext) -> DataFrame:
    """Distinct dictionary entries that can tell anything about a name."""
    return ctx.masters().where(F.col("master_strain") != "").distinct()


def _substrings(text: Column, size: int) -> Column:
    """The distinct substrings of one size; none for shorter texts."""
    starts = F.sequence(F.lit(1), F.length(text) - F.lit(size - 1))
    found = F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(size))))
    return F.when(F.length(text) >= size, found).otherwise(F.array().cast("array<string>"))


def proposed_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Words and phrases of unmatched names that would match three names or more.

    A phrase is one to three words in a row, as typed.  It is counted in every
    unmatched key that contains it, also across words.  A phrase can only be that
    frequent if its first and last characters are, so those are counted first and
    most phrases never enter the join.
    """
    ctx = MatchContext(spark, folder)
    tagged = containment_join(ctx.vocabulary(), _entries(ctx), how="left")
    unmatched = keep(tagged.where(F.col("master_strain") == "").select("strain"))
    spellings = ctx.spelling_counts().groupBy("strain").agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = spellings.select(F.col("strain").alias("typed"), key_of_counted().alias("strain"))
    typed = spellings.join(unmatched, "strain", "left_semi")

    words = F.transform(F.split("typed", _WHITE_SPACE), name_key)
    starts = F.sequence(F.lit(1), F.size("words"))

    def runs(size: int) -> Column:
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), ""))

    phrases = typed.select(words.alias("words")).select(F.explode(F.array_distinct(F.concat(runs(1), runs(2), runs(3)))).alias("proposal"))
    phrases = phrases.where(F.length("proposal") >= LEAST_PROPOSED).distinct()

    grams = unmatched.select(F.explode(_substrings(F.col("strain"), LEAST_PROPOSED)).alias("gram"))
    frequent = keep(grams.groupBy("gram").count().where(F.col("count") >= LEAST_NAMES).select("gram"))
    for gram in (F.substring("proposal", 1, LEAST_PROPOSED), F.substring("proposal", -LEAST_PROPOSED, LEAST_PROPOSED)):
        phrases = phrases.withColumn("gram", gram).join(frequent, "gram", "left_semi").drop("gram")
    found = containment_join(unmatched, phrases, master_col="proposal", gram_length=LEAST_PROPOSED)
    return found.groupBy("proposal").agg(F.count(F.lit(1)).alias("n_names")).where(F.col("n_names") >= LEAST_NAMES)


def split_names_into_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Each name as the dictionary entries it is made of, and the rest of it.

    Entries stand side by side without overlap and cover as many characters as
    possible; of several ways, the one with the fewest entries counts, then the one
    whose entries start earliest and are longest, from left to right.
    """
    ctx = MatchContext(spark, folder)
    tagged = containment_join(ctx.vocabulary(), _entries(ctx), how="left")
    sizes = F.collect_list(F.when(F.col("master_strain") != "", F.col("master_strain")))
    names = tagged.groupBy("strain").agg(sizes.alias("entries"))
    name = F.col("strain")

    # From the last character to the first: the best split of what begins there.
    # Larger is better: covered characters, minus entries, size of the first entry.
    def step(covered: Column, entries: Column, size: Column) -> Column:
        return F.struct(covered.alias("covered"), entries.alias("entries"), size.alias("size"))

    zero = F.lit(0)

    def best_from(behind: Column, start: Column) -> Column:
        def placed(entry: Column) -> Column:
            size = F.length(entry)
            after = F.element_at(behind, size)
            return step(after["covered"] + size, after["entries"] - 1, size)

        here = F.filter("entries", lambda entry: F.substring(name, start, F.length(entry)) == entry)
        after = F.element_at(behind, 1)
        without = step(after["covered"], after["entries"], zero)
        return F.array_prepend(behind, F.array_max(F.array_append(F.transform(here, placed), without)))

    ends = F.array(step(zero, zero, zero))
    splits = F.aggregate(F.sequence(F.length(name), F.lit(1), F.lit(-1)), ends, best_from)

    # From the first character on: take the entries that the best split begins with.
    def take(done: Column, start: Column) -> Column:
        size = F.element_at("splits", start)["size"]
        entry = F.when(size > 0, F.array(F.substring(name, start, size))).otherwise(F.array().cast("array<string>"))
        single = F.when(size == 0, F.substring(name, start, F.lit(1))).otherwise(F.lit(""))
        moved = F.struct(
            (start + F.greatest(size, F.lit(1))).alias("next"),
            F.concat(done["masters"], entry).alias("masters"),
            F.concat(done["rest"], single).alias("rest"),
        )
        return F.when(start < done["next"], done).otherwise(moved)

    begin = F.struct(
        F.lit(1).alias("next"), F.array().cast("array<string>").alias("masters"), F.lit("").alias("rest")
    )
    taken = F.aggregate(F.sequence(F.lit(1), F.length(name)), begin, take)
    matched = names.withColumn("splits", F.when(F.size("entries") > 0, splits)).withColumn(
        "taken", F.when(F.size("entries") > 0, taken)
    )
    none = F.array().cast("array<string>")
    return matched.select(
        "strain", F.coalesce("taken.masters", none).alias("masters"), F.coalesce("taken.rest", "strain").alias("rest")
    )


def _gram_bits() -> Column:
    """The number of grams of a name, and a bit map with one bit for the hash of each."""
    place = F.xxhash64("gram")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    word = F.pmod(F.shiftright(place, 6), F.lit(_WORDS))
    words = [F.bit_or(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(_WORDS)]
    return F.struct(F.count(F.lit(1)).alias("n"), *words)


def _most_shared(one: Column, other: Column) -> Column:
    """A bound on the grams two names share: a bit that only one of them has stands for a gram of its own."""

    def also_in(mine: Column, theirs: Column) -> Column:
        own = [F.bit_count(mine[f"w{i}"].bitwiseAND(F.bitwise_not(theirs[f"w{i}"]))) for i in range(_WORDS)]
        return mine["n"] - sum(own[1:], own[0])

    return F.least(also_in(one, other), also_in(other, one))


def _alike(shared: Column, n_grams: Column) -> Column:
    """Whether two names with ``n_grams`` grams, added up, share enough of their union."""
    return (100 + LEAST_SHARED_PERCENT) * shared >= LEAST_SHARED_PERCENT * n_grams


def alike_pairs(names: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between names that are spelt alike, enough to group them.

    MinHash signatures over the 3-character substrings put alike names into common
    bands.  In each band all names are compared with a few pivots instead of with
    each other, so the work grows with the names and not with their pairs.  Bit maps
    of the substrings rule out most pairs; only the rest have their substrings compared.
    """
    grams = names.select("strain", F.explode(_substrings(F.col("strain"), GRAM)).alias("gram"))
    least = [F.min(F.xxhash64("gram", F.lit(i))).alias(f"h{i}") for i in range(2 * _BANDS)]
    signed = grams.groupBy("strain").agg(*least, _gram_bits().alias("bits"))
    bands = F.array(*[F.xxhash64(F.lit(i), f"h{2 * i}", f"h{2 * i + 1}") for i in range(_BANDS)])
    banded = keep(signed.select("strain", "bits", F.explode(bands).alias("band")))
    firsts = [F.min(F.struct(F.xxhash64("strain", F.lit(i)), "strain", "bits")) for i in range(_PIVOTS)]
    pivots = F.array_distinct(F.array(*[F.struct(first["strain"], first["bits"]) for first in firsts]))
    pivots = banded.groupBy("band").agg(pivots.alias("pivots"), F.count("*").alias("n"))
    pivots = pivots.where("n > 1").select("band", "pivots")
    pairs = spread_join(banded, pivots, "band").select("strain", "bits", F.inline("pivots").alias("pivot", "pivot_bits"))
    n_grams = F.col("bits.n") + F.col("pivot_bits.n")
    possible = pairs.where("strain != pivot").where(_alike(_most_shared(F.col("bits"), F.col("pivot_bits")), n_grams))
    # The aggregate keeps the comparison of substrings above it, so each pair is compared once.
    ordered = possible.groupBy(F.least("strain", "pivot").alias("a"), F.greatest("strain", "pivot").alias("b"))
    shared = F.size(F.filter(_substrings(F.col("a"), GRAM), lambda gram: F.col("b").contains(gram)))
    return ordered.agg(F.max(n_grams).alias("n_grams")).where(_alike(shared, F.col("n_grams"))).select("a", "b")


def similar_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of names that are spelt alike, and which of them match the dictionary.

    A group goes by its first name.  Names like no other are left out.
    """
    ctx = MatchContext(spark, folder)
    groups = connected_components(alike_pairs(keep(ctx.vocabulary())))
    groups = keep(groups.select(F.col("node").alias("strain"), F.col("component").alias("group_name")))
    tagged = containment_join(groups.select("strain"), _entries(ctx), how="left")
    matched = tagged.groupBy("strain").agg(F.bool_or(F.col("master_strain") != "").alias("matched"))
    return groups.join(matched, "strain").select("strain", "group_name", "matched")

