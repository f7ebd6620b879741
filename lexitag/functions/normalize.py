"""Matching keys for free-text names.

A matching key is the name lower-cased with full Unicode case mapping, then
stripped of every character outside ASCII letters and digits.  The order
matters: lower-casing first turns 'İ' into 'i' plus a combining dot, and the
dot is then deleted, so 'İce' gives 'ice'.  Accented letters are deleted, not
folded ('Crème' gives 'crme'), and spaces vanish, so words run together.

Every function here returns a Column built from Spark's own expressions, so it
runs inside whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a name keeps when stripped: ASCII letters and digits.
NON_ALNUM_CHARS = "[^a-zA-Z0-9]"
# Characters a lower-cased name keeps in its key.  Lower-casing leaves no
# A-Z behind, so this equals NON_ALNUM_CHARS there, and Java's regex engine
# runs this class several times faster.
NON_KEY_CHARS = "[^a-z0-9]"

# A value made only of characters that can appear inside a matching key.
KEY_CHARS_PATTERN = "^[a-z0-9]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_name(c: Column | str) -> Column:
    """Full, locale-independent Unicode lower-casing; null stays null."""
    return F.lower(_col(c))


def strip_non_alnum(c: Column | str) -> Column:
    """Delete every character that is not A-Z, a-z or 0-9, keeping case."""
    return F.regexp_replace(_col(c), NON_ALNUM_CHARS, "")


def name_key(c: Column | str) -> Column:
    """The matching key of a raw name: lower-case, then strip non-alphanumerics.

    Normalising a key again leaves it unchanged.  A name made only of junk
    gives '' and null gives null; callers decide whether to drop those.
    The regular expression is the expensive part: apply this to distinct
    spellings rather than to every row (see
    :func:`lexitag.operators.vocabulary.key_of_counted`).
    """
    return F.regexp_replace(lower_name(c), NON_KEY_CHARS, "")


def is_key_shaped(c: Column | str) -> Column:
    """True when the value holds only characters a key can hold.

    A dictionary entry that fails this test (capitals, spaces, punctuation,
    accents) can never occur inside a matching key.
    """
    return _col(c).rlike(KEY_CHARS_PATTERN)


def match_position(name: Column | str, entry: Column | str) -> Column:
    """Zero-based position of the first occurrence of ``entry`` in ``name``.

    The comparison is literal and case-sensitive; -1 means no occurrence,
    0 is returned for the empty entry and null for a null entry.
    """
    return (F.instr(_col(name), _col(entry)) - F.lit(1)).cast("int")
