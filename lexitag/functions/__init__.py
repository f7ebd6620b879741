"""Column functions: name normalisation and substring tests."""

from lexitag.functions.normalize import (
    KEY_CHARS_PATTERN,
    is_key_shaped,
    lower_name,
    match_position,
    name_key,
    strip_non_alnum,
)

__all__ = [
    "KEY_CHARS_PATTERN",
    "is_key_shaped",
    "lower_name",
    "match_position",
    "name_key",
    "strip_non_alnum",
]
