"""DataFrame-to-DataFrame operators: vocabulary, containment join, state."""

from lexitag.operators.containment import (
    candidate_pairs,
    containment_join,
    master_names,
    match_positions,
    tag_unmatched,
    unmatched_names,
)
from lexitag.operators.state import (
    collapse_to_keys,
    merge_state,
    pending_names,
    seen_names,
    union_missing_columns,
)
from lexitag.operators.vocabulary import (
    build_vocabulary,
    distinct_per_source,
    nonempty_keys,
    union_sources,
    vocabulary_of,
)

__all__ = [
    "build_vocabulary",
    "candidate_pairs",
    "collapse_to_keys",
    "containment_join",
    "distinct_per_source",
    "master_names",
    "match_positions",
    "merge_state",
    "nonempty_keys",
    "pending_names",
    "seen_names",
    "tag_unmatched",
    "union_missing_columns",
    "union_sources",
    "unmatched_names",
    "vocabulary_of",
]
