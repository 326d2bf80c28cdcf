"""Generic distributed operators used by the jobs."""

from salesmart.operators.dedup import (
    flag_newest, group_count, latest_per_key, rank_in_group, repeated_keys,
    repeated_rows, sort_report, top_n_per_group,
)
from salesmart.operators.joins import keys_not_in, lookup_join
from salesmart.operators.keys import surrogate_key
from salesmart.operators.versions import next_start_end

__all__ = [
    "flag_newest", "group_count", "keys_not_in", "latest_per_key",
    "lookup_join", "next_start_end", "rank_in_group", "repeated_keys", "repeated_rows", "sort_report",
    "surrogate_key", "top_n_per_group",
]
