"""DataFrame -> DataFrame building blocks used by the warehouse jobs."""

from strata.operators.counts import measures_of_small_groups, measures_with_distinct
from strata.operators.dedup import latest_per_key
from strata.operators.joins import left_join_lookup
from strata.operators.keys import dense_keys, rows_up_to
from strata.operators.ranking import top_k
from strata.operators.versions import with_validity_end

__all__ = [
    "dense_keys",
    "latest_per_key",
    "left_join_lookup",
    "measures_of_small_groups",
    "measures_with_distinct",
    "rows_up_to",
    "top_k",
    "with_validity_end",
]
