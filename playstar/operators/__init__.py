"""DataFrame -> DataFrame operators the star builders are made of."""

from playstar.operators.aggregates import max_per_key
from playstar.operators.align import align_to_target
from playstar.operators.filters import filter_plays
from playstar.operators.joins import (
    delete_matching,
    join_by_title,
    join_by_title_artist_duration,
    latest_per_key,
)
from playstar.operators.ranking import top_k_with_ties
from playstar.operators.sequences import with_neighbor
from playstar.operators.upsert import upsert_rows

__all__ = [
    "align_to_target",
    "delete_matching",
    "filter_plays",
    "join_by_title",
    "join_by_title_artist_duration",
    "latest_per_key",
    "max_per_key",
    "top_k_with_ties",
    "upsert_rows",
    "with_neighbor",
]
