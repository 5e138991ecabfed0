"""Column expressions shared by the operators."""

from matchlens.functions.columns import (
    iso_instant,
    nan_to_null,
    rank_name,
    round_half_even,
    seeded_md5,
)

__all__ = ["iso_instant", "nan_to_null", "rank_name", "round_half_even", "seeded_md5"]
