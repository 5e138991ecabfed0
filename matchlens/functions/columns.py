"""Scalar column expressions: instants from ISO text, rank names, rounding, seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.schema import RANK_LADDER

_TIME_WITHOUT_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_instant(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    Unparsable text gives null, so callers can sort such rows last. The
    session time zone never matters: zone-less text gets an explicit offset.
    """
    t = F.col(text) if isinstance(text, str) else text
    fixed = (
        F.when(t.rlike(_TIME_WITHOUT_ZONE), F.concat(t, F.lit("+00:00")))
        .when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00+00:00")))
        .otherwise(t)
    )
    return fixed.try_cast("timestamp")


def rank_name(tier: Column | str) -> Column:
    """Rank name of a tier: 1 is the first ladder entry, 22 the last; anything else is null."""
    t = F.col(tier) if isinstance(tier, str) else tier
    ladder = F.array(*[F.lit(name) for name in RANK_LADDER])
    return F.when((t >= 1) & (t <= len(RANK_LADDER)), F.get(ladder, t - 1))


def round_half_even(c: Column | str) -> Column:
    """Round to the nearest integer, ties to even, as an int."""
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col, 0).cast("int")


def seeded_md5(seed: int | str, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' + key``; null when the key is null."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so it neither sorts above every number nor counts as a value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
