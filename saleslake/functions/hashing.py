"""Seeded, engine-independent hash draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column, digits: int = 8) -> Column:
    """Integer value of the first `digits` hex digits of md5(text), as BIGINT."""
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def seeded_hash(key: Column, seed: int | str = 42, salt: str = "split") -> Column:
    """md5 draw of the text '<seed>:<salt>:' || key; NULL keys hash as empty text."""
    return md5_prefix_int(F.concat(F.lit(f"{seed}:{salt}:"), F.coalesce(key.cast("string"), F.lit(""))))
