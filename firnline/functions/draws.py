"""Repeatable pseudo-random draws.

``rand(seed)`` depends on how rows are partitioned, so results would change
with the cluster size. Instead a draw is a hash of the seed and the row's keys:
the first 8 hex digits of the MD5 of ``"seed:key1:key2..."`` read as an
unsigned 32-bit integer and divided by 2^32, a number in [0, 1). The same
seed and keys give the same draw on any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
