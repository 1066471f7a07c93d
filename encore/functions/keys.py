"""Integer keys derived from ids.

ALS needs integer ids. The hash key is the first 7 hex digits (28 bits) of
the MD5 of the UTF-8 id: stable across runs and machines, but different ids
can share a key. The dense dictionary in :mod:`encore.operators.ids` has no
collisions and is the default for model training.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed mixed into the holdout hash, so a different seed gives another split.
DEFAULT_SPLIT_SEED = 12345


def md5_key28(text: Column) -> Column:
    """Non-negative 28-bit key: the first 7 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 7), 16, 10).cast("int")


def holdout_bucket(user: Column, item: Column, seed: int = DEFAULT_SPLIT_SEED,
                   buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a listener-song pair.

    md5 of ``'<seed>|<user>|<item>'``, first 7 hex digits, modulo ``buckets``.
    Every repeat of a pair lands in the same bucket and the result does not
    depend on partitioning, unlike ``DataFrame.sample``.
    """
    return F.pmod(md5_key28(F.concat_ws("|", F.lit(str(seed)), user, item)), F.lit(buckets))
