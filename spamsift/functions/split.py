"""Reproducible train/test assignment from a row id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TRAIN_SHARE = 8000
SHARE_MODULUS = 10000


def split_bucket(id_col: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') as an unsigned integer, mod 10000.

    The value depends only on the id and the seed, never on partitioning or on
    other rows, so adding rows never moves an existing row.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(SHARE_MODULUS)


def split_label(id_col: str | Column, seed: int = DEFAULT_SEED,
                train_share: int = DEFAULT_TRAIN_SHARE) -> Column:
    """'train' when the hash bucket is below ``train_share`` (of 10000), else 'test'."""
    return F.when(split_bucket(id_col, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
