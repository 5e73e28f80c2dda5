"""Train/test splitting of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamsift.functions.split import DEFAULT_SEED, DEFAULT_TRAIN_SHARE, SHARE_MODULUS, split_label


def train_test_frames(df: DataFrame, id_col: str = "sno", seed: int = DEFAULT_SEED,
                      train_share: int = DEFAULT_TRAIN_SHARE, method: str = "hash") -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) frames, about ``train_share`` / 10000 in train.

    ``method="hash"`` (the default) decides each row from its id and the seed
    alone, so the split never depends on partitioning and new rows never move
    old ones. ``method="random"`` uses ``DataFrame.randomSplit`` with the seed,
    whose outcome depends on how the input is partitioned.
    """
    if method == "random":
        share = train_share / SHARE_MODULUS
        train, test = df.randomSplit([share, 1.0 - share], seed)
        return train, test
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    label = split_label(id_col, seed, train_share)
    return df.filter(label == F.lit("train")), df.filter(label == F.lit("test"))
