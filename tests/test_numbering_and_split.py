"""Serial numbers over a total order and the hash split."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from spamsift.functions.split import split_label
from spamsift.operators.numbering import with_serial_number
from spamsift.session import spread


def _rows():
    rows = []
    for i in range(1, 301):
        pol = None if i % 37 == 0 else ("negative" if i % 3 else "positive")
        rows.append((i * 7 % 1009, pol, "fake" if i % 2 else "real"))
    return rows


def test_serial_numbers_are_gap_free_and_partition_independent(spark):
    df = spark.createDataFrame(_rows(), "sno long, pol string, label string")
    order = [F.col("pol").asc_nulls_first(), F.col("label").asc_nulls_first(), F.col("sno")]
    expected = sorted(_rows(), key=lambda r: (r[1] is not None, r[1] or "", r[2], r[0]))
    expected = {r[0]: i + 1 for i, r in enumerate(expected)}
    for parts in (1, 7):
        got = with_serial_number(df.repartition(parts), order, "serial", num_partitions=parts + 2)
        assert {r.sno: r.serial for r in got.collect()} == expected


def test_serial_numbers_can_start_after_an_offset(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    got = with_serial_number(df, [F.col("k")], "n", start=11)
    assert sorted((r.k, r.n) for r in got.collect()) == [(1, 11), (2, 12), (3, 13)]


def test_hash_split_matches_md5_rule(spark):
    ids = list(range(1, 500)) + [10 ** 12]
    df = spark.createDataFrame([(i,) for i in ids], "sno long").select("sno", split_label("sno").alias("split"))
    got = {r.sno: r.split for r in df.collect()}
    for i in ids:
        h = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000
        assert got[i] == ("train" if h < 8000 else "test")
    share = sum(v == "train" for v in got.values()) / len(got)
    assert 0.7 < share < 0.9


def test_train_test_frames_are_disjoint_and_complete(spark):
    from spamsift.operators.sampling import train_test_frames

    df = spark.createDataFrame([(i,) for i in range(1, 2001)], "sno long")
    for method in ("hash", "random"):
        train, test = train_test_frames(df, method=method)
        a, b = {r.sno for r in train.collect()}, {r.sno for r in test.collect()}
        assert not a & b and a | b == set(range(1, 2001))
        assert 0.75 < len(a) / 2000 < 0.85
    again, _ = train_test_frames(df.repartition(5))
    assert {r.sno for r in again.collect()} == {r.sno for r in train_test_frames(df)[0].collect()}


def test_a_large_row_group_is_spread_over_all_cores(spark, scratch):
    """One row group lies in one of a file's partitions, however many the file is cut into."""
    spark.range(50_000).coalesce(1).write.parquet(f"{scratch}/rows")
    small = {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        table = spark.read.parquet(f"{scratch}/rows")
        cores = spark.sparkContext.defaultParallelism
        assert table.rdd.getNumPartitions() >= cores
        sizes = [r["count"] for r in spread(table).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 50_000 and max(sizes) <= 2 * 50_000 / cores
