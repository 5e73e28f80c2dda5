from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spamsift.llm.sharding import shard_of, with_shards, write_shards


def _shards(spark, n, weights):
    rows = spark.range(n).select("id", shard_of(["id"], weights).alias("shard"))
    return {r.id: r.shard for r in rows.collect()}


def test_one_more_shard_takes_keys_only_into_itself(spark):
    before, after = _shards(spark, 20_000, [1.0] * 7), _shards(spark, 20_000, [1.0] * 8)
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {7}
    assert 20_000 / 8 * 0.9 < len(moved) < 20_000 / 8 * 1.1


def test_shards_fill_by_weight(spark):
    sizes = Counter(_shards(spark, 40_000, [1.0, 2.0, 5.0]).values())
    assert [round(sizes[i] / 40_000, 2) for i in range(3)] == pytest.approx([0.125, 0.25, 0.625], abs=0.011)


def test_slots_have_no_gaps_with_a_hot_key_nulls_and_clashing_names(spark):
    rows = [(i % 50, "a") for i in range(300)] + [(7, "a")] * 400 + [(None, None)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, Shard string").repartition(5)
    docs = docs.withColumn("at", F.lit("mine"))
    placed = with_shards(docs, [1.0] * 4)
    assert placed.columns == ["doc_id", "at", "shard", "slot"]
    slots, keys = defaultdict(list), defaultdict(set)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
        keys[r.doc_id].add(r.shard)
        assert r.at == "mine"
    assert sum(map(len, slots.values())) == 750
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in keys.values())


def test_empty_table_has_no_slots(spark):
    assert with_shards(spark.createDataFrame([], "doc_id long, text string"), [1.0, 1.0]).collect() == []


def test_written_shards_hold_all_rows(spark, scratch):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    write_shards(docs, f"{scratch}/out", [1.0, 3.0])
    back = spark.read.parquet(f"{scratch}/out")
    assert {(r.doc_id, r.text, r.shard) for r in back.collect()} == {
        (r.doc_id, r.text, r.shard) for r in docs.withColumn("shard", shard_of(["doc_id"], [1.0, 3.0])).collect()}
    with pytest.raises(ValueError):
        write_shards(back, f"{scratch}/again", [1.0])


def test_weights_must_be_positive():
    with pytest.raises(ValueError):
        shard_of(["doc_id"], [1.0, 0.0])
