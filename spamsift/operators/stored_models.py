"""Using models stored as tables: ``fitted_models`` (one row per run) and
``model_terms`` (vocabulary, IDF and coefficient per run and term).

Scoring needs no MLlib object: a review's value for a term is its count
times the term's IDF, the values are scaled to unit length, and the margin is
the intercept plus the coefficient-weighted sum.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spamsift.functions.text import explode_items
from spamsift.session import bounded_broadcast

# Runs that a document's sums are gathered for at once.
RUN_BLOCK = 1000
# Largest number of rows of a table of runs or terms that is broadcast, some ten MB; larger ones are joined as the planner sees fit.
MAX_BROADCAST_TERMS = 200_000
# Largest number of weights, runs times terms, that become constants inside the plan; a model of a usual size has some 10,000.
MAX_INLINE_WEIGHTS = 200_000


def decode_index(labels: Column, index: Column) -> Column:
    """labels[index] when index is a whole number in range, else null (0-based)."""
    valid = (index.isNotNull() & ~F.isnan(index) & (index == F.floor(index))
             & (index >= 0) & (index < F.size(labels)))
    return F.when(valid & labels.isNotNull(), F.try_element_at(labels, (index + 1).cast("int")))


def latest_run(fitted_models: DataFrame) -> DataFrame:
    """The run with the latest fitted_at, ties to the greatest run_id (one row)."""
    w = Window.orderBy(F.desc("fitted_at"), F.desc("run_id"))
    return fitted_models.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def distinct_model_terms(model_terms: DataFrame) -> DataFrame:
    """model_terms with copies (same run_id and term_index) collapsed."""
    return model_terms.dropDuplicates(["run_id", "term_index"])


def _weight_rows(runs: DataFrame, model_terms: DataFrame) -> list[Row] | None:
    """(run_id, term, idf, coef) of ``runs``, or None if there are too many for constants."""
    own = distinct_model_terms(model_terms).where(F.col("term").isNotNull()).join(runs.select("run_id").distinct(), "run_id", "left_semi")
    rows = own.select("run_id", "term", "idf", "coef").limit(MAX_INLINE_WEIGHTS + 1).collect()
    return rows if len(rows) <= MAX_INLINE_WEIGHTS else None


def _counted(docs: DataFrame, columns: list[str], terms_col: str, vocabulary: list[str]) -> DataFrame:
    """``columns`` of every document, and ``_tf``: (place in ``vocabulary``, count) of each term that it holds."""
    known = docs.select(*columns, F.array_compact(F.coalesce(F.col(terms_col), F.array().cast("array<string>"))).alias("_terms"))
    counted = CountVectorizerModel.from_vocabulary(vocabulary or [""], inputCol="_terms", outputCol="_counts").transform(known)
    raw = F.unwrap_udt(F.col("_counts"))
    return counted.select(*columns, F.arrays_zip(raw["indices"].alias("i"), raw["values"].alias("n")).alias("_tf"))


def _constant(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _shares(dots: np.ndarray, squares: np.ndarray) -> Callable[[Column, Column], Column]:
    """For each run, what a document's terms add to the margin, from the places of the terms and their counts.

    ``dots`` and ``squares`` hold a row for each run and a weight for each place.
    """
    def shares(places: pa.Array, counts: pa.Array) -> pa.Array:
        document = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
        place, n = places.flatten().to_numpy(), counts.flatten().to_numpy()
        found = np.zeros((len(places), len(dots)))
        for i, (dot, square) in enumerate(zip(dots, squares)):
            total = np.bincount(document, n * dot[place], len(places))
            norm = np.sqrt(np.bincount(document, n * n * square[place], len(places)))
            np.divide(total, norm, out=found[:, i], where=norm != 0)
        return pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * len(dots), found.ravel())

    return F.arrow_udf(shares, "array<double>")


def _score_in_place(docs: DataFrame, keys: list[str], terms_col: str, runs: list[Row], weights: list[Row]) -> DataFrame:
    """(run_id, keys..., margin, _labels), computed within each document's row."""
    vocabulary = sorted({w.term for w in weights})
    place, number = {term: i for i, term in enumerate(vocabulary)}, {r.run_id: i for i, r in enumerate(runs)}
    dots, squares = np.zeros((2, len(runs), max(len(vocabulary), 1)))
    for w in weights:
        if w.idf is not None:
            squares[number[w.run_id], place[w.term]] += w.idf * w.idf
            dots[number[w.run_id], place[w.term]] += w.idf * w.coef if w.coef is not None else 0.0
    table = _constant([{"run_id": r.run_id, "intercept": r.intercept, "labels": r.labels} for r in runs],
                      "array<struct<run_id:string,intercept:double,labels:array<string>>>")
    run = F.get(table, F.col("_run"))
    own = [number[r.run_id] for r in runs]  # rows of one run share their weights
    shares = _shares(dots[own], squares[own])(F.col("_tf")["i"], F.col("_tf")["n"])
    pairs = _counted(docs, keys, terms_col, vocabulary).select(*keys, F.posexplode(shares).alias("_run", "_share"))
    return pairs.select(run["run_id"].alias("run_id"), *keys, (run["intercept"] + F.col("_share")).alias("margin"), run["labels"].alias("_labels"))


def score_with_stored_models(docs: DataFrame, key: str, terms_col: str,
                             fitted_models: DataFrame, model_terms: DataFrame,
                             carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """(run_id, key, carry..., margin, probability_1, prediction, predicted_label) for every run and document.

    ``key`` must be unique. Models of a usual size become constants, and every
    document is scored within its row, without a shuffle; see ``_score_by_join``
    for larger ones.
    """
    keys = [key, *carry]
    runs = fitted_models.select("run_id", "intercept", "labels").orderBy("run_id").limit(RUN_BLOCK + 1).collect()
    weights = _weight_rows(fitted_models, model_terms) if len(runs) <= RUN_BLOCK else None
    if weights is not None and len(runs) * len({w.term for w in weights}) <= MAX_INLINE_WEIGHTS:
        scored = _score_in_place(docs, keys, terms_col, runs, weights)
    else:
        scored = _score_by_join(docs, key, terms_col, fitted_models, model_terms, keys)
    scored = scored.withColumn("probability_1", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
    scored = scored.withColumn("prediction", F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0))
    return scored.withColumn("predicted_label", decode_index(F.col("_labels"), F.col("prediction"))) \
        .drop("_labels")


def _score_by_join(docs: DataFrame, key: str, terms_col: str, fitted_models: DataFrame, model_terms: DataFrame,
                   keys: list[str]) -> DataFrame:
    """(run_id, keys..., margin, _labels) for any number of runs and terms.

    Plan: documents are hash-partitioned on ``key`` once (or keep a partitioning
    on ``key`` they already have). Term counts, the left join with the model
    terms, the per-run sums and the regrouping per document all reuse that
    partitioning, and every document flows through one branch, so its upstream
    work runs once. Runs are numbered and dealt into blocks of RUN_BLOCK: a
    document has one row for each block, with the sums of the runs that know
    any of its terms, and meets the runs of the block there. So every run
    appears for every document, and neither the plan nor a row grows with the
    number of runs. A document without vocabulary terms scores from the
    intercept alone. The other ``keys`` must depend on ``key`` only.
    """
    place = F.row_number().over(Window.orderBy("run_id")) - 1
    runs = fitted_models.select("run_id", "intercept", "labels").withColumn("_block", F.floor(place / RUN_BLOCK)).persist()
    blocks = runs.groupBy("_block").agg(F.collect_list(F.struct("run_id", "intercept", "labels")).alias("_runs"))
    n_blocks = (runs.agg(F.max("_block")).first()[0] or 0) + 1
    weights = distinct_model_terms(model_terms).select("run_id", "term", "idf", "coef")
    weights = bounded_broadcast(weights.join(runs.select("run_id", "_block"), "run_id"), MAX_BROADCAST_TERMS)

    # The null behind the terms gives every document a row without a run, which goes to all blocks.
    gen = F.explode(F.concat(F.coalesce(F.col(terms_col), F.array()), F.array(F.lit(None).cast("string")))).alias("term")
    docs_p = docs.select(*keys, terms_col).repartition(key)
    tf = docs_p.select(*keys, gen).groupBy(*keys, "term").agg(F.count("term").alias("tf"))
    value = F.col("tf") * F.col("idf")
    per_run = tf.join(weights, "term", "left").groupBy(*keys, "run_id", "_block").agg(
        F.sum(F.col("coef") * value).alias("dot"), F.sum(value * value).alias("sq"))
    every = F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<bigint>")
    per_run = per_run.withColumn("_block", F.explode(F.when(F.col("run_id").isNull(), every).otherwise(F.array("_block"))))
    entry = F.when(F.col("run_id").isNotNull(), F.struct("run_id", F.struct("dot", "sq")))
    per_doc = per_run.groupBy(*keys, "_block").agg(F.map_from_entries(F.collect_list(entry)).alias("_m"))
    pairs = per_doc.join(bounded_broadcast(blocks, MAX_BROADCAST_TERMS // RUN_BLOCK), "_block").select(*keys, "_m", F.explode("_runs").alias("_run"))
    hit = F.try_element_at(F.col("_m"), F.col("_run.run_id"))
    dot = F.coalesce(hit["dot"], F.lit(0.0))
    norm = F.sqrt(F.coalesce(hit["sq"], F.lit(0.0)))
    margin = F.col("_run.intercept") + F.when(norm > 0, dot / norm).otherwise(F.lit(0.0))
    return pairs.select(F.col("_run.run_id").alias("run_id"), *keys, margin.alias("margin"),
                        F.col("_run.labels").alias("_labels"))


def top_contributions(docs: DataFrame, key: str, terms_col: str, run: DataFrame, model_terms: DataFrame,
                      k: int = 5) -> DataFrame:
    """The ``k`` terms of each document that moved the margin of one run most: (key, rank, term, contribution, towards).

    A contribution is the coefficient times the term's share of the unit-length
    document; all of them and the intercept add up to the margin. ``run`` holds
    one row of fitted_models. A model of a usual size becomes a constant, and
    the terms are ranked within each document's row.
    """
    rows = _weight_rows(run, model_terms)
    if rows is not None:
        return _top_in_place(docs, key, terms_col, run.select("labels").first(), rows, k)
    weights = distinct_model_terms(model_terms).join(run.select("run_id", "labels"), "run_id").drop("run_id", "term_index")
    gen, _ = explode_items(terms_col, "term")
    counts = docs.select(key, terms_col).repartition(key).select(key, gen).groupBy(key, "term").agg(F.count("term").alias("tf"))
    own = Window.partitionBy(key)
    known = counts.join(weights, "term").withColumn("_value", F.col("tf") * F.col("idf"))
    share = F.try_divide(F.col("_value"), F.sqrt(F.sum(F.col("_value") * F.col("_value")).over(own)))  # null if all IDFs are 0
    moved = known.withColumn("contribution", F.col("coef") * share).where(F.col("contribution") != 0)
    ranked = moved.withColumn("rank", F.row_number().over(own.orderBy(F.desc(F.abs("contribution")), "term")).cast("int"))
    towards = F.try_element_at("labels", F.when(F.col("contribution") > 0, 2).otherwise(1))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "term", "contribution", towards.alias("towards"))


def _top_in_place(docs: DataFrame, key: str, terms_col: str, run: Row | None, weights: list[Row], k: int) -> DataFrame:
    """``top_contributions`` with the weights as a constant."""
    own = defaultdict(list)
    for w in weights:
        own[w.term].append({"term": w.term, "idf": w.idf, "coef": w.coef})
    vocabulary = sorted(own)
    table = _constant([own[term] for term in vocabulary], "array<array<struct<term:string,idf:double,coef:double>>>")
    values = F.flatten(F.transform("_tf", lambda t: F.transform(F.get(table, t["i"]), lambda w: F.struct(
        w["term"].alias("term"), w["coef"].alias("coef"), (t["n"] * w["idf"]).alias("value")))))
    known = _counted(docs, [key], terms_col, vocabulary).select(key, values.alias("_known"))
    norm = F.sqrt(F.aggregate("_known", F.lit(0.0), lambda total, v: total + F.coalesce(v["value"] * v["value"], F.lit(0.0))))
    known = known.select(key, "_known", norm.alias("_norm"))
    moved = F.filter(F.transform("_known", lambda v: F.struct(
        (-F.abs(v["coef"] * F.try_divide(v["value"], F.col("_norm")))).alias("order"), v["term"].alias("term"),
        (v["coef"] * F.try_divide(v["value"], F.col("_norm"))).alias("contribution"))), lambda m: m["contribution"] != 0)
    top = known.select(key, F.posexplode(F.slice(F.sort_array(moved), 1, k)).alias("_place", "_it"))
    labels = F.lit(run.labels if run and run.labels else []).cast("array<string>")
    return top.select(key, (F.col("_place") + 1).cast("int").alias("rank"), "_it.term", "_it.contribution",
                      F.try_element_at(labels, F.when(F.col("_it.contribution") > 0, 2).otherwise(1)).alias("towards"))


def top_terms_per_direction(model_terms: DataFrame, fitted_models: DataFrame, k: int = 10) -> DataFrame:
    """The k terms pushing each run most strongly towards each of its two labels."""
    mt = distinct_model_terms(model_terms).join(fitted_models.select("run_id", "labels"), "run_id")
    toward_1 = mt.filter(F.col("coef") > 0).select(
        "run_id", F.try_element_at("labels", F.lit(2)).alias("towards_label"), "term", "coef",
        (-F.col("coef")).alias("_key"), F.lit(1).alias("_dir"))
    toward_0 = mt.filter(F.col("coef") < 0).select(
        "run_id", F.try_element_at("labels", F.lit(1)).alias("towards_label"), "term", "coef",
        F.col("coef").alias("_key"), F.lit(0).alias("_dir"))
    both = toward_1.unionByName(toward_0)
    w = Window.partitionBy("run_id", "_dir").orderBy(F.asc("_key"), F.asc("term"))
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("run_id", "towards_label", "rank", "term", "coef")


def pair_counts_from_sets(sets: DataFrame, set_col: str, weight_col: str, agree: bool) -> DataFrame:
    """Sum weights over every pair (a < b) of members of each set.

    ``set_col`` is a sorted array of structs with a ``run_id`` field (and a
    ``value`` field when ``agree``). Sets are few and short (at most one entry
    per run), so the pairs expanded here grow with the number of runs, not
    with the data.
    """
    pairs = F.flatten(F.transform(F.col(set_col), lambda a, i: F.transform(
        F.slice(F.col(set_col), i + 2, F.size(F.col(set_col))),
        lambda b: F.struct(a["run_id"].alias("run_a"), b["run_id"].alias("run_b"),
                           ((a["value"] == b["value"]) if agree else F.lit(True)).alias("same")))))
    exploded = sets.select(F.explode(pairs).alias("p"), weight_col)
    return exploded.groupBy(F.col("p.run_a").alias("run_a"), F.col("p.run_b").alias("run_b")).agg(
        F.sum(weight_col).cast("bigint").alias("n_common"),
        F.sum(F.when(F.col("p.same"), F.col(weight_col)).otherwise(0)).cast("bigint").alias("n_agree"))


def all_pairs(ids: DataFrame, id_col: str = "run_id") -> DataFrame:
    """Every pair (run_a < run_b) of distinct ids, built from one small sorted array."""
    arr = ids.select(id_col).distinct().agg(F.array_sort(F.collect_list(id_col)).alias("ids"))
    pairs = F.flatten(F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, F.size("ids")), lambda b: F.struct(a.alias("run_a"), b.alias("run_b")))))
    return arr.select(F.explode(pairs).alias("p")).select("p.run_a", "p.run_b")
