"""DuckDB reference SQL for the feature jobs (see feature_jobs)."""

from spamsift.plans.sql_common import split_of, terms_ctes

_SPLIT_CTE = f"split AS (SELECT *, {split_of('sno')} AS split FROM bronze_reviews)"
_LABEL_INDEX_CTE = """label_index AS (
  SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS label_index,
         count(*) AS n_train
  FROM split WHERE split = 'train' AND label IS NOT NULL GROUP BY label)"""

INDEX_LABELS_SQL = f"WITH {_SPLIT_CTE}, {_LABEL_INDEX_CTE} SELECT label, label_index, n_train FROM label_index"

MODEL_INPUT_SQL = f"""
WITH {_SPLIT_CTE}, {_LABEL_INDEX_CTE}
SELECT s.sno, s.split, s.review, s.label, i.label_index FROM split s JOIN label_index i USING (label)"""

_CATEGORICAL_CTE = """cat_index AS (
  SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::DOUBLE
           AS value_index, count(*) AS n_train
  FROM (SELECT 'reviewpolarity' AS column_name, reviewpolarity AS value FROM split WHERE split = 'train'
        UNION ALL SELECT 'source', source FROM split WHERE split = 'train')
  WHERE value IS NOT NULL GROUP BY column_name, value)"""

INDEX_CATEGORICALS_SQL = f"""
WITH {_SPLIT_CTE}, {_CATEGORICAL_CTE} SELECT column_name, value, value_index, n_train FROM cat_index"""

ONE_HOT_ENCODE_SQL = f"""
WITH {_SPLIT_CTE}, {_CATEGORICAL_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS k FROM cat_index)
SELECT b.sno,
       list_transform(range(p.k - 1), lambda i: CASE WHEN i = p.value_index THEN 1.0 ELSE 0.0 END) AS reviewpolarity_vec,
       list_transform(range(s.k - 1), lambda i: CASE WHEN i = s.value_index THEN 1.0 ELSE 0.0 END) AS source_vec
FROM bronze_reviews b
JOIN sized p ON p.column_name = 'reviewpolarity' AND p.value = b.reviewpolarity
JOIN sized s ON s.column_name = 'source' AND s.value = b.source"""

_VOCAB_CTES = f"""{terms_ctes()},
train_terms AS (SELECT t.sno, t.terms FROM terms t WHERE {split_of('t.sno')} = 'train'),
term_counts AS (SELECT unnest(terms) AS term FROM train_terms),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INTEGER AS term_index, count(*) AS count
  FROM term_counts GROUP BY term ORDER BY count(*) DESC, term LIMIT 10000),
n_train AS (SELECT count(*) AS n FROM train_terms),
doc_freq AS (
  SELECT v.term, v.term_index, count(DISTINCT t.sno) AS doc_freq
  FROM vocab v JOIN (SELECT sno, unnest(terms) AS term FROM train_terms) t USING (term) GROUP BY ALL),
idf AS (SELECT term, term_index, doc_freq, n_train.n AS n_docs, ln((n_train.n + 1) / (doc_freq + 1)) AS idf
        FROM doc_freq, n_train),
tf AS (
  SELECT t.sno, v.term, v.term_index, count(*) AS tf
  FROM (SELECT sno, unnest(terms) AS term FROM terms) t JOIN vocab v USING (term) GROUP BY ALL),
tfidf AS (SELECT tf.sno, tf.term, tf.term_index, tf.tf * idf.idf AS value FROM tf JOIN idf USING (term, term_index)
          WHERE tf.tf * idf.idf <> 0),
unit AS (SELECT sno, term, term_index, value / sqrt(sum(value * value) OVER (PARTITION BY sno)) AS weight
         FROM tfidf)"""

FIT_VOCABULARY_SQL = f"WITH {_VOCAB_CTES} SELECT term, term_index, count FROM vocab"
FIT_IDF_SQL = f"WITH {_VOCAB_CTES} SELECT term, term_index, doc_freq, n_docs, idf FROM idf"
COUNT_VECTORIZE_SQL = f"WITH {_VOCAB_CTES} SELECT sno, term, term_index, tf FROM tf"
TF_IDF_SQL = f"WITH {_VOCAB_CTES} SELECT sno, term, term_index, value FROM tfidf"
L2_NORMALIZE_SQL = f"WITH {_VOCAB_CTES} SELECT sno, term, term_index, weight FROM unit"
FIT_FEATURE_STAGES_SQL = f"""WITH {_VOCAB_CTES}
SELECT sno, {split_of('sno')} AS split, term, term_index, weight FROM unit"""

VOCABULARY_COVERAGE_SQL = f"""WITH {_VOCAB_CTES},
occ AS (SELECT {split_of('t.sno')} AS split, b.label, unnest(t.terms) AS term
        FROM terms t JOIN bronze_reviews b USING (sno))
SELECT split, label, count(*) AS n_terms, count(v.term) AS n_in_vocabulary, count(v.term) / count(*) AS coverage
FROM occ LEFT JOIN vocab v USING (term) GROUP BY ALL"""

SQL = {
    "index_labels": INDEX_LABELS_SQL,
    "model_input": MODEL_INPUT_SQL,
    "index_categoricals": INDEX_CATEGORICALS_SQL,
    "one_hot_encode": ONE_HOT_ENCODE_SQL,
    "fit_vocabulary": FIT_VOCABULARY_SQL,
    "fit_idf": FIT_IDF_SQL,
    "count_vectorize": COUNT_VECTORIZE_SQL,
    "tf_idf": TF_IDF_SQL,
    "l2_normalize": L2_NORMALIZE_SQL,
    "fit_feature_stages": FIT_FEATURE_STAGES_SQL,
    "vocabulary_coverage": VOCABULARY_COVERAGE_SQL,
}
