"""DuckDB reference SQL for scoring with stored models (see scoring_jobs)."""

from spamsift.plans.landing_sql import CORPUS_CTE, CURRENT_CTE, PATH_RE, VERSIONS_CTE
from spamsift.plans.sql_common import terms_ctes


def _scores(docs_terms: str, key: str, runs: str) -> str:
    """CTEs ending in ``scored(run_id, key, margin, probability_1, prediction, predicted_label, labels)``."""
    return f"""
mt AS (SELECT DISTINCT ON (run_id, term_index) run_id, term, idf, coef FROM model_terms),
tf AS (SELECT {key}, term, count(*) AS tf FROM (SELECT {key}, unnest(terms) AS term FROM {docs_terms}) GROUP BY ALL),
sums AS (SELECT tf.{key}, mt.run_id, sum(mt.coef * tf.tf * mt.idf) AS dot, sum((tf.tf * mt.idf) ^ 2) AS sq
         FROM tf JOIN mt USING (term) GROUP BY ALL),
pairs AS (SELECT r.run_id, r.intercept, r.labels, d.{key} FROM {runs} r CROSS JOIN {docs_terms} d),
margins AS (
  SELECT p.run_id, p.{key}, p.labels,
         p.intercept + CASE WHEN coalesce(s.sq, 0) > 0 THEN s.dot / sqrt(s.sq) ELSE 0 END AS margin
  FROM pairs p LEFT JOIN sums s USING ({key}, run_id)),
scored AS (
  SELECT run_id, {key}, labels, margin, 1 / (1 + exp(-margin)) AS probability_1,
         CASE WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
  FROM margins)"""


_LATEST = "latest AS (SELECT * FROM fitted_models ORDER BY fitted_at DESC, run_id DESC LIMIT 1)"

SCORE_DOCUMENTS_SQL = f"""
WITH {terms_ctes()}, {_scores('terms', 'sno', 'fitted_models')}
SELECT run_id, sno, margin, probability_1, prediction, labels[prediction::INTEGER + 1] AS predicted_label
FROM scored"""

_BATCH = f"""WITH {CURRENT_CTE}, {CORPUS_CTE}, {terms_ctes('corpus', 'path', 'review')}, {_LATEST},
{_scores('terms', 'path', 'latest')},
batch AS (
  SELECT s.path, s.run_id, c.label, s.labels[s.prediction::INTEGER + 1] AS predicted_label,
         CASE WHEN s.labels[2] = 'fake' THEN s.probability_1 ELSE 1 - s.probability_1 END AS probability_fake
  FROM scored s JOIN corpus c USING (path))"""

BATCH_SCORE_REVIEWS_SQL = f"{_BATCH} SELECT path, run_id, label, predicted_label, probability_fake FROM batch"

HOTEL_FAKE_SHARE_SQL = f"""{_BATCH}
SELECT regexp_extract(lower(path), '{PATH_RE}', 5) AS hotel, count(*) AS n_reviews,
       count(*) FILTER (WHERE label = 'fake') AS n_true_fake,
       count(*) FILTER (WHERE predicted_label = 'fake') AS n_flagged,
       avg(probability_fake) AS mean_probability_fake
FROM batch GROUP BY ALL"""

STREAMING_REVIEW_SCORING_SQL = f"""
WITH {VERSIONS_CTE},
keyed AS (SELECT *, path || chr(1) || CAST(modification_time AS VARCHAR) AS vkey FROM visible),
{terms_ctes('keyed', 'vkey', 'review')}, {_LATEST}, {_scores('terms', 'vkey', 'latest')}
SELECT k.path, k.modification_time, s.run_id, s.labels[s.prediction::INTEGER + 1] AS predicted_label,
       CASE WHEN s.labels[2] = 'fake' THEN s.probability_1 ELSE 1 - s.probability_1 END AS probability_fake
FROM scored s JOIN keyed k USING (vkey)"""

SQL = {
    "streaming_review_scoring": STREAMING_REVIEW_SCORING_SQL,
}
