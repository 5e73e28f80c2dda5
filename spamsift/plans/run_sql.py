"""DuckDB reference SQL for the run audits (see run_jobs)."""

_ROWS = "rows AS (SELECT DISTINCT * FROM scored_reviews)"


def _decode(labels: str, idx: str) -> str:
    return (f"CASE WHEN {idx} IS NOT NULL AND NOT isnan({idx}) AND {idx} = floor({idx}) AND {idx} >= 0 "
            f"AND {idx} < len({labels}) THEN {labels}[{idx}::INTEGER + 1] END")


_WF1 = """
cells AS (SELECT run_id, split, label_index, prediction, count(*) AS n FROM rows
          WHERE prediction IS NOT NULL GROUP BY ALL),
support AS (SELECT run_id, split, label_index AS c, sum(n) AS n_c,
                   sum(n) FILTER (WHERE label_index = prediction) AS tp FROM cells GROUP BY ALL),
predicted AS (SELECT run_id, split, prediction AS c, sum(n) AS p_c FROM cells GROUP BY ALL),
wf1 AS (SELECT s.run_id, s.split, sum(n_c) AS n_scored,
               sum(n_c * 2.0 * coalesce(tp, 0) / (n_c + coalesce(p_c, 0))) / sum(n_c) AS weighted_f1
        FROM support s LEFT JOIN predicted p USING (run_id, split, c) GROUP BY ALL)"""

WEIGHTED_F1_SQL = f"""
WITH {_ROWS}, {_WF1},
groups AS (SELECT run_id, split, count(*) FILTER (WHERE prediction IS NULL) AS n_unscored FROM rows GROUP BY ALL)
SELECT g.run_id, g.split, coalesce(w.n_scored, 0)::BIGINT AS n_scored, g.n_unscored, w.weighted_f1
FROM groups g LEFT JOIN wf1 w USING (run_id, split)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_ROWS}
SELECT r.run_id, r.split, r.label_index, r.prediction, {_decode('f.labels', 'r.label_index')} AS true_label,
       {_decode('f.labels', 'r.prediction')} AS predicted_label, count(*) AS n
FROM rows r LEFT JOIN fitted_models f USING (run_id) GROUP BY ALL"""

PER_CLASS_F1_SQL = f"""
WITH {_ROWS},
scored AS (SELECT * FROM rows WHERE prediction IS NOT NULL),
per_label AS (
  SELECT s.run_id, s.split, s.label, count(*) AS support,
         CASE WHEN any_value(f.labels) IS NULL THEN min(s.label_index)
              WHEN list_position(any_value(f.labels), s.label) IS NOT NULL
              THEN (list_position(any_value(f.labels), s.label) - 1)::DOUBLE END AS idx
  FROM scored s LEFT JOIN fitted_models f USING (run_id) GROUP BY s.run_id, s.split, s.label),
counted AS (
  SELECT p.*, (SELECT count(*) FROM scored x WHERE x.run_id = p.run_id AND x.split = p.split
                                               AND x.prediction = p.idx) AS predicted,
         (SELECT count(*) FROM scored x WHERE x.run_id = p.run_id AND x.split = p.split
                                          AND x.prediction = p.idx AND x.label = p.label) AS tp
  FROM per_label p)
SELECT run_id, split, label, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / predicted END AS precision, tp / support AS recall,
       2.0 * tp / (support + predicted) AS f1
FROM counted"""

MAJORITY_BASELINE_F1_SQL = f"""
WITH {_ROWS}, {_WF1},
scored AS (SELECT * FROM rows WHERE prediction IS NOT NULL),
majority AS (
  SELECT run_id, label_index AS majority_index FROM (
    SELECT run_id, label_index, row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, label_index) AS r
    FROM scored WHERE split = 'train' GROUP BY run_id, label_index) WHERE r = 1),
per_split AS (
  SELECT s.run_id, s.split, m.majority_index, count(*) AS total,
         count(*) FILTER (WHERE s.label_index = m.majority_index) AS nm
  FROM scored s LEFT JOIN majority m USING (run_id) GROUP BY ALL)
SELECT p.run_id, p.split, p.majority_index,
       CASE WHEN p.majority_index IS NOT NULL THEN (nm / total) * (2.0 * nm / (nm + total)) END AS majority_f1,
       w.weighted_f1 AS model_f1,
       w.weighted_f1 - CASE WHEN p.majority_index IS NOT NULL THEN (nm / total) * (2.0 * nm / (nm + total)) END
         AS lift
FROM per_split p LEFT JOIN wf1 w USING (run_id, split)"""

_DECODED = f"""decoded AS (
  SELECT r.*, {_decode('f.labels', 'r.prediction')} AS predicted_label FROM rows r LEFT JOIN fitted_models f USING (run_id))"""

DECODE_PREDICTIONS_SQL = f"""
WITH {_ROWS}, {_DECODED}
SELECT run_id, sno, split, label, predicted_label,
       CASE WHEN predicted_label IS NOT NULL AND probability IS NOT NULL AND prediction < len(probability)
            THEN probability[prediction::INTEGER + 1] END AS probability_predicted,
       predicted_label = label AS correct
FROM decoded"""

RUN_AGREEMENT_SQL = f"""
WITH {_ROWS}, {_DECODED},
latest AS (
  SELECT run_id, sno, predicted_label FROM (
    SELECT run_id, sno, predicted_label,
           row_number() OVER (PARTITION BY run_id, sno ORDER BY scored_at DESC, predicted_label) AS r
    FROM decoded WHERE predicted_label IS NOT NULL) WHERE r = 1),
runs AS (SELECT DISTINCT run_id FROM scored_reviews),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b FROM runs a JOIN runs b ON a.run_id < b.run_id),
common AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_common,
         count(*) FILTER (WHERE a.predicted_label = b.predicted_label) AS n_agree
  FROM latest a JOIN latest b ON a.sno = b.sno AND a.run_id < b.run_id GROUP BY ALL)
SELECT p.run_a, p.run_b, coalesce(n_common, 0) AS n_common, coalesce(n_agree, 0) AS n_agree,
       CASE WHEN coalesce(n_common, 0) > 0 THEN n_agree / n_common END AS agreement
FROM pairs p LEFT JOIN common c USING (run_a, run_b)"""

CALIBRATION_BINS_SQL = f"""
WITH {_ROWS},
p AS (
  SELECT r.run_id, r.label,
         CASE WHEN list_position(f.labels, 'fake') IS NOT NULL AND list_position(f.labels, 'fake') <= len(r.probability)
              THEN r.probability[list_position(f.labels, 'fake')] END AS p_fake
  FROM rows r JOIN fitted_models f USING (run_id)
  WHERE r.split = 'test' AND r.probability IS NOT NULL)
SELECT run_id, least(floor(p_fake * 10), 9)::INTEGER AS bin, count(*) AS n, avg(p_fake) AS mean_p_fake,
       avg(CASE WHEN label = 'fake' THEN 1.0 ELSE 0.0 END) AS fake_share
FROM p WHERE p_fake IS NOT NULL GROUP BY ALL"""

SCORED_ROWS_AUDIT_SQL = f"""
WITH {_ROWS},
flagged AS (
  SELECT r.run_id, f.run_id IS NOT NULL AS in_run,
         r.prediction IS NULL AS null_prediction,
         r.prediction IS NOT NULL AND (f.run_id IS NULL OR {_decode('f.labels', 'r.prediction')} IS NULL) AS bad_index,
         b.sno IS NULL AS unknown_sno,
         coalesce((f.run_id IS NOT NULL AND ({_decode('f.labels', 'r.label_index')} IS NULL
                    OR {_decode('f.labels', 'r.label_index')} <> r.label))
                  OR (b.label IS NOT NULL AND b.label <> r.label), false) AS label_mismatch
  FROM rows r LEFT JOIN fitted_models f USING (run_id) LEFT JOIN bronze_reviews b USING (sno)),
totals AS (SELECT run_id, count(*) AS n_rows FROM scored_reviews GROUP BY run_id)
SELECT t.run_id, bool_or(in_run) AS in_fitted_models, any_value(t.n_rows) AS n_rows,
       any_value(t.n_rows) - count(*) AS n_repeated,
       count(*) FILTER (WHERE null_prediction) AS n_null_prediction,
       count(*) FILTER (WHERE bad_index) AS n_bad_index,
       count(*) FILTER (WHERE unknown_sno) AS n_unknown_sno,
       count(*) FILTER (WHERE label_mismatch) AS n_label_mismatch
FROM totals t JOIN flagged USING (run_id) GROUP BY t.run_id"""

TOP_MODEL_TERMS_SQL = """
WITH mt AS (SELECT DISTINCT ON (run_id, term_index) * FROM model_terms),
dir AS (
  SELECT m.run_id, f.labels[2] AS towards_label, m.term, m.coef, -m.coef AS k, 1 AS d
  FROM mt m JOIN fitted_models f USING (run_id) WHERE m.coef > 0
  UNION ALL
  SELECT m.run_id, f.labels[1], m.term, m.coef, m.coef, 0 FROM mt m JOIN fitted_models f USING (run_id) WHERE m.coef < 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, d ORDER BY k, term) AS rank FROM dir)
SELECT run_id, towards_label, rank::INTEGER AS rank, term, coef FROM ranked WHERE rank <= 10"""

VOCABULARY_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT run_id, term FROM model_terms),
sizes AS (SELECT run_id, count(*) AS n FROM v GROUP BY run_id),
common AS (SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_common
           FROM v a JOIN v b ON a.term = b.term AND a.run_id < b.run_id GROUP BY ALL)
SELECT a.run_id AS run_a, b.run_id AS run_b, a.n AS n_a, b.n AS n_b, coalesce(c.n_common, 0) AS n_common,
       coalesce(c.n_common, 0) / (a.n + b.n - coalesce(c.n_common, 0)) AS jaccard
FROM sizes a JOIN sizes b ON a.run_id < b.run_id
LEFT JOIN common c ON c.run_a = a.run_id AND c.run_b = b.run_id"""

_SPLIT_F1 = f"""{_ROWS}, {_WF1},
per_run AS (SELECT run_id, max(weighted_f1) FILTER (WHERE split = 'train') AS training_f1,
                   max(weighted_f1) FILTER (WHERE split = 'test') AS test_f1 FROM wf1 GROUP BY run_id)"""

RUN_LEADERBOARD_SQL = f"""
WITH {_SPLIT_F1}
SELECT f.run_id, f.run_name, f.reg_param, f.vocab_size, p.training_f1, p.test_f1,
       row_number() OVER (ORDER BY p.test_f1 DESC NULLS LAST, f.fitted_at DESC, f.run_id)::INTEGER AS rank
FROM fitted_models f LEFT JOIN per_run p USING (run_id)"""

RUN_METRICS_SQL = f"""
WITH {_SPLIT_F1}
SELECT f.run_id, f.run_name, 'training_f1' AS metric, p.training_f1 AS value
FROM fitted_models f LEFT JOIN per_run p USING (run_id)
UNION ALL
SELECT f.run_id, f.run_name, 'test_f1', p.test_f1 FROM fitted_models f LEFT JOIN per_run p USING (run_id)"""

SQL = {
    "weighted_f1": WEIGHTED_F1_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "per_class_f1": PER_CLASS_F1_SQL,
    "majority_baseline_f1": MAJORITY_BASELINE_F1_SQL,
    "decode_predictions": DECODE_PREDICTIONS_SQL,
    "run_agreement": RUN_AGREEMENT_SQL,
    "calibration_bins": CALIBRATION_BINS_SQL,
    "scored_rows_audit": SCORED_ROWS_AUDIT_SQL,
    "top_model_terms": TOP_MODEL_TERMS_SQL,
    "vocabulary_overlap": VOCABULARY_OVERLAP_SQL,
    "run_leaderboard": RUN_LEADERBOARD_SQL,
    "run_metrics": RUN_METRICS_SQL,
}
