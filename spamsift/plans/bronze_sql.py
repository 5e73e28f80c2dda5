"""DuckDB reference SQL for the bronze-table jobs (see bronze_jobs)."""

from spamsift.plans.sql_common import WS, split_of, tokens

TRAIN_TEST_SPLIT_SQL = f"SELECT sno, {split_of('sno')} AS split FROM bronze_reviews"

LOAD_WORKING_SET_SQL = "SELECT sno, review, label FROM bronze_reviews ORDER BY sno"

ASSEMBLE_DOCUMENT_SQL = """
SELECT sno, coalesce(review, '') AS document, length(coalesce(review, ''))::INTEGER AS n_chars
FROM bronze_reviews"""

TOKENIZE_SQL = f"""
SELECT sno, {tokens('review')} AS tokens, len({tokens('review')})::INTEGER AS n_tokens FROM bronze_reviews"""

SERIAL_NUMBER_SQL = """
SELECT sno, row_number() OVER (ORDER BY reviewpolarity ASC NULLS FIRST, label ASC NULLS FIRST,
                               source ASC NULLS FIRST, sno) AS serial
FROM bronze_reviews"""

CLASS_COUNTS_SQL = """
SELECT reviewpolarity, label, source, count(*) AS n_reviews, count(DISTINCT review) AS n_distinct_texts,
       count(*) / sum(count(*)) OVER () AS share
FROM bronze_reviews GROUP BY ALL"""

TRAILING_SPACE_LEAK_SQL = f"""
SELECT reviewpolarity, label, count(*) AS n,
       count(*) FILTER (WHERE regexp_matches(review, '[{WS}]$')) AS n_trailing,
       count(*) FILTER (WHERE regexp_matches(review, '^[{WS}]')) AS n_leading,
       count(*) FILTER (WHERE regexp_matches(review, '[{WS}]$')) / count(*) AS trailing_share
FROM bronze_reviews WHERE review IS NOT NULL GROUP BY ALL"""

REVIEW_LENGTH_PROFILE_SQL = f"""
SELECT reviewpolarity, label, count(*) AS n, count(*) FILTER (WHERE review IS NULL) AS n_null,
       min(length(review))::BIGINT AS min_chars, max(length(review))::BIGINT AS max_chars,
       avg(length(review)) AS avg_chars,
       avg(CASE WHEN review IS NOT NULL THEN len({tokens('review')}) END) AS avg_tokens
FROM bronze_reviews GROUP BY ALL"""

DUPLICATE_REVIEW_TEXTS_SQL = """
SELECT md5(review) AS text_md5, count(*) AS n_rows, min(sno) AS min_sno,
       list_sort(list(DISTINCT label)) AS labels, count(DISTINCT label) > 1 AS conflicting
FROM bronze_reviews WHERE review IS NOT NULL GROUP BY review HAVING count(*) >= 2"""

BRONZE_VALIDATION_SQL = f"""
WITH legal AS (
  SELECT * FROM (VALUES ('negative', 'fake', 'mturk'), ('positive', 'fake', 'mturk'),
                        ('negative', 'real', 'web'), ('positive', 'real', 'tripadvisor')) t(p, l, s)
), classes AS (
  SELECT reviewpolarity, label, source, min(sno) AS lo, max(sno) AS hi FROM bronze_reviews GROUP BY ALL
), ordered AS (
  SELECT lo, max(hi) OVER (ORDER BY reviewpolarity ASC NULLS FIRST, label ASC NULLS FIRST,
                           source ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hi
  FROM classes
)
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE review IS NULL) AS n_null_review,
       count(*) FILTER (WHERE review IS NOT NULL AND NOT regexp_matches(review, '[^{WS}]')) AS n_blank_review,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM legal WHERE p = reviewpolarity AND l = label
                                          AND s = source)) AS n_bad_class,
       (SELECT coalesce(bool_and(prev_hi IS NULL OR lo > prev_hi), true) FROM ordered) AS order_ok
FROM bronze_reviews"""

SQL = {
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "load_working_set": LOAD_WORKING_SET_SQL,
    "assemble_document": ASSEMBLE_DOCUMENT_SQL,
    "tokenize": TOKENIZE_SQL,
    "serial_number": SERIAL_NUMBER_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "trailing_space_leak": TRAILING_SPACE_LEAK_SQL,
    "review_length_profile": REVIEW_LENGTH_PROFILE_SQL,
    "duplicate_review_texts": DUPLICATE_REVIEW_TEXTS_SQL,
    "bronze_validation": BRONZE_VALIDATION_SQL,
}
