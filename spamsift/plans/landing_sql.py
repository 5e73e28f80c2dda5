"""DuckDB reference SQL for the landing, raw-table and streaming jobs."""

from spamsift.plans.sql_common import WS, trim_ws

# Review path rule, matched on the lower-cased path.
PATH_RE = (r"^(negative|positive)_polarity/(deceptive_from_mturk|truthful_from_web|truthful_from_tripadvisor)"
           r"/fold([1-5])/([dt])_([a-z]+)_([0-9]+)\.txt$")


def _group(i: int) -> str:
    return f"regexp_extract(lower(path), '{PATH_RE}', {i})"


CURRENT_CTE = """current AS (
  SELECT path, arg_max(content, (modification_time, listed_at, content)) AS content,
         arg_max(modification_time, (modification_time, listed_at, content)) AS modification_time,
         arg_max(length, (modification_time, listed_at, content, length)) AS length,
         arg_max(listed_at, (modification_time, listed_at, content)) AS listed_at,
         count(DISTINCT (modification_time, content)) AS versions, min(listed_at) AS first_listed_at
  FROM review_files GROUP BY path)"""

_REVIEW = "regexp_replace(content, '\\r?\\n$', '')"

CORPUS_CTE = f"""corpus AS (
  SELECT path, {_REVIEW} AS review, {_group(1)} AS reviewpolarity,
         split_part({_group(2)}, '_from_', 2) AS source,
         CASE WHEN starts_with({_group(2)}, 'deceptive') THEN 'fake' ELSE 'real' END AS label
  FROM current
  WHERE regexp_full_match(lower(path), '{PATH_RE[1:-1]}') AND regexp_matches({_REVIEW}, '[^{WS}]'))"""

CURRENT_FILE_VERSIONS_SQL = f"""
WITH {CURRENT_CTE}
SELECT path, content, modification_time, length, listed_at, versions, first_listed_at FROM current"""

CORPUS_INGEST_SQL = f"WITH {CURRENT_CTE}, {CORPUS_CTE} SELECT path, review, reviewpolarity, source, label FROM corpus"

REVIEW_FILE_QUARANTINE_SQL = f"""
WITH {CURRENT_CTE}
SELECT path, CASE WHEN NOT regexp_full_match(lower(path), '{PATH_RE[1:-1]}') THEN 'not_review_path'
                  WHEN length <> strlen(content) THEN 'length_mismatch'
                  WHEN NOT regexp_matches(content, '[^{WS}]') THEN 'blank_content' END AS reason,
       modification_time
FROM current
WHERE NOT regexp_full_match(lower(path), '{PATH_RE[1:-1]}') OR length <> strlen(content)
   OR NOT regexp_matches(content, '[^{WS}]')"""

PATH_METADATA_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE}
SELECT path, {_group(3)}::INTEGER AS fold, {_group(4)} AS class_letter, {_group(5)} AS hotel,
       TRY_CAST({_group(6)} AS BIGINT) AS counter
FROM corpus"""

_LINES = f"""lines AS (
  SELECT c.path, l.line_no::INTEGER AS line_no, l.line, c.reviewpolarity, c.source, c.label
  FROM corpus c
  JOIN current cur USING (path),
  LATERAL (SELECT unnest(s) AS line, unnest(generate_series(1, len(s))) AS line_no
           FROM (SELECT regexp_split_to_array(cur.content, '\\r\\n|\\n|\\r') AS s)) l
  WHERE length(l.line) > 0)"""

TEXT_SCAN_SQL = f"WITH {CURRENT_CTE}, {CORPUS_CTE}, {_LINES} SELECT * FROM lines"

COPIED_REVIEW_FILES_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE},
t AS (SELECT path, label, md5({trim_ws('review')}) AS text_md5 FROM corpus),
g AS (SELECT text_md5, count(*) AS n_paths, min(path) AS first_path, count(DISTINCT label) = 1 AS same_label
      FROM t GROUP BY text_md5 HAVING count(*) >= 2)
SELECT t.path, text_md5, g.n_paths, g.first_path, g.same_label FROM t JOIN g USING (text_md5)"""

_PLACE = f"""placed AS (SELECT c.*, {_group(3)}::INTEGER AS fold, {_group(5)} AS hotel FROM corpus c)"""

HOTEL_FOLD_PROFILE_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE}, {_PLACE}
SELECT hotel, min(fold) AS fold, count(DISTINCT fold) AS n_folds, count(*) AS n_reviews,
       count(*) FILTER (WHERE label = 'fake') AS n_fake, count(*) FILTER (WHERE label = 'real') AS n_real,
       count(*) FILTER (WHERE reviewpolarity = 'positive') AS n_positive,
       count(*) FILTER (WHERE reviewpolarity = 'negative') AS n_negative,
       count(*) / (SELECT count(*) FROM placed) AS share
FROM placed GROUP BY hotel"""

FOLD_INTEGRITY_CHECK_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE}, {_PLACE},
hotel_folds AS (SELECT hotel, count(DISTINCT fold) AS k FROM placed GROUP BY hotel)
SELECT fold, count(DISTINCT hotel) AS n_hotels,
       count(DISTINCT hotel) FILTER (WHERE k > 1) AS n_shared_hotels, count(*) AS n_reviews,
       count(*) FILTER (WHERE label = 'fake') AS n_fake, count(*) FILTER (WHERE label = 'real') AS n_real
FROM placed JOIN hotel_folds USING (hotel) GROUP BY fold"""

PARTITIONED_WRITE_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE}
SELECT reviewpolarity, source, label, count(*) AS n_reviews, sum(length(review))::BIGINT AS n_chars
FROM corpus GROUP BY ALL"""

RAW_TABLE_PARTITIONS_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE}, {_LINES}
SELECT reviewpolarity, source, label, count(*) AS n_rows, 0::BIGINT AS n_before_recovery FROM lines GROUP BY ALL"""

SETUP_RAW_REVIEW_TABLE_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE}, {_LINES}
SELECT line AS review, reviewpolarity, source, label FROM lines"""

BUILD_BRONZE_TABLE_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE}, {_LINES}
SELECT row_number() OVER (ORDER BY reviewpolarity, label, source, path, line_no) AS sno, line AS review,
       reviewpolarity, label, source
FROM lines"""

BRONZE_MERGE_NEW_REVIEWS_SQL = f"""
WITH {CURRENT_CTE}, {CORPUS_CTE},
firsts AS (SELECT review, arg_min(path, (reviewpolarity, label, source, path)) AS path
           FROM corpus GROUP BY review),
new AS (SELECT c.* FROM corpus c JOIN firsts f USING (review, path)
        WHERE NOT EXISTS (SELECT 1 FROM bronze_reviews b WHERE b.review = c.review))
SELECT (SELECT coalesce(max(sno), 0) FROM bronze_reviews)
         + row_number() OVER (ORDER BY reviewpolarity, label, source, path) AS sno,
       path, review, reviewpolarity, label, source
FROM new"""

VERSIONS_CTE = f"""versions AS (
  SELECT path, modification_time, max(content) AS content, min(listed_at) AS first_listed_at
  FROM review_files WHERE regexp_full_match(lower(path), '{PATH_RE[1:-1]}') GROUP BY path, modification_time),
visible AS (
  SELECT path, modification_time, first_listed_at, {_REVIEW} AS review, {_group(1)} AS reviewpolarity,
         split_part({_group(2)}, '_from_', 2) AS source,
         CASE WHEN starts_with({_group(2)}, 'deceptive') THEN 'fake' ELSE 'real' END AS label
  FROM versions WHERE regexp_matches({_REVIEW}, '[^{WS}]'))"""

INCREMENTAL_REVIEW_INGEST_SQL = f"""
WITH {VERSIONS_CTE}
SELECT path, modification_time, review, reviewpolarity, source, label FROM visible"""

STREAMING_DAILY_REVIEW_COUNTS_SQL = f"""
WITH {VERSIONS_CTE}
SELECT CAST(modification_time AS DATE) AS day, label, count(*) AS n_versions,
       count(*) FILTER (WHERE first_listed_at > modification_time + INTERVAL 24 HOURS) AS n_late
FROM visible GROUP BY ALL"""

REVIEW_UPSERT_BY_PATH_SQL = f"""
WITH latest AS (
  SELECT path, arg_max(content, (modification_time, content)) AS content, max(modification_time) AS modification_time,
         count(DISTINCT (modification_time, content)) AS n_versions
  FROM review_files WHERE regexp_full_match(lower(path), '{PATH_RE[1:-1]}') GROUP BY path)
SELECT path, {_REVIEW} AS review, {_group(1)} AS reviewpolarity, split_part({_group(2)}, '_from_', 2) AS source,
       CASE WHEN starts_with({_group(2)}, 'deceptive') THEN 'fake' ELSE 'real' END AS label,
       modification_time, n_versions
FROM latest WHERE regexp_matches({_REVIEW}, '[^{WS}]')"""

SQL = {
    "current_file_versions": CURRENT_FILE_VERSIONS_SQL,
    "corpus_ingest": CORPUS_INGEST_SQL,
    "review_file_quarantine": REVIEW_FILE_QUARANTINE_SQL,
    "path_metadata": PATH_METADATA_SQL,
    "text_scan": TEXT_SCAN_SQL,
    "copied_review_files": COPIED_REVIEW_FILES_SQL,
    "hotel_fold_profile": HOTEL_FOLD_PROFILE_SQL,
    "fold_integrity_check": FOLD_INTEGRITY_CHECK_SQL,
    "partitioned_write": PARTITIONED_WRITE_SQL,
    "raw_table_partitions": RAW_TABLE_PARTITIONS_SQL,
    "setup_raw_review_table": SETUP_RAW_REVIEW_TABLE_SQL,
    "bronze_merge_new_reviews": BRONZE_MERGE_NEW_REVIEWS_SQL,
    "build_bronze_table": BUILD_BRONZE_TABLE_SQL,
    "incremental_review_ingest": INCREMENTAL_REVIEW_INGEST_SQL,
    "streaming_daily_review_counts": STREAMING_DAILY_REVIEW_COUNTS_SQL,
    "review_upsert_by_path": REVIEW_UPSERT_BY_PATH_SQL,
}
