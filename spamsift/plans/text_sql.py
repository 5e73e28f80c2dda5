"""DuckDB reference SQL for the text jobs (see text_jobs)."""

from spamsift.plans.sql_common import LEMMA_CTE, STOP_SET_CTE, terms_ctes, tokens

STOP_WORD_SET_SQL = f"WITH {STOP_SET_CTE} SELECT lang, word, n_rows FROM stop_set"

RESOLVE_LEMMA_DICTIONARY_SQL = f"WITH {LEMMA_CTE} SELECT form, lemma, n_lemmas FROM lemma_dict"

REMOVE_STOP_WORDS_SQL = f"""
WITH {STOP_SET_CTE}
SELECT sno, list_filter({tokens('review')}, lambda t: NOT list_contains(en_stop.sw, lower(t))) AS clean_tokens,
       len(list_filter({tokens('review')}, lambda t: NOT list_contains(en_stop.sw, lower(t))))::INTEGER AS n_clean
FROM bronze_reviews, en_stop"""

NORMALIZE_TOKENS_SQL = f"""
WITH {terms_ctes()}
SELECT k AS sno, normalized, len(normalized)::INTEGER AS n_normalized FROM norm"""

LEMMATIZE_SQL = f"""
WITH {terms_ctes()}
SELECT sno, terms AS lemmas FROM terms"""

CLEAN_REVIEW_TERMS_SQL = f"""
WITH {terms_ctes()}
SELECT sno, terms, len(terms)::INTEGER AS n_terms, array_to_string(terms, ' ') AS joined FROM terms"""

NON_ASCII_TOKEN_LOSS_SQL = f"""
WITH {terms_ctes()},
toks AS (SELECT k AS sno, lower(unnest(clean_tokens)) AS token FROM clean)
SELECT token, regexp_replace(token, '[^a-z0-9_]', '', 'g') AS ascii_form,
       regexp_replace(token, '[^\\p{{L}}\\p{{N}}_]', '', 'g') AS unicode_form,
       count(*) AS n_occurrences, count(DISTINCT sno) AS n_reviews
FROM toks WHERE regexp_matches(token, '[^\\x00-\\x7F]') GROUP BY token"""

TOP_TERMS_BY_LABEL_SQL = f"""
WITH {terms_ctes()},
occ AS (SELECT b.label, t.sno, unnest(t.terms) AS term FROM terms t JOIN bronze_reviews b USING (sno)),
counts AS (SELECT label, term, count(*) AS n_occurrences, count(DISTINCT sno) AS n_reviews FROM occ GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n_occurrences DESC, term) AS rank FROM counts)
SELECT label, rank::INTEGER AS rank, term, n_occurrences, n_reviews FROM ranked WHERE rank <= 20"""

TERM_LABEL_LOG_ODDS_SQL = f"""
WITH {terms_ctes()},
occ AS (SELECT b.label, t.sno, unnest(t.terms) AS term FROM terms t JOIN bronze_reviews b USING (sno)
        WHERE b.label IN ('fake', 'real')),
per_term AS (
  SELECT term, count(DISTINCT sno) AS n_reviews, count(*) FILTER (WHERE label = 'fake') AS count_fake,
         count(*) FILTER (WHERE label = 'real') AS count_real
  FROM occ GROUP BY term),
tot AS (SELECT count(*) AS v, sum(count_fake) AS tf, sum(count_real) AS tr FROM per_term)
SELECT term, n_reviews, count_fake, count_real,
       ln((count_fake + 1) / (tot.tf + tot.v)) - ln((count_real + 1) / (tot.tr + tot.v)) AS log_odds
FROM per_term, tot WHERE n_reviews >= 5"""

SQL = {
    "stop_word_set": STOP_WORD_SET_SQL,
    "resolve_lemma_dictionary": RESOLVE_LEMMA_DICTIONARY_SQL,
    "remove_stop_words": REMOVE_STOP_WORDS_SQL,
    "normalize_tokens": NORMALIZE_TOKENS_SQL,
    "lemmatize": LEMMATIZE_SQL,
    "clean_review_terms": CLEAN_REVIEW_TERMS_SQL,
    "non_ascii_token_loss": NON_ASCII_TOKEN_LOSS_SQL,
    "top_terms_by_label": TOP_TERMS_BY_LABEL_SQL,
    "term_label_log_odds": TERM_LABEL_LOG_ODDS_SQL,
}
