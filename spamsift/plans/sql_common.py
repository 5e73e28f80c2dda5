"""SQL fragments shared by the DuckDB reference queries of the jobs.

These DuckDB statements restate what each job returns in plain SQL over the
tables (registered as views under their names); tests compare the Spark jobs
with them. Regular expressions use RE2 syntax.
"""

# Unicode White_Space characters as an RE2 character-class body.
WS = r"\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

TOKEN_RE = r"[\p{L}\p{N}_](?:[^ \t\n\f\r]*[\p{L}\p{N}_])?|[^\p{L}\p{N}_ \t\n\f\r]+"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def tokens(expr: str) -> str:
    return f"regexp_extract_all(coalesce({expr}, ''), '{TOKEN_RE}')"


STOP_SET_CTE = f"""
stop_set AS (
  SELECT lower({trim_ws('lang')}) AS lang, lower({trim_ws('word')}) AS word, count(*) AS n_rows
  FROM stop_words
  WHERE length(lower({trim_ws('word')})) > 0
  GROUP BY 1, 2
),
en_stop AS (SELECT coalesce(list(word), []::VARCHAR[]) AS sw FROM stop_set WHERE lang = 'en')"""

LEMMA_CTE = f"""
lemma_dict AS (
  SELECT form, min(lemma) AS lemma, count(DISTINCT lemma)::INTEGER AS n_lemmas
  FROM (SELECT lower({trim_ws('form')}) AS form, lower({trim_ws('lemma')}) AS lemma FROM lemma_pairs)
  WHERE length(form) > 0 AND length(lemma) > 0
  GROUP BY form
)"""


def terms_ctes(source: str = "bronze_reviews", key: str = "sno", text: str = "review") -> str:
    """CTEs ending in ``terms(key, terms)``: the whole text preparation of ``source``."""
    return f"""{STOP_SET_CTE},
{LEMMA_CTE},
tok AS (SELECT {key} AS k, {tokens(text)} AS tokens FROM {source}),
clean AS (
  SELECT k, list_filter(tokens, lambda t: NOT list_contains(en_stop.sw, lower(t))) AS clean_tokens
  FROM tok, en_stop
),
norm AS (
  SELECT k, list_filter(list_transform(clean_tokens, lambda t: regexp_replace(lower(t), '[^a-z0-9_]', '', 'g')),
                        lambda t: length(t) > 0) AS normalized
  FROM clean
),
norm_tokens AS (
  SELECT k, unnest(normalized) AS tok, unnest(generate_series(1, len(normalized))) AS pos FROM norm
),
lemmas AS (
  SELECT n.k, list(coalesce(d.lemma, n.tok) ORDER BY n.pos) AS lemmas
  FROM norm_tokens n LEFT JOIN lemma_dict d ON d.form = n.tok
  GROUP BY n.k
),
terms AS (
  SELECT norm.k AS {key}, coalesce(lemmas.lemmas, []::VARCHAR[]) AS terms
  FROM norm LEFT JOIN lemmas ON lemmas.k = norm.k
)"""


SPLIT_EXPR = "CASE WHEN ('0x' || substr(md5('42:' || CAST({id} AS VARCHAR)), 1, 8))::BIGINT % 10000 < 8000 " \
             "THEN 'train' ELSE 'test' END"


def split_of(id_col: str) -> str:
    return SPLIT_EXPR.format(id=id_col)
