"""Column expressions for review text.

All helpers return ``Column`` objects built from Spark's own SQL functions, so
they run inside whole-stage code generation on the executors and never move
rows through Python.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of non-space characters that starts and ends with a letter,
# digit or underscore (inner punctuation stays, as in "Wi-Fi" or "1/2"), or a
# run of punctuation, which becomes a token of its own. Neither pattern ever
# steps back, so the time grows with the length of a text only.
WORD_PATTERN = r"[\p{L}\p{N}_]++(?:[^\p{L}\p{N}_ \t\n\f\r]++[\p{L}\p{N}_]++)*+"
TOKEN_PATTERN = WORD_PATTERN + r"|[^\p{L}\p{N}_ \t\n\f\r]++"

# Characters deleted from a lower-cased token: anything but ASCII letters,
# digits and underscore. The Unicode option keeps every letter and number.
ASCII_CLEANUP_PATTERN = r"[^a-z0-9_]"
UNICODE_CLEANUP_PATTERN = r"[^\p{L}\p{N}_]"
# Tokens that both patterns leave as they are, which most tokens of a review are.
CLEAN_TOKEN = r"\A[a-z0-9_]*+\z"
USUAL_PATTERNS = (ASCII_CLEANUP_PATTERN, UNICODE_CLEANUP_PATTERN)

# Unicode white space (the White_Space property), as Java regular expressions
# understand it.
WHITE_SPACE = r"\p{IsWhite_Space}"
# The same characters one by one.
WHITE_SPACE_CHARACTERS = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document(c: str | Column) -> Column:
    """The document text later stages read: the value, or '' when null."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def n_code_points(c: str | Column) -> Column:
    """Length in Unicode code points (Spark's char_length counts code points)."""
    return F.char_length(_col(c))


def tokenize(c: str | Column) -> Column:
    """Ordered word and punctuation tokens of a text; null text gives []."""
    return F.regexp_extract_all(document(c), F.lit(TOKEN_PATTERN), 0)


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, looking at the ends of a text only."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARACTERS))


def has_text(c: str | Column) -> Column:
    """True when the value holds a character other than white space."""
    return F.coalesce(_col(c).rlike(f"[^{WHITE_SPACE}]"), F.lit(False))


def starts_with_white_space(c: str | Column) -> Column:
    return _col(c).rlike(f"^[{WHITE_SPACE}]")


def ends_with_white_space(c: str | Column) -> Column:
    return _col(c).rlike(f"[{WHITE_SPACE}]\\z")


def string_array_literal(values: Iterable[str]) -> Column:
    """A constant array<string> built from Python strings."""
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def drop_stop_words(tokens: str | Column, stop_words: Iterable[str]) -> Column:
    """Tokens whose lower case is not a stop word, order and repeats kept."""
    stop = sorted(set(stop_words))
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def normalize(tokens: str | Column, pattern: str = ASCII_CLEANUP_PATTERN) -> Column:
    """Lower-case each token, delete characters matching ``pattern``, drop empties.

    Replacing costs several times as much as a look at the token, so tokens
    that the usual patterns don't change are passed through.
    """
    def cleaned(token: Column) -> Column:
        replaced = F.regexp_replace(token, F.lit(pattern), F.lit(""))
        return F.when(token.rlike(CLEAN_TOKEN), token).otherwise(replaced) if pattern in USUAL_PATTERNS else replaced

    return F.filter(F.transform(F.transform(_col(tokens), F.lower), cleaned), lambda t: F.length(t) > 0)


def lemma_lookup(tokens: str | Column, lemmas: Mapping[str, str]) -> Column:
    """Replace each token found in ``lemmas`` by its lemma; others pass through.

    The lookup happens once per token, so a lemma is never looked up again.
    Spark searches a map key by key, so the dictionary is dealt out by hash to
    as many small maps as it has forms: a lookup takes as long with 100,000
    forms as with ten.
    """
    if not lemmas:
        return _col(tokens)
    maps: list[dict[str, str]] = [{} for _ in lemmas]
    for form, lemma in lemmas.items():
        maps[crc32(form.encode()) % len(maps)][form] = lemma
    table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")
    return F.transform(_col(tokens), lambda t: F.coalesce(
        F.try_element_at(F.get(table, F.pmod(F.crc32(t), F.lit(len(maps))).cast("int")), t), t))


def clean_terms(c: str | Column, stop_words: Iterable[str], lemmas: Mapping[str, str],
                pattern: str = ASCII_CLEANUP_PATTERN) -> Column:
    """The whole text preparation: tokens, stop words, normalization, lemmas.

    Stop words are filtered first, so the costlier per-token normalization
    and lookup only run on the tokens that remain. The usual patterns leave
    nothing of a token of punctuation, so such tokens aren't made at all.
    """
    tokens = F.regexp_extract_all(document(c), F.lit(WORD_PATTERN), 0) if pattern in USUAL_PATTERNS else tokenize(c)
    return lemma_lookup(normalize(drop_stop_words(tokens, stop_words), pattern), lemmas)


def explode_items(arr: str | Column, name: str) -> tuple[Column, Column]:
    """A generator over the elements of a computed array, and the filter that drops its null rows.

    ``explode_outer`` plus an explicit filter gives the same rows as
    ``explode`` on arrays without null elements, but it keeps Spark from
    inferring a ``size(arr) > 0`` filter and pushing it below the projection,
    which would evaluate an expensive array expression (the text chain) twice.
    """
    return F.explode_outer(_col(arr)).alias(name), F.col(name).isNotNull()


def occurrences(arr: str | Column) -> Column:
    """The array's elements, sorted, each with ``first`` true on its first occurrence.

    Exploding this and aggregating ``count(*)`` and ``sum(first)`` per element
    gives occurrences and the number of rows containing it in one map-side
    combined aggregation, with no per-row shuffle (sorting is within the row).
    """
    # As the item of an array of one, the sorted array has a name inside the lambda and isn't sorted anew for every element.
    marked = F.transform(F.array(F.array_sort(_col(arr))), lambda ordered: F.transform(ordered, lambda x, i: F.struct(
        x.alias("term"), F.when(i == 0, F.lit(True)).otherwise(x != F.get(ordered, i - 1)).alias("first"))))
    return F.get(marked, F.lit(0))
