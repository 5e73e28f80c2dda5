"""Parsing review file paths of the landing corpus.

A review path has the form
``<pol>_polarity/<cls>_from_<origin>/fold<k>/<x>_<hotel>_<n>.txt``; all of a
review's class values and its fold live in the path. Matching ignores letter
case, and anything else (READMEs, partial uploads, unknown folders, extra
levels) is not a review path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 polarity, 2 class folder, 3 fold digit, 4 class letter, 5 hotel, 6 counter.
REVIEW_PATH_PATTERN = (
    r"^(?i)(negative|positive)_polarity/"
    r"(deceptive_from_mturk|truthful_from_web|truthful_from_tripadvisor)/"
    r"fold([1-5])/([dt])_([a-z]+)_([0-9]+)\.txt\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_review_path(path: str | Column) -> Column:
    return F.coalesce(_col(path).rlike(REVIEW_PATH_PATTERN), F.lit(False))


def _group(path: str | Column, idx: int) -> Column:
    return F.regexp_extract(_col(path), REVIEW_PATH_PATTERN, idx)


def polarity(path: str | Column) -> Column:
    return F.lower(_group(path, 1))


def class_folder(path: str | Column) -> Column:
    return F.lower(_group(path, 2))


def source(path: str | Column) -> Column:
    """Origin of the review, lower case: mturk, web or tripadvisor."""
    return F.substring_index(class_folder(path), "_from_", -1)


def label(path: str | Column) -> Column:
    """fake for deceptive reviews, real for truthful ones."""
    return F.when(F.startswith(class_folder(path), F.lit("deceptive")), F.lit("fake")).otherwise(F.lit("real"))


def fold(path: str | Column) -> Column:
    return _group(path, 3).cast("int")


def class_letter(path: str | Column) -> Column:
    return F.lower(_group(path, 4))


def hotel(path: str | Column) -> Column:
    return F.lower(_group(path, 5))


def counter(path: str | Column) -> Column:
    """The file counter; null when it does not fit a signed 64-bit integer."""
    digits = _group(path, 6)
    return F.when(F.length(digits) == 0, F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))
