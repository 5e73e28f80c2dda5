"""Personal data and secrets in texts: fixed patterns plus a span classifier taught by weak labellers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.labelled import fit_logistic, sigmoid
from spamsift.llm.words import pieces
from spamsift.session import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_HINT = bytes(b for b in range(256) if b not in b"0123456789@=:")

_VALUE = re.compile(r"(?<![A-Za-z0-9_+/.-])[A-Za-z0-9_+/.-]{8,}+")
_NAMES = re.compile(r"(?i)(?:pass(?:word|wd|phrase)?|pwd|token|secret|credential|api[_-]?key|access[_-]?key|bearer|auth)\b")
_ASSIGNED = re.compile(r"""[=:]\s{0,2}["'`]?\Z""")
_CONTEXT = 24
_SIGN = re.compile(r"[=:]+>?")
_NAMED = re.compile(_NAMES.pattern + r"""["'`]?\s{0,2}\Z""")
_NEXT = re.compile(r",?[ \t]+[^\W\d_]")
_GIVEN = re.compile(r"""\s{0,2}(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|["'`]?([^\s"'`]\S*))""")


def _luhn(digits: str) -> bool:
    odd = sum(int(d) for d in digits[-1::-2])
    return (odd + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the fixed patterns, by start, then in the order of KINDS.

    Every search is linear in the text, however long its runs of digits.
    """
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m[0].split(".")):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _prose(text: str, start: int, end: int, sign: str) -> bool:
    """Whether a plain word after a colon is the beginning of a sentence rather than a value."""
    after = _NEXT.match(text, end)
    return "=" not in sign and text[start:end].isalpha() and text[start - 1] not in "\"'`" and after is not None


def _given(text: str) -> Iterator[tuple[int, int]]:
    """Values of any characters that directly follow a credential name and an assignment.

    "password: correct-horse" gives a value; "The secret: never give up" doesn't.
    """
    done = 0
    for sign in _SIGN.finditer(text):
        if sign.start() >= done and _NAMED.search(text, max(0, sign.start() - _CONTEXT), sign.start()):
            if value := _GIVEN.match(text, sign.end()):
                start, done = value.span(value.lastindex)
                if value.lastindex == 4:
                    done = start + len(value[4].rstrip(".,;)]}\"'`"))
                if start < done and not _prose(text, start, done, sign[0]):
                    yield start, done


def _values(text: str) -> list[tuple[int, int, bool]]:
    """``(start, end, given)`` of values with a digit and of those given for a credential name, by start."""
    out, given, at = [], list(_given(text)), 0
    for m in _VALUE.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip("."))
        while at < len(given) and given[at][1] <= start:
            at += 1
        if any(c in "0123456789" for c in m[0]) and not (at < len(given) and given[at][0] < end):
            out.append((start, end, False))
    return sorted(out + [(a, b, True) for a, b in given])


def candidates(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    """Values outside ``taken`` that might be secrets, with the labellers' votes and the value's shape.

    The first VOTES entries are votes: a pattern (long hexadecimal or mixed
    value), a gazetteer of credential names just before the value, an
    assignment as context, and mixed letters and digits. The others describe
    length and make-up.
    """
    at = 0
    for start, end, given in _values(text):
        value = text[start:end]
        digits = sum(c in "0123456789" for c in value)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        near = taken[at:at + len(KINDS)]
        if any(a <= start and end <= b if given else a < end and start < b for a, b, _ in near):
            continue
        before = text[max(0, start - _CONTEXT):start]
        letters = sum(c.isalpha() for c in value)
        plain = letters + digits == len(value)
        yield start, end, (int(plain and letters > 0 and len(value) >= 16), int(bool(_NAMES.search(before))),
                           int(bool(_ASSIGNED.search(before))), int(letters > 0 and digits >= 3),
                           int(len(value) >= 12), int(len(value) >= 32), int(plain), int(4 * digits >= len(value)))


VOTES = 4


def _readable(column: pa.Array) -> Iterator[str]:
    """Texts that may hold anything to find; others come back empty."""
    for text in column.to_pylist():
        yield text.decode("utf-8", "replace") if text and text.translate(None, _NO_HINT) else ""


def _count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in pieces(batches):
        for text in _readable(batch.column("text")):
            if text:
                counts.update(seen for *_, seen in candidates(text, base_spans(text)))
    yield pa.RecordBatch.from_pydict({"seen": pa.array([list(k) for k in counts], pa.list_(pa.int32())),
                                      "n": pa.array(list(counts.values()), pa.int64())})


def labeller_posterior(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a true span, by expectation-maximisation.

    Labellers are taken as independent given the truth; how often each votes
    for true and for false spans is estimated from all patterns and their
    counts ``n``. Starts from the majority vote.
    """
    p = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        true, false = p * n, (1 - p) * n
        share = (true.sum() + 1) / (n.sum() + 2)
        hit = (votes.T @ true + 1) / (true.sum() + 2)
        alarm = np.minimum((votes.T @ false + 1) / (false.sum() + 2), hit)  # a labeller never speaks against its own vote
        odds = np.log(share / (1 - share)) + votes @ np.log(hit / alarm) + (1 - votes) @ np.log((1 - hit) / (1 - alarm))
        p = sigmoid(odds)
    return p


def fit_secrets(docs: DataFrame) -> np.ndarray:
    """Coefficients of the span classifier, from how often each vote pattern occurs in all of ``docs``.

    What is collected has at most one row for each combination of votes and
    shapes. Without any candidate, a pattern needs most votes.
    """
    rows = (docs.select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(_count_candidates, "seen array<int>, n long")
            .groupBy("seen").agg(F.sum("n").alias("n")).collect())
    every = np.array([[(i >> j) & 1 for j in range(VOTES)] for i in range(1 << VOTES)], float)
    seen = np.array([[*v, *[0.5] * 4] for v in every] + [r.seen for r in rows], float)
    n = np.array([0.1] * len(every) + [r.n for r in rows], float)
    truth = labeller_posterior(seen[:, :VOTES], n)
    x, weight = np.concatenate([seen, seen]), np.concatenate([truth * n, (1 - truth) * n])
    weight *= min(1.0, 1e5 / weight.sum())
    return fit_logistic(x, np.repeat([1.0, 0.0], len(seen)), weight, ridge=0.1)


def _find(weights: np.ndarray):
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for text in _readable(batch.column("text")):
                found = base_spans(text) if text else []
                more = [(a, b, "secret") for a, b, seen in candidates(text, found) if weights[0] + weights[1:] @ seen > 0]
                rows.append([dict(zip(("start", "end", "kind"), x)) for x in sorted(found + more, key=lambda x: (x[0], KINDS.index(x[2])))])
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), pa.array(rows, pa.list_(span))], [*rest, "spans"])

    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind; in characters, end exclusive) for every row of ``docs``.

    E-mail and IP addresses, payment cards and phone numbers follow fixed
    patterns. Passwords, tokens and keys are found by a classifier that a
    first pass over ``docs`` trains from weak labellers, without labels. Null
    and empty texts have no spans.
    """
    weights = fit_secrets(docs)
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(_find(weights), "doc_id long, spans array<struct<start: long, end: long, kind: string>>"))


def _masked(weights: np.ndarray):
    find = _find(weights)

    def mask(text: bytes | None, spans: list[dict]) -> str | None:
        if not spans:
            return None if text is None else text.decode("utf-8", "replace")
        text, parts, at = text.decode("utf-8", "replace"), [], 0
        for span in spans:
            if span["start"] >= at:
                parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            spans = next(find(iter([batch.select(["text"])]))).column("spans").to_pylist()
            masked = pa.array([mask(*x) for x in zip(batch.column("text").to_pylist(), spans)], pa.string())
            yield pa.RecordBatch.from_arrays([masked if name == "text" else batch.column(name) for name in batch.schema.names],
                                             batch.schema.names)

    return run


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span that ``find_personal_data`` reports replaced by its kind, as in ``[EMAIL]``."""
    schema = docs.withColumn("text", F.col("text").cast("string")).schema
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(_masked(fit_secrets(docs)), schema)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in all documents."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    kinds = F.transform("spans", lambda s: s["kind"])

    def count(kind):
        return F.size(F.filter(kinds, lambda found: found == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
