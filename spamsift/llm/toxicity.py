"""Toxicity scores from a weighted grammar of insults, threats, targets, negation and reported speech."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.llm.components import free_name
from spamsift.llm.labelled import fit_logistic, fold, labelled_sample
from spamsift.llm.words import PUNCTUATION, lower_ascii, pieces
from spamsift.session import read_table

#: Word lists in English, German, French and Spanish.
INSULTS = """idiot moron stupid pathetic worthless loser scum trash clown disgusting imbecile dumb
dumm idiotisch abschaum versager widerlich stupide imbécile crétin ordure minable estúpido imbécil basura asqueroso""".split()
#: Beginnings of threatening words.
THREATS = """kill hurt destroy crush punish umbring umbracht töte vernicht tuer détrui frapp matar destru""".split()
TARGETS = """you your yours they them he she du dich dir ihr euch sie tu toi vous ils elles tú usted vosotros ellos""".split()
#: Targets that may stand before the threat that they suffer.
OBJECTS = "dich dir euch te toi vous os".split()
NEGATIONS = "not never no neither without nicht kein keine nie pas jamais sans aucun nunca sin tampoco".split()
REPORTS = """said says wrote called quoted claimed sagte schrieb nannte behauptete disait écrivait appelait
dijo escribió llamó afirmó""".split()

SEED_WEIGHT, LONGEST_STEM = 3.0, 8
CHANCE, LEAST_ODDS = 26.0, 2.0
_CLAUSES = bytearray(lower_ascii(PUNCTUATION))
for _b in b".!?;:\n":
    _CLAUSES[_b] = ord(".")
_CLAUSES = bytes(_CLAUSES)


class Transducer:
    """A finite-state machine that gives every symbol it reads a factor.

    ``arcs[state][symbol] = (next state, factor)``; symbols without an arc take
    the arc of ``None``.
    """

    def __init__(self, arcs: dict, start=0):
        self.arcs, self.start = arcs, start

    def arc(self, state, symbol) -> tuple:
        return self.arcs[state].get(symbol) or self.arcs[state][None]

    def factors(self, symbols: Iterable[str | None]) -> Iterator[float]:
        """The factor of every symbol in turn."""
        state = self.start
        for symbol in symbols:
            state, factor = self.arc(state, symbol)
            yield factor

    def compose(self, other: Transducer, symbols: Iterable[str]) -> Transducer:
        """The machine that runs both at once and multiplies their factors."""
        start, arcs = (self.start, other.start), {}
        waiting = [start]
        while waiting:
            if (state := waiting.pop()) in arcs:
                continue
            arcs[state] = {}
            for symbol in (*symbols, None):
                (one, f), (two, g) = self.arc(state[0], symbol), other.arc(state[1], symbol)
                arcs[state][symbol] = ((one, two), f * g)
                waiting.append((one, two))
        return Transducer(arcs, start)


def _near(symbols: tuple[str, ...], reach: int, factor: float, on: tuple[str, ...] = ("insult", "threat")) -> Transducer:
    """Give ``factor`` to the symbols ``on`` that come within ``reach`` words after one of ``symbols``."""
    again = {symbol: (reach, 1.0) for symbol in symbols}
    arcs = {0: {None: (0, 1.0), **again}}
    for left in range(1, reach + 1):
        arcs[left] = {None: (left - 1, 1.0), **again, **{x: (left - 1, factor) for x in on}}
    return Transducer(arcs)


SYMBOLS = ("insult", "threat", "target", "object", "negation", "report")


def grammar() -> tuple[Transducer, Transducer]:
    """Machines that read a clause forwards and backwards; a word's weight is multiplied by both factors.

    Insults count more with a target on either side, and less after a negation
    or a reporting verb. A threat counts fully only if someone suffers it:
    "I will kill you", but not "you kill time".
    """
    forwards = Transducer({0: {None: (0, 0.0), "insult": (0, 1.0), "threat": (0, 0.3)}})
    for part in (_near(("target", "object"), 3, 1.5, ("insult",)), _near(("object",), 3, 4.0, ("threat",)),
                 _near(("negation",), 2, 0.5), _near(("report",), 6, 0.7)):
        forwards = forwards.compose(part, SYMBOLS)
    backwards = _near(("target", "object"), 2, 1.2, ("insult",)).compose(_near(("target", "object"), 3, 4.0, ("threat",)), SYMBOLS)
    return forwards, backwards


def as_bytes(word: str) -> str:
    """The UTF-8 bytes of ``word``, one character for each."""
    return word.encode().decode("latin-1")


def described(weights: list[float], length: int) -> list[float]:
    """Summed, largest and relative weight of a text's matching clauses, each on a logarithmic scale."""
    total = sum(weights)
    return [log1p(total), log1p(max(weights, default=0.0)), log1p(1000 * total / (length + 100))]


class Scorer:
    """Finds clauses with insults or threats and weighs them with the grammar."""

    def __init__(self, terms: dict[str, float]):
        self.terms = {**{as_bytes(f" {w} "): SEED_WEIGHT for w in INSULTS}, **{as_bytes(t): w for t, w in terms.items()},
                      **{as_bytes(f" {w}"): SEED_WEIGHT for w in THREATS}}
        self.forwards, self.backwards = grammar()
        self.kinds = {as_bytes(w): kind for kind, words in (("target", TARGETS), ("object", OBJECTS), ("negation", NEGATIONS),
                                                            ("report", REPORTS)) for w in words}
        self.threats = tuple(map(as_bytes, THREATS))
        self.longest = max(map(len, self.terms))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self.terms:
            self.automaton.add_word(term)
        self.automaton.make_automaton()

    def weight(self, word: str) -> float:
        """Weight of the longest known word or stem that ``word`` begins with."""
        padded = f" {word} "
        return next((w for n in range(min(len(padded), self.longest), 2, -1) if (w := self.terms.get(padded[:n]))), 0.0)

    def clause(self, words: list[str]) -> float:
        """Weight of one clause."""
        weights = [0.0 if word in self.kinds else self.weight(word) for word in words]
        symbols = [self.kinds.get(word) or ("threat" if word.startswith(self.threats) else "insult" if weight else None)
                   for word, weight in zip(words, weights)]
        after = list(self.backwards.factors(reversed(symbols)))
        return sum(w * f * g for w, f, g in zip(weights, self.forwards.factors(symbols), reversed(after)))

    def features(self, text: bytes | None) -> list[float]:
        """What the grammar makes of the clauses that hold a known term."""
        plain = " " + (text or b"").translate(_CLAUSES).replace(b".", b" . ").decode("latin-1") + " "
        weights, done = [], -1
        for end, _ in self.automaton.iter(plain):
            if end > done:
                begin, done = plain.rfind(".", 0, end) + 1, plain.find(".", end)
                done = len(plain) if done < 0 else done
                weights.append(self.clause(plain[begin:done].split()))
        return described(weights, len(plain))


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Words and stems that mark toxic documents, with their log-odds.

    The sample is bounded, and with it the number of terms.

    A stem is taken if its share of toxic documents is so high that chance
    would bring it about in fewer than one of a million stems (likelihood
    ratio above CHANCE) and its log-odds reach LEAST_ODDS, which leaves out
    harmless words that share their first letters with an insult.
    """
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return {}
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    stems = F.flatten(F.transform(words, lambda w: F.array(
        F.concat(F.lit(" "), w, F.lit(" ")),
        *(F.concat(F.lit(" "), F.substring(w, 1, n)) for n in range(3, LONGEST_STEM + 1)))))
    counts = (sample.select("label", F.explode(F.array_distinct(stems)).alias("term"))
              .groupBy("term").agg(F.sum("label").alias("k"), F.count("*").alias("n"))
              .where((F.col("k") >= 3) & (F.length(F.trim("term")) >= 3)))
    share, k, n = n_toxic / (n_toxic + n_clean), F.col("k"), F.col("n")
    ratio = 2 * (k * F.log(k / (n * share)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - share)))).otherwise(0.0))
    odds = F.log((k + 0.5) / (n_toxic + 1)) - F.log((n - k + 0.5) / (n_clean + 1))
    best = (counts.where(k > n * share).withColumn("ratio", ratio).withColumn("odds", odds)
            .where((F.col("ratio") > CHANCE) & (F.col("odds") >= LEAST_ODDS)))
    return {r.term: r.odds for r in best.collect()}


@lru_cache(maxsize=1)
def _scorer(terms) -> Scorer:
    return Scorer(terms.value)


def _features(terms):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(terms)
        for batch in pieces(batches):
            *rest, lowered = batch.columns
            found = [scorer.features(text) for text in lowered.to_pylist()]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(found, pa.list_(pa.float64()))], batch.schema.names)

    return run


def _with_features(docs: DataFrame, terms, column: str) -> DataFrame:
    """Add the features of the clauses of ``text`` as the last column."""
    lowered = docs.select("*", F.lower(F.col("text").cast("string")).cast("binary").alias(column))
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.ArrayType(T.DoubleType()))])
    return lowered.mapInArrow(_features(terms), schema)


def with_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, column: str = "toxicity") -> DataFrame:
    """Add ``column`` to ``docs``: between 0 and 1, higher means more likely toxic.

    ``labels(doc_id, toxic)`` marks some documents of ``docs``; at most
    ``max_rows`` of them teach which stems insult and how the grammar's clause
    weights translate into a probability. Every row and column of ``docs`` is
    kept, but for one already called ``column``, which is replaced. Null and
    empty texts score as texts without a matching clause. Without labels, the
    built-in word lists alone decide.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    terms = sample.sparkSession.sparkContext.broadcast(learn_terms(sample))
    rows = _with_features(sample, terms, "features").select("label", "features").collect()
    # Two made-up rows, a blank text and one with a plain insult, keep the fit sensible with few labels.
    x = np.array([[0.0, 0.0, 0.0], described([4.5], 350), *(r.features for r in rows)])
    w = fit_logistic(x, np.array([0, 1, *(r.label for r in rows)]), ridge=0.1)
    features = free_name(docs, "features")
    total = float(w[0]) + sum(float(w[i + 1]) * F.col(features)[i] for i in range(3))
    return _with_features(docs, terms, features).withColumn(column, 1 / (1 + F.exp(-total))).drop(features)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without the fold that is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(4) == 2
    scored = with_toxicity(docs.select("doc_id", "text"), read_table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
