"""Toxicity of whole texts by a weighted pattern grammar over clauses.

Words are first read as symbols: abusive, violent, target ("you", "they"),
negation and report ("said").  Abusive word stems are learned from labelled
texts, because inflected and compounded insults share their beginnings; the
other symbols are short word lists.  Five transducers then rewrite the symbols
of one clause: two turn abusive and violent words into insults and threats, one
marks those near a target, one those that are negated and one those in reported
speech.  They are composed into two tables, one that reads a clause from its end,
because a target may also follow the insult, and one that reads it from its start.
What comes out is a matched pattern per clause, not a list of words.  Pattern
weights are fitted by logistic regression around a plausible start.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import free_name, text_function
from quarry.llm.transducers import rewriting, rewriting_after
from quarry.sources.tables import read_table

THRESHOLD = 0.3
# Labelled texts that the grammar is fitted on: those with the smallest hash of their id.
TRAINING_TEXTS = 20_000
_STEM_LENGTHS = (4, 5, 6, 8, 20)
_NEGATION_REACH = 3
_TARGET_REACH = 4

# Symbols by word, in English, German, French and Spanish.
THREATS = frozenset("""kill hurt destroy beat murder strangle
    töten umbringen verprügeln vernichten tuer frapper détruire étrangler matar golpear destruir""".split())
TARGETS = frozenset("""you your yours yourself he she him her they them these those people
    du dich dir ihr euch sie tu te toi vous eux elles tú usted ustedes vosotros ellos ellas""".split())
NEGATIONS = frozenset("""not never no isn aren wasn nobody nicht nie niemals kein keine keinen
    pas jamais aucun nunca jamás ningún""".split())
REPORTS = frozenset("""said says called wrote quoted claimed sagte sagt nannte schrieb behauptete
    dit disait appelé écrit dijo dice llamó escribió""".split())

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+")
# Patterns that a clause can end as, with the weight each starts from.
PATTERNS = {
    "abuse": 2.0, "abuse_at_target": 2.5, "abuse_negated": 0.5, "abuse_reported": 0.5,
    "threat": 0.3, "threat_at_target": 2.0, "threat_negated": 0.1, "threat_reported": 0.3,
}
_NAMES = list(PATTERNS)
_START = np.array([-3.0, *PATTERNS.values(), 0.5])

SYMBOLS = ["other", "abusive", "violent", "target", "negation", "report", *PATTERNS]
_OTHER, _ABUSIVE, _VIOLENT, _TARGET, _NEGATION, _REPORT = range(6)
_FIRST_PATTERN = 6
INSULT = rewriting(SYMBOLS, {"abusive": "abuse"})
THREAT = rewriting(SYMBOLS, {"violent": "threat"})
TARGETED = rewriting_after(SYMBOLS, "target", _TARGET_REACH, {"abuse": "abuse_at_target", "threat": "threat_at_target"})
NEGATED = rewriting_after(SYMBOLS, "negation", _NEGATION_REACH, {
    "abuse": "abuse_negated", "abuse_at_target": "abuse_negated", "threat": "threat_negated", "threat_at_target": "threat_negated"})
REPORTED = rewriting_after(SYMBOLS, "report", None, {
    name: name.split("_")[0] + "_reported" for name in PATTERNS})
FROM_END = INSULT.then(THREAT).then(TARGETED)
FROM_START = TARGETED.then(NEGATED).then(REPORTED)


def clause_patterns(symbols: Sequence[int]) -> list[int]:
    """The symbols of a clause as the composed transducers rewrite them."""
    marked = list(FROM_END.run(reversed(symbols)))
    return list(FROM_START.run(reversed(marked)))


def stem_candidates(word: str) -> set[str]:
    """The beginnings of a word that can stand for it in the lexicon."""
    return {word[:n] for n in _STEM_LENGTHS if len(word) >= n or n == _STEM_LENGTHS[0]}


class Grammar:
    """Scores texts; ``stems`` maps word beginnings to a strength, ``weights`` are the pattern weights."""

    def __init__(self, stems: dict[str, float], weights: np.ndarray = _START) -> None:
        self.stems = stems
        self.weights = weights
        self._memo: dict[str, tuple[int, float]] = {}

    def _read(self, word: str) -> tuple[int, float]:
        """A word's symbol, and its strength if it is abusive or violent."""
        read = self._memo.get(word)
        if read is None:
            if len(self._memo) > 500_000:
                self._memo.clear()
            read = self._memo[word] = self._look_up(word)
        return read

    def _look_up(self, word: str) -> tuple[int, float]:
        if word in NEGATIONS:
            return _NEGATION, 0.0
        if word in REPORTS:
            return _REPORT, 0.0
        for n in reversed(_STEM_LENGTHS):
            if word[:n] in self.stems:
                return _ABUSIVE, self.stems[word[:n]]
        if word in THREATS:
            return _VIOLENT, 1.0
        return (_TARGET if word in TARGETS else _OTHER), 0.0

    def features(self, text: str) -> np.ndarray:
        """One, the damped sum of each pattern, and the share of clauses that matched."""
        sums = dict.fromkeys(_NAMES, 0.0)
        text = text.lower()
        found = {w for w in set(_WORD.findall(text)) if self._read(w)[1]}
        matched = clauses = 0
        if found:
            for clause in _CLAUSE.split(text):
                words = _WORD.findall(clause)
                clauses += bool(words)
                if found.isdisjoint(words):
                    continue
                matched += 1
                symbols, strengths = zip(*map(self._read, words), strict=True)
                for pattern, strength in zip(clause_patterns(symbols), strengths, strict=True):
                    if pattern >= _FIRST_PATTERN:
                        sums[SYMBOLS[pattern]] += strength
        return np.array([1.0, *(math.log1p(s) for s in sums.values()), matched / max(clauses, 1)])

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, float(self.features(text) @ self.weights)))))


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts per word beginning, toxic ones and all, added up within the task."""
    toxic, total = Counter(), Counter()

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"stem": pd.Series(list(total), dtype=object), "toxic": [toxic[s] for s in total],
                             "n": list(total.values())})

    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            stems = set().union(*map(stem_candidates, set(_WORD.findall((text or "").lower()))))
            total.update(stems)
            if label:
                toxic.update(stems)
            if len(total) > 1_000_000:
                yield counted()
                toxic.clear()
                total.clear()
    yield counted()


def _learn_stems(texts: DataFrame, n_toxic: int, n_all: int) -> dict[str, float]:
    """Beginnings far more common in toxic texts than chance allows, with a strength from 0 to 1.

    The gain in log-likelihood must exceed what the best of all candidates would reach by chance.
    """
    if not 0 < n_toxic < n_all:
        return {}
    rate = n_toxic / n_all
    counts = texts.mapInPandas(_stem_counts, "stem string, toxic long, n long").groupBy("stem").agg(
        F.sum("toxic").alias("t"), F.sum("n").alias("n"))
    share = (F.col("t") + 0.1) / (F.col("n") + 0.2)
    gain = F.col("t") * F.log(share / rate) + (F.col("n") - F.col("t")) * F.log((1 - share) / (1 - rate))
    rows = (counts.where(F.col("t") >= 3).select("stem", share.alias("share"), gain.alias("gain"))
            .where(f"share > {max(0.8, rate)} and gain > 6").collect())  # bounded by the training texts
    return {r["stem"]: r["share"] for r in rows}


def _fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards the starting weights."""
    weights = _START.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - toxic) + (weights - _START)
        bend = (features * (p * (1 - p))[:, None]).T @ features + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_grammar(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Grammar:
    """A grammar fitted on at most ``training_texts`` labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  Rows of ``labels`` without an id or label are left out.  With no
    labels, or labels of one kind only, the starting weights stay and only
    threats are found.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    seen = texts.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    stems = _learn_stems(texts, seen[0] or 0, seen[1])
    if not stems:
        return Grammar({})
    grammar = Grammar(stems)
    features = text_function(lambda: lambda text: (grammar.features(text).tolist(),), x="array<double>")
    rows = texts.select(features("text")["x"].alias("x"), "toxic").toPandas()  # bounded by training_texts
    return Grammar(stems, _fit_weights(np.array(rows["x"].tolist()), rows["toxic"].to_numpy(dtype=float)))


def toxicity_score(grammar: Grammar) -> Column:
    """A function of a text column giving its score from 0 to 1; null and empty texts score as texts without patterns."""
    shared = grammar.stems, grammar.weights

    def make():
        scorer = Grammar(*shared)
        return lambda text: (scorer.score(text),)

    scores = text_function(make, score="double")
    return lambda text: scores(text)["score"]


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the ids whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; labels of held-out ids are never read."""
    grammar = fit_grammar(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(grammar)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, columns unchanged."""
    grammar = fit_grammar(docs, labels.where(~held_out(F.col("doc_id"))))
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, toxicity_score(grammar)(F.col("text"))).where(F.col(score) < THRESHOLD).drop(score)


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, fitted on the labels of three quarters of them."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
