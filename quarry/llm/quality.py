"""Quality rules for documents: statistics of words and lines, and an isolation forest over each.

The statistics are what fixed rules look at: word length, symbols, capitals,
exclamations, repeated lines and passages.  Two rules decide on their own; for
the rest, random splits of a statistic isolate unusual documents after few
steps, and labelled documents set how few are too few.

Every statistic has trees of its own.  In trees over all of them, good
documents that are unusual in one harmless way hid most of the bad ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import free_name, text_function
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

# Only these are part of a word here and yet separate words for str.split(), which is faster.
INNER_SPACES = "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Documents with fewer words, or with a larger share of words in repeated passages, fail without the forest.
MIN_WORDS = 50
MAX_REPEATED = 0.5

TREES = 50
TREE_ROWS = 256

# Documents are dealt into groups of about this size, each with forests of its own; their scores are averaged.
GROUP_ROWS = 10_000

# Values of a statistic are told apart to this fraction of log(1 + value), so a score is a table of bounded size.
CELLS = 10_000

# A threshold must reject this many more documents labelled bad than good, a good one counting as 20.
MIN_GAIN = 3
GOOD_WEIGHT = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = ["word_length", "symbols", "dup_lines", "repeated", "capitals", "exclamations"]


def split_words(text: str) -> list[str]:
    """The words of a text, which end at ASCII white space only."""
    return WORD.findall(text) if any(space in text for space in INNER_SPACES) else text.split()


def rule_statistics(text: str) -> tuple[int | float, ...]:
    """The counts and rates of a text, in the order of ``COUNTS`` and ``RATES``."""
    words = split_words(text)
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(RATES)
    seen, lines, repeated_lines = set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += 1
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = covered = 0
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    chars = sum(map(len, words))
    symbols = sum(map(text.count, SYMBOLS))
    rates = chars / n, symbols / n, repeated_lines / lines, repeated / n, sum(map(str.isupper, words)) / n, text.count("!") / n
    return n, chars, symbols, repeated_lines, repeated, *rates


def usual_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean steps that random splits need to isolate one of ``n`` rows."""
    n = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(n - 1.0) + np.euler_gamma) - 2 * (n - 1) / n, 1.0)


class IsolationForest:
    """Random trees over one statistic, in flat arrays; a leaf holds its path length, with what its rows would still need."""

    def __init__(self, values: np.ndarray, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.rows = min(len(values), TREE_ROWS)
        self.steps = math.ceil(math.log2(TREE_ROWS))
        nodes: list[list[float]] = []
        # Every value comes into some tree before any comes into a second one.
        trees = max(TREES, math.ceil(len(values) / self.rows))
        dealt = np.concatenate([random.permutation(values) for _ in range(math.ceil(trees * self.rows / len(values)))])
        self.roots = [self._grow(dealt[i * self.rows:(i + 1) * self.rows], 0, random, nodes) for i in range(trees)]
        split, low, high, length = zip(*nodes)
        self.split, self.length = np.array(split), np.array(length)
        self.low, self.high = np.array(low, dtype=int), np.array(high, dtype=int)

    def _grow(self, values: np.ndarray, depth: int, random: np.random.Generator, nodes: list[list[float]]) -> int:
        node = len(nodes)
        nodes.append([math.inf, node, node, depth + (float(usual_depth(len(values))) if len(values) > 1 else 0.0)])
        if depth < self.steps and values.min() < values.max():
            split = random.uniform(values.min(), values.max())
            nodes[node][:3] = (split, self._grow(values[values <= split], depth + 1, random, nodes),
                               self._grow(values[values > split], depth + 1, random, nodes))
        return node

    def score(self, values: np.ndarray) -> np.ndarray:
        """How unusual values are, from 0 to 1."""
        total = np.zeros(len(values))
        for root in self.roots:
            at = np.full(len(values), root)
            for _ in range(self.steps):
                at = np.where(values <= self.split[at], self.low[at], self.high[at])
            total += self.length[at]
        return 2.0 ** (-total / len(self.roots) / usual_depth(self.rows))


def best_limit(counts: pd.DataFrame) -> tuple[str, float] | None:
    """The statistic that tells bad from good best and the score above which it rejects, or None if none catches enough.

    ``counts`` has ``rate``, ``score``, and the number of ``good`` and ``bad`` labelled documents with that score.
    """
    best = (MIN_GAIN, "", 0.0)
    for rate, rows in counts.groupby("rate"):
        gain = (rows["bad"] - GOOD_WEIGHT * rows["good"]).groupby(rows["score"]).sum().sort_index(ascending=False).cumsum()
        if len(gain) > 1 and gain.iloc[:-1].max() >= best[0]:
            last = int(gain.iloc[:-1].argmax())
            best = max(best, (int(gain.iloc[last]), rate, float(gain.index[last] + gain.index[last + 1]) / 2))
    return best[1:] if best[1] else None


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct of all counts and rates of the text; a null text has no words."""
    kinds = dict.fromkeys(COUNTS, "long") | dict.fromkeys(RATES, "double")
    return docs.withColumn(name, text_function(lambda: rule_statistics, **kinds)("text"))


def base_failed(statistics: Column) -> Column:
    """Whether the two fixed rules reject a document."""
    return (statistics["n_words"] < MIN_WORDS) | (statistics["n_repeat_words"] > MAX_REPEATED * statistics["n_words"])


def cells(statistics: Callable[[str], Column]) -> Column:
    """A struct of the cell that each rate of a document falls into."""
    return F.struct(*[F.round(F.log1p(statistics(rate)) * CELLS).cast("int").alias(rate) for rate in RATES])


def cell_scores(rows: DataFrame) -> pd.DataFrame:
    """How unusual each cell of each rate is (``rate``, ``cell``, ``score``), by forests over all ``rows``."""
    present = rows.agg(*[F.collect_set(F.col("cells")[rate]).alias(rate) for rate in RATES]).first()
    present = {rate: np.sort(np.array(present[rate], dtype=int)) for rate in RATES}
    groups = rows.count() // GROUP_ROWS + 1

    def score(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", *RATES])  # the forests don't depend on the order of the table
        return pd.concat([pd.DataFrame({"rate": rate, "cell": at, "score": IsolationForest(group[rate].to_numpy()).score(np.expm1(at / CELLS))})
                          for rate, at in present.items()])

    grouped = rows.select("doc_id", *RATES).groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    scores = grouped.applyInPandas(score, "rate string, cell int, score double")
    return scores.groupBy("rate", "cell").agg(F.round(F.avg("score"), 9).alias("score")).toPandas()


def fit_forests(docs: DataFrame, name: str, labels: DataFrame) -> dict[str, np.ndarray]:
    """By statistic, the cells in which a document is unusual, from all documents and all labels.

    ``docs`` has ``doc_id`` and its statistics under ``name``, ``labels`` has ``doc_id`` and ``quality`` (1 is good).
    Documents that fail the fixed rules take no part.  The statistic that tells bad from good best comes first, and the
    next ones see only what it lets pass; statistics that catch nothing are left out.
    """
    rows = docs.where(F.col("doc_id").isNotNull() & ~base_failed(F.col(name)))
    rows = cut_lineage(rows.select("doc_id", *[F.col(name)[rate].alias(rate) for rate in RATES], cells(lambda rate: F.col(name)[rate]).alias("cells")))
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    left = cut_lineage(rows.join(good, "doc_id").select("cells", "good"))
    if left.isEmpty():
        return {}
    scores = cell_scores(rows)
    found: dict[str, np.ndarray] = {}
    while True:
        each = F.explode(F.array(*[F.struct(F.lit(rate).alias("rate"), F.col("cells")[rate].alias("cell")) for rate in RATES if rate not in found]))
        counts = left.select(each.alias("c"), "good").groupBy("c.rate", "c.cell").agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()
        best = best_limit(counts.merge(scores, on=["rate", "cell"]))
        if not best:
            return found
        rate, limit = best
        found[rate] = scores["cell"][(scores["rate"] == rate) & (scores["score"] > limit)].to_numpy()
        if len(found) == len(RATES):
            return found
        left = left.where(unusual({rate: found[rate]})("cells").isNull())


def unusual(found: dict[str, np.ndarray]) -> Callable[[Column | str], Column]:
    """A function of the cells column that names the first statistic in which a document is unusual, or null."""

    @F.pandas_udf("string")
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for rows in batches:
            names = pd.Series([None] * len(rows), dtype=object)
            for rate, rejected in reversed(found.items()):
                names[np.isin(rows[rate].to_numpy(), rejected)] = rate
            yield names

    return name


def judge_documents(docs: DataFrame, labels: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``docs`` with the quality rules' findings.

    Every text is measured once: the rows are stored with their statistics, from which both the forests and the findings
    come.  Columns named in ``without`` are left out and not stored, such as a text that isn't needed any more.

    New columns: the counts, ``base_failed``, ``unusual`` (the statistic that stands out, or null) and ``kept``.
    Columns of ``docs`` with these names are replaced.  A null text has no words.  Without labels of both kinds only
    the fixed rules decide.
    """
    name = free_name(docs, "statistics")
    measured = cut_lineage(with_statistics(docs, name).drop(*without))
    forests = fit_forests(measured, name, labels)
    found = {count: F.col(name)[count] for count in COUNTS} | {
        "base_failed": base_failed(F.col(name)), "unusual": unusual(forests)(cells(lambda rate: F.col(name)[rate])) if forests else F.lit(None).cast("string")}
    judged = measured.withColumns(found)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("unusual").isNull()).drop(name)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the quality rules for all documents."""
    judged = judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"), without=("text",))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "unusual")
