"""Finds test items that leaked into training texts, also as edited copies.

The word 4-grams of every test item are counted in the training texts, and the
rare ones become seeds.  Texts that hold a seed are aligned with the seed's item
(Smith-Waterman over words) around the place of the match.  A text counts as
contaminated by an item if the alignment reaches a given share of the score of
a full copy, or the score of a long verbatim excerpt, whatever the item's length.
Of short items nearly everything must match: they share common phrases with any text.

Both passes over the corpus are scans: training texts are never shuffled.  Test
items are taken in blocks of bounded size, one pair of scans per block.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import MATCH, local_alignment
from quarry.llm.texts import free_name, text_function
from quarry.llm.word_grams import GramIndex
from quarry.sources.tables import read_table

SEED_WORDS = 4
MIN_SCORE = 0.5
EXCERPT_WORDS = 30  # an alignment as good as this many copied words counts for items of any length
PHRASE_WORDS = 8  # an alignment worth fewer copied words may be a common phrase
SHORT_SHARE = 0.9  # share of an item that is hardly longer than a phrase
# Test-item characters searched for at once; this bounds what is sent to every task.
BLOCK_CHARS = 20_000_000

_MATCHES = "array<struct<item_id:{0},score:double,first_word:int,end_word:int>>"


def needed_score(words: int, min_score: float) -> float:
    """The share of a full copy's score that tells a leaked item of so many words from a common phrase."""
    return min(max(min_score, min(PHRASE_WORDS / words, SHORT_SHARE)), EXCERPT_WORDS / words)


class ItemIndex(GramIndex):
    """Word 4-grams of a block of test items; travels to the tasks inside the functions that use it."""

    def __init__(self, items: list[tuple[object, str | None]]) -> None:
        super().__init__([text or "" for _, text in items], SEED_WORDS)
        self.item_ids = [i for i, _ in items]
        self.seeds: dict[int, list[tuple[int, int]]] = {}

    def choose_seeds(self, texts_with: dict[int, int]) -> None:
        """Keep the rare 4-grams of every item: those at most about twice as common as the item's usual one.

        Measured within the item, because all 4-grams of an item that leaked often are common,
        and the very rarest are those that edited copies lack.
        """
        for item, places in enumerate(self.places):
            counts = np.array([texts_with.get(gram, 0) for gram in places.tolist()])
            for place in np.flatnonzero(counts <= 2 * np.median(counts) + 10).tolist() if len(counts) else ():
                self.seeds.setdefault(int(places[place]), []).append((item, place))

    def matches(self, text: str, min_score: float) -> list[tuple]:
        """``(item_id, score, first_word, end_word)`` of every item that the text contains."""
        words = self.read(text)
        around: dict[int, list[int]] = {}
        for at, gram in zip(*(x.tolist() for x in self.find(words)), strict=True):
            for item, place in self.seeds.get(gram, ()):
                around.setdefault(item, []).append(at - place)
        found = []
        for item, begins in around.items():
            query = self.words[item]
            slack = len(query) // 2 + SEED_WORDS
            best, reach = (0.0, 0, 0), -len(query)  # an excerpt can begin before the text does
            for begin in sorted(set(begins)):
                if begin <= reach:
                    continue  # the window before covers it
                low, high = max(0, begin - slack), begin + len(query) + 2 * slack
                reach = begin + slack
                score, first, end = local_alignment(query, words[low:high])
                if score / (MATCH * len(query)) > best[0]:
                    best = score / (MATCH * len(query)), low + first, low + end
            if best[0] >= needed_score(len(query), min_score):
                found.append((self.item_ids[item], *best))
        return found


def _blocks(items: DataFrame) -> list[DataFrame]:
    """The test items split into parts of about ``BLOCK_CHARS`` characters."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS)
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == b) for b in range(n)]


def _block_matches(docs: DataFrame, text: Column, items: DataFrame, min_score: float) -> Column:
    index = ItemIndex([tuple(r) for r in items.select("item_id", "text").collect()])  # one block
    grams = text_function(lambda: lambda t: (np.unique(index.find(index.read(t))[1]).tolist(),), grams="array<int>")
    counts = docs.select(F.explode(grams(text)["grams"]).alias("gram")).groupBy("gram").count()
    index.choose_seeds({r["gram"]: r["count"] for r in counts.collect()})  # one row per 4-gram of the block
    kind = _MATCHES.format(items.schema["item_id"].dataType.simpleString())
    return text_function(lambda: lambda t: (index.matches(t, min_score),), matches=kind)(text)["matches"]


def leaked_items(docs: DataFrame, items: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE) -> Column:
    """For every row of ``docs`` the test items its text contains, as an array of
    ``(item_id, score, first_word, end_word)``; ``score`` is 1 for a full copy.

    ``items`` has ``item_id`` and ``text``; null texts and items of fewer than
    four words are never found.  Repeated items each count.  Letter case and
    punctuation don't matter.
    """
    parts = [_block_matches(docs, F.col(text_col), block, min_score) for block in _blocks(items)]
    kind = _MATCHES.format(items.schema["item_id"].dataType.simpleString())
    return F.concat(*parts) if parts else F.array().cast(kind)


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and test item found in it: ``doc_id, item_id, score, first_word, end_word``."""
    found = leaked_items(docs, items, text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(found).alias("m")).select("doc_id", "m.*")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no test item, columns unchanged."""
    found = free_name(docs, "leaked")
    return docs.withColumn(found, leaked_items(docs, items, text_col)).where(F.size(found) == 0).drop(found)


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Test items found in the documents."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
