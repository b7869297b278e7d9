"""Byte-pair encoding of whole texts by dynamic programming over word prefixes, and decoding.

For every prefix of a word exactly one token can be the last of its encoding.
An automaton over the vocabulary (a trie whose states link to their longest
suffix) lists the tokens that end at each prefix; of these the right one is
the token that may follow the last token of the prefix before it.  Two tokens
may stand side by side if merging their characters together would leave the
cut between them.  Following the stored tokens back from the word's end gives
the encoding that merging step by step would give.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.texts import text_function
from quarry.sources.tables import read_table

WORD_END = "</w>"
_LAST = 0x400  # added to a word's last character: it then differs from the same character within a word
# White space as the vocabulary's own normalizer counts it.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
# Separators that str.split counts as white space and the normalizer doesn't.
_NOT_SPACE = re.compile("[\x1c-\x1f]").search
_NEVER = float("inf")
# Chunks made of these characters only need lower case: they are composed already, and each keeps its character class.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch
_PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall
MEMO_ENTRIES = 500_000
_PAIRS = 1_000_000


class WordEncoder:
    """Encodes words (in byte-level characters) with a merge vocabulary whose words end in ``</w>``."""

    def __init__(self, spec: dict) -> None:
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.token_text = {i: t for t, i in vocab.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, float] = dict.fromkeys(self.token_text, -1)
        self.joined: dict[tuple[int, int], int] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = vocab[left + right]
            both = vocab[left], vocab[right]
            self.rank[both] = rank
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = both, rank
        self._follows: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        usable: set[int] = set()
        for i in sorted(self.token_text, key=self.made.__getitem__):
            parts = self.parts.get(i)
            if parts is None:
                if len(self.token_text[i].removesuffix(WORD_END)) > 1:
                    continue  # no merge makes it
            elif not (usable.issuperset(parts) and self.may_follow(*parts, before=self.made[i])):
                continue  # other merges come first
            usable.add(i)
            text = self._marked(self.token_text[i])
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()

    @staticmethod
    def _marked(token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return token
        body = token[:-len(WORD_END)]
        return body[:-1] + chr(ord(body[-1]) + _LAST)

    def may_follow(self, left: int, right: int, before: float = _NEVER) -> bool:
        """True if merging both tokens' characters together leaves the cut between them.

        Takes the merges that made the tokens back, latest first, and looks
        whether the two pieces at the cut would have merged while both lasted.
        Equal merges run from left to right, hence the uneven comparison.
        """
        left_lasts = right_lasts = before
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < before and rank < left_lasts and rank <= right_lasts:
                return False
            if left not in self.parts and right not in self.parts:
                return True
            if self.made[left] > self.made[right]:
                left_lasts = self.made[left]
                left = self.parts[left][1]
            else:
                right_lasts = self.made[right]
                right = self.parts[right][0]

    def encode(self, word: str) -> list[int]:
        """Token ids of one word."""
        marked = word[:-1] + chr(ord(word[-1]) + _LAST)
        last: list[int | None] = [None] * (len(marked) + 1)
        size = [0] * (len(marked) + 1)
        follows = self._follows
        for at, (length, token) in self.automaton.iter(marked):
            end = at + 1
            if last[end] is not None:
                continue
            if length <= at:
                pair = last[end - length], token
                if pair[0] is None:
                    continue
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(*pair)
                if not fits:
                    continue
            last[end], size[end] = token, length
        if len(follows) > _PAIRS:
            follows.clear()
        ids, end = [], len(marked)
        while end > 0:
            ids.append(last[end])
            end -= size[end]
        ids.reverse()
        return ids


class TextEncoder:
    """Encodes and decodes whole texts; normalizing and word splitting follow the vocabulary file."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        library = Tokenizer.from_file(file)
        self._normal, self._words = library.normalizer, library.pre_tokenizer
        self._encoder = WordEncoder(spec)
        self.token_text = self._encoder.token_text
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_text |= {i: t for t, i in self._special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._chunk = re.compile(f"[^{_SPACE}]+").findall
        self._word = lru_cache(MEMO_ENTRIES)(self._encoder.encode)
        self._as_bytes = str.maketrans({c: self._words.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))})
        self._memo: dict[str, tuple[int, ...]] = {}

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        if _PLAIN(chunk):
            words = _PLAIN_WORDS(chunk.lower())
            if not chunk.isascii():
                words = [w.translate(self._as_bytes) for w in words]
        else:
            words = [w for w, _ in self._words.pre_tokenize_str(self._normal.normalize_str(chunk))]
        ids = tuple(chain.from_iterable(map(self._word, words)))
        if len(self._memo) >= MEMO_ENTRIES:
            self._memo.clear()
        self._memo[chunk] = ids
        return ids

    def _encode_piece(self, piece: str) -> list[int]:
        chunks = self._chunk(piece) if _NOT_SPACE(piece) else piece.split()
        found = list(map(self._memo.get, chunks))
        if None in found:
            found = [self._encode_chunk(c) if ids is None else ids for c, ids in zip(chunks, found, strict=True)]
        return list(chain.from_iterable(found))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written out in the text get their own ids."""
        if not any(s in text for s in self._special):
            return self._encode_piece(text)
        ids: list[int] = []
        for piece in self._cut.split(text):
            ids += [self._special[piece]] if piece in self._special else self._encode_piece(piece)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by single spaces, word ends and special tokens kept."""
        return " ".join(map(self.token_text.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` of every row: the token ids of the whole text; null and empty texts have none.

    ``vocabulary`` is a tokenizer file on the machine that starts the job; Spark ships it to the tasks.
    """
    file = _shipped(docs.sparkSession, vocabulary)

    def make():
        encoder = TextEncoder(SparkFiles.get(file))
        return lambda text: (encoder.encode(text),)

    encode = text_function(make, ids="array<int>")
    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col))["ids"].alias("ids"))


def _shipped(spark: SparkSession, vocabulary: str) -> str:
    name = os.path.basename(vocabulary)
    if not any(os.path.basename(f) == name for f in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(vocabulary)
    return name


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the number of tokens and digests of the encoding and of the text decoded from it.

    ``ids_sha256`` covers the decimal ids joined by single spaces and
    ``decoded_sha256`` the decoded text; both are of the empty text where a
    text is null or has no tokens.  Repeated rows each return.
    """
    file = _shipped(docs.sparkSession, vocabulary)

    def make():
        encoder = TextEncoder(SparkFiles.get(file))
        digits = {i: str(i) for i in encoder.token_text}.__getitem__

        def digests(text: str) -> tuple[int, str, str]:
            ids = encoder.encode(text)
            return (len(ids), hashlib.sha256(" ".join(map(digits, ids)).encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest())

        return digests

    digests = text_function(make, n_tokens="long", ids_sha256="string", decoded_sha256="string")
    return docs.select(F.col(id_col).alias("doc_id"), digests(F.col(text_col)).alias("r")).select("doc_id", "r.*")


def run_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents; the vocabulary defaults to the word vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip_digests(read_table(spark, root, "documents"), vocabulary)
