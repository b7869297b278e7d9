"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles.  Two fingerprints within two bits of each other both lie within
one bit of some third value, so every fingerprint is sent to the 65 values
within one bit of it, and fingerprints that meet there are linked.  No pair of
documents is ever compared outside such a meeting point, and a meeting point
can hold 65 fingerprints at most.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.texts import free_name, text_function
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BLOCK = 255  # rows whose bits can be summed in one byte


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text: ASCII lower case, ASCII white space, repeated shingles counted."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        shingles = [joined[s:e] for s, e in zip(starts, (ends[shingle_words - 1:] - 1).tolist(), strict=True)]
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(shingles), _BLOCK):
        digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles[i:i + _BLOCK]])
        counts += np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(shingles)).view(">i8")[0])


def near_links(distinct_fps: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints within two bits of each other.

    A meeting point keeps its visitors as a bit mask: bit i stands for the
    fingerprint that differs from it in bit i.  Visitors are linked to the
    least of them, which keeps them connected without listing all pairs.
    """
    bit = F.explode(F.sequence(F.lit(-1), F.lit(63)))
    visits = distinct_fps.select("fp", bit.alias("bit")).select(
        F.expr("if(bit < 0, fp, fp ^ shiftleft(1L, bit))").alias("point"),
        F.expr("if(bit < 0, 0L, shiftleft(1L, bit))").alias("flip"), (F.col("bit") < 0).alias("own"))
    met = (visits.groupBy("point").agg(F.bit_or("flip").alias("flips"), F.max("own").alias("own"))
           .where(F.bit_count("flips") + F.col("own").cast("int") > 1))
    members = met.select(F.expr("""concat(
        transform(filter(sequence(0, 63), i -> (shiftright(flips, i) & 1L) = 1L), i -> point ^ shiftleft(1L, i)),
        if(own, array(point), array()))""").alias("fps"))
    pairs = members.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.expr("a ^ b")) <= MAX_BITS)


def _groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row's ``doc_id``, ``text_hash`` and ``fp`` with ``first``, the smallest id and text hash of its group."""
    simhash = text_function(lambda: lambda text: (text_fingerprint(text),), fp="long")
    rows = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                                   simhash(F.col(text_col))["fp"].alias("fp")))
    known = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    distinct = cut_lineage(rows.groupBy("fp").agg(F.min(known).alias("first")))
    parts = connected_components(near_links(distinct.select("fp"))).withColumnRenamed("node", "fp")
    labelled = distinct.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(labelled.select("fp", "component").join(least, "component").select("fp", "first"), "fp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at
    most two differing bits.  Copies share a fingerprint and are handled as
    one.  Texts without words (null, empty, blank) have fingerprint zero and
    are copies of each other; repeated rows each return; a null id returns
    with its group's smallest id, or null if the group has none.
    """
    return _groups(docs, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one text of each near-duplicate group: that of the smallest id.

    Fully repeated texts of one id count as one document.  Different texts under
    one id are documents of their own.  Rows without an id can't be told apart by
    it and stay.
    """
    text_hash, lone = free_name(docs, "text_hash"), free_name(docs, "lone_row")
    dropped = (_groups(docs, id_col, text_col).where(F.struct("doc_id", "text_hash") != F.col("first"))
               .where("doc_id is not null").select(F.col("doc_id").alias(id_col), F.col("text_hash").alias(text_hash)).distinct())
    kept = docs.withColumn(text_hash, F.xxhash64(text_col)).join(dropped, [id_col, text_hash], "left_anti")
    return (kept.withColumn(lone, F.when(F.col(id_col).isNull(), F.monotonically_increasing_id()))
            .dropDuplicates([id_col, text_hash, lone]).select(*docs.columns))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
