"""Removal of boilerplate lines that many sites share.

Every line is known by a hash.  One aggregation estimates, per line, on how
many distinct sites and in how many different documents it stands, with HyperLogLog
sketches that merge across tasks.  If the threshold is high, lines with an estimate
close to it get exact distinct counts; small sketches count exactly.  A line is boilerplate if enough sites and as many
different documents have it.  Copies with the same lines count as one document:
they repeat each other's lines too, but removing copies is the near-duplicate
operators' job.

The first occurrence of every line (smallest id, then smallest position) stays,
so nothing vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import free_name
from quarry.sources.tables import read_table

MIN_SITES = 5
MIN_WORDS = 3
_SKETCH_BITS = 11  # standard error of an estimate: about 2.3 %
_LISTED = 100  # up to more than this many values a sketch lists their hashes, so its estimate is the count
_UNSURE = 0.15  # estimates this close to the threshold, relative to it, are counted exactly


def _line_rows(docs: DataFrame, id_col: str, site_col: str, text_col: str) -> DataFrame:
    """One row per line that is long enough: document key, position, line hashes, site, and the document's content.

    The content is a hash of the document's distinct long lines, equal for all its copies.
    """
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(
        F.xxhash64(F.trim(line)).alias("h1"), F.xxhash64(F.lit(1), F.trim(line)).alias("h2"),
        i.alias("at"), (F.size(F.split(F.trim(line), r"\s+", MIN_WORDS)) >= MIN_WORDS).alias("long")))
    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"),
        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), lines.alias("lines"))
    rows = rows.withColumn("lines", F.filter("lines", lambda line: line["long"]))
    content = F.xxhash64(F.array_sort(F.array_distinct(F.col("lines.h1"))))
    return (rows.select("doc", "version", "site", content.alias("content"), F.explode("lines").alias("l"))
            .select("doc", "version", "site", "content", "l.h1", "l.h2", "l.at"))


def _estimate(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))


def boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                      min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes ``(h1, h2)`` of the lines to remove, with their ``sites``, ``copies`` and first occurrence."""
    return _boilerplate(_line_rows(docs, id_col, site_col, text_col), min_sites)


def _boilerplate(lines: DataFrame, min_sites: int) -> DataFrame:
    counted = lines.groupBy("h1", "h2").agg(
        F.count(F.lit(1)).alias("copies"), _estimate("site").alias("sites"), _estimate("content").alias("documents"),
        F.min(F.struct("doc", "at")).alias("first"))
    fewest = F.least("sites", "documents")
    if min_sites > _LISTED:
        unsure = fewest.between(min_sites * (1 - _UNSURE), min_sites * (1 + _UNSURE))
        exact = (lines.join(counted.where(unsure).select("h1", "h2"), ["h1", "h2"], "left_semi").groupBy("h1", "h2")
                 .agg(F.count_distinct("site").alias("exact_sites"), F.count_distinct("content").alias("exact_documents")))
        counted = counted.join(exact, ["h1", "h2"], "left").withColumns(
            {"sites": F.coalesce("exact_sites", "sites"), "documents": F.coalesce("exact_documents", "documents")})
    return counted.where(fewest >= min_sites).select("h1", "h2", "sites", "copies", "first")


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                       min_sites: int = MIN_SITES, count_col: str | None = None) -> DataFrame:
    """Every row of ``docs`` with its text freed from boilerplate lines; other columns and all rows stay.

    Lines of fewer than three words stay, as do null and empty texts.  A null
    site counts as one site of its own.  Repeated rows are treated alike.
    A text of boilerplate only becomes the empty text.  ``count_col`` names a
    column to add with the number of lines removed.
    """
    lines = _line_rows(docs, id_col, site_col, text_col)
    found = _boilerplate(lines, min_sites)
    is_first = F.col("first.doc").eqNullSafe(F.col("doc")) & (F.col("first.at") == F.col("at"))
    cuts = (lines.join(found, ["h1", "h2"]).where(~is_first)
            .groupBy(F.coalesce(F.col("doc").cast("string"), F.lit("")).alias("doc"), "version")
            .agg(F.collect_set("at").alias("cut")))
    doc, version, cut = (free_name(docs, n) for n in ("cut_doc", "cut_version", "cut_lines"))
    cuts = cuts.toDF(doc, version, cut)
    keyed = docs.withColumns({doc: F.coalesce(F.col(id_col).cast("string"), F.lit("")), version: F.xxhash64(text_col)})
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda line, i: ~F.array_contains(F.col(cut), i)), "\n")
    out = {text_col: F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(kept)}
    if count_col:
        out[count_col] = F.when(F.col(cut).isNull(), 0).otherwise(F.size(cut))
    return keyed.join(cuts, [doc, version], "left").withColumns(out).drop(doc, version, cut)


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without cross-site boilerplate lines, with the number of lines removed from each."""
    return remove_boilerplate(read_table(spark, root, "documents"), count_col="removed_lines")
