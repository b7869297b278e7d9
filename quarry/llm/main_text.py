"""Main text of web pages, from the part of the page where a host's articles usually stand.

Each page names the container that holds most of its running text, as a path
of tags and classes without numbers.  Per host these votes are added up, and
every page is read again at its host's winning path.  A page without that path
is read at its own best container.  Menus, adverts and the like are left out
by their tags and class names in both passes, unless such an element wraps the
article.  Within an article or main element everything else is read; without
one, the container grows by the headlines, paragraphs and sections beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import text_function
from quarry.session import work_path
from quarry.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)([^>=]*+(?:=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+)[^>=]*+)*+)>", re.DOTALL | re.IGNORECASE)
_CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")
# Class names such as has-sidebar, which say what an element holds, not what it is.
_HOLDS = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+")

# Elements inside a line of text; all others end a block.
_INLINE = frozenset("""a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup
    time tt u var wbr img""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements without article text.
_ASIDE = frozenset("""head title nav footer button select option dialog menu object audio video
    canvas""".split())
# Words of class names, ids and roles that mark such parts, however much text they have.
_ASIDE_WORDS = frozenset("""cookie cookies consent comment comments disqus replies respond discussion related recommended""".split())
_ADVERT_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo".split())
# Elements and words that mark such parts, but also stand on what wraps a page.
_MAYBE_ASIDE = frozenset("header aside form".split())
_MAYBE_ASIDE_WORDS = _ADVERT_WORDS | frozenset("""banner notice notification
    popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead share sharing social
    newsletter subscribe signup pagination widget toolbar""".split())
# A start tag that ends an open element of the same kind.
_REPEATING = frozenset("p li dt dd tr td th option".split())
# Containers nested deeper than this count as one.
_MAX_DEPTH = 100


def page_blocks(html: str) -> list[tuple[str, str, int]]:
    """``(path, text, link characters)`` of every block of text, in page order; ``path`` lists the open containers."""
    blocks: list[tuple[str, str, int]] = []
    open_tags: list[tuple[str, str, bool, int]] = [("", "", False, 0)]
    around = [0]  # by number of a possible aside, the one around it; 0 is the page
    within: list[int] = []  # by block, the innermost possible aside
    parts: list[str] = []
    linked, in_link, position = 0, False, 0
    opened: Counter[str] = Counter()
    advert, adverts = "", 0  # an advert within a line: its tag, and how many of these are open
    html += ">"  # ends a tag that the page leaves open

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((open_tags[-1][1], text, linked))
            within.append(open_tags[-1][3])
        parts.clear()
        linked = 0

    def names_of(attributes: str) -> set[str]:
        names = " ".join("".join(x) for x in _CLASSES.findall(attributes)).lower()
        return set(_PARTS.findall(_HOLDS.sub(" ", names)))

    for m in _MARKUP.finditer(html):
        if m.start() > position and not open_tags[-1][2] and not adverts:
            parts.append(html[position:m.start()])
            linked += (m.start() - position) * in_link
        position = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in _INLINE:
            in_link = not m[2] if tag == "a" else in_link
            if adverts:
                adverts += (tag == advert) * (-1 if m[2] else 1)
            elif m[4] and not m[2] and tag not in _EMPTY and not _ADVERT_WORDS.isdisjoint(names_of(m[4])):
                advert, adverts = tag, 1
        elif m[2]:
            end_block()
            adverts = 0
            while opened[tag]:
                closed = open_tags.pop()[0]
                opened[closed] -= 1
                if closed == tag:
                    break
        else:
            end_block()
            adverts = 0
            if tag in _REPEATING or open_tags[-1][0] == "p":
                if open_tags[-1][0] in (tag, "p"):
                    opened[open_tags.pop()[0]] -= 1
            if tag in _EMPTY or m[4].endswith("/"):
                continue
            kind = " ".join("".join(x) for x in _CLASS.findall(m[4])).lower() if m[4] else ""
            _, path, aside, maybe = open_tags[-1]
            words = names_of(m[4]) if m[4] else set()
            if tag in ("html", "body"):
                aside, maybe = False, 0
            else:
                aside = aside or tag in _ASIDE or not _ASIDE_WORDS.isdisjoint(words)
                headline = (tag == "header" or "header" in words) and _enclosing(path)  # belongs to its article
                if not headline and (tag in _MAYBE_ASIDE or not _MAYBE_ASIDE_WORDS.isdisjoint(words)):
                    around.append(maybe)
                    maybe = len(around) - 1
            own = ".".join([tag, *_PARTS.findall(kind)])
            opened[tag] += 1
            open_tags.append((tag, f"{path}/{own}" if len(open_tags) < _MAX_DEPTH else path, aside, maybe))
    if not open_tags[-1][2] and not adverts:
        parts.append(html[position:-1])
    end_block()
    return _without_asides(blocks, within, around)


def _without_asides(blocks: list[tuple[str, str, int]], within: list[int], around: list[int]) -> list[tuple[str, str, int]]:
    """The blocks outside possible asides, or within the one that wraps the article and outside further ones.

    The article is the text of article elements, else of the main element, else all running text.  A possible aside wraps
    it if it holds over half of it, and ten times as much as stands outside all possible asides.
    """
    for tag in ("article", "main", ""):
        beside = [0] * len(around)
        for (path, text, linked), own in zip(blocks, within, strict=True):
            if not tag or re.search(rf"/{tag}(?=[./]|$)", path):
                beside[own] += max(0, len(text) - 2 * linked)
        if any(beside):
            break
    held = list(beside)
    inner: dict[int, list[int]] = {}
    for own in range(len(around) - 1, 0, -1):
        held[around[own]] += held[own]
        inner.setdefault(around[own], []).append(own)
    kept, at = {0}, 0
    while at in inner:
        widest = max(inner[at], key=lambda own: (held[own], -own))
        if held[widest] <= max(10 * beside[at], held[at] / 2):
            break
        kept.add(at := widest)
    return [block for block, own in zip(blocks, within, strict=True) if own in kept]


def _enclosing(path: str) -> str:
    """The path up to its innermost article element, else up to its main element; empty without either."""
    for tag in ("article", "main"):
        steps = path.split("/")
        depth = next((d for d in range(len(steps) - 1, 0, -1) if steps[d].split(".")[0] == tag), 0)
        if depth:
            return "/".join(steps[:depth + 1])
    return ""


def best_container(blocks: list[tuple[str, str, int]]) -> tuple[str, float]:
    """The path whose element holds most running text, and how much; text half counts one level further up.

    An article or main element around it takes its place; else it grows to what belongs to it.
    """
    scores: dict[str, float] = {}
    own: dict[str, int] = {}
    for path, text, linked in blocks:
        weight = max(0, len(text) - 2 * linked)
        holder = path.rpartition("/")[0] if path.rpartition("/")[2].split(".")[0] in _TEXT_TAGS else path
        own[holder] = own.get(holder, 0) + weight
        scores[holder] = scores.get(holder, 0) + weight
        above = holder.rpartition("/")[0]
        scores[above] = scores.get(above, 0) + weight / 2
    path, score = max(scores.items(), key=lambda s: (s[1], s[0]), default=("", 0.0))
    return _enclosing(path) or _grown(path, own), score


def _grown(path: str, own: dict[str, int]) -> str:
    """The outermost element around ``path`` that adds headlines or paragraphs of its own, or a section a quarter as long.

    ``own`` has the running text that stands directly in each element.
    """
    grown = path
    while path := path.rpartition("/")[0]:
        parts: Counter[str] = Counter()
        for holder, weight in own.items():
            if holder.startswith(path + "/"):
                parts[holder[len(path) + 1:].split("/")[0]] += weight
        inside = parts.pop(grown[len(path) + 1:].split("/")[0], 0)
        if own.get(path) or any(4 * weight >= inside for weight in parts.values()):
            grown = path
    return grown


_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td".split())


def text_at(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """Text of all blocks at or below a path, or below the page's own best container if the page lacks the path."""
    def below(top: str) -> list[str]:
        return [text for own, text, _ in blocks if own == top or own.startswith(top + "/")]

    return " ".join(path and below(path) or below(best_container(blocks)[0]))


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without port and user; the empty string where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of every host: ``(host, path)``; of equal votes the first path in order wins."""
    vote = text_function(lambda: lambda html: best_container(page_blocks(html)), path="string", weight="double")
    votes = (pages.select(host_of(F.col("url")).alias("host"), vote(F.col("html")).alias("v"))
             .where("v.weight > 0").groupBy("host", "v.path").agg(F.sum(F.log1p("v.weight")).alias("votes")))
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.round("votes", 6), "path")).alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space.  Null or empty pages and pages
    without text give the empty text.  Pages without a host vote as one host.
    """
    spark = pages.sparkSession
    path = work_path(spark, "host-paths")
    host_paths(pages).write.parquet(path)
    winners = spark.read.parquet(path)  # its size on disk tells Spark how to join
    read = F.udf(lambda html, path: text_at(page_blocks(html or ""), path), "string", useArrow=True)
    found = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(winners, "host", "left")
    return (found.select("page_id", "url", read("html", "path").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, root, "pages"))
