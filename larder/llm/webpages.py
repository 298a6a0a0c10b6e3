"""Main text of web pages by a site style tree.

The pages of one host are merged into a tree of styles: a node is the path of containers,
with their classes, that leads to it. Paragraphs, headings, list items and table cells
belong to the container they stand in. Each node's importance comes from entropies over
the site. A text found on all pages alike says nothing about a page, a text found on one
page says most; a node is as important as its texts are on average. Branches that are
unimportant, or whose tags and names say that they aren't the article, are removed from
every page. An article element is evidence for what it holds, which needs less importance
to stay.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored

#: Importance that a node needs outside and inside an article.
LEAST_IMPORTANCE, LEAST_IN_ARTICLE = 0.3, 0.15

#: Tags whose content is never text of the page; that of the first ones has no tags and lasts to the end of the page if nothing ends it.
UNPARSED = ("script", "style", "textarea", "title", "iframe")
RAW = (*UNPARSED, "noscript", "template", "svg", "object")
#: Tags whose branch isn't the article.
ASIDE = ("nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head")
#: Tags inside a line of text.
INLINE = ("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
          "strong sub sup time tt u var wbr input").split()
#: Tags that stand alone.
VOID = "area base br col embed hr img input link meta source track wbr".split()
#: Tags that are judged with the container around them, whatever their class.
PARTS = "h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption figcaption".split()
#: Elements without an end tag that a new element ends; any block ends a paragraph.
ENDED = {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "option": ("option",),
         "tr": ("p", "td", "th", "tr"), "td": ("p", "td", "th"), "th": ("p", "td", "th")}
#: Words in classes, ids and roles of other parts than the article, and words of names such as has-sidebar that stand for a layout around it.
OTHER = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|search|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget|contentinfo|complementary", re.I)
LAYOUT = re.compile(r"has|no|with|without|is|layout|page|main|content|article|body|results?|wrap\w*|container|grid|row|open|closed|enabled|disabled", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: An attribute as browsers read it: a value without quotes ends at white space, a stray quote is a name.
NAMED = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|</(?![a-zA-Z])[^>]*+>?|"
    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+)*+)>|"
    r"</?[a-zA-Z].*+|([^<]++|<)", re.S)


@lru_cache(maxsize=100_000)
def _names(attributes: str) -> tuple[str, bool]:
    """Style of an element by its class, id and role, numbers left out, and whether they name another part than the article."""
    found = [(a or b or c) for name, a, b, c in NAMED.findall(attributes) if name.lower() in ("class", "id", "role")]
    names = " ".join(found).split()
    words = [WORD.findall(name) for name in names]
    other = any(any(OTHER.fullmatch(w) for w in ws) and not any(LAYOUT.fullmatch(w) for w in ws) for ws in words)
    return re.sub(r"\d+", "", " ".join(names)), other


def blocks(page: str | None) -> list[tuple[str, bool, str]]:
    """``(style path, is in an article, text)`` of each block of text outside removed branches.

    References are decoded and white space is one blank. Missing end tags are closed as
    a browser does: an end tag closes everything opened inside, a new paragraph or list
    item the one before. An article in a form or in a branch removed for its name stays,
    unless it stands in another article, as readers' comments do.
    """
    out: list[tuple[str, bool, str]] = []
    text: list[str] = []
    #: Open elements that aren't inline: tag, path, whether removed (2 if even with an article inside), whether in an article.
    open_: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
    endless: set[str] = set()
    page, at = page or "", 0

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined and not open_[-1][2]:
            out.append((open_[-1][1], open_[-1][3], joined))
        text.clear()

    while at < len(page) and (found := TOKEN.match(page, at)):
        at = found.end()
        closing, tag, attributes, words = found.groups()
        if words is not None:
            text.append(words)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not closing and tag not in endless and not (tag == "svg" and attributes.endswith("/")):
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in UNPARSED:
                    at = len(page)
                else:
                    endless.add(tag)
            continue
        style, other = _names(attributes) if attributes and not closing else ("", False)
        if tag in INLINE and not other and all(tag != o[0] for o in open_):
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if closing:
            if any(tag == o[0] for o in open_):
                while open_.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            while tag not in INLINE and open_[-1][0] in ENDED.get(tag, ("p",)):
                open_.pop()
            _, path, removed, article = open_[-1]
            if tag in ("article", "main"):
                if other and re.search(r"\b(?:comment|reply)\b(?!-)", style, re.I):
                    removed = 2
                elif not article and removed < 2:
                    removed = 0
                article = True
            elif tag in ASIDE and not (tag == "header" and article):  # The header of an article holds its title.
                removed = max(removed, 1 if tag == "form" else 2)
            elif other and tag not in ("html", "body"):
                removed = max(removed, 1)
            if tag not in PARTS and (style or tag != "p"):
                path = f"{path}/{tag}.{style}"
            open_.append((tag, path, removed, article))
    flush()
    return out


def _node(path: str) -> int:
    return xxhash.xxh3_64_intdigest(path.encode("utf-8", "replace")) - (1 << 63)


def without_branches(found: list[tuple[str, bool, str]], weak: set[int]) -> str:
    """Text of the blocks outside ``weak`` nodes; on a page with an article, of those inside it."""
    inside = [b for b in found if b[1]]
    strong = [b for b in inside or found if _node(b[0]) not in weak]
    return "\n\n".join(text for _, _, text in strong or inside)


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` with the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of text are joined by an empty line, in page order. A page without main text,
    or with null html, gets an empty string. Where a page has an ``article``
    or ``main`` element, only blocks inside it count, and all of them stay if the site's
    tree would leave none. Equal pages of a site count once in its tree. Pages with a null
    url form a site of their own; rows that repeat an id are pages of their own.
    """

    def shown(frames):
        """Hashes of each page and of its different blocks; the pages are parsed again for their text, which costs less than storing it."""
        for frame in frames:
            rows = []
            for host, page in zip(frame["host"], frame["html"], strict=True):
                marks = {(_node(path), article, _node(text)) for path, article, text in blocks(page)}
                whole = hash(frozenset(marks))
                rows += [(host, whole, *mark) for mark in marks]
            yield pd.DataFrame(rows, columns=["host", "page", "path", "article", "text"])

    @F.pandas_udf("string")
    def extract(column: pd.Series, weak: pd.Series) -> pd.Series:
        return pd.Series([without_branches(blocks(page), set() if nodes is None else set(nodes)) for page, nodes in zip(column, weak, strict=True)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    marks = (
        pages.select(host.alias("host"), "html").mapInPandas(shown, "host string, page long, path long, article boolean, text long")
        .select(F.xxhash64("host").alias("site"), "page", "path", "article", "text").distinct()
    )
    sizes = marks.groupBy("site", "path").agg(F.count_distinct("page").alias("pages"))
    texts = (
        marks.groupBy("site", "path", "article", "text").agg(F.count("*").alias("n"))
        .groupBy("site", "path", "article").agg(F.avg(F.log("n")).alias("spread"))
    )
    # A text on n of m pages has the entropy log(n) / log(m). One page more, without the text, stands for those not seen: few pages prove little.
    importance = 1 - F.col("spread") / F.log(F.col("pages") + 1)
    needed = F.when(F.col("article"), LEAST_IN_ARTICLE).otherwise(LEAST_IMPORTANCE)
    # Stored, so that its size is known before the join: the pages are only shuffled if it is too large to send to all.
    weak = stored(texts.join(sizes, ["site", "path"]).where(importance < needed).groupBy("site").agg(F.collect_set("path").alias("weak")), "weak_nodes")
    return pages.select("page_id", "url", "html", F.xxhash64(host).alias("site")).join(weak, "site", "left").select(
        "page_id", "url", extract("html", "weak").alias("text"))
