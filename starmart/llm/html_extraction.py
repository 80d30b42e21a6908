"""Extract the main text of web pages.

Page parts that a site repeats, such as menus and notices, are found by hashing
the source of every element and counting, for each host, the pages that hold it.
Elements that recur on many pages of their host are deleted, and so are those
whose tag, role or class says that they are not the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import free_name, staged, table

#: Distinct pages of a host, and share of them, that an element must recur on to count as part of the site's template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.3
#: The least share of a host's main texts for an element inside them: fewer may quote the same sentence.
MAIN_TEXT_SHARE = 0.5

NODE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/)?(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Opening one of these ends an open element of the same tag.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
MAIN = frozenset(["article", "main"])
ROOTS = frozenset(["html", "body"])
#: In a main text, these recur on many pages with real content, such as a heading "Summary" or a cell "Yes".
LABELS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption summary".split())
ASIDE_TAGS = frozenset("head nav footer aside form button select menu dialog iframe object".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu menubar".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent footer header masthead menu nav navbar navigation newsletter notice notices popup promo promoted "
    "promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Listed words that also name parts of an article, and those that can be the subject of one.
ARTICLE_WORDS = frozenset("header masthead banner".split())
SUBJECT_WORDS = frozenset(
    "advertising advertisement comment consent cookie cookies menu navigation notice notices promotion sharing social sponsor".split()
)
#: Next to these in a name such as "ad-slot", a listed word says what the element is for, and not what its text is about.
HOLDERS = frozenset(
    "area bar block box btn btns button buttons container content form group holder icons inner inline item items link links "
    "list modal module outer overlay panel placeholder post posts row section signup slot thread top unit wrap wrapper".split()
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    tag: str
    attributes: str
    start: int
    end: int = 0
    in_main: bool = False

    @property
    def aside(self) -> bool:
        """Whether tag, role or class mark the element as something beside the main text."""
        if self.tag in ASIDE_TAGS or self.tag == "header" and not self.in_main:
            return True
        if self.tag == "main" or self.tag in ROOTS or not self.attributes:
            return False
        inside = self.in_main or self.tag == "article"
        for name, *values in ATTRIBUTE.findall(self.attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "role":
                if not ASIDE_ROLES.isdisjoint(value.split()):
                    return True
            elif any(_names_aside(token, inside, name == "id") for token in value.split()):
                return True
        return False


@lru_cache(1 << 14)
def _names_aside(name: str, inside: bool, is_id: bool) -> bool:
    """Whether a class or id names something beside the main text. ``inside``: it stands in a main text."""
    words = frozenset(re.split(r"[^a-z]+", name)) - {""}
    listed = words & ASIDE_WORDS
    if len(words) == 1:
        return bool(listed - (ARTICLE_WORDS if inside else frozenset()) - (SUBJECT_WORDS if inside and is_id else frozenset()))
    if not inside and listed - SUBJECT_WORDS:
        return True
    return bool(listed - ARTICLE_WORDS) and words <= ASIDE_WORDS | HOLDERS


def parse(source: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """The elements of a page in order of their start, and its markup as (start, end, tag)."""
    elements, markup, open_ones = [], [], []
    mains, open_tags = 0, Counter()

    def close(until: int, at: int) -> int:
        closed = open_ones[until:]
        for element in closed:
            element.end = at
            open_tags[element.tag] -= 1
        del open_ones[until:]
        return sum(e.tag in MAIN for e in closed)

    for m in NODE.finditer(source):
        tag = (m["tag"] or "").lower()
        markup.append((m.start(), m.end(), tag or "!"))
        if not tag:
            continue
        if m["close"]:
            if open_tags[tag]:
                at = next(i for i in range(len(open_ones) - 1, -1, -1) if open_ones[i].tag == tag)
                mains -= close(at, m.end())
            continue
        if tag in SELF_ENDING and open_tags[tag]:
            for i in range(len(open_ones) - 1, -1, -1):
                if open_ones[i].tag == tag:
                    mains -= close(i, m.start())
                if i >= len(open_ones) or open_ones[i].tag not in INLINE:
                    break
        element = Element(tag, m["attributes"], m.start(), m.end(), mains > 0)
        elements.append(element)
        if tag not in VOID and not m["attributes"].endswith("/"):
            open_ones.append(element)
            open_tags[tag] += 1
            mains += tag in MAIN
    close(0, len(source))
    return elements, markup


#: Stand among the parts of a page for the page itself and for its main text.
PAGE, MAIN_TEXT = 0, 1


def _digest(source: str, start: int, end: int) -> int:
    return xxhash.xxh3_64_intdigest(source[start:end].encode("utf-8", "surrogatepass")) >> 1


def _part(source: str, element: Element) -> int | None:
    """Hash of an element that may be part of a template; its last bit says whether it is in the main text."""
    if element.tag in INLINE or element.tag in ROOTS or element.tag in MAIN or element.in_main and element.tag in LABELS:
        return None
    return _digest(source, element.start, element.end) & ~1 | element.in_main


def page_parts(source: str | None) -> tuple[int, list[int]]:
    """A number for the page's content, and the distinct hashes of its elements with PAGE and, if it has one, MAIN_TEXT.

    Pages with the same main text have the same number, whatever surrounds it.
    """
    source = source or ""
    elements, _ = parse(source)
    mains = [e for e in elements if e.tag in MAIN]
    parts = {_part(source, e) for e in elements if not any(e.start <= m.start < e.end for m in mains)} - {None}
    content = "".join(source[e.start : e.end] for e in mains if not e.in_main) or source
    return _digest(content, 0, len(content)), [PAGE, *[MAIN_TEXT] * bool(mains), *sorted(parts)]


def main_text(source: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The main text of a page without elements whose hash is in ``templates``; blocks are two newlines apart."""
    source = source or ""
    elements, markup = parse(source)
    mains = [e for e in elements if e.tag in MAIN and not e.in_main]
    hidden, until = [], 0
    for e in elements:
        if e.start < until:
            continue
        if e.aside or templates and _part(source, e) in templates:
            hidden.append((e.start, e.end))
            until = e.end
    shown = [(m.start, m.end) for m in mains] or [(0, len(source))]
    blocks, part, at = [], [], 0
    spans = iter([*hidden, (len(source) + 1, len(source) + 1)])
    skip = next(spans)
    view = iter([*shown, (len(source) + 1, len(source) + 1)])
    window = next(view)
    for start, end, tag in [*markup, (len(source), len(source), "html")]:
        while skip[1] <= at:
            skip = next(spans)
        while window[1] <= at:
            window = next(view)
        if start > at and not skip[0] <= at and window[0] <= at:
            part.append(source[at:start])
        if tag == "br":
            part.append(" ")
        elif tag != "!" and tag not in INLINE:
            blocks.append("".join(part))
            part = []
        at = max(at, end)
    texts = (SPACE.sub(" ", html.unescape(b)).strip() for b in blocks)
    return "\n\n".join(t for t in texts if t)


def _host(url: Column) -> Column:
    """The host a URL names, in lower case; an empty one for a NULL or relative URL."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, least_pages: int = TEMPLATE_PAGES, least_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(host, templates): hashes of the elements that recur on enough of a host's distinct pages."""

    @F.pandas_udf("page long, parts array<long>")
    def parts(sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_parts(s) for s in sources], columns=["page", "parts"])

    found = pages.select(_host(F.col("url")).alias("host"), parts("html").alias("p"))
    held = found.select("host", "p.page", F.explode("p.parts").alias("part"))
    counts = held.groupBy("host", "part").agg(F.count_distinct("page").alias("n"))
    recurring = staged(counts.filter(F.col("n") >= least_pages), "parts")
    # Elements of main texts are set against the pages that have one, others against all pages.
    inside, marks = F.col("part").bitwiseAND(1).alias("inside"), F.col("part").isin(PAGE, MAIN_TEXT)
    totals = recurring.filter(marks).select("host", inside, F.col("n").alias("pages"))
    templates = recurring.filter(~marks).select("host", inside, "part", "n").join(totals, ["host", "inside"])
    share = F.when(F.col("inside") == 1, max(least_share, MAIN_TEXT_SHARE)).otherwise(least_share)
    templates = templates.filter(F.col("n") >= share * F.col("pages"))
    return templates.groupBy("host").agg(F.collect_list("part").alias("templates"))


def extract_text(pages: DataFrame, result: str = "text", least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``pages`` (url, html and any other columns) with the main text of each row.

    NULL html counts as empty and gives an empty text. Pages without a host
    form a group of their own. Copies of a page count once towards its site's template.
    """

    @F.pandas_udf("string")
    def extract(sources: pd.Series, templates: pd.Series) -> pd.Series:
        known: dict[bytes, frozenset[int]] = {}

        def of(parts) -> frozenset[int]:
            if parts is None:
                return frozenset()
            key = parts.tobytes()
            if key not in known:
                known[key] = frozenset(parts.tolist())
            return known[key]

        return pd.Series([main_text(s, of(t)) for s, t in zip(sources, templates)], dtype=object)

    host, templates = free_name(pages, "host"), free_name(pages, "templates")
    # Written first, the templates have a known size: small ones are broadcast, others joined by host.
    found = staged(site_templates(pages, least_pages), "templates").toDF(host, templates)
    joined = pages.withColumn(host, _host(F.col("url"))).join(found, host, "left")
    return joined.withColumn(result, extract("html", templates)).drop(host, templates)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
