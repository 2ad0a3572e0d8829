"""Main text of web pages, extracted along paths that a host's pages agree on.

On every page, containers are scored by the prose they hold, and the page votes for the
generalised path (tags and classes, without numbers) of its best one. Pages of a host
share templates, so the votes of all of them point out where its articles are even where
a single page misleads: a short article beside a long sidebar, or one that is one long
box. Every page is then read again along its host's winning paths.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.llm.storage import read_corpus, stored

# Share of a host's votes from which a path counts as one of its templates.
TEMPLATE_SHARE = 0.1

# A container is left for the one inside it that holds this share of its prose.
INNER_SHARE = 0.7

# Elements whose content is never text of the page.
RAW = "script style noscript template iframe object svg textarea select button title".split()

# Elements beside the article, and words in class, id or role that mark such parts. Longer
# names that begin or end with one may also say what a layout has: has-sidebar is no sidebar.
BESIDE = set("nav footer aside form menu dialog head".split())
BESIDE_WORDS = set("""
ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
form login masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted promotion related
replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary
contentinfo
""".split())
LAYOUT_WORDS = set("has have with no not without is".split())

# First words of names that mark a few words within a paragraph as an advert or a share link.
INLINE_WORDS = set("ad ads advert advertisement advertising promo promoted promotion share sharing social sponsor sponsored subscribe".split())

# A part with such a longer name is kept if it holds more than this share of the page's
# prose, and one of these elements if the page has any. Long comments do not.
MAIN_SHARE = 0.5
MAIN_PARTS = ("article", "main", "h1")

CONTAINERS = set("html body main article section div center table tbody tr td".split())
BLOCKS = CONTAINERS | BESIDE | set("""
address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr li ol p pre summary tfoot
th thead ul
""".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())

# Opening one of these ends the open one of its kind, as its end tag may be left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TOKEN = re.compile(rf"""
    <!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
  | <(?P<raw>{'|'.join(RAW)})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?P<closed>>|\Z)
  | (?P<broken><[a-z/][^<]*\Z)
  | (?P<text>[^<]+|<)
""", re.X | re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME_WORDS = re.compile(r"[a-z]+")


class Element:
    """An element with its text pieces in page order; ``step`` is its part of the generalised path.

    ``prose`` counts its own characters outside links, ``held`` also those of the elements in
    it, without the parts beside the article.
    """

    __slots__ = ("tag", "step", "in_article", "beside", "doubtful", "inner", "parts", "prose", "held")

    def __init__(self, tag: str, step: str, in_article: bool = False, beside: bool = False, doubtful: bool = False):
        self.tag, self.step, self.in_article, self.beside, self.doubtful = tag, step, in_article, beside, doubtful
        self.inner: list[Element] = []
        self.parts: list[str | Element] = []
        self.prose = self.held = 0


def _names(attributes: str) -> tuple[dict[str, str], list[list[str]]]:
    """Class, id and role of an element, and the words of each name in them."""
    named = {key.lower(): value.strip("\"'").lower() for key, value in ATTRIBUTE.findall(attributes)}
    return named, [words for value in named.values() for name in value.split() if (words := NAME_WORDS.findall(name))]


def _open(tag: str, attributes: str, parent: Element) -> Element:
    named, names = _names(attributes)
    in_article = parent.in_article or parent.tag == "article"
    # A header inside an article holds its title; any other one is the page's.
    marks = BESIDE_WORDS if in_article else BESIDE_WORDS | {"header"}
    beside = tag in BESIDE or tag == "header" and "header" in marks
    doubtful = False
    if not beside and tag not in ("html", "body", "main"):
        beside = any(len(words) == 1 and words[0] in (BESIDE_WORDS if tag == "article" else marks) for words in names)
        doubtful = not beside and tag != "article" and any(
            words[0] not in LAYOUT_WORDS and (words[0] in marks or words[-1] in marks) for words in names)
    classes = "".join(f".{re.sub('[0-9]+', '', name)}" for name in sorted(named.get("class", "").split()))
    return Element(tag, f"/{tag}{classes}", in_article, beside, doubtful)


def _open_inline(tag: str, attributes: str, parent: Element) -> Element | None:
    """An element within a paragraph, if it is an advert or share link or stands in one."""
    if parent.tag not in BLOCKS and parent.tag or any(words[0] in INLINE_WORDS for words in _names(attributes)[1]):
        return Element(tag, f"/{tag}", parent.in_article or parent.tag == "article", beside=True)
    return None


def _settle(elements: list[Element]) -> None:
    """Decide which doubtful elements (outer ones first in the list) are beside the article."""
    held: dict[int, tuple[int, int]] = {}
    for one in reversed(elements):
        inner = [] if one.beside else [held[id(e)] for e in one.inner]
        held[id(one)] = (0, 0) if one.beside else (
            one.prose + sum(chars for chars, _ in inner), (one.tag in MAIN_PARTS) + sum(parts for _, parts in inner))
    all_chars, all_parts = held[id(elements[0])]
    for one in elements:
        if one.doubtful:
            chars, parts = held[id(one)]
            one.beside = chars <= MAIN_SHARE * all_chars or bool(all_parts and not parts)


def parse(html: str) -> Element:
    """The page's block elements as a tree; broken markup is read as browsers would."""
    root = Element("", "")
    stack, links, elements = [root], 0, [root]
    for token in TOKEN.finditer(html):
        text, tag = token["text"], token["tag"]
        if text:
            stack[-1].parts.append(unescape(text))
            if not links:
                stack[-1].prose += len(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token["end"] else 1
        elif tag == "br":
            stack[-1].parts.append(" ")
        if tag in EMPTY:
            continue
        if tag in BLOCKS:
            links = 0
        if token["end"]:
            # The end of an element within a paragraph says nothing about the blocks around it.
            at = next((n for n in range(len(stack) - 1, 0, -1) if stack[n].tag == tag or tag not in BLOCKS and stack[n].tag in BLOCKS), 0)
            if stack[at].tag == tag:
                del stack[at:]
            continue
        if tag in BLOCKS:
            block = next(n for n in range(len(stack) - 1, -1, -1) if stack[n].tag in BLOCKS or not n)
            if stack[block].tag in ENDED_BY.get(tag, ()) or stack[block].tag == "p":
                del stack[block:]
            # An advert around whole blocks may be one that was never closed, with the article in it.
            for one in stack[block + 1:]:
                one.beside, one.doubtful = False, True
            element = _open(tag, token["attributes"], stack[-1])
        elif not (element := _open_inline(tag, token["attributes"], stack[-1])):
            continue
        stack[-1].inner.append(element)
        stack[-1].parts.append(element)
        stack.append(element)
        elements.append(element)
    if any(one.doubtful for one in elements):
        _settle(elements)
    for one in reversed(elements):
        one.held = 0 if one.beside else one.prose + sum(e.held for e in one.inner)
    return root


def best_container(root: Element) -> tuple[Element, str]:
    """The innermost container that still holds nearly all of the page's prose, and its path."""
    best, steps = root, []
    while best.tag != "article":
        inner = [(e.held, -n) for n, e in enumerate(best.inner) if not e.beside and e.tag in CONTAINERS]
        most, at = max(inner, default=(0, 0))
        if not most or most < INNER_SHARE * best.held:
            break
        best = best.inner[-at]
        steps.append(best.step)
    return best, "".join(steps)


def text_of(elements: list[Element]) -> str:
    """Text of elements in page order; blocks are parted by one space, as is white space in them."""
    pieces: list[str] = []
    todo: list[str | Element] = list(reversed(elements))
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.beside:
            pieces.append(" ")
            todo.append(" ")
            todo += reversed(part.parts)
    return " ".join("".join(pieces).split())


def outermost(root: Element, path: str) -> list[Element]:
    """Elements with a path, in page order."""
    found, todo = [], [(root, 0)]
    while todo:
        one, at = todo.pop()
        if one.beside or not path.startswith(one.step, at):
            continue
        at += len(one.step)
        if at == len(path):
            found.append(one)
        else:
            todo += [(e, at) for e in reversed(one.inner)]
    return found


def host_of(url: Column) -> Column:
    """Host of an address, lower-cased; null and addresses without one are the host ''."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


@F.pandas_udf(T.StringType())
def vote(pages):
    """The generalised path of each page's best container (null: no prose)."""
    import pandas as pd

    found = (best_container(parse(html or "")) for html in pages)
    return pd.Series([path if one.held else None for one, path in found], dtype="object")


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning paths of every host, most voted first: host, paths."""
    votes = (pages.select(host_of(F.col("url")).alias("host"), vote(F.col("html").cast("string")).alias("path"))
             .where("path is not null").groupBy("host", "path").agg(F.count("*").alias("votes")))
    all_votes = votes.groupBy("host").agg(F.sum("votes").alias("all"))
    order = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return (votes.join(all_votes, "host").where(F.col("votes") >= TEMPLATE_SHARE * F.col("all"))
            .groupBy("host").agg(F.transform(order, lambda x: x["path"]).alias("paths")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url and text.

    One row comes back per input row. A page is read along the first of its host's paths
    that it has; a page that has none of them is read from its own best container. Null
    and empty pages, and pages without text, give an empty text.
    """
    def read(batches):
        for batch in batches:
            ids, urls, htmls, paths = batch.columns
            texts = []
            for html, known in zip(htmls.to_pylist(), paths.to_pylist()):
                root = parse(html or "")
                found = next((e for path in known or [] if (e := outermost(root, path))), None)
                texts.append(text_of(found or [best_container(root)[0]]))
            yield pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string())], ["page_id", "url", "text"])

    # Written first, the table's size is known, so Spark can tell whether to ship it to the pages.
    paths = stored(host_paths(pages), "host-paths").withColumnRenamed("host", "of")
    placed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").cast("string").alias("html"))
    return (placed.join(paths, host_of(placed["url"]) == paths["of"], "left").select("page_id", "url", "html", "paths")
            .mapInArrow(read, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages of a folder."""
    return extract_text(read_corpus(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
