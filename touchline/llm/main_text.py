"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line per block.  Text lengths are summed over a
sliding window of lines; where the sum surges an article begins, where it
dives to nothing the article ends, and everything between is kept.  Where a
page marks its article itself, the marks count more than the lengths.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import read_table

WINDOW = 3  # lines whose text lengths are summed
SURGE_SHARE = 0.2  # a stretch counts as text from this share of the longest stretch

BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot "
             "thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SILENT = "script|style|template|title|textarea|select|iframe|object|svg|canvas"  # never part of the text
ASIDE = set("nav aside footer form menu dialog button label legend".split())  # never part of an article
STRUCTURE = set("article main header footer nav h1".split())  # a form around these is the frame of the page
ENDS_PARAGRAPH = BLOCKS - set("body details dd dt head html legend li summary tbody tfoot thead tr".split())
OPTIONAL_END = {  # elements that end at the next of their kind, and the elements that keep them apart
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
HOLDERS = ("div", "td", "center")  # elements in which pages without marks put their article
PLAIN_IDS = set("h1 h2 h3 h4 h5 h6 p li dd dt pre blockquote td th".split())  # their ids name topics, not page parts
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{SILENT})\b[^>]*/>|<(?P<silent>{SILENT})\b.*?(?:</(?P=silent)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*>|<[!?][^>]*>", re.S | re.I)
CUT_TAG = re.compile(r"<[a-z/!?][^>]*+\Z", re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NOISE = re.compile(  # class names, ids and roles of page furniture, alone or with a suffix ("sidebar-left")
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus\w*|footer|"
    r"gdpr|header|masthead|menu|nav|navbar|navigation|newsletter|notice|notification|popup|promo\w*|related|respond|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)(?:[-_]\w+)*|"
    r"(?!(?:has|is|no|with|without)[-_])\w+[-_](?:ads?|comments|menu|nav|sidebar)",
    re.I)


class OpenElements:
    """Elements that are open at a place of a page, with the end tags that HTML lets authors leave out."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)
        self.numbers: list[int] = []  # in order of their start tags
        self.started = 0
        self.hidden: int | None = None  # place of the outermost element that is page furniture

    def last(self, *names: str) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def close(self, place: int) -> None:
        """End the element at ``place`` and all inside it."""
        while len(self.names) > place:
            self.places[self.names.pop()].pop()
            self.numbers.pop()
        if self.hidden is not None and self.hidden >= place:
            self.hidden = None

    def start(self, name: str, furniture: bool) -> None:
        if furniture and self.hidden is None:
            self.hidden = len(self.names)
        self.places[name].append(len(self.names))
        self.names.append(name)
        self.started += 1
        self.numbers.append(self.started)

    def holder(self) -> int:
        """Number of the innermost element that may hold an article, 0 outside all."""
        place = self.last(*HOLDERS)
        return self.numbers[place] if place >= 0 else 0

    def make_room(self, name: str) -> None:
        """End what cannot hold a ``name``: a paragraph before a block, an item before the next one."""
        if name in ENDS_PARAGRAPH and self.last("p") > self.last("td", "th", "table", "button", "object"):
            self.close(self.last("p"))
        same, apart = OPTIONAL_END.get(name, ((), ()))
        if same and self.last(*same) > self.last(*apart):
            self.close(self.last(*same))


def page_tokens(html: str) -> tuple[str, list[re.Match], set[int], dict[str, int]]:
    """The page without a tag cut off at its end, its markup, the places of forms around a whole page, last end tags."""
    tail = html.rfind(">") + 1
    cut = CUT_TAG.search(html, tail)
    html = html[:cut.start()] if cut else html
    tokens = list(TOKEN.finditer(html))
    frames, form, last_end = set(), None, {}
    for token in tokens:
        name = (token["name"] or "").lower()
        if token["end"]:
            last_end[name] = token.start()
        if name == "form":
            form = None if token["end"] else token.start()
        elif form is not None and name in STRUCTURE:
            frames.add(form)
    return html, tokens, frames, last_end


class Line(NamedTuple):
    text: str
    weight: int  # length of the text; outside headings, of the text outside links
    in_article: bool
    in_main: bool
    holder: int  # the element around its block


def page_lines(html: str) -> list[Line]:
    """Lines of a page outside its furniture."""
    lines: list[Line] = []
    text: list[str] = []
    linked: list[str] = []
    html, tokens, frames, last_end = page_tokens(html)
    elements, in_link, heading, at = OpenElements(), False, False, 0

    def end_line() -> None:
        line = " ".join(unescape("".join(text)).split())
        if line:
            links = len(" ".join(unescape("".join(linked)).split()))
            lines.append(Line(line, len(line) - (0 if heading else links), elements.last("article") >= 0,
                              elements.last("main") >= 0, elements.holder()))
        text.clear()
        linked.clear()

    def add(piece: str) -> None:
        if piece and elements.hidden is None:
            text.append(piece)
            if in_link:
                linked.append(piece)

    for token in tokens:
        add(html[at:token.start()])
        at = token.end()
        name, ends = (token["name"] or "").lower(), bool(token["end"])
        if name in BLOCKS:
            end_line()
            heading = not ends and len(name) == 2 and name[0] == "h" and name[1].isdigit()
        elif name in ("br", "td", "th", "img"):
            add(" ")
        if name == "a":
            in_link = not ends
        if ends:
            if elements.last(name) >= 0:
                elements.close(elements.last(name))
            continue
        if not name or name in VOID or name in ("html", "body"):
            continue
        elements.make_room(name)
        words = [w for kind, *found in NAMES.findall(token["attributes"] or "") for w in "".join(found).split()
                 if kind.lower() != "id" or name not in PLAIN_IDS]
        furniture = (name in ASIDE and token.start() not in frames
                     or name == "header" and elements.last("article", "main") < 0
                     or name != "main" and any(map(NOISE.fullmatch, words)))
        closes = name == "p" or name in OPTIONAL_END or last_end.get(name, -1) >= at  # others would swallow the page
        elements.start(name, furniture and closes and token.start() not in frames)
    add(html[at:])
    end_line()
    return lines


def article_text(html: str | None) -> str:
    """Lines between each surge of text and the dive after it, joined by one line feed.

    Text in links does not count towards a surge, except in headings, so lists
    of links fall away while links inside an article stay.  An article element
    is kept whole, and a main element from its first text to its last.  A page
    with neither keeps, besides its surges, the element with the most text from
    its first text to its last, so short sections between lists stay.
    """
    lines = page_lines(html or "")
    weight = [line.weight for line in lines]
    stretches, start, gap = [], None, 0
    for i in range(len(lines)):
        if weight[i] > 0:
            start, gap = (i if start is None else start), 0
            last = i
        elif start is not None:
            gap += 1
            if gap >= WINDOW:  # the window holds no text any more
                stretches.append((start, last + 1))
                start = None
    if start is not None:
        stretches.append((start, last + 1))
    sizes = [sum(weight[a:b]) for a, b in stretches]
    kept = {i for (a, b), size in zip(stretches, sizes) if size >= SURGE_SHARE * max(sizes) for i in range(a, b)}
    marked = any(line.in_article or line.in_main for line in lines)
    kept |= {i for i, line in enumerate(lines) if line.in_article}
    main = [i for i, line in enumerate(lines) if line.in_main and (line.in_article or line.weight > 0)]
    if main:
        kept |= {i for i in range(main[0], main[-1] + 1) if lines[i].in_main}
    held = defaultdict(list)
    for i, line in enumerate(lines):
        if line.holder and line.weight > 0 and not marked:
            held[line.holder].append(i)
    if held:
        fullest = max(held.values(), key=lambda own: sum(weight[i] for i in own))
        kept |= set(range(fullest[0], fullest[-1] + 1))
    return "\n".join(lines[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars.

    A null or empty page gives an empty text; every input row gives one output
    row; only page_id, url and html are read, so further columns do no harm.
    """
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(article_text, na_action=None)

    return (pages.select("page_id", "url", F.pandas_udf(texts, "string")(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
