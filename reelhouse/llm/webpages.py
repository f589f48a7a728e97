"""Main text of web pages, by wrappers that are inferred for each host."""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import spare_name, text_of
from reelhouse.sources.warehouse import stored

#: So many pages at most teach a host's wrapper.
SAMPLE_PAGES = 8

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|title|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that hold parts of a page. Others are blocks of text, or stand within one.
SECTIONS = frozenset("html body div section article main nav header footer aside form dialog menu figure ul ol table".split())
BLOCKS = SECTIONS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr blockquote pre hr address figcaption caption details summary".split())
SPACES = frozenset("br td th".split())
OUTSIDE = frozenset("nav header footer aside form dialog menu".split())
#: Words in a class, id or role that mark what isn't part of the article.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alerts?|popup|modal|newsletter|subscribe"
    r"|comments?|disqus|replies|sidebar|side|related|recommended|share|sharing|social|menu|nav\w*|breadcrumbs?|pagination"
    r"|masthead|header|footer|copyright|login|search|contentinfo|complementary)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: A section that holds this share of its parent's prose holds the article.
MAIN_SHARE = 0.8
#: Stands for the texts between two section tags: one slot, filled by any number of blocks.
SLOT = "#"


@dataclass
class Sections:
    """A page, or the wrapper of several pages, as sections in page order; a parent comes before its children."""

    labels: list[str] = field(default_factory=lambda: [""])
    children: list[list[int]] = field(default_factory=lambda: [[]])
    #: The blocks of each slot, and how many of their characters are links.
    texts: dict[int, list[str]] = field(default_factory=dict)
    linked: dict[int, int] = field(default_factory=dict)
    #: Slots with a main heading.
    headed: set[int] = field(default_factory=set)

    def add(self, parent: int, label: str) -> int:
        self.labels.append(label)
        self.children.append([])
        self.children[parent].append(len(self.labels) - 1)
        return len(self.labels) - 1

    def labels_in(self, parent: int) -> list[str]:
        return [self.labels[k] for k in self.children[parent]]


def read_page(page: str) -> Sections:
    """The page's sections and their blocks of text; white space and character references are resolved."""
    read = Sections()
    path: list[tuple[str, int]] = [("", 0)]
    opened: Counter[str] = Counter()
    held: list[str] = []
    linked, in_link, heading = 0, False, False

    def end_block() -> None:
        nonlocal linked, in_link
        if text := " ".join(html.unescape("".join(held)).split()):
            parent = path[-1][1]
            last = read.children[parent][-1:]
            slot = last[0] if last and read.labels[last[0]] == SLOT else read.add(parent, SLOT)
            read.texts.setdefault(slot, []).append(text)
            read.linked[slot] = read.linked.get(slot, 0) + min(linked, len(text))
            if heading:
                read.headed.add(slot)
        held.clear()
        linked, in_link = 0, False

    for m in TOKEN.finditer(page):
        if m["text"]:
            held.append(m["text"])
            linked += in_link * len(m["text"].strip())
            continue
        tag = (m["tag"] or "").lower()
        if tag in SPACES:
            held.append(" ")
        if tag == "a":
            in_link = not m["close"]
        if tag not in BLOCKS:
            continue
        end_block()
        heading = tag == "h1" and not m["close"]
        if tag not in SECTIONS:
            continue
        if not m["close"]:
            names = " ".join("".join(x) for x in NAMES.findall(m["attributes"]))
            # Numbers in names, as in "post-17", tell pages apart, not sections.
            path.append((tag, read.add(path[-1][1], re.sub(r"\d+", "0", f"{tag} {names}".strip()))))
            opened[tag] += 1
        elif opened[tag]:
            while (last := path.pop()[0]) != tag:
                opened[last] -= 1
            opened[tag] -= 1
    end_block()
    return read


def pair_up(known: Sequence[str], found: Sequence[str]) -> list[int | None]:
    """For each label found, its place among the known ones, or None if it is new there.

    Where the two differ, the side with the shorter way to the next common label
    is skipped: those labels are optional. A label that is known only further
    back starts a group again that has been seen before: that group repeats.
    """
    places: dict[str, list[int]] = {}
    ahead: dict[str, list[int]] = {}
    for labels, index in ((known, places), (found, ahead)):
        for k, label in enumerate(labels):
            index.setdefault(label, []).append(k)
    out: list[int | None] = []
    at = 0
    for k, label in enumerate(found):
        here = places.get(label, [])
        n = bisect_left(here, at)
        if n < len(here) and here[n] > at:
            waiting = ahead.get(known[at], [])
            m = bisect_left(waiting, k)
            if m < len(waiting) and waiting[m] - k < here[n] - at:
                out.append(None)
                continue
        if here:
            at = here[min(n, len(here) - 1)] + 1
        out.append(at - 1 if here else None)
    return out


@dataclass
class Wrapper:
    """What the pages of a host have in common: a union-free regular expression over sections and text slots."""

    sections: Sections = field(default_factory=Sections)
    #: On how many pages each section or slot was found, and which of them repeat.
    seen: Counter[int] = field(default_factory=Counter)
    repeated: set[int] = field(default_factory=set)
    #: Slots whose text differs between pages.
    varying: set[int] = field(default_factory=set)
    pages: int = 0

    def learn(self, page: Sections) -> None:
        """Generalise the expression so that it matches the page too."""
        own, self.pages = self.sections, self.pages + 1
        todo, here = [(0, 0)], set()
        while todo:
            mine, its = todo.pop()
            labels = own.labels_in(mine)
            places = list(own.children[mine])
            at, order, before = 0, [], None
            taken = set()
            for child, k in zip(page.children[its], pair_up(labels, page.labels_in(its))):
                label = page.labels[child]
                if k is not None:
                    node, at = places[k], k + 1
                elif before is not None and own.labels[before] == label and " " in label:
                    node = before  # neighbours of one name are one repeated section
                else:
                    node = own.add(mine, label)
                    order.append((at, node))
                before = node
                if node in taken:
                    self.repeated.add(node)
                taken.add(node)
                if node not in here:
                    here.add(node)
                    self.seen[node] += 1
                if label == SLOT:
                    self._fill(node, page, child)
                todo.append((node, child))
            if order:  # new sections stand where the page has them
                ranked = [(k + 1, 1, node) for k, node in enumerate(places)] + [(k, 2, node) for k, node in order]
                own.children[mine] = [node for _, _, node in sorted(ranked, key=lambda x: x[:2])]

    def _fill(self, node: int, page: Sections, slot: int) -> None:
        own = self.sections
        if own.texts.setdefault(node, page.texts[slot]) != page.texts[slot]:
            self.varying.add(node)
        own.linked[node] = max(own.linked.get(node, 0), page.linked[slot])
        if len("".join(page.texts[slot])) > len("".join(own.texts[node])):
            own.texts[node], own.linked[node] = page.texts[slot], page.linked[slot]
        if slot in page.headed:
            own.headed.add(node)

    def expression(self) -> str:
        """The regular expression in writing, such as ``<div>#</div>(<ul>#</ul>)?``."""
        out, todo = [], [(0, self.pages, False)]
        while todo:
            node, chances, closing = todo.pop()
            label = self.sections.labels[node]
            mark = "+" * (node in self.repeated) + "?" * (self.seen[node] < chances)
            if closing:
                out.append(f"</{label.split(' ')[0]}>" + (f"){mark}" if mark else ""))
            elif label == SLOT:
                out.append(SLOT + mark)
            else:
                if node:
                    out.append("(" * bool(mark) + f"<{label}>")
                    todo.append((node, chances, True))
                times = self.seen[node] if node else self.pages
                todo += [(k, times, False) for k in reversed(self.sections.children[node])]
        return "".join(out)

    def content(self) -> list[bool]:
        """Which sections and slots belong to the article.

        They lie in an article or main element if there is one. Else they lie where
        most of the prose is that differs between pages and isn't linked, and a
        main heading of that kind belongs to them wherever it stands.
        """
        own = self.sections
        count = len(own.labels)
        parent = [0] * count
        for k, children in enumerate(own.children):
            for child in children:
                parent[child] = k
        outside, article, prose = [False] * count, [False] * count, [0] * count
        for k in range(1, count):
            outside[k] = outside[parent[k]] or is_outside(own.labels[k])
            article[k] = not outside[k] and (article[parent[k]] or is_article(own.labels[k]))
            if own.labels[k] == SLOT and not outside[k] and (k in self.varying or self.seen[k] == 1):
                size = sum(map(len, own.texts[k]))
                prose[k] = size if 2 * own.linked[k] < size else 0
        if any(article):
            return article
        slots = [k for k in range(count) if prose[k]]
        if not slots:
            return [not x for x in outside]
        for k in range(count - 1, 0, -1):
            prose[parent[k]] += prose[k]
        main = 0
        while best := [k for k in own.children[main] if own.labels[k] != SLOT and prose[k] >= MAIN_SHARE * prose[main]]:
            main = best[0]
        within = [k == main for k in range(count)]
        for k in range(1, count):
            within[k] |= within[parent[k]] and not outside[k]
        return [(k in own.headed or within[k]) and prose[k] > 0 for k in range(count)]


def infer_wrapper(pages: Sequence[str]) -> Wrapper:
    wrapper = Wrapper()
    for page in pages:
        wrapper.learn(read_page(page))
    return wrapper


def is_outside(label: str) -> bool:
    tag, _, names = label.partition(" ")
    return tag in OUTSIDE or bool(OUTSIDE_NAMES.search(names)) and tag not in ("html", "body")


def is_article(label: str) -> bool:
    return label.split(" ")[0] in ("article", "main") or label.endswith(" main") and not label.startswith(("html", "body"))


def to_json(wrapper: Wrapper) -> str:
    """What matching a page needs of a wrapper."""
    return json.dumps([wrapper.sections.labels, wrapper.sections.children, wrapper.content()])


@lru_cache(maxsize=1000)
def _from_json(wrapper: str) -> tuple[Sections, list[bool]]:
    labels, children, content = json.loads(wrapper)
    return Sections(labels, children), content


def read_slots(page: Sections, wrapper: Sections, content: Sequence[bool]) -> list[str]:
    """The blocks in those slots of the page that the wrapper takes for the article.

    A section that the wrapper doesn't know goes with the section around it,
    unless its own name tells otherwise.
    """
    count = len(page.labels)
    match: list[int | None] = [0] + [None] * (count - 1)
    inside, outside = [content[0]] + [False] * (count - 1), [False] * count
    found: list[str] = []
    for k in range(count):
        if inside[k]:
            found += page.texts.get(k, [])
        known = match[k]
        pairs = [None] * len(page.children[k]) if known is None else pair_up(wrapper.labels_in(known), page.labels_in(k))
        for child, place in zip(page.children[k], pairs):
            label = page.labels[child]
            outside[child] = outside[k] or is_outside(label)
            if place is not None:
                match[child] = wrapper.children[known][place]
                inside[child] = content[match[child]]
            else:
                inside[child] = not outside[child] and (inside[k] or is_article(label))
    return found


def main_text(page: str, wrapper: str) -> str:
    """The article's blocks joined by line ends. A page that its host's wrapper finds no article in is its own wrapper."""
    read = read_page(page)
    found = read_slots(read, *_from_json(wrapper))
    if not found and read.texts:
        own = Wrapper()
        own.learn(read)
        found = read_slots(read, own.sections, own.content())
    return "\n".join(found)


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A stored table of pages with a column ``main_text`` more (``main_text_`` if that name is taken).

    Every host's wrapper is inferred from up to ``SAMPLE_PAGES`` of its pages and
    applied to all of them. Null html gives an empty text; pages without a host
    share a wrapper.
    """
    host, name = spare_name(pages, "host"), spare_name(pages, "main_text")
    of_host = F.lower(F.coalesce(F.regexp_extract(pages[url_col].cast("string"), r"^\w+://([^/?#]+)", 1), F.lit("")))
    hosted = pages.select(of_host.alias("host"), text_of(pages, html_col).alias("html"))
    draw = F.xxhash64("html")
    sample = hosted.groupBy("host", F.pmod(draw, F.lit(SAMPLE_PAGES)).alias("seat")).agg(
        F.min(F.struct(draw.alias("draw"), "html"))["html"].alias("html")
    )

    def infer(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer_wrapper(list(group.sort_values("seat")["html"]))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [to_json(wrapper)]})

    wrappers = stored(sample.groupBy("host").applyInPandas(infer, "host string, wrapper string"), "wrappers")
    apply = F.pandas_udf(lambda page, wrapper: pd.Series([main_text(p, w) for p, w in zip(page, wrapper)], dtype="object"), "string")
    joined = pages.withColumn(host, of_host).join(wrappers.select(F.col("host").alias(host), F.col("wrapper").alias(f"{host}_wrapper")), host)
    return joined.withColumn(name, apply(F.coalesce(F.col(html_col).cast("string"), F.lit("")), F.col(f"{host}_wrapper"))).select(*pages.columns, name)
