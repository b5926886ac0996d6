"""The main text of web pages, found by composite text density.

A page is read into its tree of elements. Elements that their tag, role, class or
id marks as menus, page headers and footers, sidebars, notices, adverts, forms or
reader comments are left out. Of the others, those with much text for each tag and
few links are dense. The element whose children have the greatest sum of densities
holds the article; the lowest density between it and the body is the least that
its neighbours need to belong to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.common import per_text, without

# A comment, an end tag, a start tag with its attributes, or a declaration. An unclosed one reaches to the end.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|/([a-z][^\s/>]*)[^>]*+(?:>|\Z)|([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.I | re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|itemprop)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)

# Elements without an end tag, and elements whose content isn't markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary "
    "table caption colgroup tbody tfoot thead tr ul template".split())
CELLS = frozenset(("td", "th"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# An element that a new one of the same set ends, unless another block lies between.
SAME_LEVEL = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
              "option": ("option",)}

# Elements and roles that never belong to an article, unless they hold one.
OUTSIDE = frozenset("nav aside footer form dialog menu search template button select fieldset object svg canvas audio video".split())
OUTSIDE_ROLES = frozenset("navigation contentinfo complementary search dialog alertdialog form menu menubar toolbar".split())
# Words of class names and ids that name such parts, and words that may stand beside them.
PART_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs footer sidebar aside notice notices cookie cookies consent gdpr "
    "popup modal overlay newsletter subscribe subscription signup login ad ads adv advert adverts advertisement advertising "
    "sponsor sponsored promo promos promotion promoted related recommended share sharing social toolbar pagination pager "
    "search skip".split())
HEADER_WORDS = frozenset("header masthead banner topbar".split())
COMMENT_WORDS = frozenset("comment comments commentlist commentary disqus respond replies reply discussion".split())
OTHER_WORDS = frozenset(
    "list area section wrapper wrap box container block inner outer top bottom left right main site page global blog user users "
    "reader readers thread item widget slot unit text content primary secondary bar links link group region holder panel row col "
    "column body form post article the button buttons icons".split())
_NO_MARKS: dict[str, str] = {}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _named(names: str, words: frozenset[str]) -> bool:
    """Whether one of the class names says one of the words and else only general ones."""
    for name in names.split():
        said = {w.lower() for w in _NAME_WORD.findall(name)}
        if said & words and said <= words | OTHER_WORDS:
            return True
    return False


class Page:
    """The elements of a page in order, each with its parent, and its texts with their element and block."""

    def __init__(self, html: str):
        self.tags, self.parents, self.marks = ["#page"], [-1], [_NO_MARKS]
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        self._open, self._counts = [0], Counter()
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while found := _MARKUP.search(html, at):
            self._text(html[at:found.start()])
            at = found.end()
            end, start, attributes = found.groups()
            if end:
                self._end(end.lower())
            elif start:
                tag = start.lower()
                self._start(tag, attributes)
                if tag in RAW:
                    close = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
                    at = close.start() if close else len(html)
        self._text(html[at:])

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self._open[-1], self.block, unescape(text)))

    def _close(self, depth: int) -> None:
        for i in self._open[depth:]:
            self._counts[self.tags[i]] -= 1
            self.block += self.tags[i] in BLOCKS
        del self._open[depth:]

    def _find(self, *tags: str) -> int:
        """Depth of the innermost open element of these tags with no other block inside, or 0."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                return depth
            if tag in BLOCKS or tag in CELLS:
                break
        return 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS or tag in CELLS:
            if self._counts["p"] and (depth := self._find("p")):
                self._close(depth)
            if tag in SAME_LEVEL and (depth := self._find(*SAME_LEVEL[tag])):
                self._close(depth)
            self.block += tag in BLOCKS
        if tag == "br" or tag in CELLS:
            self._text(" ")
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.marks.append({k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else _NO_MARKS)
        if tag not in VOID and not (attributes.endswith("/") and tag not in BLOCKS):
            self._open.append(len(self.tags) - 1)
            self._counts[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._counts[tag]:
            return
        if tag in BLOCKS or tag in CELLS:
            depth = len(self._open) - 1
            while self.tags[self._open[depth]] != tag:
                depth -= 1
        else:
            depth = self._find(tag)
        if depth:
            self._close(depth)

    def left_out(self) -> list[bool]:
        """For each element, whether it lies outside any article."""
        n = len(self.tags)
        article = [t in ("article", "main") or m.get("role") == "main" or m.get("itemprop") == "articleBody"
                   for t, m in zip(self.tags, self.marks)]
        holds, heads = [False] * n, [t == "h1" for t in self.tags]
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            holds[p] |= holds[i] or article[i]
            heads[p] |= heads[i]
        out, inside = [False] * n, [False] * n
        for i in range(1, n):
            p, tag, marks = self.parents[i], self.tags[i], self.marks[i]
            inside[i] = inside[p] or article[i]
            if out[p] or tag in RAW or tag == "head":
                out[i] = True
                continue
            if tag in ("html", "body", "main") or not marks and tag not in OUTSIDE and tag != "header":
                continue
            names = f"{marks.get('class') or ''} {marks.get('id') or ''}"
            if names != " " and _named(names, COMMENT_WORDS):
                out[i] = True
            elif "hidden" in marks or re.search(r"display\s*:\s*none", marks.get("style") or "", re.I):
                out[i] = True
            elif not article[i] and not holds[i]:
                header = tag == "header" or marks.get("role") == "banner" or _named(names, HEADER_WORDS)
                out[i] = (header and not inside[i]
                          or (tag in OUTSIDE or marks.get("role") in OUTSIDE_ROLES or _named(names, PART_WORDS))
                          and not (heads[i] and tag in ("form", "fieldset", "div", "section")))
        return out


def _densities(page: Page, out: list[bool]) -> list[float]:
    """Characters for each tag of every element, lowered by the links among them."""
    n = len(page.tags)
    chars, tags, linked, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parents[i]] or page.tags[i] == "a"
    all_chars = all_linked = 0
    for i, _, text in page.texts:
        size = len(text.strip())
        all_chars += size
        all_linked += size * in_link[i]
        if not out[i]:
            chars[i] += size
            linked[i] += size * in_link[i]
    density = [0.0] * n
    share = all_linked / max(1, all_chars)
    for i in range(n - 1, -1, -1):
        c, lc, t, lt = chars[i], linked[i], max(1, tags[i]), links[i]
        if c and not out[i]:
            # The more of the text is linked, the higher the base of the logarithm, and the lower the density.
            base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
            density[i] = c / t * math.log(1 + c / max(1, lc) * t / max(1, lt)) / math.log(1 + base)
        if i and not out[i]:
            p = page.parents[i]
            chars[p] += c
            linked[p] += lc
            tags[p] += tags[i] + 1
            links[p] += lt + (page.tags[i] == "a")
    return density


def _article(page: Page, out: list[bool]) -> list[int]:
    """The elements whose whole content makes the article."""
    density = _densities(page, out)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parents[i]] += density[i]
    # Text that stands right in an element counts like a child of its own.
    for i, _, text in page.texts:
        if not out[i]:
            sums[i] += len(text.strip())
    best = max(range(len(sums)), key=lambda i: (not out[i], sums[i]))
    around = [best]
    while around[-1]:
        around.append(page.parents[around[-1]])
    for i in around:
        if page.tags[i] in ("article", "main") or page.marks[i].get("role") == "main":
            return [i]
    least = min(density[i] for i in around)
    chosen = {best}
    up = set(around)
    for i in range(1, len(density)):
        if page.parents[i] in up and i not in up and not out[i] and (density[i] >= least or page.tags[i] in HEADINGS):
            chosen.add(i)
    return sorted(chosen)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, white space joined, with an empty line between them."""
    page = Page(html or "")
    out = page.left_out()
    chosen = set(_article(page, out))
    kept = [False] * len(out)
    for i in range(len(out)):
        kept[i] = i in chosen or i > 0 and kept[page.parents[i]]
    blocks: dict[int, list[str]] = {}
    for i, block, text in page.texts:
        if kept[i] and not out[i]:
            blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(b).split()) for b in blocks.values())
    return "\n\n".join(b for b in joined if b)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """pages with text, the main text of each page, and n_chars, its characters.

    Blocks are the block elements of HTML; a table row is one block, and a line
    break is white space. Null and empty pages, and pages without an article,
    have an empty text. Repeated pages are rows of their own. Columns that
    already bear the two names are replaced.
    """
    found = without(pages.withColumn("_found", per_text(lambda: lambda page: (main_text(page),), "text string")(pages[f"`{html}`"])),
                    "text", "n_chars")
    return found.withColumns({"text": F.col("_found.text"), "n_chars": F.length("_found.text").cast("long")}).drop("_found")
