"""Main text of web pages by wrapper induction.

Pages of one host are filled into the same template. Each page's tree of blocks is
aligned with that of a reference page of its host (simple tree matching: the largest
number of nodes that can be paired while parents and order agree). Text that most
pages share with the reference at the same place is template; what varies there is
content. Copies of an article share its text too, but little else stands beside it
there, and equal pages count once. Elements that say themselves that they are no article text (menus, adverts,
forms and so on) are left out before.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import pieces
from contrail.llm.urls import host_and_path
from contrail.session import checkpoint_root

#: A text is template if this part of the host's different pages have it, and at least so many
#: of them have as much text that the reference lacks.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 5
#: The reference is the page closest to this size: large enough to show the template.
REFERENCE_CHARS = 4_000
#: Up to so many characters all references together go to every task.
BROADCAST_CHARS = 16_000_000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "template", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
           "meter", "output", "picture", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Elements that never hold article text.
_OTHER = {"nav", "footer", "aside", "form", "menu", "dialog", "head", "svg", "math", "object", "audio", "video", "canvas", "button", "select", "datalist", "map"}
#: Those of them that may stand inside a paragraph.
_IN_TEXT = {"svg", "math", "object", "audio", "video", "canvas", "button", "select", "datalist", "map"}
#: Classes, ids and roles that say the same, alone or with other words (``comments-area``).
_OTHER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "skip",
    "footer", "contentinfo", "copyright", "masthead", "sidebar", "aside", "complementary", "widget", "related", "recommended",
    "cookie", "cookies", "consent", "gdpr", "notice", "banner", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup",
    "comment", "comments", "disqus", "respond", "replies", "reply", "share", "sharing", "social", "search", "login", "form", "hidden",
}
#: Words before them that say something else (``has-sidebar``, ``category-advertising``).
_BUT = {"has", "no", "not", "with", "without", "category", "tag"}
#: These count only as a whole name: ``hidden-print`` is shown, and an article may have a header.
_WHOLE = {"hidden", "header"}
#: An opening tag that ends an open element of these kinds.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Node:
    """A block element with its blocks and texts in order."""

    __slots__ = ("label", "children", "starts")

    def __init__(self, label: str) -> None:
        self.label, self.children = label, []


class _Open:
    """An element whose end has not come yet."""

    __slots__ = ("tag", "node", "skipped", "before", "nested")

    def __init__(self, tag: str, node: Node, skipped: bool = False, before: list[str] | None = None) -> None:
        self.tag, self.node, self.skipped = tag, node, skipped
        self.before = before  # the text that an element inside it interrupts
        self.nested = 0       # open inline elements of the same tag inside an inline one


@lru_cache(10_000)  # most tags of a host's pages are the same
def _attributes(rest: str) -> tuple[str, frozenset[str], bool]:
    """A tag's class, id and role as a label, what they call the element, and whether it is hidden."""
    names, hidden = [], False
    for name, *values in _ATTRIBUTE.findall(rest):
        name = name.lower()
        if name in ("class", "id", "role"):
            names.extend([w.lower() for w in _WORD.findall(token)] for token in "".join(values).split())
        elif name == "hidden":
            hidden = "".join(values).lower() != "false"
    said = frozenset(w for n in names for i, w in enumerate(n) if (w not in _WHOLE or len(n) == 1 or n[:-1] in (["site"], ["page"])) and _BUT.isdisjoint(n[:i]))
    return ".".join(w for n in names for w in n), said, hidden


def _text(run: list[str]) -> str:
    return _SPACE.sub(" ", unescape("".join(run))).strip()


def parse(html: str) -> Node:
    """The tree of blocks that may hold article text; texts have decoded references and single spaces.

    An element that is no article text is left out, unless an article or main
    element stands inside it.
    """
    root = Node("")
    path, run, at = [_Open("", root)], [], 0

    def flush() -> None:
        if run:
            text = _text(run)
            run.clear()
            if text:
                path[-1].node.children.append(text)

    def close(depth: int) -> None:
        """End all elements from this depth on."""
        while len(path) > depth:
            flush()
            ended = path.pop()
            if ended.skipped:
                path[-1].node.children.pop()
            if ended.before:
                run.extend(ended.before)

    for found in iter(lambda: _TOKEN.search(html, at), None):
        if found.start() > at:
            run.append(html[at:found.start()])
        at = found.end()
        closing, tag, rest = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if not closing and tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*[^>]*>|\Z", re.I).search(html, at)
            at = end.end()
            continue
        if closing:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == tag:
                    if path[depth].nested:
                        path[depth].nested -= 1
                    else:
                        close(depth)
                    break
                if tag in _INLINE and path[depth].tag not in _INLINE:
                    break  # an inline element ends within its block
            continue
        if rest.endswith("/") and (tag in ("svg", "math") or any(e.tag in ("svg", "math") for e in path)):
            continue  # only drawings and formulas have empty elements of this form
        label, said, hidden = _attributes(rest)
        other = hidden or not _OTHER_NAMES.isdisjoint(said)
        if tag in ("article", "main") and not other:
            _keep(path)
        skipped = tag not in _VOID and tag not in ("html", "body", "article", "main") and (
            other or tag in _OTHER or (tag == "header" or "header" in said) and not any(e.tag in ("article", "main") for e in path))
        if tag in _INLINE:
            if tag == "br":
                run.append(" ")
            elif skipped:
                node = Node(tag)
                path[-1].node.children.append(node)
                path.append(_Open(tag, node, True, run[:]))
                run.clear()
            else:
                for e in reversed(path):
                    if e.tag == tag:
                        e.nested += 1
                    if e.tag not in _INLINE:
                        break
            continue
        if tag in _VOID:
            flush()
            continue
        flush()
        if tag not in _IN_TEXT:
            depth = len(path) - 1
            while path[depth].tag in _INLINE:
                depth -= 1
            if path[depth].tag in ("p", "head"):
                close(depth)
            if path[-1].tag in _ENDS.get(tag, ()):
                close(len(path) - 1)
                if tag == "tr" and path[-1].tag == "tr":
                    close(len(path) - 1)
        node = Node(tag + "." + label)
        path[-1].node.children.append(node)
        path.append(_Open(tag, node, skipped))
    run.append(html[at:])
    close(1)
    flush()
    return root


def _keep(path: list[_Open]) -> None:
    """Leave none of the open elements out."""
    for above, e in zip(path, path[1:]):
        e.skipped = False
        if e.before:
            text = _text(e.before)
            e.before = None
            if text:
                above.node.children.insert(-1, text)


def texts(node: Node) -> list[str]:
    """All texts below a node in page order."""
    out, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        else:
            stack.extend(reversed(item.children))
    return out


def number(root: Node) -> list[str]:
    """All texts in page order; each node learns the number of the first text in each of its children."""
    out, stack = [], [(None, root)]
    while stack:
        parent, item = stack.pop()
        if parent:
            parent.starts.append(len(out))
        if isinstance(item, str):
            out.append(item)
        else:
            item.starts = []
            stack.extend((item, child) for child in reversed(item.children))
    return out


def _equal_texts(page: list[str], reference: list[str]) -> list[tuple[int, int]]:
    """Equal texts that may stand at the same place.

    Of a text that both repeat often, the places that have the same number counted
    from the beginning or from the end.
    """
    places: dict[str, tuple[list[int], list[int]]] = {}
    for side, blocks in enumerate((page, reference)):
        for i, text in enumerate(blocks):
            places.setdefault(text, ([], []))[side].append(i)
    return sorted({pair for own, other in places.values() for pair in (
        product(own, other) if len(own) * len(other) <= 64 else (*zip(own, other), *zip(reversed(own), reversed(other))))})


def _best_order(gains: dict[tuple[int, int], int]) -> set[tuple[int, int]]:
    """Of weighted pairs of positions, those of the greatest sum that keep the order on both sides."""
    best = [(0, None)] * (max(j for _, j in gains) + 2)  # a tree of maxima over the second positions
    for i, j in sorted(gains, key=lambda pair: (pair[0], -pair[1])):
        before, at = (0, None), j
        while at:
            before, at = max(before, best[at], key=lambda chain: chain[0]), at & (at - 1)
        chain, at = (before[0] + gains[i, j], ((i, j), before[1])), j + 1
        while at < len(best):
            if best[at][0] < chain[0]:
                best[at] = chain
            at += at & -at
    link, chosen, at = (0, None), set(), len(best) - 1
    while at:
        link, at = max(link, best[at], key=lambda chain: chain[0]), at & (at - 1)
    link = link[1]
    while link:
        chosen.add(link[0])
        link = link[1]
    return chosen


def shared_texts(page: Node, reference: Node) -> list[tuple[int, int]]:
    """(number in the page, number in the reference) of texts that are equal and aligned.

    Simple tree matching from the root down: of two paired nodes, those children are
    paired, in order, that have most equal texts in common. Children without any
    can't add to the result and never meet, so long pages need no full table.
    """
    found, stack = [], [(page, reference, _equal_texts(number(page), number(reference)))]
    while stack:
        a, b, equal = stack.pop()
        while len(a.children) == len(b.children) == 1 and isinstance(a.children[0], Node) and isinstance(b.children[0], Node) and a.children[0].label == b.children[0].label:
            a, b = a.children[0], b.children[0]
        inside: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for i, j in equal:
            x, y = bisect_right(a.starts, i) - 1, bisect_right(b.starts, j) - 1
            left, right = a.children[x], b.children[y]
            if isinstance(left, str) == isinstance(right, str) and (isinstance(left, str) or left.label == right.label):
                inside.setdefault((x, y), []).append((i, j))
        for x, y in _best_order({pair: min(len(set(side)) for side in zip(*texts)) for pair, texts in inside.items()}) if inside else ():
            if isinstance(a.children[x], str):
                found.extend(inside[x, y])  # one pair
            else:
                stack.append((a.children[x], b.children[y], inside[x, y]))
    return sorted(found)


class _Parsed(dict):
    def __missing__(self, html: str) -> Node:
        if len(self) > 200:
            self.clear()
        node = self[html] = parse(html)
        return node


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, html, reference) -> (host, own, places): a hash of the page's own text, and where it shares the reference's.

    Places are doubled, plus one if the page has as much text of its own as stands there.
    """
    references = _Parsed()
    for batch in pieces(batches, 1):
        own, places = [], []
        for html, reference in zip(*(c.to_pylist() for c in batch.columns[1:])):
            page = parse(html or "")
            blocks, shared = texts(page), shared_texts(page, references[reference or ""])
            common = {i for i, _ in shared}
            rest = [text for i, text in enumerate(blocks) if i not in common]
            size = sum(map(len, rest))
            own.append(int.from_bytes(blake2b("\n".join(rest).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True))
            places.append([2 * place + (size >= len(blocks[i])) for i, place in shared])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int64()), pa.array(places, pa.list_(pa.int32()))], ["host", "own", "places"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(page, html, reference, template) -> (page, text)"""
    references = _Parsed()
    for batch in pieces(batches, 1):
        out = []
        for html, reference, template in zip(*(c.to_pylist() for c in batch.columns[1:])):
            page, gone = parse(html or ""), set()
            if template:
                template = set(template)
                gone = {own for own, place in shared_texts(page, references[reference or ""]) if place in template}
            out.append("\n\n".join(text for i, text in enumerate(texts(page)) if i not in gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["page", "text"])


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(page, text) for each row of ``pages``: its other columns as a struct, and its article.

    Blocks are joined in page order by an empty line. A null or empty page has an
    empty text. Pages without a host are aligned with each other. Repeated rows
    each come out, but count once for the template.
    """
    checkpoint_root(pages.sparkSession)
    host, _ = host_and_path(F.col(f"`{url}`"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias("page"), host.alias("host"), F.col(f"`{html}`").alias("html"))
    size = F.abs(F.length("html") - REFERENCE_CHARS) * F.lit(1 << 20).cast("long") + F.pmod(F.xxhash64("html"), F.lit(1 << 20))
    references = rows.groupBy("host").agg(F.min_by("html", size).alias("reference")).checkpoint()
    votes = (rows.select("host", "html").join(_small_enough(references), "host").select("host", "html", "reference")
             .mapInArrow(_shared, "host string, own long, places array<int>").distinct()
             .select("host", F.explode(F.concat(F.array(F.lit(-2)), "places")).alias("place"))
             .groupBy("host", F.shiftright("place", 1).alias("place")).agg(F.count("*").alias("pages"), F.sum(F.col("place").bitwiseAND(1)).alias("proofs")).checkpoint())
    whole = votes.where("place = -1").select("host", F.col("pages").alias("all"))
    template = (votes.where("place >= 0").join(whole, "host")
                .where((F.col("pages") > TEMPLATE_SHARE * F.col("all")) & (F.col("proofs") >= TEMPLATE_PAGES))
                .groupBy("host").agg(F.collect_list("place").alias("template")))
    wrappers = references.join(template, "host", "left").checkpoint()
    kind = rows.schema["page"].dataType.simpleString()
    return rows.join(_small_enough(wrappers), "host", "left").select("page", "html", "reference", "template").mapInArrow(_extracted, f"page {kind}, text string")


def _small_enough(references: DataFrame) -> DataFrame:
    """Sent to every task if the references are few, so that the pages need no shuffle; else joined by one."""
    size = references.agg(F.sum(F.length("reference"))).first()[0] or 0
    return F.broadcast(references) if size <= BROADCAST_CHARS else references
