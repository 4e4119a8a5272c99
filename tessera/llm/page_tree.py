"""Parse a page into a tree of its text blocks, and align two such trees."""

from __future__ import annotations

import html
import re

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""^\s*hidden\b|\shidden\s*/?$|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never part of an article.
NOISE = frozenset("aside button canvas datalist dialog footer form head iframe input menu nav noscript object select svg template".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
#: Elements that hold the article, whatever their class, id or role says.
HOLDERS = frozenset("html body main".split())
#: Names of article elements that are not the page's own article, but comments and teasers.
OTHER_ARTICLES = frozenset("ad comment promo related reply".split())
#: Classes, ids and roles that name something beside the article. Only whole names count: a part
#: may say the opposite, as in "no-sidebar" or "comments-open".
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner comment-form comment-list comments-area cookie-banner cookie-notice main-navigation nav-menu related-posts "
    "share-buttons site-footer site-navigation social-links".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Node:
    """An element with its label, or a block of text (label ``#``)."""

    __slots__ = ("label", "tag", "noise", "parts", "text", "slot")

    def __init__(self, tag: str, label: str, noise: bool = False, text: str = ""):
        self.tag, self.label, self.noise, self.text = tag, label, noise, text
        self.parts: list[Node] = []
        self.slot = -1  # number of a text block, in page order


def parse(page: str | None) -> tuple[Node, list[Node]]:
    """The tree of a page and its text blocks in page order. Unclosed elements end with their parent."""
    page = page or ""
    root = Node("", "")
    stack, texts, pending, at = [root], [], [], 0
    named: set[Node] = set()  # elements that are noise by name only
    held = False  # whether the article was found

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            leaf = Node("#", "#", text=text)
            leaf.slot = len(texts)
            texts.append(leaf)
            stack[-1].parts.append(leaf)

    def close(names: set[str], stops: frozenset[str] = frozenset()) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in names:
                flush()
                del stack[k:]
                return
            if stack[k].tag in stops:
                return

    while found := _TAG.search(page, at):
        pending.append(page[at:found.start()])
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if found["end"]:
            close({name})
            continue
        if name in RAW:
            ending = re.compile(f"</{name}", re.I).search(page, at)
            at = ending.start() if ending else len(page)
            continue
        if name == "br":
            pending.append(" ")
        rest = found["rest"]
        marks = " ".join("".join(m) for m in _MARKS.findall(rest)) if rest else ""
        beside = bool(marks and (OTHER_ARTICLES if name == "article" else NOISE_WORDS).intersection(marks.lower().split()))
        plain = name in NOISE or bool(rest and _HIDDEN.search(rest))
        noise = plain or (beside and name not in HOLDERS)
        if name in BLOCKS:
            close({"p"}, BLOCKS - {"p"})
            close(_CLOSES.get(name, set()), frozenset({"ul", "ol", "dl", "table"}))
            flush()
        if name in _VOID or not (name in BLOCKS or noise):
            continue
        flush()
        node = Node(name, f"{name} {marks}", noise)
        if noise and not plain:
            named.add(node)
        if name == "main" or (name == "article" and not held and not beside):
            held = True
            for outer in named.intersection(stack):  # what holds the article is not beside it
                outer.noise = False
        stack[-1].parts.append(node)
        if not rest.endswith("/") or name in BLOCKS:
            stack.append(node)
    pending.append(page[at:])
    flush()
    return root, texts


def _runs(node: Node) -> list[list[Node]]:
    """Children, with neighbours of the same label taken together: lists and paragraphs repeat."""
    runs: list[list[Node]] = []
    for part in node.parts:
        if runs and runs[-1][0].label == part.label:
            runs[-1].append(part)
        else:
            runs.append([part])
    return runs


def align(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Pairs of text blocks that take the same place in both trees (simple tree matching).

    The chosen matching keeps the order of siblings and has the most nodes.
    """
    if a.label != b.label:
        return []
    if a.tag == "#":
        return [(a, b)]
    left, right = _runs(a), _runs(b)
    row: list[tuple[int, tuple]] = [(0, ())] * (len(right) + 1)
    for x in left:
        above, row = row, [(0, ())]
        for k, y in enumerate(right):
            best = max(above[k + 1], row[k], key=lambda c: c[0])
            if x[0].label == y[0].label:
                pairs = [p for u, v in zip(x, y) for p in align(u, v)]
                weight = above[k][0] + min(len(x), len(y)) + len(pairs)
                if weight > best[0]:
                    best = (weight, (above[k][1], pairs))
            row.append(best)
    chosen, link = [], row[-1][1]
    while link:
        link, pairs = link
        chosen.append(pairs)
    return [p for pairs in reversed(chosen) for p in pairs]
