"""Main text of web pages, by scoring the page's tree.

Each paragraph earns points for its length and commas and passes them to its
ancestors, less to distant ones; a container's points shrink by the share of
its text that stands in links.  The best container is kept with the whole
article or main element around it, except for lists of links, and with those
siblings that score nearly as well.  Navigation, forms, adverts, comments and
the like are dropped first, by element and by class or id.  Layout wrappers
are often named after what stands beside the article (`has-sidebar`), so a
name drops no element that holds the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements of HTML that hold no article text.
DROPPED = frozenset("script style noscript template nav footer aside form button select textarea input iframe svg "
                    "object canvas dialog menu head title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 "
                  "h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul "
                  "footer nav aside form".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that no attribute drops.
ARTICLE = frozenset(("html", "body", "article", "main"))
# What an open element's end is implied by.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CONTAINER = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
# Words in a class, id or role that mark what is not the article.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|overlay|newsletter|"
    r"subscribe|comments?|disqus|respond|replies|sidebar|side|widget|related|recommended|share|sharing|social|"
    r"breadcrumbs?|pagination|pager|nav\w*|menu|footer|masthead|login|search|complementary|contentinfo)(?=$|[\s_-])", re.I)
# Names that begin so are of other texts, however long, and not of a layout.
OTHER_TEXT = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|popup|newsletter|comments?|disqus|respond|"
    r"replies|related|recommended)(?=$|[\s_-])", re.I)
# Inside an article a name counts only as a whole, at most with a word for a part of the layout behind it.
LAYOUT = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|overlay|newsletter|subscribe|comments?|disqus|"
    r"respond|replies|sidebar|widget|related|recommended|share|sharing|social|breadcrumbs?|pagination|pager|nav|navbar|navigation|menu|footer|"
    r"login|search|complementary|contentinfo)(?:[_-](?:area|articles|banner|bar|block|box|buttons|container|form|icons|inline|items|links|list|"
    r"posts|section|signup|slot|stories|unit|widget|wrap|wrapper|\d+))*", re.I)
# A quote opens a value only right after an equals sign; elsewhere it is a character like any other.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S | re.I)
UNCLOSED = re.compile(r"<[/!?a-zA-Z]")
ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)


@lru_cache(4096)
def attributes_of(raw: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), "".join(values))
    return found


class Node:
    """An element with its text blocks' places, points and amounts of text."""

    __slots__ = ("tag", "parent", "dropped", "named", "in_article", "points", "chars", "linked", "first", "last")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, named: str, first: int):
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.first = self.last = first
        self.points, self.chars, self.linked = 0.0, 0, 0


def unseen(tag: str, raw: str, in_article: bool) -> bool:
    """Whether an element is left out with all that it holds, whatever its name."""
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    if tag in ARTICLE or not raw:
        return False
    given = attributes_of(raw)
    return "hidden" in given or given.get("aria-hidden", "").lower() == "true" or bool(NO_DISPLAY.search(given.get("style", "")))


def unwanted_name(tag: str, raw: str, in_article: bool) -> str:
    """The class, id and role of an element if they mark what is not the article, else an empty text.

    An id often repeats a heading (`related-work`), so only a whole one
    counts.  Within an article so does every name, and none of a heading or
    paragraph.
    """
    if not raw or tag in ARTICLE or in_article and (tag == "p" or tag in HEADINGS):
        return ""
    given = attributes_of(raw)
    names = f"{given.get('class', '')} {given.get('role', '')}".split()
    whole = given.get("id", "").strip()
    if in_article:
        found = any(LAYOUT.fullmatch(name) for name in (*names, whole))
    else:
        found = any(map(UNWANTED.search, names)) or LAYOUT.fullmatch(whole)
    return " ".join((*names, whole)) if found else ""


def main_text(html: str) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    closed = html.rfind(">") + 1
    if cut := UNCLOSED.search(html, closed):  # a tag that the page's end cuts short
        html = html[:cut.start()]
    root = node = Node("html", None, False, "", 0)
    nodes, blocks, owners = [root], [], []
    run: list[str] = []
    linked = at = 0
    anchors = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(run)).split()):
            blocks.append(text)
            owners.append((node, linked))
        run.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if m.start() > at and not node.dropped:
            run.append(piece := html[at:m.start()])
            linked += len(piece) if anchors else 0
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in ("a", "br"):
            anchors = 0 if tag == "a" and m[2] else anchors + (tag == "a")
            if tag == "br":
                run.append(" ")
            continue
        if tag not in BLOCK and tag not in DROPPED and not (
                m[4] and not m[2] and (unwanted_name(tag, m[4], node.in_article) or unseen(tag, m[4], node.in_article))):
            if not (m[2] and any(n.tag == tag for n in _up(node))):
                continue
        end_block()
        if m[2]:
            found = next((n for n in _up(node) if n.tag == tag), None)
            if found is not None and found.parent is not None:
                node.last = found.last = len(blocks)
                while node is not found:
                    node.last = len(blocks)
                    node = node.parent
                node = found.parent
            continue
        node = _implied_end(node, tag, len(blocks))
        if tag in VOID or m[4].endswith("/"):
            continue
        node = Node(tag, node, node.dropped or unseen(tag, m[4], node.in_article), unwanted_name(tag, m[4], node.in_article), len(blocks))
        nodes.append(node)
    if not node.dropped:
        run.append(html[at:])
    end_block()
    while node is not None:
        node.last = len(blocks)
        node = node.parent
    out = _out_by_name(nodes, blocks, owners)
    return "\n".join(_best(nodes, blocks, owners, [False] * len(blocks) if all(out) else out))


def _up(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _implied_end(node: Node, tag: str, n: int) -> Node:
    """The parent that a new element gets, after those that it ends have closed."""
    ends, stop = ({"p"}, frozenset()) if tag in BLOCK else (set(), frozenset())
    if tag in CLOSES:
        ends, stop = ends | CLOSES[tag], CONTAINER[tag] if tag in CONTAINER else frozenset()
    for up in _up(node):
        if up.tag in stop or up.parent is None or up.tag in BLOCK and up.tag not in ends:
            return node
        if up.tag in ends:
            while node is not up:
                node.last = n
                node = node.parent
            up.last = n
            return _implied_end(up.parent, tag, n)
    return node


def _out_by_name(nodes: list[Node], blocks: list[str], owners: list[tuple[Node, int]]) -> list[bool]:
    """Which blocks stand in an element whose name marks what is not the article.

    The name does not count if the element holds the main element, an article
    or most of the text outside links.  Comments and teasers can be article
    elements too: only those with a fifth of the longest one's text count, and
    in an element named as another text only the first.
    """
    named = [n for n in nodes if n.named and n.last > n.first]
    if not named:
        return [False] * len(blocks)
    before = [0, *accumulate(max(0, len(text) - linked) for text, (_, linked) in zip(blocks, owners))]
    amount = lambda n: before[n.last] - before[n.first]
    main = next((n for n in nodes if n.tag == "main" and amount(n)), None)
    articles = [n for n in nodes if n.tag == "article" and amount(n)]
    if main is not None:
        articles = [n for n in articles if main.first <= n.first and n.last <= main.last]
    longest = max(map(amount, articles), default=0)
    articles = [n for n in articles if 5 * amount(n) >= longest]
    chief = [n for n in (main, *articles[:1]) if n is not None]
    around_chief = {up for n in chief for up in _up(n.parent)}
    around = set(around_chief)
    for n in articles:
        for up in _up(n.parent):
            if up in around:
                break
            around.add(up)
    # A teaser may be the only article element: most of the text then counts in the whole page.
    scope = next((n for n in reversed(chief) if 10 * amount(n) >= before[-1]), nodes[0])
    edges = [0] * (len(blocks) + 1)
    for n in named:
        if n in around_chief or not OTHER_TEXT.search(n.named) and (
                n in around or 2 * amount(n) > amount(scope) and scope in _up(n)):
            continue
        edges[n.first] += 1
        edges[n.last] -= 1
    return [depth > 0 for depth in accumulate(edges[:-1])]


def _best(nodes: list[Node], blocks: list[str], owners: list[tuple[Node, int]], out: list[bool]) -> list[str]:
    """The blocks of the best container, the article around it and the siblings worth keeping, without those that are `out`."""
    if not blocks:
        return []
    for text, (owner, linked), left_out in zip(blocks, owners, out):
        if left_out:
            continue
        points = 1 + min(len(text) / 100, 3) + text.count(",")
        share = 1.0
        holder = owner.parent if owner.tag in HEADINGS or owner.tag in ("p", "pre", "li", "td") else owner
        for up in _up(owner):
            up.chars += len(text)
            up.linked += min(linked, len(text))
        for up in _up(holder or owner):
            up.points += points * share
            share *= 0.5
    score = lambda n: n.points * (1 - n.linked / max(1, n.chars))
    best = max((n for n in nodes if n.chars), key=score)
    enough = max(10.0, score(best) * 0.2)
    around = list(_up(best))
    whole = next((n for n in reversed(around) if n.tag in ("article", "main")), best)
    kept = [whole]
    if whole.parent is not None:
        kept += [n for n in nodes if n.parent is whole.parent and n is not whole and n.chars
                 and (score(n) >= enough or n.tag in ("h1", "p") and 3 * n.linked < n.chars)]
    kept.sort(key=lambda n: n.first)
    path = set(around)

    def in_links(i: int) -> bool:
        """Whether a block beside the best container is mostly links, as is the element it stands in."""
        owner, linked = owners[i]
        if best.first <= i < best.last or 2 * linked <= len(blocks[i]):
            return False
        beside = None
        for up in _up(owner):
            if up in path:
                break
            beside = up
        return beside is None or beside.tag not in HEADINGS and 2 * beside.linked > beside.chars

    return [blocks[i] for n in kept for i in range(n.first, n.last) if not out[i] and not (n is whole and in_links(i))]


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """(key, columns to keep, text, n_chars) of every page's whole HTML.

    Null and empty pages have empty text.
    """
    held = [key, *keep]
    kinds = ", ".join(f"c{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(held))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*batch.schema.names[1:], "text", "n_chars"])

    found = pages.select(F.col(html).alias("html"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(held)])
    return found.mapInArrow(extract, f"{kinds}, text string, n_chars bigint").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(held)], "text", "n_chars")
