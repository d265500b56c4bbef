"""The main text of web pages, by composite text density.

A page becomes a small tree without its boilerplate elements. Each node's density is its number of
characters per tag, adjusted for text in links; the node whose children's densities add up to most
is part of the article. The lowest density on the way from that node up to the body is the threshold for
further parts (Sun, Song and Liao, *DOM Based Content Extraction via Text Density*, 2011). Headings, lists
and short paragraphs have low densities, so what stands between and around these parts is kept as well,
except lists of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordkit.llm.common import read_table

#: Comments, declarations, then tags with quoted attributes; a tag with an unclosed quote ends at the next ``>``.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)",
    re.S,
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, or not shown as text (annotations repeat a formula in another notation).
RAW = set("script style title textarea noscript iframe xmp template svg object canvas annotation annotation-xml".split())
#: Elements that start and end a block of text.
BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold menus, notices and controls.
BOILERPLATE = set("nav footer aside button select menu dialog fieldset label head".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar toolbar".split())
#: What class names and ids call blocks with menus, notices, adverts and reader comments. The last word of a name counts, as in
#: ``reader-comments``, but for words on its shape or place, as in ``sidebar-left``.
NAMES = re.compile(
    r"(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav\w*|newsletter"
    r"|notice|notification|pager|pagination|popup|promo\w*|recommend\w*|related|respond|share|sharing|sidebar|signup|skip|social|sponsor\w*"
    r"|subscribe|toolbar|widget)", re.I)
SHAPES = set(
    "area articles bar block bottom box button buttons column container content form group holder icons inner item items left link links list "
    "outer overlay panel posts right row section slot stories text top unit wrap wrapper".split()
)
#: Blocks that class names are tested on, and those whose ids are; other ids are often made from headings.
NAMED = BLOCK - HEADINGS - {"p", "pre", "blockquote", "dt", "html", "body", "article", "main"}
NAMED_BY_ID = set("div ul ol table form".split())
ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
#: A start tag that closes an open element, up to the nearest container.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


class Node:
    """An element with its content in page order: text and child nodes."""

    __slots__ = ("tag", "content", "skip", "chars", "tags", "link_chars", "link_tags", "density", "total", "top", "parts")

    def __init__(self, tag: str, skip: bool = False):
        self.tag, self.content, self.skip = tag, [], skip


def _names_boilerplate(name: str) -> bool:
    """Whether a class name or id says that a block is not part of an article."""
    words = [w for w in re.split(r"[-_\d]+|(?<=[a-z])(?=[A-Z])", name) if w]
    while len(words) > 1 and words[-1].lower() in SHAPES:
        words.pop()
    return bool(words and NAMES.fullmatch(words[-1])) or name.lower() == "site-header"


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    names = attributes.get("class", "").split() if tag in NAMED else []
    names += attributes.get("id", "").split() if tag in NAMED_BY_ID else []
    return (
        "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role", "").lower() in ROLES
        or bool(re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I)) or any(map(_names_boilerplate, names))
    )


def parse(html: str) -> Node:
    """The page as a tree. Unclosed, misnested and cut-off markup is closed where browsers would, roughly.

    Open elements are counted by tag, so that the stack is only searched for what it holds.
    """
    stack, at, n, opened = [Node("html")], 0, len(html), Counter()

    def close(tags: Container[str], within: Container[str] = ()) -> None:
        """Close the innermost element with one of the tags, unless one of ``within`` is in between."""
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                opened.subtract(node.tag for node in stack[k:])
                del stack[k:]
                return
            if stack[k].tag in within:
                return

    while at < n:
        found = MARKUP.search(html, at)
        text = html[at : found.start() if found else n]
        if text and not stack[-1].skip:
            stack[-1].content.append(unescape(text))
        if not found:
            break
        at = found.end()
        end, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if opened[tag]:
                close({tag})
            continue
        if tag in RAW:
            raw_end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = raw_end.end() if raw_end and not attributes.endswith("/") else at if attributes.endswith("/") else n
            continue
        closed, within = CLOSES.get(tag, ({"p"}, BLOCK - {"p"}) if tag in BLOCK else ((), ()))
        if any(opened[t] for t in closed):
            close(closed, within)
        named = {name.lower(): value.strip("\"'") for name, value in reversed(ATTRIBUTE.findall(attributes))} if attributes.strip(" /") else {}
        link = tag == "a" and "href" in named
        if link and opened["a"]:  # a link ends where the next one starts
            outer = next(node for node in reversed(stack) if node.tag == "a")
            if outer is stack[-1]:
                close({"a"})
            else:
                outer.tag = "span"
                opened["a"] -= 1
        node = Node(tag, stack[-1].skip or _is_boilerplate(tag, named, opened["article"] + opened["main"] > 0))
        if not node.skip and not link and tag not in BLOCK:  # emphasis and the like belongs to the text around it
            if tag == "br":
                stack[-1].content.append(" ")
            continue
        if not node.skip:
            stack[-1].content.append(node)
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            opened[tag] += 1
    return stack[0]


def _leave_out_forms(nodes: list[Node]) -> None:
    """Empty the forms, but for one that holds most of the page."""
    if any(n.tag == "form" for n in nodes):
        chars = {}
        for node in reversed(nodes):
            chars[id(node)] = sum(len(c.strip()) if isinstance(c, str) else chars[id(c)] for c in node.content)
        for node in nodes:
            if node.tag == "form" and 2 * chars[id(node)] <= chars[id(nodes[0])]:
                node.content = []


def _walk(root: Node) -> list[Node]:
    """All nodes, parents first."""
    nodes = [root]
    for node in nodes:
        nodes.extend(c for c in node.content if isinstance(c, Node))
    return nodes


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        inner = [c for c in node.content if isinstance(c, Node)]
        node.chars = sum(len(c.strip()) for c in node.content if isinstance(c, str)) + sum(c.chars for c in inner)
        node.tags = sum(c.tags + 1 for c in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in inner)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in inner)
    share = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in reversed(nodes):
        chars, tags, links = node.chars, max(node.tags, 1), max(node.link_chars, 1)
        base = log(chars * links / max(chars - node.link_chars, 1) + share * chars + e)
        adjusted = log(max(chars * tags / (links * max(node.link_tags, 1)), 1)) / log(max(base, 1.01))
        node.density = chars / tags * adjusted
        node.total = sum(c.density for c in node.content if isinstance(c, Node))


def _dense_parts(root: Node, threshold: float) -> set[int]:
    """Ids of the nodes with the largest sum of densities in each subtree that reaches the threshold; none holds another."""
    found, todo = set(), [root]
    while todo:
        node = todo.pop()
        if node.density >= threshold and node.chars:
            found.add(id(node.top if node.top.total else node))
        if id(node) not in found:
            todo.extend(c for c in node.content if isinstance(c, Node))
    return found


def _content(root: Node) -> list[Node]:
    """The nodes that hold the article, in page order; lists of links beside its parts are marked to be skipped."""
    _leave_out_forms(_walk(root))
    nodes = _walk(root)
    _measure(nodes)
    for node in reversed(nodes):
        node.top = max([node, *(c.top for c in node.content if isinstance(c, Node))], key=lambda n: n.total)
    parent = {id(c): n for n in nodes for c in n.content if isinstance(c, Node)}
    threshold, node = root.top.density, root.top
    while node := parent.get(id(node)):
        threshold = min(threshold, node.density)
    dense = _dense_parts(root, threshold)
    for node in reversed(nodes):
        node.parts = (id(node) in dense) + sum(c.parts for c in node.content if isinstance(c, Node))

    whole = root  # the smallest node with all parts, or the article around it
    while inner := [c for c in whole.content if isinstance(c, Node) and c.parts == root.parts and id(whole) not in dense]:
        whole = inner[0]
    around = [whole]
    while node := parent.get(id(around[-1])):
        around.append(node)
    whole = next((n for tag in ("article", "main") for n in around if n.tag == tag), whole)

    todo = [whole] if whole.tag != "article" else []
    while todo:
        node = todo.pop()
        if id(node) in dense:
            continue
        if node.parts:
            todo.extend(c for c in node.content if isinstance(c, Node))
        else:
            node.skip = node.link_tags > 2 and 2 * node.link_chars > node.chars
    return [*_headings_before(whole, parent), whole]


def _headings_before(node: Node, parent: dict[int, Node]) -> list[Node]:
    """The headings that stand directly before a node, or before one that starts with it."""
    found = []
    while above := parent.get(id(node)):
        before = above.content[: next(k for k, c in enumerate(above.content) if c is node)]
        for c in reversed(before):
            if isinstance(c, Node) and c.tag in HEADINGS:
                found.append(c)
            elif c.strip() if isinstance(c, str) else c.chars:
                return found[::-1]
        node = above
    return found[::-1]


def main_text(html: str | None) -> str:
    """The article's blocks, one per line, white space inside a block as one space; empty if there is none."""
    blocks, open_block = [], []

    def close() -> None:
        text = " ".join("".join(open_block).split())
        open_block.clear()
        if text:
            blocks.append(text)

    for top in _content(parse(html or "")):
        close()
        todo = [top]
        while todo:
            part = todo.pop()
            if isinstance(part, str):
                open_block.append(part)
            elif part is None:
                close()
            elif not part.skip:
                if part.tag in BLOCK:
                    close()
                    todo.append(None)
                todo.extend(reversed(part.content))
    close()
    return "\n".join(blocks)


def extract_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """Replace ``html`` by the page's main text in ``column``; null, empty and text-free pages give an empty text."""
    pages = pages if html == column else pages.drop(column)
    kept = [c for c in pages.columns if c != html]

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, column])

    return pages.mapInArrow(extract, pages.select(*kept).schema.add(column, "string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
