"""Main text of web pages by wrapper induction over each host.

Pages of a host come from the same templates. Each page becomes a small tree of
its block elements in which siblings of the same tag and class share a slot. The
trees of a host are merged into one wrapper. A slot whose text recurs unchanged on
at least half of the host's distinct pages belongs to the template; the others hold
content. The wrapper also tells where the content is: from the top, it follows the
container beside which no other content stands, down to the article.

Class names such as "sidebar" are a hint only: an element that holds most of a
page's article is never left out for its name.

Trees are merged within tasks first, then over salted groups, then by host. They
have a slot for each path of tags and classes, however many pages there are, and
only the rule that follows from a wrapper is sent to the pages.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import id_text, with_id_type, written

#: Elements that never hold article text.
NOISE_TAGS = frozenset("head nav footer aside form script style noscript template iframe svg button select textarea object dialog menu".split())
#: Words in class, id or role that mark menus, notices, adverts, comments and the like.
NOISE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo recommended related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
INLINE_TAGS = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body main article section div center table tbody tr td".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Hosts with fewer distinct pages do not tell template text from content.
LEAST_PAGES = 5


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Text blocks in page order, each with the path of its block element. A label is
    the tag and first class word, with "?" at the end if a name hints at noise.
    Elements with a noise tag are left out; unclosed elements end with their parent."""
    blocks: list[tuple[tuple[str, ...], str]] = []
    path: list[tuple[str, str]] = []  # open block elements: tag, label
    noise: int | None = None  # depth of the outermost open noise element
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and noise is None:
            blocks.append((tuple(label for _, label in path), text))

    at, page = 0, page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at and noise is None:
            parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE_TAGS:
            names = _names(token[4]) if token[4] and not token[2] else ()
            if tag == "br" or names:
                parts.append(" ")
            continue
        end_block()
        if token[2]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if depth is not None:
                del path[depth:]
        elif tag not in VOID_TAGS:
            if path and (path[-1][0] == "p" or path[-1][0] == tag and tag in ("li", "td", "tr", "dd", "dt", "option")):
                path.pop()
            names = _names(token[4])
            inside_article = any(t == "article" for t, _ in path)
            hint = "?" if tag not in ("html", "body", "article", "main") and not NOISE_NAMES.isdisjoint(names) else ""
            path.append((tag, ".".join([tag, *_class_word(token[4])]) + hint))
            if noise is None and (tag in NOISE_TAGS or tag == "header" and not inside_article):
                noise = len(path)
        if noise is not None and len(path) < noise:
            noise = None
    if at < len(page) and noise is None:
        parts.append(page[at:])
    end_block()
    return blocks


def _names(attributes: str | None) -> list[str]:
    """Words in the class, id and role of an element, in lower case."""
    if not attributes or "=" not in attributes:
        return []
    return [w for m in _NAME.finditer(attributes) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if w]


def _class_word(attributes: str | None) -> list[str]:
    """The first word of the class that has no digits, as those often number the page or its parts."""
    found = _CLASS.search(attributes) if attributes else None
    return [w for w in re.split(r"[\s_-]+", (found[1] or found[2] or found[3] or "").lower()) if w and not re.search(r"\d", w)][:1] if found else []


# A wrapper node is [smallest text hash, largest text hash, characters, pages with text, children by label].
# The root counts all pages.


def page_tree(blocks: list[tuple[tuple[str, ...], str]]) -> list:
    root = [None, None, 0, 1, {}]
    for path, text in blocks:
        node = root
        for label in path:
            node = node[4].setdefault(label, [None, None, 0, 0, {}])
        mark = crc32(text.encode("utf-8", "surrogatepass"))
        node[0] = mark if node[0] is None else min(node[0], mark)
        node[1] = mark if node[1] is None else max(node[1], mark)
        node[2] += len(text)
        node[3] = 1
    return root


def merge_trees(a: list, b: list) -> list:
    """One wrapper for two page trees or wrappers."""
    low, high = ([m for m in (a[k], b[k]) if m is not None] for k in (0, 1))
    children = a[4] | {label: merge_trees(a[4][label], child) if label in a[4] else child for label, child in b[4].items()}
    return [min(low, default=None), max(high, default=None), a[2] + b[2], a[3] + b[3], children]


def _characters(node: list) -> int:
    return node[2] + sum(map(_characters, node[4].values()))


def _is_article(label: str) -> bool:
    return label.split(".")[0] in ("article", "main")


def _holds_article(label: str, node: list) -> bool:
    return _is_article(label) or any(_holds_article(*child) for child in node[4].items())


def content_rule(wrapper: list) -> tuple[tuple[str, ...], set[tuple[str, ...]]]:
    """The path of the content's container, and the slots that hold template text."""
    pages = wrapper[3]

    def is_template(label: str, node: list) -> bool:
        return node[0] == node[1] and pages >= LEAST_PAGES and node[3] * 2 >= pages and label.split(".")[0] not in HEADINGS

    def has_content(label: str, node: list, varying: bool) -> bool:
        """Text that is no template's, and if ``varying`` differs between pages."""
        own = node[0] is not None and (node[0] != node[1] if varying else not is_template(label, node))
        return own or any(has_content(*child, varying) for child in node[4].items() if not child[0].endswith("?"))

    root, node, label = [], wrapper, ""
    while node[4] and not _is_article(label):
        label, child = max(node[4].items(), key=lambda c: (_characters(c[1]), c[0]))
        beside = [c for c in node[4].items() if c[0] != label and not c[0].endswith("?")]
        sure = _holds_article(label, child)
        if label.split(".")[0].rstrip("?") not in CONTAINERS or node[0] is not None and node[0] != node[1] or any(has_content(*c, sure) for c in beside):
            break
        root.append(label)
        node = child
    template: set[tuple[str, ...]] = set()

    def visit(at: list, path: tuple[str, ...]) -> None:
        for name, child in at[4].items():
            if child[0] is not None and is_template(name, child):
                template.add((*path, name))
            visit(child, (*path, name))

    visit(node, tuple(root))
    return tuple(root), template


def main_text(page: str | None, rule: tuple[tuple[str, ...], set[tuple[str, ...]]]) -> str:
    root, template = rule
    blocks = page_blocks(page)
    blocks = [b for b in blocks if b[0][: len(root)] == root] or blocks
    blocks = [b for b in blocks if b[0] not in template]
    article = [b for b in blocks if any(map(_is_article, b[0]))] or blocks
    held: Counter[tuple[str, ...]] = Counter()
    for path, text in article:
        held.update({path[: i + 1]: len(text) for i, label in enumerate(path) if label.endswith("?")})
    most = sum(len(text) for _, text in article) / 2
    return "\n".join(text for path, text in blocks if all(held[path[: i + 1]] > most for i, label in enumerate(path) if label.endswith("?")))


def _merged(trees: Iterable[str]) -> list:
    return reduce(merge_trees, map(json.loads, trees))


def _merge_wrappers(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(_merged(sorted(group["wrapper"])))]})


def _rule_of_host(group: pd.DataFrame) -> pd.DataFrame:
    root, template = content_rule(_merged(sorted(group["wrapper"])))
    return pd.DataFrame({"host": [group["host"].iloc[0]], "rule": [json.dumps([root, sorted(template)])]})


def induce_rules(pages: DataFrame) -> DataFrame:
    """``host, rule`` from all pages (``host, html``). Pages of a host with the same text count once."""

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [page_blocks(page) for page in batch["html"]]
            texts = ["\n".join(text for _, text in b).encode("utf-8", "surrogatepass") for b in blocks]
            yield pd.DataFrame({"host": batch["host"], "text_key": [blake2b(t, digest_size=16).digest() for t in texts], "wrapper": [json.dumps(page_tree(b)) for b in blocks]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, text in zip(batch["host"], batch["wrapper"], strict=True):
                tree = json.loads(text)
                wrappers[host] = merge_trees(wrappers[host], tree) if host in wrappers else tree
            if len(wrappers) > 50_000:
                yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]})
                wrappers = {}
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, dtype=object)

    distinct = pages.mapInPandas(trees, "host string, text_key binary, wrapper string").groupBy("host", "text_key").agg(F.min("wrapper").alias("wrapper"))
    parts = distinct.select("host", "wrapper").mapInPandas(merge, "host string, wrapper string").withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(256)))
    salted = parts.groupBy("host", "salt").applyInPandas(_merge_wrappers, "host string, wrapper string")
    return salted.groupBy("host").applyInPandas(_rule_of_host, "host string, rule string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments: character references decoded,
    white space inside a block as one space, blocks joined by line ends. It is
    empty for a null or empty page. ``n_chars`` counts its code points. Pages without a
    host share a rule. Repeated rows are each returned. Only ``page_id``, ``url`` and ``html`` are read.
    """
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    host_rules = written(induce_rules(pages.select("host", "html")), "page-rules")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules: dict[str, tuple] = {}
        for batch in batches:
            texts = []
            for page, text in zip(batch["html"], batch["rule"], strict=True):
                if text not in rules:
                    if len(rules) > 10_000:
                        rules.clear()
                    root, template = json.loads(text)
                    rules[text] = tuple(root), set(map(tuple, template))
                texts.append(main_text(page, rules[text]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    found = pages.join(host_rules, "host").select(id_text("page_id"), "url", "html", "rule").mapInPandas(extract, "page_id string, url string, text string, n_chars long")
    return with_id_type(found, "page_id", pages)
