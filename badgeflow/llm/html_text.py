"""The main text of web pages, without what a site repeats on its pages.

Each page is read into a tree of elements. Subtrees are hashed and counted per host; one that
recurs on a good part of the host's different pages belongs to the site's template and is
deleted. Within the article this holds only for whole boxes, not for what authors repeat:
paragraphs, lists and tables stay. Elements whose name, class or role says that they are navigation,
adverts, forms, comments and the like go too. What is left is put out block by block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgeflow.llm.hashing import mixed
from badgeflow.llm.jaccard_join import shingles
from badgeflow.runtime import checkpoint_root

#: Different pages of a host on which a subtree must stand to count as template, and their share of all.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.25
#: That share for boxes inside an article.
ARTICLE_SHARE = 0.5
#: Share of a page's words in blocks that no other page has, not even edited, from which it is a different page.
NEW_SHARE = 0.1
#: Least hashes of a block's three-word runs; an edited block keeps one of them at least.
SKETCHES = 4
#: Tables up to this many rows are broadcast, so pages needn't be shuffled.
BROADCAST_ROWS = 100_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|iframe|object|svg|math|textarea|select|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
#: Elements that end an open element of the listed kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements beyond which nothing is closed for them.
SCOPES = frozenset("ul ol dl table article main body html section div td th".split())
#: Elements of running text. Inside the main element they are the author's even if they recur.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li td th tr dd dt caption figcaption article main".split())
NOT_TEXT = frozenset("head nav footer aside form button menu dialog input label".split())
NOT_TEXT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Elements in an article that can be boxes put there by the site.
BOXES = frozenset("div section figure details center".split())
#: Words in a class or id that always tell other things than text.
NOT_TEXT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sidebar footer masthead breadcrumb breadcrumbs cookie cookies gdpr newsletter pagination disqus".split()
)
#: Words that do so only beside one another or such as say what kind of element it is: a related-work block is text.
UNSURE_WORDS = frozenset(
    """banner sponsor sponsors promo promotion nav navbar navigation menu menus widget widgets consent notice popup modal overlay subscribe signup
    login comment comments commentlist reply replies share sharing social related recommended pager skip toolbar""".split()
)
KIND_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form group header inner item items left link links list main
    outer page panel post posts right section site stories text thread top unit wrap wrapper""".split()
)
WORD_BREAK = re.compile(r"[-_]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("name", "parts", "dropped", "digest")

    def __init__(self, name: str, dropped: bool = False):
        self.name, self.dropped, self.parts, self.digest = name, dropped, [], b""


def _named_extra(names: str) -> bool:
    """Whether a class or id says that an element is something other than text to read."""
    for name in names.lower().split():
        words = {w for w in WORD_BREAK.split(name) if w and not w.isdigit()}
        if words & NOT_TEXT_WORDS or words & UNSURE_WORDS and words <= UNSURE_WORDS | KIND_WORDS:
            return True
    return False


def _is_extra(name: str, attributes: str, inside: frozenset | set) -> bool:
    """Whether an element is something other than text to read."""
    if name in NOT_TEXT or name == "header" and not inside & {"article", "main"}:
        return True
    if name == "article" and "article" in inside:  # a reader's comment, or another article
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    # Headings and paragraphs of the text are often named after what they are about.
    named = name == "article" or not (name in PROSE and inside & {"article", "main"})
    for key, value in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key in ("class", "id") and named and _named_extra(value) or key == "role" and value.lower() in NOT_TEXT_ROLES:
            return True
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true" or key == "style" and HIDDEN.search(value):
            return True
    return False


def parse(page: str) -> Element:
    """The tree of a page; unclosed and stray tags are put right as browsers do in the usual cases."""
    root = Element("html")
    stack = [root]
    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            stack[-1].parts.append(html.unescape(page[at : m.start()]))
        at = m.end()
        name = m["name"]
        if name is None:
            continue
        name = name.lower()
        if m["end"]:
            if name == "p" and not any(e.name == "p" for e in stack):
                stack[-1].parts.append(Element("p"))
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name == name:
                    del stack[k:]
                    break
                if stack[k].name in SCOPES and name not in SCOPES and name not in BLOCKS:
                    break
            continue
        closes = CLOSES.get(name, {"p"} if name in BLOCKS else None)
        if closes:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].name in closes:
                    del stack[k:]
                    break
                if stack[k].name in SCOPES:
                    break
        if name == "html" or name == "body" and any(e.name == "body" for e in stack):
            continue
        element = Element(name, _is_extra(name, m["attributes"], {e.name for e in stack}))
        stack[-1].parts.append(element)
        if name not in VOID and not (m["attributes"].endswith("/") and name not in BLOCKS):
            stack.append(element)
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    return root


def _walk(root: Element) -> list[Element]:
    """All elements, each before those inside it."""
    out = [root]
    for e in out:
        out += [p for p in e.parts if isinstance(p, Element)]
    return out


def hash_subtrees(root: Element) -> None:
    """Gives each element a digest of its name, its text and the elements in it."""
    for e in reversed(_walk(root)):
        h = blake2b(e.name.encode(), digest_size=8)
        for p in e.parts:
            h.update(b"\0" + p.digest if isinstance(p, Element) else b"\1" + SPACE.sub(" ", p).strip().encode("utf-8", "replace"))
        e.digest = h.digest()


def main_element(root: Element) -> Element:
    """The article if there is just one, else the main element, else the page."""
    found = [e for e in _walk(root) if not e.dropped]
    for name in ("article", "main"):
        own = [e for e in found if e.name == name]
        if len(own) == 1:
            return own[0]
    return root


def template_candidates(root: Element, main: Element) -> list[tuple[Element, bool]]:
    """The subtrees that are template if they recur, and whether they stand in an article.

    In an article these are boxes, in a main element all but running text, elsewhere all blocks.
    Elements within a line, such as the 2 of H2O, are part of its text and only go with it.
    """
    out = []
    todo = [(root, False, False)]
    while todo:
        e, inside, in_line = todo.pop()
        inside = inside or e is main is not root
        in_article = inside and main.name == "article"
        in_line = in_line or e.name in PROSE - {"article", "main"} or any(isinstance(p, str) and p.strip() for p in e.parts)
        for p in e.parts:
            if not isinstance(p, Element):
                continue
            if in_article:
                counts = p.name in BOXES
            else:
                counts = p.name not in ("body", "html") and (p.name in BLOCKS or not in_line and not inside) and not (inside and p.name in PROSE)
            if counts and p is not main:
                out.append((p, in_article))
            # What is in a part that goes anyway, or beside an article, needn't be told apart.
            if not p.dropped and (inside or main.name != "article" or p is main or p.name in BOXES | {"body", "main"}):
                todo.append((p, inside, in_line and p.name not in BLOCKS))
    return out


def block_sketches(text: str) -> Iterator[tuple[int, list[int]]]:
    """For each block of a text the number of its words and ``SKETCHES`` hashes; edited blocks share some."""
    for block in text.split("\n\n"):
        members = shingles(block, 3)
        if len(members):
            yield block.count(" ") + 1, [int(mixed(members + np.uint64(k)).min().astype(np.int64)) for k in range(SKETCHES)]


def text_of(main: Element) -> str:
    """The blocks of an element, without dropped subtrees, two line feeds between them."""
    blocks: list[str] = []
    run: list[str] = []

    def close() -> None:
        text = SPACE.sub(" ", "".join(run)).strip()
        if text:
            blocks.append(text)
        run.clear()

    todo: list = [main]
    while todo:
        p = todo.pop()
        if p is None:
            close()
        elif isinstance(p, str):
            run.append(p)
        elif p.name == "br":
            run.append(" ")
        elif not p.dropped:
            if p.name in BLOCKS:
                close()
                todo.append(None)
            todo += reversed(p.parts)
    close()
    return "\n\n".join(blocks)


def _template_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From host, content and page to the subtrees that may be template; ``open`` are those not dropped anyway."""
    names = ["host", "content", "subtree", "in_article", "open"]
    types = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
    for batch in batches:
        out = []
        for h, content, p in zip(*(batch.column(i).to_pylist() for i in range(3))):
            root = parse(p)
            hash_subtrees(root)
            found = {(e.digest, inside, not e.dropped) for e, inside in template_candidates(root, main_element(root))}
            out += [(h, content, int.from_bytes(d, "big", signed=True), inside, open_) for d, inside, open_ in found]
        columns = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _page_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From host, content and page to the sketches of the main text's blocks."""
    names = ["host", "content", "block", "words", "turn", "hash"]
    types = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
    for batch in batches:
        out = []
        for h, content, p in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for block, (words, sketches) in enumerate(block_sketches(text_of(main_element(parse(p))))):
                out += [(h, content, block, words, k, s) for k, s in enumerate(sketches)]
        columns = zip(*out) if out else ((),) * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _different_pages(pages: DataFrame) -> DataFrame:
    """``host, content`` of pages with text of their own; of edited copies only the first."""
    sketches = pages.mapInArrow(_page_sketches, "host string, content long, block int, words int, turn int, hash long").distinct().checkpoint()
    # A block belongs to the first page that has it or an edited form of it.
    owners = sketches.groupBy("host", "turn", "hash").agg(F.min("content").alias("owner"))
    blocks = sketches.join(owners, ["host", "turn", "hash"]).groupBy("host", "content", "block").agg(F.first("words").alias("words"), F.min(F.col("owner") == F.col("content")).alias("new"))
    share = F.sum(F.when(F.col("new"), F.col("words")).otherwise(0)) / F.sum("words")
    return blocks.groupBy("host", "content").agg(share.alias("share")).where(F.col("share") >= NEW_SHARE).select("host", "content").checkpoint()


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``key``, ``url``, ``text``, ``n_chars``: the main text of each page.

    A subtree is a template's if it stands on ``template_pages`` different pages of one host and on
    ``TEMPLATE_SHARE`` of all its different pages, or ``ARTICLE_SHARE`` for a box in an article; edited copies
    of a page count once. Null or empty pages give an empty text; a null url counts as a host of its
    own. Repeated rows give repeated rows; an empty table gives an empty result.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit(""))
    slim = pages.select(F.col(key), F.col(url).alias("url"), host.alias("host"), F.coalesce(F.col(page), F.lit("")).alias("html"))
    slim = slim.withColumn("content", F.xxhash64("host", "html"))
    read = slim.select("host", "content", "html")

    same = ["host", "subtree", "in_article"]
    subtrees = read.mapInArrow(_template_subtrees, "host string, content long, subtree long, in_article boolean, open boolean").distinct().checkpoint()
    recurring = subtrees.groupBy(*same).agg(F.count("*").alias("n"), F.max("open").alias("open"))
    recurring = recurring.where((F.col("n") >= template_pages) & F.col("open")).select(*same).checkpoint()

    # Whether these stand on different pages, and not only on copies of one, is a matter of their hosts alone.
    different = _different_pages(read.join(_small(recurring.select("host").distinct().checkpoint()), "host", "left_semi"))
    standing = subtrees.join(_small(recurring), same, "left_semi")
    counts = standing.join(different, ["host", "content"]).groupBy(*same).count()
    share = F.when(F.col("in_article"), ARTICLE_SHARE).otherwise(TEMPLATE_SHARE)
    enough = (F.col("count") >= template_pages) & (F.col("count") >= share * F.col("pages"))
    template = counts.join(different.groupBy("host").agg(F.count("*").alias("pages")), "host").where(enough).select(*same)
    deleted = standing.join(template, same).groupBy("content").agg(F.collect_set("subtree").alias("template")).checkpoint()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for p, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                root = parse(p)
                main = main_element(root)
                if template:
                    hash_subtrees(root)
                    digests = {d.to_bytes(8, "big", signed=True) for d in template}
                    for e, _ in template_candidates(root, main):
                        e.dropped = e.dropped or e.digest in digests
                out.append(text_of(main))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())], [key, "url", "text", "n_chars"])

    joined = slim.join(_small(deleted), "content", "left").select(key, "url", "html", "template")
    return joined.mapInArrow(texts, f"`{key}` {slim.schema[0].dataType.simpleString()}, url string, text string, n_chars long")


def _small(table: DataFrame) -> DataFrame:
    """A checkpointed table, marked for broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
