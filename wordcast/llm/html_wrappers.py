"""Main text of web pages through wrappers learnt for each host.

Pages of one host come from one template. Their tokens are aligned page after page: text that differs becomes a slot,
neighbours of one kind a repeated group, and what only some pages have an optional one. The result is a regular
expression without alternatives, the wrapper. It says where the host keeps its articles, and text there that never
changes belongs to the template.
"""

from __future__ import annotations

import html as entities
import pickle
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.session import stored

#: About so many pages of a host, or wrappers of such groups, are aligned at a time.
GROUP = 100
#: A part of a wrapper with more items than this gathers its optional ones, so wrappers don't grow with the pages.
WIDEST = 100
#: Elements nested more deeply than this lie beside each other, as in browsers.
DEEPEST = 200
#: Characters up to which the texts of a repeated group are kept as one text of several lines.
LISTED = 1000
#: Text is the template's own if so many different pages have it and none has another in its place: all text of a part,
#: as in a notice or a list of links, or a single text beside others that vary. In an article element only optional parts
#: can be the template's, as headings may well be the same in all articles.
FIXED_PARTS, FIXED_PAGES = 3, 8
#: Parts that hold blocks.
CONTAINERS = set("div section ul ol dl table details figure center".split())

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*)(?:>|\Z)""",
    re.S,
)
#: Elements whose content is no text.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "math", "object"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't break a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: A start tag also ends an open element of these kinds.
ENDS = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
ARTICLE = {"article", "main"}
ASIDE = set("head nav footer aside form menu dialog button select".split())
ASIDE_ROLE = re.compile(r"""role\s*=\s*["']?(navigation|banner|contentinfo|complementary|search|dialog|alert)\b""", re.I)
HIDDEN = re.compile(r"""(^|\s)hidden(\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words that mark a part beside the article. They count where a class or id ends in them (post-comments), or begins
#: with them and goes on with words for what holds them (comments-area).
ASIDE_WORD = re.compile(
    r"nav|navbar|navigation|menu|sidebar|footer|masthead|breadcrumbs?|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|"
    r"consent|notices?|newsletter|subscribe|share|sharing|social|related|comments?|respond|disqus|popup|modal|widgets?|"
    r"toolbar|pagination|login|signup"
)
HOLDERS = set(
    "archives area articles bar block body bottom box button buttons card categories column container content entries "
    "form group header icons inner item items left link links list media message networks next outer panel post posts "
    "previous recent right search section slot stories text title top unit wrap wrapper".split()
)
#: What follows these words is said about a part, which isn't one itself: has-sidebar, category-cookies.
ABOUT = set("has with without no not show hide category tag format type".split())
READERS = re.compile(r"comments?|respond|disqus")


@dataclass
class Part:
    """An element of a page or of a wrapper. ``items`` holds parts and, between them, texts."""

    name: str
    items: list[Part | Text] = field(default_factory=list)
    many: bool = False
    maybe: bool = False

    kind = property(lambda self: self.name)


@dataclass
class Text:
    """A block of text; in a wrapper a slot once it has differed, else the text of all ``pages`` that had it."""

    text: str | None
    size: int
    pages: int = 1
    many: bool = False
    maybe: bool = False

    kind = "#"


def aside_word(name: str) -> str | None:
    """The word by which one class or id name marks a part beside the article."""
    words = [w for w in re.split("[-_]+", name.lower()) if w]
    if not words or ABOUT.intersection(words):
        return None
    if words in (["site", "header"], ["page", "header"]):
        return "header"
    # Page builders put every paragraph into some kind of widget.
    if ASIDE_WORD.fullmatch(words[-1]) and (len(words) == 1 or not words[-1].startswith("widget")):
        return words[-1]
    held = all(w in HOLDERS or w[0].isdigit() or ASIDE_WORD.fullmatch(w) for w in words[1:])
    return words[0] if held and ASIDE_WORD.fullmatch(words[0]) else None


def part_name(tag: str, attributes: str) -> tuple[str, str | None]:
    """The tag with its first class or id, where a leading ``-`` marks parts beside the article, and the word by which
    only a class or id says so."""
    names = [next(filter(None, found), "") for found in NAMES.findall(attributes)]
    first = next((n.split()[0] for n in names if n.strip()), "")
    # Long numbers tell pages apart, not kinds of parts: post-1234.
    name = tag + (f".{re.sub('[0-9]{3,}', '0', first)}" if first else "")
    if tag in ("html", "body"):
        return name, None
    if tag in ASIDE or ASIDE_ROLE.search(attributes) or HIDDEN.search(attributes):
        return f"-{name}", None
    if any(n.strip().lower() == "header" for n in names):
        return name, "header"
    return name, next(filter(None, (aside_word(token) for n in names for token in n.split())), None)


def _measure(part: Part, found: dict[int, tuple[int, int, bool]]) -> tuple[int, int, bool]:
    """Characters of a part, those of its largest article, and whether it is or holds a main element."""
    size, article, main = 0, 0, False
    for item in part.items:
        if isinstance(item, Text):
            size += item.size
        elif not _beside(item):
            inner = _measure(item, found)
            size, article, main = size + inner[0], max(article, inner[1]), main or inner[2]
    tag = part.name.partition(".")[0]
    found[id(part)] = size, size if tag == "article" else article, main or tag == "main"
    return found[id(part)]


def mark_beside(root: Part, named: list[tuple[Part, str]]) -> None:
    """Mark the parts whose names say that they lie beside the article, unless they hold it.

    A part holds it with a main element, an article longer than all unmarked text, or most of the page's text. Readers
    may write more than the author, so their comments are the article only if there is nothing else."""
    found: dict[int, tuple[int, int, bool]] = {}
    whole = _measure(root, found)[0]
    for part, _ in named:
        part.name = f"-{part.name}"
    rest = text_size(root)
    for part, word in named:
        size, article, main = found.get(id(part), (0, 0, False))
        if main or not READERS.fullmatch(word) and (2 * size > whole or article > rest):
            part.name = part.name[1:]
    if whole and not text_size(root):
        for part, _ in named:
            part.name = part.name.removeprefix("-")


def parse(page: str) -> Part:
    """The block structure of a page. Markup may be cut short, unclosed or out of order."""
    root = Part("page")
    stack, tags, said, at = [root], ["page"], [], 0
    named: list[tuple[Part, str]] = []

    def end_block() -> None:
        text = " ".join(entities.unescape("".join(said)).split())
        said.clear()
        if text:
            stack[-1].items.append(Text(text, len(text)))

    def close(index: int) -> None:
        del stack[index:], tags[index:]

    while at < len(page):
        found = TAG.search(page, at)
        if not found:
            said.append(page[at:])
            break
        said.append(page[at : found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag == "br":
            said.append(" ")
        if not tag or tag in INLINE:
            continue
        if found[1]:
            end_block()
            if tag in tags[1:]:
                close(len(tags) - 1 - tags[::-1].index(tag))
            continue
        end_block()
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        ends = ENDS.get(tag, {"p"})
        while tags[-1] in ends:
            close(len(tags) - 1)
        if tag not in VOID and len(stack) < DEEPEST:
            name, word = part_name(tag, found[3])
            stack[-1].items.append(part := Part(name))
            if word:
                named.append((part, word))
            stack.append(part)
            tags.append(tag)
    end_block()
    if named:
        mark_beside(root, named)
    return root


def fold(part: Part) -> Part:
    """The page as a first wrapper: neighbours of one kind become a repeated group."""
    items: list[Part | Text] = []
    for item in part.items:
        item = fold(item) if isinstance(item, Part) else Text(item.text, item.size)
        if items and items[-1].kind == item.kind:
            items[-1] = merge(items[-1], item, same_page=True)
            items[-1].many = True
        else:
            items.append(item)
    return Part(part.name, items)


def gather(items: list[Part | Text], name: Callable[[str], str]) -> list[Part | Text]:
    """Optional items between two that all pages have, as one repeated group for each name, in any order."""
    kept: list[Part | Text] = []
    groups: dict[str, int] = {}
    for item in items:
        if not item.maybe:
            groups = {}
        elif (kind := name(item.kind)) in groups:
            at = groups[kind]
            kept[at] = merge(kept[at], item, same_page=True)
            kept[at].many = True
            if isinstance(item, Part):
                kept[at].name = kind
            continue
        else:
            groups[kind] = len(kept)
        kept.append(item)
    return kept


def merge(one: Part | Text, other: Part | Text, same_page: bool = False) -> Part | Text:
    """Align two parts of one kind into one that matches both."""
    flags = {"many": one.many or other.many, "maybe": one.maybe or other.maybe}
    if isinstance(one, Text):
        text = one.text if one.text == other.text else None
        if same_page and one.pages == other.pages == 1 and one.text and other.text and len(one.text + other.text) < LISTED and not text:
            text = f"{one.text}\n{other.text}"  # a list may be the template's as a whole
        return Text(text, one.size + other.size, max(one.pages, other.pages) if same_page else one.pages + other.pages, **flags)
    items: list[Part | Text] = []
    kinds = [i.kind for i in one.items], [i.kind for i in other.items]
    for what, a, b, c, d in SequenceMatcher(None, *kinds, autojunk=False).get_opcodes():
        if what == "equal":
            items += [merge(x, y, same_page) for x, y in zip(one.items[a:b], other.items[c:d])]
        else:
            for item in one.items[a:b] + other.items[c:d]:
                item.maybe = True
                items.append(item)
    if len(items) > WIDEST:
        items = gather(items, lambda kind: kind)
    if len(items) > WIDEST:  # names that hardly repeat, such as a heading's own id
        items = gather(items, lambda kind: kind.partition(".")[0])
    return Part(one.name, items, **flags)


def wrapper_of(pages: list[str]) -> Part:
    """The wrapper of some pages of one host."""
    wrapper, *others = (fold(parse(page)) for page in pages)
    for page in others:
        wrapper = merge(wrapper, page)
    return wrapper


def expression(part: Part | Text) -> str:
    """A wrapper as a regular expression over tags, fixed texts and slots, which are written ``#``."""
    if isinstance(part, Text):
        inner = "#" if part.text is None else part.text
    else:
        inner = f"<{part.name}>{''.join(map(expression, part.items))}</{part.name}>"
    mark = ("*" if part.maybe else "+") if part.many else "?" * part.maybe
    return f"({inner}){mark}" if mark else inner


def _beside(part: Part | Text) -> bool:
    return isinstance(part, Part) and part.name.startswith("-")


def text_size(part: Part | Text) -> int:
    """Characters of a part's texts, without the parts beside the article."""
    if isinstance(part, Text):
        return part.size
    return 0 if _beside(part) else sum(map(text_size, part.items))


def _articles(part: Part) -> Iterator[list[str]]:
    for item in part.items:
        if isinstance(item, Part) and not _beside(item):
            if item.name.partition(".")[0] in ARTICLE and text_size(item):
                yield [item.name]
            else:
                yield from ([item.name, *path] for path in _articles(item))


def article_paths(wrapper: Part) -> list[str]:
    """Where the article is: the paths of article or main elements, else the whole page.

    Title, introduction and body often lie beside each other, so without such an element nothing tells which part has
    all of them; only parts beside the article and the template's own text are left out."""
    paths = list(_articles(wrapper))
    innermost = [p for p in paths if p[-1].startswith("article")]
    return ["/".join(p) for p in innermost or paths] or [""]


def _least_pages(part: Part | Text) -> float:
    """How many pages at least have each text of a part; 0 if one of its texts varies."""
    if isinstance(part, Text):
        return 0 if part.text is None else part.pages
    return min(map(_least_pages, part.items), default=float("inf"))


def fixed_texts(part: Part | Text) -> Iterator[str]:
    """Texts of the template itself, outside article elements."""
    if isinstance(part, Text):
        if part.text is not None and part.pages >= FIXED_PAGES:
            yield from part.text.split("\n")
    elif not _beside(part) and part.name.partition(".")[0] not in ARTICLE:
        if part.name.partition(".")[0] in CONTAINERS and _least_pages(part) >= FIXED_PARTS:
            yield from _all_texts(part)
        else:
            for item in part.items:
                yield from fixed_texts(item)


def notices(part: Part | Text, inside: bool = False) -> Iterator[str]:
    """Texts of the template's own parts in article elements."""
    if isinstance(part, Text) or _beside(part):
        return
    kind = part.name.partition(".")[0]
    if inside and part.maybe and kind in CONTAINERS and _least_pages(part) >= FIXED_PAGES:
        yield from _all_texts(part)
    else:
        for item in part.items:
            yield from notices(item, inside or kind in ARTICLE)


def _all_texts(part: Part | Text) -> Iterator[str]:
    if isinstance(part, Text):
        yield from part.text.split("\n")
    else:
        for item in part.items:
            yield from _all_texts(item)


def _at(part: Part, path: list[str]) -> Iterator[Part]:
    if not path:
        yield part
    for item in part.items if path else []:
        if item.kind == path[0]:
            yield from _at(item, path[1:])


def _texts(part: Part | Text, fixed: set[str], inside: set[str]) -> Iterator[str]:
    """Texts of a part without the template's own: ``fixed`` ones, or those ``inside`` articles."""
    if isinstance(part, Text):
        if part.text not in fixed:
            yield part.text
    elif not _beside(part) and not (part.name.partition(".")[0] == "header" and not _has_heading(part)):
        own = inside if part.name.partition(".")[0] in ARTICLE else fixed
        for item in part.items:
            yield from _texts(item, own, inside)


def _has_heading(part: Part) -> bool:
    return any(isinstance(i, Part) and (re.match("h[1-6]", i.name) or _has_heading(i)) for i in part.items)


def main_text(page: str | None, paths: list[str] | None = None, fixed: list[str] | None = None, inside: list[str] | None = None) -> str:
    """The article of a page, one line for each block. ``paths`` and the template's texts, ``fixed`` and ``inside``
    articles, come from the host's wrapper; a page that doesn't fit it, or has none, is its own wrapper."""
    root = parse(page or "")
    template = set(fixed or []), set(inside or [])
    for places, known in ((paths or [], template), (None, template), (None, (set(), set()))):
        places = article_paths(root) if places is None else places
        found = {id(part): part for place in places for part in _at(root, place.split("/") if place else [])}
        lines = [line for part in found.values() for line in _texts(part, *known)]
        if lines:
            return "\n".join(lines)
    return ""


def host_of(url: str = "url"):
    """The host of a URL in lower case, empty for null or malformed ones."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _once_a_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose hash the task hasn't seen yet, so a much-copied page isn't sent many times."""
    seen: set[int] = set()
    for batch in batches:
        new = []
        for nth in batch["nth"].to_pylist():
            new.append(nth not in seen)
            seen.add(nth)
        yield batch.filter(pa.array(new, pa.bool_()))


def _aligned(rows: DataFrame, read: Callable[[str | bytes], Part]) -> DataFrame:
    """``(host, part, data)``: one packed wrapper for each host and part of ``rows (host, part, nth, data)``.

    Rows are aligned in the order of ``nth``, equal ones once, so the result doesn't depend on how they are stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            data = zlib.compress(pickle.dumps(wrapper), 1)
            columns = [pa.array([place[0]], pa.string()), pa.array([place[1]], pa.int64()), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["host", "part", "data"])

        place = last = wrapper = None
        for batch in batches:
            for host, part, nth, data in zip(*(batch[name] for name in ("host", "part", "nth", "data"))):
                here, nth = (host.as_py(), part.as_py()), nth.as_py()
                if here != place:
                    if place:
                        yield packed()
                    place, last, wrapper = here, None, None
                if nth != last:
                    one = read(data.as_py())
                    wrapper, last = merge(wrapper, one) if wrapper else one, nth
        if place:
            yield packed()

    dealt = rows.repartition("host", "part").sortWithinPartitions("host", "part", "nth")
    return dealt.mapInArrow(run, "host string, part long, data binary")


def _unpack(data: bytes) -> Part:
    return pickle.loads(zlib.decompress(data))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper, paths, fixed, inside)`` for every host of ``pages (host, html)``.

    All pages of a host are aligned, copies once. Large hosts are dealt over groups by the pages' hashes; the groups'
    wrappers are then aligned like pages, again in groups, until each host has one. A host's pages without text, or
    copies of one page, give a wrapper that fits them."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), *[pa.list_(pa.string())] * 3]
        for batch in batches:
            rows = []
            for host, data in zip(batch["host"].to_pylist(), batch["data"]):
                wrapper = _unpack(data.as_py())
                texts = (sorted(set(own(wrapper))) for own in (fixed_texts, notices))
                rows.append((host, expression(wrapper), article_paths(wrapper), *texts))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "wrapper", "paths", "fixed", "inside"])

    known = pages.where("html is not null").select("host", F.xxhash64("host", "html").alias("nth"), F.col("html").alias("data"))
    groups = F.ceil(F.approx_count_distinct("nth") / GROUP).alias("groups")
    large = stored(known.groupBy("host").agg(groups).where("groups > 1"), "large-hosts")
    left = large.agg(F.max("groups")).first()[0] or 1
    part = F.coalesce(F.pmod("nth", "groups"), F.lit(0)).cast("long").alias("part")
    dealt = known.join(large, "host", "left").select("host", part, "nth", "data")
    wrappers = _aligned(dealt.mapInArrow(_once_a_task, dealt.schema), lambda page: fold(parse(page)))
    while left > 1:
        left = -(-left // GROUP)
        merged = F.floor(F.col("part") / GROUP).alias("part")
        wrappers = _aligned(wrappers.select("host", merged, F.col("part").alias("nth"), "data"), _unpack)
    return wrappers.mapInArrow(describe, "host string, wrapper string, paths array<string>, fixed array<string>, inside array<string>")


def extract_articles(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every row of ``pages (page_id, url, html)``, empty if it has none.

    Null html is empty. Pages without a host share a wrapper. The wrappers are written first, so Spark knows their
    size and can split the join at a host with very many pages."""
    hosted = pages.select("page_id", "url", "html", host_of().alias("host"))
    wrappers = stored(host_wrappers(hosted.select("host", "html")), "wrappers").select("host", "paths", "fixed", "inside")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*(x.as_py() for x in row)) for row in zip(*(batch[c] for c in ("html", "paths", "fixed", "inside")))]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(wrappers, "host", "left").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_articles(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
