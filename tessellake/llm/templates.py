"""Main text of web pages, by deducing the template that a host's pages share.

A page is a tree of frame elements with text blocks in them; both are its tokens.
Tokens that occur equally often on every page of a host share an occurrence
vector and form an equivalence class.  A class nests in that of the frame
element around its texts, and belongs to the template if it occurs on nearly all pages of that
class, be they the whole host or one kind of page.  What else a frame leaves open are slots.  A slot is
part of the article unless it lies in a menu, advert or the like; a fixed text is
template wherever it stands.

Pages are only counted, so Spark adds up partial results however many a host has.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellake.session import ship_package
from tessellake.sources.lake import Lake
from tessellake.sources.tables import read_table

#: Different pages that a host needs before texts they share count as template.
LEAST_PAGES = 10
#: Share of the pages of a class that a fixed text stands on; single pages may deviate.
NEARLY_ALL = 0.9
_HELD_TOKENS = 300_000
#: An occurrence vector is known by the sum of a hash for each page, modulo this.
_VECTORS = 1 << 32

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    # A quote only begins a value right after the equals sign; elsewhere it is a character like others.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_CLASSES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that hold no article text.
_OUTSIDE = frozenset("head title nav footer aside form button select textarea menu dialog header".split())
#: Elements that hold the page or the article whatever their class says.
_HOLDERS = frozenset("html body main article".split())
#: Names in a class, id or role that mark an element as none of the article.
_MARKS = ("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                   "consent discussion disqus footer header masthead menu nav navbar navigation newsletter notice notices popup promo "
                   "promoted recommended related replies respond share sharing sidebar social sponsor sponsored subscribe widget complementary contentinfo")
#: A mark alone or with a usual addition.  Names such as has-sidebar or comments-open tell how a page looks, and mark nothing.
_MARKED = re.compile(
    r"(?:(?:site|main|top|bottom|global|primary|secondary|mobile|footer|header)[-_]+)?(?:" + "|".join(_MARKS.split()) + r")"
    r"(?:[-_]+(?:\d+|area|banner|bar|block|box|button|buttons|container|content|form|icons|inner|item|items|links|list|menu|outer|panel|"
    r"posts|articles|section|signup|slot|text|thread|title|top|bottom|unit|widget|wrap|wrapper))*"
    r"|(?:post|article|entry|page|blog)[-_]+(?:ads?|comments?|footer|nav|navigation|related|share|sharing|sidebar|social)")
#: Elements that give a page its structure; only these can be frame elements.
_FRAME = frozenset("html head body main article section div nav header footer aside form table ul ol dl figure blockquote".split())
#: Elements that stand within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be left out: the tags that end them, and the elements beyond which they don't reach.
_ENDED_BY = {
    "p": (frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
                    "pre section table ul".split()), frozenset("button td th caption object".split())),
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])), "td": (frozenset("td th tr tbody tfoot".split()), frozenset(["table"])),
    "th": (frozenset("td th tr tbody tfoot".split()), frozenset(["table"])), "tr": (frozenset("tr tbody tfoot".split()), frozenset(["table"]))}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _outside(name: str, attributes: str, path: str) -> bool:
    if name in _OUTSIDE:
        return not (name == "header" and "/article" in path)  # an article's own header holds its title
    if name in _HOLDERS:
        return False
    return any(_MARKED.fullmatch(w) for m in _CLASSES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split())


def page_blocks(page: str) -> tuple[list[tuple[str, bool]], list[str], list[str]]:
    """Text blocks in page order, each with whether it may belong to the article; paths of frame elements; the path around each block."""
    blocks: list[tuple[str, bool]] = []
    places: list[str] = []
    frame: list[str] = []
    opened: list[tuple[str, bool, str]] = []
    text: list[str] = []
    outside, path, at = 0, "", 0

    def close() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            blocks.append((block, not outside))
            places.append(path)
        text.clear()

    for m in _TOKEN.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _INLINE and not (m[4] and "=" in m[4] and _outside(name, m[4], path)):
            if name == "br":
                text.append(" ")
            if not m[2] or not any(o[0] == name for o in opened):
                continue
        if m[2]:
            depth = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            close()
            if depth is not None:
                outside -= sum(o[1] for o in opened[depth:])
                path = opened[depth][2]
                del opened[depth:]
            continue
        close()
        ended = len(opened)
        for i in range(len(opened) - 1, -1, -1):
            by, beyond = _ENDED_BY.get(opened[i][0], ((), ()))
            if name in by:
                if any(o[0] in beyond for o in opened[i + 1:]):
                    break
                ended = i
            elif opened[i][0] in _FRAME:
                break
        outside -= sum(o[1] for o in opened[ended:])
        path = opened[ended][2] if ended < len(opened) else path
        del opened[ended:]
        if name in _VOID or m[4].endswith("/"):
            continue
        out = _outside(name, m[4], path)
        if name in _FRAME or out:
            opened.append((name, out, path))
            outside += out
            path += "/" + name
            frame.append(path)
    text.append(page[at:])
    close()
    return blocks, frame, places


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def host_of(url: Column) -> Column:
    """Host name in an address, without its port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _text_at(place: str, text: str) -> int:
    return _hash(f"{place}\n{text}")


def fixed_texts(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(host, fixed)``: hashes of the texts that the templates of each host write, with the place of each.

    ``pages`` has ``host`` and ``html``.  Only hosts with at least
    ``least_pages`` different pages, and only texts on as many pages, make a
    template; copies of one page alone never do.  Pages without frame elements,
    such as null, empty and broken ones, do not count.
    """
    ship_package(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int, int, int], list[int]] = {}

        def batch_of() -> pa.RecordBatch:
            keys = list(zip(*held, strict=True)) or [(), (), (), ()]
            values = list(zip(*held.values(), strict=True)) or [(), (), ()]
            arrays = [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.int64()), pa.array(keys[3], pa.int64()),
                      pa.array(values[0], pa.int64()), pa.array(np.array(values[1], dtype=np.uint64).view(np.int64)), pa.array(values[2], pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(arrays, ["host", "kind", "place", "token", "pages", "marks", "vector"])

        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks, frame, places = page_blocks(page or "")
                if not frame:
                    continue
                own = _hash(page)
                tokens = Counter([(0, 0, own), *((1, _hash(path), 0) for path in ("", *frame))])
                tokens.update((2, _hash(p), _text_at(p, text)) for (text, _), place in zip(blocks, places, strict=True) for p in {"", place})
                for token, times in tokens.items():
                    seen = held.setdefault((host, *token), [0, 0, 0])
                    seen[0] += 1
                    seen[1] |= 1 << (own & 63)
                    seen[2] = (seen[2] + hash((own, times))) % _VECTORS
            if len(held) > _HELD_TOKENS:
                yield batch_of()
        yield batch_of()

    tokens = pages.mapInArrow(count, "host string, kind int, place long, token long, pages long, marks long, vector long") \
        .groupBy("host", "kind", "place", "token").agg(F.sum("pages").alias("pages"), F.bit_or("marks").alias("marks"),
                                                       F.pmod(F.sum("vector"), F.lit(_VECTORS)).alias("vector"))
    # Every page sets one of 64 marks, so a text of a few pages with many copies has few of them.
    some = tokens.filter(f"kind = 0 or (pages >= {least_pages} and bit_count(marks) * 3 >= {2 * min(least_pages, 30)})")
    hosts = some.groupBy("host").agg(
        F.count(F.when(F.col("kind") == 0, 1)).alias("different"),
        F.max(F.when(F.col("kind") == 1, F.col("pages"))).alias("all"),
        F.max(F.when(F.col("kind") == 0, F.col("pages"))).alias("copies")) \
        .filter((F.col("different") >= least_pages) & (F.col("copies") * 2 <= F.col("all"))).select("host")
    classes = some.filter("kind > 0").groupBy("host", "vector", "pages").agg(
        F.collect_list(F.when(F.col("kind") == 1, F.col("place"))).alias("frames"),
        F.collect_list(F.when(F.col("kind") == 2, F.struct("place", "token"))).alias("texts"))
    around = classes.select("host", F.explode("frames").alias("place"), F.col("pages").alias("of"))
    return classes.select("host", "pages", F.inline("texts")).join(around, ["host", "place"]).filter(F.col("pages") >= NEARLY_ALL * F.col("of")) \
        .join(hosts, "host").groupBy("host").agg(F.collect_list("token").alias("fixed"))


def main_text(df: DataFrame, url_col: str = "url", html_col: str = "html", out: str = "text") -> DataFrame:
    """The table without its markup column, with the article's text in ``out``.

    Blocks are joined by line feeds in page order, white space in a block is one
    space, and character references are decoded.  A page without an article, an
    empty or a null page gives an empty text.  Every row gives one row; an
    empty table gives none.  Pages may have any length.  A column that is called ``out`` is replaced.
    """
    ship_package(df.sparkSession)
    rest = [c for c in df.columns if c not in (html_col, out)]
    pages = df.select(F.struct(*rest).alias("rest"), host_of(F.col(url_col)).alias("host"), F.col(html_col).cast("string").alias("html"))
    # Once stored, the small table's size is known, so Spark can send it to the pages and need not shuffle them.
    fixed = Lake(df.sparkSession).publish_and_read(fixed_texts(pages.select("host", "html")), "corpus/page_templates")
    joined = pages.join(fixed, "host", "left").select("rest", "html", "fixed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, fixed in zip(batch.column("html"), batch.column("fixed"), strict=True):
                (blocks, _, places), template = page_blocks(page.as_py() or ""), set(fixed.as_py() or ())
                texts.append("\n".join(b for (b, inside), place in zip(blocks, places, strict=True) if inside and not (
                    template and (_text_at("", b) in template or _text_at(place, b) in template))))
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])

    kind = joined.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(run, f"rest {kind}, text string").select("rest.*", F.col("text").alias(out))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page, and its length in characters."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    return main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
