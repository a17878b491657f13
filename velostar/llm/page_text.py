"""Extract the main text of web pages by deducing each host's template.

Elements that come from a template occur equally often on the same pages, so
Spark sums, for every element path of a host, a number per page it occurs on:
paths with equal sums share an occurrence vector and form a class.  A class with
several paths on several pages is part of the template, classes on fewer pages
nest in those on more.  The template's slots whose text changes from page to page
and that are no menus are where the host puts its articles.

Pages of hosts that show no template are read by the meaning of their elements alone.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.landed import table_path

#: Pages that must share an occurrence vector, and paths that must have it, to count as template.
LEAST_PAGES = 3
LEAST_PATHS = 2

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*))(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements that give a page its structure; a block's path is made of these.
CONTAINERS = frozenset("body main article section div nav header footer aside form ul ol dl table td".split())
ARTICLES = frozenset(("article", "main"))

#: Elements, and words in class names, that never hold an article's own text.
SIDE_ELEMENTS = frozenset("nav footer aside form".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr "
    "menu modal nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """Yield ``(path, text, characters in links)`` for each block; an element that is opened but empty gives an empty text."""
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    in_link = linked = at = 0

    def finished() -> str:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = 0 if tag[2] else 1
        if name == "br":
            parts.append(" ")
        if not name or name == "br" or name in INLINE:
            continue
        if parts and (text := finished()):
            yield tuple(label for _, label in path), text, linked
        linked = in_link = 0
        if name not in CONTAINERS:
            continue
        if tag[2]:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    del path[i:]
                    break
        else:
            words = " ".join(filter(None, (x for found in NAMES.findall(tag[4]) for x in found))).lower()
            path.append((name, f"{name}.{words}" if words else name))
            yield tuple(label for _, label in path), "", 0
    parts.append(page[at:])
    if text := finished():
        yield tuple(label for _, label in path), text, linked


@lru_cache(maxsize=1 << 14)
def named_side(label: str) -> bool:
    """Whether an element's class, id or role names something beside the article; the body's tells of the page's layout."""
    name, _, words = label.partition(".")
    return name != "body" and not SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", words))


def is_side(path: tuple[str, ...], around: tuple[str, ...] = ()) -> bool:
    """Whether a block lies beside the article: in a menu, footer, form, advert, notice or the like.

    Names of the elements ``around`` the article don't count.
    """
    in_article, enclosing = False, True
    for i, label in enumerate(path):
        name = label.partition(".")[0]
        enclosing = enclosing and i < len(around) and label == around[i]
        if name in SIDE_ELEMENTS or (name == "header" and not in_article) or (not enclosing and named_side(label)):
            return True
        in_article |= name in ARTICLES
    return False


#: Text outside must be less than one part in so many of that in an element that is taken to enclose the article.
OUTSIDE = 4


def around_article(found: Iterable[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The path of the innermost element that encloses the article though its name is that of something beside it, if any.

    An element such as ``content-sidebar-wrap`` holds an article element, or both text
    of its own and something beside that, and hardly any text is left outside.
    """
    sizes: Counter[tuple[str, ...]] = Counter()
    for path, text, linked in found:
        sizes[path] += max(len(text) - linked, 0)
    outside, articles, wraps = 0, Counter(), Counter()
    for path, size in sizes.items():
        named = [i for i, label in enumerate(path) if named_side(label)]
        if is_side(path, path) or not size:
            continue
        article = next((i for i, label in enumerate(path) if label.partition(".")[0] in ARTICLES and (not named or i > named[-1])), None)
        if not named:
            if article is not None:
                return ()
            outside += size
        elif article is not None:
            articles[path[:article]] += size
        else:
            wraps[path[: named[-1] + 1]] += size
    if not articles:
        holding = (wrap for wrap in wraps if any(len(path) > len(wrap) and path[: len(wrap)] == wrap and is_side(path, wrap) for path in sizes))
        articles = Counter({wrap: wraps[wrap] for wrap in holding})
    best = max(articles, key=lambda path: (articles[path], path), default=())
    return best if articles[best] > OUTSIDE * outside else ()


def article_root(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path down to the innermost element that is an article by its name, else all of it."""
    last = max((i for i, label in enumerate(path) if label.partition(".")[0] in ARTICLES), default=len(path) - 1)
    return path[: last + 1]


def in_slots(path: tuple[str, ...], slots: dict[str, bool]) -> bool:
    """What ``slots`` says of the innermost of its elements that holds the block."""
    return next((slots[key] for i in range(len(path), 0, -1) if (key := ">".join(path[:i])) in slots), False)


def main_text(page: str, slots: dict[str, bool]) -> str:
    """Blocks of the template's article slots; on a page without any, blocks of its articles or else all that isn't beside them.

    ``slots`` has the paths of the template's elements with text, and whether that is the articles' text.
    """
    found = list(blocks(page))
    around = around_article(found)
    found = [(path, text, linked) for path, text, linked in found if text and not is_side(path, around)]
    own = [text for path, text, _ in found if in_slots(path, slots)]
    if not own:
        own = [text for path, text, _ in found if any(label.partition(".")[0] in ARTICLES for label in path)]
    return "\n\n".join(own or [text for _, text, linked in found if 2 * linked <= len(text)])


PATHS = "host string, path string, pages long, left long, right long, chars long, linked long, beside long, low long, high long"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, host and path: pages, sums of two numbers per page and occurrence, characters of text and links.

    Also on how many pages it is beside the article, and the least and greatest checksum of its text on a page.
    """
    for batch in batches:
        sums: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0] * 6 + [1 << 32, 0])
        for host, left, right, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0] * 4)
            found = list(blocks(page))
            for path, text, linked in found:
                total = own[path]
                total[0] += not text
                total[1] += len(text)
                total[2] += linked
                total[3] = zlib.crc32(text.encode(errors="replace"), total[3])
            around = around_article(found)
            for path, (times, chars, linked, checksum) in own.items():
                total = sums[host, ">".join(path)]
                for i, value in enumerate((1, left * times, right * times, chars, linked, is_side(path, around))):
                    total[i] += value
                total[6:] = min(total[6], checksum), max(total[7], checksum)
        names = ["host", "path", "pages", "left", "right", "chars", "linked", "beside", "low", "high"]
        columns = list(zip(*((*key, *values) for key, values in sums.items()), strict=True)) or [[]] * len(names)
        kinds = [pa.string()] * 2 + [pa.int64()] * 8
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def article_slots(pages: DataFrame) -> DataFrame:
    """``(host, slots)`` for each host with a template: a map from the paths of its elements with text to whether they hold articles.

    Where some are articles by their name, only those do.
    """
    number = F.xxhash64("page_id")
    seeds = [F.shiftrightunsigned(number, 34).alias("left"), number.bitwiseAND(F.lit((1 << 30) - 1)).alias("right")]
    found = pages.select("host", *seeds, "html").mapInArrow(_paths, PATHS)
    found = found.groupBy("host", "path").agg(*[F.sum(c).alias(c) for c in ("pages", "left", "right", "chars", "linked", "beside")], F.min("low").alias("low"), F.max("high").alias("high"))
    root = F.udf(lambda path: ">".join(article_root(tuple(path.split(">")))), "string")
    vector = ["host", "left", "right"]
    template = found.groupBy(*vector).agg(F.count("*").alias("paths"), F.max("pages").alias("on")).filter((F.col("paths") >= LEAST_PATHS) & (F.col("on") >= LEAST_PAGES))
    holds = (2 * F.col("linked") <= F.col("chars")) & (F.col("low") < F.col("high"))
    slots = found.join(template, vector).filter((F.col("chars") > 0) & (2 * F.col("beside") <= F.col("pages")))
    slots = slots.groupBy("host", root("path").alias("slot")).agg(F.max(holds).alias("holds"))
    named = F.col("slot").rlike(rf"(?:^|>)(?:{'|'.join(ARTICLES)})(?:\.[^>]*)?$")
    slots = slots.groupBy("host").agg(F.collect_list(F.struct("slot", "holds", named.alias("named"))).alias("all"))
    by_name = F.exists("all", lambda s: s["holds"] & s["named"])
    return slots.select("host", F.map_from_entries(F.transform("all", lambda s: F.struct(s["slot"], s["holds"] & (s["named"] | ~by_name)))).alias("slots"))


TEXTS = "page_id long, url string, text string, n_chars long"


def extract(pages: DataFrame) -> DataFrame:
    """One row per page with its main text, blocks joined by an empty line.

    Null or empty html gives an empty text.  Pages without a url count as one
    host.  Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, dict(slots or ())) for page, slots in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # Stored first, so that Spark knows its size when it joins.
    path = work_dir(pages.sparkSession, "article-slots")
    article_slots(pages).write.mode("overwrite").parquet(path)
    slots = pages.sparkSession.read.parquet(path)
    return pages.join(slots, "host", "left").select("page_id", "url", "html", "slots").mapInArrow(run, TEXTS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(table_path(data_dir, "pages")))
