"""Main text of web pages, found by the wrappers that pages of a host share.

Pages of one host come from few templates, told apart by the containers that they
are built of. The token streams of a template's pages are aligned one after another
into a union-free regular expression: tokens that agree stay, texts that differ
become slots, groups in a row become repeated, and groups that only some pages have
become optional. What varies is content and what stays the same is template, so the
main region is the article or main element if that holds most of the varying text,
and else the smallest element that holds all of it; elements that name themselves as
menus, adverts, forms, comments and the like never count. The wrapper's slots are
what is extracted from the region: texts that all of its pages have word for word in
the same place, like labels, are left out.

A wrapper is inferred from about WRAPPER_PAGES pages of each template, chosen by a
hash of page_id, so no host gathers in one task however large it is. It is then
applied to every page. Pages of over LONGEST_PAGE characters form no wrappers, as
aligning takes the square of their length. A page without a wrapper, or whose region
holds less than half of what the page by itself would give, is taken by itself: its
region is found in the same way from all its text.

Text keeps its order and loses nothing but markup: blocks are trimmed, white
space within them becomes one space, and two line breaks join them. NULL and
empty pages give an empty text; pages without a url share one host.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged

WRAPPER_PAGES = 12
LONGEST_PAGE = 100_000
#: So many pages must have a text in the same place before it counts as the template's.
TEMPLATE_PAGES = 6
LONGEST_GROUP = 12
MAIN_SHARE = 0.6

HIDDEN = re.compile(
    r"<!--.*?(?:-->|$)|<svg\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea)\b.*?(?:</\1\s*>|$)",
    re.S | re.I,
)
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>")
CONTAINER_TAG = re.compile(
    r"<(html|head|body|main|article|section|div|header|footer|nav|aside|form|table|center|fieldset)\b((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.I
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose text belongs together with what follows.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold other blocks; only these can be a page's main region.
CONTAINERS = set("html head body main article section div header footer nav aside form table tbody ul ol dl center fieldset".split())
#: Containers that are part of a text, so that none of them is all of it.
PARTS = set("table tbody ul ol dl".split())
BOILERPLATE = set("head nav footer aside form button menu dialog".split())
BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer footer form header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo
    promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that a name like "comment-list" may add without meaning anything else.
NEUTRAL_NAMES = set(
    """area bar block bottom box col column container content group header inner item items left link links list main outer page
    panel right row section site top wrap wrapper""".split()
)


def names_boilerplate(named: str) -> bool:
    """Whether one of an element's names says that it is no part of an article: "ad-box" does, "ad-free" doesn't."""
    parts = [set(filter(None, re.split(r"[^a-z]+", name))) for name in named.split()]
    return any(words & BOILERPLATE_NAMES and words <= BOILERPLATE_NAMES | NEUTRAL_NAMES for words in parts)


@dataclass
class Token:
    """A tag or text of a page, or of a wrapper."""

    label: str
    path: tuple[str, ...]
    text: str = ""
    skipped: bool = False
    varies: bool = False
    repeated: bool = False
    optional: bool = False
    weight: int = 0  # characters of all texts that the token stands for


def tokens(page: str | None) -> list[Token]:
    """Tags, and texts with the containers that they stand in."""
    page = HIDDEN.sub(" ", page or "")
    found: list[Token] = []
    path: list[tuple[str, str, bool]] = []  # open containers: tag, label, whether it or one around it is boilerplate

    def add(label: str, text: str = "") -> None:
        found.append(Token(label, tuple(p[1] for p in path), text, bool(path) and path[-1][2], weight=len(text.strip())))

    at = 0
    for tag in TAG.finditer(page):
        if tag.start() > at:
            add("#", page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in CONTAINERS:
            add(f"<{tag[1]}{name}>")
        elif tag[1]:
            while any(p[0] == name for p in path) and path.pop()[0] != name:
                pass
            add(f"</{name}>")
        else:
            named = element_names(tag[3])
            within = [p[0] for p in path]
            skipped = (bool(path) and path[-1][2]) or name in BOILERPLATE or (name == "header" and "article" not in within)
            skipped |= name not in ("html", "body", "article", "main") and names_boilerplate(named)
            path.append((name, f"{name}.{named}" if named and not re.search(r"\d\d", named) else name, skipped))
            add(f"<{path[-1][1]}>")
    if at < len(page):
        add("#", page[at:])
    return found


def folded(page: list[Token]) -> list[Token]:
    """The page with groups of tokens that follow their like folded into one repeated group."""
    out: list[Token] = []
    for token in page:
        if token.label == "#" and not token.text.strip():
            continue
        out.append(token)
        for width in range(1, min(LONGEST_GROUP, len(out) // 2) + 1):
            last, before = out[-width:], out[-2 * width : -width]
            if all(a.label == b.label for a, b in zip(last, before, strict=True)):
                for a, b in zip(before, last, strict=True):
                    a.repeated = True
                    a.weight += b.weight
                    if a.label == "#":
                        a.varies |= b.varies or a.text != b.text
                        a.text = max(a.text, b.text, key=len)
                del out[-width:]
                break
    return out


def aligned(wrapper: list[Token], page: list[Token]) -> list[Token]:
    """The wrapper, generalised so that it matches the page too."""
    out: list[Token] = []
    match = SequenceMatcher(None, [t.label for t in wrapper], [t.label for t in page], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            for own, other in zip(wrapper[a:b], page[c:d], strict=True):
                own.varies |= own.label == "#" and (other.varies or own.text != other.text)
                own.text = max(own.text, other.text, key=len)
                own.repeated |= other.repeated
                own.weight += other.weight
                out.append(own)
        else:
            for token in [*wrapper[a:b], *page[c:d]]:
                token.optional = True
                out.append(token)
    return out


def infer_wrapper(pages: list[str | None]) -> list[Token]:
    wrapper = folded(tokens(pages[0]))
    for page in pages[1:]:
        wrapper = aligned(wrapper, folded(tokens(page)))
    return wrapper


def expression(wrapper: list[Token]) -> str:
    """The wrapper as text: # is a slot, + follows repeated and ? optional tokens."""
    return "".join(
        ("#" if t.varies else t.text.strip() if t.label == "#" else t.label) + "+" * t.repeated + "?" * t.optional for t in wrapper
    )


def main_region(page: list[Token]) -> tuple[str, ...]:
    """The path of the article or main element, if it holds most of the varying text, or
    else of the smallest container that holds all of it (of all text, if none varies)."""
    texts = [t for t in page if t.label == "#" and not t.skipped and t.weight]
    texts = [t for t in texts if t.varies] or texts
    inside: dict[tuple[str, ...], int] = defaultdict(int)
    for t in texts:
        for depth in range(len(t.path) + 1):
            inside[t.path[:depth]] += t.weight
    for path in sorted(inside, key=len):
        if path and path[-1].split(".")[0] in ("article", "main") and inside[path] > MAIN_SHARE * inside[()]:
            return path
    region = max((path for path, weight in inside.items() if weight == inside[()]), key=len, default=())
    while region and region[-1].split(".")[0] in PARTS:
        region = region[:-1]
    return region


def template_texts(wrapper: list[Token], region: tuple[str, ...]) -> list[str]:
    """Texts in the region that are no slots: all pages have them. None if the region has no slots."""
    texts = [t for t in wrapper if t.label == "#" and not t.skipped and t.path[: len(region)] == region]
    fixed = {" ".join(html.unescape(t.text).split()) for t in texts if not (t.varies or t.optional or t.repeated)}
    return sorted(fixed) if any(t.varies for t in texts) else []


def region_text(page: list[Token], region: tuple[str, ...], fixed: frozenset[str] = frozenset()) -> str:
    """The region's blocks, but for those that are ``fixed`` texts of the template."""
    blocks, block = [], []
    for token in [*page, Token("</>", ())]:
        if token.label == "#":
            if not token.skipped and token.path[: len(region)] == region:
                block.append(html.unescape(token.text))
        elif token.label == "<br>":
            block.append(" ")
        elif token.label.strip("</>") not in INLINE:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n\n".join(block for block in blocks if block and block not in fixed)


def page_text(page: str | None, region: tuple[str, ...] | None, fixed: frozenset[str] = frozenset()) -> str:
    """The text of the main region, by the template's wrapper or else by the page itself."""
    found = tokens(page)
    own = main_region(found)
    if region is None:
        return region_text(found, own)
    text = region_text(found, region, fixed)
    if region == own:
        return text
    alone = region_text(found, own, fixed)
    return alone if 2 * len(text) < len(alone) else text


def element_names(attributes: str) -> str:
    """Its classes, id and role, in lower case."""
    return " ".join(filter(None, (name for names in NAMES.findall(attributes) for name in names))).lower()


def template(page: str | None) -> int:
    """A number for the set of containers that a page is built of; digits in their names don't count."""
    found = CONTAINER_TAG.findall(HIDDEN.sub(" ", page or ""))
    labels = {re.sub(r"\d+", "", f"{tag.lower()} {element_names(attributes)}") for tag, attributes in found}
    return zlib.crc32("\n".join(sorted(labels)).encode("utf-8", "replace"))


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]+)", 1)), F.lit(""))


def _infer(pages: pd.DataFrame) -> pd.DataFrame:
    texts = list(pages.sort_values(["draw", "page_id"])["html"])
    wrapper = infer_wrapper(texts)
    region = main_region(wrapper)
    fixed = template_texts(wrapper, region) if len(texts) >= TEMPLATE_PAGES else []
    return pages[["host", "template"]].head(1).assign(region=[list(region)], fixed=[fixed], wrapper=[expression(wrapper)])


def with_templates(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` with the host and the template of each page."""

    @F.pandas_udf("long")
    def number(pages: pd.Series) -> pd.Series:
        return pd.Series([template(page) for page in pages], dtype="int64")

    return pages.select("page_id", "url", "html", host(F.col("url")).alias("host"), number("html").alias("template"))


def host_wrappers(pages: DataFrame, sample: int = WRAPPER_PAGES) -> DataFrame:
    """The wrapper, its main region and fixed texts for each template of each host
    (host, template, region, fixed, wrapper)."""
    draw = F.pmod(F.xxhash64(F.lit("wrapper"), "page_id"), F.lit(1_000_000)) / 1_000_000
    usable = with_templates(pages.filter(F.length("html") <= LONGEST_PAGE)).select("page_id", "host", "template", draw.alias("draw"))
    usable = staged(usable, "page_templates")
    key = ["host", "template"]
    sizes = usable.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    chosen = staged(usable.join(sizes, key).filter(F.col("draw") * F.col("n") < sample).drop("n"), "wrapper_pages")
    texts = chosen.join(pages.select("page_id", "html"), "page_id")
    return texts.groupBy(*key).applyInPandas(_infer, "host string, template long, region array<string>, fixed array<string>, wrapper string")


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """(page_id, url, text) for each page."""

    @F.pandas_udf("string")
    def text(pages: pd.Series, regions: pd.Series, fixed: pd.Series) -> pd.Series:
        found = []
        for page, region, texts in zip(pages, regions, fixed, strict=True):
            found.append(page_text(page, None) if region is None else page_text(page, tuple(region), frozenset(texts)))
        return pd.Series(found, dtype="object")

    joined = with_templates(pages).join(wrappers.select("host", "template", "region", "fixed"), ["host", "template"], "left")
    return joined.select("page_id", "url", text.asNondeterministic()("html", "region", "fixed").alias("text"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    rows = extract_text(pages, staged(host_wrappers(pages), "host_wrappers"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
