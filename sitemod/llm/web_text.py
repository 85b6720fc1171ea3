"""Main text of web pages, by what the pages of a host have in common.

A page is read into containers and text blocks; each is a token in its place. Tokens with the
same occurrences over all pages of a host form an equivalence class. The class of the outermost
containers is the host's template, and classes of the tokens inside them nest in it: those that
hold a container, on whichever pages have it, and those of text alone that are on most pages.
Blocks of text in the template are boilerplate; the main text is what fills its remaining slots,
without menus, forms and the like.
"""

from __future__ import annotations

import html
import re
from functools import partial
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemod.llm.ragged import annotate
from sitemod.session import checkpoint_root

#: A class of tokens counts as template from so many different pages on.
MIN_PAGES = 10
#: Templates of more tokens than this, over all hosts, are joined, not broadcast.
BROADCAST_TOKENS = 1_000_000

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text for programs, up to their own end tag.
RAW = set("script style textarea title noscript template iframe svg".split())
#: Elements that begin and end a block of text.
BLOCK = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CONTAINER = set("article aside body div footer form header html main nav ol section table ul".split())
#: Elements that never belong to the main text; a header does inside an article.
SIDE = set("head nav footer aside form button select dialog menu".split())
#: Names for the same parts. They stand at the end of a class name, before words of layout at most:
#: ``site-nav`` and ``ads-box`` name a side part, ``social-policy`` and ``with-sidebar`` do not.
HEADER_NAMES = "header masthead banner".split()
SIDE_NAMES = (
    "nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo sidebar complementary search cookie cookies consent gdpr notice notices alert "
    "ad ads advert adverts advertisement sponsor sponsored promo newsletter subscribe popup modal comment comments replies respond disqus share sharing "
    "social related widget"
).split()
LAYOUT = "area bar block body bottom box container form group inner items? left links? list panel right section slot top wrap wrapper [0-9]+".split()
ARTICLE = {"article", "main"}


def _names(words: list[str]) -> re.Pattern:
    before = r"(?:(?!(?:has|hide|no|not|with|without)[_-])[^\s_-]+[_-]+)*"
    return re.compile(rf"(?<!\S){before}(?:{'|'.join(words)})(?:[_-]+(?:{'|'.join(LAYOUT)}))*(?!\S)", re.I)


SIDE_MARKS, HEADER_MARKS = _names(SIDE_NAMES), _names(HEADER_NAMES)


def _code(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def read_page(page: str) -> tuple[list[int], list[tuple[int, str, bool]]]:
    """Tokens of the containers, and of each block of text its token, the text and whether it may be main text.

    Side parts, known by their tags and names, hold no main text. If the page marks an article
    outside of them, only blocks inside it can be main text. An article that lies in a side part
    by its names alone counts if there is no other.
    """
    containers: list[int] = []
    blocks: list[tuple[int, str, int, bool]] = []
    # Tag, place, whether beside the main text (1 by names alone, 2 by a tag), whether in an article.
    stack = [("", 0, 0, False)]
    pending: list[str] = []
    at = 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks.append((_code(stack[-1][1], text), text, *stack[-1][2:]))

    while tag := TAG.search(page, at):
        pending.append(page[at : tag.start()])
        at = tag.end()
        closing, name, rest = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name in BLOCK:
            finish()
        elif name in ("br", "td", "th", "option"):
            pending.append(" ")
        if closing:
            if any(open_tag[0] == name for open_tag in stack):
                if name not in BLOCK and stack[-1][2]:
                    finish()
                while stack.pop()[0] != name:
                    pass
            continue
        if name in RAW and not rest.endswith("/"):
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        while name in BLOCK and stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
            stack.pop()
        marks = " ".join("".join(found[1:]) for found in ATTRIBUTE.findall(rest)) if rest else ""
        _, place, beside, inside = stack[-1]
        named = marks and name not in ("html", "body") and (SIDE_MARKS.search(marks) or not inside and HEADER_MARKS.search(marks))
        now_beside = max(beside, 2 if name in SIDE or name == "header" and not inside else 1 if named else 0)
        if now_beside and not beside and name not in BLOCK:
            finish()
        if name in CONTAINER:
            place = _code(place, name, marks)
            containers.append(place)
        stack.append((name, place, now_beside, inside or name in ARTICLE or marks == "main"))
    pending.append(page[at:])
    finish()
    inside = [beside for _, _, beside, article in blocks if article]
    # Without an article, or with one beside the main text by a tag, all that is not beside it counts.
    allowed = min(inside, default=2)
    return containers, [(token, text, beside == 0 if allowed == 2 else article and beside == allowed) for token, text, beside, article in blocks]


def _read_tokens(column: pa.Array) -> list[pa.Array]:
    content, tokens = [], []
    for page in column.to_pylist():
        containers, blocks = read_page(page or "")
        content.append(_code(*[text for _, text, main in blocks if main]))
        counted: dict[tuple[int, bool], int] = {}
        for key in [(token, True) for token in containers] + [(token, False) for token, *_ in blocks]:
            counted[key] = counted.get(key, 0) + 1
        tokens.append([{"token": token, "container": container, "n": n} for (token, container), n in counted.items()])
    kind = pa.struct([("token", pa.int64()), ("container", pa.bool_()), ("n", pa.int32())])
    return [pa.array(content, pa.int64()), pa.array(tokens, pa.list_(kind))]


def _read_blocks(column: pa.Array, sides: bool) -> list[pa.Array]:
    kind = pa.struct([("token", pa.int64()), ("text", pa.string())])
    return [pa.array([[{"token": a, "text": b} for a, b, main in read_page(page or "")[1] if main or not sides] for page in column.to_pylist()], pa.list_(kind))]


def host_templates(pages: DataFrame) -> DataFrame:
    """For every ``host``, the tokens of text blocks that belong to its template.

    A block belongs to it if it occurs like one of the host's containers, so on all pages that
    have that container, or at the same place on half of the host's pages or more.

    The occurrences of a token over the pages of a host are told apart by sums of hashes of
    page and count, so that no host's pages have to meet in one task. Pages with the same main
    text count as one.
    """
    read = annotate(pages.where("host != ''"), "html", "content long, tokens array<struct<token:long,container:boolean,n:int>>", _read_tokens, keep=["host"])
    seen = read.dropDuplicates(["host", "content"]).select("host", "content", F.explode("tokens").alias("t")).select("host", "content", "t.*")
    code = F.xxhash64("content", "n")
    vector = ["n_pages", "low", "high"]
    tokens = seen.groupBy("host", "token", "container").agg(
        F.count("*").alias("n_pages"), F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(code, 32)).alias("high")
    )
    tokens = tokens.where(F.col("n_pages") >= MIN_PAGES).checkpoint()
    hosts = tokens.groupBy("host").agg(F.max("n_pages").alias("host_pages"))
    framed = tokens.where("container").select("host", *vector, F.lit(True).alias("framed")).distinct()
    texts = tokens.where("not container").join(framed, ["host", *vector], "left").join(hosts, "host")
    return texts.where("framed or 2 * n_pages >= host_pages").groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url: str = "url", page: str = "html", sides: bool = True) -> DataFrame:
    """Id, url, ``text`` and ``n_chars`` of every page.

    Blocks of the main text are joined by line breaks, with single spaces for white space inside
    and character references decoded. Null and empty pages, and pages without main text, give an
    empty text. Pages without a host in their url are read without a template. Repeated rows
    each get their text. Without ``sides``, tags and names that mark side parts and articles say
    nothing, and only templates tell boilerplate.
    """
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), host.alias("host"), F.col(page).alias("html"))
    templates = host_templates(pages).checkpoint()
    few = (templates.agg(F.sum(F.size("template") + 1)).first()[0] or 0) <= BROADCAST_TOKENS
    read = annotate(pages, "html", "blocks array<struct<token:long,text:string>>", partial(_read_blocks, sides=sides), keep=["id", "url", "host"])
    filled = F.filter("blocks", lambda block: F.col("template").isNull() | ~F.array_contains("template", block["token"]))
    text = F.array_join(F.transform(filled, lambda block: block["text"]), "\n")
    joined = read.join(F.broadcast(templates) if few else templates, "host", "left")
    return joined.select(F.col("id").alias(id_column), F.col("url").alias(url), text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
