"""Main text of web pages, with the fixed text of each site's template left out.

Pages of one host are mostly filled-in copies of a few templates. A tag (with the elements
around it) or a run of text is a token. Tokens with the same occurrence vector over the
pages of a host, that is, the same count on every page, form an equivalence class. A class
that holds tags and is found on enough pages with text of their own belongs to the template;
near copies of one article have next to no such text and are not taken for one. Text in such a class is as fixed as the tags and is dropped; what
remains are the template's slots, of which those inside menus, forms, adverts and other
side matter are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbeta.llm.bytescan import window_hashes
from panelbeta.llm.sizes import broadcast_if_small
from panelbeta.session import cut_lineage

# A host with fewer different pages shows too little to tell its template from its articles.
LEAST_PAGES = 10
# A page fills in a template if this share of its text at least isn't found, whole or nearly, on many others.
LEAST_OWN = 0.25
# Odd factors that put the hashes of a block's phrases into several unrelated orders.
_ORDERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)[:, None]
# Bytes of a phrase.
_PHRASE = 16

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/><]*)((?:[^<>"']+|"[^"]*"|'[^']*')*+)>""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is program code or no text at all, up to their end tag.
_RAW = frozenset("script style noscript template textarea title iframe object svg math".split())
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE) for name in _RAW}
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article, and words in class, id or role that say the same.
_SIDE = frozenset("head nav footer aside form button select menu dialog".split())
_SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice notices outbrain popup "
    "promo promoted related respond search share sharing sidebar signup skip social sponsor sponsored subscribe taboola "
    "toolbar widget".split()
)
_MAIN = frozenset(("article", "main"))
_MAIN_WORDS = frozenset(("article", "main"))
# Inline elements don't end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)


class Block(NamedTuple):
    text: str
    main: bool
    token: int


def _names(attributes: str) -> set[str]:
    """Whole class names, id and role of an element."""
    return set(" ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split())


def _words(attributes: str) -> set[str]:
    found = " ".join("".join(m) for m in _NAMES.findall(attributes))
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower()))


def _token(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\0".join(parts).encode("utf-8", "replace")) >> 1


def read_page(page: str) -> tuple[list[Block], Counter]:
    """Blocks of visible text outside side matter, and how often each tag token occurs."""
    blocks, tags = [], Counter()
    # Open elements: name, whether side matter, whether part of the article, path of containers, and
    # whether it is side matter only for being in a form.
    stack: list[tuple[str, bool, bool, str, bool]] = [("", False, False, "", False)]
    pending: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text and not stack[-1][1]:
            blocks.append(Block(text, stack[-1][2], _token(stack[-1][3], text)))

    while mark := _MARKUP.search(page, at):
        pending.append(page[at : mark.start()])
        at = mark.end()
        name = (mark[2] or "").lower()
        if not name:
            continue
        if name in _RAW:
            # Its content is no markup, whatever it looks like, so only its end tag is sought.
            if not mark[1] and not mark[3].endswith("/"):
                end = _RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name not in _INLINE:
            flush()
        elif name in ("br", "wbr", "img"):
            pending.append(" " if name == "br" else "")
        if mark[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in _VOID:
            _, side, main, path, in_form = stack[-1]
            words = _words(mark[3]) if "=" in mark[3] else set()
            main = main or name in _MAIN or bool(words & _MAIN_WORDS)
            if name in _MAIN:
                # The article may stand in a form around the page, and only a whole class name makes it side matter.
                side = side and not in_form or bool(_names(mark[3]) & _SIDE_WORDS)
                in_form = False
            elif not side:
                # A header inside the article holds its title; elsewhere it is the site's.
                told = bool(words & _SIDE_WORDS) and name not in ("html", "body")
                side = name in _SIDE or told or name == "header" and not main
                in_form = name == "form" and not told
            else:
                in_form = in_form and name not in _SIDE and not words & _SIDE_WORDS
            if name not in _INLINE and name != "p":
                path = f"{path}/{name}"
            stack.append((name, side, main, path, in_form))
            tags[_token(path, f"<{name}>")] += 1
    pending.append(page[at:])
    flush()
    return blocks, tags


def _marks(text: str) -> list[int]:
    """The first phrase of a text in each of four orders; near copies share most of them."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    phrases = window_hashes(data, min(_PHRASE, len(data)))
    return ((phrases * _ORDERS).min(axis=1) >> np.uint64(1)).tolist()


def page_tokens(pages: DataFrame) -> DataFrame:
    """``host``, ``content`` (a digest of the visible text), ``tokens`` (token, is text, count) and ``blocks`` (size, marks)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, tokens, sizes = [], [], []
            for page in batch.column(1):
                blocks, tags = read_page(page.as_py())
                texts = Counter(b.token for b in blocks)
                sizes.append([{"size": len(b.text), "marks": _marks(b.text)} for b in blocks])
                digests.append(_token(*(b.text for b in blocks)))
                tokens.append([(t, False, n) for t, n in tags.items()] + [(t, True, n) for t, n in texts.items()])
            kind = pa.list_(pa.struct([("token", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int64())]))
            rows = [[dict(zip(("token", "is_text", "n"), t)) for t in ts] for ts in tokens]
            marked = pa.array(sizes, pa.list_(pa.struct([("size", pa.int64()), ("marks", pa.list_(pa.int64()))])))
            columns = [batch.column(0), pa.array(digests, pa.int64()), pa.array(rows, kind), marked]
            yield pa.RecordBatch.from_arrays(columns, ["host", "content", "tokens", "blocks"])

    return pages.select("host", "html").mapInArrow(
        run,
        "host string, content long, tokens array<struct<token: long, is_text: boolean, n: long>>, "
        "blocks array<struct<size: long, marks: array<long>>>",
    )


def _own_pages(different: DataFrame, least_pages: int) -> DataFrame:
    """``host`` and ``content`` of pages with enough text that fewer than ``least_pages`` pages hold or nearly hold."""
    blocks = different.select("host", "content", F.posexplode("blocks").alias("place", "block"))
    marks = blocks.select("host", "content", "place", "block.size", F.explode("block.marks").alias("mark"))
    holders = marks.select("host", "mark", "content").distinct().groupBy("host", "mark").count()
    common = cut_lineage(holders.where(F.col("count") >= least_pages).select("host", "mark", F.lit(True).alias("common")))
    judged = marks.join(broadcast_if_small(common, 64), ["host", "mark"], "left").groupBy("host", "content", "place")
    shared = judged.agg(F.max("size").alias("size"), F.coalesce(F.max("common"), F.lit(False)).alias("common"))
    own = F.sum(F.when(F.col("common"), 0).otherwise(F.col("size")))
    return shared.groupBy("host", "content").agg((own >= LEAST_OWN * F.sum("size")).alias("own")).where("own")


def template_text(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Fixed text tokens of each host's template: ``host`` and ``fixed``, an array of tokens.

    ``pages`` needs ``host`` and ``html``, neither null. Pages with the same text count once,
    and near copies don't count, so a much copied article isn't taken for a template. Occurrence vectors are compared by
    a digest that adds up over pages in any order; no vector is ever held in one place.
    """
    parsed = page_tokens(pages).groupBy("host", "content")
    different = cut_lineage(parsed.agg(F.any_value("tokens").alias("tokens"), F.any_value("blocks").alias("blocks")))
    told = different.join(_own_pages(different, least_pages), ["host", "content"], "left")
    tokens = told.select("host", "content", "own", F.inline("tokens"))
    vectors = tokens.groupBy("host", "token", "is_text").agg(
        F.count("*").alias("pages"), F.count("own").alias("own_pages"), F.bit_xor(F.xxhash64("content", "n")).alias("vector")
    )
    frequent = vectors.where(F.col("own_pages") >= least_pages)
    classes = frequent.groupBy("host", "pages", "vector").agg(
        F.bool_and("is_text").alias("only_text"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("fixed")
    )
    valid = classes.where(~F.col("only_text") & (F.size("fixed") > 0))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("fixed")).alias("fixed"))


def main_text(page: str | None, fixed: frozenset[int] = frozenset()) -> str:
    """The article of a page, one line for each block; without a marked article, all that remains."""
    blocks, _ = read_page(page or "")
    chosen = [b for b in blocks if b.main] or blocks
    return "\n".join(b.text for b in chosen if b.token not in fixed)


def extract(pages: DataFrame, host: Column, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` with the column ``text``, the main text of the whole ``html`` of every row.

    ``host`` names the site of a row; pages without one share no template. Null, empty and
    textless pages give an empty text. A column named ``text`` is replaced, other columns
    but ``html`` stay. An empty table gives an empty result.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    named = pages.select(F.struct(*kept).alias("row"), host.alias("host"), "html")
    fixed = cut_lineage(template_text(named.where("host is not null and html is not null"), least_pages))
    joined = named.join(broadcast_if_small(fixed, 1024), "host", "left").select("row", "html", "fixed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), frozenset(f.as_py() or ())) for h, f in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    schema = joined.select("row").schema.add("text", "string")
    return joined.mapInArrow(run, schema).select("row.*", "text")
