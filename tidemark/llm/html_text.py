"""Main text of web pages by tag-path ratios.

Every block of text belongs to a root-to-leaf path of tags.  Over a page, the
characters and the punctuation of a path, per block, are high where prose lies and
low in menus and labels.  The two ratios are smoothed along the page and fused;
blocks near the best one are prose.  The article is the element that holds most of
the prose, with its title, lists and code.  Names such as "comments" or "sidebar"
only weigh against an element while there is prose elsewhere: a wrapper of the
whole page may have any name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from tidemark.llm.batches import chunks, fields

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*>|</([a-z][a-z0-9-]*)[^>]*>|<([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S | re.I)
SPACES = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that end a block of text; all others are part of a line.
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new element of the same kind ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}}
#: Parts of a table, list of terms or figure, which belong to the text around the whole.
PARTS = set("td th tr tbody thead tfoot caption table dt dd dl figcaption figure ul ol".split())
#: Elements that never hold the article.
ASIDE = set("nav footer aside menu dialog head".split())
#: Words in a class, id or role that speak against an element, and those that do so only without prose in it.
_AGAINST = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|pager|pagination|popup|promo\w*|replies"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
_DOUBTFUL = re.compile(r"(?:^|[\s_-])(?:notice|related|search|toolbar|widget)(?:$|[\s_-])", re.I)
LINES = set("p li pre blockquote h1 h2 h3 h4 h5 h6".split())
#: The least share of the best ratio that makes a block prose.
PROSE = 0.15


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # tags from the root to the block
    chain: tuple[int, ...]  # the numbers of these elements; 0 is the page
    linked: int  # characters inside links
    marks: tuple[int, ...]  # elements around it whose name, or being a form, speaks against it
    doubts: tuple[int, ...]  # elements around it whose name is doubtful


def page_blocks(html: str) -> list[Block]:
    """Blocks of text outside menus, footers and the like, in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool, tuple, tuple]] = [("", 0, False, (), ())]  # tag, number, aside, marks, doubts
    parts: list[str] = []
    number = linked = link = muted = at = 0

    def end_block() -> None:
        nonlocal linked
        text = SPACES.sub(" ", unescape("".join(parts))).strip() if parts else ""
        if text and not stack[-1][2]:
            blocks.append(Block(text, tuple(t for t, *_ in stack[1:]), tuple(n for _, n, *_ in stack), linked,
                                *stack[-1][3:]))
        parts.clear()
        linked = 0

    def close(tags: set[str], until: set[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in until:
                return

    def text_between(text: str) -> None:
        nonlocal linked
        if not muted:
            parts.append(text)
            linked += len(text) if link else 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            text_between(html[at:token.start()])
        at = token.end()
        closing, opening = (token[2] or "").lower(), (token[3] or "").lower()
        if closing == "a" or opening == "a":
            link = int(bool(opening))
        if closing == "button" or opening == "button":
            muted = int(bool(opening))
        if closing in BLOCKS:
            end_block()
            close({closing})
            muted = 0
        elif opening in BLOCKS:
            end_block()
            muted = 0
            close({"p"}, BLOCKS - {"p"})
            if opening in CLOSED_BY:
                close(CLOSED_BY[opening], {"ul", "ol", "dl", "table"})
            if opening not in VOID:
                number += 1
                names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4]))
                inside = any(t in ("article", "main") for t, *_ in stack)
                _, _, aside, marks, doubts = stack[-1]
                if opening == "form" or opening not in ("html", "body") and _AGAINST.search(names):
                    marks += (number,)
                elif _DOUBTFUL.search(names):
                    doubts += (number,)
                stack.append((opening, number, aside or opening in ASIDE or opening == "header" and not inside,
                              marks, doubts))
        elif opening == "br" or token[1]:
            parts.append(" ")
    if at < len(html) and not html.startswith("<", at):
        text_between(html[at:])
    end_block()
    return blocks


def prose_sizes(blocks: list[Block]) -> np.ndarray:
    """The characters of each block that is prose by the fused ratios of its tag path, 0 for all others."""
    length = np.array([max(0, len(b.text) - 2 * b.linked) for b in blocks], float)
    signs = np.array([len(PUNCTUATION.findall(b.text)) for b in blocks], float)
    paths: dict[tuple, list[int]] = defaultdict(list)
    for i, block in enumerate(blocks):
        paths[block.path].append(i)
    ratios = np.zeros((2, len(blocks)))
    for members in paths.values():
        ratios[0, members], ratios[1, members] = length[members].mean(), signs[members].mean()
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = padded[:, :-2] / 4 + padded[:, 1:-1] / 2 + padded[:, 2:] / 4
    fused = np.sqrt(smooth[0] * (smooth[1] + 0.1))
    return np.where(fused >= PROSE * fused.max(), length, 0.0)


def _wrappers(blocks: list[Block], prose: np.ndarray) -> set[int]:
    """Elements whose names don't count, as hardly any prose lies outside of named elements otherwise."""
    wrappers: set[int] = set()
    while True:
        inside: dict[int, float] = defaultdict(float)  # by the outermost named element
        for block, size in zip(blocks, prose):
            inside[next((m for m in block.marks if m not in wrappers), 0)] += size
        free = inside.pop(0, 0.0)
        if not inside or free > 0.1 * prose.sum():
            return wrappers
        wrappers.add(max(inside, key=inside.get))


def _article(blocks: list[Block], prose: np.ndarray) -> int:
    """The number of the innermost element with most of the prose, or of the article or main element around it."""
    held: dict[int, float] = defaultdict(float)
    for block, size in zip(blocks, prose):
        if size:
            for tag, n in zip(("", *block.path), block.chain):
                if tag not in LINES and tag not in PARTS:
                    held[n] += size
    core = max((n for n, size in held.items() if 2 * size > prose.sum()), default=0)
    block = next((b for b in blocks if core in b.chain), None)
    if block:
        around = [(tag, n) for tag, n in zip(block.path, block.chain[1:]) if n <= core]
        for kind in ("article", "main"):
            for tag, n in reversed(around):
                if tag == kind:
                    return n
    return core


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the article."""
    if not blocks:
        return []
    prose = prose_sizes(blocks)
    wrappers = _wrappers(blocks, prose)
    free = np.array([wrappers.issuperset(b.marks) for b in blocks])
    prose = np.where(free, prose, 0.0)
    if not prose.any():
        return [b for b, f in zip(blocks, free) if f and len(b.text) > 2 * b.linked]
    root = _article(blocks, prose)
    depth = next(b.chain.index(root) for b in blocks if root in b.chain)
    tag = next(("", *b.path)[depth] for b in blocks if root in b.chain)
    # What lies side by side in the root: around an article without element of its own there may be other parts.
    parts, doubtful = defaultdict(float), defaultdict(float)
    direct = 0.0
    for block, size in zip(blocks, prose):
        for n in block.doubts:
            doubtful[n] += size
        if root in block.chain:
            parts[block.chain[depth + 1:depth + 2]] += size
            direct += size * (len(block.chain) <= depth + 1 or block.path[depth] in LINES)
    tight = tag in ("article", "main") or 3 * direct >= prose.sum()
    kept = [f and root in b.chain and (tight or parts[b.chain[depth + 1:depth + 2]] > 0 or "h1" in b.path)
            and all(doubtful[n] for n in b.doubts) for b, f in zip(blocks, free)]
    first = kept.index(True) if True in kept else 0
    if not any("h1" in b.path for b, k in zip(blocks, kept) if k):  # the title may stand before the article's element
        title = next((i for i in range(first - 1, -1, -1) if free[i] and "h1" in blocks[i].path), None)
        if title is not None:
            kept[title] = True
    return [b for b, k in zip(blocks, kept) if k]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by an empty line, or nothing."""
    return "\n\n".join(b.text for b in content_blocks(page_blocks(html))) if html else ""


def extract_main_text(pages: DataFrame, column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``column`` as ``name`` in its place.

    Null and empty pages, and pages without an article, have an empty text.
    Broken markup is read as far as it goes; all other columns and rows stay, but
    for a column that is called ``name`` already.
    """
    if name != column:
        pages = pages.drop(name)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, column):
            texts = pa.array(list(map(main_text, batch.column(column).to_pylist())), pa.string())
            yield batch.set_column(batch.schema.get_field_index(column), name, texts)

    return pages.mapInArrow(extracted, fields(*(
        StructField(name, StringType()) if f.name == column else f for f in pages.schema)))
