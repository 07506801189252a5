"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags. What stands inside markup that
never holds an article (navigation, forms, adverts, comments) is bad from the
start, and all else inside an article or main element is good. The first pass
judges each other block by itself: link density, length and the share of stop
words make it good or bad, and a short block or one in between stays open. The
second pass gives open blocks the label of the nearest decided neighbours. On a
page in a language whose stop words aren't known, they don't count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakekit.sources.tables import read_table

#: Frequent words of English, German, French, Spanish, Portuguese and Italian.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have in is it not of on or that the this to was were will with
    als auch auf aus bei das dem den der des die ein eine einer es für ich im ist mit nicht sich sie und von zu
    au aux avec ce dans de des du elle en est et il la le les mais ne par pas pour que qui sur un une
    al como con del el ella en es esta la las lo los más no para pero por que se su sus una y
    ao com da do dos e em foi mais na não o os para por um uma
    che con da di e gli il in la non per più sono un una""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section select summary table
    tbody td tfoot th thead tr ul""".split()
)
#: Their content is no text.
RAW_TAGS = frozenset("script style noscript template svg math iframe object textarea title head canvas audio video".split())
#: Their text is never the article's.
SIDE_TAGS = frozenset("nav footer aside form menu button select dialog".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words for what stands beside the article. The first ones may also describe a frame around all of it; in the others, article elements are teasers or comments.
FRAME_WORDS = r"""banner|complementary|consent|contentinfo|cookies?|footer|masthead|menu|modal|nav[a-z]*|newsletter|notices?|
pagination|pager|popup|share|sharing|sidebar|social|subscribe|toolbar|widgets?"""
OTHER_WORDS = r"ads?|advert[a-z]*|breadcrumbs?|comments?|disqus|promo[a-z]*|related|repl(?:y|ies)|sponsor[a-z]*"
#: Words that say where such a part stands or how it is built, not what it holds.
PLACE_WORDS = r"""area|articles?|bar|block|bottom|box|button|buttons|col|column|container|desktop|form|global|group|header|icons?|inner|item|items|
left|links?|list|main|mobile|outer|page|panel|posts?|primary|right|row|secondary|section|site|slot|stories|sub|thread|title|top|unit|wrap|wrapper|wp|
[a-z]|\d[a-z\d]*"""
#: Such words only behind another: a name like ``content-sidebar`` describes a frame.
INNER_WORDS = "body|content|media|respond|signup|text|this"


def whole_name(words: str) -> re.Pattern[str]:
    """One class, id or role that is made of these words and words of place alone: ``site-footer``, but not ``has-footer``."""
    words, every = ("".join(w.split()) for w in (words, f"{FRAME_WORDS}|{OTHER_WORDS}|{PLACE_WORDS}"))
    return re.compile(rf"(?<!\S)(?:(?:{every})[_-]+)*(?:{words})(?:[_-]+(?:{every}|{INNER_WORDS}))*(?!\S)", re.IGNORECASE)


FRAME_NAMES, OTHER_NAMES = whole_name(FRAME_WORDS), whole_name(OTHER_WORDS)
#: A comment, data section, declaration, or a tag up to its closing mark; each character is looked at once, also in broken markup.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

#: Marks of an element: it may be a frame around the article, or surely stands beside it.
FRAME, BESIDE = 1, 2
#: Share of a block's characters inside links that makes it bad.
LINKS = 0.35
#: Characters below which a block without links stays open, and beyond which stop words make it good at once.
SHORT, LONG = 70, 100
#: Stop words per word that make a block good or, below the first figure, bad.
STOP_LOW, STOP_HIGH = 0.05, 0.2
#: Stop words per word of a page's longer blocks below which its language is not a known one; related languages share some.
STOP_PAGE = 0.15
#: Characters from here on are East Asian, and one says as much as three letters.
WIDE = "\u2e80"


@dataclass
class Block:
    """Text between two block-level tags, and what is known of where it stands."""

    parts: list[str] = field(default_factory=list)
    linked: int = 0
    side: bool = False
    article: bool = False
    heading: bool = False

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def beside(open_tags: list[tuple[str, int]]) -> bool:
    """Whether the innermost element stands beside the article.

    The page's main element lifts the marks of all that encloses it, an article
    element only those of frames.
    """
    mark = 0
    for name, own in open_tags:
        if name == "main" or (name == "article" and mark == FRAME):
            mark = 0
        mark = max(mark, own)
    return mark > 0


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page in order."""
    blocks, block = [], Block()
    open_tags: list[tuple[str, int]] = []
    at, length, links = 0, len(page), 0

    def close() -> Block:
        if any(p and not p.isspace() for p in block.parts):
            blocks.append(block)
        names = {t for t, _ in open_tags}
        return Block(
            side=beside(open_tags),
            article=not names.isdisjoint(("article", "main")),
            heading=not names.isdisjoint(("h1", "h2", "h3", "h4", "h5", "h6")),
        )

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            block.parts.append(text)
            if links:
                block.linked += len(text.strip())

    while at < length:
        tag = TOKEN.search(page, at)
        if tag is None:
            add(page[at:])
            break
        add(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            if tag[0].startswith("<![CDATA["):
                block.parts.append(tag[0][9:].removesuffix("]]>"))
            continue
        if page[at : at + 1] in ('"', "'"):  # a quotation that never ends; the tag does at its next mark
            at = page.find(">", at) % (length + 1)
        at += page[at : at + 1] == ">"
        name, ends = tag[2].lower(), bool(tag[1])
        if name in RAW_TAGS and not ends and not tag[3].endswith("/"):
            if name != "head":  # its parts are skipped one by one, so a head that is never closed hides nothing
                closing = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = closing.end() if closing else at
            continue
        if name == "a":
            links = 0 if ends else 1
        elif name == "br":
            block.parts.append(" ")
        if name in VOID_TAGS - {"hr"}:
            continue
        side = 0
        if not ends and (name in BLOCK_TAGS or tag[3]):
            marks = " ".join(a or b or c for a, b, c in NAMED.findall(tag[3])) if tag[3] else ""
            inside = any(t in ("article", "main") for t, _ in open_tags)
            named = name not in ("html", "body", "article", "main")
            if (name in SIDE_TAGS and name != "form") or HIDDEN.search(tag[3]) or (named and OTHER_NAMES.search(marks)):
                side = BESIDE
            elif name == "form" or (name == "header" and not inside) or (named and FRAME_NAMES.search(marks)):
                side = FRAME
        if name in BLOCK_TAGS or side:
            if ends:
                depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
                if depth is not None:
                    del open_tags[depth:]
            elif name != "hr":
                if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and open_tags and open_tags[-1][0] == name:
                    open_tags.pop()
                open_tags.append((name, side))
            block = close()
            links = 0 if name in BLOCK_TAGS else links
        elif ends and any(t == name for t, _ in open_tags):
            depth = max(i for i, (t, _) in enumerate(open_tags) if t == name)
            del open_tags[depth:]
            block = close()
    close()
    return blocks


def measure(text: str) -> tuple[int, int, int]:
    """Length in letters, words and stop words."""
    words = text.lower().split()
    wide = 0 if text.isascii() else sum(c >= WIDE for c in text)
    return len(text) + 2 * wide, len(words), sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words)


def judge(blocks: list[Block], texts: list[str]) -> list[bool | None]:
    """First pass: good, bad or open."""
    labels: list[bool | None] = [None if not b.side and not b.article else not b.side for b in blocks]
    sizes = {}
    for i, text in enumerate(texts):
        if labels[i] is None:
            if blocks[i].linked > LINKS * len(text):
                labels[i] = False
            else:
                sizes[i] = measure(text)
    long = [(words, stops) for length, words, stops in sizes.values() if length >= SHORT]
    known = sum(stops for _, stops in long) >= STOP_PAGE * sum(words for words, _ in long)
    for i, (length, words, stops) in sizes.items():
        if length >= SHORT:
            if not known:
                labels[i] = True
            elif stops >= STOP_HIGH * words:
                labels[i] = True if length >= LONG else None
            elif stops < STOP_LOW * words:
                labels[i] = False
    return labels


def settle(labels: list[bool | None], blocks: list[Block]) -> list[bool]:
    """Second pass: an open block takes the label of the nearest decided neighbour, a heading that of the next one.

    Blocks beside the article say nothing about it and are passed over. On a page
    without any good block, the open ones are all the text there is, and stay.
    """
    if not any(labels):
        return [label is None for label in labels]
    decided = [i for i, label in enumerate(labels) if label is not None and not blocks[i].side]
    out, at = [], 0
    for i, label in enumerate(labels):
        while at < len(decided) and decided[at] < i:
            at += 1
        if label is None:
            before, after = decided[at - 1 : at] if at else [], decided[at : at + 1]
            near = sorted(before + after, key=lambda j: abs(j - i))
            if blocks[i].heading and after:
                near = after
            label = labels[near[0]]
        out.append(bool(label))
    return out


def main_text(page: str | None) -> str:
    """The article's blocks, one to a line; empty if the page has none."""
    blocks = blocks_of(page or "")
    texts = [b.text for b in blocks]
    kept = settle(judge(blocks, texts), blocks)
    return "\n".join(t for t, good in zip(texts, kept, strict=True) if good)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The pages with ``text_col`` (main text) and ``n_chars`` (its code points) in place of the HTML.

    A null or empty page has an empty text. Other columns are kept; columns
    that bear the names of the two new ones are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col, "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(len(kept)).to_pylist()]
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*kept, text_col, "n_chars"]
            )

    schema = pages.select(*kept).schema.add(text_col, "string").add("n_chars", "long")
    return pages.select(*kept, html_col).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
