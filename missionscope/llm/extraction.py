"""The main text of web pages by rules over their blocks.

The first pass looks at each block alone: its length, the share of its letters
inside links, and how many of its words are common function words. Menus and
notices have many links or few such words; running text has few links and many
such words. Markup that names its purpose (``nav``, ``footer``, a class ``ad``,
``article``) decides before the words do. Blocks too short to tell, or with a
middling share of function words, stay open until the second pass, where they
inherit the label of the nearest decided blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.llm.tables import read_columns

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were what which who will with you "
    "als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für ich im ist mit nach nicht noch "
    "oder sich sie sind so über um und von vor war wie wir zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous on ou où par pas plus pour "
    "que qui sa se ses son sont sur un une vous y "
    "al como con del el ella ese esta este ha hay la las lo los más me mi muy no nos o para pero por porque se ser si sin "
    "su sus también tiene una uno ya".split()
)

HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "head", "title", "select", "textarea", "button", "object"}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Start tags that end an open option, li or p whose end tag is left out, unless a tag of the second set lies between.
IMPLIED_ENDS = {
    "option": ({"option", "optgroup"}, {"select", "datalist"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "p": (
        set(
            "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
            "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
        ),
        {"button", "caption", "object", "table", "td", "template", "th"},
    ),
}
# Words in a class, id or role that name a purpose other than the article's text. Those of the second pattern are hints
# only: an element that holds most of the page's running text is the article all the same.
PURPOSE = regex.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|cookies?|consent|footer|menu|modal|nav|navbar|navigation|newsletter|"
    r"pagination|popup|subscribe)(?:$|[\s_-])",
    regex.IGNORECASE,
)
HINT = regex.compile(
    r"(?:^|[\s_-])(?:banner|header|masthead|notices?|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|toolbar|"
    r"widget)(?:$|[\s_-])",
    regex.IGNORECASE,
)
LAYOUT = regex.compile(r"(?:^|\s)(?:has|no|with|without)-\S+")  # such classes tell what a page holds, not what an element is
COMMENTS = regex.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", regex.IGNORECASE)
PARAGRAPHS = {"p", "blockquote", "dd", "td", "pre", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
SENTENCE_END = regex.compile(r"[.!?…。！？؟।][\p{Pf}\p{Pe}\"']*(?:\s|$)")
WORD = regex.compile(r"\p{L}+")

SHORT = 70
MOST_LINKS = 0.33
HARDLY_ANY, FEW_STOP_WORDS, MANY_STOP_WORDS = 0.05, 0.15, 0.28  # the first for paragraphs with a whole sentence


@dataclass
class Block:
    """A stretch of text between block boundaries; ``good`` is None while undecided."""

    text: str
    linked: int
    boilerplate: bool
    main: bool
    paragraph: bool = True
    hints: tuple[int, ...] = ()  # the open elements whose names hint at another purpose
    good: bool | None = None


class BlockParser(HTMLParser):
    """Splits a page into blocks, with what the surrounding markup says of them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag and its meaning: hidden, boilerplate, comments, hint, main, link or nothing; both are empty once closed before
        # the tags inside.
        self.open: list[tuple[str, str]] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag was opened, the innermost last
        self.meanings: Counter[str] = Counter()  # of the open tags
        self.hints: dict[int, int] = {}  # number of each open element with a hint, by its place
        self.n_hints = 0
        self.pieces: list[str] = []
        self.linked = 0

    def meaning(self, tag: str, attributes: list) -> str:
        if tag in HIDDEN:
            return "hidden"
        in_main = self.meanings["main"] > 0
        named = LAYOUT.sub("", " ".join(v or "" for k, v in attributes if k in ("class", "id", "role")))
        whole = tag in {"html", "body", *MAIN}
        if COMMENTS.search(named) and not whole:
            return "comments"
        if tag in BOILERPLATE or (tag == "header" and not in_main) or (PURPOSE.search(named) and not whole):
            return "boilerplate"
        if HINT.search(named) and not whole:
            return "hint"
        return "main" if tag in MAIN else "link" if tag == "a" else ""

    def start_tag(self, tag: str, meaning: str) -> None:
        self.places[tag].append(len(self.open))
        self.meanings[meaning] += 1
        if meaning == "hint":
            self.n_hints += 1
            self.hints[len(self.open)] = self.n_hints
        self.open.append((tag, meaning))

    def place(self, tag: str) -> int:
        """Where the innermost open ``tag`` is, or -1."""
        places = self.places[tag]
        while places and (places[-1] >= len(self.open) or self.open[places[-1]][0] != tag):
            places.pop()  # closed together with a tag around it
        return places[-1] if places else -1

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.meanings[self.open.pop()[1]] -= 1
            self.hints.pop(len(self.open), None)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            around = next((tag for tag, _ in reversed(self.open) if tag and tag not in INLINE), "")
            boilerplate = self.meanings["boilerplate"] + self.meanings["comments"] > 0
            self.blocks.append(
                Block(text, self.linked, boilerplate, self.meanings["main"] > 0, around in PARAGRAPHS, tuple(self.hints.values()))
            )
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self.end_block()
        for left_open, (ends, shields) in IMPLIED_ENDS.items():
            if tag in ends and self.place(left_open) > max(map(self.place, shields)):
                self.close_from(self.place(left_open))
        if tag in MAIN:  # a menu left open ends where the article begins
            kept = [(t, m) for t, m in self.open if m not in ("boilerplate", "hint", "link", "hidden") or t in {"aside", "dialog"}]
            self.close_from(0)
            self.places.clear()
            for t, m in kept:
                self.start_tag(t, m)
        if tag not in VOID:
            self.start_tag(tag, self.meaning(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        place = self.place(tag)
        if place < 0:
            return
        # An inline end tag closes itself only; a block's end closes all inside it.
        if tag in INLINE and place < len(self.open) - 1:
            self.meanings[self.open[place][1]] -= 1
            self.hints.pop(place, None)
            self.open[place] = ("", "")
        else:
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        if self.meanings["hidden"] > 0:
            return
        self.pieces.append(data)
        if self.meanings["link"] > 0:
            self.linked += len(data.strip())


def by_words(blocks: list[Block]) -> list[bool | None]:
    """Whether each block reads as running text, by its length, links and function words; None if it can't be told.

    Where no longer block of a page has many known function words, its language
    is another one, and whole sentences take their place. A page of short blocks
    alone is told by its sentences too.
    """
    common = []
    for block in blocks:
        words = [w.lower() for w in WORD.findall(block.text)]
        common.append(sum(w in STOP_WORDS for w in words) / max(len(words), 1))
    plain = [block.linked / len(block.text) <= MOST_LINKS for block in blocks]
    long = [own and not block.boilerplate and len(block.text) >= SHORT for block, own in zip(blocks, plain, strict=True)]
    foreign = not any(own and share >= MANY_STOP_WORDS for own, share in zip(long, common, strict=True))
    least = SHORT if any(long) else 0
    found: list[bool | None] = []
    for block, share, own in zip(blocks, common, plain, strict=True):
        sentences = len(SENTENCE_END.findall(block.text)) if block.paragraph else 0
        if not own:
            found.append(False)
        elif foreign and sentences and len(block.text) >= least:
            found.append(True)
        elif len(block.text) < SHORT:
            found.append(None)
        elif share >= MANY_STOP_WORDS:
            found.append(True)
        elif share >= (HARDLY_ANY if sentences else FEW_STOP_WORDS) or sentences > 1:
            found.append(None)
        else:
            found.append(False)
    return found


def overrule_hints(blocks: list[Block], running: list[bool | None]) -> None:
    """Blocks inside an element with a hint are boilerplate, unless it holds most of the page's running text."""
    held: Counter[int] = Counter()
    whole = 0
    for block, good in zip(blocks, running, strict=True):
        if good and not block.boilerplate:
            whole += len(block.text)
            held.update(dict.fromkeys(block.hints, len(block.text)))
    for block in blocks:
        block.boilerplate |= any(2 * held[hint] <= whole for hint in block.hints)


def classify(blocks: list[Block]) -> None:
    """Label every block: first by its own features, then open ones by their neighbours."""
    running = by_words(blocks)
    overrule_hints(blocks, running)
    for block, good in zip(blocks, running, strict=True):
        if block.boilerplate:
            block.good = False
        elif block.main:  # a paragraph or heading may be a link, a list of links is a menu
            linked = block.linked / len(block.text) > MOST_LINKS and not (block.paragraph and len(block.text) >= SHORT)
            block.good = False if linked else True if len(block.text) >= SHORT else None
        else:
            block.good = good
    before: list[bool | None] = []
    label = None
    for block in blocks:
        before.append(label)
        label = label if block.good is None or block.boilerplate else block.good
    label = None
    for block, earlier in zip(reversed(blocks), reversed(before), strict=True):
        if block.good is None:
            near = {x for x in (earlier, label) if x is not None}
            if block.main or not near:  # the markup decides
                block.good = block.main
            else:  # of neighbours that disagree, a paragraph follows the good one, a shorter block the other
                block.good = all(near) or (any(near) and len(block.text) >= SHORT)
        elif not block.boilerplate:
            label = block.good


def main_text(html: str) -> str:
    """The article's blocks in page order, one line each."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    classify(parser.blocks)
    return "\n".join(block.text for block in parser.blocks if block.good)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of ``html``; null counts as an empty page.

    Columns named like the added ones are replaced. A page without an article
    gives an empty text.
    """
    kept = [c for c in pages.columns if c != html and c.lower() not in ("text", "n_chars")]
    source = pages.select(F.col(f"`{html}`"), *[F.col(f"`{c}`") for c in kept])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(0)]
            added = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *added], names=[*kept, "text", "n_chars"])

    return source.mapInArrow(run, ", ".join([*fields, "text string", "n_chars long"]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_columns(spark, folder, "pages", "page_id", "url", "html"))
