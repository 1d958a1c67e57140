"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its leaf blocks: the texts between block-level
tags.  Each block is described by its ancestors (tags, and the words of their
classes, ids and roles) and by its text (length, punctuation, share of link
text).  The field scores a label for every block and every pair of
neighbouring labels, is trained by maximum likelihood on labelled pages, and
the best labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.labelled_pages import labelled_page
from riskledger.llm.tables import read

#: Pages to train on, and passes over them.
TRAINING_PAGES, EPOCHS = 1000, 6
RATE, DECAY = 0.2, 1e-4

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot "
    "th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page; without an end tag they count as any other.
_SKIPPED = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in "noscript template svg title textarea iframe object canvas".split()}
#: An opening tag ends these elements if they are the innermost blocks.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}
#: Parts of a page that have a tag of their own, and the roles that say the same.
_LANDMARKS = frozenset("article aside footer form header main nav".split())
_ROLES = {"article": "article", "banner": "header", "complementary": "aside", "contentinfo": "footer", "form": "form", "main": "main", "navigation": "nav", "search": "form"}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*+>|<[a-z!/?][^>]*+\Z""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: What closing lines and notices say, in the languages of the corpus.
_COPYRIGHT = re.compile(r"©|\(c\) ?\d|\bcopyright\b|all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados", re.IGNORECASE)
_NOTICE = re.compile(r"\b(?:cookies?|newsletter|subscribe|sponsored|advertisement|anzeige|werbung|publicité|publicidad)\b", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An open element: ``names`` are the features that no element above it has; ``block`` is the innermost
    block's tag and ``landmark`` the innermost landmark, this element included; ``inside`` counts the
    characters of running text in blocks right below it."""

    tag: str = ""
    above: Element | None = None
    names: tuple[str, ...] = ()
    block: Element | None = None
    landmark: str = ""
    inside: int = 0


@dataclass
class Block:
    """A text, what is known of it alone, and the element that holds all of it."""

    text: str
    features: list[str]
    element: Element
    running: bool = False


def _describe(text: str, linked: int) -> tuple[list[str], bool]:
    """Features of a text, and whether it reads like running text."""
    words = text.count(" ") + 1
    size = next(i for i, limit in enumerate((2, 5, 10, 25, math.inf)) if words < limit)
    share = min(3, 4 * linked // max(1, len(text)))
    ends = "stop" if text[-1] in ".!?:;\"'”»。" else "open"
    found = [f"size {size}", f"links {share}", f"ends {ends}", f"size {size} links {share} ends {ends}"]
    found += [f"{kind} {size}" for kind, says in (("copyright", _COPYRIGHT), ("notice", _NOTICE)) if says.search(text)]
    return found, size > 2 and share == 0 and ends == "stop"


def _element_names(tag: str, attributes: str) -> tuple[list[str], str]:
    """Features of an element, and the landmark it is, if any."""
    names, landmark = [f"in {tag}"], tag if tag in _LANDMARKS else ""
    for kind, value in _NAMES.findall(attributes):
        value = value.strip("\"'")
        if kind.lower() == "role" and value.lower() in _ROLES:
            landmark = _ROLES[value.lower()]
            names.append(f"in {landmark}")
        for word in _WORD.findall(value):
            names += [f"named {word.lower()}", f"begins {word[:3].lower()}"]
    return names, landmark


def _add_places(blocks: list[Block]) -> None:
    """Features that need the whole page: where a block stands, and how much running text stands beside it."""
    for b in blocks:
        holder = b.element.block or b.element
        if b.running and holder.above:
            holder.above.inside += len(b.text)
    most = max((b.element.block.above.inside for b in blocks if b.element.block and b.element.block.above), default=0)
    heading = next((i for i, b in enumerate(blocks) if "is h1" in b.features), -1)
    last = max((i for i, b in enumerate(blocks) if b.running), default=len(blocks))
    for i, b in enumerate(blocks):
        beside = b.element.block.above if b.element.block else None
        for name in ("beside", "around"):
            share = 3 * beside.inside // most if beside and most else 0
            b.features.append(f"{name} {share if share or not beside or not beside.inside else 'few'}")
            beside = beside.above if beside else None
        b.features += ["before heading"] * (i < heading) + ["after text"] * (i > last)


def leaf_blocks(page: str | None) -> list[Block]:
    """The texts of a page in order, each with white space as single spaces.

    Takes time in proportion to the page, however deep it is nested and
    whatever is left open.
    """
    blocks: list[Block] = []
    elements = [Element()]
    opened: dict[str, list[int]] = defaultdict(list)
    present: Counter[str] = Counter()
    texts: list[str] = []
    # The element that holds all texts of the block, its depth, and the least depth since its first text.
    holder, depth, least = elements[0], 0, 0
    linked, place = 0, 0
    endless: set[str] = set()
    page = page or ""

    def take(piece: str) -> None:
        nonlocal holder, depth, least, linked
        if not piece.isspace():
            if not any(texts):
                holder, depth, least = elements[-1], len(elements), len(elements)
            elif least < depth:
                holder, depth = elements[least - 1], least
            linked += len(piece) if opened["a"] else 0
            texts.append(piece)
        elif texts:
            texts.append(" ")

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            features, running = _describe(text, linked)
            own = holder.block.tag if holder.block else ""
            # Rights and notices mean less in a paragraph of the article than elsewhere.
            features += [f"{f} as {own} of {holder.landmark}" for f in features if f.startswith(("copyright", "notice"))]
            features += [f"is {own}", f"part {holder.landmark}"]
            blocks.append(Block(text, features, holder, running))
        texts.clear()
        linked = 0

    def close(tag: str) -> None:
        """Closes the innermost element of this tag and all within it."""
        nonlocal least
        size = opened[tag][-1]
        while len(elements) > size:
            element = elements.pop()
            opened[element.tag].pop()
            present.subtract(element.names)
        least = min(least, size)

    while found := _MARKUP.search(page, place):
        if found.start() > place:
            take(page[place : found.start()])
        place = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _SKIPPED and not found[2] and tag not in endless:
            if end := _SKIPPED[tag].search(page, place):
                place = end.end()
                continue
            endless.add(tag)
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            take(" ")
        if found[2]:
            # The end of an inline element closes no block.
            inner = elements[-1].block
            if opened[tag] and (tag in _BLOCKS or not inner or opened[tag][-1] > opened[inner.tag][-1]):
                close(tag)
            continue
        if tag in _BLOCKS:
            if opened["p"]:
                close("p")
            while (inner := elements[-1].block) and inner.tag in _ENDED_BY.get(tag, ()):
                close(inner.tag)
        if tag not in _EMPTY:
            above = elements[-1]
            names, landmark = _element_names(tag, found[4])
            if landmark and above.landmark:
                names.append(f"{landmark} in {above.landmark}")
            element = Element(tag, above, tuple(n for n in dict.fromkeys(names) if not present[n]), above.block, landmark or above.landmark)
            if tag in _BLOCKS:
                element.block = element
            present.update(element.names)
            opened[tag].append(len(elements))
            elements.append(element)
    if place < len(page):
        take(page[place:])
    flush()
    _add_places(blocks)
    return blocks


@dataclass
class Field:
    """``weights``: how much a feature speaks for main text; ``moves``: score of a label after another."""

    weights: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    moves: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, blocks: list[Block]) -> list[float]:
        weight = self.weights.get
        above: dict[Element | None, float] = {None: 0.0}

        def inherited(element: Element | None) -> float:
            """Weight of the names of an element and all above it; each element's is added up once."""
            way = []
            while element not in above:
                way.append(element)
                element = element.above
            total = above[element]
            for e in reversed(way):
                total = above[e] = total + sum([weight(n, 0.0) for n in e.names])
            return total

        return [inherited(b.element) + sum([weight(f, 0.0) for f in b.features]) for b in blocks]

    def label(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels, 1 for main text."""
        if not blocks:
            return []
        (aa, ab), (ba, bb) = self.moves
        scores = self.scores(blocks)
        zero, one, back = 0.0, scores[0], []
        for s in scores[1:]:
            from_zero, from_one = zero + aa >= one + ba, zero + ab >= one + bb
            zero, one = (zero + aa if from_zero else one + ba), (zero + ab if from_one else one + bb) + s
            back.append((0 if from_zero else 1, 0 if from_one else 1))
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def learn(self, blocks: list[Block], labels: list[int], rate: float) -> None:
        """One step up the gradient of a page's log-likelihood, by the forward-backward algorithm."""
        scores, moves = self.scores(blocks), self.moves

        def add(x: float, y: float) -> float:
            return max(x, y) + math.log1p(math.exp(-abs(x - y)))

        ahead, behind = [(0.0, scores[0])], [(0.0, 0.0)]
        for s in scores[1:]:
            a, b = ahead[-1]
            ahead.append((add(a + moves[0][0], b + moves[1][0]), add(a + moves[0][1], b + moves[1][1]) + s))
        for s in reversed(scores[1:]):
            a, b = behind[-1][0], behind[-1][1] + s
            behind.append((add(a + moves[0][0], b + moves[0][1]), add(a + moves[1][0], b + moves[1][1])))
        behind.reverse()
        total = add(*ahead[-1])
        for i, (block, label) in enumerate(zip(blocks, labels)):
            error = label - math.exp(min(0.0, ahead[i][1] + behind[i][1] - total))
            element, features = block.element, list(block.features)
            while element:
                features += element.names
                element = element.above
            for f in features:
                self.weights[f] += rate * (error - DECAY * self.weights[f])
        for i in range(1, len(blocks)):
            for x in (0, 1):
                for y in (0, 1):
                    likely = math.exp(min(0.0, ahead[i - 1][x] + moves[x][y] + y * scores[i] + behind[i][y] - total))
                    moves[x][y] += rate * 0.1 * ((labels[i - 1] == x and labels[i] == y) - likely)


def train(pages: list[tuple[str, set[str]]]) -> Field:
    """Fits a field to pages and the texts of their main blocks."""
    parsed = [(blocks, [int(b.text in wanted) for b in blocks]) for page, wanted in pages if (blocks := leaf_blocks(page))]
    model = Field()
    for epoch in range(EPOCHS):
        for blocks, labels in parsed:
            model.learn(blocks, labels, RATE / (1 + epoch))
    model.weights = dict(model.weights)
    return model


def default_field(seed: int = 5) -> Field:
    """A field trained on composed labelled pages."""
    rng = random.Random(seed)
    return train([labelled_page(rng) for _ in range(TRAINING_PAGES)])


def main_text(model: Field, page: str | None) -> str:
    """The main blocks joined by empty lines; empty if there are none."""
    blocks = leaf_blocks(page)
    return "\n\n".join(b.text for b, label in zip(blocks, model.label(blocks)) if label)


def extract(model: Field, page: Column | str) -> Column:
    """The main text of a page; empty for NULL."""
    return F.arrow_udf(lambda pages: pa.array([main_text(model, p) for p in pages.to_pylist()], pa.string()), "string")(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", extract(default_field(), "html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
