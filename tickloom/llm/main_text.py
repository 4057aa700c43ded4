"""Main text extraction from HTML by two-pass block classification, following Pomikálek (2011).

The first pass labels each block by length, link density and stop word density. Blocks too short to
classify then inherit a label from their nearest classified neighbours. The first pass also uses
the markup: each block is assigned a zone, which determines how strictly the rules are applied.
"""

import itertools
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import Column

from tickloom.llm.page_blocks import Block, Suspect, split_blocks
from tickloom.llm.text import PUNCTUATION, STOP_WORDS, map_texts

# Treat suspected boilerplate as a page wrapper if its text exceeds this multiple of the
# non-boilerplate text.
WRAPPER_RATIO = 4


class Zone(Enum):
    UNKNOWN = "on a page that does not show where its article is"
    ARTICLE = "in the article's element"
    OUTSIDE = "outside the article's element"
    FURNITURE = "in an element that is marked as something else"


class Label(Enum):
    GOOD = "good"
    NEAR_GOOD = "near good"
    SHORT = "short"
    BAD = "bad"
    # Dropped like BAD, but ignored as a neighbour: an advert should not affect adjacent paragraphs.
    INSERT = "insert"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters; the other thresholds are ratios."""

    short_below: int = 70
    long_from: int = 200
    max_links: float = 0.35
    max_links_in_article: float = 0.8
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    min_article_share: float = 1 / 3
    stop_words: frozenset[str] = STOP_WORDS


def main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Apply ``extract_main_text`` to an HTML column. Null and empty pages yield an empty string.

    Each page is parsed in full, however long or malformed, independently of other rows and columns.
    Empty input returns no rows. If articles tie on length, the first is used.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, rules) for page in pages.to_pylist()], pa.string()
        )

    return map_texts(extract_batch, "string", html)


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the ``GOOD`` blocks in page order, whitespace-normalised and joined by blank lines."""
    blocks = split_blocks(html)
    zones = find_zones(blocks, rules)
    labels = [classify(block, rules, zone) for block, zone in zip(blocks, zones)]
    context_indices = [i for i, label in enumerate(labels) if label is not Label.INSERT]
    candidate_indices = [i for i in context_indices if labels[i] is not Label.BAD]
    if candidate_indices and Label.GOOD not in labels and Zone.ARTICLE not in zones:
        # Promote the longest candidate so a page of short blocks has a GOOD label to propagate.
        labels[max(candidate_indices, key=lambda i: len(blocks[i].text))] = Label.GOOD

    # Article boundaries count as GOOD neighbours, and page boundaries as BAD.
    final_labels = []
    for in_article, group in itertools.groupby(
        context_indices, lambda i: zones[i] is Zone.ARTICLE
    ):
        final_labels += resolve_labels_from_neighbours(
            [labels[i] for i in group], Label.GOOD if in_article else Label.BAD
        )
    return "\n\n".join(
        blocks[i].text
        for i, label in zip(context_indices, final_labels)
        if label is Label.GOOD
    )


def classify(block: Block, rules: BlockRules, zone: Zone = Zone.UNKNOWN) -> Label:
    """Assign a block its first-pass label.

    Inside the article, a higher link density is allowed, and a block without links, such as a
    formula or table row, needs a ``GOOD`` neighbour on only one side. Blocks outside the article
    are never labelled ``GOOD`` in this pass.
    """
    words = block.text.lower().split()
    element = block.place
    in_article = zone is Zone.ARTICLE
    is_short = len(block.text) < rules.short_below
    is_byline = in_article and is_short and element.in_header and not element.heading
    if zone is Zone.FURNITURE or is_byline:
        return Label.INSERT
    link_density = block.link_chars / sum(map(len, words))
    if link_density > (rules.max_links_in_article if in_article else rules.max_links):
        return Label.NEAR_GOOD if in_article and element.heading else Label.BAD
    if is_short or zone is Zone.OUTSIDE:
        return (
            Label.NEAR_GOOD
            if element.heading or (in_article and not link_density)
            else Label.SHORT
        )
    stop_word_density = sum(
        word.strip(PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if (
        stop_word_density >= rules.many_stop_words
        and len(block.text) >= rules.long_from
    ):
        return Label.GOOD
    if in_article or stop_word_density >= rules.few_stop_words:
        return Label.NEAR_GOOD
    return Label.BAD if link_density else Label.SHORT


def resolve_labels_from_neighbours(labels: list[Label], edge: Label) -> list[Label]:
    """Resolve labels to ``GOOD`` or ``BAD`` (second pass), using ``edge`` beyond either end.

    A ``NEAR_GOOD`` block needs a ``GOOD`` neighbour on one side. A ``SHORT`` block needs one on
    both sides, counting ``NEAR_GOOD`` blocks that have just been promoted.
    """
    for pending_label, quantifier in ((Label.NEAR_GOOD, any), (Label.SHORT, all)):
        prev_labels, next_labels = (
            _nearest_decided(labels, edge),
            _nearest_decided(labels[::-1], edge)[::-1],
        )
        labels = [
            (
                (
                    Label.GOOD
                    if quantifier(neighbour is Label.GOOD for neighbour in neighbours)
                    else Label.BAD
                )
                if label is pending_label
                else label
            )
            for label, *neighbours in zip(labels, prev_labels, next_labels)
        ]
    return labels


def find_zones(blocks: list[Block], rules: BlockRules) -> list[Zone]:
    """Return the zone of each block on a page."""
    wrappers = _find_content_wrappers(blocks)
    candidate_blocks = [block for block in blocks if block.place.suspect in wrappers]
    article_blocks = _find_article_blocks(
        candidate_blocks, rules
    ) or _find_titled_blocks(candidate_blocks, rules)
    default_zone = Zone.OUTSIDE if article_blocks else Zone.UNKNOWN
    zones = {
        block.number: default_zone
        for block in candidate_blocks
        if not block.place.in_header
    }
    zones |= {block.number: Zone.ARTICLE for block in article_blocks}
    return [zones.get(block.number, Zone.FURNITURE) for block in blocks]


def _nearest_decided(labels: list[Label], edge: Label) -> list[Label]:
    nearest = [edge]
    for label in labels[:-1]:
        nearest.append(label if label in (Label.GOOD, Label.BAD) else nearest[-1])
    return nearest


def _find_content_wrappers(blocks: list[Block]) -> set[Suspect | None]:
    """Return the suspected boilerplate elements that may actually wrap the main text.

    An element with a weak boilerplate signal qualifies if it contains a title, an article or most
    of the text. One with a strong signal needs both a title and most of the text.
    """
    text_lengths = Counter()
    with_title = set()
    with_article = set()
    for block in blocks:
        element = block.place
        text_lengths[element.suspect] += len(block.text) - block.link_chars
        if element.heading == "h1":
            with_title.add(element.suspect)
        if element.article and not (element.suspect and element.suspect.in_article):
            with_article.add(element.suspect)

    weak_suspects = {
        suspect for suspect in text_lengths if not (suspect and suspect.plainly)
    }
    containers = weak_suspects & (with_title | with_article)
    eligible = [
        suspect
        for suspect in text_lengths
        if suspect in weak_suspects or suspect in with_title
    ]
    largest = max(eligible, key=text_lengths.get, default=None)
    if text_lengths[largest] > WRAPPER_RATIO * sum(
        text_lengths[other] for other in containers | {None}
    ):
        containers.add(largest)
    wrappers = {None}
    for suspect in containers:
        while suspect not in wrappers:
            wrappers.add(suspect)
            suspect = suspect.outer
    return wrappers


def _find_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks of the longest ``<article>``, falling back to ``<main>`` if present."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.place.article] += len(block.text) - block.link_chars
    non_article_length = text_lengths.pop(0, 0)
    with_title = {
        block.place.article for block in blocks if block.place.heading == "h1"
    }
    largest = max(text_lengths, key=text_lengths.get, default=0)
    # Treat a small, untitled <article> as a teaser if there is much more text outside any article.
    if largest and (
        largest in with_title
        or 10 * text_lengths[largest] >= non_article_length - rules.long_from
    ):
        return [block for block in blocks if block.place.article == largest]
    return [
        block for block in blocks if block.place.in_main and not block.place.article
    ]


def _find_titled_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks of the first element that starts with a title and has enough of the prose.

    The candidate for each title is the smallest element enclosing both it and its body text.
    """
    labels = [classify(block, rules) for block in blocks]
    block_numbers = [block.number for block in blocks]
    cum_prose_chars = [0]
    cum_bad_blocks = [0]
    for block, label in zip(blocks, labels):
        is_prose = label in (Label.GOOD, Label.NEAR_GOOD) and not block.place.in_header
        cum_prose_chars.append(
            cum_prose_chars[-1]
            + len(block.text) * (is_prose and not block.place.heading)
        )
        cum_bad_blocks.append(cum_bad_blocks[-1] + (label is Label.BAD))

    span, body_block = slice(0), None
    for i, block in reversed([*enumerate(blocks)]):
        if body_block and block.place.heading in ("h1", "h2"):
            element = block.place
            while element.end_block <= body_block.number:
                element = element.outer
            start, end = (
                bisect_left(block_numbers, n)
                for n in (element.first_block, element.end_block)
            )
            min_prose_chars = rules.min_article_share * (
                cum_prose_chars[-1] - rules.long_from
            )
            is_nested = element.tag not in ("", "html", "body")
            if (
                is_nested
                and cum_bad_blocks[start] == cum_bad_blocks[i]
                and cum_prose_chars[end] - cum_prose_chars[start] >= min_prose_chars
            ):
                span = slice(start, end)
        if not block.place.in_header:
            # A title's body is the first long block before any BAD one, or else the first block.
            if labels[i] is Label.BAD:
                body_block = None
            elif not (
                body_block
                and len(block.text) < rules.short_below <= len(body_block.text)
            ):
                body_block = block
    return blocks[span]
