"""Segmentation of HTML pages into text blocks annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is excluded from the page text.
NON_CONTENT_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo replies reply share sidebar social sponsor sponsored".split()
)
# Boilerplate words that are a strong signal even as the prefix of a longer name.
BOILERPLATE_PREFIX_PATTERN = re.compile(
    r"(?:ads?|advert\w*|comments?|cookies?|newsletter|repl(?:y|ies))[-_]"
)
RELATED_PAGES_PATTERN = re.compile(
    r"related(?:[-_](?:articles|content|links|posts|stories))?"
)
# Classes that describe a layout or topic rather than the element itself.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
# Classes that identify the article, regardless of any layout classes on the same element.
ARTICLE_CLASSES = frozenset(
    "article content entry entry-content post post-content story".split()
)
# Elements that are implicitly closed by another start tag of the same type.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())


@dataclass(eq=False)
class Suspect:
    """An element suspected of being boilerplate.

    ``plainly`` indicates a strong signal; weak signals can also appear on content wrappers.
    """

    plainly: bool
    in_article: bool
    outer: "Suspect | None"


@dataclass(eq=False)
class Place:
    """An HTML element, with its own and inherited markup context and the blocks it spans."""

    tag: str = ""
    unshown: bool = False
    suspect: Suspect | None = None
    in_header: bool = False
    in_link: bool = False
    heading: str = ""
    in_main: bool = False
    article: int = 0
    outer: "Place | None" = field(default=None, repr=False)
    first_block: int = 0
    end_block: float = float("inf")


@dataclass
class Block:
    """The text between two block boundaries."""

    number: int
    place: Place
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def split_blocks(html: str) -> list[Block]:
    """Split a page into non-empty text blocks, decoding HTML character references."""
    parser = _BlockParser()
    # Strip marked sections: HTMLParser fails on unknown ones, whereas browsers skip them.
    parser.feed(re.sub(r"<!\[[^<>]*>?", "", html))
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    return parser.blocks


class _BlockParser(HTMLParser):
    """Parser that splits HTML into blocks. An end tag also closes any unclosed descendants."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._places = [Place()]
        self._open = Counter()
        self._articles = 0
        self._in_block = False
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._in_block = False
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in BLOCK_TAGS and self._open["p"]:
            self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._places[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._places.append(self._enter(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._in_block = False
        while self._open[tag]:
            element = self._places.pop()
            element.end_block = len(self.blocks)
            self._open[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data):
        element = self._places[-1]
        is_blank = not data.strip()
        if element.unshown or (is_blank and not self._in_block):
            return
        if not self._in_block or (
            element.suspect is not self.blocks[-1].place.suspect and not is_blank
        ):
            self.blocks.append(Block(len(self.blocks), element))
            self._in_block = True
        self.blocks[-1].parts.append(data)
        self._after_break &= is_blank
        if element.in_link:
            self.blocks[-1].link_chars += sum(map(len, data.split()))

    def _enter(self, tag: str, attrs: dict) -> Place:
        parent = self._places[-1]
        words_by_name = (
            _tokenize_attributes(attrs)
            if attrs and tag not in ("html", "body", "main")
            else {}
        )
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        has_strong_signal = tag in BOILERPLATE_TAGS or any(
            words <= BOILERPLATE_WORDS
            or BOILERPLATE_PREFIX_PATTERN.match(name)
            or RELATED_PAGES_PATTERN.fullmatch(name)
            for name, words in words_by_name.items()
        )
        words = set().union(*words_by_name.values())
        is_suspect = (
            has_strong_signal
            or tag == "form"
            or not words.isdisjoint(BOILERPLATE_WORDS)
        )
        has_strong_signal = has_strong_signal or bool(
            parent.suspect and parent.suspect.plainly
        )
        self._articles += tag == "article"
        return Place(
            tag,
            # Skip inline boilerplate without splitting the surrounding block.
            parent.unshown
            or is_hidden
            or tag in NON_CONTENT_TAGS
            or (is_suspect and self._in_block),
            (
                Suspect(has_strong_signal, bool(parent.article), parent.suspect)
                if is_suspect
                else parent.suspect
            ),
            parent.in_header or tag == "header" or "header" in words,
            parent.in_link or (tag == "a" and "href" in attrs),
            tag if tag in HEADINGS else parent.heading,
            parent.in_main or tag == "main" or attrs.get("role") == "main",
            parent.article or (self._articles if tag == "article" else 0),
            parent,
            len(self.blocks),
        )


def _tokenize_attributes(attrs: dict) -> dict[str, set[str]]:
    """Map each class, id and role that identifies the element to its component words."""
    text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    text = DESCRIPTIVE_CLASS_PATTERN.sub(
        "", re.sub("(?<=[a-z])(?=[A-Z])", "-", text).lower()
    )
    words_by_name = {
        name: words
        for name in text.split()
        if (words := set(re.findall("[a-z]+", name)))
    }
    if ARTICLE_CLASSES.isdisjoint(words_by_name):
        return words_by_name
    return {name: words for name, words in words_by_name.items() if len(words) == 1}
