"""Parse an HTML page into a flat list of text blocks with structural features."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

# HTML tags grouped by how the parser handles them. All others are inline and don't end a block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section td".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr html legend li menu ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | PARAGRAPH_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Semantic tags and ARIA roles that mark boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords for class names and ids, in English, German, French and Spanish. A name matches only if it has no other
# words, so `has-sidebar` and `binary-search` are ignored.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright dialog disclaimer foot footer legal login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply search share side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget "
    "anzeige kommentar kommentare seitenleiste werbung commentaire commentaires partage pub publicite "
    "anuncio comentario comentarios compartir publicidad".split()
)
MAIN_CONTENT_WORDS = frozenset("article content entry main post story".split())
LAYOUT_WORDS = MAIN_CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box buttons container inner item left links list outer page panel posts "
    "reader right section site slot text top unit user wrap wrapper".split()
)
NAMING_ATTRIBUTES = ("class", "id", "itemprop")

NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
TITLE_FACTOR = 4.0
PAGE_FACTOR = 0.25
NAMED_FACTOR = 0.5

# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
COMMENT_PATTERN = re.compile("<!--(?:-?>|.*?--!?>|.*)", re.DOTALL)
MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")

BLOCKS_TYPE = (
    "array<struct<text: string, words: int, link_density: double, "
    "heading: int, in_main: boolean, in_furniture: boolean, in_form: boolean, in_core: boolean, in_named: boolean>>"
)


class Block(NamedTuple):
    """A text block and its features. `heading` is the heading level, or 0 for other text.

    `in_main`, `in_furniture` (boilerplate) and `in_form` come from the enclosing markup. `in_core` marks blocks in the
    core, the element with the highest prose score. `in_named` is the weaker signal that an ancestor has a boilerplate
    class name or id such as `sidebar`; ancestors that contain the title or the core are ignored.
    """

    text: str
    words: int
    link_density: float
    heading: int
    in_main: bool
    in_furniture: bool
    in_form: bool
    in_core: bool = False
    in_named: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with character references decoded and whitespace collapsed.

    Malformed markup is accepted. As in a browser, an unterminated tag or comment consumes the rest of the page, and a
    reference outside the Unicode range decodes to U+FFFD.
    """
    parser = _BlockParser()
    parser.feed(DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html))
    parser.close()
    n_blocks = len(parser.blocks)
    boilerplate_mask = _coverage_mask(parser.named_parts, n_blocks)
    scores = (
        (
            (
                score * NAMED_FACTOR
                if boilerplate_mask[span[0]] and boilerplate_mask[span[-1]]
                else score
            ),
            span,
        )
        for score, span, is_aside in parser.rated
        if not (is_aside and parser.has_plain_article)
    )
    _, core = max(scores, key=itemgetter(0), default=(0, range(0)))
    non_core_spans = (
        span
        for span in parser.named_parts
        if not (core and core[0] in span and core[-1] in span)
    )
    boilerplate_mask = _coverage_mask(non_core_spans, n_blocks)
    return [
        block._replace(in_core=i in core, in_named=boilerplate_mask[i])
        for i, block in enumerate(parser.blocks)
    ]


def _coverage_mask(spans: Iterable[range], size: int) -> list[bool]:
    deltas = [0] * (size + 1)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas)]


@dataclass(slots=True)
class _Element:
    """Parser state for an open element.

    `block_tag` is the innermost block-level tag. Tags inside a `sealed` element cannot end the enclosing block.
    """

    tag: str
    block_tag: str = "body"
    first_block: int = 0
    sealed: bool = False
    unseen: bool = False
    link: bool = False
    heading: int = 0
    article: bool = False
    main: bool = False
    furniture: bool = False
    form: bool = False
    named: bool = False
    within_named: bool = False
    holds_main: bool = False
    titled: bool = False
    prose: float = 0.0

    def child(self, tag: str, attributes: dict[str, str | None]) -> "_Element":
        names = (
            _tokenize_attribute_names(attributes)
            if tag in BLOCK_TAGS and tag not in ("html", "body")
            else []
        )
        is_main_landmark = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = (
            tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES
        )
        has_boilerplate_name = any(
            words & BOILERPLATE_WORDS and words - BOILERPLATE_WORDS <= LAYOUT_WORDS
            for words in names
        )
        has_main_hint = tag == "article" or any(
            words & MAIN_CONTENT_WORDS and words <= LAYOUT_WORDS for words in names
        )
        is_main = is_main_landmark or has_main_hint and not is_boilerplate
        is_page_header = tag == "header" and not (self.main or is_main)
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        return _Element(
            tag,
            block_tag=tag if tag in BLOCK_TAGS else self.block_tag,
            sealed=self.sealed or tag in NON_CONTENT_TAGS,
            unseen=self.unseen or tag in NON_CONTENT_TAGS or is_hidden,
            link=self.link or tag == "a" and "href" in attributes,
            heading=int(tag[1]) if tag in HEADING_TAGS else self.heading,
            article=self.article or tag == "article",
            main=self.main or is_main,
            furniture=not is_main_landmark
            and (self.furniture or is_boilerplate or is_page_header),
            form=not is_main and (self.form or tag == "form"),
            named=has_boilerplate_name,
            within_named=self.within_named or has_boilerplate_name,
            holds_main=is_main_landmark or tag == "h1",
        )


def _tokenize_attribute_names(attributes: dict[str, str | None]) -> list[set[str]]:
    """Split each class name, id and itemprop value into a set of lowercase words."""
    names = " ".join(filter(None, map(attributes.get, NAMING_ATTRIBUTES)))
    return [
        set(map(str.lower, NAME_WORD_PATTERN.findall(name))) for name in names.split()
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.rated: list[tuple[float, range, bool]] = []
        self.has_plain_article = False
        self.named_parts: list[range] = []
        self.path = [_Element("body")]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_words = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if not self.path[-1].sealed:
            self._end_what_cannot_hold(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            element = self.path[-1].child(tag, dict(attributes))
            if not element.sealed and element.furniture != self.path[-1].furniture:
                self._end_block()
            element.first_block = len(self.blocks)
            self.path.append(element)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        self._close(tag)
        if tag in BLOCK_TAGS and not self.path[-1].sealed:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.path[-1].unseen:
            self.pieces.append(data)
            if self.path[-1].link:
                self.link_words += len(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Some Python versions raise an error at `<![`, which browsers treat as a comment.
        return self.parse_bogus_comment(start, report)

    def parse_comment(self, start: int, report: int = 1) -> int:
        return COMMENT_PATTERN.match(self.rawdata, start).end()

    def close(self) -> None:
        # Some Python versions would reparse an unterminated tag from each later `<`, which takes quadratic time.
        if not MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        while len(self.path) > 1:
            self._leave()
        self._end_block()
        self._rate(self.path[0])

    def _end_what_cannot_hold(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if (
            tag == "a"
            or tag in IMPLICITLY_CLOSED_TAGS
            and self.path[-1].block_tag == tag
        ):
            self._close(tag)

    def _close(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass

    def _leave(self) -> str:
        """Close the innermost element and add its prose score to its parent, unless it is standalone content."""
        parent, element = self.path[-2:]
        if not element.sealed and (
            element.tag in BLOCK_TAGS or element.furniture != parent.furniture
        ):
            self._end_block()
        self.path.pop()
        self.open_tags[element.tag] -= 1
        if element.tag in CONTAINER_TAGS:
            self._rate(element)
        part_of_parent = (
            element.tag not in CONTAINER_TAGS
            or element.tag == "section"
            or parent.article
        )
        parent.holds_main |= element.holds_main
        if element.named and not element.holds_main:
            self.named_parts.append(range(element.first_block, len(self.blocks)))
        elif part_of_parent or len(self.blocks) - element.first_block < 2:
            parent.prose += element.prose
            parent.titled |= element.titled or element.tag == "h1" and element.prose > 0
        return element.tag

    def _rate(self, element: _Element) -> None:
        """Score an element as a core candidate, boosting it if it contains the title and penalizing the page body."""
        score = (
            element.prose
            * (TITLE_FACTOR if element.titled else 1)
            * (PAGE_FACTOR if element.tag == "body" else 1)
        )
        if score > 0 and element.first_block < len(self.blocks):
            # Such an element cannot be the core if the page has an article outside all boilerplate-named elements.
            is_aside = element.within_named and not (
                element.article or element.holds_main
            )
            self.rated.append(
                (score, range(element.first_block, len(self.blocks)), is_aside)
            )
        self.has_plain_article |= element.tag == "article" and not element.within_named

    def _end_block(self) -> None:
        if words := "".join(self.pieces).split():
            element = self.path[-1]
            link_density = min(self.link_words / len(words), 1.0)
            flags = (
                element.heading,
                element.main and not element.furniture,
                element.furniture,
                element.form,
            )
            self.blocks.append(Block(" ".join(words), len(words), link_density, *flags))
            if not element.furniture:
                element.prose += len(words) * (1 - link_density)
        self.pieces, self.link_words = [], 0
