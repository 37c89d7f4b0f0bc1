"""A lenient parser that splits HTML into a sequence of text blocks and the tags between them."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

FURNITURE = "furniture"
DOUBTFUL = "doubtful"
ARTICLE = "article"
MAIN = "main"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names that only describe a page or an article, such as "has-sidebar" and "entry-header".
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"""\b(?:has|with|no|tag|category)[-_]\S+ | \b(?:post|entry|article|story)[-_]+header\b
    | \b(?:comments|share|sharing|ads)[-_](?:open|closed|enabled|disabled)\b
    | \bcontent[-_]sidebar[-_]wrap\b""",
    re.VERBOSE,
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tags grouped by their function in body text. All other tags are containers.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    nobr path picture q rt ruby s samp small source span strike strong sub sup svg time tt u var
    wbr""".split()
)
_PARAGRAPH_TAGS = frozenset(
    """p br hr h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption caption table
    thead tbody tfoot tr th td""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd td th option".split())

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """alert announcement aside banner branding breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer
    gdpr header login logo masthead menu menubar modal nav navbar navigation newsletter notice
    notification overlay pager pagination popup promo rail recommended related replies reply
    responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar trending
    widget""".split()
)
# Boilerplate keywords that are also everyday words, as in "side-effects" and "related-work".
_AMBIGUOUS_NAMES = frozenset(
    """advertising announcement branding complementary consent copyright dialog discussion foot rail
    recommended related responses share sharing side social""".split()
)
# Keywords that only describe an element's position or structure.
_LAYOUT_NAMES = frozenset(
    """area articles bar block bottom box btn buttons card col column container content icons inline
    inner item items left links list main news page pane panel post posts right section site stories
    text this thread tools top wrap wrapper""".split()
)
# An ambiguous element is content if it has a heading or this many words, and no menu or form.
_MIN_SECTION_WORDS = 20
# Common prefixes and suffixes of boilerplate keywords, as in "sitefooter" and "commentlist".
_AFFIX_PATTERN = re.compile(
    r"^(?:site|page|main|top|bottom|left|right|sub|user)"
    r"|(?:area|bar|block|box|form|links|list|slot|unit|wrap|wrapper)$"
)

# Comment section headings and advert labels in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|kommentare|commentaires|comentarios)[\d (:)]*"
    r"|\d+ (?:responses|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABELS = frozenset("advertisement anzeige werbung publicité publicidad".split())


@dataclass(eq=False)
class Element:
    """A block-level element. Its ``role``, if any, is inferred from its tag and attributes."""

    tag: str
    attributes: str
    role: str | None
    parent: Element | None
    is_paragraph: bool = False
    in_furniture: bool = False
    last_child: Element | None = None
    number: int = 0


@dataclass
class Block:
    """Text between block-level tags. ``gap`` holds one element per tag since the previous block."""

    text: str = ""
    n_words: int = 0
    n_inline_tags: int = 0
    n_links: int = 0
    mostly_links: bool = False
    element: Element | None = None
    gap: list[Element] = field(default_factory=list)


@dataclass(frozen=True)
class Page:
    """A parsed page: its non-empty text blocks and all block-level elements, in document order."""

    blocks: list[Block]
    elements: list[Element]

    @classmethod
    def read(cls, markup: str) -> Page:
        """Parse HTML, accepting any input. Unclosed elements end with their parent or the page."""
        parser, position = _PageParser(), 0
        for match in _MARKUP_PATTERN.finditer(markup):
            parser.text(markup[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                parser.close(tag.lower())
            elif tag:
                parser.open(tag.lower(), attributes)
        parser.text(markup[position:])
        parser.end_block()
        page = cls(parser.blocks, parser.elements)
        page._admit_page_form()
        page._admit_story_headers()
        page._admit_sections()
        page._claim_comments()
        page._settle_furniture()
        return page

    def words_within(self, blocks: Iterable[Block]) -> Counter:
        """Count the words of ``blocks`` in each element's subtree. Key ``None`` holds the total."""
        counts = Counter()
        for block in blocks:
            counts[block.element] += block.n_words
        for element in reversed(self.elements):
            if element in counts:
                counts[element.parent] += counts[element]
        return counts

    def _admit_page_form(self) -> None:
        """Treat a form as content if it wraps the whole page, menus included, as on some sites."""
        if any(block.mostly_links for block in self.blocks):
            word_counts = self.words_within(self.blocks)
            for element in self.elements:
                if element.tag == "form" and word_counts[element] == word_counts[None]:
                    element.role = None

    def _admit_story_headers(self) -> None:
        """Treat a header with a title as content if it is in an article or beside paragraphs."""
        title_word_counts = self.words_within(self._blocks_in("h1", "h2"))
        paragraph_parents = {block.element.parent for block in self._blocks_in("p")}
        for header in (
            element
            for element in title_word_counts
            if element and element.tag == "header"
        ):
            parent = header.parent
            if parent.role == ARTICLE or (
                parent in paragraph_parents and parent.tag in ("div", "section")
            ):
                header.role = None

    def _admit_sections(self) -> None:
        """Classify elements by content if their name is ambiguous or their id repeats a heading."""
        for heading in self._blocks_in(*HEADINGS[1:]):
            for element in heading.element, heading.element.parent:
                if element.role == FURNITURE and _has_heading_anchor_id(
                    element, heading
                ):
                    element.role = DOUBTFUL
        ambiguous_elements = [
            element for element in self.elements if element.role == DOUBTFUL
        ]
        if not ambiguous_elements:
            return
        word_counts, heading_word_counts = map(
            self.words_within, (self.blocks, self._blocks_in(*HEADINGS))
        )
        form_blocks = [
            Block(element=element) for element in self.elements if element.tag == "form"
        ]
        interactive_elements = self.words_within(
            [*form_blocks, *[block for block in self.blocks if block.mostly_links]]
        )
        for element in ambiguous_elements:
            is_prose = (
                element in heading_word_counts
                or word_counts[element] >= _MIN_SECTION_WORDS
            )
            element.role = (
                None if is_prose and element not in interactive_elements else FURNITURE
            )

    def _claim_comments(self) -> None:
        """Mark reader comment sections as boilerplate.

        A section covers a comments heading and its siblings, up to the next heading of the same or
        a higher level. It could also be an article section about comments, so it is kept if the
        heading is a single word, none of the containers or lists that posts would need follow it,
        and it either contains code or is not the last section.
        """
        for heading in self._blocks_in(*HEADINGS[1:]):
            if not _COMMENTS_HEADING_PATTERN.fullmatch(heading.text):
                continue
            start, section_elements, has_next_section = (
                heading.element,
                [heading.element],
                False,
            )
            scope = start.parent.parent or start.parent
            for index in range(start.number + 1, len(self.elements)):
                element = self.elements[index]
                if element.parent.number < scope.number:
                    break
                is_peer = start.parent.parent in (element.parent.parent, element.parent)
                if element.tag in HEADINGS and element.tag <= start.tag and is_peer:
                    has_same_parent_tag = element.parent.tag == start.parent.tag
                    has_next_section = (
                        has_same_parent_tag and element.parent.role != FURNITURE
                    )
                    break
                if element.parent is start.parent:
                    section_elements.append(element)
            tags = {element.tag for element in section_elements}
            is_plain_section = heading.text.isalpha() and tags <= _PARAGRAPH_TAGS - {
                "ol",
                "ul",
                "blockquote",
            }
            if not (is_plain_section and (has_next_section or "pre" in tags)):
                for element in section_elements:
                    element.role = FURNITURE

    def _blocks_in(self, *tags: str) -> list[Block]:
        return [block for block in self.blocks if block.element.tag in tags]

    def _settle_furniture(self) -> None:
        """Set ``in_furniture`` on boilerplate elements and their descendants.

        An element is exempt if it wraps the main element, an article's headline, or a headline
        together with most of the page's words.
        """
        word_counts = self.words_within(
            block for block in self.blocks if not block.mostly_links
        )
        h1_word_counts = self.words_within(self._blocks_in("h1"))
        exempt = set()
        for element in filter(h1_word_counts.get, self.elements):
            if element.role in (ARTICLE, MAIN) or element.parent in exempt:
                exempt.add(element)
        for element in reversed(self.elements):
            is_dominant = (
                element in h1_word_counts
                and 2 * word_counts[element] > word_counts[None]
            )
            if (
                element in exempt
                or element.role == MAIN
                or (is_dominant and element.tag != "header")
            ):
                exempt.update((element, element.parent))
        for element in self.elements[1:]:
            is_boilerplate = element.role == FURNITURE and element not in exempt
            element.in_furniture = is_boilerplate or element.parent.in_furniture


@dataclass(frozen=True)
class _OpenTag:
    """An open tag, its own or enclosing block-level element, and whether its text is suppressed."""

    tag: str
    element: Element
    silent: bool = False


class _PageParser:
    def __init__(self):
        self.blocks = []
        self.elements = [Element("", "", None, None)]
        self._stack = [_OpenTag("", self.elements[0])]
        self._n_open = Counter()
        self._block = Block()
        self._parts = []
        self._linked = []

    def text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if raw_text and not top.silent:
            self._parts.append(html.unescape(raw_text))
            self._block.element = top.element
            if self._n_open["a"] and top.element.tag != "h1":
                self._linked.append(self._parts[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a" and "href" not in attributes.lower():
            return
        role = _infer_role(tag, _parse_attributes(attributes))
        top = self._stack[-1]
        if tag in _INLINE_TAGS:
            self._block.n_inline_tags += 1
            self._block.n_links += tag == "a"
            open_tag = _OpenTag(tag, top.element, top.silent or role == FURNITURE)
        elif top.silent:
            open_tag = _OpenTag(tag, top.element, True)
        else:
            open_tag = _OpenTag(tag, self._new_element(tag, attributes, role))
        if tag not in _VOID_TAGS and not f" {attributes}".endswith(('"/', "'/", " /")):
            self._stack.append(open_tag)
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS or self._stack[-1].silent:
            self._block.n_inline_tags += 1
        else:
            self.end_block()
        self._pop_to(tag)

    def end_block(self) -> None:
        block = self._block
        words = "".join(self._parts).split()
        is_advert_label = len(words) == 1 and words[0].lower() in _ADVERT_LABELS
        if words and not (is_advert_label and block.element.tag not in _PARAGRAPH_TAGS):
            block.text, block.n_words = " ".join(words), len(words)
            link_words = "".join(self._linked).split()
            block.mostly_links = 4 * len("".join(link_words)) > 3 * len("".join(words))
            self.blocks.append(block)
            self._block = Block()
        else:
            block.n_inline_tags = block.n_links = 0
        self._parts, self._linked = [], []

    def _new_element(self, tag: str, attributes: str, role: str | None) -> Element:
        self.end_block()
        enclosing_tag = self._stack[-1].element.tag
        if (enclosing_tag == "p" and tag != "br") or (
            enclosing_tag == tag and tag in _CLOSED_BY_SIBLING
        ):
            self._pop_to(enclosing_tag)
        element = Element(
            tag, attributes, role, self._stack[-1].element, tag in _PARAGRAPH_TAGS
        )
        element.number = len(self.elements)
        self.elements.append(element)
        self._block.gap.append(element)
        return element

    def _pop_to(self, tag: str) -> None:
        while self._n_open[tag]:
            popped = self._stack.pop()
            self._n_open[popped.tag] -= 1
            if popped.element is not self._stack[-1].element:
                self._end_element(popped.element)
            if popped.tag == tag:
                return

    def _end_element(self, element: Element) -> None:
        """Close an element. Adjacent text-only siblings with identical tags become paragraphs."""
        self.end_block()
        self._block.gap.append(element)
        prev_sibling, element.parent.last_child = element.parent.last_child, element
        if prev_sibling and not (prev_sibling.last_child or element.last_child):
            if (prev_sibling.tag, prev_sibling.attributes) == (
                element.tag,
                element.attributes,
            ):
                prev_sibling.is_paragraph = element.is_paragraph = True


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _split_name(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_PATTERN.findall(name)]


def _has_heading_anchor_id(element: Element, heading: Block) -> bool:
    """Return whether an article section is flagged only for an id generated from its heading."""
    ancestor = element.parent
    while ancestor and ancestor.role != ARTICLE:
        ancestor = ancestor.parent
    attrs = _parse_attributes(element.attributes)
    id_matches_heading = _split_name(attrs.pop("id", "")) == _split_name(heading.text)
    is_article_section = ancestor is not None and element.tag in ("section", *HEADINGS)
    return (
        is_article_section
        and id_matches_heading
        and _infer_role(element.tag, attrs) is None
    )


def _infer_role(tag: str, attrs: dict[str, str]) -> str | None:
    if tag in ("html", "body"):
        return None
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return FURNITURE
    if MAIN in (tag, attrs.get("role")):
        return MAIN
    is_ambiguous = False
    if attrs:
        names = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        # On an inline tag, a name like "comment" is more likely a style than boilerplate.
        keywords = _ADVERT_NAMES if tag in _INLINE_TAGS else _BOILERPLATE_NAMES
        for name in _DESCRIPTIVE_NAME_PATTERN.sub("", names).split():
            parts = set(_split_name(name))
            matches = {
                part
                for part in parts
                if part in keywords or _AFFIX_PATTERN.sub("", part) in keywords
            }
            if matches - _AMBIGUOUS_NAMES or (
                matches and parts - matches <= _LAYOUT_NAMES
            ):
                return FURNITURE
            is_ambiguous = is_ambiguous or bool(matches)
    if ARTICLE in (tag, attrs.get("role")) or attrs.get("itemprop") == "articleBody":
        return FURNITURE if is_ambiguous and "id" not in attrs else ARTICLE
    return DOUBTFUL if is_ambiguous else None
