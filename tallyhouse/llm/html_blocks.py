"""Split a page's visible text into blocks, excluding boilerplate that can be identified from its markup."""

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Set
from html.parser import HTMLParser
from itertools import chain, takewhile
from typing import NamedTuple

# HTML tag categories: void (no content), inline (no line break) and boilerplate (never main text).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q s samp script
    small span strike strong style sub sup svg time tt u var wbr""".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template
    textarea title video""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Some frameworks wrap the entire page in a single form.
_NON_WRAPPER_TAGS = _BOILERPLATE_TAGS - {"form"}

# Elements whose end tag may be omitted before a sibling with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe""".split()
)

# Words that only describe position or layout. A name with a word in neither list, such as related-work or
# has-sidebar, does not indicate boilerplate; those elements are left to host-level repeat detection.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container content form global icons inner item items left link
    links list main media page panel post posts primary reader right secondary section side site slot top unit user
    widget wrap wrapper""".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_UNMARKED, _MAIN, _ARTICLE = range(3)

# Longer than a byline, a notice or a form's labels.
_MIN_CONTENT_CHARS = 140

_Position = tuple[int, int]
"""The line and column of a start tag."""


class Block(NamedTuple):
    """A run of text between two line breaks in the page layout.

    ``slot`` is a hash of the block's tag and class path, which is shared by pages with the same template. ``depth`` is
    its nesting depth, and ``shared_depth`` is the number of ancestors it shares with the previous block.
    """

    text: str
    slot: int
    depth: int
    shared_depth: int
    in_article: bool
    is_headline: bool


class _Element(NamedTuple):
    tag: str = ""
    slot: int = 0
    zone: int = _UNMARKED
    article: int = 0
    is_furniture: bool = False
    in_paragraph: bool = False
    in_header: bool = False
    in_link: bool = False
    heading: str = ""
    position: _Position = (0, 0)


def _is_boilerplate_name(name: str) -> bool:
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    } - _LAYOUT_WORDS
    return bool(words) and words <= _BOILERPLATE_WORDS


def _has_boilerplate_attributes(
    tag: str, attributes: dict[str, str], in_code: bool
) -> bool:
    if tag in _BOILERPLATE_TAGS or not attributes or tag in ("html", "body"):
        return tag in _BOILERPLATE_TAGS
    names = f"{attributes.get('class', '')} {attributes.get('id', '') * (tag not in _HEADING_TAGS)}"
    return (
        "hidden" in attributes
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        or (not in_code and any(map(_is_boilerplate_name, names.split())))
    )


class _BlockParser(HTMLParser):
    """Collect text ``blocks``, tracking the ancestors of the first excluded headline and the longest excluded text.

    Elements at the positions in ``wrappers`` are not classified as boilerplate by their own tag or attributes.
    """

    def __init__(self, wrappers: Set[_Position]):
        super().__init__()
        self.blocks: list[tuple[Block, _Element]] = []
        self.around_hidden_headline: Set[_Position] = frozenset()
        self.around_hidden_text: Set[_Position] = frozenset()
        self._hidden_length = 0
        self._wrappers = wrappers
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._holder = None
        self._shallowest = 0

    def _opens_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        in_code = bool(self._open_tags["pre"] or self._open_tags["code"])
        return (
            _has_boilerplate_attributes(tag, attributes, in_code)
            and self.getpos() not in self._wrappers
        )

    def _possible_wrappers(self) -> Set[_Position]:
        """Return the positions of the open elements, or an empty set if any of them is definitely boilerplate."""
        is_definite_boilerplate = any(
            self._open_tags[tag] for tag in _NON_WRAPPER_TAGS & self._open_tags.keys()
        )
        return (
            frozenset()
            if is_definite_boilerplate
            else {ancestor.position for ancestor in self._open}
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS and self._open[-1].in_paragraph:
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_main = tag == "main" or attributes.get("role") == "main"
        # Treat nested articles as comments. The main element is never boilerplate, even in a wrapper such as a form.
        is_comment = tag == "article" and parent.zone == _ARTICLE
        is_boilerplate = not is_main and (
            parent.is_furniture or is_comment or self._opens_furniture(tag, attributes)
        )
        if tag == "h1" and parent.is_furniture and not self.around_hidden_headline:
            self.around_hidden_headline = self._possible_wrappers()
        # A heading in a header followed by navigation is the site name, so drop it.
        while (
            tag == "nav"
            and self.blocks
            and self.blocks[-1][1].in_header
            and not self.blocks[-1][1].zone
        ):
            self.blocks.pop()
        path_segment = (
            ""
            if tag in _INLINE_TAGS
            else re.sub(r"\d+", "", attributes.get("class", "")) + f"<{tag}>"
        )
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                zlib.crc32(path_segment.encode(), parent.slot),
                _ARTICLE if tag == "article" else max(parent.zone, _MAIN * is_main),
                len(self.blocks) if tag == "article" else parent.article,
                is_boilerplate,
                tag == "p" or (parent.in_paragraph and not is_boilerplate),
                parent.in_header or tag == "header",
                parent.in_link or (tag == "a" and "href" in attributes),
                tag if tag in _HEADING_TAGS else parent.heading,
                self.getpos(),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        target_open_count = self._open_tags[tag] - 1
        while 0 <= target_open_count < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1
        self._shallowest = min(self._shallowest, len(self._open))

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if (
            element.is_furniture
            and len(data.strip()) > self._hidden_length
            and (wrappers := self._possible_wrappers())
        ):
            self.around_hidden_text, self._hidden_length = wrappers, len(data.strip())
        if element.is_furniture or (
            element.in_header and not (element.heading or element.zone)
        ):
            return
        if self._holder is None and data.strip():
            self._holder, self._shallowest = (
                element,
                len(self._open),
                self._shallowest,
            ), len(self._open)
        self._pieces.append(data)
        self._linked += len(data.strip()) * element.in_link

    def end_block(self) -> None:
        if self._holder:
            (element, depth, shared_depth), text = self._holder, " ".join(
                "".join(self._pieces).split()
            )
            in_article = element.zone == _ARTICLE
            is_headline = element.heading == "h1"
            if in_article or is_headline or 3 * self._linked < 2 * len(text):
                self.blocks.append(
                    (
                        Block(
                            text,
                            element.slot,
                            depth,
                            shared_depth,
                            in_article,
                            is_headline,
                        ),
                        element,
                    )
                )
            else:
                self._shallowest = min(self._shallowest, shared_depth)
        self._pieces, self._linked, self._holder = [], 0, None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(i, report)


def _total_text_length(found: Iterable[tuple[Block, _Element]]) -> int:
    return sum(len(block.text) for block, _ in found)


def _select_main_content(
    found: list[tuple[Block, _Element]],
) -> list[tuple[Block, _Element]]:
    """Select either a page's articles or the surrounding text as its main content.

    When the surrounding text is the main content, the articles are treated as teasers or comments.
    """
    articles = defaultdict(list)
    for block, element in found:
        if block.in_article:
            articles[element.article].append((block, element))
    if articles_with_headline := [
        article
        for article in articles.values()
        if any(block.is_headline for block, _ in article)
    ]:
        return list(chain.from_iterable(articles_with_headline))

    zone = max(
        (element.zone for block, element in found if not block.in_article),
        default=_UNMARKED,
    )
    headlines = [(block, element) for block, element in found if block.is_headline]
    headline = max(reversed(headlines), key=lambda entry: entry[1].zone, default=None)
    surrounding_blocks = [
        entry for entry in found if entry[1].zone == zone or entry == headline
    ]
    after_headline = found[found.index(headline) + 1 :] if headline else []
    headline_has_body = (
        _total_text_length(
            takewhile(lambda entry: not entry[0].in_article, after_headline)
        )
        >= _MIN_CONTENT_CHARS
    )
    if headline_has_body or _total_text_length(surrounding_blocks) >= max(
        map(_total_text_length, articles.values()), default=0
    ):
        return surrounding_blocks
    return [entry for entry in found if entry[0].in_article or entry == headline]


def _parse_html(html: str, wrappers: Set[_Position] = frozenset()) -> _BlockParser:
    parser = _BlockParser(wrappers)
    # Truncate long numeric character references, since Python rejects integer strings with thousands of digits.
    # Any reference outside the Unicode range decodes to U+FFFD anyway.
    parser.feed(re.sub(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser


def extract_blocks(html: str) -> list[Block]:
    """Return candidate main-text blocks, with character references decoded and whitespace collapsed.

    ``article`` elements with a headline take priority. If there are none, return the headline and either the articles
    or the surrounding text (limited to ``main``, if present). The surrounding text is used if it is longer than any
    article, or if more than a few lines of it follow the headline. Outside articles, blocks that are mostly links are
    dropped as navigation.

    A page-wide form or a class such as ``content-sidebar-wrap`` can be misclassified as boilerplate. Such a wrapper is
    retained if it contains the page's only headline and more text than is extracted without it, or if it contains the
    only text long enough to be main content.
    """
    parser = _parse_html(html)
    content = _select_main_content(parser.blocks)
    if not any(block.is_headline for block, _ in content):
        if parser.around_hidden_headline:
            unwrapped = _select_main_content(
                _parse_html(html, parser.around_hidden_headline).blocks
            )
            body = [
                entry
                for entry in unwrapped
                if entry[0].in_article or not entry[0].is_headline
            ]
            content = (
                unwrapped
                if _total_text_length(body) > _total_text_length(content)
                else content
            )
        elif (
            parser.around_hidden_text
            and _total_text_length(content) < _MIN_CONTENT_CHARS
        ):
            unwrapped = _select_main_content(
                _parse_html(html, parser.around_hidden_text).blocks
            )
            has_semantic_markup = any(element.zone for _, element in content)
            content = (
                unwrapped
                if _total_text_length(unwrapped)
                >= _MIN_CONTENT_CHARS + _total_text_length(content)
                and not has_semantic_markup
                else content
            )
    return [block for block, _ in content]
