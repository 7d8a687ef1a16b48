"""Split an HTML page into text blocks annotated with their markup context. Any string is accepted as input."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Tags that have no content or only affect formatting.
_IGNORED_TAGS = frozenset(
    """area b base big br col em embed font head hr i img input link meta param s small source strike strong sub sup
    track tt u wbr""".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe label legend noframes noscript object script select style svg template textarea title
    video""".split()
)
# Page layout elements. Lists, tables, quotations and sections only structure the text within one of these.
_CONTAINER_TAGS = frozenset("article body center div form main".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is detected by tag and by keywords in an element's class, id or role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header login masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination paywall popup promotion recommended related replies
    reply respond search share sharing side sidebar signup social sponsor subscribe toolbar topbar widget""".split()
)
# Words that only describe a component's part or position, as in "ad-slot" or "site-footer".
_LAYOUT_WORDS = frozenset(
    """area articles author bar block body bottom box button buttons col column container form global icons inline inner
    item items link links list main meta mobile page panel post posts primary reader secondary section site slot stories
    text thread top unit user wrap wrapper""".split()
)
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?"
)
# Class names that describe an element's state or topic rather than its role.
_DESCRIPTIVE_NAME = re.compile(
    r"^(?:category|tag|is)[-_]|(?:^|[-_])(?:has|no|with|without)[-_]"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the largest code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class ElementContext(NamedTuple):
    """Markup context of an element, including state inherited from ancestors. Element IDs start at 1; 0 means none."""

    tag: str = ""
    # Tag and nesting depth of the innermost block element.
    block: str = ""
    depth: int = 0
    # IDs of the innermost container and the one enclosing the block element. They differ only if it is a container.
    container: int = 0
    parent: int = 0
    # IDs of the outermost element marked as an article and of the innermost form.
    article: int = 0
    form: int = 0
    main: bool = False
    # Boilerplate by tag or full name match (furniture), or only by a partial match such as "related-work" (hinted).
    furniture: bool = False
    hinted: bool = False
    # Inside a header other than the page-level header.
    title_area: bool = False
    # Inside a link or an inline control.
    linked: bool = False
    unseen: bool = False


@dataclass(frozen=True)
class Block:
    """Text between block boundaries. ``shared_depth`` is the number of ancestors shared with the previous block."""

    text: str
    link_density: float
    setting: ElementContext
    shared_depth: int


def extract_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    segmenter = _Segmenter()
    segmenter.feed(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    segmenter.close()
    return segmenter.blocks


def _find_boilerplate_words(names: list[str]) -> tuple[set[str], set[str]]:
    """Return the boilerplate keywords in ``names``, split into full and partial matches.

    A name is a full match if it contains only boilerplate and layout words, ignoring short prefixes such as "js".
    """
    full_matches, partial_matches = set(), set()
    for name in names:
        words = {word.lower() for word in _NAME_WORDS.findall(name)}
        has_other_words = any(
            len(word) > 2 for word in words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        )
        (partial_matches if has_other_words else full_matches).update(
            words & _BOILERPLATE_WORDS
        )
    return full_matches, partial_matches


class _Segmenter(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._open_tags = Counter[str]()
        self._parts: list[str] = []
        self._link_chars = self._elements = self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_element("p")
        # A single <br> is whitespace; two in a row separate paragraphs.
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True
        while (
            self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            or self._open[-1].tag == tag == "p"
        ):
            self._end_element(self._open[-1].tag)
        if tag not in _IGNORED_TAGS:
            self._open.append(
                self._setting_in(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_element(
            self._open[-1].block if {tag, self._open[-1].block} <= HEADINGS else tag
        )

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.unseen:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            self._link_chars += sum(map(len, data.split())) if context.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Skip any "<![" section as browsers do; some Python versions raise an error instead.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._end_element(self._open[-1].tag)
        self._end_block()

    def _setting_in(self, tag: str, attributes: dict[str, str]) -> ElementContext:
        outer = self._open[-1]
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        names = [
            name
            for name in names
            if tag not in ("html", "body") and not _DESCRIPTIVE_NAME.search(name)
        ]
        full_matches, partial_matches = _find_boilerplate_words(names)
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        inner = outer._replace(
            tag=tag, unseen=outer.unseen or is_hidden or tag in _HIDDEN_TAGS
        )
        if tag not in _BLOCK_TAGS:
            is_heading_anchor = outer.block in HEADINGS and attributes.get(
                "href", ""
            ).startswith("#")
            is_link = tag == "a" and "href" in attributes and not is_heading_anchor
            is_control = bool(full_matches) and outer.block != "pre"
            is_advert = not full_matches.isdisjoint(_ADVERT_WORDS)
            return inner._replace(
                linked=outer.linked or is_link or is_control,
                unseen=inner.unseen or is_advert,
            )
        self._elements += 1
        container = self._elements if tag in _CONTAINER_TAGS else outer.container
        inner = inner._replace(
            block=tag,
            depth=len(self._open),
            container=container,
            parent=outer.container,
        )
        if tag == "main" or attributes.get("role") == "main":
            return inner._replace(main=True, furniture=False, hinted=False)
        if (full_matches or {tag}) == {"header"}:
            return inner._replace(
                furniture=outer.furniture or outer.block in ("", "html", "body"),
                title_area=True,
            )
        # Headings are exempt because their id repeats their text. Per the HTML standard, a nested article is related
        # content such as a comment.
        if (
            (full_matches and tag not in HEADINGS)
            or tag in _BOILERPLATE_TAGS
            or (tag == "article" and self._open_tags[tag])
        ):
            return inner._replace(furniture=True)
        if not outer.article and (
            tag == "article"
            or any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names)
        ):
            return inner._replace(article=self._elements, hinted=False)
        return inner._replace(
            hinted=outer.hinted or bool(partial_matches),
            form=self._elements if tag == "form" else outer.form,
        )

    def _end_element(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        initial_count = self._open_tags[tag]
        while initial_count and self._open_tags[tag] == initial_count:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open) - 1)

    def _end_block(self) -> None:
        context = self._open[-1]
        if context.unseen:
            return
        if words := "".join(self._parts).split():
            link_density = self._link_chars / sum(map(len, words))
            self.blocks.append(
                Block(" ".join(words), link_density, context, self._shared_depth)
            )
            self._shared_depth = context.depth
        self._parts, self._link_chars, self._after_break = [], 0, False
