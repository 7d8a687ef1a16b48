"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density. The second propagates
labels to undecided blocks from their nearest good or bad neighbours. Markup can exclude a block but never force its
inclusion: even inside an article, a block is kept only if one of the passes labels it good. Pages are processed
independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, compress

from pyspark.sql import DataFrame

from shelfspark.llm.batches import map_texts
from shelfspark.llm.html_blocks import HEADINGS, Block, ElementContext, extract_blocks

# The most common function words, by language code.
STOP_WORDS = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich
        im in ist mit nach nicht noch nur oder sich sie sind so um und von vor war werden wie wir wird zu zum zur
        über""",
    "en": """a about after all also an and are as at be been but by can for from had has have he her his if in into is
        it its more not of on one or our she so than that the their there they this to was we were when which who will
        with would you""",
    "es": """a al como con cuando de del el en entre es esta este fue ha la las le lo los más no o para pero por que
        se si sin sobre son su sus también un una y ya""",
    "fr": """au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas
        plus pour que qui sa se ses son sont sur un une vous à été""",
    "it": """a al alla anche che come con da dei del della di e gli ha i il in la le ma nel non per più si sono su un
        una è""",
    "nl": """aan als bij dat de die door een en er heeft het in is maar met naar niet om ook op te uit van voor was
        zijn""",
    "pt": "a ao as com como da das de do dos e em foi mais mas na no não o os ou para por que se seu sua um uma é",
}

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?。！？][\"'”’»)]*$")
_COPYRIGHT = re.compile(
    r"^(?:copyright )?(?:©|\(c\) \d{4})|^copyright \d{4}|© ?\d{4}", re.IGNORECASE
)
_NOTICE = re.compile(
    r"\b(?:we|site|website) uses? cookies\b|^\W*(?:ad|advert|advertisement|sponsored(?: \w+)?|anzeige|publicité)\W*$",
    re.IGNORECASE,
)
_COMMENTS_HEADING = re.compile(
    r"(?:(?:\d+|one|no|reader|user) )?(?:comments?|kommentare|commentaires|comentarios)\W*\d*\W*"
    r"|\d+ (?:responses?|replies)(?: to .*)?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_COMMENT_MARKER = re.compile(
    r"reply|\S+(?: \S+)? (?:says|wrote|commented):", re.IGNORECASE
)


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in characters; densities are fractions of a block's words or characters."""

    stop_words: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.22
    low_link_density: float = 0.25
    high_link_density: float = 0.7
    # An element marked as an article is accepted if it has the page's title or this fraction of its non-link text.
    article_share: float = 1 / 3
    # Without article markup, expand outwards from the title's element until it contains this many paragraphs.
    section_paragraphs: int = 3


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    # Looks like prose, but falls short of the thresholds for GOOD.
    LIKELY = auto()
    # Too short to classify, or neither prose nor navigation.
    DOUBTFUL = auto()
    # Excluded without affecting its neighbours' labels, e.g. an advert between paragraphs.
    SET_ASIDE = auto()


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with each page's main text, one block per line, without menus, notices, adverts, forms or comments.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup is parsed on a
    best-effort basis. A page that is null, empty or has no article yields an empty string. The row count is preserved,
    including for empty input. Long pages are not truncated and take a few times their size in memory.
    """

    def extract_batch(batch: Sequence[bytes]) -> dict[str, list[str]]:
        return {
            "text": [main_text(html.decode(errors="replace"), rules) for html in batch]
        }

    return pages.withColumn(
        text_column, map_texts(extract_batch, "text string", html_column)["text"]
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's ``GOOD`` blocks, one per line."""
    blocks = extract_blocks(html)
    labels = [
        _classify_block(block, rules) if eligible else Label.SET_ASIDE
        for block, eligible in zip(blocks, _eligibility_mask(blocks, rules))
    ]
    for i in [
        *_find_comment_blocks(blocks, labels),
        *_find_form_blocks(blocks, labels),
    ]:
        labels[i] = Label.SET_ASIDE
    if Label.GOOD not in labels:
        _promote_longest_block(blocks, labels, rules)
    for undecided in (Label.LIKELY, Label.DOUBTFUL):
        labels = _propagate_labels(blocks, labels, undecided)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label is Label.GOOD
    )


def _classify_block(block: Block, rules: BlockRules) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    text, context = block.text, block.setting
    if len(text) < rules.long_length and _NOTICE.search(text):
        return Label.SET_ASIDE
    if len(text) < rules.long_length and _COPYRIGHT.search(text):
        return Label.SET_ASIDE if context.block == "figcaption" else Label.BAD
    if _is_navigation(block, rules):
        # A menu marks the boundary of an article, but links inside an article do not.
        return Label.SET_ASIDE if context.article else Label.BAD
    if len(text) < rules.short_length:
        # For example, a date next to the title or a widget caption.
        is_metadata = (context.title_area and context.block not in HEADINGS) or (
            context.hinted and context.block == "div"
        )
        return (
            Label.SET_ASIDE
            if is_metadata and not _SENTENCE_END.search(text)
            else Label.DOUBTFUL
        )
    words = _WORD.findall(text.lower())
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if (
        block.link_density > rules.low_link_density
        or stop_density < rules.low_stop_density
    ):
        return Label.DOUBTFUL
    return (
        Label.GOOD
        if stop_density >= rules.high_stop_density and len(text) >= rules.long_length
        else Label.LIKELY
    )


def _is_navigation(block: Block, rules: BlockRules) -> bool:
    """Return whether a block is mostly links, excluding article titles and paragraphs that end like a sentence."""
    if block.link_density <= rules.high_link_density or (
        block.setting.article and block.setting.block == "h1"
    ):
        return False
    return not (block.setting.block == "p" and _SENTENCE_END.search(block.text))


def _promote_longest_block(
    blocks: Sequence[Block], labels: list[Label], rules: BlockRules
) -> None:
    """Relabel the best undecided block as ``GOOD``, in place, to seed label propagation.

    This is a fallback for pages with only short paragraphs, or in a language with no configured stop words.
    """
    candidates = [
        (
            label is Label.LIKELY,
            block.link_density <= rules.low_link_density,
            len(block.text),
            i,
        )
        for i, (block, label) in enumerate(zip(blocks, labels))
        if label in (Label.LIKELY, Label.DOUBTFUL)
    ]
    if candidates:
        labels[max(candidates)[-1]] = Label.GOOD


def _propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label], undecided: Label
) -> list[Label]:
    """Resolve blocks with the ``undecided`` label to ``GOOD`` or ``BAD`` based on their neighbours (second pass).

    A ``LIKELY`` block needs one good neighbour. A ``DOUBTFUL`` block needs two, or one that is structurally adjacent.
    For a heading, a good following neighbour is enough. The start and end of the page count as bad neighbours.
    """
    next_neighbours = list(_good_neighbours(reversed(blocks), reversed(labels)))[::-1]
    resolved = list(labels)
    for i, (block, before, after) in enumerate(
        zip(blocks, _good_neighbours(blocks, labels), next_neighbours)
    ):
        if labels[i] is undecided:
            supported = (
                undecided is Label.LIKELY
                or _is_structurally_adjacent(block.setting, neighbour)
                for neighbour in (before, after)
                if neighbour
            )
            enclosed = after and (before or block.setting.block in HEADINGS)
            resolved[i] = Label.GOOD if enclosed or any(supported) else Label.BAD
    return resolved


def _good_neighbours(
    blocks: Iterable[Block], labels: Iterable[Label]
) -> Iterator[ElementContext | None]:
    """For each block, yield the context of the nearest preceding decided block if it is ``GOOD``, otherwise None."""
    neighbour = None
    for block, label in zip(blocks, labels):
        yield neighbour
        if label in (Label.GOOD, Label.BAD):
            neighbour = block.setting if label is Label.GOOD else None


def _is_structurally_adjacent(context: ElementContext, other: ElementContext) -> bool:
    """Return whether a block is in another block's container, or is a sibling with the same tag.

    Within one article, a paragraph at the same depth also counts, as does a separately wrapped table, list or listing.
    """
    if context.container in (other.container, other.parent) or (
        context.block,
        context.parent,
    ) == (other.block, other.parent):
        return True
    is_compatible = context.block not in ("p", "div") or (
        context.block,
        context.depth,
    ) == (other.block, other.depth)
    return context.article == other.article != 0 and is_compatible


def _find_comment_blocks(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> Iterator[int]:
    """Yield the indices of user comments after the first prose block that the markup does not identify.

    They are detected by a comments heading or by a marker such as "Reply".
    """
    start = (
        next(
            (
                i
                for i, label in enumerate(labels)
                if label in (Label.GOOD, Label.LIKELY)
            ),
            len(blocks),
        )
        + 1
    )
    comment_containers = {
        block.setting.container
        for block in blocks[start:]
        if _COMMENT_MARKER.fullmatch(block.text)
    }
    comment_containers -= {block.setting.container for block in blocks[:start]}
    heading = None
    for i, block in enumerate(blocks[start:], start):
        tag = block.setting.block
        if heading and (
            block.shared_depth < heading.depth - 1
            or (tag in HEADINGS and tag <= heading.block)
        ):
            heading = None
        if tag in HEADINGS and _COMMENTS_HEADING.fullmatch(block.text):
            heading = block.setting
        if heading or block.setting.container in comment_containers:
            yield i


def _find_form_blocks(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> Iterator[int]:
    """Return the indices of blocks inside forms.

    The form with the most prose is exempt if it has more than is found outside all forms, since it wraps the page.
    """
    prose_chars = Counter[int]()
    doubtful_chars = Counter[int]()
    for block, label in zip(blocks, labels):
        prose_chars[block.setting.form] += len(block.text) * (
            label in (Label.GOOD, Label.LIKELY)
        )
        doubtful_chars[block.setting.form] += len(block.text) * (
            label is Label.DOUBTFUL
        )
    wrapper_form = max(
        sorted(prose_chars),
        key=lambda form: (prose_chars[form], doubtful_chars[form]),
        default=0,
    )
    return (
        i
        for i, block in enumerate(blocks)
        if block.setting.form not in (0, wrapper_form)
    )


def _eligibility_mask(blocks: Sequence[Block], rules: BlockRules) -> list[bool]:
    """Return a mask of the non-boilerplate blocks inside the narrowest element that contains the main content."""
    next_blocks = [*blocks[1:], None]
    content_mask = [
        not (b.setting.furniture or _is_navigation_heading(b, after, rules))
        for b, after in zip(blocks, next_blocks)
    ]
    if articles := _find_main_articles(list(compress(blocks, content_mask)), rules):
        in_scope = [
            b.setting.article in articles or _is_article_heading(b, after, articles)
            for b, after in zip(blocks, next_blocks)
        ]
    else:
        has_main = any(block.setting.main for block in blocks)
        section = _find_title_section(blocks, content_mask, rules)
        in_scope = [
            i in section and (b.setting.main == has_main or _is_title(b))
            for i, b in enumerate(blocks)
        ]
    return [*map(all, zip(content_mask, in_scope))]


def _is_navigation_heading(
    block: Block, next_block: Block | None, rules: BlockRules
) -> bool:
    """Return whether a block is the heading of a link list, or a site name in the header above its menu."""
    context = block.setting
    if (
        context.block not in HEADINGS
        or next_block is None
        or not _is_navigation(next_block, rules)
    ):
        return False
    if context.block == "h1":
        return context.title_area and not (context.article or context.main)
    return not next_block.setting.furniture


def _is_article_heading(
    block: Block, next_block: Block | None, articles: set[int]
) -> bool:
    """Return whether a block is a title immediately preceding one of ``articles``."""
    return bool(
        _is_title(block)
        and next_block
        and next_block.setting.article in articles
        and not _is_title(next_block)
    )


def _is_title(block: Block) -> bool:
    return block.setting.block == "h1" and block.link_density < 1


def _find_main_articles(blocks: Sequence[Block], rules: BlockRules) -> set[int]:
    """Return the element IDs of the page's main articles, excluding teasers for other pages."""
    lengths = Counter[int]()
    for block in blocks:
        lengths[block.setting.article] += len(block.text) * (1 - block.link_density)
    threshold = rules.article_share * lengths.total()
    with_title = {b.setting.article for b in blocks if _is_title(b)}
    return (
        with_title
        | {article for article, length in lengths.items() if length > threshold}
    ) - {0}


def _find_title_section(
    blocks: Sequence[Block], content_mask: Sequence[bool], rules: BlockRules
) -> range:
    """Return the block range of the title's nearest ancestor with enough paragraphs or enough of the page's text.

    Falls back to all blocks unless the page has exactly one title.
    """
    title_indices = [
        i for i, block in enumerate(blocks) if _is_title(block) and content_mask[i]
    ]
    if len(title_indices) != 1:
        return range(len(blocks))
    sizes = [
        len(b.text) * (is_content and b.link_density <= rules.low_link_density)
        for b, is_content in zip(blocks, content_mask)
    ]
    cum_paragraphs = list(
        accumulate((size >= rules.short_length for size in sizes), initial=0)
    )
    cum_lengths = list(accumulate(sizes, initial=0))
    start, end = title_indices[0], title_indices[0] + 1
    for depth in reversed(range(blocks[start].setting.depth)):
        while start > 0 and blocks[start].shared_depth >= depth:
            start -= 1
        while end < len(blocks) and blocks[end].shared_depth >= depth:
            end += 1
        count, length = (
            totals[end] - totals[title_indices[0] + 1]
            for totals in (cum_paragraphs, cum_lengths)
        )
        if (
            count >= rules.section_paragraphs
            or length > rules.article_share * cum_lengths[-1]
        ):
            break
    return range(start, end)
