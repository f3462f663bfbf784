"""Main text extraction from web pages using two-pass, rule-based block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The
first pass classifies each block by stop-word density, length and link density. The second pass
reclassifies ambiguous blocks using their nearest good or bad neighbours.

Semantic markup is used where available. Elements marked as menus, forms, adverts or comments are
boilerplate regardless of their text. If the page marks up its article, both passes run within that
element, with looser thresholds and its boundaries treated as good neighbours, so that short lines
and code are preserved.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import dropwhile, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from cambist.llm.arrays import map_texts
from cambist.llm.html_blocks import Block, Element, split_blocks
from cambist.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    short_length: int = 70
    long_length: int = 200
    low_stop_word_density: float = 0.1
    high_stop_word_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    thresholds: BlockThresholds = BlockThresholds(),
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks, in order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null or empty pages, and pages with no good block, yield an empty string. Blocks and rows are
    not deduplicated, and a value equal to a threshold passes it. An existing ``text`` column is
    overwritten. Requires no shuffle.
    """

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, thresholds) for html in texts.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", map_texts(extract_batch, html_col, pa.string()))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text from a single HTML page."""
    blocks = split_blocks(html)
    boilerplate_ids = _find_boilerplate(blocks, thresholds)
    article_blocks = _find_article_blocks(
        [b for b in blocks if b.element.furniture_no not in boilerplate_ids]
    )
    if in_article := bool(article_blocks):
        blocks = _drop_boilerplate_headings(article_blocks, blocks, boilerplate_ids)
    else:
        blocks = _drop_inline_boilerplate(blocks, boilerplate_ids, thresholds)
    labels = [
        (
            BAD
            if block.element.furniture_no in boilerplate_ids
            else classify_block(block, thresholds, in_article)
        )
        for block in blocks
    ]
    keep_mask = reclassify_by_context(blocks, labels, in_article)
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def classify_block(
    block: Block, thresholds: BlockThresholds, in_article: bool = False
) -> str:
    """Classify a block without considering its neighbours (first pass)."""
    max_link_density = (
        thresholds.max_link_density_in_article
        if in_article
        else thresholds.max_link_density
    )
    if block.link_density > max_link_density:
        return BAD
    is_copyright_notice = "©" in block.text and not in_article
    if (
        len(block.text) < thresholds.short_length
        or block.element.block_tag in _HEADINGS
    ):
        return BAD if is_copyright_notice else SHORT
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    stop_word_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= thresholds.high_stop_word_density
        and len(block.text) >= thresholds.long_length
    ):
        return GOOD
    if is_copyright_notice:
        return BAD
    if stop_word_density >= thresholds.low_stop_word_density:
        return NEAR_GOOD
    # Code, numbers and unsupported languages also lack stop words, so defer to the second pass.
    return SHORT if in_article or block.element.block_tag in ("p", "pre") else BAD


def reclassify_by_context(
    blocks: list[Block], labels: list[str], in_article: bool = False
) -> list[bool]:
    """Return whether to keep each block, resolving ambiguous labels from context (second pass).

    Page boundaries count as bad neighbours and article boundaries as good ones. When the two
    neighbours disagree, a heading takes the label of the following one. Any other block is kept if
    it is near-good, is inside the article, or is a same-tag sibling of the good neighbour.
    """
    boundary_label = GOOD if in_article else BAD
    preceding = _nearest_classified_blocks(blocks, labels, boundary_label)
    following = _nearest_classified_blocks(blocks[::-1], labels[::-1], boundary_label)[
        ::-1
    ]

    def should_keep(
        block: Block, label: str, *neighbours: tuple[str, Block | None]
    ) -> bool:
        if label in (GOOD, BAD):
            return label == GOOD
        good_neighbours = [
            neighbour
            for neighbour_label, neighbour in neighbours
            if neighbour_label == GOOD
        ]
        if len(good_neighbours) != 1:
            return len(good_neighbours) == 2
        if block.element.block_tag in _HEADINGS:
            return neighbours[1][0] == GOOD or (
                in_article and block.element.block_tag == "h1"
            )
        return (
            label == NEAR_GOOD or in_article or _are_siblings(block, good_neighbours[0])
        )

    return list(map(should_keep, blocks, labels, preceding, following))


def _nearest_classified_blocks(
    blocks: list[Block], labels: list[str], boundary_label: str
) -> list[tuple]:
    nearest, neighbours = (boundary_label, None), []
    for block, label in zip(blocks, labels):
        neighbours.append(nearest)
        if label in (GOOD, BAD):
            nearest = (label, block)
    return neighbours


def _are_siblings(block: Block, other: Block) -> bool:
    a, b = block.element, other.element
    return a.parent_no == b.parent_no and a.block_tag == b.block_tag != "div"


def _find_boilerplate(blocks: list[Block], thresholds: BlockThresholds) -> set[int]:
    """Return the IDs of elements marked as boilerplate, excluding page wrappers.

    A wrapper contains either an ``h1`` and good text, or a titled article on a page that has no
    other main content.
    """
    ids_with_h1 = {
        b.element.furniture_no for b in blocks if b.element.block_tag == "h1"
    } - {0}
    candidates = (
        block for block in blocks if block.element.furniture_no in ids_with_h1
    )
    wrapper_ids = {
        b.element.furniture_no
        for b in candidates
        if classify_block(b, thresholds) == GOOD
    }
    content_blocks = (
        b
        for b in blocks
        if not b.element.furniture_no or b.element.furniture_no in wrapper_ids
    )
    if not any(
        b.element.article_mark or classify_block(b, thresholds) == GOOD
        for b in content_blocks
    ):
        titles = (block.element for block in blocks if _is_wrapped_title(block.element))
        wrapper_ids.add(next(titles, Element()).furniture_no)
    return {block.element.furniture_no for block in blocks} - wrapper_ids - {0}


def _is_wrapped_title(element: Element) -> bool:
    """Return whether the element is the title of an article nested inside boilerplate.

    Linked titles are excluded because they belong to teasers.
    """
    is_wrapped = element.article_mark > 1 and element.article_no > element.furniture_no
    return is_wrapped and element.block_tag in ("h1", "h2") and not element.in_link


def _drop_inline_boilerplate(
    blocks: list[Block], boilerplate_ids: set[int], thresholds: BlockThresholds
) -> list[Block]:
    """Drop boilerplate that separates a block from the good text that continues it."""
    result, pending_boilerplate = [], []
    for block in blocks:
        if block.element.furniture_no in boilerplate_ids:
            pending_boilerplate.append(block)
            continue
        if not (
            pending_boilerplate
            and result
            and _is_continuation(result[-1], block, thresholds)
        ):
            result += pending_boilerplate
        result.append(block)
        pending_boilerplate = []
    return result + pending_boilerplate


def _is_continuation(
    block: Block, next_block: Block, thresholds: BlockThresholds
) -> bool:
    a, b = block.element, next_block.element
    return (
        a.parent_no == b.parent_no
        and a.block_tag != "div"
        and classify_block(next_block, thresholds) == GOOD
    )


def _drop_boilerplate_headings(
    article_blocks: list[Block], page_blocks: list[Block], boilerplate_ids: set[int]
) -> list[Block]:
    """Drop an article's trailing subheadings if they introduce boilerplate, such as comments."""
    heading_ids = {
        element.block_no
        for element, next_element in pairwise(block.element for block in page_blocks)
        if element.block_tag in _HEADINGS[1:]
        and next_element.furniture_no in boilerplate_ids
        and next_element.article_no == element.article_no
    }
    return list(
        dropwhile(
            lambda block: block.element.block_no in heading_ids, article_blocks[::-1]
        )
    )[::-1]


def _find_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks of the element with the strongest article markup, if any.

    Teasers use the same markup, so a candidate must contain an ``h1`` or at least a third of the
    non-link text. If the selected article has no ``h1``, the nearest preceding one is prepended.
    """
    text_lengths, markup_scores = Counter(), {}
    for text, link_density, element in blocks:
        text_lengths[element.article_no] += len(text) * (1 - link_density)
        markup_scores[element.article_no] = element.article_mark
    ids_with_h1 = {b.element.article_no for b in blocks if b.element.block_tag == "h1"}
    min_length = text_lengths.total() / 3
    candidate_ids = [
        n
        for n in text_lengths
        if markup_scores[n] and (n in ids_with_h1 or text_lengths[n] >= min_length)
    ]
    best_id = max(
        candidate_ids,
        key=lambda n: (markup_scores[n], n in ids_with_h1, text_lengths[n]),
        default=None,
    )
    article_blocks = [block for block in blocks if block.element.article_no == best_id]
    if not article_blocks or best_id in ids_with_h1:
        return article_blocks
    preceding_titles = [
        b
        for b in blocks
        if b.element.block_tag == "h1" and b.element.block_no < best_id
    ]
    return preceding_titles[-1:] + article_blocks
