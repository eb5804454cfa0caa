"""Article extraction for a single page, based on how often each block repeats across the page's host."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from statistics import median

from pricelake.llm.markup import CONTAINER_TAGS, HEADING_TAGS, Block, Element

MIN_PAGES = 2
COVERAGE_THRESHOLD = 0.8
SITE_WIDE_THRESHOLD = 0.8
MENU_LINK_DENSITY = 0.6
MIN_ARTICLE_SHARE = 0.2
# Score multipliers for a container that holds the headline, and for one whose name indicates content.
HEADLINE_BONUS, NAME_BONUS = 4, 3


def select_article_blocks(
    elements: list[Element],
    blocks: list[Block],
    repeat_coverage: Sequence[float],
    page_freqs: Sequence[float],
    page_counts: Sequence[int] | int,
) -> list[Block]:
    """Locate the article by the page's unique text and return its blocks, excluding repeated boilerplate.

    ``repeat_coverage`` is the fraction of each block's tokens in repeated spans, and ``page_freqs`` the mean fraction
    of the host's pages that contain them. Sites republish and quote their own paragraphs, so a block styled like
    the body text is removed only if it repeats site-wide, and a fully duplicated page keeps its text.

    ``page_counts`` is the number of pages containing each block, or one count for all. Regardless of host size, a block
    styled unlike the body is removed if it is on at least ``MIN_PAGES`` pages, unless the body was duplicated with it.
    """
    weights = _compute_block_weights(blocks, page_freqs)
    is_declared, region, body_indices = _locate_article(
        elements, blocks, weights, page_freqs
    )
    if not region:
        return []
    body_page_freq = median(page_freqs[idx] for idx in body_indices)
    page_counts = (
        [page_counts] * len(blocks) if isinstance(page_counts, int) else page_counts
    )
    body_page_count = _weighted_median(
        [(page_counts[idx], weights[idx]) for idx in body_indices]
    )

    def is_boilerplate(idx: int) -> bool:
        block = blocks[idx]
        tag = elements[blocks[idx].element].tag
        is_non_body = idx not in body_indices
        is_menu = block.link_chars > MENU_LINK_DENSITY * len(block.text) and (
            is_non_body or tag != "p"
        )
        is_repeat = (
            repeat_coverage[idx] >= COVERAGE_THRESHOLD
            and COVERAGE_THRESHOLD * page_freqs[idx] > body_page_freq
        )
        is_duplicate = (
            page_counts[idx] >= MIN_PAGES
            and COVERAGE_THRESHOLD * page_counts[idx] > body_page_count
        )
        return tag not in HEADING_TAGS and (
            is_menu or (is_non_body and (is_repeat or is_duplicate))
        )

    def count_chars(indices: list[int]) -> int:
        return sum(len(blocks[idx].text) for idx in indices)

    content_indices = [idx for idx in region if not is_boilerplate(idx)]
    unique_indices = [
        idx for idx in content_indices if page_freqs[idx] < SITE_WIDE_THRESHOLD
    ]
    trust_markup = is_declared and 2 * count_chars(unique_indices) < count_chars(
        content_indices
    )
    return [
        blocks[idx]
        for idx in (
            content_indices if trust_markup or not unique_indices else unique_indices
        )
    ]


def find_body_text(
    elements: list[Element], blocks: list[Block], page_freqs: Sequence[float]
) -> tuple[set[int], bool]:
    """Return the body text's block indices, and whether the article has non-body blocks other than headings."""
    _, region, body_indices = _locate_article(
        elements, blocks, _compute_block_weights(blocks, page_freqs), page_freqs
    )
    non_body_tags = (
        elements[blocks[idx].element].tag for idx in region if idx not in body_indices
    )
    return body_indices, any(tag not in HEADING_TAGS for tag in non_body_tags)


def _compute_block_weights(
    blocks: list[Block], page_freqs: Sequence[float]
) -> list[float]:
    return [
        (len(block.text) - block.link_chars + 1) * (1.02 - freq)
        for block, freq in zip(blocks, page_freqs)
    ]


def _locate_article(
    elements: list[Element],
    blocks: list[Block],
    weights: list[float],
    page_freqs: Sequence[float],
) -> tuple[bool, list[int], set[int]]:
    """Return whether the markup declares the article, its block indices, and the subset with its dominant style."""
    declared_region = _find_declared_article(elements, blocks, weights)
    region = declared_region or _find_densest_region(
        elements, blocks, weights, _find_headline(elements, blocks, page_freqs)
    )
    styles = _assign_style_ids(elements)
    style_weights = Counter()
    for idx in region:
        style_weights[styles[blocks[idx].element]] += weights[idx]
    body_style = max(style_weights, key=style_weights.get, default=None)
    return (
        bool(declared_region),
        region,
        {idx for idx in region if styles[blocks[idx].element] == body_style},
    )


def _weighted_median(weighted_values: list[tuple[int, float]]) -> int:
    values, weights = zip(*sorted(weighted_values))
    half_weight = sum(weights) / 2
    return next(
        (
            value
            for value, cum_weight in zip(values, accumulate(weights))
            if cum_weight >= half_weight
        ),
        values[-1],
    )


def _find_headline(
    elements: list[Element], blocks: list[Block], page_freqs: Sequence[float]
) -> int:
    """Return the index of the first ``h1`` block (or else ``h2``) that is not site-wide; ``len(blocks)`` if none."""
    tags = (elements[block.element].tag for block in blocks)
    candidates = [
        (tag, idx)
        for idx, tag in enumerate(tags)
        if tag in ("h1", "h2") and page_freqs[idx] < SITE_WIDE_THRESHOLD
    ]
    return min(candidates, default=("", len(blocks)))[1]


def _find_declared_article(
    elements: list[Element], blocks: list[Block], weights: list[float]
) -> list[int]:
    """Return the block indices of the top-scoring ``article`` element, preferring one with an ``h1`` and skipping teasers."""
    outermost = [0] * len(elements)
    for element_id, element in enumerate(elements):
        outermost[element_id] = outermost[element.parent] or element_id * (
            element.tag == "article"
        )
    scores = Counter()
    for block, weight in zip(blocks, weights):
        scores[outermost[block.element]] += weight
    with_headline = {
        outermost[block.element]
        for block in blocks
        if elements[block.element].tag == "h1"
    }
    min_score = MIN_ARTICLE_SHARE * sum(weights)
    candidates = [
        element_id
        for element_id, score in scores.items()
        if element_id and (element_id in with_headline or score >= min_score)
    ]
    best_id = max(
        candidates,
        key=lambda element_id: (element_id in with_headline, scores[element_id]),
        default=None,
    )
    return [
        idx for idx, block in enumerate(blocks) if outermost[block.element] == best_id
    ]


def _find_densest_region(
    elements: list[Element],
    blocks: list[Block],
    weights: list[float],
    headline_idx: int,
) -> list[int]:
    """Return the block indices of the container with the most unique text and its same-style siblings, from the headline on."""
    if not blocks:
        return []
    containers = _find_nearest_ancestors(
        elements,
        [element.tag in CONTAINER_TAGS or element.tag == "td" for element in elements],
    )
    block_containers = [
        containers[
            (
                block.element
                if elements[block.element].names_content
                else elements[block.element].parent
            )
        ]
        for block in blocks
    ]
    scores = Counter()
    for container_id, weight in zip(block_containers, weights):
        scores[container_id] += weight
        scores[containers[elements[container_id].parent]] += (
            weight / 2 if container_id else 0
        )
    for container_id in set(block_containers[headline_idx : headline_idx + 2]):
        scores[container_id] *= HEADLINE_BONUS
    best_id = max(
        scores,
        key=lambda element_id: scores[element_id]
        * (NAME_BONUS if elements[element_id].names_content else 1),
    )

    def find_blocks_under(is_root: list[bool]) -> list[int]:
        roots = _find_nearest_ancestors(elements, is_root)
        return [
            idx for idx, block in enumerate(blocks) if is_root[roots[block.element]]
        ]

    body_indices = find_blocks_under(
        [element_id == best_id for element_id in range(len(elements))]
    )
    if (
        elements[best_id].signature not in ("div", "td")
        or headline_idx < body_indices[0]
    ):
        body_indices = find_blocks_under(
            [element == elements[best_id] for element in elements]
        )
    parent_region = find_blocks_under(
        [element_id == elements[best_id].parent for element_id in range(len(elements))]
    )
    lead_indices = range(headline_idx, body_indices[0])
    return [
        *(lead_indices if headline_idx >= parent_region[0] else lead_indices[:1]),
        *body_indices,
    ]


def _assign_style_ids(elements: list[Element]) -> list[int]:
    """Assign each element a style ID, shared by elements with the same nesting of containers and classes."""
    ids_by_key, styles = {}, [0] * len(elements)
    for element_id, element in enumerate(elements):
        styles[element_id] = styles[element.parent]
        if element.tag in CONTAINER_TAGS or element.signature != element.tag:
            styles[element_id] = ids_by_key.setdefault(
                (styles[element_id], element.signature), len(ids_by_key) + 1
            )
    return styles


def _find_nearest_ancestors(
    elements: list[Element], is_selected: list[bool]
) -> list[int]:
    """Return each element's nearest selected ancestor, including itself, or the page root if there is none."""
    nearest = [0] * len(elements)
    for element_id, element in enumerate(elements):
        nearest[element_id] = (
            element_id if is_selected[element_id] else nearest[element.parent]
        )
    return nearest
