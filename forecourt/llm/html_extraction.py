"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier scores each text block with its log-odds of being content, which set the capacity of its
source or sink edge. Smoothness edges connect consecutive blocks, weighted by proximity in the element tree, and
siblings with the same tag. Max-flow then finds the minimum-cost labelling, which keeps a short line or a link
inside an article and drops a long sentence among menus.

The classifier needs no hand-labelled data. It trains on pages that mark their content with <article> or <main>.
Each page is used a second time with all markup hints masked, so the model generalizes to pages without hints.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.html_blocks import CONTENT_TAGS, TextBlock, Element, parse
from forecourt.llm.min_cut import find_source_partition
from forecourt.llm.supervision import fit_logistic
from forecourt.llm.words import chunks, sanitize_utf8

# Block features and their prior weights, in log-odds.
PRIOR_WEIGHTS = {
    "always": -3.5,
    "in_frame": -14.0,
    "in_announced_content": 2.5,
    "outside_announced_content": -2.0,
    "in_main_container": 4.5,
    "link_share": -4.0,
    "log_words": 0.3,
    "ends_a_sentence": 0.3,
    "paragraph": 0.5,
    "headline": 3.0,
}
# Weight of the prior relative to the whole training sample.
PRIOR_STRENGTH = 0.1

# Edge capacities in hundredths of a nat. The neighbour capacity applies under one parent and decays with tree distance.
CAPACITY_UNIT = 100
NEIGHBOUR_CAPACITY = 120
SIBLING_CAPACITY = 60

# Elements that only lay out text within a container.
LAYOUT_TAGS = frozenset("blockquote dl ol table tbody tr ul".split())
ANCESTOR_WEIGHT = 0.6
HEADLINE_FACTOR = 6


def _classify_regions(
    elements: list[Element], blocks: list[TextBlock]
) -> tuple[list[bool], list[bool]]:
    """Return per-element flags for being in a boilerplate region and in a content region, based on markup hints.

    Boilerplate hints are ignored on an element that wraps the main landmark, or the headline and most of the text.
    An article's own header does not make its headline boilerplate.
    """
    text_length, prose_count, has_h1, wraps_main = (
        [0] * len(elements) for _ in range(4)
    )
    for block in blocks:
        text_length[block.element] += len(block.text) * (1 - block.link_share)
        prose_count[block.element] += block.link_share < 0.5
    for idx in range(len(elements) - 1, 0, -1):
        tag = elements[idx].tag
        parent = elements[idx].parent
        text_length[parent] += text_length[idx]
        prose_count[parent] += prose_count[idx]
        has_h1[parent] |= has_h1[idx] or tag == "h1"
        wraps_main[parent] |= (
            wraps_main[idx] or tag == "main" or tag == "article" and has_h1[idx]
        )
    in_boilerplate = [False] * len(elements)
    in_content = [False] * len(elements)
    h1_in_boilerplate = [False] * len(elements)
    for idx, element in enumerate(elements):
        is_wrapper = (
            wraps_main[idx]
            or has_h1[idx]
            and prose_count[idx] > 2
            and text_length[idx] > 0.6 * text_length[0]
        )
        is_boilerplate = element.says_frame and not is_wrapper
        parent = element.parent
        is_article_header = element.tag == "header" and in_content[parent]
        h1_in_boilerplate[idx] = (
            h1_in_boilerplate[parent] or is_boilerplate and not is_article_header
        )
        in_boilerplate[idx] = (
            h1_in_boilerplate[idx]
            if element.tag == "h1"
            else in_boilerplate[parent] or is_boilerplate
        )
        in_content[idx] = not h1_in_boilerplate[idx] and (
            in_content[parent] or element.says_content
        )
    return in_boilerplate, in_content


def _mark_main_container(
    elements: list[Element], blocks: list[TextBlock]
) -> list[bool]:
    """Return per-element flags for being in the main container, the one that scores highest on non-link text.

    Each block contributes its full weight to its container and a reduced weight to the enclosing container.
    The contribution is multiplied by HEADLINE_FACTOR once a headline has been seen in that container.
    """
    enclosing = [0] * len(elements)
    for idx, element in enumerate(elements):
        enclosing[idx] = (
            enclosing[element.parent]
            if elements[element.parent].tag in LAYOUT_TAGS
            else element.parent
        )
    scores = [0.0] * len(elements)
    h1_containers = set()
    block_counts = Counter(block.element for block in blocks)
    for block in blocks:
        tag = elements[block.element].tag
        text_length = len(block.text) * (1 - block.link_share)
        owner = (
            block.element
            if tag == "td" or tag != "p" and block_counts[block.element] > 1
            else enclosing[block.element]
        )
        if tag == "h1":
            h1_containers.add(owner)
        for container, weight in {enclosing[owner]: ANCESTOR_WEIGHT, owner: 1}.items():
            scores[container] += (
                text_length
                * weight
                * (HEADLINE_FACTOR if container in h1_containers else 1)
            )
    best_idx = scores.index(max(scores))
    in_main = [False] * len(elements)
    for idx, element in enumerate(elements):
        in_main[idx] = (
            idx == best_idx
            or in_main[element.parent]
            or _is_continuation(element, elements[best_idx])
        )
    return in_main


def _is_continuation(element: Element, container: Element) -> bool:
    """Return whether an element is a sibling with the container's tag and attributes, as in a multi-part article."""
    is_match = (element.parent, element.tag, element.attributes) == (
        container.parent,
        container.tag,
        container.attributes,
    )
    return is_match and (element.tag == "section" or "class" in element.attributes)


def extract_block_features(
    elements: list[Element], blocks: list[TextBlock], use_hints: bool = True
) -> np.ndarray:
    """Return one feature row per block, in PRIOR_WEIGHTS order. Markup hints are ignored if `use_hints` is false."""
    in_boilerplate, in_content = (
        _classify_regions(elements, blocks)
        if use_hints
        else ([False] * len(elements),) * 2
    )
    candidate_blocks = [block for block in blocks if not in_boilerplate[block.element]]
    hinted_blocks = [block for block in candidate_blocks if in_content[block.element]]
    in_main_container = _mark_main_container(
        elements, hinted_blocks or candidate_blocks
    )
    rows = [
        (
            1.0,
            in_boilerplate[block.element],
            in_content[block.element],
            bool(hinted_blocks) and not in_content[block.element],
            in_main_container[block.element],
            block.link_share,
            math.log(block.text.count(" ") + 1),
            block.text[-1] in '.!?…。"”',
            elements[block.element].tag == "p",
            elements[block.element].tag == "h1",
        )
        for block in blocks
    ]
    return np.array(rows, np.float64).reshape(-1, len(PRIOR_WEIGHTS))


def build_smoothness_edges(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[tuple[int, int, int]]:
    """Yield (block index, block index, capacity) edges, where capacity is the cost of labelling the two differently."""
    last_sibling: dict[tuple[int, str], int] = {}
    for idx, block in enumerate(blocks):
        element = elements[block.element]
        if idx:
            a, b = blocks[idx - 1].element, block.element
            distance = int(elements[a].tag != element.tag)
            while a != b:
                a, b, distance = min(a, b), elements[max(a, b)].parent, distance + 1
            yield idx - 1, idx, NEIGHBOUR_CAPACITY // max(distance - 1, 1)
        if (element.parent, element.tag) in last_sibling:
            yield last_sibling[element.parent, element.tag], idx, SIBLING_CAPACITY
        last_sibling[element.parent, element.tag] = idx


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield block features, with and without hints, for pages that have a content landmark to derive labels from."""
    for page in (
        page for batch in batches for chunk in chunks(batch["html"]) for page in chunk
    ):
        elements, blocks = parse(page)
        in_boilerplate, in_landmark = _classify_regions(elements, blocks)[0], [
            False
        ] * len(elements)
        for idx, element in enumerate(elements):
            in_landmark[idx] = (
                in_landmark[element.parent] or element.tag in CONTENT_TAGS
            )
        labels = [
            in_landmark[block.element] and not in_boilerplate[block.element]
            for block in blocks
        ]
        if any(labels):
            features = np.vstack(
                [
                    extract_block_features(elements, blocks, use_hints)
                    for use_hints in (True, False)
                ]
            )
            yield pa.record_batch({"features": features.tolist(), "label": labels * 2})


@dataclass(frozen=True)
class BlockModel:
    """A logistic classifier for text blocks, with weights in PRIOR_WEIGHTS order."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls, pages: DataFrame, max_pages: int = 1000, max_blocks: int = 15_000
    ) -> "BlockModel":
        """Train on a hash-based sample of at most `max_blocks` blocks from `max_pages` pages (`page_id`, `html`).

        Falls back to the prior weights if no sampled page has a content landmark.
        """
        sampled_ids = (
            pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
        )
        sampled_pages = pages.join(F.broadcast(sampled_ids), "page_id", "semi").select(
            sanitize_utf8("html").alias("html")
        )
        examples = sampled_pages.mapInArrow(
            _generate_training_examples, "features array<double>, label boolean"
        ).groupBy("features", "label")
        sample = (
            examples.count()
            .orderBy(F.xxhash64("features", "label"))
            .limit(max_blocks)
            .collect()
        )
        if not sample:
            return cls()
        features, labels, counts = map(np.array, zip(*sample))
        return cls(
            tuple(
                fit_logistic(
                    features,
                    labels,
                    counts / counts.sum(),
                    np.array(cls.weights),
                    PRIOR_STRENGTH,
                )
            )
        )

    def content(self, page: str) -> list[str]:
        """Return the text of the blocks that the minimum cut labels as content, in document order."""
        elements, blocks = parse(page)
        features = extract_block_features(elements, blocks)
        scores = (
            np.rint(features @ self.weights * CAPACITY_UNIT).astype(np.int64).tolist()
        )
        # The markup explicitly delimits boilerplate regions, so cutting along their boundaries has no cost.
        in_boilerplate = features[:, list(PRIOR_WEIGHTS).index("in_frame")].tolist()
        edges = (
            edge
            for edge in build_smoothness_edges(elements, blocks)
            if in_boilerplate[edge[0]] == in_boilerplate[edge[1]]
        )
        return [
            block.text
            for block, is_content in zip(blocks, find_source_partition(scores, edges))
            if is_content
        ]

    def blocks(self, html: str | Column = "html") -> Column:
        """Return each full page's `content` as an array column, empty if the page is null or has no main text.

        Character references are decoded and runs of whitespace collapse to one space. A block is dropped if both
        labels cost the same. Pages are processed independently, so duplicate rows and other columns have no effect.
        """

        @F.arrow_udf("array<string>")
        def content_blocks(pages: pa.Array) -> pa.Array:
            result_type = pa.list_(pa.string())
            arrays = (
                pa.array([self.content(page) for page in chunk], result_type)
                for chunk in chunks(pages)
            )
            return pa.chunked_array(list(arrays), result_type).combine_chunks()

        return content_blocks(sanitize_utf8(html))
