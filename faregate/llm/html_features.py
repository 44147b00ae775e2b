"""Feature extraction for leaf blocks: DOM path, hashed bag-of-words and layout features."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from faregate.llm.html_blocks import Element, Page
from faregate.llm.words import TokenizedTexts, sizes_to_bounds

WORD_BUCKETS = 32

# Generic tags that carry no signal about the role of a page section.
_PLAIN_TAGS = frozenset(
    """a b blockquote code dd div dl dt em h1 h2 h3 h4 h5 h6 i li ol p pre section small span
    strong table tbody td th tr ul""".split()
)
_MAX_MARKS, _LEAST_PAGES = 300, 4


def build_markup_vocabulary(pages: Sequence[Page]) -> list[str]:
    """Return the top tags and dot-prefixed attribute words that meet a minimum document frequency."""
    doc_freq = Counter()
    for page in pages:
        doc_freq.update(
            {
                token
                for element in page.elements
                for token in _get_markup_tokens(element)
            }
        )
    ranked_tokens = sorted(doc_freq, key=lambda token: (-doc_freq[token], token))
    return [
        token for token in ranked_tokens[:_MAX_MARKS] if doc_freq[token] >= _LEAST_PAGES
    ]


@dataclass(frozen=True)
class BlockVectors:
    """Block feature vectors for several pages. Page `i` spans rows `bounds[i]:bounds[i + 1]`."""

    path_bits: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page], vocabulary: Sequence[str]) -> Self:
        """Vectorize pages, ignoring out-of-vocabulary markup. Each page needs at least one block."""
        token_bits = {token: 1 << index for index, token in enumerate(vocabulary)}
        num_bytes = len(vocabulary) // 4 + 1
        paths = b"".join(
            path.to_bytes(num_bytes)
            for page in pages
            for path in _encode_dom_paths(page, token_bits)
        )
        texts = pa.array(
            [block.text for page in pages for block in page.blocks], pa.large_string()
        )
        numeric_features = np.hstack(
            [_hash_word_features(texts), _compute_layout_features(pages)],
            dtype=np.float32,
        )
        offsets = sizes_to_bounds([len(page.blocks) for page in pages])
        return cls(
            np.frombuffer(paths, np.uint8).reshape(-1, num_bytes),
            numeric_features,
            offsets,
        )

    def __getitem__(self, blocks: np.ndarray | slice) -> np.ndarray:
        """Return the unpacked feature vectors of the selected blocks."""
        return np.hstack(
            [np.unpackbits(self.path_bits[blocks], axis=1), self.numbers[blocks]]
        )


def _get_markup_tokens(element: Element) -> list[str]:
    return [element.tag, *("." + name for name in element.names)]


def _encode_dom_paths(page: Page, token_bits: dict[str, int]) -> list[int]:
    """Pack two token bitmasks per block: its full DOM path and its innermost informative element."""
    masks_by_element = {None: (0, 0)}
    for element in page.elements:
        path_mask, informative_mask = masks_by_element[element.parent]
        tag_mask = token_bits.get(element.tag, 0)
        names_mask = 0
        for name in element.names:
            names_mask |= token_bits.get("." + name, 0)
        element_mask = (
            names_mask if element.tag in _PLAIN_TAGS else names_mask | tag_mask
        )
        masks_by_element[element] = (
            path_mask | tag_mask | names_mask,
            element_mask or informative_mask,
        )
    block_masks = (masks_by_element[block.element] for block in page.blocks)
    return [
        path_mask << len(token_bits) | informative_mask
        for path_mask, informative_mask in block_masks
    ]


def _hash_word_features(texts: pa.Array) -> np.ndarray:
    """Compute normalized term frequencies for each text using feature hashing."""
    words = TokenizedTexts.split(texts)
    flat_indices = words.owners() * WORD_BUCKETS + (
        words.hashes() % WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS)
    return counts.reshape(len(texts), WORD_BUCKETS) / words.sizes[:, None]


def _distances_from_main_content(page: Page) -> dict[Element, int]:
    """Return how many levels above the main content container each element branches off.

    The main content container is the innermost element with over half of the page's non-link text.
    """
    root = page.elements[0]
    non_link_chars = root.chars - root.link_chars
    containers = [
        root,
        *(
            e
            for e in page.elements[1:]
            if 2 * (e.chars - e.link_chars) > non_link_chars
        ),
    ]
    distances = {
        container: len(containers) - 1 - depth
        for depth, container in enumerate(containers)
    }
    for element in page.elements[1:]:
        distances.setdefault(element, distances[element.parent])
    return distances


def _compute_layout_features(pages: Sequence[Page]) -> np.ndarray:
    """Compute each block's length, link density, ancestor stats and DOM distance from the previous block."""
    rows = []
    for page in pages:
        root = previous = page.elements[0]
        main_content_distances = _distances_from_main_content(page)
        for block in page.blocks:
            element = block.element
            num_chars = len(block.text)
            parent = element.parent or root
            grandparent = parent.parent or root
            common_depth = previous.common_ancestor(element).depth
            rows.append(
                (
                    num_chars.bit_length() / 4 - 1.5,
                    block.link_chars / num_chars,
                    block.text[-1] in ".!?",
                    "©" in block.text,
                    parent.chars / root.chars,
                    parent.link_chars / parent.chars,
                    grandparent.chars / root.chars,
                    parent is root,
                    num_chars / root.chars,
                    1 / (1 + main_content_distances[element]),
                    min(previous.depth - common_depth, 6) / 2,
                    min(element.depth - common_depth, 6) / 2,
                )
            )
            previous = element
    return np.array(rows, np.float32)
