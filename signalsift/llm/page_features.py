"""Node features for the content model: markup names, text length, link density and position. No lexical features."""

import re
import zlib

import numpy as np

from signalsift.llm.page_trees import Node
from signalsift.llm.tree_model import NUM_FEATURES, Forest

# Keywords in a tag, class, id or role that hint at an element's purpose. The first matching category takes precedence.
HINT_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus feedback replies reply respond responses reviews",
    "furniture": (
        "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs byline consent "
        "cookie cookies copyright complementary contentinfo dialog disclaimer foot footer gdpr legal login menu meta "
        "modal nav navbar navigation newsletter notice pager pagination popular popup promo rail recommended related "
        "search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar trending "
        "widget"
    ),
    "form": "form",
    "header": "head header masthead",
    "content": "article articlebody body content entry main post prose story text",
}
_HINT_ID_BY_WORD = {
    word: hint_id
    for hint_id, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_FORM, _HEADER, _CONTENT, _NO_HINT = range(2, 6)

_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Ignore names such as has-sidebar or tag-cookies, which do not describe the element's own role.
_QUALIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


def _get_hint_id(tag: str, attributes: str) -> int:
    names = (
        " ".join(map("".join, _HINT_ATTRIBUTE_PATTERN.findall(attributes))).split()
        if attributes
        else ()
    )
    words = [
        word.lower()
        for name in names
        if not name.startswith(_QUALIFIER_PREFIXES)
        for word in _ATTRIBUTE_WORD_PATTERN.findall(name)
    ]
    return min(
        _HINT_ID_BY_WORD.get(word, _NO_HINT) for word in (*tag.split("-"), *words)
    )


def _build_node_table(trees: list[list[Node]]) -> np.ndarray:
    """Flatten all page trees into an integer matrix with one row per node."""
    rows, markup_cache = [], {}
    for page, nodes in enumerate(trees):
        offset = len(rows)
        for node in nodes:
            markup = node.tag, node.attributes
            if markup not in markup_cache:
                markup_cache[markup] = (
                    zlib.crc32(node.tag.encode()),
                    _get_hint_id(*markup),
                    len(markup_cache),
                )
            tag, hint, markup_id = markup_cache[markup]
            parent = offset + node.parent if node.depth else -1
            hint = _NO_HINT if node.text else hint
            rows.append(
                (
                    page,
                    parent,
                    node.depth,
                    tag,
                    hint,
                    markup_id,
                    len(node.text),
                    node.link_chars,
                    node.controls,
                )
            )
    return np.array(rows, np.int64)


class _TreeIndex:
    """Tree aggregations and position queries. Subtrees are contiguous node ranges, so totals use prefix sums."""

    def __init__(self, page: np.ndarray, parent: np.ndarray):
        self.page = page
        self.number = np.arange(len(page))
        self.roots = np.flatnonzero(parent < 0)
        ends = (self.number + 1).tolist()
        for node_idx, parent_idx in zip(
            range(len(ends) - 1, -1, -1), parent[::-1].tolist()
        ):
            if parent_idx >= 0 and ends[node_idx] > ends[parent_idx]:
                ends[parent_idx] = ends[node_idx]
        self.end = np.array(ends)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], values.cumsum()])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        return (
            flags - np.bincount(self.end[flags], minlength=len(flags) + 1)[:-1]
        ).cumsum()

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node on its page, taking the first on ties."""
        return np.lexsort((-scores, self.page))[self.roots][self.page]

    def relation(self, other: np.ndarray) -> np.ndarray:
        """Encode each node's relation to ``other``: before (0), ancestor (1), same (2), descendant (3) or after (4)."""
        cases = [
            self.end <= other,
            self.number < other,
            self.number == other,
            self.number < self.end[other],
        ]
        return np.select(cases, range(4), 4)


def _find_headline(
    index: _TreeIndex, tag: np.ndarray, base_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, return the highest-scoring ``h1`` or ``h2`` on its page and whether one exists."""
    is_h1 = tag == zlib.crc32(b"h1")
    is_h2 = tag == zlib.crc32(b"h2")
    scores = np.where(is_h1 | is_h2, base_scores + 3 * is_h1, -np.inf)
    best = index.best(scores)
    return best, np.isfinite(scores[best])


def build_page_forest(trees: list[list[Node]]) -> Forest:
    """Build a ``Forest`` of page trees and node features. A node's features depend only on its own page."""
    page, parent, depth, tag, hint, markup_id, own_chars, own_link_chars, controls = (
        _build_node_table(trees).T
    )
    index = _TreeIndex(page, parent)
    is_text = own_chars > 0
    chars = index.below(own_chars)
    blocks = index.below(is_text)
    parent_or_self = np.where(depth, parent, index.number)
    inside = [index.above(hint == hint_id) > 0 for hint_id in range(_NO_HINT)]
    # Cards are siblings with the same markup and block count, such as comments and teasers.
    _, group_id, group_sizes = np.unique(
        (parent_or_self << 32) + (markup_id << 8) + blocks % 256,
        return_inverse=True,
        return_counts=True,
    )
    is_card = (group_sizes[group_id] > 1) & (blocks > 1)
    in_card = index.above(is_card) > 0

    # Downweight text under boilerplate hints so that an ad does not skew the features of its enclosing section.
    boilerplate_depth = np.minimum(index.above(hint <= _FORM), 3)
    text_weight = 256 ** (3 - boilerplate_depth)
    link_density = index.below(text_weight * own_link_chars) / np.maximum(
        index.below(text_weight * own_chars), 1
    )
    link_density_bin = np.digitize(link_density, [0.01, 0.2, 0.45, 0.75])
    prose_score = (own_chars - own_link_chars) * text_weight * np.where(in_card, 1, 4)
    subtree_prose = index.below(prose_score)
    prose_share_bin = np.digitize(
        subtree_prose / np.maximum(subtree_prose[index.roots][page], 1),
        [0.02, 0.1, 0.3, 0.6, 0.9],
    )

    # Encode position relative to the likeliest headline, its container (the story), and the element with the most
    # paragraph text (the core).
    container = np.where(
        (blocks[parent_or_self] == 1) | (hint[parent_or_self] == _HEADER),
        parent_or_self[parent_or_self],
        parent_or_self,
    )
    is_site_name = (inside[_HEADER] & ~inside[_CONTENT]) | (link_density_bin > 3)
    headline_score = (
        np.digitize(chars, [15, 30])
        + np.minimum(prose_share_bin[container], 3)
        - 6 * boilerplate_depth
        - 5 * is_site_name
    )
    headline, has_headline = _find_headline(
        index, tag, np.where(is_text | (chars == 0), -np.inf, headline_score)
    )
    headline_relation = np.where(has_headline, index.relation(headline), 5)
    story_relation = np.where(has_headline, index.relation(container[headline]), 5)
    headline_boost = np.where((story_relation == 3) & (headline_relation > 0), 4, 1)
    core_relation = index.relation(
        index.best(np.bincount(container, prose_score * headline_boost, len(page)))
    )

    excludes_core = (core_relation != 1) & (core_relation != 2)
    boilerplate_flags = 2 * (index.above((hint <= _FORM) & excludes_core) > 0) + (
        index.above(hint < _FORM) > 0
    )
    story_spans_page = blocks[container[headline]] == blocks[index.roots][page]
    features = [
        tag,
        hint,
        sum(flags << bit for bit, flags in enumerate(inside)),
        boilerplate_flags,
        2 * inside[_CONTENT] + (boilerplate_flags > 0),
        2 * inside[_CONTENT] + inside[_CONTENT][headline],
        link_density_bin,
        link_density_bin[parent_or_self],
        np.digitize(chars, [1, 20, 60, 160, 300, 600]),
        np.digitize(blocks, [1, 2, 3, 6]),
        prose_share_bin,
        core_relation,
        6 * (boilerplate_flags > 0) + headline_relation,
        6 * story_spans_page + story_relation,
        6 * (boilerplate_flags > 0) + story_relation,
        6 * core_relation + story_relation,
        4 * inside[_CONTENT] + 2 * is_card + in_card,
        4 * (story_relation == 3) + 2 * is_card + in_card,
        2 * is_card
        + (index.below(np.isin(tag, [zlib.crc32(b"h2"), zlib.crc32(b"h3")])) > 0),
        index.below(controls) > 0,
    ]
    feature_ids = (
        np.column_stack(features) * len(features) + np.arange(len(features))
    ) * 2 + is_text[:, None]
    # Hash tags into the upper half of the feature space; all other feature ids fit in the lower half.
    feature_ids[:, 0] = NUM_FEATURES // 2 + (2 * tag + is_text) % (NUM_FEATURES // 2)
    return Forest(
        parent,
        depth,
        np.select([depth == 0, is_text], [_NO_HINT + 1, _NO_HINT + 2], hint),
        feature_ids,
    )
