"""Per-node features for the content model: markup, text length, link density and position in the page."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from tidyloom.llm.html.dom import HEADING_TAGS, TEXT_TAG, Page
from tidyloom.llm.html.tree_model import (
    ARTICLE,
    BOILERPLATE,
    FEATURE_BUCKETS,
    WRAPPER,
    TreeBatch,
)
from tidyloom.llm.words import combine_hashes

_PROSE_TAGS = (
    "p",
    *HEADING_TAGS,
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "blockquote",
    "pre",
    "figure",
    "figcaption",
)
_BOILERPLATE_TAGS = ("nav", "aside", "footer", "form")
_STRUCTURAL_TAGS = ("header", "body", "main", "article", "section", "table", "tr", "td")
_TAGS = ("div", TEXT_TAG, *_PROSE_TAGS, *_BOILERPLATE_TAGS, *_STRUCTURAL_TAGS)
# Rare tags map to a common tag with the same purpose. Unknown tags are treated as div.
_TAG_ALIASES = {
    "th": "td",
    "caption": "td",
    "tbody": "tr",
    "thead": "tr",
    "tfoot": "tr",
    "h4": "h3",
    "h5": "h3",
    "h6": "h3",
    "dl": "ul",
    "dt": "li",
    "dd": "li",
    "figure": "blockquote",
    "figcaption": "p",
    "menu": "nav",
    "dialog": "aside",
}
# Keywords found in class names, ids and roles, grouped by boilerplate category. The first match takes precedence.
_BOILERPLATE_HINTS = (
    r"comments?\b|comment(list|s?area|box)|cmts?\b|repl(y|ies)|respon(d|ses?)\b|discuss|disqus|thread|feedback",
    r"ads?\b|adv\b|advert|adsby|adslot|adbox|sponsor|promo|banner|dfp|outbrain|taboola",
    r"cookie|consent|gdpr|notice|notif|alert|popup|modal|overlay|dialog|disclaim|newsletter|subscri|sign ?up",
    r"nav|menu|bread ?crumb|crumbs|pagina|pager|toolbar|skip|search|login|(top|main|sub|site)(nav|menu|bar)",
    r"side|aside|widget|rail|related|recommend|popular|trending|teaser|more\b|complementary",
    r"foot(er)?\b|ftr?\b|copyright|legal|colophon|contentinfo|imprint|bottom",
    r"shar(e|ing)|social|tags\b|byline|author|meta\b|date|print",
    r"head(er)?\b|hdr?\b|masthead|logo|brand|top\b",
)
_HEADER_HINT = len(_BOILERPLATE_HINTS)
_HINT_PATTERNS = [re.compile(rf"\b(?:{keywords})") for keywords in _BOILERPLATE_HINTS]
_CONTENT_HINT = re.compile(
    r"\b(?:article|content\b|main\b|post|entry|story|body|text|prose|primary|headline)"
)
_NOTICE_WORDS = re.compile(
    r"©|copyright|all rights|cookie|subscribe|sign up|log in|advertis|sponsor"
)
_MAX_NOTICE_CHARS = 300
_LEAD_CHARS = 60
_BOILERPLATE_WEIGHT = 0.02
# Position of a node relative to a landmark node in the same page.
_ABSENT, _BEFORE, _AROUND, _SAME, _CHILD, _WITHIN, _AFTER = range(7)


def _match_hints(names: str) -> tuple[int, bool]:
    """Return the 1-based boilerplate category the names match (0 if none) and whether they match a content hint."""
    words = " ".join(re.findall("[A-Z]?[a-z]+|[A-Z]+", names)).lower()
    categories = (
        category
        for category, pattern in enumerate(_HINT_PATTERNS, 1)
        if pattern.search(words)
    )
    return next(categories, 0), bool(_CONTENT_HINT.search(words))


class NodeBatch:
    """The nodes of multiple pages, concatenated into flat arrays."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self.nodes = nodes = [node for page in pages for node in page.nodes]
        page_sizes = [len(page.nodes) for page in pages]
        self.roots = np.cumsum([0, *page_sizes[:-1]])
        self.page = np.repeat(np.arange(len(pages)), page_sizes)
        self.index = np.arange(len(nodes))
        self.depth = np.array([node.depth for node in nodes])
        # A root is its own parent here.
        self.parent = self.roots[self.page] + np.maximum(
            [node.parent for node in nodes], 0
        )
        tag_codes = {tag: code for code, tag in enumerate(_TAGS)}
        tag_codes |= {alias: tag_codes[tag] for alias, tag in _TAG_ALIASES.items()}
        self.tag = np.array([tag_codes.get(node.tag, 0) for node in nodes])
        self.is_text = self.has_tag(TEXT_TAG)
        self.kind = np.where(
            self.is_text, 0, np.where(self.has_tag(*_PROSE_TAGS), 1, 2)
        )
        self.chars = np.array([len(node.text) for node in nodes])
        self.plain = self.chars - np.array([node.link_chars for node in nodes])
        self.in_title = (
            np.array([node.text in page.title for page in pages for node in page.nodes])
            & self.is_text
        )
        style_ids: dict[str, int] = {}
        self.style = np.array(
            [style_ids.setdefault(node.names, len(style_ids)) for node in nodes]
        )
        self.hint, self.content_hint = np.array(
            [_match_hints(names) for names in style_ids]
        )[self.style].T
        self.anchor_hint = np.array(
            [bool(node.anchor and _match_hints(node.anchor)[0]) for node in nodes]
        )
        subtree_ends = (self.index + 1).tolist()
        parents = self.parent.tolist()
        for index in reversed(range(len(nodes))):
            subtree_ends[parents[index]] = max(
                subtree_ends[parents[index]], subtree_ends[index]
            )
        self.end = np.array(subtree_ends)

    def has_tag(self, *tags: str) -> np.ndarray:
        return np.array([tag in tags for tag in _TAGS])[self.tag]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including the node itself, for which ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's first top-scoring node, or -1 if no score is positive."""
        top_indices = np.lexsort((-scores, self.page))[self.roots]
        return np.where(scores[top_indices] > 0, top_indices, -1)[self.page]

    def relation(self, landmark: np.ndarray) -> np.ndarray:
        idx = self.index
        cases = [
            landmark < 0,
            self.end <= landmark,
            idx < landmark,
            idx == landmark,
            self.parent == landmark,
        ]
        return np.select(
            [*cases, idx < self.end[landmark]],
            [_ABSENT, _BEFORE, _AROUND, _SAME, _CHILD, _WITHIN],
            _AFTER,
        )

    def holders(self) -> np.ndarray:
        """Return each node's container: the nearest ancestor that is not prose such as a paragraph, list or heading."""
        is_prose = self.has_tag(TEXT_TAG, *_PROSE_TAGS) | (
            self.has_tag("div") & (self.end - self.index == 2)
        )
        container = np.where(is_prose, self.parent, self.index)
        while (container != container[container]).any():
            container = container[container]
        return container[self.parent]

    def trees(self) -> TreeBatch:
        columns = [
            combine_hashes(*parts, seed=seed)
            for seed, parts in enumerate(_extract_raw_features(self))
        ]
        features = (np.stack(columns, axis=1) % FEATURE_BUCKETS).astype(np.int16)
        return TreeBatch(
            np.where(self.depth > 0, self.parent, -1), self.depth, self.kind, features
        )

    def labelled_states(self) -> np.ndarray:
        """Return each node's target state for training.

        The article is the smallest container of all labelled text, plus its descendants that contain any of it.
        """
        n_labelled = self.below(
            self.is_text & np.array([node.is_main for node in self.nodes])
        )
        contains_all = (
            n_labelled == n_labelled[self.roots][self.page]
        ) & ~self.has_tag(TEXT_TAG, *_PROSE_TAGS)
        article = self.best(contains_all * (self.depth + 1))
        return np.where(
            n_labelled == 0,
            BOILERPLATE,
            np.where(self.relation(article) == _AROUND, WRAPPER, ARTICLE),
        )


def _find_landmarks(
    batch: NodeBatch, boilerplate_depth: np.ndarray, in_header: np.ndarray
) -> list[np.ndarray]:
    """Find each page's likeliest headline, the container of its lead text, and the container with the most prose."""
    containers = batch.holders()
    is_heading = (
        batch.is_text
        & batch.has_tag("h1", "h2", "h3")[batch.parent]
        & (batch.plain > 0)
    )
    scores = (
        4 * batch.has_tag("h1")[batch.parent]
        + 4 * batch.in_title
        - 3 * in_header
        - 6 * boilerplate_depth
    )
    headline = batch.best(
        is_heading * (scores + batch.in_title * np.minimum(batch.chars, 99) / 100)
    )
    weights = (
        _BOILERPLATE_WEIGHT ** np.minimum(boilerplate_depth + in_header, 4)
        * ~is_heading
    )
    lead = batch.best(
        np.minimum(batch.plain, _LEAD_CHARS) * weights * (batch.index > headline)
    )
    densest = batch.best(
        np.bincount(containers, batch.plain * weights, len(containers))
    )
    return [headline, np.where(lead >= 0, containers[lead], -1), densest]


def _extract_raw_features(batch: NodeBatch) -> list[tuple[np.ndarray, ...]]:
    """Return the feature crosses, each as a tuple of the small-integer arrays to combine."""
    nodes = batch.nodes
    tag = batch.tag
    kind = batch.kind
    parent = batch.parent
    chars = batch.below(batch.chars)
    non_link_chars = batch.below(batch.plain)
    text_ratio = non_link_chars / np.maximum(non_link_chars[batch.roots][batch.page], 1)
    # Ignore page-level wrappers: a form or a class like "has-sidebar" that encloses the headline and most of the
    # text does not make its descendants boilerplate.
    is_component = ~((batch.below(batch.has_tag("h1")) > 0) & (text_ratio > 0.5)) & (
        text_ratio < 0.98
    )
    is_boilerplate = batch.has_tag(*_BOILERPLATE_TAGS) | (
        (batch.hint > 0) & (batch.hint < _HEADER_HINT)
    )
    boilerplate_depth = batch.above(is_boilerplate & is_component)
    in_header = (
        batch.above(
            (batch.has_tag("header") | (batch.hint == _HEADER_HINT)) & is_component
        )
        > 0
    )
    article_depth = np.minimum(batch.above(batch.has_tag("article")), 2)
    in_main = batch.above(batch.has_tag("main") | (batch.content_hint > 0)) > 0
    has_article = (
        batch.below(batch.has_tag("article") & (boilerplate_depth == 0))[batch.roots][
            batch.page
        ]
        > 0
    )
    landmarks = _find_landmarks(batch, boilerplate_depth, in_header)
    headline_rel, lead_rel, densest_rel = map(batch.relation, landmarks)
    headline_container_rel = batch.relation(
        np.where(landmarks[0] >= 0, batch.holders()[landmarks[0]], -1)
    )
    style_hash = combine_hashes(tag, batch.style)
    matches_body_style = (
        sum((style_hash == style_hash[body]) & (body >= 0) for body in landmarks[1:])
        > 0
    )
    _, group, group_sizes = np.unique(
        combine_hashes(parent, style_hash), return_inverse=True, return_counts=True
    )
    group_text_ratio = np.bincount(group, non_link_chars)[group] / np.maximum(
        non_link_chars[parent], 1
    )
    link_density_bin = np.digitize(
        1 - non_link_chars / np.maximum(chars, 1), [0.001, 0.1, 0.3, 0.6, 0.9]
    )
    has_controls = batch.below(np.array([node.controls for node in nodes])) > 0
    is_notice = [
        len(node.text) <= _MAX_NOTICE_CHARS
        and bool(_NOTICE_WORDS.search(node.text.lower()))
        for node in nodes
    ]
    role = np.where(batch.is_text, len(_TAGS) + tag[parent], tag)
    return [
        (role,),
        (tag, tag[parent]),
        (batch.hint, is_component),
        (batch.hint > 0, kind[parent], kind),
        (batch.anchor_hint, headline_container_rel * batch.anchor_hint),
        (
            batch.has_tag("section"),
            article_depth,
            headline_container_rel,
            batch.style > 0,
        ),
        (batch.content_hint, batch.hint > 0, kind),
        (boilerplate_depth > 0, in_header, kind),
        (article_depth, has_article, in_main, kind),
        (np.digitize(chars, [1, 12, 30, 80, 200, 600, 2000]), kind),
        (link_density_bin, role),
        (link_density_bin, kind),
        (np.digitize(text_ratio, [0.02, 0.1, 0.3, 0.6, 0.9]), kind),
        (headline_rel, kind),
        (lead_rel, densest_rel, kind),
        (headline_container_rel, lead_rel, kind),
        (headline_rel, lead_rel, role),
        (matches_body_style, batch.style > 0, lead_rel, kind),
        (
            np.minimum(group_sizes[group], 3),
            np.digitize(group_text_ratio, [0.15, 0.5]),
            batch.style > 0,
            tag,
        ),
        (np.digitize(batch.end - batch.index, [3, 5, 9, 20]), has_controls, kind),
        (np.array(is_notice), batch.is_text),
    ]
