"""Extract the main content of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's density
is its characters per tag, penalized by its link ratio. The article is located around the node whose
children have the highest total density. The minimum density on the path from the body to that node
is the threshold for including other content.

Text that the markup identifies as boilerplate, such as menus or comments, is scored as link text and
never returned, because density alone can't distinguish a long comment from an article paragraph.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pulsemart.llm.batches import register_pickle_by_value
from pulsemart.llm.dom import HEADING_TAGS, Node, parse
from pulsemart.llm.rows import sanitize_text

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe
    """.split())
CONTAINER_TAGS = frozenset("article body div form main section td".split())
LISTING_TAGS = frozenset("div dl ol section table ul".split())

# Modifier classes such as "has-sidebar" describe the page rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_MIN_ARTICLE_CHARS = 200


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main content of ``html`` into ``text``, overwriting that column if it exists.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages yield an empty string. Malformed, long and
    deeply nested markup is parsed in full, and an unterminated tag or comment extends to the end of
    the page. Rows are processed independently with no shuffle. Empty input produces empty output.
    """
    register_pickle_by_value()

    @arrow_udf("string")
    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py()) for html in batch], pa.string()
        )

    return pages.withColumn("text", extract_batch(sanitize_text("html")))


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    blocks = groupby(_Page(parse(html)).story(), key=lambda node: node.block)
    lines = (
        " ".join("".join(node.text for node in nodes).split()) for _, nodes in blocks
    )
    return "\n".join(filter(None, lines))


@dataclass(slots=True)
class _Tally:
    """Statistics for a node's subtree. Boilerplate (``furniture_chars``) counts as link text."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    furniture_chars: int = 0
    landmarks: frozenset[str] = frozenset()
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    def add(self, child: "_Tally", tag: str) -> None:
        self.chars += child.chars
        self.tags += child.tags + bool(tag)
        self.link_chars += child.link_chars
        self.link_tags += child.link_tags + (tag == "a" or child.is_furniture)
        self.furniture_chars += child.furniture_chars
        if child.landmarks:
            self.landmarks |= child.landmarks

    def holds_story(self) -> bool:
        """Return whether this node wraps the main content, regardless of boilerplate markers."""
        has_text = (
            "article" in self.landmarks
            or self.chars - self.link_chars >= _MIN_ARTICLE_CHARS
        )
        return "main" in self.landmarks or ("h1" in self.landmarks and has_text)

    def is_link_list(self) -> bool:
        anchor_chars = self.link_chars - self.furniture_chars
        plain_chars = self.chars - self.link_chars
        return self.link_tags > 1 and anchor_chars > plain_chars

    def composite_density(self, page_link_ratio: float) -> float:
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        link_weight = (
            self.chars * self.link_chars / max(self.chars - self.link_chars, 1)
        )
        base = log(link_weight + page_link_ratio * self.chars + e)
        inverse_link_ratio = (
            self.chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        )
        return self.chars / tags * log(inverse_link_ratio, base)


class _Page:
    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.tallies = stats = [_Tally(len(node.text.strip())) for node in nodes]
        boilerplate_flags = list(_flag_boilerplate_markup(nodes))
        for idx in reversed(range(1, len(nodes))):
            node, node_stats = nodes[idx], stats[idx]
            if node.tag in ("h1", "article", "main"):
                node_stats.landmarks |= {node.tag}
            if boilerplate_flags[idx] and not node_stats.holds_story():
                node_stats.is_furniture, node_stats.furniture_chars = (
                    True,
                    node_stats.chars,
                )
            if node_stats.is_furniture or node.tag == "a":
                node_stats.link_chars, node_stats.link_tags = (
                    node_stats.chars,
                    node_stats.tags,
                )
            stats[node.parent].add(node_stats, node.tag)

        link_ratio = max(stats[0].link_chars, 1) / max(stats[0].chars, 1)
        for idx, node_stats in enumerate(stats):
            node_stats.density = node_stats.composite_density(link_ratio)
            if idx and not node_stats.is_furniture:
                stats[nodes[idx].parent].density_sum += node_stats.density

    def story(self) -> Iterator[Node]:
        """Yield the article's text nodes in document order."""
        nodes, stats = self.nodes, self.tallies
        path = [max(self._search_area(), key=lambda idx: stats[idx].density_sum)]
        while path[-1]:
            path.append(nodes[path[-1]].parent)
        threshold = min(stats[idx].density for idx in path)
        root, path_indices = self._root(path), set(path)

        def is_noise(idx: int) -> bool:
            if (
                idx in path_indices
                or nodes[idx].tag not in LISTING_TAGS
                or stats[idx].density >= threshold
            ):
                return False
            return stats[idx].is_link_list() or not nodes[idx].parent

        for section in self._twins(root):
            if section == root or stats[section].density >= threshold:
                yield from (
                    nodes[idx]
                    for idx in self._walk(section, is_noise)
                    if nodes[idx].text
                )

    def _walk(
        self, root: int, is_noise: Callable[[int], bool] | None = None
    ) -> Iterator[int]:
        """Yield the indices of a node and its descendants, pruning boilerplate and noise subtrees."""
        idx, end = root, self.nodes[root].end
        while idx < end:
            if self.tallies[idx].is_furniture or (is_noise and is_noise(idx)):
                idx = self.nodes[idx].end
            else:
                yield idx
                idx += 1

    def _search_area(self) -> list[int]:
        """Return the subtree of a unique article, main or h1-headed section, or else all nodes."""
        all_indices = list(self._walk(0))
        articles, mains = (
            [
                idx
                for idx in all_indices
                if self.nodes[idx].tag == tag and self.tallies[idx].chars
            ]
            for tag in ("article", "main")
        )
        articles_with_h1 = [
            idx for idx in articles if "h1" in self.tallies[idx].landmarks
        ]
        sections_with_h1 = [
            idx for idx in self._headed() if self.tallies[idx].holds_story()
        ]
        for candidates in (articles_with_h1, sections_with_h1, articles, mains):
            if len(candidates) == 1:
                return list(self._walk(candidates[0]))
        return all_indices

    def _headed(self) -> set[int]:
        """Return the indices of elements with a direct ``h1`` child, excluding the body."""
        return {
            self.nodes[idx].parent
            for idx in self._walk(0)
            if self.nodes[idx].tag == "h1"
        } - {0}

    def _root(self, path: list[int]) -> int:
        """Return the container on the ancestor path that wraps the full article and its headline."""
        nodes, h1_parents = self.nodes, self._headed()
        containers = [idx for idx in path if nodes[idx].tag in CONTAINER_TAGS]
        return min(
            containers,
            key=lambda idx: (nodes[idx].tag != "article", idx not in h1_parents),
        )

    def _twins(self, root: int) -> list[int]:
        """Return the root and its siblings with the same tag and class, which an article may span."""

        def sibling_key(node: Node) -> tuple:
            return node.parent, node.tag, node.attributes.get("class")

        root_node = self.nodes[root]
        if root_node.tag == "article" or not (
            root_node.attributes.get("class") or root_node.tag == "section"
        ):
            return [root]
        return [
            idx
            for idx in self._walk(root_node.parent)
            if sibling_key(self.nodes[idx]) == sibling_key(root_node)
        ]


def _flag_boilerplate_markup(nodes: list[Node]) -> Iterator[bool]:
    """Yield whether each node's markup identifies it as boilerplate.

    A header inside an article is treated as content, and a nested article as a comment.
    """
    article_end = code_end = 0
    for idx, node in enumerate(nodes):
        markers = {node.tag} & BOILERPLATE_TAGS
        if node.attributes and node.tag not in HEADING_TAGS and idx >= code_end:
            attribute_text = " ".join(
                node.attributes.get(key) or "" for key in ("class", "id", "role")
            )
            words = _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", attribute_text))
            markers |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
        if idx < article_end:
            markers = (markers - {"header"}) | ({node.tag} & {"article"})
        elif node.tag == "article":
            article_end = node.end
        if node.tag in ("pre", "code"):
            code_end = max(code_end, node.end)
        yield bool(markers)
