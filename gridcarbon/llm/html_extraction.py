"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM based content extraction via text density" (2011). Each node is scored
by characters per tag, penalized for links. The node with the highest sum of child densities locates
the article, and the minimum density on the path from the body to that node is the threshold for
including other subtrees. Content that the page marks as boilerplate is counted as link text.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from gridcarbon.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    parse_html,
)
from gridcarbon.llm.texts import map_texts, text_or_empty

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
_NON_ARTICLE_KEYWORDS = frozenset(
    "comment comments disqus related replies reply respond sponsored".split()
)
_LAYOUT_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog foot footer gdpr login menu modal nav
    navbar navigation newsletter notice overlay pager pagination popup promo search share sharing
    sidebar signup social sponsor subscribe toolbar topbar widget""".split()
)
_HEADER_KEYWORDS = frozenset({"banner", "header", "masthead"})
_ARTICLE_TAGS = ("article", "main")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Fraction of the maximum density sum that an unrelated subtree needs to count as article content.
_MIN_PART_SHARE = 0.5
# Minimum link count and link text fraction for a list or container to count as a menu.
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.8
_MENU_TAGS = CONTAINER_TAGS | {"ol", "table", "ul"}
# Minimum paragraph text in an article, and maximum length of a comment's leading author or date.
_MIN_ARTICLE_CHARS = 300
_SIGNATURE_CHARS = 40
_ENTRY_TAGS = ("article", "div", "li")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Map each (page_id, url, html) row to (page_id, url, text, n_chars).

    Rows are processed independently, so null or duplicate ids and URLs pass through. A page that
    is null, empty or has no article yields an empty string. There is no limit on page length or
    nesting depth.
    """
    html_df = pages.select("page_id", "url", text_or_empty("html"))
    extracted = map_texts(
        html_df, lambda html: [html_to_main_text(html)], "text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def html_to_main_text(html: str) -> str:
    """Return the article text in document order, one block per line, with whitespace collapsed."""
    nodes = parse_html(html)
    is_boilerplate = _flag_boilerplate(nodes)
    node_stats = _compute_node_stats(nodes, is_boilerplate)
    article_nodes = _select_article_nodes(nodes, node_stats)

    lines, block, is_content = [[]], None, []
    for node, stats in zip(nodes, node_stats, strict=True):
        inherits_content = (
            node.parent and is_content[node.parent.number] and not _is_menu(node, stats)
        )
        is_content.append(
            (node in article_nodes or inherits_content)
            and not is_boilerplate[node.number]
        )
        if node.tag in BLOCK_TAGS or node.block is not block:
            lines.append([])
            block = node.block
        if is_content[-1]:
            lines[-1].append(node.text)
    return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


@dataclass(slots=True)
class _NodeStats:
    """Text, tag and link statistics for a node's subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    # These counts exclude boilerplate descendants, so only actual links count as links.
    own_chars: int = 0
    own_link_chars: int = 0
    own_links: int = 0


def _compute_node_stats(
    nodes: list[Node], is_boilerplate: list[bool]
) -> list[_NodeStats]:
    in_link = [False]
    for node in nodes[1:]:
        in_link.append(in_link[node.parent.number] or "href" in node.attributes)

    node_stats = [_NodeStats() for _ in nodes]
    for node in nodes[:0:-1]:
        stats = node_stats[node.number]
        parent_stats = node_stats[node.parent.number]
        counts_as_link = in_link[node.number] or is_boilerplate[node.number]
        if not node.tag:
            stats.chars = stats.own_chars = len(node.text.strip())
            stats.link_chars = stats.own_link_chars = stats.chars * counts_as_link
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.tags += stats.tags + bool(node.tag)
        parent_stats.link_tags += stats.link_tags + bool(node.tag and counts_as_link)
        if not is_boilerplate[node.number]:
            parent_stats.own_chars += stats.own_chars
            parent_stats.own_link_chars += stats.own_link_chars
            parent_stats.own_links += stats.own_links + (node.tag == "a")

    page_link_ratio = node_stats[0].link_chars / max(node_stats[0].chars, 1)
    for node, stats in zip(nodes, node_stats, strict=True):
        if stats.chars > stats.link_chars:
            stats.density = _composite_density(stats, page_link_ratio)
            if node.parent:
                node_stats[node.parent.number].density_sum += stats.density
    return node_stats


def _composite_density(stats: _NodeStats, page_link_ratio: float) -> float:
    """Compute the paper's composite text density, adding one to counts that can be zero."""
    link_penalty = (
        stats.chars / (stats.chars - stats.link_chars) * (stats.link_chars + 1)
    )
    base = math.log(link_penalty + page_link_ratio * stats.chars + math.e)
    inverse_link_ratio = (
        (stats.chars + 1)
        / (stats.link_chars + 1)
        * (stats.tags + 1)
        / (stats.link_tags + 1)
    )
    return stats.chars / max(stats.tags, 1) * math.log(inverse_link_ratio, base)


def _select_article_nodes(nodes: list[Node], node_stats: list[_NodeStats]) -> set[Node]:
    """Select the container of the maximum density sum and other subtrees that meet the threshold."""
    best_node = max(nodes, key=lambda node: node_stats[node.number].density_sum)
    max_density_sum = node_stats[best_node.number].density_sum
    if not max_density_sum:
        return set()
    threshold = min(node_stats[node.number].density for node in best_node.path())
    containers = [node for node in best_node.path() if node.tag in CONTAINER_TAGS]
    article_root = next(
        (container for container in containers if container.tag in _ARTICLE_TAGS),
        containers[0],
    )

    def is_article_part(node: Node) -> bool:
        is_dense = (
            node_stats[node.number].density_sum >= _MIN_PART_SHARE * max_density_sum
        )
        if article_root.tag in _ARTICLE_TAGS:
            return is_dense and node.tag == article_root.tag
        is_heading = node.tag in HEADING_TAGS and node.parent is article_root.parent
        return is_dense or is_heading or _has_same_tag_and_class(node, article_root)

    selected = {article_root}
    ancestors = set(article_root.path()) - {article_root}
    traversed = set()
    for node in nodes:
        if node in ancestors:
            traversed.add(node)
        elif node.parent in traversed and node_stats[node.number].density >= threshold:
            (
                selected if node is article_root or is_article_part(node) else traversed
            ).add(node)
    return selected


def _has_same_tag_and_class(node: Node, article_root: Node) -> bool:
    css_class = article_root.attributes.get("class")
    is_distinctive = bool(css_class) or article_root.tag == "section"
    return (
        is_distinctive
        and node.tag == article_root.tag
        and node.attributes.get("class") == css_class
    )


def _is_menu(node: Node, stats: _NodeStats) -> bool:
    return (
        stats.own_links >= _MIN_MENU_LINKS
        and node.tag in _MENU_TAGS
        and stats.own_link_chars >= _MIN_MENU_LINK_DENSITY * stats.own_chars
    )


def _flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Return, for each node, whether it or one of its ancestors is boilerplate.

    Forms and layout containers are exempt if they wrap the article and most of the page's text.
    """
    char_counts = [len(node.text.strip()) for node in nodes]
    contains_article = [node.tag == "h1" or node.tag in _ARTICLE_TAGS for node in nodes]
    for node in nodes[:0:-1]:
        char_counts[node.parent.number] += char_counts[node.number]
        contains_article[node.parent.number] |= contains_article[node.number]

    is_boilerplate = [False]
    in_article = [False]
    comment_threads = _find_unlabeled_comment_threads(nodes, char_counts)
    for node in nodes[1:]:
        node_in_article = in_article[node.parent.number] or node.tag in _ARTICLE_TAGS
        wraps_article = (
            contains_article[node.number]
            and 2 * char_counts[node.number] > char_counts[0]
        )
        in_article.append(node_in_article)
        is_boilerplate.append(
            is_boilerplate[node.parent.number]
            or node in comment_threads
            or _has_boilerplate_markup(node, node_in_article, wraps_article)
        )
    return is_boilerplate


def _find_unlabeled_comment_threads(
    nodes: list[Node], char_counts: list[int]
) -> set[Node]:
    """Detect comment threads by structure: containers of bylined entries after the article."""
    article = _find_article_container(nodes)
    if article is None:
        return set()
    article_subtree, first_text_nodes = {article}, {}
    for node in nodes[article.number + 1 :]:
        if node.parent in article_subtree:
            article_subtree.add(node)
        elif node.text.strip():
            unseen = takewhile(
                lambda ancestor: ancestor not in first_text_nodes, node.path()
            )
            first_text_nodes.update(dict.fromkeys(unseen, node))

    entry_sizes = defaultdict(list)
    for node, text_node in first_text_nodes.items():
        has_byline = (
            char_counts[text_node.number] <= _SIGNATURE_CHARS
            and text_node.block.tag not in HEADING_TAGS
        )
        if (
            node.tag in _ENTRY_TAGS
            and has_byline
            and char_counts[text_node.number] < char_counts[node.number]
        ):
            entry_sizes[node.parent].append(char_counts[node.number])
    return {
        container
        for container, sizes in entry_sizes.items()
        if container.number > article.number
        and len(sizes) > 1
        and 2 * sum(sizes) > char_counts[container.number]
    }


def _find_article_container(nodes: list[Node]) -> Node | None:
    """Return the smallest element containing the page's last `h1` and enough paragraph text."""
    headline = next((node for node in reversed(nodes) if node.tag == "h1"), None)
    if headline is None:
        return None
    paragraph_chars = [
        len(node.text.strip()) * (node.block.tag == "p") for node in nodes
    ]
    for node in nodes[:0:-1]:
        paragraph_chars[node.parent.number] += paragraph_chars[node.number]
    return next(
        (
            node
            for node in headline.path()
            if paragraph_chars[node.number] >= _MIN_ARTICLE_CHARS
        ),
        None,
    )


def _has_boilerplate_markup(node: Node, in_article: bool, wraps_article: bool) -> bool:
    if node.tag in _BOILERPLATE_TAGS or (node.tag == "header" and not in_article):
        return True
    if node.tag == "form":
        return not wraps_article
    if not node.attributes or node.block.tag == "pre" or node.block.tag in HEADING_TAGS:
        return False
    attribute_text = " ".join(
        node.attributes.get(name) or "" for name in ("class", "id", "role")
    )
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(attribute_text)}
    if tokens & _NON_ARTICLE_KEYWORDS:
        return node.tag != "main"
    if wraps_article or node.tag in _ARTICLE_TAGS:
        return False
    return bool(
        tokens & _LAYOUT_KEYWORDS or (tokens & _HEADER_KEYWORDS and not in_article)
    )
