"""Main text extraction from web pages using a site style tree.

All pages of a host are merged into one tree, where elements with the same path share a node
(Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003). Template content repeats
across pages, so the more a node varies, the higher its importance:

* *Presentation* importance is the entropy of the node's layouts (its sequences of children).
* *Content* importance is one minus the entropy of its text blocks' distribution across pages.

Low-importance subtrees are then pruned from each page. Rotating ads and user comments vary as much as
articles do, so semantic markup and link density are used as priors.

The merge is an aggregation over hashed paths, so no task has to hold all of a host's pages or its tree. Each
page is shuffled once, serialized and stripped of markup, to join it with the scores of its nodes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from tideweir.llm.dom import PROSE_TAGS, Element, Page, PageParser
from tideweir.llm.frames import (
    unique_column_name,
    checkpoint_step,
    text_or_empty,
    with_batch_column,
)

# Weight of presentation in a subtree's importance; the remainder comes from the subtree's content.
PRESENTATION_WEIGHT = 0.2

# Prior weights for text outside the article (when one can be identified) and for link text.
OUTSIDE_ARTICLE_WEIGHT = 0.15
LINK_TEXT_WEIGHT = 0.05

# A page's top-scoring subtree is protected from pruning if it is marked as the article or exceeds this importance.
MIN_BODY_IMPORTANCE = 0.1

# Nodes that appear on only one page get the maximum importance.
_DEFAULT_IMPORTANCE = (1.0, 1.0)

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+(\[[^\]]*\]|[^/?#:\s]*)"
)
_PAGE_FEATURES_SCHEMA = """struct<
    digest: bigint,
    layouts: array<struct<node: bigint, parent: bigint, label: string, layout: bigint>>,
    blocks: array<struct<node: bigint, block: bigint, n_chars: int>>>"""


def build_site_style_tree(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Build the style tree of each host, with one row per node.

    The output columns are ``node``, ``parent``, ``label``, ``n_pages``, ``presentation`` and ``content``.
    Root nodes have a null parent and use the host as their label. Pages are deduplicated by text within each
    host, and pages without a host are ignored. Both importance scores range from 0 to 1.
    """
    return _aggregate_style_tree(_extract_page_features(pages, url_col, html_col))


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    output_col: str = "text",
    min_importance: float = 0.35,
) -> DataFrame:
    """Add a column with each page's main text, pruning subtrees that score below ``min_importance``.

    The remaining text blocks are joined in order with ``\\n``. Character references are decoded, and whitespace
    within a block is collapsed. Null or empty HTML yields an empty string, and malformed markup is parsed on a
    best-effort basis. A page with no host, or the only page of its host, is scored using just the priors.
    Duplicate rows get identical results and don't cause their text to be treated as a template.
    Pages are never truncated, empty input yields empty output, and only ``output_col`` is overwritten.
    """
    features_df = _extract_page_features(pages, url_col, html_col)
    shared_nodes_df = checkpoint_step(
        _aggregate_style_tree(features_df)
        .where("n_pages > 1")
        .select("node", "presentation", "content")
    )
    key_col, packed_col, scores_col = (
        unique_column_name(pages, name) for name in ("page", "packed", "figures")
    )
    page_scores_df = (
        features_df.select("page", col("layouts.node").alias("nodes"))
        .distinct()
        .select("page", explode("nodes").alias("node"))
        .join(shared_nodes_df, "node")
        .groupBy(col("page").alias(key_col))
        .agg(collect_list(struct("node", "presentation", "content")).alias(scores_col))
    )

    def make_batch_parser():
        parser = PageParser()
        return lambda htmls: [parser.read(html).pack() for html in htmls.to_pylist()]

    def extract_batch(hosts, packed_pages, nodes_by_page) -> list[str]:
        texts = []
        for host, packed_page, nodes in zip(
            hosts.to_pylist(), packed_pages.to_pylist(), nodes_by_page.to_pylist()
        ):
            node_scores = {
                node["node"]: (node["presentation"], node["content"])
                for node in nodes or ()
            }
            texts.append(
                _extract_page_text(
                    Page.unpack(packed_page), host, node_scores, min_importance
                )
            )
        return texts

    keyed_df = pages.withColumn(key_col, _page_key(url_col, html_col))
    parsed_df = with_batch_column(
        keyed_df, packed_col, "binary", make_batch_parser, text_or_empty(html_col)
    )
    # The scores are so repetitive that their file size doesn't indicate whether they are safe to broadcast.
    joined_df = parsed_df.join(
        checkpoint_step(page_scores_df).hint("shuffle_hash"), key_col, "left"
    )
    inputs = (_extract_host(url_col), col(packed_col), col(scores_col))
    extracted_df = with_batch_column(
        joined_df, output_col, "string", lambda: extract_batch, *inputs
    )
    return extracted_df.drop(*{key_col, packed_col, scores_col} - {output_col})


def _extract_host(url_col: str) -> Column:
    return lower(regexp_extract(text_or_empty(url_col), _HOST_PATTERN, 1))


def _page_key(url_col: str, html_col: str) -> Column:
    return struct(
        xxhash64(_extract_host(url_col)).alias("host"),
        xxhash64(text_or_empty(html_col)).alias("html"),
    )


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


def _compute_node_ids(page: Page, host: str) -> list[int]:
    """Return the style tree node id of each element.

    Among siblings with the same label, containers are distinguished by position, while prose elements share a node.
    """
    node_ids = [_hash_text(host)]
    sibling_counts = Counter()
    for element in page.elements[1:]:
        path_segment = element.traits.label
        if element.tag not in PROSE_TAGS or element.tag == "td":
            sibling_counts[element.parent, path_segment] += 1
            path_segment = (
                f"{path_segment} {sibling_counts[element.parent, path_segment]}"
            )
        node_ids.append(_hash_text(path_segment, node_ids[element.parent]))
    return node_ids


def _extract_page_features(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Extract each page's hashed node layouts and text blocks, plus a digest of its non-boilerplate text."""

    def make_feature_extractor():
        parser = PageParser()

        def extract_features(host: str, html: str) -> tuple:
            page = parser.read(html)
            elements = page.elements
            node_ids = _compute_node_ids(page, host)
            layouts = {}
            for node_id, element in zip(node_ids, elements):
                if node_id not in layouts:
                    layout = _hash_text(
                        " ".join(
                            [elements[child].traits.label for child in element.children]
                        )
                    )
                    parent_and_label = (
                        (node_ids[element.parent], element.traits.label)
                        if element.parent >= 0
                        else (None, host)
                    )
                    layouts[node_id] = (node_id, *parent_and_label, layout)
            blocks = [
                (node_ids[idx], _hash_text(text), len(text))
                for idx, text in page.blocks
            ]
            is_boilerplate = _flag_boilerplate(elements)
            content_blocks = [
                block
                for block, (idx, _) in zip(blocks, page.blocks)
                if not is_boilerplate[idx]
            ]
            return (
                _hash_text(repr(content_blocks), node_ids[0]),
                list(layouts.values()),
                list(dict.fromkeys(blocks)),
            )

        return lambda hosts, htmls: list(
            map(extract_features, hosts.to_pylist(), htmls.to_pylist())
        )

    with_host_df = pages.select(
        _page_key(url_col, html_col).alias("page"),
        _extract_host(url_col).alias("host"),
        text_or_empty(html_col).alias("html"),
    ).where("host != ''")
    features_df = with_batch_column(
        with_host_df,
        "trace",
        _PAGE_FEATURES_SCHEMA,
        make_feature_extractor,
        col("host"),
        col("html"),
    )
    return checkpoint_step(features_df.select("page", "trace.*"))


def _aggregate_style_tree(features_df: DataFrame) -> DataFrame:
    deduped_df = features_df.groupBy("digest").agg(
        F.min(struct("page", "layouts", "blocks")).alias("trace")
    )
    # With c pages per layout and m pages in total, the base-m entropy is 1 - sum(c ln c) / (m ln m).
    layout_stats_df = (
        deduped_df.select(inline("trace.layouts"))
        .groupBy("node", "parent", "label", "layout")
        .count()
        .groupBy("node", "parent", "label")
        .agg(
            F.sum("count").alias("n_pages"),
            expr("sum(count * ln(count)) / sum(count) AS layout_spread"),
        )
    )
    # A block that appears on c of m pages has entropy ln c / ln m. Blocks are weighted by character count.
    block_stats_df = (
        deduped_df.select(inline("trace.blocks"))
        .groupBy("node", "block")
        .agg(count("*").alias("count"), F.sum("n_chars").alias("n_chars"))
        .groupBy("node")
        .agg(expr("sum(n_chars * ln(count)) / sum(n_chars) AS block_spread"))
    )

    def build_importance_expr(spread_col: str) -> str:
        """Build the importance SQL expression, weighting repetition across m pages by a confidence of 1 - 1/m.

        Rounding masks floating-point differences caused by summation order.
        """
        return f"round(1 - coalesce(try_divide({spread_col}, ln(n_pages)), 0) * (1 - 1 / n_pages), 9)"

    return layout_stats_df.join(block_stats_df, "node", "left").selectExpr(
        "node",
        "parent",
        "label",
        "n_pages",
        f"{build_importance_expr('layout_spread')} AS presentation",
        f"{build_importance_expr('block_spread')} AS content",
    )


def _extract_page_text(
    page: Page,
    host: str,
    node_scores: Mapping[int, tuple[float, float]],
    min_importance: float,
) -> str:
    elements = page.elements
    presentation, content = zip(
        *(
            node_scores.get(node_id, _DEFAULT_IMPORTANCE)
            for node_id in _compute_node_ids(page, host)
        )
    )
    is_boilerplate = _flag_boilerplate(elements)
    articles = _find_enclosing_articles(elements)
    # Score each element by the length of its direct text, weighted by content importance and the priors.
    scores = [
        0 if is_excluded else importance * _link_weighted_length(element)
        for element, importance, is_excluded in zip(elements, content, is_boilerplate)
    ]
    protected = set()
    if (body_idx := _find_article_body(elements, scores, articles)) is not None:
        protected, article_indices = _find_protected_elements(
            elements, body_idx
        ), _find_article_elements(elements, scores, articles, body_idx)
        scores = [
            score if idx in article_indices else score * OUTSIDE_ARTICLE_WEIGHT
            for idx, score in enumerate(scores)
        ]

    subtree_scores = _compute_subtree_sums(elements, scores)
    subtree_chars = _compute_subtree_sums(
        elements, [element.n_chars for element in elements]
    )
    keep_mask = [True]
    for idx, element in enumerate(elements[1:], start=1):
        importance = subtree_scores[idx] / (subtree_chars[idx] or 1)
        if element.children:
            importance += PRESENTATION_WEIGHT * (presentation[idx] - importance)
        keep_mask.append(
            keep_mask[element.parent]
            and (idx in protected or importance >= min_importance)
        )

    def is_main_content(idx: int) -> bool:
        is_article_prose = idx in protected and idx >= body_idx
        return keep_mask[idx] and (
            is_article_prose or scores[idx] >= min_importance * elements[idx].n_chars
        )

    return "\n".join([text for idx, text in page.blocks if is_main_content(idx)])


def _link_weighted_length(element: Element) -> float:
    """Return the text length with link text down-weighted. Headlines are exempt because they are often links."""
    return element.n_chars - (
        0 if element.tag == "h1" else (1 - LINK_TEXT_WEIGHT) * element.n_link_chars
    )


def _flag_boilerplate(elements: list[Element]) -> list[bool]:
    """Flag the elements inside sections marked up as boilerplate, such as menus, ads or comments.

    The markup is ignored for an article's own header, and for wrappers that contain the headline and most of the text.
    """
    n_chars = _compute_subtree_sums(elements, [element.n_chars for element in elements])
    n_headlines = _compute_subtree_sums(
        elements, [element.tag in ("h1", "main") for element in elements]
    )
    articles = _find_enclosing_articles(elements)
    flags = [False]
    for idx, element in enumerate(elements[1:], start=1):
        is_boilerplate = element.traits.is_surrounding
        if is_boilerplate and n_headlines[idx]:
            is_wrapper = (
                element.tag in ("div", "form", "main", "article")
                and 2 * n_chars[idx] > n_chars[0]
            )
            is_boilerplate = not (
                is_wrapper
                or (articles[idx] is not None and "header" in element.traits.label)
            )
        flags.append(is_boilerplate or flags[element.parent])
    return flags


def _find_enclosing_articles(elements: list[Element]) -> list[int | None]:
    """Return the index of each element's nearest ancestor-or-self marked as an article or main content, if any."""
    articles: list[int | None] = [None]
    for idx, element in enumerate(elements[1:], start=1):
        articles.append(idx if element.traits.is_content else articles[element.parent])
    return articles


def _find_article_body(
    elements: list[Element], scores: list[float], articles: list[int | None]
) -> int | None:
    """Return the first container whose direct text and paragraphs score highest, or None if it is template content."""
    containers = []
    container_scores = Counter()
    container_chars = Counter()
    for idx, element in enumerate(elements):
        containers.append(
            containers[element.parent]
            if element.tag in PROSE_TAGS and element.tag != "td"
            else idx
        )
        container_scores[containers[idx]] += scores[idx]
        container_chars[containers[idx]] += element.n_chars
    # A marked article with a headline takes precedence, regardless of how much text is outside it.
    has_marked_article = any(
        element.tag == "h1" and scores[i] and articles[i]
        for i, element in enumerate(elements)
    )
    candidates = [i for i in container_scores if articles[i] or not has_marked_article]
    body_idx = max(
        candidates,
        key=lambda i: container_scores[i]
        * (OUTSIDE_ARTICLE_WEIGHT if articles[i] is None else 1),
    )
    threshold = MIN_BODY_IMPORTANCE if articles[body_idx] is None else 0
    return (
        body_idx
        if container_scores[body_idx] > threshold * container_chars[body_idx]
        else None
    )


def _find_article_elements(
    elements: list[Element],
    scores: list[float],
    articles: list[int | None],
    body_idx: int,
) -> set[int]:
    """Return the indices of the elements that make up the article.

    Prefer the marked article enclosing ``body_idx``. Otherwise use the range from the headline to the body's
    last similar sibling, falling back to the whole page.
    """
    end = _get_subtree_range(elements, body_idx).stop
    headlines = [
        i
        for i in range(end)
        if elements[i].tag == "h1" and 2 * scores[i] > elements[i].n_chars
    ]
    if articles[body_idx] is not None:
        return {
            *_get_subtree_range(elements, articles[body_idx]),
            *(i for i in headlines[-1:] if articles[i] is not None),
        }
    if not headlines or body_idx == 0:
        return set(range(len(elements)))
    if headlines[-1] < body_idx:
        for sibling in elements[elements[body_idx].parent].children:
            if elements[sibling].traits.label in (
                elements[body_idx].traits.label,
                *PROSE_TAGS,
            ):
                end = max(end, _get_subtree_range(elements, sibling).stop)
    return set(range(min(headlines[-1], body_idx), end))


def _find_protected_elements(elements: list[Element], body_idx: int) -> set[int]:
    """Return the indices exempt from pruning: the body, its plain paragraphs, lists and tables, and its ancestors."""
    protected = {body_idx}
    for idx in _get_subtree_range(elements, body_idx):
        if (
            elements[idx].parent in protected
            and elements[idx].traits.label in PROSE_TAGS
        ):
            protected.add(idx)
    while (body_idx := elements[body_idx].parent) >= 0:
        protected.add(body_idx)
    return protected


def _get_subtree_range(elements: list[Element], root_idx: int) -> range:
    last_idx = root_idx
    while elements[last_idx].children:
        last_idx = elements[last_idx].children[-1]
    return range(root_idx, last_idx + 1)


def _compute_subtree_sums(elements: list[Element], values: list) -> list:
    """Sum ``values`` over each element's subtree."""
    sums = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums
