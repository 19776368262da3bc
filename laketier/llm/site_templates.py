"""Extract the main text of web pages by detecting and removing site templates.

Menus, footers, notices and ads are detected as DOM subtrees that recur across a site's pages. The
first pass hashes each block's subtree and Spark counts the hashes per host. The second pass removes
the recurring subtrees. Boilerplate that frequency cannot detect, such as reader comments or the
menu of a two-page site, is identified by its markup and its position outside the article.

Counts are pre-aggregated before the shuffle, so no task needs to hold all of a host's pages.
"""

import re
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    struct,
)
from xxhash import xxh3_64_intdigest

from laketier.llm.frames import (
    Columns,
    ensure_parallelism,
    stored,
    make_text_udf,
    unpack_rows,
)
from laketier.llm.furniture import is_link_list, remove_boilerplate
from laketier.llm.html_tree import CONTAINER_TAGS, LIST_TAGS, PROSE_TAGS, Element, parse
from laketier.operators.skew import lookup_join
from laketier.sources.scratch import materialize


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for detecting a host's template. Pages with the same article are counted once.

    A subtree must appear on at least ``min_pages`` pages and ``min_share`` of the host's pages,
    which caps a template at the block count of ``1 / min_share`` average pages. Articles can quote
    each other, so their paragraphs are removed only at a frequency of ``prose_share`` or higher.
    """

    min_pages: int = 3
    min_share: float = 0.02
    prose_share: float = 0.8


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or ``www.``, or null if there is none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


@stored
def site_templates(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Build a ``template`` per ``host``, mapping subtree hashes to the share of pages with them."""
    outline = make_text_udf(_extract_outlines, "article long, subtrees array<long>")(
        "row.html"
    )
    outlines = (
        _pack_with_host(pages)
        .where(isnotnull("host"))
        .select("host", outline.alias("outline"))
    )
    deduped = outlines.select("host", "outline.*").groupBy("host", "article")
    deduped = materialize(deduped.agg(F.min("subtrees").alias("subtrees")))

    page_counts = deduped.groupBy("host").agg(count("*").alias("pages"))
    counts = deduped.select("host", explode("subtrees").alias("subtree"))
    counts = (
        counts.groupBy("host", "subtree")
        .count()
        .where(col("count") >= recurrence.min_pages)
    )
    shares = lookup_join(
        materialize(counts), materialize(page_counts), ["host"], "inner"
    )
    shares = shares.withColumn("share", expr("float(count / pages)"))
    template = map_from_entries(collect_list(struct("subtree", "share"))).alias(
        "template"
    )
    return (
        shares.where(col("share") >= recurrence.min_share).groupBy("host").agg(template)
    )


def extract_main_text(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add ``text`` (the article's blocks joined by spaces) to pages with ``url`` and ``html``.

    Null or empty HTML yields an empty string. Pages without a host have no template and use only
    markup heuristics. Duplicate pages count once towards a template, but each still gets its text.
    """

    def extract_batch(htmls: pa.Array, templates: pa.Array) -> Columns:
        def extract_page(html: str, template: pa.Scalar) -> str:
            columns = template.values.flatten() if template.is_valid else []
            shares = dict(
                zip(*(column.to_numpy().tolist() for column in columns), strict=True)
            )
            return _render_main_text(parse(html), shares, recurrence.prose_share)

        return [list(map(extract_page, htmls.to_pylist(), templates))]

    joined = lookup_join(
        _pack_with_host(pages), site_templates(pages, recurrence), ["host"]
    )
    text = make_text_udf(extract_batch, "text string")("row.html", "template")["text"]
    return unpack_rows(joined, {"text": text})


def _pack_with_host(pages: DataFrame) -> DataFrame:
    host = extract_host(col("url")).alias("host")
    return ensure_parallelism(pages).select(host, struct("*").alias("row"))


def _extract_outlines(htmls: pa.Array) -> Columns:
    """Return a hash of each page's non-boilerplate text and the hashes of all its block subtrees."""
    article_hashes, subtree_hashes = [], []
    for root in map(parse, htmls.to_pylist()):
        blocks = (
            element
            for element in root.kept()
            if element.block is element and element.chars
        )
        subtree_hashes.append(sorted({block.digest for block in blocks}))
        article_hashes.append(
            xxh3_64_intdigest(remove_boilerplate(root).text().encode()) >> 1
        )
    return [article_hashes, subtree_hashes]


def _render_main_text(
    root: Element, template: Mapping[int, float], prose_share: float
) -> str:
    parts = _find_article_elements(remove_boilerplate(root), template)
    total_chars = sum(part.chars for part in parts)
    descendants = (
        element for part in parts for element in part.kept() if element is not part
    )
    blocks = [
        el for el in descendants if el.block is el and el.chars and not el.holds_title
    ]
    # If every block recurs, the article is a duplicate; only more frequent blocks are template.
    parts_with_text = [part for part in parts if part.own_chars]
    baseline_share = min(
        (template.get(block.digest, 0) for block in blocks + parts_with_text), default=0
    )
    for block in blocks:
        share = template.get(block.digest, 0)
        is_small = 2 * block.chars < total_chars
        is_small_container = is_small and block.tag in CONTAINER_TAGS
        is_template = share > baseline_share and (
            is_small_container or share >= prose_share
        )
        block.is_deleted = is_template or (is_small and is_link_list(block))
    return " ".join(filter(None, (part.text() for part in parts)))


def _find_article_elements(root: Element, template: Collection[int]) -> list[Element]:
    """Return the elements that make up the article, in document order."""
    scope = next((element for element in root.kept() if element.is_main), root)
    elements = [element for element in scope.kept() if element.chars]
    titles = [element for element in elements if element.tag == "h1"]
    title = min(titles, key=lambda heading: heading.digest in template, default=None)
    articles = (element for element in elements if element.tag == "article")
    best = max(articles, key=lambda el: (el.holds_title, el.plain_chars), default=None)
    if best and best.holds_title:
        return [best]
    scores = _score_containers(elements, title, template)
    # An article element without the title may only be a teaser.
    if best and 2 * best.plain_chars >= max(scores.values(), default=0):
        parts = {best}
    elif scores:
        best = max(scores, key=scores.get)
        # An article can span similar containers, with headings or a lead paragraph between them.
        similar = {
            el
            for el in scores
            if _get_element_signature(el) == _get_element_signature(best)
        }
        siblings = (el for el in elements if el.parent is best.parent)
        related = (el for el in siblings if el in similar or _is_content(el))
        parts = {best, *(el for el in related if el.digest not in template)}
    else:
        return [title] if title else []
    is_site_name = title and title.digest in template and best.digest not in template
    if title and not is_site_name and not any(part.holds_title for part in parts):
        parts.add(title)
    return [element for element in elements if element in parts]


def _is_content(element: Element) -> bool:
    """Return whether the element is prose (excluding ``td``) or a list of mostly non-link text."""
    if element.tag in LIST_TAGS:
        return element.plain_chars > element.link_chars
    return element.tag in PROSE_TAGS and element.tag != "td"


def _get_element_signature(element: Element) -> tuple[str, str]:
    return element.tag, re.sub(r"\d+", "", element.attributes)


def _score_containers(
    elements: list[Element], title: Element | None, template: Collection[int]
) -> dict[Element, float]:
    """Score each container by the amount of page-specific prose it directly contains.

    Link text is ignored and template text is heavily downweighted. Scores decay with distance from
    the title, because comments follow an article and can be longer than the article itself.
    """
    containers: dict[Element | None, Element] = {}
    scores: Counter[Element] = Counter()
    title_index = 0
    for element in elements:
        is_title_cell = element.tag == "td" and element.holds_title
        is_container = (
            element.tag in CONTAINER_TAGS
            or is_title_cell
            or element.parent not in containers
        )
        container = containers[element] = (
            element if is_container else containers[element.parent]
        )
        if element is title:
            title_index = len(scores) - (container in scores)
        elif element.plain_chars and element.own_chars:
            weight = 0.5 if element.block.tag in CONTAINER_TAGS else 1
            is_page_specific = element.block.digest not in template
            scores[container] += element.own_chars * (
                weight if is_page_specific else 0.01
            )
    return {
        container: score / (1 + abs(index - title_index)) if title else score
        for index, (container, score) in enumerate(scores.items())
    }
