"""Detect boilerplate from a page's own markup: menus, notices, ads, forms and comments."""

import re

from laketier.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, PROSE_TAGS, Element

# Elements that are never part of an article.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
# Keywords in a class, id, role or aria-label that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that mark an element as the article.
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
# Names such as "has-comments" describe what an element contains, not its role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z][a-z0-9]*")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none""", re.IGNORECASE
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader\S* )?comments?|replies|leave a (?:comment|reply)|kommentare?"
    r"|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# Longer headings are not treated as section labels or as the source of an anchor id.
_MAX_HEADING_CHARS = 200


def remove_boilerplate(root: Element) -> Element:
    """Mark boilerplate elements as deleted in place and return the root."""
    for element in root.kept():
        element.is_deleted = _is_boilerplate(element, root)
    return root


def is_link_list(element: Element) -> bool:
    is_mostly_links = element.links > 1 and element.link_chars > 2 * element.plain_chars
    return is_mostly_links and element.tag not in PROSE_TAGS


def _is_boilerplate(element: Element, root: Element) -> bool:
    """Return whether the element's markup identifies it as boilerplate.

    Source code and wrappers around the title and most of the page are always kept.
    """
    if element.is_code or (
        element.holds_title and 2 * element.plain_chars > root.plain_chars
    ):
        return False
    keywords = _get_attribute_keywords(element)
    has_boilerplate_name = element.tag in BOILERPLATE_TAGS or bool(
        keywords & BOILERPLATE_KEYWORDS
    )
    if element.tag == "header" or "header" in keywords:
        is_content = bool(keywords & ARTICLE_KEYWORDS) or _is_content_header(element)
        return not is_content or (has_boilerplate_name and not element.holds_title)
    if element.is_main or element.tag in ("", "html", "body"):
        return False
    is_hidden = bool(element.attributes and _HIDDEN_PATTERN.search(element.attributes))
    return has_boilerplate_name or is_hidden or _is_comment_section(element)


def _get_attribute_keywords(element: Element) -> set[str]:
    """Extract keywords describing an element's role, skipping multi-word anchor ids and labels."""
    keywords = set()
    for attribute, value in (
        _NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
        if element.attributes
        else ()
    ):
        attribute = attribute.lower()
        tokens = _split_identifier(_QUALIFIER_PATTERN.sub("", value))
        is_anchor = attribute == "id" and (
            element.tag in HEADING_TAGS or element.tag == "section"
        )
        is_prose = attribute == "aria-label" or (
            is_anchor and tokens == _split_identifier(_get_heading_text(element))
        )
        if len(tokens) == 1 or not is_prose:
            keywords.update(tokens)
    return keywords


def _split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _get_heading_text(element: Element) -> str:
    heading = element.heading
    return heading.wording if heading and heading.chars <= _MAX_HEADING_CHARS else ""


def _is_content_header(header: Element) -> bool:
    """Return whether a header belongs to an article, section or table rather than to the site."""
    container = header.parent.block
    if header.tag in ("thead", "tr", "th") or (
        container.tag == "section" and not header.holds_title
    ):
        return True
    is_post = container.tag != "body" and bool(
        _get_attribute_keywords(container) & ARTICLE_KEYWORDS
    )
    return is_post or container.is_main or container.tag == "article"


def _is_comment_section(element: Element) -> bool:
    """Check for a comments heading, or an article nested in another that has its own body text."""
    if element.holds_title or element.tag not in CONTAINER_TAGS:
        return False
    outer_article = element.parent.article
    if element.tag == "article" and outer_article and outer_article.heading:
        return outer_article.chars - element.parent.chars > outer_article.heading.chars
    return bool(_COMMENTS_HEADING_PATTERN.fullmatch(_get_heading_text(element)))
