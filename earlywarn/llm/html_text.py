"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu 2013).

An article's paragraphs share one tag path from the root, and that path has long, well-punctuated text. Menus, teasers
and notices have separate paths with little text per node. Text length and punctuation are therefore aggregated per
path, smoothed across paths in the same container, fused into one score, and compared with the page's highest score.

Markup only weights these scores. A class like "ad" or "related" marks its element as a *box* (likely boilerplate),
which is kept only if its ratios outweigh the penalty. Only elements that HTML defines as non-article are ruled out.

Pages are processed independently, so there is no shuffle. Runtime is linear in page length at any nesting depth.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from earlywarn.llm.words import text_slices

# Tags by role: void elements, elements whose text is skipped, headings, layout containers and text blocks.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object audio video select textarea button label".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "div section article main td center nav aside header footer form menu dialog".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "p pre blockquote address ul ol li dl dt dd".split(),
    "table caption tr th figure figcaption details summary fieldset".split(),
)

# The open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer contentinfo
    copyright sidebar aside complementary byline notice cookie cookies consent gdpr popup modal dialog newsletter
    subscribe signup ad ads advert adverts advertisement banner promo sponsor sponsored comment comments
    respond""".split()
)
# Keywords about as common in articles as in boilerplate, and prefixes that identify modifier classes.
AMBIGUOUS_WORDS = frozenset(
    "widget related recommended share sharing social search alert reply replies discussion".split()
)
QUALIFIERS = frozenset("has with without no is category tag topic".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
TITLE_SEPARATOR = re.compile(r" [-|:·–—»]+ ")
PUNCTUATION = ".,;:!?。、，！？"

# Smoothing weight of the other paths in the same container.
NEIGHBOR_WEIGHT = 0.8

# Score multipliers for paths outside the page's article or main element, and outside the headline's container.
OUTSIDE_ARTICLE_WEIGHT = 0.02
OUTSIDE_HEADLINE_SECTION_WEIGHT = 0.1

# Score multipliers for a box by keyword type, and the minimum weighted length for a box to be scored.
BOILERPLATE_WEIGHT = 0.02
AMBIGUOUS_WEIGHT = 0.5
MIN_CONTAINER_LENGTH = 40


@dataclass(eq=False)
class _Path:
    """A tag path from the root, with totals for the text blocks at that path. ``length`` excludes link text."""

    tag: str = ""
    parent: "_Path | None" = None
    container: "_Path | None" = None
    article: "_Path | None" = None
    box: "_Path | None" = None
    weight: float = 1.0
    in_main: bool = False
    nodes: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0


@dataclass(eq=False)
class _Element:
    """An HTML element, with the count and total length of the text blocks in its subtree."""

    tag: str = ""
    parent: "_Element | None" = None
    names: frozenset[str] = frozenset()
    unread: bool = False
    blocks: int = 0
    length: int = 0
    holds_headline: bool = False
    path: _Path | None = None


class _Block(NamedTuple):
    element: _Element
    text: str
    link_length: int


class _BlockReader(HTMLParser):
    """Parse a page into text blocks and their enclosing elements, discarding inline markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element()]
        self.blocks = []
        self.title = ""
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_length = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_skipped = (
            tag in SKIPPED_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in BLOCK_TAGS:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self._current.tag)
            self._end_block()
        elif tag in ("html", "body") or not (is_skipped or self._current.unread):
            return
        self._current = _Element(
            tag,
            self._current,
            _extract_element_keywords(tag, attributes),
            is_skipped or self._current.unread,
        )
        self._open[tag] += 1
        self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._current.tag
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            if closed_tag in CONTAINER_TAGS or closed_tag in ("p", "li"):
                self._in_link = False
            self._open[closed_tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._parts.append(data)
            if self._in_link:
                self._link_length += len(data.strip())
        elif self._current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self.handle_endtag(self._current.tag)
        self._end_block()

    def _end_block(self) -> None:
        if self._parts and not self._current.unread:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    _Block(self._current, text, min(self._link_length, len(text)))
                )
            self._parts, self._link_length = [], 0


def extract_main_text(pages_df: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract article text from ``pages_df`` (``page_id``, ``url``, ``html``) as ``page_id``, ``url`` and ``text``.

    A path is content if it scores at least ``threshold`` times the page's highest score. Character references are
    decoded, whitespace is collapsed, and blocks are joined with a single space in document order.

    Pages are parsed in full, and malformed markup is repaired roughly as in a browser. Null or empty HTML, or a page
    without an article, yields an empty string. Ids and URLs pass through unchanged and may be null or duplicated.
    Empty input returns no rows.
    """
    if not 0 <= threshold <= 1:
        raise ValueError("the threshold is a share of the best score")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            texts = [
                main_text(html or "", threshold) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    html_df = pages_df.select("page_id", "url", make_valid_utf8("html").alias("text"))
    return html_df.mapInArrow(extract, html_df.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str, threshold: float = 0.3) -> str:
    """Extract the main text of one page by joining the blocks on its content paths."""
    reader = _BlockReader()
    # Python refuses to parse integers with thousands of digits, so map oversized character references to an invalid one.
    reader.feed(
        re.sub(r"&#[0-9]{100,};?", "&#0;", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    reader.close()
    paths = _measure_paths(reader.elements, reader.blocks)
    # A heading with sibling paragraphs counts as text even if it is a link.
    paragraph_parents = {
        path.parent
        for path in paths
        if path.tag == "p" and path.length > path.link_length
    }
    headings = {
        path
        for path in paths
        if path.tag == "h1"
        or (path.tag in HEADING_TAGS and path.parent in paragraph_parents)
    }
    candidates = {
        path
        for path in paths
        if path.weight and (path.length > path.link_length or path in headings)
    }
    blocks = [
        (block.element.path, block.text)
        for block in reader.blocks
        if block.element.path in candidates
    ]
    scores = _fused_scores(paths, list(dict.fromkeys(path for path, _ in blocks)))
    if not scores:
        return ""

    best_score, best_ratio = max(scores.values())
    content_paths = {
        path for path, (score, _) in scores.items() if score >= threshold * best_score
    }

    # Include descendants of content containers, however short. A box must also meet the weighted ratio threshold.
    included_paths = {path.container for path in content_paths}
    content_boxes = {
        path.box
        for path, (_, ratio) in scores.items()
        if path.weight * ratio >= threshold * best_ratio
    }
    for path in paths:
        if path.parent in included_paths and (
            path.box is not path or path in content_boxes
        ):
            included_paths.add(path)
    content_paths |= {path for path in scores if path.box and path in included_paths}
    content_indices = [
        index for index, (path, _) in enumerate(blocks) if path in content_paths
    ]
    output_blocks = [
        (path, text)
        for path, text in blocks[content_indices[0] : content_indices[-1] + 1]
        if path in included_paths
    ]
    # If the first heading matches part of the page title, an earlier h1 is just the site name.
    starts_with_title = output_blocks[0][0].tag in ("h2", "h3") and output_blocks[0][
        1
    ] in TITLE_SEPARATOR.split(reader.title)
    if not (starts_with_title or any(path.tag == "h1" for path, _ in output_blocks)):
        output_blocks = [
            (path, text)
            for path, text in blocks[: content_indices[0]]
            if path.tag == "h1" and path.length
        ][-1:] + output_blocks
    return " ".join(text for _, text in output_blocks)


def _extract_element_keywords(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Extract keywords that describe an element's role. Section and heading ids usually describe the topic instead."""
    keywords = set()
    for attribute in attributes.keys() & {"class", "id", "role", "itemprop"}:
        for name in attributes[attribute].split():
            words = [word.lower() for word in NAME_WORD.findall(name)]
            if attribute == "id" and (tag == "section" or tag in HEADING_TAGS):
                words = (
                    BOILERPLATE_WORDS.intersection(words)
                    if tag == "section" and len(words) <= 2
                    else ()
                )
                keywords.update(words, [f"#{name}"])
            else:
                keywords.update([name] if QUALIFIERS.intersection(words[:1]) else words)
    return frozenset(keywords)


def _measure_paths(elements: list[_Element], blocks: list[_Block]) -> list[_Path]:
    """Assign tag paths to elements and aggregate block statistics per path. Return parents before their children."""
    for block in blocks:
        block.element.blocks += 1
        block.element.length += len(block.text)
    for element in reversed(elements[1:]):
        element.holds_headline |= element.tag in ("h1", "main")
        element.parent.holds_headline |= element.holds_headline
        element.parent.blocks += element.blocks
        element.parent.length += element.length

    root = elements[0]
    article_counts = Counter(
        element.parent for element in elements if element.tag == "article"
    )
    root.path = _Path()
    root.path.container = root.path
    paths = {(): root.path}
    articles_with_paragraphs = set()
    for element in (element for element in elements[1:] if element.blocks):
        tag = element.tag
        keywords = element.names
        parent = element.parent.path
        # Containers without keywords can only be distinguished by position.
        is_anonymous = tag in ("div", "td") and not keywords and element.blocks > 1
        key = (
            parent,
            tag,
            keywords,
            tag == "article" and element.holds_headline,
            element if is_anonymous else None,
        )
        if key not in paths:
            in_content = parent.article or parent.in_main
            is_page_header = (tag == "header" or "header" in keywords) and not (
                in_content or keywords & ARTICLE_WORDS
            )
            # By HTML convention, multiple articles nested in an article with its own text are comments or teasers.
            is_comment_or_teaser = (
                tag == "article"
                and parent.article in articles_with_paragraphs
                and article_counts[element.parent] > 1
            )
            weight = (
                BOILERPLATE_WEIGHT
                if keywords & BOILERPLATE_WORDS
                else AMBIGUOUS_WEIGHT if keywords & AMBIGUOUS_WORDS else 1
            )
            if tag in BOILERPLATE_TAGS or is_page_header or is_comment_or_teaser:
                weight = 0
            # A form or a class such as "sidebar-left" may wrap the whole page.
            if (
                element.holds_headline
                and 2 * element.length > root.length
                and tag != "header"
            ):
                weight = 1
            path = paths[key] = _Path(tag, parent, weight=parent.weight * weight)
            path.box = path if weight < 1 else parent.box
            path.article = parent.article or (path if tag == "article" else None)
            path.in_main = parent.in_main or tag == "main"
            path.container = path.box or (
                path
                if tag in CONTAINER_TAGS and not parent.article
                else parent.container
            )
        element.path = paths[key]
        if tag == "p" and parent.article and not element.path.box:
            articles_with_paragraphs.add(parent.article)

    for element, text, link_length in blocks:
        element.path.nodes += 1
        element.path.length += len(text) - link_length
        element.path.link_length += link_length
        element.path.punctuation += sum(map(text.count, PUNCTUATION))
    return list(paths.values())


def _fused_scores(
    paths: list[_Path], candidates: list[_Path]
) -> dict[_Path, tuple[float, float]]:
    """Return ``(score, ratio)`` by candidate path. The score is the product of its smoothed length, ratio and weights.

    Smoothing lets headings, lists and quotations benefit from the scores of neighbouring paragraphs.
    """
    full_weight_paths = [path for path in candidates if not path.box]
    paths_per_container = Counter(path.container for path in full_weight_paths)
    has_main = any(path.in_main for path in full_weight_paths)
    near_headline = {
        path.container
        for path in full_weight_paths
        if path.tag == "h1" and paths_per_container[path.container] > 1
    }
    for path in paths:
        if path.parent in near_headline and not path.box:
            near_headline.add(path)
    # If the headline's container has body paragraphs, articles elsewhere are comments or teasers, not the main article.
    has_body_near_headline = any(
        p in near_headline and p.tag == "p" and p.nodes > 2 for p in full_weight_paths
    )
    has_article = any(
        p.article
        for p in full_weight_paths
        if p in near_headline or not has_body_near_headline
    )

    # Without an article element, score the sections around the headline as one group so that short ones count too.
    sections = set() if has_article else _headline_sections(paths)
    groups = defaultdict(list)
    for path in candidates:
        groups[None if path.container in sections else path.container].append(path)

    scores = {}
    for neighbours in groups.values():
        # Weight both ratios by length so that they can be summed across paths.
        features = [
            (p.length, p.length**2 / p.nodes, p.length * p.punctuation / p.nodes)
            for p in neighbours
        ]
        totals = [sum(feature) for feature in zip(*features)]
        for path, path_features in zip(neighbours, features):
            length, *weighted_ratios = (
                x + NEIGHBOR_WEIGHT * (total - x)
                for x, total in zip(path_features, totals)
            )
            if path.box and path.weight * length < MIN_CONTAINER_LENGTH:
                continue
            ratio = fused_ratio(
                *(weighted / max(length, 1) for weighted in weighted_ratios)
            )
            score = path.weight * length * ratio
            if (has_main and not path.in_main) or (has_article and not path.article):
                score *= OUTSIDE_ARTICLE_WEIGHT
            if (
                near_headline
                and path not in near_headline
                and path.container not in sections
            ):
                score *= OUTSIDE_HEADLINE_SECTION_WEIGHT
            scores[path] = score, ratio
    return scores


def fused_ratio(length_per_node: float, punctuation_per_node: float) -> float:
    """Score how prose-like text is, as the geometric mean of its length and its punctuation (plus one) per node."""
    return math.sqrt(length_per_node * (1 + punctuation_per_node))


def _headline_sections(paths: list[_Path]) -> set[_Path]:
    """Return the headline's container in ``main``, its siblings that contain prose, and the sections of ``main``."""
    main_paths = [
        path for path in paths if path.in_main and not (path.article or path.box)
    ]
    headline_container = next(
        (path.container for path in main_paths if path.tag == "h1"), None
    )
    if headline_container is None:
        return set()
    prose_containers = {
        path.container for path in main_paths if path.tag in ("p", "h2", "h3")
    }
    sections = {
        path
        for path in prose_containers
        if path.parent is headline_container.parent and path.tag != "main"
    }
    for path in main_paths:
        if path.tag == "section" or path.parent in sections:
            sections.add(path)
    return sections | {headline_container}
