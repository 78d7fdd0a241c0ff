"""Tests for HTML main text extraction. All test pages are synthetic."""

import html
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earlywarn.llm.html_text import extract_main_text, main_text, page_texts
from earlywarn.storage import create_small_dataframe
from tests.llm.corpora import generate_prose

PARAGRAPHS = [
    generate_prose(1, 70),
    "Short.",
    generate_prose(2, 90),
    generate_prose(3, 40),
]
ARTICLE = " ".join(["Headline", *PARAGRAPHS])
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_prose(n, 5)}</a>' for n in range(10, 30))
    + "</ul>"
)
NOTE = generate_prose(4, 20)
COMMENT_DIVS = "".join(
    f"<div><b>Reader</b><p>{generate_prose(n, 45)}</p></div>" for n in range(40, 48)
)
COMMENT_ARTICLES = COMMENT_DIVS.replace("div>", "article>")
FRAGMENTS = [
    *"<p> </p> <div> </div> <h1> <h2> <article> <svg> </svg> <li> <nav> <![ <!-- < &# x".split(),
    LINKS,
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>Headline</h1></header>{BODY}
        <footer>{NOTE}</footer><section id=comments>{COMMENT_DIVS}</section></article></main><aside><p>{NOTE}</aside>""",
    "classes": f"""<div class="page with-sidebar"><div class=cookieNotice>{NOTE}</div><div class=post><div
        class=entry-header><h1>Headline</h1></div><div class=entry-content>{BODY}<div class="ad-slot">{NOTE}</div>
        </div></div><div class=comment-list>{COMMENT_DIVS}</div><div id=sidebar><p>{NOTE}{LINKS}</div></div>""",
    "meaningless classes": f"""<div class=q1>{LINKS}</div><div class=zx>{NOTE}</div><div class=kk><h1>Headline</h1>
        {BODY}{LINKS}</div><div class=vv>{COMMENT_DIVS}</div><div class=ww><p>{NOTE}</p></div>""",
    "no classes": f"<div>{LINKS}</div><div><h1>Headline</h1>{BODY}</div><div><h3>About</h3><p>{NOTE}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Headline</h1>{'<br><br>'.join(PARAGRAPHS)}<tr><td>{NOTE}</table>",
    "remarks as inner articles": f"<article><h1>Headline</h1>{BODY}<section>{COMMENT_ARTICLES}</section></article>",
    "remarks as further articles": f"<main><article><h1>Headline</h1>{BODY}</article>{COMMENT_ARTICLES}</main>",
    "only remarks as articles": f"<div class=kk><h1>Headline</h1>{BODY}</div><div class=vv>{COMMENT_ARTICLES}</div>",
    "body as an inner article": f"<article><h1>Headline</h1><article>{BODY}</article></article>",
    "entries as inner articles": f"""<article><h1>Headline</h1>
        {"".join(f"<article><p>{text}</p></article>" for text in PARAGRAPHS)}</article>""",
    "one form": f"<form><div>{LINKS}</div><div><h1>Headline</h1>{BODY}</div><label>Name</label></form>",
    "divs as paragraphs": f"""<div>{NOTE}</div><div id=text><h1>Headline</h1>
        {"".join(f"<div class=p{n}>{text}</div>" for n, text in enumerate(PARAGRAPHS))}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<!doctype html><title>Site</title><body class=menu-open>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize(
    "remarks",
    [f"<section id=comments>{COMMENT_DIVS}</section>", f"<section>{COMMENT_ARTICLES}"],
)
def test_extracts_all_named_sections_of_article(tag, remarks):
    page = f"""<main><{tag} id=intro><h1>Headline</h1>{BODY}</{tag}><{tag} id=usage><h2>Usage</h2>{BODY}</{tag}>
        <{tag} id=limits><h2>Limits</h2><p>None.</p></{tag}>{remarks}</main><section id=about><p>{NOTE}</section>"""
    assert main_text(page) == " ".join(
        [ARTICLE, "Usage", *PARAGRAPHS, "Limits", "None."]
    )


@pytest.mark.parametrize(
    "page",
    [
        "<article>{start}<section id=discussion><h2>Part</h2>{end}</section></article>",
        "<article>{start}<section id=related-work><h2>Part</h2>{end}</section></article>",
        "<article>{start}<div class=discussion><h2>Part</h2>{end}</div><div class=related><p>More news</div></article>",
        "<article>{start}<h2 id=binary-search>Part</h2>{end}</article>",
        '<article>{start}<h2><a href="#part">Part</a></h2><div class=share>Share this</div>{end}</article>',
        '<article><div class="entry-content has-share-buttons">{start}<h2>Part</h2>{end}</div></article>',
        '<article class="post category-social">{start}<h2>Part</h2>{end}</article>',
        "<div class=social-story>{start}<h2>Part</h2>{end}</div>",
    ],
)
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_keeps_prose_despite_boilerplate_keyword_in_class_or_id(page, heading):
    rendered = page.format(
        start=f"<{heading}>Headline</{heading}>{BODY}", end=f"<p>{PARAGRAPHS[0]}</p>"
    )
    assert (
        main_text(f"<nav>{LINKS}</nav>{rendered}<div class=ad>{NOTE}</div>")
        == f"{ARTICLE} Part {PARAGRAPHS[0]}"
    )


# Sibling elements with more text than the article and no boilerplate markers, so only the tag path ratios exclude them.
LONGER_SIBLINGS = {
    "an index": "<ul>"
    + "".join(f"<li>{generate_prose(n, 3)}</li>" for n in range(120))
    + "</ul>",
    "a table": "<table>"
    + "".join(f"<tr><th>{generate_prose(n, 2)}</th></tr>" for n in range(200))
    + "</table>",
    "keywords": "".join(
        f"<p>{generate_prose(n, 12).strip('.')}</p>" for n in range(22)
    ),
}


def extract_main_text_naive(page, threshold=0.3):
    """Extract text whose tag path score meets the threshold, without smoothing or weights. Needs well-formed markup."""

    def collect_leaves(element, path):
        path = (*path, element.tag, element.get("class"))
        return (
            [(path, element.text)]
            if element.text
            else [leaf for child in element for leaf in collect_leaves(child, path)]
        )

    leaves = collect_leaves(ElementTree.fromstring(page), ())
    texts_by_path = defaultdict(list)
    for path, text in leaves:
        texts_by_path[path].append(text)
    scores = {}
    for path, texts in texts_by_path.items():
        length = len("".join(texts))
        punctuation_count = "".join(texts).count(".")
        scores[path] = (
            length * (length / len(texts) * (1 + punctuation_count / len(texts))) ** 0.5
        )
    return " ".join(
        text
        for path, text in leaves
        if scores[path] >= threshold * max(scores.values())
    )


@pytest.mark.parametrize("neighbour", LONGER_SIBLINGS)
def test_tag_path_ratios_select_content_without_markup_hints(neighbour, monkeypatch):
    page = f'<body><div class="aa">{LONGER_SIBLINGS[neighbour]}</div><div class="bb">{BODY}</div></body>'
    assert main_text(page) == extract_main_text_naive(page) == " ".join(PARAGRAPHS)
    monkeypatch.setattr(
        "earlywarn.llm.html_text.fused_ratio", lambda length, punctuation_count: 1
    )
    assert main_text(page) != " ".join(PARAGRAPHS)


def test_empty_article_does_not_fall_back_to_ad_text():
    assert (
        main_text(f"<div class=ad>{NOTE}</div><article><h1></h1><p></p></article>")
        == ""
    )


def test_title_distinguishes_headline_from_site_name():
    page = f"<title>Headline | Site</title><div id=top><h1>Site</h1></div><div id=text><h2>Headline</h2>{BODY}</div>"
    assert main_text(page) == ARTICLE
    page = f"<title>Tea of India | Site</title><div id=top><h1>Tea of India</h1></div><div><h2>Tea</h2>{BODY}</div>"
    assert main_text(page) == " ".join(["Tea of India", "Tea", *PARAGRAPHS])


def test_strips_markup_and_decodes_entities():
    page = """<article><h1>Caf&eacute; &amp;lt;</h1><!-- <p>no --><script>"</p>no"</script><style>no{}</style>
        <p>un<b>bro</b>ken,\n\t <a href=x>linked</a> &#x1F600;<span hidden>no</span> text<br>next
        <p style="display: none">no<h2>Part</h2><ul><li>one<li>two</ul><blockquote>said</blockquote>
        <form><p>no</form><button>no</button>"""
    assert (
        main_text(page)
        == "Café &lt; unbroken, linked \U0001f600 text next Part one two said"
    )


def test_deeply_nested_and_long_pages_are_fully_parsed():
    assert main_text("<div>" * 30_000 + "deep") == "deep"
    assert main_text("<p>Some words here." * 30_000) == " ".join(
        ["Some words here."] * 30_000
    )
    assert main_text("<p>&#" + "9" * 5_000 + ";") == "\ufffd"


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_never_raises(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "text int, page_id bigint, url string, html string"
    rows = [
        (0, 1, None, None),
        (0, None, "u", ""),
        (0, 2, "u", f"<nav>{NOTE}</nav>"),
        *[(0, 3, "u", "plain")] * 2,
    ]
    expected = [(1, None, ""), (None, "u", ""), (2, "u", ""), *[(3, "u", "plain")] * 2]
    assert Counter(
        map(
            tuple,
            extract_main_text(create_small_dataframe(spark, rows, schema)).collect(),
        )
    ) == Counter(expected)
    assert extract_main_text(create_small_dataframe(spark, [], schema)).collect() == []


def test_extracts_article_elements_from_input_pages(spark, data_dir):
    expected = set()
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert set(map(tuple, page_texts(spark, data_dir).collect())) == expected
