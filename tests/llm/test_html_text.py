"""The article is found in pages of different makes. All pages are made up for the tests."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SCHEMAS,
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_prose,
)
from tests.making import to_multiset, make_df
from weirhouse.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)

PARAGRAPHS = [make_prose(1, 90), "Short.", make_prose(2, 60), make_prose(3, 40), "End."]
ARTICLE = "\n".join(["Title", *PARAGRAPHS])
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"
OTHER_TEXT = make_prose(4, 25)
LONG_OTHER_PARAGRAPH = f"<p>{make_prose(5, 400)}</p>"
USER_COMMENT = f"<div><div><b>Someone</b> <i>today</i></div><p>{OTHER_TEXT}</p><a href=r>Reply</a></div>"
MARKUP = "<p> </p> <div> </div> <a> </a> <li> <td> <article> <h1> <form> <!-- <![ < &# x".split()

LAYOUTS = {
    "semantic": f"""<head><title>t</title><style>p{{}}</style><script>a="</p>"</script></head>
        <header><h1>Site</h1>{OTHER_TEXT}</header><nav>{LINKS}</nav><div class="cookie-bar">{OTHER_TEXT}</div>
        <main><article><header><h1>Title</h1></header><div class="ad">{OTHER_TEXT}</div>{BODY}
        <footer>{OTHER_TEXT}</footer><section id="comments"><article>{LONG_OTHER_PARAGRAPH}</article></section>
        </article><aside>{LONG_OTHER_PARAGRAPH}</aside></main><form><p>{OTHER_TEXT}</p></form><!-- {OTHER_TEXT} -->""",
    "classes": f"""<body class="has-comments"><div class="page with-sidebar">
        <div id="mainMenu">{LINKS}</div>
        <div class="post"><div class="post-header"><h1>Title</h1></div>{BODY}</div>
        <div class="sidebar">{OTHER_TEXT}</div><div role="contentinfo">{OTHER_TEXT}</div></div>""",
    "unlabelled": f"""<div><div>Welcome</div><div>{LINKS}</div><div><h1>Title</h1>{BODY}</div>
        <div>{LINKS}<p>{OTHER_TEXT}</p></div><div><span>(c)</span> <span>Someone</span></div></div>""",
    "title outside": f"<div>{LINKS}</div><h1>Title</h1><div>{BODY}</div><div>Small print</div>",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY.replace("</p>", "")}
        <tr><td>{OTHER_TEXT}</table>""",
    "within a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div><button>Go",
    "in parts": f"""<div class="no-ads"><div>{LINKS}</div><h1>Title</h1><div class="share">x</div>
        <div class="part">{BODY.replace("Short.</p>", "Short.</p></div><div class='part'>")}</div>
        <div class="other"><p>{OTHER_TEXT}</p><p>{OTHER_TEXT}</p></div></div>""",
    "unlabelled comments": f"""<div><div><h1>Title</h1>{BODY}<h3>More</h3>{LINKS}</div>
        <div>{USER_COMMENT * 12}</div></div>""",
    "line breaks": f"<div>{LINKS}</div><div><b>Title</b><br>{'<br><br>'.join(PARAGRAPHS)}</div>",
    "sections": f"<div><h1>Title</h1>{BODY.replace('p>', 'section>')}</div><p hidden>{OTHER_TEXT}",
    "nothing else": f"<h1>Title</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize("lighter_first", [False, True])
@pytest.mark.parametrize(
    "layout",
    [
        "<div>{}</div>{}<div>{}</div>",
        "<div class=lead>{}</div>{}<div class=rest>{}</div>",
        "<div><div>{}</div></div>{}<div><div>{}</div></div>",
        "<article>{}</article>{}<article>{}</article>",
    ],
)
def test_extracts_full_article_split_across_dissimilar_siblings(layout, lighter_first):
    parts = sorted(
        [PARAGRAPHS, [make_prose(6, 40), make_prose(7, 30)]],
        key=len,
        reverse=not lighter_first,
    )
    first, second = ("".join(f"<p>{line}</p>" for line in part) for part in parts)
    article = layout.format(
        first, f"<div class=ad>{LONG_OTHER_PARAGRAPH * 2}</div>", second
    )
    page = f"<div>{LINKS}</div>{article}<div>{USER_COMMENT * 3}</div>"
    assert main_text(page) == "\n".join(parts[0] + parts[1])


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a &amp;amp;\n\tb&#233;<b>c</b> <a href=x>d</a>&lt;p&gt; ",
            "a &amp; béc d<p>",
        ),
        ("<article><p><b>one<br><p>two</article><footer>no", "one\ntwo"),
        ("plain\ntext", "plain text"),
        ("</div></p><![odd[ x ]]><p>kept<script>never closed", "kept"),
        (f"<nav>{LINKS}</nav><footer>{OTHER_TEXT}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "unclosed",
        "no markup",
        "broken",
        "only furniture",
        "deeply nested",
    ],
)
def test_handles_edge_case_markup(html, text):
    assert main_text(html) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(" ".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.splitlines() if line
    )


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = gaussian_smooth(
        np.array([1, 1, 1, 1, 0, 0, 300, 2, 300, 0, 0, 1, 1, 1]), 1
    )
    is_dense = ratios >= cluster_threshold(ratios)
    assert is_dense[6:9].all() and not is_dense[:4].any() and not is_dense[-3:].any()


def test_extracts_untruncated_text_for_every_row(spark):
    long_html = "<article>" + BODY * 2000
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "u", "<p>é"),
        (2, "u", "<p>é"),
        (3, "u", long_html),
    ]
    result_df = extract_main_text(
        add_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows), "text")
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, "é"),
        (2, "é"),
        (3, "\n".join(PARAGRAPHS * 2000)),
    ]
    assert to_multiset(result_df, "page_id", "text") == to_multiset(expected)
    assert_extra_columns_preserved(result_df)
