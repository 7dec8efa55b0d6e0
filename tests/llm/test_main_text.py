"""Tests for main-text extraction on synthetic pages, some of them deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.main_text import extract_main_text, learn_content_paths
from quotemill.llm.page_outline import Outline
from tests.building import make_df
from tests.llm.corpus import assert_same_multiset, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
FULL_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style>
<script>document.write("</div><p>code</p>")</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><a href=/>Home</a></nav>
<div id="cookieBanner">We use cookies</div><form><div class="content-sidebar-wrap"><main>
<article class="post-1234 tag-social"><header><h1>The  title</h1><p>By someone</p></header>
  <p>One <b>bo</b>ld &amp; <a href="/x?a>b">linked</a>&nbsp;word<span class=ad>Buy</span>.
  <p><b>Unclosed<br>1 < 2 &#x1F600;<!-- <p>note</p> -->
  <div class="ad-slot"><p>Buy more</p></div><p hidden>Unseen</p><button>Like</button>
  <ul><li>first<li>second</ul><ul><li><a href=a>More here</a><li><a href=b>And here</a></ul>
  <section class="comments"><article><p>A long comment of a reader</p></article></section>
</article></main><aside>Other stories</aside></div></form><footer>© Site</footer>"""


def extract_single_page_text(html):
    outline = Outline(html)
    return outline.text(outline.best()) if outline.best() else ""


def make_page_html(content, sidebar):
    return (
        f'<body><div class="b a">{content}</div><div class="c">{sidebar}</div></body>'
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            FULL_PAGE,
            "The title\nOne bold & linked word.\nUnclosed\n1 < 2 😀\nfirst\nsecond",
        ),
        ("just  text", "just text"),
        (
            "<div class=post><div class=post-header><h1>Title</h1>By me</div><p>Text",
            "Title\nText",
        ),
        ("<article><aside><h1>See also</h1></aside><p>Text", "Text"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        (
            "<div class=x><h1>Title</h1><div class=text><p>Some longer text",
            "Title\nSome longer text",
        ),
        ("<ARTICLE><b><P>one</b> two</P></i></ARTICLE>rest", "one two"),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table>&amp;lt;<p class='cut",
            "a\nb\nc\n&lt;",
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<p>&#" + "9" * 5_000 + ";", "�", id="huge reference"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &x", "<!--", *FULL_PAGE.replace("<", "\0<").split("\0")]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_single_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_host_content_path_overrides_page_heuristic():
    short_page = make_page_html("brief", prose(9))
    rows = [
        (n, f"https://News.example.com/{n}", make_page_html(prose(n), "box"))
        for n in range(4)
    ]
    rows += [
        (4, "http://me@news.example.com:80?x", short_page),
        (5, "https://other.example.com", short_page),
    ]
    pages_df = make_df(
        PAGE_SCHEMA, [*rows, (6, "https://news.example.com/odd", "<p>another layout")]
    )
    assert learn_content_paths(pages_df).collect() == [
        ("news.example.com", "body/div.a.b", 4 / 6, False)
    ]
    expected = [*map(prose, range(4)), "brief", prose(9), "another layout"]
    assert_same_multiset(
        extract_main_text(pages_df)["page_id", "text"], enumerate(expected)
    )


def test_removes_unlabeled_blocks_repeated_across_articles():
    def make_article(seed):
        content, quote = prose(seed), prose(seed + 50, 9)
        return f"<article><p>{content}<div class=k>Offer {seed % 3}</div><div class=q>{quote}</div>"

    seeds = [*range(6), *[0] * 30]
    extracted_df = extract_main_text(
        make_df(PAGE_SCHEMA, [(n, "//example.com", make_article(n)) for n in seeds])
    )
    expected = [(seed, f"{prose(seed)}\n{prose(seed + 50, 9)}") for seed in seeds]
    assert_same_multiset(extracted_df["page_id", "text"], expected)


def test_less_common_host_template_keeps_its_content_path():
    flat_pages = [f"<body><p>{prose(seed)}" for seed in range(8)]
    nested_pages = [make_page_html(prose(seed), "box") for seed in range(8, 12)]
    pages_df = make_df(
        PAGE_SCHEMA,
        [
            (n, "//example.com", html)
            for n, html in enumerate(flat_pages + nested_pages)
        ],
    )
    assert_same_multiset(
        extract_main_text(pages_df)["page_id", "text"], enumerate(map(prose, range(12)))
    )


def test_tied_paths_are_ranked_by_name():
    layouts = [make_page_html(prose(1), "box"), make_page_html("box", prose(1))] * 2
    pages_df = make_df(PAGE_SCHEMA, [(0, "//example.com", html) for html in layouts])
    tied_paths = [("body/div.a.b", 2 / 5), ("body/div.c", 2 / 5)]
    assert_same_multiset(learn_content_paths(pages_df)["path", "merit"], tied_paths)
    assert [row.path for row in extract_main_text(pages_df).collect()] == [
        "body/div.a.b"
    ] * 4


def test_removes_all_boilerplate_for_host_with_many_sections():
    boilerplate = "".join(
        f"<div class=k{index}>Offer {index}</div>" for index in range(3)
    )
    html_pages = [
        f"<body class=section-{n // 4}><article><p>{prose(n)}{boilerplate}"
        for n in range(48)
    ]
    pages_df = make_df(
        PAGE_SCHEMA, [(n, "//example.com", html) for n, html in enumerate(html_pages)]
    )
    assert_same_multiset(
        extract_main_text(pages_df)["page_id", "text"], enumerate(map(prose, range(48)))
    )


def test_all_templates_override_page_heuristic_for_host_with_many_sections():
    page_blocks = [*((prose(n), "box") for n in range(4)), ("brief", prose(9))] * 40
    rows = [
        (
            n,
            "//example.com",
            make_page_html(*blocks).replace("<body>", f"<body class=section-{n // 5}>"),
        )
        for n, blocks in enumerate(page_blocks)
    ]
    extracted_df = extract_main_text(make_df(PAGE_SCHEMA, rows))
    assert_same_multiset(
        extracted_df["page_id", "text"],
        enumerate(content for content, _ in page_blocks),
    )


def test_precomputed_paths_remove_all_boilerplate_when_overriding_page_heuristic():
    boilerplate = "".join(f"<ul class=k{index}><li>x</ul>" for index in range(40))
    training_df = make_df(
        PAGE_SCHEMA,
        [
            (n, "//example.com", make_page_html(prose(n) + boilerplate, "box"))
            for n in range(4)
        ],
    )
    new_page_df = make_df(
        PAGE_SCHEMA,
        [(9, "//example.com", make_page_html("brief" + boilerplate, prose(9)))],
    )
    assert (
        extract_main_text(new_page_df, learn_content_paths(training_df)).first().text
        == "brief"
    )


def test_handles_edge_case_rows():
    long_row = (3, "https://example.com", "<article>" + "<p>line" * 100_000)
    rows = [
        (1, None, None),
        (None, "no host", ""),
        (2, None, "<p>a"),
        (2, None, "<p>a"),
        long_row,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(f"{PAGE_SCHEMA}, text string", rows))
    )
    assert_same_multiset(
        extracted_df["page_id", "text", "host"],
        [(n, text, "extra") for n, text in [(1, ""), (None, ""), (2, "a"), (2, "a")]]
        + [(3, "\n".join(["line"] * 100_000), "extra")],
    )


def test_replaces_invalid_utf8_bytes(spark):
    pages_df = spark.sql("SELECT '//example.com' AS url, string(X'3C703E61FF') AS html")
    assert extract_main_text(pages_df).first().text == "a�"


def test_empty_input_returns_no_rows():
    assert extract_main_text(make_df(PAGE_SCHEMA)).isEmpty()
