from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartmill.llm import queries
from cartmill.llm.html_consensus import (
    count_conflicting_votes,
    extract_articles,
    compute_page_votes,
)
from cartmill.llm.html_page import Page
from cartmill.runtime import create_local_dataframe
from tests.llm.support import prose, with_conflicting_columns
from tests.support.checks import read_rows, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOISE = prose(200, seed=9)

BOILERPLATE_HTML = f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav><a href="/">{NOISE}</a></nav>
<div class="cookieNotice"><p>{NOISE}</div><aside><p>{NOISE}</aside><div id="sidebar">{NOISE}</div>
<section class="comments"><article><p>{NOISE}</p></article></section><footer>{NOISE}</footer>"""
INLINE_BOILERPLATE_HTML = """<div class="ad-slot">Buy</div><script>let a = "</p><p>x";</script><style>p {}</style><!-- <p>no</p> -->
<form><label>Mail</label><input><button>Go</button></form><p hidden>no</p><div style="display: none">no</div>
<ul><li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a></ul><div role="alert">no</div>"""


def extract_page_text(markup: str) -> str:
    return Page(markup, Page.openings()).text()


@pytest.mark.parametrize(
    "template",
    [
        "{furniture}<article><h1>T</h1>{a}{intruders}{b}</article>",
        "<main><article><header><h1>T</h1><p>By me</header><div class=body>{a}{b}</div></article>{furniture}</main>",
        "<div class='x1'><h1>T</h1><div><section>{a}</section>{intruders}<section>{b}</section></div></div>{furniture}",
        "<body class=sidebar><form><table><tr><td>{furniture}<td><h1>T</h2>{a}{b}</table></form>",
        "<div class='layout-sidebar'><main><h1>T</h1>{a}{b}</main>{furniture}</div>",
        "<div class=part><h1>T</h1>{a}</div>{furniture}<div class=part>{b}</div>",
        "<h1>T</h1>{a}{b}{furniture}",
    ],
)
def test_extracts_article_without_boilerplate(template):
    first, second = prose(700, 1), prose(600, 2)
    markup = template.format(
        a=f"<p>{first}</p>",
        b=f"<P>{second}",
        furniture=BOILERPLATE_HTML,
        intruders=INLINE_BOILERPLATE_HTML,
    )
    assert extract_page_text(markup) == f"T\n{first}\n{second}"


def test_handles_block_elements_entities_and_whitespace():
    markup = """<title>no</title><article> lead <p title="a>b">A <b>bo</b>ld\n\t<a href='x'>link</a>&nbsp;&amp;lt; 1 < 2
    &#x1F600;<br>next<p></p><ul><li>one<li>two</ul><h2 id="cookie-recipes">&eacute;</h2>tail</span></article>"""
    assert (
        extract_page_text(markup)
        == "lead\nA bold link &lt; 1 < 2 😀 next\none\ntwo\né\ntail"
    )


def test_preserves_comments_in_code_blocks():
    assert (
        extract_page_text(
            '<main><pre>x = 1 <i class="comment"># one</i></pre><i class="ad">Buy</i></main>'
        )
        == "x = 1 # one"
    )


def test_decodes_numeric_character_references_of_any_length():
    zeros = "0" * 5000
    assert (
        extract_page_text(
            f"&#{zeros}65; &#{zeros}; &#0{'7' * 5000}; &#x{zeros}42; &#067;"
        )
        == "A \ufffd \ufffd B C"
    )


@pytest.mark.parametrize(
    "markup",
    [
        "<p>a<!--><p>b<!--->",
        "<p>a<!-- no --!><p>b",
        "<p>a<script src=//cdn.test/>no</script><p>b",
        '<p>a<script src="x" async/><iframe/><p>b',
        "<table><tr><td class=sidebar><div><b>no<td><p>a<p>b</table>",
        "<main>a<ul><li class=ad><i>no<li>b</ul></main>",
        "<main>a<ul><li class=ad><ul><li>no<li>no</ul></ul>b</main>",
    ],
)
def test_recovers_from_malformed_markup(markup):
    assert extract_page_text(markup) == "a\nb"


FRAGMENTS = '< > </ <p> </p> <div> </div> <a <nav> </nav> <!-- = " x &# <td> <b> </b> <h1>'.split()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x", '<a b="', "<!--", "</p>", "<", "<p><i>x", "&#" + "9" * 5000],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * (300_000 // len(piece)))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("huge", [False, True])
def test_host_consensus_overrides_outlier_page(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")

    def make_page(page_id: int, article: str, comments: str) -> str:
        return f'<div class="ka item-{page_id}"><p>{article}</p></div><div class="kb"><p>{comments}</p></div>'

    rows = [(n, f"https://One.test/{n}", make_page(n, NOISE, "Nice")) for n in range(5)]
    rows += [
        (n, f"http://two.test/{n}", make_page(n, "Teaser", NOISE)) for n in range(5, 10)
    ]
    outlier_page = make_page(10, "Short", NOISE)
    rows += [
        (10, "http://me@one.test:80", outlier_page),
        (11, None, outlier_page),
        (12, "//one.test", "<main>Own</main>"),
    ]
    texts = dict(
        collect_tuples(
            extract_articles(create_local_dataframe(spark, rows, PAGES_SCHEMA)).select(
                "page_id", "text"
            )
        )
    )
    assert texts == dict.fromkeys(range(12), NOISE) | {10: "Short", 12: "Own"}


def extract_article_texts(spark, html_pages: list[str]) -> list[str]:
    pages = create_local_dataframe(
        spark,
        [(n, f"one.test/{n}", markup) for n, markup in enumerate(html_pages)],
        PAGES_SCHEMA,
    )
    return [
        text
        for _, text in sorted(
            collect_tuples(extract_articles(pages).select("page_id", "text"))
        )
    ]


@pytest.mark.parametrize(
    "sizes", [[3] * 12, [70, 30]], ids=["many_templates", "a_smaller_template"]
)
def test_consensus_overrides_outlier_page_for_each_template(spark, sizes):
    def make_page(template: int, article: str, comments: str) -> str:
        return f'<div class="ka{template}"><p>{article}</p></div><div class="kb{template}"><p>{comments}</p></div>'

    typical_pages = [
        make_page(template, NOISE, "Nice")
        for template, size in enumerate(sizes)
        for _ in range(size)
    ]
    outlier_pages = [
        make_page(template, "Short", NOISE) for template in range(len(sizes))
    ]
    assert extract_article_texts(spark, typical_pages + outlier_pages) == [NOISE] * len(
        typical_pages
    ) + ["Short"] * len(sizes)


def test_skips_top_voted_path_without_text(spark):
    html_pages = ["<div class=ka>First</div>"] * 5 + [
        "<div class=ka></div><div class=kb>Second</div>"
    ] * 2
    html_pages.append(
        f"<div class=ka></div><div class=kb>Short</div><div class=kc>{NOISE}</div>"
    )
    assert extract_article_texts(spark, html_pages) == ["First"] * 5 + [
        "Second"
    ] * 2 + ["Short"]


def test_tied_vote_falls_back_to_best_path_per_page(spark):
    make_page = "<div class=ka>{}</div><div class=kb>{}</div>".format
    assert extract_article_texts(
        spark, [make_page(NOISE, "Nice"), make_page("Teaser", NOISE)]
    ) == [NOISE, NOISE]


def test_lookup_includes_only_hosts_with_conflicting_votes(spark):
    rows = [(n, f"host{n // 2}.test", "<main>Text</main>") for n in range(41)] + [
        (41, "host0.test", "<div>Text</div>")
    ]
    vote_counts = count_conflicting_votes(
        compute_page_votes(create_local_dataframe(spark, rows, PAGES_SCHEMA))
    ).collect()
    assert len({row.host for row in vote_counts}) == 1 and sorted(
        row.votes for row in vote_counts
    ) == [1, 2]


def test_handles_edge_case_rows(spark):
    long_text = prose(100_000)
    rows = [
        (1, "a.test", None),
        (2, "", ""),
        (None, None, "<nav>x</nav>"),
        *[(3, "a.test", f"<p>{long_text}")] * 2,
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA), "text", "paths"
    )
    articles = extract_articles(pages)
    assert articles.columns == pages.columns
    assert collect_tuples(articles.select("text", "paths")) == [
        (text, "theirs") for text in ("", "", "", long_text, long_text)
    ]
    assert (
        extract_articles(create_local_dataframe(spark, [], PAGES_SCHEMA)).collect()
        == []
    )


def test_sample_articles_match_reference(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_tuples(queries.page_articles(spark, sample_dir))) == sorted(
        expected
    )
