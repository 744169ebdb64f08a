import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_multiset,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm.html_containers import ScoredPage
from tillflow.llm.html_extraction import find_consensus_paths, extract_main_text
from tillflow.llm.queries import extract_page_texts

MENU = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About us</a></ul>"
)
TAG_OR_TEXT = (
    "</?(a|b|p|br|div|td|li|h1|nav|svg|article|script)( class=ad| href)?/?>|[<>&w ]"
)

# Synthetic page layouts. The title and body form the article; everything else is boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1><p>By Ann</p></header>
        {body}<aside>{noise}</aside><footer>{noise}</footer>
        <section id=comments><p>{long}</section></article></main>""",
    "named": """<div class="page has-sidebar"><div id=cookieNotice>{noise}</div><div class="post post-{n}">
        <h1>{title}</h1><div class=entry-content>{body}<div class="share-bar">{noise}</div><span class=ad>{noise}</span>
        <form><p>{noise}<input></form></div></div><div class=sidebar><p>{long}</div></div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>{noise}</table>""",
    "generated": """<div class=x7ad3f><div class=c1>{menu}</div><div class=c2><h1>{title}</h1>{body}{menu}
        <p hidden>{noise}</p><div style="display: none">{noise}</div></div><div class=c3><p>{noise}</div></div>""",
    "wrapped": """<form id=all><div class=content-sidebar-wrap><div class=story><h1>{title}</h1>{body}</div>
        <div class=widget>{noise}</div></div></form>""",
    "beside": """<main><h1>{title}</h1><div class=k1>{body}</div><div class=k2><p>{noise}<p>{noise}</div></main>""",
    "unnamed": """<div class=m1><h1>{title}</h1>{body}<div class=m2><h3>2 Comments</h3><div><p>{long}</div>
        <div><p>{long}</div></div></div>""",
    "nested": """<article><h1>{title}</h1>{body}<section><h2>What you think</h2><article><p>{long}</article>
        <article><p>{noise}</article></section></article>""",
    "doubled": """<article><p class=notice>{noise}</p><article><h1>{title}</h1>{body}</article></article>""",
    "misnamed": """<div class="comments-open"><div class="social story"><h1>{title}</h1>{body}</div></div>
        <div class=header><h1>Site</h1></div>""",
    "split": """<div class=n1><h1>{title}</h1>{pieces}</div><div class=n3><p>{noise}<p>{noise}</div>""",
    "sections": """<nav>{noise}</nav><div class=a><h1>{title}</h1>{sections}</div><div class=b>{noise}</div>""",
}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_page_text(markup):
    return ScoredPage(markup).main_text([])[0]


def test_extracts_article_blocks_from_sample(spark, sample, sample_dir):
    expected = Counter()
    for page in sample["pages"]:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert (
        collect_multiset(extract_page_texts(spark, sample_dir).drop("path")) == expected
    )


def test_extracts_only_article_from_each_layout(spark):
    rows, expected = [], {}
    for name, layout in LAYOUTS.items():
        for n in range(len(rows), len(rows) + 6):
            title, paragraphs = generate_text(f"title{n}", 5), [
                generate_text(f"{n}-{k}", 30) for k in range(2 + n % 3)
            ]
            markup = layout.format(
                n=n,
                title=title,
                body="".join(f"<p>{text}</p>" for text in paragraphs),
                sections="".join(
                    f"<section><p>{text}</section>" for text in paragraphs
                ),
                pieces="<div class=ad>Buy</div>".join(
                    f"<div class=n2><p>{text}</div>" for text in paragraphs
                ),
                menu=MENU,
                noise=generate_text("noise", 15),
                long=generate_text("long", 400),
            )
            rows.append(
                (
                    n,
                    f"http://{name}.test/{n}",
                    f"<html><head><title>{name}</title><body class=p{n}>{markup}",
                )
            )
            expected[n] = "\n\n".join([title, *paragraphs])
    extracted_rows = extract_main_text(pages(spark, rows)).collect()
    assert {row.page_id: row.text for row in extracted_rows} == expected
    assert all(row.path for row in extracted_rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_host_consensus_overrides_wrong_page_container(spark, broadcast_limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    layout = (
        "<div id=item-{}><div class=col-8><p>{}</div><div class=col-4><p>"
        + generate_text("side", 60)
        + "</div></div>"
    )
    articles = ["Just a line.", "", *(generate_text(n, 200) for n in range(8))]
    rows = [
        (n, "http://a.test/", layout.format(n, text)) for n, text in enumerate(articles)
    ]
    rows += [
        (20 + n, "http://a.test/", f"<div class=other><p>Another layout {n}</div>")
        for n in range(2)
    ]
    rows += [(30, "http://b.test/", rows[0][2])]
    text_by_page = dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )
    assert text_by_page == dict(enumerate(articles)) | {
        20: "Another layout 0",
        21: "Another layout 1",
        30: generate_text("side", 60),
    }
    expected_paths = ["div#item-* div.col-8", "div#item-* div.col-4", "div.other"]
    assert find_consensus_paths(pages(spark, rows)).collect() == [
        ("a.test", expected_paths)
    ]


def test_skewed_host_uses_skew_join_when_broadcast_is_disabled(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 30)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    rows = [
        (
            n,
            f"http://h{n % 150 if n % 3 else 0}.test/",
            f"<div class=a><p>{generate_text(n)}",
        )
        for n in range(900)
    ]
    extracted_df = extract_main_text(pages(spark, rows))
    assert "skew=true" in get_executed_plan(extracted_df)
    assert collect_multiset(extracted_df, "text", "path") == Counter(
        (generate_text(n), "div.a") for n in range(900)
    )


def test_host_consensus_prefers_unnamed_container_with_headline(spark):
    articles = ["Just a line.", *(generate_text(n, 200) for n in range(4))]
    layout = (
        "<div><p>" + generate_text("side", 60) + "</div><div><h1>Title</h1><p>{}</div>"
    )
    extracted_df = extract_main_text(
        pages(spark, [(0, "http://a.test/", layout.format(text)) for text in articles])
    )
    assert collect_multiset(extracted_df, "text", "path") == Counter(
        (f"Title\n\n{text}", "div:has(h1)") for text in articles
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        (
            "<p>a &amp;lt; &#233;&#x1F600;&nbsp;&eacute &bogus; &lt;p&gt;",
            "a &lt; é😀 é &bogus; <p>",
        ),
        (
            "<P>un<B>broken</b>\n\t word<br>line<br> <br/>block<hr>end",
            "unbroken word line\n\nblock\n\nend",
        ),
        (
            '<p title="a > b">one<script>x = "</p>"</script><!-- <p>no --><style>p{}</STYLE> two',
            "one two",
        ),
        (
            "<article><p><b>open<p>next</b> on</i></div></p>tail</article>after",
            "open\n\nnext on\n\ntail",
        ),
        (
            "<article><p><a href=x>all</a> <a href=y>links</a><ul><li>one<li>two</ul>",
            "all links\n\none\n\ntwo",
        ),
        (
            "<article><h2 id=comments>On comments</h2><svg/><p>kept<button>no</button>",
            "On comments\n\nkept",
        ),
        (
            "<article><table><tr><th>a<td>b</table><pre>x\n  y</pre><blockquote>q",
            "a\n\nb\n\nx y\n\nq",
        ),
        (
            "<div><h1>Title</h1><p class=byline>Ann<p>Lead<div class=story><p>"
            + "long " * 30,
            "Title\n\nLead\n\n" + " ".join(["long"] * 30),
        ),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("<p>cut off<a href='x", "cut off"),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
    ],
    ids=range(12),
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_page_text(markup) == text


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w ",
        "<b><i>w ",
        "<p>w </span>",
        "<a href=x>w ",
        "<li><ul>w ",
        "<x y='>'>w ",
    ],
)
def test_deeply_nested_and_long_pages_are_not_truncated(unit):
    assert (
        extract_page_text("<article>start " + unit * 30_000).split()
        == ["start"] + ["w"] * 30_000
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.from_regex(TAG_OR_TEXT, fullmatch=True)))
def test_container_path_round_trips_for_any_tag_soup(fragments):
    page = ScoredPage("".join(fragments))
    path = page.path_of(page.best_container())
    assert page.main_text([path] if path else [])[1] == (path or None)


def test_edge_case_rows(spark):
    rows = [(1, None, "<p>no url"), (None, "http://a.test/", None), (2, "junk", "")]
    rows += [(3, "http://a.test/", "<div>x")] * 2
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "host", "text", "path")
    )
    expected = [
        (1, None, "no url", None),
        (None, "http://a.test/", "", None),
        (2, "junk", "", None),
    ]
    assert collect_multiset(extracted_df) == Counter(
        expected + [(3, "http://a.test/", "x", "div")] * 2
    )
    assert extract_main_text(pages(spark, [])).collect() == []
