"""Tests for exact recovery of known articles from HTML pages. All pages are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shotlake.llm import jobs
from shotlake.llm.extraction import extract_main_text, classify_blocks
from shotlake.llm.html_blocks import parse_blocks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    generate_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    read_table_records,
    collect_rows,
)

PAGE_SCHEMA = "page_id bigint, html string"
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "World news", "About us")
    )
    + "</ul>"
)
TAGS = [
    f"<{tag}>"
    for tag in [
        *"article b br div form h1 h2 hr li main nav p svg table td tr ul".split(),
        "a href",
    ]
]


def make_sentence(seed: int, length: int = 60) -> str:
    return (
        " ".join(
            word if i % 3 else "the"
            for i, word in enumerate(generate_words(seed, length))
        )
        + "."
    )


def collect_extracted_texts(spark, pages: list[str | None]) -> list[str]:
    extracted_df = extract_main_text(make_df(spark, enumerate(pages), PAGE_SCHEMA))
    return [text for _, text, _ in sorted(collect_rows(extracted_df))]


LAYOUTS = {
    "semantic": """<header><h1>The site</h1><p>{other}</p></header><nav>{menu}</nav><div role=dialog><p>{other}</div>
        <main><article><header>{title}</header>{opening}<aside>{other}</aside>{rest}<footer>Filed under x</footer>
        </article><section id="comments"><h2>Replies</h2><article><p>{other}</article></section></main>
        <form><label>Your address</label><input name=a><button>Send</button></form><footer><p>{other}</footer>""",
    "named": """<div id=siteHeader>{menu}</div><div class="cookie-bar">{other}</div><div class="page has-sidebar">
        <div class=post>{title}{opening}<div class="ad_slot">{other}</div>{rest}</div><div class=sidebar><p>{other}</div>
        <div class="user-comments"><p>{other}<p>{other}</div></div><div class=footer>{other}</div>""",
    "nameless": """<div class=a1>{menu}</div><div class=a2><p>We use the cookies of a partner.</div><div class=a3>
        <div class=a4>{title}{opening}<div><a href=/buy>Buy this today</a> now</div>{rest}</div>
        <div class=a5><h3>Most read</h3>{menu}</div></div><div class=a6>© The site</div>""",
    "split": """<div class=a1>{menu}</div><div><div class=t>{title}{opening}</div><div class=promo>{other}</div>
        <div class=t>{rest}</div></div><div class=a6>{menu}</div>""",
    "table": """<table><tr><td colspan=2><a href=/>The site</a><tr><td>{menu}<td>{title}{opening}{rest}
        <tr><td>© The site</table>""",
    "flat": """<div>{menu}</div><div>Monday</div>{title}{opening}{rest}<h3>See also</h3>{menu}<p>© The site""",
    "bare": """<div><p>{other}</div><div><h1>The site</h1>{menu}</div><div>{title}{opening}{rest}</div>
        <div><h3>Us</h3><p>It is the site of a few of us, and we write for it in the evening and on a Sunday.</div>
        <div><p>Made by us</div>""",
    "thread": """<div>{other}</div><div>{title}{opening}{rest}<div><h3>Two replies</h3><div><b>Ann</b> today<p>{other}
        </div><div><a href=/bo>Bo</a><p>{other}<p>Thanks.</div></div></div>""",
    "wrapped": """<form id=all><div class=menu>{menu}</div><div>{title}{opening}{rest}</div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(spark, layout):
    rng, pages, expected = random.Random(1), [], []
    for page_id in range(25):
        lengths = [rng.choice([1, 4, 20, 90]) for _ in range(rng.randint(2, 7))]
        blocks = [
            f"Title {page_id}",
            *(
                make_sentence(page_id * 10 + i, length)
                for i, length in enumerate(lengths)
            ),
        ]
        opening, *rest = (f"<p>{block}</p>\n" for block in blocks[1:])
        parts = {
            "title": f"<h1>{blocks[0]}</h1>",
            "opening": opening,
            "rest": "".join(rest),
        }
        body = LAYOUTS[layout].format(
            menu=MENU_HTML, other=make_sentence(-page_id), **parts
        )
        pages.append(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body class=comments>{body}</body></html>"
        )
        expected.append("\n".join(blocks))
    assert collect_extracted_texts(spark, pages) == expected


def test_two_pass_classification_matches_naive_neighbour_search(spark):
    samples = {
        "G": make_sentence(1),
        "N": make_sentence(2, 20),
        "S": "Few words",
        "B": " ".join(generate_words(3, 40)),
    }
    rng = random.Random(2)
    page_labels = [
        "B" + "".join(rng.choices("GNSSSB", k=rng.randint(1, 14))) + "G"
        for _ in range(200)
    ]
    pages = [
        "<a href=/>Home</a><hr>" + "<hr>".join(map(samples.get, labels[1:]))
        for labels in page_labels
    ]
    labelled_df = make_df(spark, enumerate(pages), PAGE_SCHEMA).select(
        "page_id", classify_blocks("html")
    )
    for page_id, blocks in collect_rows(labelled_df):
        labels, expected = page_labels[page_id], []
        for i, label in enumerate(labels):
            neighbours = [
                next(x for x in side if x in "GB")
                for side in (labels[i::-1], labels[i:])
            ]
            expected.append(
                (label, neighbours.count("G") >= (1 if label == "N" else 2))
            )
        assert [(block["label"], block["kept"]) for block in blocks] == expected


def test_handles_markup_entities_and_whitespace(spark):
    cases = {
        "<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; &amp;amp;\n\t c </p><p> </p><P>d": "a & b é😀 <p> &amp; c\nd",
        "<p>un<b>bro</b>ken<br>line<br> <br/>next <a href='/x?a>b'>link</a> and more words": "unbroken line\n"
        "next link and more words",
        '<p>a<script>let end = "</p>";</SCRIPT><!-- <p>no --><style>p {}</style> 1 < 2 <': "a 1 < 2 <",
        "<p>seen<span hidden>no<span>t</span>!</span><p style='display: none'>no<p>too<svg><text>no</svg>": "seen\ntoo",
        "<article><ul><li>one<li>two</ul><table><tr><td>1<td>2</table><pre> x\n y</pre>": "one\ntwo\n1\n2\nx y",
        f"<p>{make_sentence(1)}<ul><li>a<ul><li>b.</ul><li>c<ul><li>d.</ul></ul>": f"{make_sentence(1)}\na\nb.\nc\nd.",
        "</div></p>plain text<p>cut <a href='/o": "plain text\ncut",
        f"<![if x]><p>&#{'9' * 5000}; &#{'0' * 5000}65; &#xD800;": "� A �",
        f"<nav>{MENU_HTML}</nav><footer>{make_sentence(1)}</footer>": "",
        MENU_HTML: "",
    }
    assert collect_extracted_texts(spark, list(cases)) == list(cases.values())


def test_preserves_columns_for_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (None, None),
        (1, ""),
        (2, f"<p>{LONG_TEXT}"),
        (3, "<p>😀"),
        (3, "<p>😀"),
        (4, "<p>" + "<p>".join(lines)),
    ]
    pages_df = with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA)).withColumns(
        {"text": lit(1), "n_chars": lit("x")}
    )
    extracted_df = extract_main_text(pages_df)
    texts = [
        (None, ""),
        (1, ""),
        (2, LONG_TEXT),
        (3, "😀"),
        (3, "😀"),
        (4, "\n".join(lines)),
    ]
    assert_same_rows(
        extracted_df,
        [
            (page_id, *["theirs"] * len(CONFLICTING_COLUMNS), text, len(text))
            for page_id, text in texts
        ],
    )
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).isEmpty()
    assert collect_rows(
        extract_main_text(spark.sql("SELECT string(X'61FF') AS html"))
    ) == [("a�", 2)]


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>", "</i>", "<a b='", "<!--", "<script ", "<", "<div class=ad><h1>x"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_blocks(piece * 50_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None, derandomize=True, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *TAGS,
                *(f"</{tag[1:]}" for tag in TAGS),
                "x",
                "y.",
                " ",
                "<",
                "&",
                make_sentence(1, 20),
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_blocks("".join(fragments * 3))
    )


def test_job_extracts_articles_without_shuffle(spark, lakes):
    expected = []
    for page in read_table_records(lakes["sf0.01"], "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = jobs.page_main_texts(spark, lakes["sf0.01"])
    assert_same_rows(result_df, expected)
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
