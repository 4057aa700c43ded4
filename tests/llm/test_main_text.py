"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import html
import re

import pytest

from tests.llm.support import collect_by_id, generate_text
from tickloom.llm import main_text, queries
from tickloom.llm.main_text import (
    BlockRules,
    Label,
    extract_main_text,
    resolve_labels_from_neighbours,
)
from tickloom.llm.tables import read

FIRST = generate_text(1)
SECOND = generate_text(2)
OTHER = generate_text(3)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)


def test_extracts_exact_article_text_from_standard_pages(spark, standard_dir):
    results_by_id = collect_by_id(
        queries.page_main_text(spark, standard_dir), "page_id"
    )
    for page in read(spark, standard_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = (re.sub("<[^>]*>", " ", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert results_by_id[page.page_id][1:] == (page.url, text, len(text))


def test_block_rules_extract_articles_without_markup_hints(
    spark, standard_dir, monkeypatch
):
    pages = [page.html for page in read(spark, standard_dir, "pages").collect()]
    articles = [set(extract_main_text(page).split("\n\n")) for page in pages]
    hint_pattern = "</?article>|<footer>.*</footer>|<div class=.*?</div>"
    stripped_pages = [
        re.sub(hint_pattern, "", page).replace("nav>", "div>") + MENU for page in pages
    ]

    def evaluate_extraction(
        pages: list[str], rules: BlockRules = BlockRules()
    ) -> tuple[float, int]:
        """Return the character-weighted recall and the number of false positive blocks."""
        extracted = [
            set(extract_main_text(page, rules).split("\n\n")) for page in pages
        ]
        matched_chars = sum(
            len(block) for a, b in zip(articles, extracted) for block in a & b
        )
        total_chars = sum(len(block) for article in articles for block in article)
        return matched_chars / total_chars, sum(
            len(b - a) for a, b in zip(articles, extracted)
        )

    recall, false_positives = evaluate_extraction(stripped_pages)
    assert recall > 0.95 and false_positives == 0
    for ablated_rules in (
        BlockRules(short_below=10**6),
        BlockRules(stop_words=frozenset()),
    ):
        assert evaluate_extraction(stripped_pages, ablated_rules)[0] < recall - 0.25
    monkeypatch.setattr(main_text, "classify", lambda *_: Label.GOOD)
    assert min(
        evaluate_extraction(pages)[1], evaluate_extraction(stripped_pages)[1]
    ) > len(pages)


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post-12 type-post category-social-media">{}</article>',
        '<div class="content-sidebar-wrap"><article>{}</article><div id="sidebar">{}</div></div>',
        '<div class="site menu-closed"><div>{}</div><div class="comments"><p>{}</div></div>',
        '<form><div class="menu-closed"><div>{}</div></div><div class="ad-slot">{}</div></form>',
        f'<h1>Site</h1><div class="menu-closed"><article>{{}}</article></div><div>{OTHER}</div>',
        "<nav>left open<article>{}</article>",
    ],
)
def test_keeps_article_inside_wrapper_with_boilerplate_name(layout):
    page = MENU + layout.format(f"<h1>Title</h1><p>{FIRST}<p>{SECOND}", OTHER * 9)
    assert extract_main_text(page) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_keeps_article_lead_and_sections():
    page = f"""<article><header><h1>T</h1><p>By us, 2 May<p>{FIRST}</header>
        <section id="related-work"><h2>Related work</h2><p>{SECOND}</section>
        <div class="related-posts"><p>{OTHER}</div></article>"""
    assert extract_main_text(page) == f"T\n\n{FIRST}\n\nRelated work\n\n{SECOND}"
    assert extract_main_text("<article>one</article><article>two</article>") == "one"


@pytest.mark.parametrize("headings", [3, 10, 5_000])
def test_finds_title_after_any_number_of_headings(headings):
    page = f"<div><h2>Box</h2>{MENU}</div>" * headings
    page += f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div><div><h3>Views</h3><p>{OTHER}</div>"
    assert extract_main_text(page) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_short_blocks_inherit_neighbour_labels_without_markup_hints():
    page = (
        f"<div>Site name</div>{MENU}<h1>A title</h1><div>{FIRST}</div><div>So short.</div>"
        f"<div>{SECOND}</div>{MENU}<div>Imprint</div><div>{'Buy ' * 60}</div>"
    )
    assert extract_main_text(page) == f"A title\n\n{FIRST}\n\nSo short.\n\n{SECOND}"


def test_removes_boilerplate_even_when_it_contains_prose():
    page = f"""<body class="has-sidebar"><header><h1>Site</h1><p>{OTHER}</header>
        <div id="cookieNotice">{OTHER}</div><aside>{OTHER}</aside>
        <div class="post with-comments"><h2>Title</h2><p>{FIRST}<div class="ad">{OTHER}</div>
        <p>Yes.<form><label>{OTHER}</label></form><p hidden>{OTHER}<p>{SECOND}</div>
        <section class="comment-list"><article>{OTHER} {OTHER}</article></section>
        <script>var a = "<p>{OTHER}";</script><!-- {OTHER} --><footer>{OTHER}</footer>"""
    assert extract_main_text(page) == f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}"


def test_selects_titled_element_as_article_without_markup_hints():
    page = (
        f"<div><div><h1>Site</h1></div>{MENU}<div><div><h2>Title</h2><span>By us</span></div>"
        f"<p>{FIRST}<p>AAA | BBB<p>{SECOND}<p>End.</div><div><h3>Views</h3><p>{OTHER}</div></div>"
    )
    assert (
        extract_main_text(page)
        == f"Title\n\nBy us\n\n{FIRST}\n\nAAA | BBB\n\n{SECOND}\n\nEnd."
    )


def test_keeps_body_outside_title_and_lead_container():
    lead = generate_text(4, 40)
    page = f'<div><h1>T</h1><p>{lead}</div><div class="post sidebar-left"><p>{FIRST}<p>{SECOND}'
    assert extract_main_text(page) == f"T\n\n{lead}\n\n{FIRST}\n\n{SECOND}"


def test_keeps_non_prose_article_blocks_but_drops_link_lists():
    page = f"<p>{OTHER}<article><h1>T</h1><p>1 | 2</p>{MENU}<p>x&amp;y&#233;\n <b>z</b>z<br>w"
    assert extract_main_text(page) == "T\n\n1 | 2\n\nx&yé zz w"


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        (MENU, ""),
        ("just words", "just words"),
        (
            f"<p>{generate_text(1, 20)}<p>Yes.<p>{generate_text(2, 20)}",
            f"{generate_text(1, 20)}\n\nYes.\n\n{generate_text(2, 20)}",
        ),
        ("<main>a<br> <br>b</main>", "a\n\nb"),
        ("<![if x]></b></p><p>a < b<![endif]>", "a < b"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(7),
)
def test_malformed_and_minimal_pages(page, text):
    assert extract_main_text(page) == text


def test_resolves_labels_from_neighbours():
    labels_by_letter = {
        "g": Label.GOOD,
        "b": Label.BAD,
        "s": Label.SHORT,
        "n": Label.NEAR_GOOD,
    }
    labels = resolve_labels_from_neighbours(
        [labels_by_letter[letter] for letter in "sgssgsbnbsnsgs"], edge=Label.BAD
    )
    assert "".join(label.value[0] for label in labels) == "bggggbbbbbgggb"


@pytest.mark.parametrize("count", [0, 4])
def test_null_duplicate_and_very_long_pages(spark, tmp_path, count):
    long_text = "\n\n".join(generate_text(n) for n in range(2_000))
    rows = [
        (1, None, None),
        (None, "u", "<p>a"),
        (None, "u", "<p>a"),
        (2, "u", long_text.replace("\n\n", "<p>")),
    ]
    pages_df = spark.createDataFrame(
        rows[:count], "page_id long, url string, html string"
    )
    pages_df.withColumn("text", pages_df.url).write.parquet(f"{tmp_path}/pages.parquet")
    texts = sorted(
        row.text for row in queries.page_main_text(spark, str(tmp_path)).collect()
    )
    assert texts == sorted(["", "a", "a", long_text][:count])
