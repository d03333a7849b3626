"""Tests for main text extraction from HTML. All pages and hosts are synthetic."""

import json
import random
from collections import Counter
from itertools import count, product

import pytest

from tallyhouse.llm.kernels import dom
from tallyhouse.llm.kernels.dom import match_trees, parse_page, slots_of
from tallyhouse.llm.tasks import create_small_dataframe
from tallyhouse.llm.wrappers import extract_main_text
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"

# Each layout has a headline and two paragraphs. The first three have no semantic markup to identify the content.
LAYOUTS = {
    "bare": """<div>Welcome to the finest site there is, with a greeting far longer than any of its articles.</div>
        <div><a href=/>{noise}</a></div><div>{title}</div><div>{one}</div><div>{two}</div><div>All rights kept</div>""",
    "table": """<table><tr><td><div>{noise}</div>
        <td><div><h2>{title}</h2><p>{one}<p>Please donate!<p>{two}</div></table>""",
    "coded": """<div class=q1>{noise}</div>
        <div class=zx><h1>{title}</h1><p>{one}<div class=k>{advert}</div><p>{two}</div>
        <div class=vv><div class=w><p>{one}</div><div class=w><p>{two}</div><div class=w><p>{noise}</div></div>""",
    "tags": """<header><h1>Site</h1></header><nav>{noise}</nav>
        <main><article><header><h1>{title}</h1></header><p>{one}</p>
        <div class="inlineAd">{noise}</div><aside>{noise}</aside><p>{two}</p><form>{noise}</form></article>
        <section id="comments"><article><p>{noise} {one} {two} {one}</p></article></section></main>
        <footer>{noise}</footer>""",
    "wrapped": """<form><div class="page has-sidebar"><div class="sidebar">{noise}</div><main><h1>{title}</h1>
        <ul><li>{one}<li>{two}</ul><p hidden>{noise}</p></main></div></form>""",
    "misnamed": """<div class=header><h1>Site</h1><p>{noise}</div><div class="layout sidebar-right">
        <div class="post comments-open"><h1>{title}</h1><p>{one}<p>Please donate!<p>{two}</div>
        <div class=comments><p>{one} {noise} {two}</div></div>""",
    "form": """<form><div class=menu>{noise}</div><div><h1>{title}</h1><p>{one}<p>{two}</div>
        <div class=footer>{noise}</div></form>""",
    "split": """<div class=a>{noise}</div><div class=b><h1>{title}</h1></div><div class=c><p>{one}<p>{two}</div>
        <div class=d><div class=e><p>{noise}</div></div>""",
    "flat": """<div class=a>{noise}</div><h1>{title}</h1><p>{one}</p><section><p>{two}</section>""",
}


def test_extracts_article_from_every_layout(spark, as_if_large):
    rng, pages, expected = random.Random(1), [], []
    for page_id, host in enumerate(list(LAYOUTS) * 8):
        parts = {
            name: generate_text(rng, n_words)
            for name, n_words in (("title", 4), ("one", 25), ("two", 20), ("noise", 5))
        }
        parts["advert"] = ("Buy now", "Try us")[page_id % 2]
        # Some pages have an extra element, which shifts the positions of all the others.
        banner = "<section class=flash>Closed on Sunday</section>" * (
            page_id < len(LAYOUTS) + 3
        )
        pages.append(
            (
                page_id,
                f"https://{host}.example/{page_id}",
                banner + LAYOUTS[host].format(**parts),
            )
        )
        expected.append((page_id, "{title} {one} {two}".format(**parts)))
    actual = collect_sorted_tuples(
        extract_main_text(create_small_dataframe(spark, pages, PAGE_SCHEMA)),
        "page_id",
        "text",
    )
    assert actual == expected, {
        pages[page_id][1].split("/")[2] for page_id, _ in set(actual) ^ set(expected)
    }


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;amp; b&#233;&lt;\n\t c</p>", ["a &amp; bé< c"]),
        (
            "<p>un<b>bro</b>ken<br>line<p><i>open<div>next",
            ["unbroken line", "open", "next"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->seen',
            ["seen"],
        ),
        ("</div></p>a<![bogus]><DIV title='>'>b</DIV>c < d", ["a", "b", "c < d"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["references", "unclosed", "unseen", "broken", "deep"],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [text for _, text, _ in parse_page(html)[1]] == blocks


def test_boilerplate_is_removed_at_any_depth(spark):
    article_html = """<nav><ul><li>Home<li>News</ul></nav><h1>Title</h1><p>One <span class=ad>Buy</span> two</p>
        <div class=comments><div><p>A remark</p></div></div><p>three</p><footer>Imprint</footer>"""
    bodies = (
        article_html,
        f"<form><div class=sidebar>Links</div><main>{article_html}</main></form>",
    )
    cases = enumerate(product((0, 97, 98, 99, 100, 101, 5000), bodies))
    pages = [
        (page_id, f"http://{page_id}.example", "<div>" * depth + body)
        for page_id, (depth, body) in cases
    ]
    actual = collect_sorted_tuples(
        extract_main_text(create_small_dataframe(spark, pages, PAGE_SCHEMA)),
        "page_id",
        "text",
    )
    assert actual == [(page_id, "Title One two three") for page_id in range(len(pages))]


def test_tree_matching_preserves_order_and_prefers_larger_match():
    def parse_tree(html):
        return json.loads(parse_page(html)[0])

    template = parse_tree("<div><h1>a</h1><p>b</p></div><section>c</section>")
    page = parse_tree(
        "<section>x</section><div>y</div><div><h1>a</h1><p>b<p>more</div>"
    )
    assert match_trees(page, template)[0] == 4
    root, _, _, *article = slots = slots_of(page, template)
    assert [root, *article] == slots_of(template, template)[:4] and len(set(slots)) == 6


def generate_random_tree(rng: random.Random, depth: int) -> tuple:
    n_children = rng.randint(0, 4) if depth else 0
    return rng.choice("ab"), tuple(
        generate_random_tree(rng, depth - 1) for _ in range(n_children)
    )


def max_ordered_matching(left: tuple, right: tuple) -> int:
    """Return the size of the largest order-preserving matching of two sibling sequences, by brute force."""
    if not left or not right:
        return 0
    pair_score = (
        1 + max_ordered_matching(left[0][1], right[0][1])
        if left[0][0] == right[0][0]
        else 0
    )
    skip_score = max(
        max_ordered_matching(left[1:], right), max_ordered_matching(left, right[1:])
    )
    return max(skip_score, pair_score + max_ordered_matching(left[1:], right[1:]))


def test_tree_matching_equals_brute_force():
    def count_matched_nodes(matches: dict) -> int:
        template_positions = [
            matches[page_position][0] for page_position in sorted(matches)
        ]
        assert template_positions == sorted(set(template_positions))
        return 1 + sum(
            count_matched_nodes(child_matches) for _, child_matches in matches.values()
        )

    rng = random.Random(3)
    for _ in range(200):
        page, template = (("body", generate_random_tree(rng, 2)[1]) for _ in range(2))
        size, matches = match_trees(page, template)
        assert (
            size
            == count_matched_nodes(matches)
            == max_ordered_matching((page,), (template,))
        )


def test_alignment_scales_linearly_with_section_count(monkeypatch):
    names = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    sections = [f"<section id={name}><p>text</section>" for name in names]
    template, revision = (
        json.loads(parse_page("".join(subset))[0])
        for subset in (sections[1:], sections[:-1])
    )
    nested_page = json.loads(
        parse_page("".join(f"<div>{section}</div>" for section in sections))[0]
    )
    call_counter = count()
    monkeypatch.setattr(
        dom, "match_trees", lambda *trees: (next(call_counter), match_trees(*trees))[1]
    )
    assert slots_of(revision, template)[3:] == slots_of(template, template)[1:-2]
    assert len(set(slots_of(nested_page, nested_page))) == 1 + 3 * len(names)
    assert next(call_counter) < 10 * len(names)


def test_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 60_000)
    page_template = "<div class=ad>{}</div><article><h1>Same</h1><p>A story that every copy tells.</p><p>{}</p></article>"
    shared_text = "Same A story that every copy tells."
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (3, "http://b.example", "<nav>only a menu</nav>", ""),
        (None, None, "just text", "just text"),
        (4, "no url at all", f"<p>{long_text.replace(' ', '<p>', 3000)}", long_text),
        *[
            (
                5,
                "http://copies.example",
                page_template.format(ad, "End"),
                f"{shared_text} End",
            )
            for ad in "xxyz"
        ],
        *[
            (
                6,
                "http://edits.example",
                page_template.format("x", n),
                f"{shared_text} {n}",
            )
            for n in range(6)
        ],
    ]
    actual = collect_rows(
        extract_main_text(
            with_conflicting_columns(create_small_dataframe(spark, cases, PAGE_SCHEMA))
        )
    )
    assert Counter((row["page_id"], row["text"]) for row in actual) == Counter(
        (case[0], case[3]) for case in cases
    )


def test_empty_table(spark):
    assert extract_main_text(create_small_dataframe(spark, [], PAGE_SCHEMA)).isEmpty()
