"""Tests for main-text extraction using markup and per-host boilerplate detection. Pages and comments are synthetic."""

import html
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.extraction import (
    BoilerplateRule,
    extract_main_text,
    extract_host_texts,
    count_pages_sharing_passage,
    build_suffix_array,
)
from tallyhouse.llm.html_blocks import extract_blocks
from tests.llm.corpus import pages, generate_text
from tests.support import assert_rows, data_dir, plan_of, collect_rows, read_sample_rows

HTML_FRAGMENTS = [
    *"<>/!-[]&#;=\"' x",
    "<p>",
    "</p>",
    "<h1>",
    "<article>",
    "<script>",
    "<![",
    "<a href",
]


def extract_texts(*documents):
    return extract_host_texts(
        [tuple(extract_blocks(document)) for document in documents]
    )


def line(seed, n_words=30):
    return generate_text(seed, n_words, line_words=n_words)


def make_non_semantic_page(page_id, host=0):
    """Return the HTML and main text of a non-semantic page with a fixed template, rotating ad and user comment."""
    blocks = [line(page_id + 0.1, 5), line(page_id + 0.2), line(page_id + 0.3)]
    page = f"""<div class=a>Welcome to site {host}, {line(-1 - host, 8)}</div>
        <div class=b>{line(-50 - page_id % 4, 9)}</div>
        <div class=c><h1>{blocks[0]}</h1><div><p>{blocks[1]}<p>{blocks[2]}</div></div>
        <div class=d><p>{line(page_id + 0.4, 12)}</div><div class=e>Page {page_id} of {line(-99 - host, 20)}</div>"""
    return page, " ".join(blocks)


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=14), min_size=1, max_size=5
    ),
    st.integers(1, 7),
)
def test_suffix_array_counts_pages_sharing_each_passage(streams, length):
    tokens = np.unique(np.concatenate(streams), return_inverse=True)[1]
    prefixes = [
        tuple(tokens[start : start + length])
        for start in build_suffix_array(tokens, length)[0]
    ]
    assert prefixes == sorted(prefixes)
    windows = [
        [tuple(stream[i : i + length]) for i in range(len(stream) - length + 1)]
        for stream in streams
    ]
    expected = [
        max(
            (
                sum(window in other for other in windows)
                for window in page_windows[max(i - length + 1, 0) : i + 1]
            ),
            default=0,
        )
        for stream, page_windows in zip(streams, windows)
        for i in range(len(stream))
    ]
    assert (
        count_pages_sharing_passage(
            tokens, lengths_to_offsets(list(map(len, streams))), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup &amp; 1 < 2", "no markup & 1 < 2"),
        (
            "<title>t</title><p>un<b>bro</b>ken\n\t line<br>two<p>caf&eacute;&nbsp;&#x41;",
            "unbroken line two café A",
        ),
        (
            '<p>a <script>x("</p>")</script>b<style>p{}</style><!-- <p>c --><![if x]><noscript>d</noscript>',
            "a b",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>text<aside>s</aside><form>f</form><footer>f",
            "text",
        ),
        (
            "<p>out<article><header><h1>Title</h1><p>Lead</header><p>in <a href=x>it</a></article>",
            "Title Lead in it",
        ),
        (
            "<article><p>text<article>a reply</article><div id=userComments><p>more</div>end</article>",
            "text end",
        ),
        (
            "<article><h2>Also</h2></article><article><h1>Story</h1>text</article><article>Other</article>",
            "Story text",
        ),
        (
            "<form><p>top<main><p>text<ul><li><a href=a>Next</a></ul></main></form>",
            "text",
        ),
        (
            "<form><nav>m</nav><article><h1>Story</h1>text<form>f</form></article><p>out</form>",
            "Story text",
        ),
        (
            "<p>top<div class=content-sidebar><article><h1>Story</h1>text<p class=ad>buy</article></div>",
            "Story text",
        ),
        (
            '<article class="post comments-open"><h1>Story</h1>text<div id=comments>hi</div></article>',
            "Story text",
        ),
        (
            "<h1>Story</h1><div id=comments><article><h1>Reply</h1>much longer than it</article></div>",
            "Story",
        ),
        (
            "<p>text<aside><article><h1>Teaser</h1>much longer than it</article></aside>",
            "text",
        ),
        (
            '<body class="sidebar"><div class="has-sidebar loading"><p>text<p class="top-ad">buy<p hidden>x',
            "text",
        ),
        (
            '<div role="banner">b</div><p style="display: none">x</p><table><tr><td>1<td>2</table>',
            "1 2",
        ),
        ("</div></p><article>" + "<div>" * 5_000 + "deep", "deep"),
        ("&#" + "9" * 5_000 + "; &#0000000065;", "\ufffd A"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page_markup(page, text):
    assert extract_texts(page) == [text]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    (text,) = extract_texts("".join(fragments))
    assert text == " ".join(text.split())


def test_removes_article_blocks_only_if_repeated_on_nearly_all_pages():
    bodies = [f"{line(i)}<p>{line(-1) * (i < 5)}" for i in range(10)]
    actual = extract_texts(
        *(
            f"<article>{body}<p>Thanks for reading, tell all your friends</article>"
            for body in bodies
        )
    )
    assert actual == [body.replace("<p>", " ").strip() for body in bodies]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div><p>{story}</div><article><h2>Also</h2>a teaser</article>", "{story}"),
        (
            "<main><h1>Title</h1><p>{story}<article>{story} and more, says a reader</article></main>",
            "Title {story}",
        ),
        ("<form><nav>menu</nav><div><p>{story}</div><p class=ad>buy</form>", "{story}"),
        (
            "<p>top<div class=content-sidebar-wrap><p>{story}<div class=sidebar>side</div></div>",
            "top {story}",
        ),
        (
            "<div class=content-sidebar-wrap><h1>Title</h1><p>{story}</div>",
            "Title {story}",
        ),
        (
            "<article><section id=related-work>a</section><section id=social-history>b</section></article>",
            "a b",
        ),
        (
            "<article><span class=hljs-comment>a</span> <code><span class='token comment'>b</span></code>",
            "a b",
        ),
        ("<header><h1>Title</h1></header><div><p>{story}</div>", "Title {story}"),
        (
            "<header><h1>Title</h1></header><p>By me<article><p>{story}</article>",
            "Title {story}",
        ),
        (
            "<header><h1>Site</h1><nav>menu</nav></header><div class=banner><h1>Sale</h1></div><p>{story}",
            "{story}",
        ),
        ("<article>Short.</article><div id=comments><p>{story}</div>", "Short."),
        ("<form><p>Your name<input></form>", ""),
    ],
    ids=lambda value: value[:24],
)
def test_misleading_markup_does_not_drop_main_text(page, text):
    assert extract_texts(page.format(story=line(1, 60))) == [
        text.format(story=line(1, 60))
    ]


@pytest.mark.parametrize("copies", [2, 4, 5, 40])
@pytest.mark.parametrize(
    "frame",
    ["<article><h1>{}</h1><p>{}<p>{}</article>", "<h1>{}</h1><p>{}<div>{}</div>"],
)
def test_preserves_main_text_for_any_number_of_near_duplicates(copies, frame):
    page_blocks = [
        (line(1, 6), line(2, 150), f"Viewed {i} times") for i in range(copies)
    ]
    assert extract_texts(*(frame.format(*blocks) for blocks in page_blocks)) == list(
        map(" ".join, page_blocks)
    )


def reference_remove_boilerplate(host_pages, rule):
    """Remove boilerplate by searching every page for every token window. Assumes the pages have no headline."""
    distinct_pages = list(dict.fromkeys(host_pages))
    n = rule.min_tokens
    streams = {
        page: [token for b in page for token in (b.slot, *b.text.split(), None)]
        for page in distinct_pages
    }
    windows = {
        page: [stream[i : i + n] for i in range(len(stream) - n + 1)]
        for page, stream in streams.items()
    }
    block_freqs = {}
    slot_tokens = Counter()
    repeated_tokens = Counter()
    for page in distinct_pages:
        page_counts = [
            sum(window in other for other in windows.values())
            for window in windows[page]
        ]
        token_freqs = iter(
            [
                max(page_counts[max(i - n + 1, 0) : i + 1], default=0)
                for i in range(len(streams[page]))
            ]
        )
        block_freqs[page] = [
            (block, [next(token_freqs) for _ in range(len(block.text.split()) + 2)])
            for block in page
        ]
        for block, freqs in block_freqs[page]:
            slot_tokens[block.slot] += len(freqs)
            repeated_tokens[block.slot] += sum(count >= 2 for count in freqs)
    article_slot = min(
        slot_tokens, key=lambda slot: (repeated_tokens[slot] - slot_tokens[slot], slot)
    )

    def is_boilerplate(block, freqs):
        is_article = block.in_article or block.slot == article_slot
        min_pages, page_share = (
            (rule.min_article_pages, rule.article_page_share)
            if is_article
            else (2, rule.page_share)
        )
        is_covered = sum(
            count >= max(min_pages, page_share * len(distinct_pages)) for count in freqs
        ) >= rule.covered_share * len(freqs)
        return is_covered or (
            not is_article
            and repeated_tokens[block.slot]
            >= rule.covered_share * slot_tokens[block.slot]
        )

    for page in host_pages:
        content_blocks = [
            (block, freqs)
            for block, freqs in block_freqs[page]
            if not is_boilerplate(block, freqs)
        ]
        min_content_share = 0.5 if page[0].in_article else rule.own_share
        is_near_duplicate = sum(
            len(freqs) for _, freqs in content_blocks
        ) < min_content_share * len(streams[page])
        yield " ".join(
            block.text
            for block, _ in (block_freqs[page] if is_near_duplicate else content_blocks)
        )


def test_boilerplate_removal_matches_brute_force_search():
    n_changed = 0
    for seed in range(60):
        rng, host_pages = random.Random(seed), []
        for _ in range(rng.randrange(1, 14)):
            text_seeds = [
                rng.choice([1, 1, 2, 3, rng.random(), rng.random()])
                for _ in range(rng.randrange(1, 7))
            ]
            body = "".join(
                f"<p class={rng.choice('aab')}>{line(text_seed, 5 + int(text_seed * 7) % 9)}"
                for text_seed in text_seeds
            )
            host_pages.append(
                tuple(extract_blocks(f"<article>{body}" if seed % 3 == 0 else body))
            )
        assert (texts := extract_host_texts(host_pages)) == list(
            reference_remove_boilerplate(host_pages, BoilerplateRule())
        )
        n_changed += texts != [
            " ".join(block.text for block in page) for page in host_pages
        ]
    assert n_changed > 30


def test_exact_and_near_duplicates_are_not_treated_as_boilerplate():
    page, text = make_non_semantic_page(0)
    other_pages = [make_non_semantic_page(page_id)[0] for page_id in range(1, 12)]
    assert extract_texts(*[page] * 30, *other_pages)[:30] == [text] * 30
    assert extract_texts(f"<p>{line(1)}", f"<p>{line(1)} more") == [
        line(1),
        f"{line(1)} more",
    ]


@pytest.mark.parametrize("shard_pages", [30, 1_000])
def test_removes_non_semantic_templates_regardless_of_shard_size(spark, shard_pages):
    hosts = [0] * 150 + [1] * 12 + [2] * 12
    rows = [
        (n, f"https://Host{host}.example/{n}", *make_non_semantic_page(n, host))
        for n, host in enumerate(hosts)
    ]
    extracted_df = extract_main_text(
        pages(spark, [row[:3] for row in rows]), shard_pages=shard_pages
    )
    assert_rows(extracted_df, [(page_id, url, text) for page_id, url, _, text in rows])


@pytest.mark.parametrize("shard_pages", [30, 1_000])
def test_removes_low_frequency_ads_regardless_of_shard_size(spark, shard_pages):
    documents = [
        f"<div class=a>{line(-1 - n % 120, 9)}</div><div class=b>{line(n + 0.5)}</div>"
        for n in range(300)
    ]
    pages_df = pages(
        spark, [(n, f"http://h/{n}", page) for n, page in enumerate(documents)]
    )
    assert_rows(
        extract_main_text(pages_df, shard_pages=shard_pages).drop("url"),
        [(n, line(n + 0.5)) for n in range(300)],
    )


@pytest.mark.parametrize("shard_pages", [2, 30])
def test_sharded_matches_unsharded_for_duplicates_and_threshold_boundaries(
    spark, shard_pages
):
    def make_body(n, threshold):
        return f"<p class=a>{line(n + 0.5)}<p class=a>{line(-1) * (n < threshold)}<p class=a>{line(-2) * (n < threshold - 1)}"

    hosts = {
        "marked": [
            f"<article>{make_body(n, 70)}</article>"
            for n in [*range(100), *[0, 99] * 20]
        ],
        "unmarked": [make_body(n, 30) for n in range(59)]
        + [f"<div>{line(7, 3_000)}</div>", ""],
        "copies": [f"<p class=a>{line(1)}<p class=b>{line(2, 10)}"] * 70
        + [f"<p class=a>{line(3)}"],
        "sparse": [""] * 70 + ["<p>a"],
    }
    rows = [
        (n, f"http://{host}/", page)
        for host, host_pages in hosts.items()
        for n, page in enumerate(host_pages)
    ]
    expected = [
        (n, f"http://{host}/", text)
        for host, host_pages in hosts.items()
        for n, text in enumerate(extract_texts(*host_pages))
    ]
    assert_rows(
        extract_main_text(pages(spark, rows), shard_pages=shard_pages), expected
    )


@pytest.mark.parametrize("shard_pages", [1, 500])
def test_returns_text_for_every_edge_case_row(spark, shard_pages):
    long_text = line(1, 200_000)
    rows = [(1, None, None, ""), (2, "", "", ""), (None, "::", "<p>a", "a")]
    rows += [(4, "http://h/", f"<p>{long_text}", long_text)]
    rows += [(5, "http://h/x", f"<p>{line(2)}", line(2))] * 2
    extracted_df = extract_main_text(
        pages(spark, [row[:3] for row in rows]), shard_pages=shard_pages
    )
    assert_rows(extracted_df, [(*row[:2], row[3]) for row in rows])
    assert_rows(extract_main_text(pages(spark, [])), [])


def test_plan_has_no_per_host_window_and_runs_each_shard_pass_once(spark):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            f"<p>{generate_text(0, 20)}</p><div>{generate_text(n, 90)}</div>",
        )
        for n in range(1, 13)
    ]
    extracted_df = extract_main_text(pages(spark, rows), shard_pages=4)
    assert len(extracted_df.collect()) == len(rows)
    plan = plan_of(extracted_df)
    assert not re.search(r"windowspecdefinition\(host#\d+, specifiedwindowframe", plan)
    assert plan.partition("== Initial Plan ==")[0].count("FlatMapCoGroupsInArrow") == 4


def test_report_contains_article_text_of_sample_pages(spark):
    rows = read_sample_rows(data_dir(), "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in rows
    ]
    assert_rows(queries.page_texts(spark, data_dir()), expected)


def test_extracts_sample_articles_without_semantic_markup(spark):
    def obfuscate_markup(page):
        page = re.sub(
            "<(nav|article|footer|h1)>",
            lambda tag: f"<div class=x{tag[1][::-1]}>",
            page,
        )
        return (
            re.sub("</(nav|article|footer|h1)>", "</div>", page)
            .replace('"ad"', "y")
            .replace(" href=", " x=")
        )

    rows = random.Random(0).sample(read_sample_rows(data_dir("sf0.1"), "pages"), 400)
    obfuscated_rows = [
        (page["page_id"], "http://one.example/", obfuscate_markup(page["html"]))
        for page in rows
    ]
    text_by_id = dict(
        collect_rows(extract_main_text(pages(spark, obfuscated_rows)).drop("url"))
    )
    assert sum(
        text_by_id[page["page_id"]] == extract_article_text(page["html"])
        for page in rows
    ) >= 0.98 * len(rows)
