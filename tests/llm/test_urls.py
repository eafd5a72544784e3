"""Test URL rules on hand-written cases and learned templates on pages with held-out labels."""

import random

import pytest

from linkscout.llm import queries
from linkscout.llm.urls import filter_urls
from tests.llm.made_up import sample_rows, with_conflicting_columns
from tests.support import (
    make_df,
    in_order,
    collect_as_dict,
    collect_sorted_rows,
    sample_dir,
)

PAGES_SCHEMA = "page_id bigint, url string, is_bad boolean"
DEEP_PATH = "/x" * 3000

URL_RULE_CASES = [
    (
        "http://A.Example.ORG/es/É?q=/en/1",
        "a.example.org",
        "/es/É",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/15#top",
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    ("http://a.com/FR/\n1", "a.com", "/FR/\n1", None, "allow"),
    (f"://a.com/fr{DEEP_PATH}", "a.com", f"/fr{DEEP_PATH}", "com/fr/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.side_by_side
def test_applies_rules_to_unlabelled_edge_case_urls(spark):
    rows = [
        (page_id, url, None) for url, *_ in URL_RULE_CASES for page_id in (1, 1, None)
    ]
    verdicts_df = filter_urls(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), queries.URL_RULES
    )
    expected = [
        (page_id, *result, 0.0)
        for _, *result in URL_RULE_CASES
        for page_id in (1, 1, None)
    ]
    assert collect_sorted_rows(verdicts_df.drop("template")) == in_order(expected)


@pytest.mark.side_by_side
def test_learned_templates_classify_held_out_pages(strained):
    rng = random.Random(1)
    url_patterns = {
        "site.net/en/story/{slug}": (0.05, "/*/story/*"),
        "site.net/de/story/{slug}": (0.05, "/*/story/*"),
        "shop.net/item/{number}.html": (0.05, "/item/{n}.html"),
        "shop.net/tag/{slug}/page/{number}": (0.95, "/tag/*/page/{n}"),
        "blog.net/tag/{slug}/page/{number}": (0.05, "/tag/*/page/{n}"),
        "farm.net/{token}": (0.95, "/{id}"),
        "farm.org/{token}": (0.95, "/{id}"),
    }
    rows, expected = [], {}
    for url_pattern, (bad_ratio, template) in url_patterns.items():
        for n in range(80):
            slug = "".join(rng.choices("ghijklmnop", k=9))
            token = f"{rng.getrandbits(128):032x}"
            url = "http://" + url_pattern.format(
                slug=slug, token=token, number=rng.randrange(10**6)
            )
            is_blocked = bad_ratio > 0.5 and ".org" not in url_pattern
            expected[len(rows), template] = "block" if is_blocked else "allow"
            rows.append((len(rows), url, n < bad_ratio * 40 if n < 40 else None))
    verdicts_df = filter_urls(make_df(strained, rows, PAGES_SCHEMA), queries.URL_RULES)
    assert collect_as_dict(verdicts_df, "page_id", "template", "verdict") == expected


@pytest.mark.side_by_side
def test_single_bad_page_does_not_block_template(spark):
    rows = [(n, f"http://a.net/{n}", False) for n in range(9)] + [
        (9, "http://b.net/x", True)
    ]
    bad_page = (
        filter_urls(make_df(spark, rows, PAGES_SCHEMA)).filter("page_id = 9").first()
    )
    host_prior = (1 + 5 * 0.1) / 6
    assert (bad_page.verdict, bad_page.purity) == (
        "allow",
        pytest.approx((1 + 5 * host_prior) / 6),
    )


@pytest.mark.side_by_side
def test_classifies_all_sample_pages_and_blocks_spam_hosts(spark):
    verdicts_df = queries.url_verdicts(spark, sample_dir("sf0.1"))
    assert collect_sorted_rows(verdicts_df, "page_id") == sample_rows(
        "pages", "page_id", scale="sf0.1"
    )
    learned_df = verdicts_df.filter("rule IS NULL").selectExpr(
        "host RLIKE 'casino|bets|pills'", "verdict"
    )
    assert collect_sorted_rows(learned_df.distinct()) == [
        (False, "allow"),
        (True, "block"),
    ]


@pytest.mark.side_by_side
def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
