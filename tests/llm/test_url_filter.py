"""Tests for URL filter rules and path templates. All URLs are synthetic."""

import pytest

from tallyhouse.llm.url_filter import Rule, TemplateTreeConfig, classify_urls
from tests.comparison import rows
from tests.llm.corpus import with_conflicting_columns, words

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def create_pages_df(spark, pages):
    return spark.createDataFrame(pages, "url string, is_bad boolean")


def make_labeled_urls(pattern: str, num_urls: int, num_bad: int) -> list[tuple]:
    slugs = [f"{word}-{n}x" for n, word in enumerate(words(num_urls, len(pattern)))]
    return [
        ("http://" + pattern.format(n=n, slug=slug), n < num_bad)
        for n, slug in enumerate(slugs)
    ]


def test_tree_merges_similar_branches_and_blocks_mostly_bad_templates(spark):
    labeled_urls = [
        *make_labeled_urls("a.test/news/{n}.html", 40, 4),
        *make_labeled_urls("a.test/sport/{n}", 40, 2),
        *make_labeled_urls("a.test/arts/{n}/", 40, 3),
        *make_labeled_urls("a.test/tag/{slug}", 40, 38),
        *make_labeled_urls("b.test/tag/{slug}", 40, 1),
        *make_labeled_urls("c.test/{slug}/profile", 30, 1),
        *make_labeled_urls("c.test/{slug}/login", 30, 30),
        ("http://c.test/lonely", True),
    ]
    held_out = {
        "http://a.test/sport/999?page=2": ("/~/<number>", "allow"),
        "http://a.test/tag/unseen": ("/tag/*", "block"),
        "http://b.test/tag/unseen": ("/tag/*", "allow"),
        "http://c.test/unseen/login": ("/*/login", "block"),
        "http://c.test/unseen/profile": ("/*/profile", "allow"),
        "http://c.test/alone": ("/*", "allow"),
        "http://d.test": ("/", "allow"),
    }
    pages_df = create_pages_df(spark, labeled_urls + [(url, None) for url in held_out])
    predictions = classify_urls(pages_df).filter("is_bad IS NULL").collect()
    assert {row.url: (row.template, row.verdict) for row in predictions} == held_out
    host_prior = (9 + 5 * 80 / 261) / (120 + 5)
    purity = next(
        row.purity for row in predictions if row.url == "http://a.test/tag/unseen"
    )
    assert purity == pytest.approx((38 + 5 * host_prior) / (40 + 5))


@pytest.mark.parametrize(
    ("prefix", "folded"),
    [("/2024/05/17", "/<number>" * 3), ("/x" * 500, "/x" * 500)],
    ids=["date", "500 levels"],
)
def test_distinguishes_branches_under_deep_prefix(spark, prefix, folded):
    pages = [
        *make_labeled_urls(f"c.test{prefix}/{{slug}}/profile", 30, 1),
        *make_labeled_urls(f"c.test{prefix}/{{slug}}/login", 30, 30),
    ]
    assert rows(
        classify_urls(create_pages_df(spark, pages)), "template", "verdict"
    ) == [
        *[(f"{folded}/*/login", "block")] * 30,
        *[(f"{folded}/*/profile", "allow")] * 30,
    ]


def test_segment_support_is_counted_per_branch(spark):
    pages_by_template = {
        "/a/b/c/d/shop/*/~": [
            *make_labeled_urls("a.test/a/b/c/d/shop/{slug}/view", 30, 0),
            *make_labeled_urls("a.test/a/b/c/d/shop/{slug}/print", 30, 0),
        ],
        "/a/b/c/d/shop/cart/add/<number>": make_labeled_urls(
            "a.test/a/b/c/d/shop/cart/add/{n}", 9, 9
        ),
        "/a/b/c/d/*/*/*": make_labeled_urls("a.test/a/b/c/d/{slug}/cart/view", 4, 0),
        "/a/*": make_labeled_urls("a.test/a/{slug}", 3, 0),
    }
    expected = {
        url: template
        for template, pages in pages_by_template.items()
        for url, _ in pages
    }
    classified_df = classify_urls(
        create_pages_df(
            spark, [page for pages in pages_by_template.values() for page in pages]
        )
    )
    assert dict(rows(classified_df, "url", "template")) == expected


def test_longest_matching_rule_overrides_tree(spark):
    rules = [Rule("block", "test"), Rule("allow", "a.test", "/en/")]
    rules.append(Rule("block", "x.a.test", "/e"))
    expected = {
        "http://A.TEST/en/1": ("a.test/en/", "allow"),
        "http://m.a.test/en/": ("a.test/en/", "allow"),
        "http://x.a.test/en/": ("x.a.test/e", "block"),
        "http://aa.test/en/1": ("test/", "block"),
        "http://a.test/en?/": ("test/", "block"),
        "http://a.test": (None, "block"),
    }
    classified_df = classify_urls(
        create_pages_df(spark, [(url, True) for url in expected]), rules
    )
    assert {
        row.url: (row.rule, row.verdict) for row in classified_df.collect()
    } == expected


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    deep_path = "/2020-01-31/0123abcd89" + "/x" * 20_000
    pages = [
        (None, None),
        ("", None),
        ("a.test/x", None),
        *[(f"http://a.test{deep_path}", None)] * 2,
    ]
    input_df = with_conflicting_columns(create_pages_df(spark, pages), "host", "shape")
    classified_df = classify_urls(input_df, tree=TemplateTreeConfig(min_support=2))
    assert rows(classified_df, "host", "path", "template", "verdict", "shape") == [
        *[("", "", "/", "allow", "mine")] * 3,
        *[("a.test", deep_path, "/<date>/<id>" + "/x" * 20_000, "allow", "mine")] * 2,
    ]
