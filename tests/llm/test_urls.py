"""Tests for URL rules and for templates learned from labelled synthetic URLs."""

from tablesync.llm import urls
from tablesync.llm.queries import URL_RULES
from tests.llm.support import with_conflicting_columns
from tests.support import collect_by_key, create_df, sort_nulls_first, rows

EXAMPLES_SCHEMA = "url string, bad boolean"
NAMES = [consonant + vowel for consonant in "bcdfghjk" for vowel in "aeiou"]


def judged(spark, page_urls, examples=(), rules=()):
    pages = with_conflicting_columns(
        create_df(spark, list(enumerate(page_urls)), "page_id long, url string")
    )
    unlabelled = [(url, None) for url in page_urls]
    return urls.classify_urls(
        pages,
        rules,
        urls.learn_templates(
            create_df(spark, [*examples, *unlabelled], EXAMPLES_SCHEMA)
        ),
    )


def test_longest_matching_rule_for_host_or_parent_domain_applies(spark):
    long_path = "/x" * 50_000
    cases = {
        "https://WWW.Example.ORG/es/1?x=/de/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#/a": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "a\n://com/de/x://org/\n": ("com", "/de/x://org/\n", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        f"http://org{long_path}": ("org", long_path, "org/", "allow"),
        **dict.fromkeys([None, "", "example.com/de/"], ("", "", None, "allow")),
    }
    actual = collect_by_key(
        judged(spark, cases, rules=URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == dict(enumerate(cases.values()))


def test_merges_variable_and_similar_branches_but_keeps_bad_branches_separate(spark):
    site = "https://example.net"
    examples = [
        (f"{site}/{topic}/{n}", n == 0)
        for topic in ("news", "sport", "art")
        for n in range(60)
    ]
    examples += [(f"{site}/user/{name}/posts", False) for name in NAMES]
    examples += [(f"{site}/user/{name}/promo", True) for name in NAMES]
    examples += [(f"{site}/out/{n:08x}-beef", True) for n in range(20)]
    cases = {
        f"{site}/news/12345": ("/*/*", "allow"),
        f"{site}/sport/0": ("/*/*", "allow"),
        f"{site}/user/newcomer/posts": ("/user/*/posts", "allow"),
        f"{site}/user/newcomer/promo": ("/user/*/promo", "block"),
        f"{site}/out/0123abcd-77": ("/out/*", "block"),
        "https://other.example.net/out/0123abcd-77": ("/*/*", "allow"),
    }
    actual = collect_by_key(
        judged(spark, cases, examples), "page_id", "template", "verdict"
    )
    assert actual == dict(enumerate(cases.values()))


def test_unseen_urls_are_matched_against_template_tree(spark):
    examples = [
        (f"http://a.net/user/{name}/{page}", page == "promo")
        for name in NAMES
        for page in ("posts", "likes", "promo")
    ]
    cases = {
        "http://a.net/user/newcomer/promo": ("/*/*/promo", "block"),
        "http://a.net/user/newcomer/photos": ("/*/*/*", "allow"),
        "http://a.net/user/newcomer/promo/terms": (None, "allow"),
        "http://b.net/user/newcomer/promo": (None, "allow"),
    }
    pages = create_df(spark, list(enumerate(cases)), "page_id long, url string")
    classified_df = urls.classify_urls(
        pages, [], urls.learn_templates(create_df(spark, examples, EXAMPLES_SCHEMA))
    )
    assert collect_by_key(classified_df, "page_id", "template", "verdict") == dict(
        enumerate(cases.values())
    )


def test_path_segments_beyond_max_depth_affect_classification(spark):
    tree_settings = urls.TreeSettings(max_depth=2)
    page_types = ["posts", "likes", "promo"]
    examples = [
        (f"http://a/x/y/{n}/{page_type}", page_type == "promo")
        for page_type in page_types
        for n in range(30)
    ]
    templates = urls.learn_templates(
        create_df(spark, examples, EXAMPLES_SCHEMA), tree_settings
    )
    page_rows = [
        (page_type, f"http://a//x/y/99/{page_type}/") for page_type in page_types
    ]
    pages = create_df(spark, page_rows, "page_id string, url string")
    blocked_df = urls.classify_urls(pages, [], templates, tree_settings).filter(
        "verdict = 'block'"
    )
    assert rows(blocked_df, "page_id", "template") == [("promo", "/*/y/{n}/promo")]


def test_purity_requires_enough_examples_and_rules_take_precedence(spark):
    examples = [("http://few.com/1", True), *[("http://many.com/fr/1", True)] * 18]
    page_urls = ["http://few.com/2", "http://many.com/fr/2", "http://many.com/it/2"]
    assert collect_by_key(
        judged(spark, page_urls, examples, URL_RULES), "page_id", "verdict", "purity"
    ) == {
        0: ("allow", (1 + 2 * (1 / 3)) / 3),
        1: ("allow", (18 + 2 * 0.9) / 20),
        2: ("block", (18 + 2 * 0.9) / 20),
    }


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    page_rows = [(1, "http://a/b"), (1, "http://a/b"), (None, None)]
    templates = urls.learn_templates(create_df(spark, [], EXAMPLES_SCHEMA))
    classified_df = urls.classify_urls(
        create_df(spark, page_rows, "page_id long, url string"), [], templates
    )
    assert rows(classified_df, "page_id", "verdict") == sort_nulls_first(
        (page_id, "allow") for page_id, _ in page_rows
    )
    assert judged(spark, []).isEmpty()
