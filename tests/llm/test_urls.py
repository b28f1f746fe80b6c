"""Test URL parsing, rule matching and path templates on synthetic URLs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import URL_RULES
from skyledger.llm.urls import DEFAULT_SETTINGS, is_junk_page, classify_urls
from tests.llm.corpora import keeps_clashing_columns, with_clashing_columns


def collect_url_verdicts(spark, urls, rules, labels=()):
    pages_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "shape",
        "verdict",
    )
    return classify_urls(
        pages_df, rules, spark.createDataFrame(list(labels), "url string, bad boolean")
    ).collect()


def differs_significantly(branch_labels, parent_labels):
    if len(branch_labels) < DEFAULT_SETTINGS.min_support:
        return False
    if not (n_sibling_labels := len(parent_labels) - len(branch_labels)):
        return True
    pooled_rate = sum(parent_labels) / len(parent_labels)
    std_error = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / len(branch_labels) + 1 / n_sibling_labels)
    ) ** 0.5
    return (
        abs(
            sum(branch_labels) / len(branch_labels)
            - (sum(parent_labels) - sum(branch_labels)) / n_sibling_labels
        )
        > DEFAULT_SETTINGS.min_z * std_error
    )


def templates_level_by_level(labels):
    templates = {path: "" for path, _ in labels}
    for depth in range(max(map(len, templates))):
        labels_by_parent = defaultdict(list)
        labels_by_branch = defaultdict(list)
        for path, is_bad in labels:
            if depth < len(path) and is_bad is not None:
                labels_by_parent[templates[path]].append(is_bad)
                labels_by_branch[templates[path], path[depth]].append(is_bad)
        for path, parent in templates.items():
            if depth < len(path):
                is_significant = differs_significantly(
                    labels_by_branch[parent, path[depth]], labels_by_parent[parent]
                )
                templates[path] = f"{parent}/{path[depth] if is_significant else '*'}"
    return templates


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/a://b\nc": ("com", "/de/a://b\nc", "com/de/", "block"),
        "https://Ésitcom/de/": ("Ésitcom", "/de/", None, "allow"),
        "https://a.example/"
        + "x/" * 20_000: ("a.example", "/" + "x/" * 20_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_verdicts(spark, [*expected, None], URL_RULES)
    assert len(actual) == len(expected) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected
    assert keeps_clashing_columns(actual)


def test_templates_generalize_labels_to_unseen_urls(spark):
    tag_names = [first + second for first in "ghijk" for second in "mnopqrst"]
    labels = [
        (f"http://shop.example/tag/{name}/{n}", True)
        for n, name in enumerate(tag_names)
    ]
    labels += [(f"http://shop.example/guide/{n}.html", n == 0) for n in range(40)]
    labels += [
        (f"http://news.example/{section}/{n}", n == 0)
        for section in ("home", "world")
        for n in range(20)
    ]
    labels += [
        ("http://tiny.example/a/1", True),
        ("http://tiny.example/a/2", None),
        (None, None),
    ]
    expected = {
        "http://shop.example/tag/unseen/77": ("/tag/*/<n>", "block"),
        "http://shop.example/tag/excused/1": ("/tag/*/<n>", "allow"),
        "http://shop.example/guide/900.html": ("/guide/<n>.html", "allow"),
        "http://shop.example/": ("/", "allow"),
        "http://news.example/world/5": ("/*/<n>", "allow"),
        "http://news.example/tag/unseen/77": ("/*/*/*", "allow"),
        "http://tiny.example/a/3": ("/*/*", "allow"),
    }
    actual = collect_url_verdicts(
        spark, expected, {"shop.example/tag/excused": "allow"}, labels
    )
    assert {row.url: (row.template, row.verdict) for row in actual} == expected


@pytest.mark.parametrize("depth", [6, 2000])
def test_templates_distinguish_branches_at_any_depth(spark, depth):
    prefix = "/p" * depth
    spam_url, article_url = (
        f"http://deep.example{prefix}/{name}/x" for name in ("spam", "article")
    )
    actual = collect_url_verdicts(
        spark,
        [spam_url, article_url],
        {},
        [(spam_url, True), (article_url, False)] * 20,
    )
    expected = {
        spam_url: (f"{prefix}/spam/x", "block"),
        article_url: (f"{prefix}/article/x", "allow"),
    }
    assert {row.url: (row.template, row.verdict) for row in actual} == expected


def test_templates_match_level_by_level_reference(spark):
    rng = random.Random(1)
    labels = [(("loop",) * depth, True) for depth in range(1, 40)]
    for _ in range(40):
        pattern, is_bad = (
            rng.choices(["p", "q", "*", None], [5, 2, 1, 2], k=rng.randint(1, 14)),
            rng.random() < 0.5,
        )
        for _ in range(rng.randint(1, 30)):
            path = [
                segment or "".join(rng.choices("rstuvw", k=3)) for segment in pattern
            ]
            labels.append((tuple(path), is_bad))
            path[rng.randrange(len(path))] = "unseen"
            labels.append(((*path, "p"), None))
    urls = {path: "http://deep.example/" + "/".join(path) for path, _ in labels}
    actual = collect_url_verdicts(
        spark, urls.values(), {}, [(urls[path], is_bad) for path, is_bad in labels]
    )
    expected = {
        urls[path]: template
        for path, template in templates_level_by_level(labels).items()
    }
    assert {row.url: row.template for row in actual} == expected


def test_normalizes_identifiers_to_single_wildcard(spark):
    labels = [
        (f"http://cdn.example/{n}f3a9c27-1b4d-4e8a-9c0f", True) for n in range(20)
    ]
    (actual,) = collect_url_verdicts(
        spark, ["http://cdn.example/deadbeef00112233aabb"], {}, labels
    )
    assert (actual.template, actual.verdict) == ("/<id>", "block")


def test_empty_input_returns_no_verdicts(spark):
    assert collect_url_verdicts(spark, [], URL_RULES) == []


def test_junk_detection_uses_only_visible_text(spark):
    expected = {
        f"<script>{'$ ' * 50}</script><!-- ### --><p>{'word ' * 30}</p>": False,
        f"<p>{'word$$ ' * 30}</p>": True,
        f"<style>{'word ' * 30}": True,
        None: None,
    }
    pages_df = spark.createDataFrame([(html,) for html in expected], "html string")
    assert (
        dict(pages_df.select("html", is_junk_page(F.col("html"))).collect()) == expected
    )
