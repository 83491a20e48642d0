import math
import random
import re
from collections import Counter
from itertools import product
from statistics import fmean

import pytest

from tallybook.llm import boosting, queries, url_filter
from tallybook.llm.url_filter import ALLOW, BLOCK, UrlRule
from tests.llm.support import (
    assert_colliding_columns_preserved,
    query_reference_rows,
    add_colliding_columns,
)
from tests.support import assert_same_rows

SMALL_BOOSTING_CONFIG = boosting.BoostingConfig(trees=4, depth=2)

# All URLs in this file are synthetic test data.
URL_PARSE_CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "HTTP://WWW.Example.NET/en/A?b=/c#d": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net?/en/": ("example.net", "", None),
    "http://magnet/": ("magnet", "/", None),
    "://net/\n": ("net", "/\n", "net/"),
    "a://example.com:80/de/x://org/fr/": ("example.com:80", "/de/x://org/fr/", None),
    "https://É.org/fr/" + "é" * 20_000: ("É.org", "/fr/" + "é" * 20_000, "org/fr/"),
}


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs. Blocked URLs have numeric tracking parameters or the ``.example`` TLD."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        site, page = (
            "".join(rng.choices("abcdefgh", k=rng.randint(4, 12))) for _ in range(2)
        )
        tracking_params = "&".join(f"{name}={rng.randrange(10**6)}" for name in "abc")
        allowed = [
            (f"https://{site}.{tld}/{page}", ALLOW) for tld in ("test", "invalid")
        ]
        blocked = [
            (f"https://{site}.test/{page}?{tracking_params}", BLOCK),
            (f"https://{site}.example/{page}", BLOCK),
        ]
        urls.append(rng.choice(allowed + blocked))
    return urls


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(
        spark.createDataFrame(generate_labelled_urls(0, 400), ["url", "verdict"]),
        settings=SMALL_BOOSTING_CONFIG,
    )


@pytest.fixture(scope="module")
def odd_urls(spark):
    return add_colliding_columns(
        spark.createDataFrame([(url,) for url in URL_PARSE_CASES] * 2, "url string")
    )


def test_verdicts_match_reference_without_python_udfs(spark, corpus_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    rows = verdicts_df.collect()
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_same_rows(
        rule_verdicts, query_reference_rows("fitting_url_rules", corpus_dir, "pages")
    )
    assert all(
        row.verdict == (BLOCK if row.block_probability > 0.5 else ALLOW)
        for row in rows
        if not row.rule
    )
    verdicts_df.explain()
    assert not re.findall(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", capsys.readouterr().out
    )


def test_model_generalizes_to_unseen_urls(spark, model):
    holdout_df = spark.createDataFrame(generate_labelled_urls(1, 300), ["url", "truth"])
    assert (
        fmean(
            row.verdict == row.truth
            for row in url_filter.classify_urls(holdout_df, model).collect()
        )
        >= 0.98
    )


def test_parses_edge_case_urls_and_applies_longest_matching_rule(odd_urls, model):
    rows = url_filter.classify_urls(odd_urls, model, queries.URL_RULES).collect()
    assert_same_rows(
        [(row.url, (row.host, row.path, row.rule)) for row in rows],
        [*URL_PARSE_CASES.items()] * 2,
    )
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 < row.block_probability < 1 for row in rows
    )
    assert_colliding_columns_preserved(rows, "host")


@pytest.mark.usefixtures("large_table_plans")
def test_rule_table_matches_brute_force_reference(spark):
    """The small alphabet produces many overlapping, duplicate, conflicting and equal-length rules."""
    rng = random.Random(0)

    def generate_address() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "B", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(5)))

    def find_best_rule(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host.lower() + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host.lower()}".endswith(f".{rule_host.lower()}")
            and path.startswith(path_prefix)
        ]
        return max(matches, default=[None] * 4)[2:]

    tied_rules = [
        (BLOCK, "c", "/xx"),
        (ALLOW, "A.c", "/"),
        (ALLOW, "d", "/"),
        (BLOCK, "D", "/"),
    ]
    rules = [
        *tied_rules,
        *((rng.choice([ALLOW, BLOCK]), *generate_address()) for _ in range(60)),
    ]
    addresses = [("a.c", "/xx"), ("d", "/"), *(generate_address() for _ in range(400))]
    urls_df = spark.createDataFrame(
        [(f"http://{host}{path}",) for host, path in addresses], ["url"]
    )
    result_df = url_filter.apply_rules(
        urls_df, spark.createDataFrame(rules, ["verdict", "host", "path"])
    )
    expected = [
        (f"http://{host}{path}", *find_best_rule(host, path))
        for host, path in addresses
    ]
    assert [row[1:] for row in expected[:2]] == [(ALLOW, "a.c/"), (BLOCK, "d/")]
    assert_same_rows(result_df.select("url", "verdict", "rule"), expected)


def test_boosting_matches_exhaustive_split_search(spark):
    rng = random.Random(1)
    points = [tuple(rng.choices(range(6), k=3)) for _ in range(300)]
    labels = [(x > 2) != (y > 3) if rng.random() < 0.9 else z > 1 for x, y, z in points]
    log_odds = [
        math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))
    ] * len(points)

    def compute_score_and_step(indices: list[int]) -> tuple[float, float]:
        probabilities = {i: 1 / (1 + math.exp(-log_odds[i])) for i in indices}
        gradient = sum(
            probability - labels[i] for i, probability in probabilities.items()
        )
        hessian = sum(
            probability * (1 - probability) for probability in probabilities.values()
        )
        return gradient**2 / (hessian + 1), -gradient / (hessian + 1) / 2

    def grow_tree(indices: list[int], depth: int) -> None:
        splits = (
            [
                [i for i in indices if (points[i][feature] < threshold) == is_left]
                for is_left in (True, False)
            ]
            for feature, threshold in product(range(3), range(1, 6))
        )
        split_score, children = max(
            (sum(compute_score_and_step(child)[0] for child in children), children)
            for children in splits
        )
        parent_score, step = compute_score_and_step(indices)
        if depth and split_score - parent_score > 0.5:
            for child in children:
                grow_tree(child, depth - 1)
        else:
            for i in indices:
                log_odds[i] += step

    for _ in range(SMALL_BOOSTING_CONFIG.trees):
        grow_tree(list(range(len(points))), SMALL_BOOSTING_CONFIG.depth)
    examples_df = spark.createDataFrame(
        [(*point, label) for point, label in zip(points, labels)], [*"xyz", "label"]
    )
    ensemble = boosting.fit(examples_df, list("xyz"), "label", SMALL_BOOSTING_CONFIG)
    actual = [row[0] for row in examples_df.select(ensemble.probability()).collect()]
    assert actual == pytest.approx(
        [1 / (1 + math.exp(-value)) for value in log_odds], abs=1e-4
    )


def test_salted_suffix_joins_match_broadcast_joins(odd_urls, model, request):
    broadcast_rows = url_filter.classify_urls(odd_urls, model).collect()
    request.getfixturevalue("large_table_plans")
    assert_same_rows(url_filter.classify_urls(odd_urls, model), broadcast_rows)


def test_extracts_url_features(spark, model):
    url = "https://a-b.c.example/x/12.html?p=1&q#r&s"
    [row] = model.features(spark.createDataFrame([(url,)], ["url"])).collect()
    assert row[1:6] == (len(url), 13, 3, 1, 2)
    assert (row.digit_ratio, row.parameters) == (3 / len(url), 2)
    assert row.entropy == pytest.approx(
        -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    )
    assert row.top_level_blocked > 0.95
    assert (row.domain_labels, row.domain_blocked) == (0, model.suffixes.blocked_share)


def test_untrained_model_allows_all_urls(odd_urls):
    untrained_model = url_filter.fit(url_filter.apply_rules(odd_urls, []))
    assert {
        (row.verdict, row.block_probability)
        for row in url_filter.classify_urls(odd_urls, untrained_model).collect()
    } == {(ALLOW, 0.5)}
    assert url_filter.classify_urls(odd_urls.limit(0), untrained_model).isEmpty()


def test_decision_stump_uses_best_split_and_newton_leaf_values(spark):
    examples_df = spark.createDataFrame(
        [(x, x % 2, x >= 4) for x in range(8)], ["x", "noise", "label"]
    )
    [tree] = boosting.fit(
        examples_df, ["x", "noise"], "label", boosting.BoostingConfig(trees=1, depth=1)
    ).trees
    assert tree.splits == {1: ("x", 3.5)}
    # Each leaf has a gradient of magnitude 2 and a Hessian of 1; the L2 penalty is 1 and the learning rate is 0.5.
    assert tree.values == pytest.approx({2: -0.5, 3: 0.5}, abs=1e-4)


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "test")
