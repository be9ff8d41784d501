"""Test URL rules on hand-written cases, and the character n-gram models against a reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from cupel.llm import queries
from cupel.llm.url_filter import Rule, UrlFilter
from cupel.llm.url_model import UrlModel
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tests.rows import make_df

# All URLs here are synthetic. Each case is a URL with its expected host, path and matching rule.
CASES = [
    ("https://A.Example.NET/en/X?q=1#top", "a.example.net", "/en/X", "example.net/en/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
    ("ftp://net/", "net", "/", "net/"),
    ("http://planet/", "planet", "/", None),
    ("http://example.net", "example.net", "", None),
    ("http://example.net?next=/en/", "example.net", "", None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None),
    ("http://www.example.com/de/#x://y", "www.example.com", "/de/", "example.com/de/"),
    ("http://example.com/de", "example.com", "/de", None),
    ("x?y://É.org/fr/a\nb😀", "É.org", "/fr/a\nb😀", "org/fr/"),
    ("http://long.test/" + "x" * 50_000, "long.test", "/" + "x" * 50_000, None),
    ("example.net/en/", "", "", None),
    ("://", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def pages(spark, urls):
    return with_conflicting_columns(make_df(spark, "page_id bigint, url string", urls))


def reference_log_likelihood(
    training_addresses: list[str], address: str, order: int
) -> float:
    def extract_ngrams(text: str) -> list[str]:
        padded = "\x02" * (order - 1) + text + "\x03"
        return [padded[i : i + order] for i in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    log_likelihood = 0.0
    for ngram in (
        ngram for text in training_addresses for ngram in extract_ngrams(text)
    ):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    for ngram in extract_ngrams(address):
        probability = 1 / 256
        for counts in filter(
            None,
            (counts_by_context[ngram[start:-1]] for start in reversed(range(order))),
        ):
            probability = (counts[ngram[-1]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(address) + 1)


def test_log_ratios_match_reference_witten_bell_models(spark, folder, at_scale):
    accepted = ["news.test/a", "news.test/b", "wiki.test/😀"]
    rejected = ["win-now.test/1", "win-big.test/", ""]
    train_df = make_df(
        spark,
        "address string, rejected boolean",
        [(a, a in rejected) for a in accepted + rejected],
    )
    addresses = ["news.test/c", "win.test", "😀\n日本", "", *rejected[:1]]
    ratios = UrlModel.fit(train_df, folder, 3).log_ratios(
        make_df(spark, "address string", zip(addresses)), folder
    )
    expected = [
        (
            a,
            reference_log_likelihood(rejected, a, 3)
            - reference_log_likelihood(accepted, a, 3),
        )
        for a in addresses
    ]
    assert_same_rows(ratios, expected)
    assert "Python" not in ratios._jdf.queryExecution().executedPlan().toString()


def test_rules_take_precedence_and_models_classify_unmatched_urls(spark):
    rules = [*queries.URL_RULES, Rule("block", "spam.test"), Rule("allow", "good.test")]
    train_urls = [f"http://free-casino-bonus{n}.spam.test/win/{n}" for n in range(60)]
    train_urls += [
        f"http://library{n}.good.test/articles/history-{n}" for n in range(60)
    ]
    unseen_urls = [
        "http://casino-bonus.other/win/5",
        "http://library.other/articles/history",
    ]
    rows = [
        *enumerate(url for url, *_ in CASES),
        (0, CASES[0][0]),
        *enumerate(unseen_urls, 100),
        *((None, u) for u in train_urls),
    ]
    results = UrlFilter(rules).judge(pages(spark, rows)).collect()
    by_id = {row.page_id: row for row in results}
    assert len(results) == len(rows) and {row.verdict for row in results} == {
        "allow",
        "block",
    }
    assert [tuple(by_id[page_id][1:4]) for page_id in range(len(CASES))] == [
        case[1:] for case in CASES
    ]
    verdict_by_rule = {rule.name: rule.verdict for rule in rules}
    assert all(row.verdict == verdict_by_rule[row.rule] for row in results if row.rule)
    assert (by_id[100].verdict, by_id[101].verdict) == ("block", "allow")
    assert by_id[100].block_probability > 0.9 and by_id[101].block_probability < 0.1


@pytest.mark.parametrize("urls", [[], [(1, "http://a.net/"), (2, "http://a.org/")]])
def test_only_rules_block_when_a_class_is_missing(spark, urls):
    result_df = (
        UrlFilter(queries.URL_RULES)
        .judge(pages(spark, urls))
        .select("page_id", "verdict", "block_probability")
    )
    assert_same_rows(result_df, [(1, "block", None), (2, "allow", None)][: len(urls)])


def test_query_predictions_agree_with_rules(spark, sample_dir):
    matched_rows = [
        row for row in queries.url_verdicts(spark, sample_dir).collect() if row.rule
    ]
    agreeing_rows = [
        row
        for row in matched_rows
        if (row.block_probability >= 0.5) == (row.verdict == "block")
    ]
    assert len(agreeing_rows) > 0.85 * len(matched_rows) > 0
