import random
import re
from collections import Counter

from tests.llm.brute_force import (
    preserves_clashing_columns,
    table,
    uses_python_udf,
    with_clashing_columns,
)
from themeloom.llm import urls
from themeloom.llm.jobs import URL_RULES, read_corpus_table, url_verdicts

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"


def expected_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
        default=None,
    )
    return (
        (host, path, best[0] + best[1], best[2])
        if best
        else (host, path, None, "allow")
    )


def collect_verdicts(spark, page_urls, rules):
    pages_df = with_clashing_columns(
        table(spark, [(None, url) for url in page_urls], PAGES)
    ).selectExpr("*", "1 AS rule")
    result_df = urls.apply_url_rules(pages_df, table(spark, rules, RULES))
    rows = result_df.collect()
    assert preserves_clashing_columns(rows) and not uses_python_udf(result_df)
    return Counter((row.url, row.host, row.path, row.rule, row.verdict) for row in rows)


def test_example_urls_get_expected_verdicts(spark):
    cases = [
        (
            "http://A.Example.ORG/en/123?x=/es/",
            "a.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "x://É.example.com/de/\n://y#z",
            "É.example.com",
            "/de/\n://y",
            "com/de/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    assert collect_verdicts(spark, [case[0] for case in cases], URL_RULES) == Counter(
        cases
    )


def test_hash_prefix_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(urls, "_PREFIX_BYTES", 1)
    rng = random.Random(0)

    def random_string(alphabet, length_bound):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_bound)))

    rules = [
        (
            random_string("ab.", 5),
            random_string("/ab", 5),
            rng.choice(("allow", "block")),
        )
        for _ in range(300)
    ]
    page_urls = [
        f"s://{random_string('aAb..', 9)}{random_string('///ab?', 8)}"
        for _ in range(1500)
    ]
    page_urls.append(f"s://{'a.' * 20_000}b/{'a/' * 50_000}")
    assert collect_verdicts(spark, page_urls, rules) == Counter(
        (url, *expected_verdict(url, rules)) for url in page_urls
    )


def test_empty_tables_and_incomplete_rules(spark):
    url = "s://example.net"
    assert collect_verdicts(spark, [], URL_RULES) == Counter()
    assert list(collect_verdicts(spark, [url], [])) == [
        (url, "example.net", "", None, "allow")
    ]
    rules = [("NET", None, "block"), (None, "", "allow"), ("example.net", "", None)]
    assert list(collect_verdicts(spark, [url], rules)) == [
        (url, "example.net", "", "net", "block")
    ]


def test_url_verdicts_job_classifies_every_page(spark, data_root):
    pages = read_corpus_table(spark, f"{data_root}/sf0.01", "pages").collect()
    expected = {
        (page.page_id, *expected_verdict(page.url, URL_RULES)) for page in pages
    }
    assert set(url_verdicts(spark, f"{data_root}/sf0.01").collect()) == expected
