"""Test URL filtering against brute-force rule matching, using synthetic hosts."""

import re
from random import Random

import pytest

from flaresight.llm.url_filter import (
    RULE_SCHEMA,
    UrlIndex,
    build_url_index,
    apply_url_rules,
)
from flaresight.sources.tables import local_table
from tests.llm.corpus import table

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def get_url_verdicts(spark, index: UrlIndex, urls: list, **options) -> list:
    pages = table(spark, enumerate(urls), "page_id bigint, url string")
    rows = apply_url_rules(pages, index, **options).select(*COLUMNS).collect()
    return [row[1:] for row in sorted(rows)]


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_applies_longest_matching_rule_despite_hash_collisions(
    spark, output, digest_bits
):
    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    def get_expected_verdict(url: str) -> tuple:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), action, rule_host + rule_path)
            for action, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        return host, path, rule, verdict

    rng = Random(1)
    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(80)
    ]
    urls = [f"http://{''.join(generate_host_and_path())}?q=/x" for _ in range(600)]
    build_url_index(local_table(spark, rules, RULE_SCHEMA), output, 30, digest_bits)
    assert get_url_verdicts(spark, UrlIndex.load(spark, output), urls) == list(
        map(get_expected_verdict, urls)
    )


def test_edge_case_urls_and_rules(spark, output):
    rules = [("block", "NET", "/"), ("allow", "net", "/"), ("block", "org", None)]
    rules += [
        (None, "com", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "co", "m/"),
    ]
    index = build_url_index(local_table(spark, rules, RULE_SCHEMA), output)
    long_host = "a." * 50_000 + "net"
    cases = {
        None: ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "HTTP://Ä.NET/X#://org": ("Ä.net", "/X", "net/", "block"),
        "x://a.net": ("a.net", "", None, "allow"),
        "x://planet/": ("planet", "/", None, "allow"),
        "x://org?/": ("org", "", "org", "block"),
        "x://a.com/": ("a.com", "/", None, "allow"),
        "x://me@a.net.:80/": ("me@a.net.:80", "/", None, "allow"),
        f"x://{long_host}/\n": (long_host, "/\n", "net/", "block"),
    }
    assert get_url_verdicts(spark, index, [*cases] * 2) == [*cases.values()] * 2
    strict_verdicts = get_url_verdicts(
        spark, index, ["x://me@a.net.:80/", None], default="block", bare_hosts=True
    )
    assert strict_verdicts == [("a.net", "/", "net/", "block"), ("", "", None, "block")]
    assert get_url_verdicts(spark, index, []) == []


def test_empty_rule_set_allows_all_urls(spark, output):
    index = build_url_index(local_table(spark, [], RULE_SCHEMA), output)
    assert get_url_verdicts(spark, index, ["x://a/"]) == [("a", "/", None, "allow")]
