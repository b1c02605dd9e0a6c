"""Verdicts on web addresses, made up for the tests: rules against a plain version, and
the trees on addresses that no rule fits."""

import random

from ledgerlake.llm import url_filter
from ledgerlake.llm.url_filter import RULES


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    return host, rest[cut:].split("?")[0].split("#")[0]


def plain_rule(host, path):
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0]))
            and path.startswith(rule[rule.index("/"):])]
    return max(fits)[1:] if fits else (None, None)


ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?b#c", "http://example.com", "http://example.com?x=/en/",
       "http://notexample.com/en/", "http://a.example.com/EN/", "ftp://x.NET/es/1", "http://net/fr/", "http://xnet/fr/",
       "a://b://example.com/en/", "http://É.com/en/\nmore", "http://example.org/" + "x1" * 50_000, "http://example.com#/en/"]


def test_hosts_paths_and_rules_equal_the_plain_version(spark, tmp_path):
    rows = [(i, url, "extra", "extra") for i, url in enumerate(ODD + ODD[:4])]
    spark.createDataFrame(rows, "page_id long, url string, label string, host string") \
         .write.parquet(str(tmp_path / "pages.parquet"))
    found = url_filter.page_verdicts(spark, str(tmp_path))
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    found = {r["page_id"]: r for r in found.collect()}
    assert len(found) == len(rows)
    for i, url, *_ in rows:
        host, path = split(url)
        rule, verdict = plain_rule(host, path)
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), url
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")


def test_trees_judge_addresses_without_a_rule(spark):
    rng = random.Random(3)

    def good(host):
        return f"https://{host}.org/{rng.choice(['news', 'about', 'guide'])}/{rng.choice(['spring', 'music', 'travel'])}"

    def bad(host):
        return f"https://{host}.org/{rng.randrange(10**12)}/{rng.randrange(10**9)}?id={rng.randrange(10**9)}&s={rng.random()}"

    rules = [("allow", "good.org/"), ("block", "bad.org/")]
    rows = [(k, (good("good"), bad("bad"), good("other"), bad("other"))[k % 4]) for k in range(800)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules)
    unruled = found.where("rule IS NULL").collect()
    assert len(unruled) == 400
    right = sum((r["verdict"] == "block") == (r["page_id"] % 4 == 3) for r in unruled)
    assert right >= 380


def test_without_examples_of_both_kinds_the_rest_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (2, "http://b.org/")], "page_id long, url string")
    assert {tuple(r)[3:5] for r in url_filter.judge_urls(pages).collect()} == {("com/", "allow"), (None, "allow")}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
