"""URL rules against trying every rule on every URL."""

import random

from tidemark.llm.url_rules import judge_urls, rule_table

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.org", "block"), ("org/f*/x", "block"), ("b.c/p", "allow")]


def fits(host, path, rule):
    if "*" in rule:
        before, after = rule.split("*")
        name, _, start = before.partition("/")
        return (host == name or host.endswith("." + name)) and path.startswith("/" + start) and after in path[len(start) + 1 :]
    name, slash, start = rule.partition("/")
    return (host == name or host.endswith("." + name)) and path.startswith(slash + start)


def expected(url, rules):
    rest = (url or "").partition("://")[2]
    ends = [i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[: ends[0]])
    path = rest[ends[0] :].partition("?")[0].partition("#")[0]
    found = max(((len(r), v, r) for r, v in rules if fits(host, path, r)), default=(0, "allow", None))
    return host, path, found[2], found[1]


def test_equals_trying_every_rule(spark):
    rng = random.Random(2)
    urls = [None, "", "net/", "x", "http://", "http://NET/", "http://net", "HTTP://a.ÉX.net/a://b/", "ftp://a.org?x/", "http://a.org#", "http://xa.org/", "s://example.net:80/en/"]
    hosts = ["example.net", "WWW.example.net", "net", "anet", "example.com", "b.example.com", "org", "a.org", "b.c", "c"]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/', '/en/x?q=/', '/de/', '/fr/', '/fr/x', '/foo/yx', '/p', '/pq#s'])}" for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for rules in (RULES, RULES[:4], []):
        found = judge_urls(pages, rule_table(spark, rules)).collect()
        assert len(found) == len(urls)
        for row in found:
            assert (row.host, row.path, row.rule, row.verdict) == expected(row.url, rules), row.url
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).collect() == []
