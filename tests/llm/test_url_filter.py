import re

from cartload.llm.url_filter import RULES, host_reputation, judge_urls, url_report


def plain_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):], maxsplit=1)[0]


def plain_rule(host: str, path: str):
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.name), default=None)


def check(rows, urls) -> None:
    for r in rows:
        host, path = plain_parts(urls[r["page_id"]])
        rule = plain_rule(host, path)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule and rule.name)
        assert r["verdict"] == rule.verdict if rule else r["verdict"] in ("allow", "block")


def test_rules_on_all_pages(spark, tables):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    rows = url_report(spark, tables).collect()
    assert len(rows) == len(urls)
    check(rows, urls)


def test_odd_urls(spark):
    urls = [
        None, "", "x.net/a", "http://", "http://A.Example.COM", "http://example.com/de/", "http://badexample.com/de/x", "https://X.y.NET/?q",
        "ftp://a.net?x=/en/", "http://example.net/en/a://b", "http://u:p@a.org/fr/\n#x", "http://É.org/fr/", "a://b://c/d", "http://a.b.co.uk/",
    ]
    pages = spark.createDataFrame([(i, u, None, "mine") for i, u in enumerate(urls)], "page_id int, url string, bad boolean, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls)
    check(rows, dict(enumerate(urls)))
    assert judge_urls(pages.limit(0)).count() == 0


def test_reputation_shrinks_towards_the_surroundings(spark):
    labels = {"a.bad.com": (90, 100), "new.bad.com": (0, 0), "few.good.com": (1, 1), "big.good.com": (2, 200), "b.bad.com": (40, 50)}
    rows = [(host, i < bad) for host, (bad, n) in labels.items() for i in range(n)] + [("new.bad.com", None)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["a.bad.com"]["bad_bound"] > 0.7 and found["new.bad.com"]["bad_mean"] > 0.7
    assert 0.1 < found["few.good.com"]["bad_mean"] < 0.9  # one label says little
    assert found["big.good.com"]["bad_mean"] < 0.1 and all(0 <= r["bad_bound"] <= r["bad_mean"] for r in found.values())


def test_a_host_of_bad_pages_is_blocked_and_its_neighbours_are_not(spark):
    hosts = {"bad.one.org": 0.9, "good.one.org": 0.02, "a.two.com": 0.05, "b.two.com": 0.0, "c.three.com": 0.1}
    rows = [(f"http://{host}/{i}", i < 100 * share, "old") for host, share in hosts.items() for i in range(100)]
    rows += [("http://bad.one.org/new", None, "old"), ("http://new.two.com/", None, "old")]
    found = judge_urls(spark.createDataFrame(rows, "url string, bad boolean, bad_bound string")).select("host", "verdict").distinct()
    blocked = {"bad.one.org"}
    assert {tuple(r) for r in found.collect()} == {(h, "block" if h in blocked else "allow") for h in [*hosts, "new.two.com"]}
