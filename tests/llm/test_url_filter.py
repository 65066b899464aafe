"""URL rules and templates on made-up pages."""

from __future__ import annotations

from tripline.llm.url_filter import RULES, Rule, judge_urls


def brute(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    for mark in "#?":
        rest = rest.split(mark)[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c < "\x80" else c for c in host), slash + path
    fitting = [r for r in RULES if ("." + host).endswith("." + r.site.partition("/")[0]) and path.startswith("/" + r.site.partition("/")[2])]
    rule = max(fitting, key=lambda r: len(r.site), default=None)
    return host, path, rule and rule.site, rule and ("block" if rule.block else "allow")


URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1?x=/en/1", "https://a.example.org/en/12#top", "https://a.example.org/en/2",
    "http://notexample.org/es/3", "http://x.com/fr/a", "http://x.com/de/a://b", "http://x.com/it", "http://com/de/", "http://org", "ftp://É.net/de/1", "http://x.org?q",
]


def test_rules_hosts_and_paths(spark):
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in enumerate(URLS)], "page_id long, url string, html string, share int")
    for r in judge_urls(pages).collect():
        host, path, rule, verdict = brute(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).collect() == []


def test_templates_learn_from_the_pages_that_rules_judge(spark):
    rows = [f"http://shop{i % 7}.com/{lang}/{i}" for i in range(400) for lang in ("fr", "de")]
    rows += [f"http://news.net/{lang}/{i}" for i in range(50) for lang in ("fr", "de")]
    rows += [f"http://shop1.com/item-{chr(97 + i % 26)}{chr(97 + i // 26)}/x" for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = judge_urls(pages).collect()
    assert {(r.path[:4], r.template, r.verdict) for r in found if r.host == "news.net"} == {("/fr/", "/fr/*", "allow"), ("/de/", "/de/*", "block")}
    assert {r.template for r in found if r.path.startswith("/item")} == {"/*/x"}


def test_branches_with_pages_of_their_own_stay_apart_in_wide_hosts(spark):
    rows = [f"http://shop.com/{lang}/{i}" for i in range(60) for lang in ("fr", "de")]
    rows += [f"http://news.net/{lang}/{i}" for i in range(30) for lang in ("fr", "de")]
    rows += [f"http://news.net/{chr(97 + i)}x/{i}" for i in range(26)]
    found = judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).collect()
    news = {(r.path[:4], r.template, r.verdict) for r in found if r.host == "news.net" and r.path[:4] in ("/fr/", "/de/")}
    assert news == {("/fr/", "/fr/*", "allow"), ("/de/", "/de/*", "block")}
    assert {r.template for r in found if r.path[2:4] == "x/"} == {"/*/*"}


def test_deep_branches_stay_apart(spark):
    rules = (Rule("a.com/x/y/z/v/good/", False), Rule("a.com/x/y/z/v/bad/", True))
    rows = [f"http://{host}/x/y/z/v/{kind}/{i}" for host in ("a.com", "b.a.com") for kind in ("good", "bad") for i in range(20)]
    rows += ["http://a.com/x/y/z", *["http://a.com/p/q/r/s/t"] * 5]
    found = judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules).collect()
    assert len(found) == len(rows)
    assert {r.template: r.share > 0.5 for r in found if "/v/" in r.path} == {"/x/y/z/v/good/**": False, "/x/y/z/v/bad/**": True}
    assert {r.template for r in found if "/v/" not in r.path} == {"/x/y/z", "/p/q/r/**"}


def test_more_segments_beside_a_branch_change_no_verdict(spark):
    rows = [f"http://shop.com/{lang}/{i}" for i in range(60) for lang in ("fr", "de")]
    rows += [f"http://news.net/de/{i}" for i in range(4)] + [f"http://news.net/fr/{i}" for i in range(40)]
    verdicts = []
    for others in (2, 18, 19, 60):
        more = [f"http://news.net/{chr(97 + i % 26)}{chr(97 + i // 26)}x/1" for i in range(others)]
        found = judge_urls(spark.createDataFrame(list(enumerate(rows + more)), "page_id long, url string")).collect()
        verdicts.append({(r.template, r.verdict) for r in found if r.path.startswith("/de/") and r.host == "news.net"})
    assert verdicts == [{("/de/*", "block")}] * 4
