"""URL verdicts against plain Python, and templates learnt from rules."""

from urllib.parse import urlsplit

from chunkhaus.llm.url_filter import UrlRule, judge_urls

RULES = [UrlRule("allow", "com"), UrlRule("block", "shop.com", "/en/"), UrlRule("allow", "www.shop.com", "/en/"), UrlRule("block", "net", "/es/")]
SCHEMA = "page_id long, url string, host string, shape string, template string"


def pages(spark, urls):
    return spark.createDataFrame([(i, url, "h", None, "t") for i, url in enumerate(urls)], SCHEMA)


def plain(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), urlsplit("//h" + rest[cut:]).path
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_parts_and_rules_equal_plain_python(spark):
    urls = [
        None, "", "no scheme/en/", "http://", "https://A.Shop.COM/en/1?x#y", "https://www.shop.com/en/", "http://shop.com/de/#/en/", "http://xshop.com/en/",
        "http://shop.com", "http://shop.com?q=/en/", "http://m.a.net/es/1", "http://m.a.net/en/1", "ftp://ÄB.net/es", "http://a.org/x://b.com/en/", "http://a.net/es/" + "long/" * 5000,
    ]
    found = judge_urls(pages(spark, urls + urls), RULES).orderBy("row.page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [plain(url) for url in urls + urls]
    assert found[4].row.host == "h"


def test_templates_carry_the_verdict_of_their_examples(spark):
    """Rules for single pages of a folder reject the rest of that folder, and nothing else."""
    names = [f"offer-{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rules = [UrlRule("block", "a.org", f"/win/{name}") for name in names[:60]] + [UrlRule("allow", "a.org", f"/news/{name}") for name in names[:60]]
    urls = [f"http://{host}/{folder}/{name}/{i}" for host in ("a.org", "b.org") for folder in ("win", "news", "about") for i, name in enumerate(names)]
    found = judge_urls(pages(spark, urls), rules).where("verdict = 'block'").select("row.url", "rule").collect()
    assert sorted(r.url for r in found) == sorted(url for url in urls if "//a.org/win/" in url)
    assert sum(r.rule is None for r in found) == 21


def test_an_empty_table(spark):
    assert judge_urls(pages(spark, ["x"]).limit(0), RULES).count() == 0


def test_the_plan_has_no_python(spark):
    plan = judge_urls(pages(spark, ["http://a.net/en/1"]), RULES)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
