"""URL rules against a plain reading of them, and verdicts of URLs without a rule."""

import random

from panelbeta.llm import urls

RULES = [urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "spam.com", "/x")]


def plain(url):
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:end], rest[end:]
    path = rest.split("?")[0].split("#")[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark):
    rng = random.Random(2)
    made = [
        rng.choice(("http", "https")) + "://" + rng.choice(("A.example.ORG", "myexample.org", "spam.com", "b.spam.com", "c.net", "É.org"))
        + rng.choice(("", "/", "/es/1", "/en/2", "/x/y?u=http://a.org/#b", "?q=/es/", "#/x"))
        for _ in range(200)
    ]
    rows = [(i, u, "clash") for i, u in enumerate([None, "", "no scheme", "://", "\nhttp://spam.com/x\ny?z", *made])]
    got = urls.judge(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_trees_follow_the_shape_of_known_urls(spark):
    # Invented URLs: blocked ones have long paths full of digits.
    def url(i, host, bad):
        return f"http://h{i % 7}.{host}/" + (f"{i * 7919 % 10**9:09d}/" * 3 + f"?a={i}&b={i}" if bad else "news/today")

    rules = [urls.Rule("block", "bad.com", "/"), urls.Rule("allow", "good.com", "/")]
    rows = [(i, url(i, "bad.com" if i % 2 else "good.com", i % 2)) for i in range(300)]
    rows += [(1000 + i, url(i, "other.com", i % 2)) for i in range(40)]
    got = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).where("page_id >= 1000").collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)


def test_no_known_urls(spark):
    schema = "page_id long, url string"
    assert urls.judge(spark.createDataFrame([], schema), RULES).count() == 0
    assert urls.judge(spark.createDataFrame([(1, "http://c.net/")], schema), RULES).first().verdict == "allow"
