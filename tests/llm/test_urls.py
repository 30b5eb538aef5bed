from __future__ import annotations

import random
import re

from roamlens.llm.urls import judge

RULES = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("org", "/fr/x", "block"), ("b.org", "/", "block")]


def brute_force(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(h.lower() + p, v) for h, p, v in RULES if ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_equals_every_rule_on_every_url(spark):
    pick = random.Random(6)
    urls = [None, "", "no scheme.net/", "http://", "://net/", "http://net", "x://a://b.net/en/", "http://.net//", "http://É.NET/É?x#y", "http://net?/", "http://xnet/", "http://a.net/en\n/x"]
    urls += ["http://" + "a." * 3000 + "net/" + "x/" * 3000]
    for _ in range(300):
        host = pick.choice(["", "www.", "a.b."]) + pick.choice(["example.net", "EXAMPLE.com", "b.org", "org", "fr.net", "badexample.com"])
        urls.append("https://" + host + pick.choice(["", "/", "/en", "/en/", "/de/1/2", "/fr/", "/fr/x1", "/fr/y/", "/fr/x/z"]) + pick.choice(["", "?a=/en/", "#top"]))
    rows = [(i % 250, u, "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, path string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge(pages, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == brute_force(r.url)
    assert {r.verdict for r in judge(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge(pages.limit(0), rules).count() == 0
