from __future__ import annotations

import itertools
import math
import re

from contrail.llm.hosts import RULES, judge_page_urls, judge_urls, split_name

SCHEMA = "page_id long, url string, html string"


def cost_of(words, costs, unknown):
    return sum(costs.get(w, unknown + len(w) * math.log(10)) for w in words)


def test_split_is_the_cheapest_of_all_splits():
    costs = {"free": 4.0, "casino": 7.0, "in": 2.0, "no": 2.5, "cas": 9.0, "bonus": 6.0, "on": 2.2, "us": 3.0, "x": 5.0}
    for name in ["freecasino", "casinobonus", "nobonus", "qqfreeqq", "x", "usxon", "zzz"]:
        known = [(i, j - i, costs[name[i:j]]) for i in range(len(name)) for j in range(i + 1, len(name) + 1)
                 if name[i:j] in costs]
        found = split_name(name, known, 10.0)
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(name)), k) for k in range(len(name)))
        splits = [[name[a:b] for a, b in itertools.pairwise((0, *cut, len(name)))] for cut in cuts]
        assert "".join(found) == name
        assert math.isclose(cost_of(found, costs, 10.0), min(cost_of(s, costs, 10.0) for s in splits))


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_match_a_plain_reading(spark, folder):
    urls = [None, "", "no scheme", "http://", "http://EXAMPLE.com/en/a?b#c", "http://www.example.com/en/",
            "http://a.www.example.com/en/x", "http://notexample.com/en/", "https://example.com", "http://x.net/es/",
            "http://net/fr/1", "http://x.net/es", "x://É.ÀB.Com/É#f", "a://b://c.com/d", "http://h\n.org/p\nq?x",
            "http://q.org?u=http://example.com/en/", "http://q.org#/a", "http://" + "a" * 100_000 + ".org/" + "b/" * 50_000]
    rows = [(k, url, None) for k, url in enumerate(urls)] * 2
    found = judge_page_urls(spark, folder(pages=spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len(rows)
    for row in found:
        host, path, rule, verdict = expected(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or "allow")


def test_finds_unwanted_words_inside_names(spark):
    # Made-up hosts: some join their words without a mark between them.
    text = "the garden tools and free music lessons of a small town with bonus cheap news about water farms"
    wanted = ["gardentools", "musiclessons", "smalltown", "townnews", "waterfarms", "thetown", "newsofthetown"]
    unwanted = ["freecasinobonus", "cheappills", "pokerbonus", "casino-bonus", "bonusslots"]
    hidden = ["mybonuspoker", "cheapviagra"]
    rows = [(k, f"http://www.{host}.org/page/{k}", f"<p>{text}</p>") for k, host in enumerate(wanted + unwanted + hidden)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS host", "2 AS words", "3 AS path")
    verdicts = {row.host.split(".")[1]: row.verdict for row in judge_urls(table).collect()}
    assert verdicts == dict.fromkeys(wanted, "allow") | dict.fromkeys(unwanted + hidden, "block")


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []
