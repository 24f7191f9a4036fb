"""URL verdicts against plain Python: listed rules, and token combinations counted one by one."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from stratus.llm import url_filters
from stratus.llm.url_filters import ALLOW, BLOCK, ListedRule

LIST = [ListedRule(ALLOW, "org/"), ListedRule(BLOCK, "shop.org/buy/"), ListedRule(BLOCK, "com/de/"), ListedRule(ALLOW, "shop.com/de/1")]
# Extra columns are named like columns that the operator makes.
SCHEMA = "page_id long, url string, host string, tokens string, rule string, id string, size string"


def plain_parts(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = found.groups() if found else ("", "")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def plain_rule(host, path):
    fitting = []
    for verdict, site in LIST:
        name, _, start = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(site), site, verdict))
    return max(fitting)[1:] if fitting else (None, None)


def plain_tokens(host, path):
    words = [w for w in re.split(r"[.\-_]+", host) if w]
    segments = ["/" + s for s in path.split("/") if s]
    return frozenset(re.sub("[0-9]+", "0", t) for t in words + segments)


def plain_verdicts(urls, min_urls=3, min_confidence=0.9):
    parts = [plain_parts(u) for u in urls]
    tokens, listed = [plain_tokens(*p) for p in parts], [plain_rule(*p) for p in parts]
    have, bad = Counter(), Counter()
    for t, (_, verdict) in zip(tokens, listed):
        unwanted = verdict == BLOCK if verdict else bool(t & set(url_filters.UNWANTED_WORDS))
        for size in range(1, len(t) + 1):
            for c in combinations(sorted(t), size):
                have[c] += 1
                bad[c] += unwanted
    rules = [set(c) for c in bad if bad[c] >= min_urls and bad[c] >= min_confidence * have[c]]
    return [(h, p, site, verdict or (BLOCK if any(r <= t for r in rules) else ALLOW)) for (h, p), t, (site, verdict) in zip(parts, tokens, listed)]


def check(spark, urls):
    pages = spark.createDataFrame([(k, u, "x", "x", "x", "x", "x") for k, u in enumerate(urls)], SCHEMA)
    got = sorted(map(tuple, url_filters.judge_urls(pages, LIST).collect()))
    assert got == [(k, *row) for k, row in enumerate(plain_verdicts(urls))]
    return Counter(row[4] for row in got if row[3] is None)


def test_random_urls(spark):
    """Made-up sites; one of them holds a third of all pages."""
    draw = random.Random(5)
    sites = ["news.net", "www.casino-win.net", "win-more.com", "M.Win-big.net", "shop.org", "shop.com", "cheap-pills.com"]
    urls = [f"http://{draw.choice(sites)}/{draw.choice(['de', 'en', 'buy'])}/{draw.randint(1, 99)}" for _ in range(400)]
    urls += [f"https://hot.net/en/{k}?q={k}" for k in range(200)]
    found = check(spark, urls)
    assert found[BLOCK] > 50 and found[ALLOW] > 200


def test_odd_urls(spark):
    """Missing, malformed, repeated and very long URLs."""
    odd = [None, "", "no scheme.org/", "://", "http://", "http://ÄB.ORG", "http://a.org/", "http://org/?x", "x\ny://a.org/\nb#c", "http://aorg/", "a://b://c/d"]
    odd += ["http://shop.org/buy/1#x", "http://shop.org/buy", "HTTP://SHOP.COM/de/12", "http://x.com/de/" + "a/" * 30_000, "http://" + "a-b." * 5000 + "net/x"]
    check(spark, odd * 4)
    check(spark, odd[:1])
    check(spark, [])


def test_signs_at_the_end_of_long_urls(spark):
    """Made-up sites: what tells unwanted URLs apart comes after many other words and segments."""
    deep = [f"http://casino.a.b.c.d.e.site{'abcd'[k % 4]}.net/en/x/y/z/offer" for k in range(30)]
    plain = [f"http://news.net/en/x/y/z/{k}" for k in range(60)]
    assert check(spark, deep + plain + ["http://quiet.net/en/x/y/offer"]) == Counter({BLOCK: 31, ALLOW: 60})


def test_many_tokens_that_occur_together(spark):
    """Thirty segments that wanted and unwanted pages share have a billion combinations."""
    path = [f"/{chr(97 + k % 26)}{'xy'[k // 26]}" for k in range(30)]
    rows = [(["bets", *path], True)] * 20 + [(["good", *path], False)] * 20 + [(["net", "new", "/en"], True)] * 20
    rows += [(["net", "/en"], False), (["new", "/en"], False), (["net", "new"], False)] * 20
    rules = url_filters.mine_rules(spark.createDataFrame(rows, "tokens array<string>, is_unwanted boolean"))
    assert sorted(r.tokens for r in rules.collect()) == [["/en", "net", "new"], ["bets"]]


def test_general_rules_replace_their_special_cases(spark):
    rows = [(["com", "bets", "/en"], True)] * 20 + [(["com", "good", "/en"], False)] * 60
    rules = url_filters.mine_rules(spark.createDataFrame(rows, "tokens array<string>, is_unwanted boolean"))
    assert [r.tokens for r in rules.collect()] == [["bets"]]
    assert url_filters.match_rules(spark.createDataFrame([(["bets", "net"],), (["net"],)], "tokens array<string>"), rules).select(F.size("tokens")).collect() == [(2,)]
