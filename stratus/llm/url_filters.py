"""Judge URLs by a hand-written list, and by token combinations that mostly occur in unwanted URLs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.frames import lower_each
from stratus.sources.tables import stored

ALLOW, BLOCK = "allow", "block"
# The item that marks unwanted URLs; no token has a space in front.
UNWANTED = " unwanted"
# Words typical of the hosts of adult, gambling, drug, piracy, spam and advertising sites.
UNWANTED_WORDS = (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "cialis", "clicks", "crack", "escort",
    "gambling", "jackpot", "keygen", "lottery", "nude", "pharmacy", "pills", "poker", "porn", "popup", "roulette", "sex",
    "slots", "spam", "torrent", "tracker", "viagra", "warez", "webcam", "xxx",
)


class ListedRule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start alike: `site` is 'example.org/shop/'."""

    verdict: str
    site: str

    def fits(self) -> Column:
        host, slash, path = self.site.partition("/")
        same_host = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        return same_host & F.startswith(F.col("path"), F.lit(slash + path))


def url_parts(url: Column) -> dict[str, Column]:
    """host (A-Z lower-cased) and path of a URL; both are empty if it is NULL or has no '://'."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return {"host": lower_each(part(1)), "path": part(2)}


def listed_rule(rules: list[ListedRule]) -> tuple[Column, Column]:
    """The site and the verdict of the longest rule that fits, else NULL; of equally long ones the first."""
    by_length = sorted(rules, key=lambda r: -len(r.site))
    chosen = lambda value: F.coalesce(*[F.when(r.fits(), value(r)) for r in by_length], F.lit(None).cast("string"))
    return chosen(lambda r: F.lit(r.site)), chosen(lambda r: F.lit(r.verdict))


def url_tokens() -> Column:
    """The distinct words of the column host and segments of the column path, all of them.

    Segments start with '/'. Numbers count as equal, as they mostly tell pages apart.
    """
    words = F.filter(F.split("host", r"[.\-_]+"), lambda w: w != "")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tokens = F.concat(words, F.transform(segments, lambda s: F.concat(F.lit("/"), s)))
    return F.array_distinct(F.transform(tokens, lambda t: F.regexp_replace(t, "[0-9]+", "0")))


def match_rules(shapes: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, size) for each of the distinct token lists `shapes` and each size of rules that fit it.

    Rules (rule, size, tokens) are looked up by token; one fits if it is found as often as it
    has tokens.
    """
    index = rules.select(F.explode("tokens").alias("token"), "rule", "size")
    hits = shapes.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    return hits.groupBy("tokens", "rule", "size").count().where("count = size").select("tokens", "size").distinct()


def telling_tokens(urls: DataFrame, least: int, min_confidence: float) -> DataFrame:
    """(token, alone): the tokens that rules can consist of, and whether one is a rule alone.

    A token in fewer than `least` unwanted URLs is in no rule, and one that is a rule alone is in
    no other. Of further tokens that only occur together, one stands for all, as any of them
    makes the same rules. So long URLs of one site don't multiply the combinations.
    """
    shapes = urls.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_unwanted").alias("bad"))
    shapes = shapes.select(F.explode("tokens").alias("token"), "n", "bad", F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b"))
    # Tokens with equal hashes are in the same URLs.
    found = shapes.groupBy("token").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    found = found.where(F.col("bad") >= least).withColumn("alone", F.col("bad") >= min_confidence * F.col("n"))
    one = F.when(F.col("alone"), F.col("token"))
    return found.groupBy("alone", "n", "a", "b", one).agg(F.min("token").alias("token")).select("token", "alone")


def mine_rules(urls: DataFrame, min_support: float = 0.0005, min_confidence: float = 0.9, min_urls: int = 3) -> DataFrame:
    """Token combinations that mean an unwanted URL, as a stored table (rule, size, tokens).

    `urls` has tokens and is_unwanted, the label. A combination counts if it comes with the label
    in at least `min_support` of all URLs and in `min_urls` of them, and in at least
    `min_confidence` of those that have it. What is not labelled speaks against a rule. A rule
    is dropped if a part of it is a rule already, or if it differs from another only in tokens
    that always occur together. Their number is bounded by the support, not by the number of URLs.
    """
    count = urls.count()
    least = max(math.ceil(min_support * count), min_urls)
    if least >= count:
        return urls.sparkSession.createDataFrame([], "rule long, size int, tokens array<string>")
    telling = stored(telling_tokens(urls, least, min_confidence), "url-tokens")
    # The support bounds this list, too.
    known = telling.where("NOT alone").agg(F.collect_list("token").alias("known"))
    parts = F.array_intersect("tokens", "known")
    items = urls.crossJoin(F.broadcast(known)).select(F.when(F.col("is_unwanted"), F.array_append(parts, F.lit(UNWANTED))).otherwise(parts).alias("items"))
    found = FPGrowth(minSupport=(least - 0.5) / count, minConfidence=min_confidence).fit(items).associationRules
    found = found.where(F.col("consequent")[0] == UNWANTED).select(F.array_sort("antecedent").alias("tokens"))
    found = found.unionByName(telling.where("alone").select(F.array("token").alias("tokens")))
    rules = stored(found.select(F.xxhash64("tokens").alias("rule"), F.size("tokens").alias("size"), "tokens"), "all-url-rules")
    smallest = match_rules(rules.select("tokens"), rules).groupBy("tokens").agg(F.min("size").alias("size"))
    return stored(rules.join(smallest, ["tokens", "size"]).select("rule", "size", "tokens"), "url-rules")


def judge_urls(pages: DataFrame, rules: list[ListedRule], unwanted: Sequence[str] = UNWANTED_WORDS, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule and verdict ('allow' or 'block').

    The longest listed rule that fits decides. For the rest, URLs are labelled as unwanted by the
    list or by a word of `unwanted` in their host, and mined for the token combinations that
    come with that label; URLs with such a combination are blocked. All others are allowed, NULL
    ones too. Repeated rows get equal answers; an empty table gives none. URLs of the same
    tokens are judged once, so a site with many pages costs no more than a small one.
    """
    site, verdict = listed_rule(rules)
    parts = pages.select(F.col(id_col).alias("id"), *[c.alias(n) for n, c in url_parts(F.col(url_col)).items()])
    judged = stored(parts.select("*", site.alias("rule"), verdict.alias("listed"), url_tokens().alias("tokens")), "urls")
    has_word = F.arrays_overlap("tokens", F.array(*[F.lit(w) for w in unwanted]))
    labelled = judged.select("tokens", F.coalesce(F.col("listed") == BLOCK, has_word).alias("is_unwanted"))
    shapes = judged.where("listed IS NULL").select("tokens").distinct()
    mined = stored(match_rules(shapes, mine_rules(labelled)).select("tokens", F.lit(BLOCK).alias("mined")).distinct(), "url-shapes")
    decided = judged.join(mined, "tokens", "left").withColumn("verdict", F.coalesce("listed", "mined", F.lit(ALLOW)))
    return decided.select(F.col("id").alias(id_col), "host", "path", "rule", "verdict")
