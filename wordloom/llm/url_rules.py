"""URL filter: many pattern rules, each found through its rarest literal word.

A rule can only match a URL that holds all of the rule's literal words, so it is
filed under the one that fewest URLs hold.  Each URL looks up its own words and
runs only the regular expressions filed there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words that mark pages not worth training on, wherever they stand alone in a URL.
BLOCKED_WORDS = {
    "gambling": "casino poker sportsbook sportsbetting slotmachine togel sbobet bet365 1xbet betway bwin pokerstars",
    "adult": "porn porno pornos xxx hentai milf milfs camgirl camgirls sexcam sexcams livesex pornhub xvideos xnxx xhamster redtube youporn chaturbate onlyfans nsfw",
    "pharmacy": "viagra cialis levitra kamagra",
    "advertising": "doubleclick googlesyndication adserver adservers popunder popunders clickbank spam doorway linkfarm",
    "malware": "torrent torrents warez keygen keygens",
}
# Words that say what a site is when its host has them, but also stand in the paths of good pages. Site rules can make exceptions.
BLOCKED_HOST_WORDS = {
    "gambling": "bet bets betting gamble gambling slot slots roulette blackjack baccarat bingo lottery lotto jackpot jackpots wager wagers bookmaker bookmakers",
    "adult": "sex sexy adult adults nude nudes naked erotic erotica pornography fetish escort escorts webcams hookup hookups",
    "pharmacy": "pill pills pharmacy pharmacies pharma drugstore meds rx steroids sildenafil tadalafil vardenafil phentermine tramadol xanax",
    "advertising": "ad ads adv advert adverts advertising adservice adtech banner banners clicks popup popups tracker trackers tracking telemetry affiliate affiliates backlink backlinks taboola outbrain",
    "malware": "crack cracks cracked nulled serials hacked malware phishing botnet trojan ransomware spyware keylogger stealer",
}


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on the whole URL; ``words`` stand alone in every match, in lower case.
    ``site`` names a site rule, which runs on host and path and goes before pattern rules, the longest first."""

    pattern: str
    verdict: str
    words: tuple[str, ...] = ()
    site: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """A rule such as ``example.org/en/``: that host and its subdomains, and paths that begin so."""
    host, _, path = site.partition("/")
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", f"{host}/{path}".translate(str.maketrans(UPPER, LOWER)))
    quoted = re.sub(r"([^\w/])", r"\\\1", f"{host}/{path}", flags=re.ASCII)
    return Rule(rf"^(?:[^/]*\.)?{quoted}", verdict, tuple(dict.fromkeys(whole)), site)


def word_rule(word: str, verdict: str = "block") -> Rule:
    return Rule(rf"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", verdict, (word,))


def host_word_rule(word: str, verdict: str = "block") -> Rule:
    return Rule(rf"(?i)^[^/?#]*://(?:[^/?#]*[^a-z0-9/?#])?{word}(?![a-z0-9])", verdict, (word,))


def default_rules() -> list[Rule]:
    """Rules against gambling, adult, pharmacy, advertising and malware sites."""
    anywhere, in_host = ([w for words in kinds.values() for w in words.split()] for kinds in (BLOCKED_WORDS, BLOCKED_HOST_WORDS))
    return [word_rule(w) for w in anywhere] + [host_word_rule(w) for w in in_host]


def host_of(url: str) -> Column:
    """Host with A-Z lower-cased; empty for null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(address: str) -> Column:
    """Distinct words of an address, and the empty word for rules without literal words."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+")))


def file_rules(spark: SparkSession, rules: list[Rule], addresses: DataFrame) -> DataFrame:
    """The rules, each with the literal ``word`` that the fewest addresses hold."""
    rows = spark.createDataFrame(
        [(i, r.pattern, r.verdict, r.site, list(r.words) or [""]) for i, r in enumerate(rules)],
        "rule_no int, pattern string, verdict string, site string, words array<string>",
    )
    listed = rows.select("rule_no", "pattern", "verdict", "site", F.explode("words").alias("word"))
    held = addresses.select(F.explode(_words("address")).alias("word")).join(F.broadcast(listed.select("word").distinct()), "word", "left_semi")
    counted = listed.join(held.groupBy("word").count(), "word", "left")
    first = Window.partitionBy("rule_no").orderBy(F.coalesce("count", F.lit(0)), "word")
    return counted.withColumn("turn", F.row_number().over(first)).where("turn = 1").select("word", "pattern", "verdict", "site")


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``pages`` needs ``page_id`` and ``url``.  The longest matching site rule
    decides (on equal length the last by code point) and is named in ``rule``;
    else any matching pattern rule that blocks; else ``default``.  Site rules see
    host and path, pattern rules the whole URL with its query.  Null urls and
    those without ``://`` have an empty host and path.  Equal URLs are judged
    once, so repeated pages cost nothing.
    """
    rows = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), F.coalesce("url", F.lit("")).alias("address"))
    addresses = rows.select("address", F.concat("host", "path").alias("place")).distinct()
    filed = file_rules(pages.sparkSession, rules, addresses)
    hits = (
        addresses.select("address", "place", F.explode(_words("address")).alias("word"))
        .join(filed, "word")
        .where(F.expr("if(site is null, address, place) rlike pattern"))
        .groupBy(F.col("address").alias("judged"))
        .agg(F.max(F.struct(F.col("site").isNotNull().alias("named"), F.length("site").alias("n"), "site", (F.col("verdict") == "block").alias("blocks"), "verdict")).alias("best"))
    )
    joined = rows.join(hits, F.col("address") == F.col("judged"), "left")
    return joined.select("page_id", "host", "path", F.col("best.site").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
