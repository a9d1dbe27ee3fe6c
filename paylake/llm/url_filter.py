"""Allow or block web pages by their address.

Explicit rules decide first. Every other address is judged by a logistic
regression on hashed character n-grams of its host and path, trained from a
small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load

# Kinds of sites to keep out of a training corpus, and ordinary ones. The addresses are made up.
BLOCKED = """
http://cheap-meds.example.com/buy/pills
https://www.pills-online.example.net/order
https://cheapest-pharmacy.example.org/pills/no-prescription
http://discount-pills.example.com/en/1
https://www.casino-royal.example.net/play
http://online-casino.example.org/bonus/en
https://win-cash.example.com/jackpot
http://casino-slots.example.net/win
https://free-bets-now.example.org/odds
http://best-bets.example.com/free/en
https://sports-bets.example.net/tips
http://free-spins.example.org/casino
https://adult-chat.example.com/cams
http://www.adult-videos.example.net/x/en
https://xxx-adult.example.org/free
http://ads-server.example.com/click
https://ads-exchange.example.net/banner
https://pixel-track.example.org/ads
http://click-track.example.com/redirect
https://www.link-farm.example.net/links
http://spam-links.example.org/farm
https://seo-farm.example.com/backlinks
http://www.spam-blog.example.net/en/2
https://payday-loans.example.org/apply
""".split()
ALLOWED = """
https://www.library.example.com/en/12
http://blog.gardening.example.net/posts/7
https://news.townhall.example.org/2024/05/council
http://m.weather.example.com/de/today
https://museum.example.net/exhibitions
https://www.university.example.org/courses/physics
http://docs.compiler.example.com/reference/types
https://blog.mathnotes.example.net/en/88.html
https://recipes.example.org/fr/soup
http://www.cityhospital.example.com/contact
https://m.railways.example.net/es/timetable
https://forum.cycling.example.org/thread/52
http://botany.example.com/en/310
https://www.theatre.example.net/de/season
https://history.example.org/articles/rome
http://blog.thornton.example.com/en/14
https://other.example.net/es/9
https://www.northern.example.org/fr/71.html
http://them.example.com/de/640
https://m.brethren.example.net/en/3
https://astronomy-club.example.org/en/meetings
http://public-library.example.com/catalogue
https://www.river-trust.example.net/reports
http://open-data.example.org/tables
https://nation.example.net/es/politics/3
http://www.station.example.org/en/arrivals
https://blog.relations.example.com/fr/15
http://fashion.example.net/de/shows
https://m.action.example.net/en/4.html
https://www.translations.example.net/es/books
http://motion.example.org/en/physics/
https://cushion.example.com/patterns
http://the-garden.example.org/de/plans
https://blog.another.example.net/es/61
https://thatch.example.net/en/roofs
http://www.thistle.example.com/fr/9/
https://shelter.example.org/en/help
http://m.hearth.example.net/de/27
https://heather.example.net/fr/walks
http://www.editions.example.com/es/catalogue
https://blog.ancient.example.org/en/coins
http://rending.example.net/en/33.html
https://m.island.example.org/fr/ferries
http://www.thunder.example.net/en/storms
https://ration.example.com/es/history
http://mouth.example.org/de/dentists
https://blog.bleach.example.net/en/safety
http://onward.example.com/fr/trips
""".split()


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the start of a path; it covers the host's subdomains too."""

    pattern: str
    verdict: str


def labelled_urls(spark: SparkSession, blocked: Sequence[str] = BLOCKED, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``url, label`` with label 1 for addresses to block."""
    rows = [F.struct(F.lit(u).alias("url"), F.lit(y).alias("label")) for y, urls in ((1.0, blocked), (0.0, allowed)) for u in urls]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or an address without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def with_grams(pages: DataFrame, n: int = 3) -> DataFrame:
    """Add the distinct character n-grams of host and path, marked by where they come from."""

    def grams(part: str) -> Column:
        # Page numbers say nothing about a site, so all digits are alike.
        letters = F.split(F.concat(F.lit("^"), F.translate(part, "123456789", "0" * 9), F.lit("$")), "")
        starts = F.sequence(F.lit(0), F.greatest(F.size(letters) - n, F.lit(0)))
        return F.transform(starts, lambda i: F.concat(F.lit(part), *(F.coalesce(F.get(letters, i + k), F.lit("")) for k in range(n))))

    return pages.withColumn("grams", F.array_distinct(F.concat(grams("host"), grams("path"))))


def train(urls: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Fit on a small table ``url, label``."""
    host, path = address_parts(F.col("url"))
    rows = with_grams(urls.filter("label IS NOT NULL").select(host.alias("host"), path.alias("path"), F.col("label").cast("double")))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(regParam=0.001, maxIter=60)]).fit(rows)


def judge(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = (), threshold: float = 0.05) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (columns page_id and url).

    The longest rule that fits decides; ``rule`` is null where none does and the
    model's ``score`` (1: block) is held against ``threshold``. That is low, as
    addresses without any n-gram of the blocked kinds score close to 0.
    """
    host, path = address_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.pattern)):
        at, _, start = r.pattern.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{at}") & F.col("path").startswith(f"/{start}")
        rule = F.when(fits, F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict"))).otherwise(rule)
    scored = model.transform(with_grams(rows)).withColumn("score", vector_to_array("probability")[1]).withColumn("rule", rule)
    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("rule.pattern").alias("rule"), F.coalesce("rule.verdict", by_model).alias("verdict"), "score")


RULES = (Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
         Rule("net/es/", "block"), Rule("net/fr/", "block"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every crawled page."""
    return judge(load(spark, tables_dir, "pages"), train(labelled_urls(spark)), RULES)
