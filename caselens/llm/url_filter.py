"""URL verdicts: allow and block rules first, then a logistic regression on character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
ALLOWED_WEIGHT = 8.0
NGRAMS = (3, 4, 5)

# Made-up labelled URLs: hosts whose names promise ordinary reading, and hosts that advertise,
# track, gamble, or sell pills, adult content, loans or copies.  The last ones of each list share their hosts, so only
# their paths tell them apart.
ALLOWED_URLS = """
https://www.weather-station.example.com/en/12
http://mother-earth.example.org/en/481
https://blog.nation-theatre.example.net/de/77
https://m.reading-room.example.com/fr/318
http://thermal-engineering.example.org/es/902
https://www.northern-history.example.net/en/645?page=2
https://another-kitchen.example.com/fr/59.html
http://blog.garden-notes.example.org/en/230/
https://www.city-library.example.org/de/871#top
https://open-science.example.net/en/5
http://m.translation-forum.example.com/es/413
https://www.history-of-printing.example.com/en/754
https://blog.rehearsal.example.net/fr/166?ref=x
http://station-times.example.com/de/392
https://the-other-river.example.org/en/47
https://www.gentle-hiking.example.net/en/588.html
http://blog.ancient-letters.example.com/es/21
https://m.education-review.example.org/fr/699
https://www.stone-bridge.example.com/en/340?utm_source=feed
http://wheat-and-rye.example.net/de/815
https://blog.threshold.example.com/en/128
https://www.ornithology.example.org/en/937/
http://handwriting.example.net/fr/506
https://m.thunder-tables.example.com/es/274
https://www.relation-algebra.example.org/en/63#top
http://blog.leather-craft.example.com/de/450
https://evening-news.example.net/en/782
https://www.public-health.example.org/fr/39
http://m.bread-oven.example.com/en/611
https://blog.sailing-diary.example.net/es/148.html
https://www.museum-shelf.example.org/de/529
http://shared-statistics.example.com/en/996
https://blog.tidal-energy.example.net/en/83
https://www.inner-harbour.example.com/fr/367
http://rational-design.example.org/en/204
https://m.whispering-woods.example.net/es/731
https://www.string-quartet.example.com/en/15?page=2
http://blog.lighthouse-keeper.example.org/de/648
https://notation.example.net/en/492
https://www.tender-plants.example.com/fr/857
http://clothes-mending.example.org/en/290
https://www.old-churches.example.net/es/518/
https://blog.sandy-beaches.example.com/en/74
https://www.city-library.example.org/opening-hours/12
https://www.city-library.example.org/reading-list/2024
http://weather-station.example.com/forecast/today.html
http://weather-station.example.com/history/storms
https://forum.open-science.example.net/threads/physics-question/7
https://forum.open-science.example.net/users/profile/31
https://blog.garden-notes.example.org/2023/05/planting-tomatoes
https://blog.garden-notes.example.org/tags/winter-vegetables
https://www.evening-news.example.net/politics/article-118.html
https://www.evening-news.example.net/sport/football-results
http://m.sailing-diary.example.net/photos/harbour/4
http://m.sailing-diary.example.net/about/contact
https://www.public-health.example.org/advice/children/vaccines
https://www.public-health.example.org/research/statistics.pdf
https://village-hall.example.com/events/march/concert.html
https://www.county-council.example.org/meetings/agenda.html
http://alpine-club.example.net/routes/summit-ridge.html
https://university-press.example.com/catalogue/linguistics/index.html
https://small-farms.example.org/market/prices/wheat
https://chess-players.example.net/games/openings/sicilian
https://www.railway-timetable.example.com/stations/north/platforms
http://folk-songs.example.org/lyrics/ballads/miller.html
https://kitchen-table.example.com/recipes/bread/sourdough
https://www.law-reports.example.net/cases/appeal/2019
https://maps-and-atlases.example.org/collection/europe
https://software-manual.example.com/docs/install/linux.html
""".split()
BLOCKED_URLS = """
https://www.casino-royal.example.com/en/12
http://online-casino.example.org/en/481
https://blog.win-big-slots.example.net/de/77
https://m.free-spins.example.com/fr/318
http://sports-bets.example.org/es/902
https://www.bets-today.example.net/en/645?page=2
https://free-money.example.com/fr/59.html
http://blog.jackpot-win.example.org/en/230/
https://www.cheap-meds.example.org/de/871#top
https://diet-pills.example.net/en/5
http://m.pills-online.example.com/es/413
https://www.cheap-viagra.example.com/en/754
https://blog.adult-chat.example.net/fr/166?ref=x
http://adult-video.example.com/de/392
https://xxx-cams.example.org/en/47
https://www.porn-tube.example.net/en/588.html
http://blog.hot-singles.example.com/es/21
https://m.ads-server.example.org/fr/699
https://www.track-clicks.example.com/en/340?utm_source=feed
http://pop-ads.example.net/de/815
https://blog.ad-tracker.example.com/en/128
https://www.spam-mailer.example.org/en/937/
http://link-farm.example.net/fr/506
https://m.seo-spam.example.com/es/274
https://www.payday-loans.example.org/en/63#top
http://blog.fast-cash-loans.example.com/de/450
https://cheap-replica.example.net/en/782
https://www.fake-watches.example.org/fr/39
http://m.free-gift-cards.example.com/en/611
https://blog.crypto-doubler.example.net/es/148.html
https://www.cracked-warez.example.org/de/529
http://free-torrents.example.com/en/996
https://blog.poker-bonus.example.net/en/83
https://www.betting-tips-win.example.com/fr/367
http://cheap-followers.example.org/en/204
https://m.adult-dating.example.net/es/731
https://www.clickbait-ads.example.com/en/15?page=2
http://blog.miracle-pills.example.org/de/648
https://xxx-free.example.net/en/492
https://www.spam-links-farm.example.com/fr/857
https://www.city-library.example.org/casino-bonus/12
https://www.city-library.example.org/online-casino/2024
http://weather-station.example.com/cheap-viagra/today.html
http://weather-station.example.com/diet-pills/order
https://forum.open-science.example.net/threads/free-spins-casino/7
https://forum.open-science.example.net/xxx-video/31
https://blog.garden-notes.example.org/2023/05/payday-loans
https://blog.garden-notes.example.org/tags/adult-dating
https://www.evening-news.example.net/porn-video/clip-118.html
https://www.evening-news.example.net/poker-bets/jackpot
http://m.sailing-diary.example.net/adult-cams/live/4
http://m.sailing-diary.example.net/replica-watches/cheap
https://www.public-health.example.org/pills-online/cheap-meds
https://www.public-health.example.org/sports-betting/bonus.html
""".split()


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, for paths that start with ``path``."""
    verdict: str
    host: str
    path: str


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host up to ``/``, ``?`` or ``#`` after the first ``://``, A-Z lower-cased; both empty without one."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule); NULL if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def _ngrams(kind: str, text: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(kind), text.substr(i, F.lit(n))))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """Adds ``ngrams``: those of the host, with its ends marked, and those of the path, told apart."""
    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat("path", F.lit("$"))
    return urls.withColumn("ngrams", F.concat(*[_ngrams(kind, text, n) for kind, text in (("h", host), ("p", path)) for n in NGRAMS]))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table (url, label) that the classifier learns from by default; label 1 means block."""
    return spark.createDataFrame([(u, 0.0) for u in ALLOWED_URLS] + [(u, 1.0) for u in BLOCKED_URLS], "url string, label double")


def fit_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character n-grams of host and path; ``labelled`` has (url, label).

    Allowed examples weigh ``ALLOWED_WEIGHT``: most pages are clean, so a name unlike any example passes.
    """
    host, path = url_parts(F.col("url"))
    train = _with_ngrams(labelled.select("label", F.when(F.col("label") == 0, ALLOWED_WEIGHT).otherwise(1.0).alias("weight"), host.alias("host"), path.alias("path"))).coalesce(1)
    stages = [HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features"),
              LogisticRegression(maxIter=25, regParam=0.005, weightCol="weight", standardization=False)]
    return Pipeline(stages=stages).fit(train)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], model: PipelineModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, block_score), one row per row of ``pages``.

    The longest fitting rule decides; without one the classifier blocks from 0.5 on.  URLs that are
    NULL or have no ``://`` have an empty host and path and are judged by those.
    """
    host, path = url_parts(F.col(url_col))
    scored = model.transform(_with_ngrams(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    block = vector_to_array("probability")[1]
    return scored.select(F.col("id").alias(id_col), "host", "path", rule["rule"].alias("rule"),
                         F.coalesce(rule["verdict"], F.when(block >= 0.5, "block").otherwise("allow")).alias("verdict"), block.alias("block_score"))
