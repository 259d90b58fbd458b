"""Guessing an ad's city by looking the words of its tags and names up in the alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.functions.cities import clean_city
from boxoffice.functions.text import blank
from boxoffice.operators.ads import vk_day_rows

#: Texts that may name the city, the most telling first.
PLACES = ["utm_term", "utm_campaign", "name", "campaign_name", "utm_content"]
#: Most words of a city's name.
NAME_WORDS = 3


def infer_ad_city(catalog: DataFrame, stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per ad of the catalog (with link tags): the guessed city, lower-cased tags and total spend.

    Every run of up to three words is looked up among the aliases and the cities they stand for.
    The first text with a hit decides; within it the longest name, then the earliest. The city is
    blank if no text names one. ``catalog`` is :func:`boxoffice.operators.ads.latest_catalog`.
    """
    known = aliases.select("city", F.explode(F.array("alias", "city")).alias("name"))
    known = known.groupBy(clean_city(F.col("name")).alias("phrase")).agg(F.min("city").alias("city")).where("phrase != ''")
    texts = catalog.select("ad_id", F.posexplode(F.array(*PLACES)).alias("place", "text"))
    words = texts.select("ad_id", "place", F.split(F.lower("text"), r"[^\p{L}\p{Nd}-]+").alias("words"))
    starts = words.select("ad_id", "place", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("at"))
    phrases = starts.select("ad_id", "place", "at", F.explode(F.array(*map(F.lit, range(1, NAME_WORDS + 1)))).alias("n"), "words").select(
        "ad_id", "place", (-F.col("n")).alias("shorter"), "at", clean_city(F.array_join(F.slice("words", F.col("at"), F.col("n")), "")).alias("phrase"))
    found = phrases.join(known, "phrase").groupBy("ad_id").agg(F.min(F.struct("place", "shorter", "at", "city"))["city"].alias("city"))
    spend = vk_day_rows(stats).groupBy("ad_id").agg(F.sum("spend").cast("decimal(18,2)").alias("spend"))
    ads = catalog.select("ad_id", F.col("name").alias("ad_name"), F.coalesce("campaign_name", F.lit("")).alias("campaign_name"),
                         F.lower(F.trim("utm_term")).alias("utm_term"), F.lower(F.trim("utm_campaign")).alias("utm_campaign"))
    return ads.join(found, "ad_id", "left").fillna("", ["city"]).join(spend, "ad_id", "left").fillna(0, ["spend"])


_WORD = r"[\p{L}\p{Nd}-]"


def named_cities(texts: DataFrame, aliases: DataFrame) -> DataFrame:
    """The city that each distinct ``text`` names, as (text, city); texts that name none are left out.

    An alias or city counts where it stands in the text, in any case, with no letter, digit or
    hyphen next to it. The leftmost decides, then the longest. Names are met through their first
    word, an equality join, and then compared whole. A name without a letter or digit is never met.
    """
    names = aliases.select(F.lower("alias").alias("name"), "city", F.lit(0).alias("own")).unionByName(
        aliases.select(F.lower("city").alias("name"), "city", F.lit(1).alias("own")))
    names = names.filter(~blank(F.col("name"))).groupBy("name").agg(F.min(F.struct("own", "city"))["city"].alias("city"))
    names = names.withColumn("word", F.regexp_extract("name", _WORD + "+", 0)).filter("word != ''")
    names = names.withColumn("word_at", F.instr("name", F.col("word")))

    parts = texts.select("text").distinct().select("text", F.lower("text").alias("low")).withColumn(
        "parts", F.regexp_extract_all("low", F.lit(f"{_WORD}+|[^\\p{{L}}\\p{{Nd}}-]+"), F.lit(0)))
    words = parts.select("text", "low", "parts", F.posexplode("parts").alias("i", "word"))
    words = words.select("text", "low", "word", (F.char_length(F.array_join(F.slice("parts", F.lit(1), F.col("i")), "")) + 1).alias("at"))
    met = words.join(names, "word").withColumn("start", F.col("at") - F.col("word_at") + 1).filter("start >= 1")
    size = F.char_length("name")
    before = F.when(F.col("start") > 1, F.substring("low", F.col("start") - 1, F.lit(1))).otherwise("")
    after = F.substring("low", F.col("start") + size, F.lit(1))
    stands = (F.substring("low", F.col("start"), size) == F.col("name")) & ~before.rlike(_WORD) & ~after.rlike(_WORD)
    return met.filter(stands).groupBy("text").agg(F.min(F.struct("start", (-size).alias("shorter"), "city"))["city"].alias("city"))


def ad_city_spend(facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Ad spend per day, tagged city and the city guessed from the ad's tags and names.

    The first of ``utm_term``, ``utm_campaign``, ``ad_name`` and ``campaign_name`` that names a city
    decides. ``agrees`` tells whether both cities are the same, NULL when either is blank.
    """
    places = ["utm_term", "utm_campaign", "ad_name", "campaign_name"]
    ads = facts.select(*places).distinct()
    texts = ads.select(*places, F.posexplode(F.array(*places)).alias("place", "text"))
    guessed = texts.join(named_cities(texts, aliases), "text").groupBy(*places).agg(
        F.min(F.struct("place", "city"))["city"].alias("guessed_city"))
    rows = facts.join(guessed, places, "left").select(
        "stat_date", F.coalesce("utm_city", F.lit("")).alias("tag_city"),
        F.coalesce("guessed_city", F.lit("")).alias("guessed_city"), "ad_id", "impressions", "clicks", "spend")
    out = rows.groupBy("stat_date", "tag_city", "guessed_city").agg(
        F.countDistinct("ad_id").alias("ads"), F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("spend").cast("decimal(18,2)").alias("spend"))
    both = (F.col("tag_city") != "") & (F.col("guessed_city") != "")
    return out.withColumn("agrees", F.when(both, F.col("tag_city") == F.col("guessed_city")))
