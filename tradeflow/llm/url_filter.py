"""Block or allow URLs: explicit rules first, then a trained classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of the character n-grams, and places that they are hashed to.
GRAMS = (3, 4, 5)
FEATURES = 1 << 16

#: Words for the site names of the built-in training table. All names are
#: invented examples of what a web corpus leaves out and of what it takes in.
UNWANTED_WORDS = """
    pills viagra cialis pharma meds casino slots poker roulette jackpot betting bets gambling blackjack bingo lotto
    porn xxx sex adult nude cams escort milf erotic fetish hentai hookup spam linkfarm backlinks seo-boost clickbait
    popunder ads adserver tracker replica fake-watches knockoff payday loans fast-cash quick-credit debt-relief forex
    get-rich bitcoin-doubler airdrop warez crack keygen serials torrent nulled cheats hacks followers likes-4u
    diet-miracle weightloss fatburner steroids testo prize winner giveaway freebie coupon-king phishing malware
    toolbar""".split()
WANTED_WORDS = """
    news library city hall garden physics weather recipes museum university history cycling data journal teacher
    astronomy theatre school college science nature river mountain forest ocean island village county council public
    health clinic hospital doctor nurse travel train railway airport bridge harbour market bakery kitchen bread cheese
    coffee tea wine farm field flower tree bird horse dog cat animal music piano guitar choir opera dance film photo
    paint gallery design craft wood stone paper book novel poetry writer reader language grammar english deutsch
    francais espanol world europe africa asia america north south west east street house home family kids parents
    sport football tennis running chess puzzle game club society union church law justice court policy economy
    finance bank insurance energy solar wind water climate earth space robot computer software code python linux
    network mobile phone camera radio daily weekly times post herald tribune review magazine blog forum wiki archive
    institute academy research project group team studio works shop store online web center guide today""".split()
#: Common letter groups; names made of them say nothing, and most sites have such a name.
LETTER_GROUPS = """
    the and ing ion tion ent ati for her ter hat tha ere ate his con res ver all ons nce men ith ted ers pro wit are
    ess not ive was ect rea com eve per int est sta cti ica ist ear ain one our iti rat ble ly sh er re on an in st
    en at nd ti es or te of ed is it al ar th to nt ha se ou io le ve co me de hi ri ro ic ne ea ra ce""".split()
#: Names of each class in the table.
UNWANTED_NAMES = 2000
WANTED_NAMES = 2000
HOST_FORMS = ("{}.com", "www.{}.org", "blog.{}.net", "m.{}.info", "{}.example.com", "www.{}.example.org",
              "m.{}.example.net")
PATH_FORMS = ("/", "/en/{}", "/{}.html", "/fr/{}/", "/de/{}", "/es/{}")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url``, ``name`` of the site and ``label``,
    1 for unwanted. Each name has two URLs; the table is the same every time."""
    rng = random.Random(1)
    names: dict[tuple[str, ...], float] = {}
    while len(names) < UNWANTED_NAMES:
        words = [rng.choice(UNWANTED_WORDS), rng.choice(rng.choice((UNWANTED_WORDS, WANTED_WORDS)))]
        names[tuple(sorted(words))] = 1.0
    while len(names) < UNWANTED_NAMES + WANTED_NAMES:
        words = rng.choices(rng.choice((WANTED_WORDS, LETTER_GROUPS)), k=rng.randint(2, 3))
        names.setdefault(tuple(sorted(words)), 0.0)
    rows = []
    for words, label in names.items():
        name = rng.choice(("", "-")).join(rng.sample(words, len(words)))
        rows += [(f"https://{rng.choice(HOST_FORMS).format(name)}{rng.choice(PATH_FORMS).format(rng.randrange(10_000))}",
                  name, label) for _ in range(2)]
    return spark.createDataFrame(rows, "url string, name string, label double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    parts = F.regexp_extract(url, "^(?s).*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(
        url, "^(?s).*?://([^/?#]*)([^?#]*)", 2)
    host = F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(parts[1], F.lit(""))


def _with_grams(urls: DataFrame) -> DataFrame:
    host, path = host_and_path(F.col("url"))
    text = F.concat(F.lit("^"), host, path, F.lit("$"))

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length("_text") - n + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substring(F.col("_text"), at, F.lit(n)))

    return urls.withColumn("_text", text).withColumn("_grams", F.concat(*map(grams, GRAMS)))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``url`` and ``label`` (1 for unwanted). The table
    should be small: a few thousand rows say all that n-grams of URLs can."""
    usable = _with_grams(labelled.where("url is not null and label is not null"))
    stages = [HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
              LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_chances",
                                 rawPredictionCol="_raw", predictionCol="_label", regParam=0.01, maxIter=50)]
    return Pipeline(stages=stages).fit(usable)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], model: PipelineModel) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``unwanted`` and ``verdict`` to a table with ``url``.

    A rule is a verdict, a host and a path. It fits its host and all hosts
    under it if the path starts with the rule's; the longest rule that fits
    decides and is named in ``rule``. Other URLs are blocked where the model
    gives a chance over one half (``unwanted``). Null URLs and URLs without
    ``://`` have an empty host and path, fit no rule and are allowed. Columns
    with the added names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    added = ["host", "path", "rule", "unwanted", "verdict"]
    scored = model.transform(_with_grams(pages.drop(*added)))
    scored = scored.withColumns({"host": host, "path": path, "unwanted": vector_to_array("_chances")[1]})
    fitting = F.lit(None).cast("string")
    decided = F.when((F.col("unwanted") > 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = (((F.col("host") == rule_host) | F.col("host").endswith("." + rule_host))
                & F.col("path").startswith(rule_path))
        fitting = F.when(fits, rule_host + rule_path).otherwise(fitting)
        decided = F.when(fits, verdict).otherwise(decided)
    return (scored.withColumn("rule", fitting).withColumn("verdict", decided)
            .drop("_text", "_grams", "_features", "_raw", "_chances", "_label"))
