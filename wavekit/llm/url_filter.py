"""Allowing or blocking web pages by their address.

Fixed rules come first.  Other addresses are judged by a logistic regression
over hashed character n-grams of host and path, trained from a small table of
labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host and path, verdict); a rule also holds for the host's subdomains.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Length of the character n-grams, and how many places they are hashed to.
GRAMS, PLACES = (3, 4), 1 << 14


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that holds for an address, or null."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        own, _, rest = rule.partition("/")
        held = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{rest}")
        found.append(F.when(held, F.lit(rule)))
    return F.coalesce(*found)


def _grams(text: Column, mark: str) -> Column:
    text = F.concat(F.lit("^"), text, F.lit("$"))
    cut = lambda n: F.transform(
        F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))),
    )
    return F.concat(*[cut(n) for n in GRAMS])


def _features(pages: DataFrame) -> DataFrame:
    grams = F.concat(_grams(F.col("host"), "host "), _grams(F.col("path"), "path "))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=PLACES, binary=True).transform(
        pages.withColumn("grams", grams)
    )


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression to a small table (url, label), whose label is 'unwanted' or else.

    Addresses may lack a scheme here.  Null addresses or labels are left out.
    """
    url = F.when(F.contains("url", F.lit("://")), F.col("url")).otherwise(F.concat(F.lit("http://"), "url"))
    host, path = address_parts(url)
    known = labelled.where("url is not null and label is not null")
    rows = _features(known.select((F.col("label") == "unwanted").cast("double").alias("label"), host.alias("host"), path.alias("path")))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(rows.select("label", "features").coalesce(1))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules=RULES) -> DataFrame:
    """Allow or block each page: page_id, host, path, rule, verdict, and the model's block_score.

    ``pages`` needs page_id and url; other columns are ignored.  A rule's
    verdict comes before the model's.  Null addresses, or without ``://``, have
    an empty host and path; the model judges those too.
    """
    host, path = address_parts(F.col("url"))
    rows = _features(pages.select("page_id", host.alias("host"), path.alias("path")))
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    score = vector_to_array("probability")[1]
    return model.transform(rows).select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"), score.alias("block_score")
    ).select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdicts[F.col("rule")], F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page, learned from the labelled addresses."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return judge_urls(read("pages"), train(read("labelled_urls")))
