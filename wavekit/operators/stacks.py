"""Technology stacks: frequent item sets, association rules, co-use clusters.

Frequent sets and rules use Spark MLlib's parallel FP-Growth, fitted once per
wave on respondent-level language sets (supports are per wave), which are
checkpointed, as each wave's lazy result reads them again.  Co-use
clusters are connected components found by iterative minimum-label
propagation over a DataFrame of edges; each round's labels are
checkpointed, so lineage stays one round deep and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.operators.usage import respondent_sets, technology_lift
from wavekit.session import checkpoint_dir
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def language_transactions(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per respondent holding at least one language item: its item set."""
    sets = respondent_sets(h, {"items": spec.language_column}, spec)
    return sets.where(F.size("items") > 0)


def _fit(transactions: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(transactions)


def frequent_stacks(h: DataFrame, min_support: float = 0.05, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every language set held by at least ``min_support`` of a wave's respondents."""
    wv = spec.wave_column
    checkpoint_dir(h.sparkSession)
    tx = language_transactions(h, spec).checkpoint()
    parts = []
    for wave in spec.waves:
        wave_tx = tx.where(F.col(wv) == wave).select("items")
        n = wave_tx.count()
        if n == 0:
            continue
        sets = _fit(wave_tx, min_support, 0.0).freqItemsets
        parts.append(
            sets.select(
                F.lit(wave).alias(wv),
                F.array_sort("items").alias("items"),
                F.col("freq").alias("respondents"),
                (F.col("freq") / F.lit(n)).alias("support"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stack_association_rules(
    h: DataFrame, min_support: float = 0.05, min_confidence: float = 0.6, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Rules A -> c among frequent sets, with support, confidence and lift."""
    wv = spec.wave_column
    checkpoint_dir(h.sparkSession)
    tx = language_transactions(h, spec).checkpoint()
    parts = []
    for wave in spec.waves:
        wave_tx = tx.where(F.col(wv) == wave).select("items")
        if wave_tx.isEmpty():
            continue
        rules = _fit(wave_tx, min_support, min_confidence).associationRules
        parts.append(
            rules.where(F.size("consequent") == 1).select(
                F.lit(wave).alias(wv),
                F.array_sort("antecedent").alias("antecedent"),
                F.col("consequent")[0].alias("consequent"),
                "support",
                "confidence",
                "lift",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def connected_components(nodes: DataFrame, edges: DataFrame, group: str) -> DataFrame:
    """Label each node with the smallest node name of its component.

    ``nodes``: (group, node); ``edges``: (group, src, dst), undirected.
    Returns (group, node, component).
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    both = edges.select(group, "src", "dst").unionByName(
        edges.select(group, F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().persist()
    labels = nodes.select(group, "node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), [group, "src"]).select(
            group, F.col("dst").alias("node"), "label"
        )
        updated = (
            labels.unionByName(offered).groupBy(group, "node").agg(F.min("label").alias("label")).checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), [group, "node"]).where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    both.unpersist()
    return labels.select(group, "node", F.col("label").alias("component"))


def technology_components(h: DataFrame, share: float = 0.01, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Connected components of the language-database co-use graph per wave."""
    wv = spec.wave_column
    lift = technology_lift(h, spec)
    n = respondent_sets(h, {"langs": spec.language_column, "dbs": spec.database_column}, spec).where(
        (F.size("langs") > 0) & (F.size("dbs") > 0)
    ).groupBy(wv).agg(F.count(F.lit(1)).alias("N"))
    strong = lift.join(n, wv).where(F.col("n_ld") >= F.lit(share) * F.col("N"))
    edges = strong.select(
        wv,
        F.concat(F.lit("language:"), "language").alias("src"),
        F.concat(F.lit("database:"), "database").alias("dst"),
    )
    sets = respondent_sets(h, {"langs": spec.language_column, "dbs": spec.database_column}, spec)
    nodes = (
        sets.select(wv, F.explode(F.concat(
            F.transform("langs", lambda x: F.concat(F.lit("language:"), x)),
            F.transform("dbs", lambda x: F.concat(F.lit("database:"), x)),
        )).alias("node"))
        .distinct()
    )
    comps = connected_components(nodes, edges, wv)
    size = F.count(F.lit(1)).over(Window.partitionBy(wv, "component"))
    return comps.select(wv, "node", "component", size.cast("int").alias("component_size"))
