"""Customer identity resolution as connected components.

Customer ids are linked through shared *keys*: their normal form (trimmed,
upper-cased) and any (name, state) pair, trimmed and case-folded, that one of
their lines carries.  Ids in one connected component of this id-key graph are
one real customer.

Components are found by min-label propagation on the bipartite graph: every
id starts with itself as label; each round a key takes the smallest label of
its ids and each id the smallest label of its keys, then the label of its
label (pointer jumping, so long chains collapse in logarithmically many
rounds).  Each round is a few aggregations and joins over the (distinct)
id-key edges, so a key shared by very many ids is combined map-side; labels
are checkpointed every round to keep the plan short.  Rounds stop when no
label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otifkit.functions.text import normal_id, normal_text
from otifkit.session import shared_dir


def identity_edges(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) pairs for ids that are neither null nor ''."""
    ids = lines.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != F.lit("")))
    by_norm = ids.select("customer_id", F.concat(F.lit("id:"), normal_id("customer_id")).alias("key"))
    named = ids.where(F.col("customer_name").isNotNull() & F.col("state").isNotNull())
    by_name = named.select(
        "customer_id",
        F.concat(F.lit("ns:"), F.to_json(F.array(normal_text("customer_name"), normal_text("state")))).alias("key"),
    )
    return by_norm.unionByName(by_name).distinct()


def connected_ids(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component label (smallest id) of every id in an id-key edge list.

    Rounds run until no label changes; with pointer jumping that takes about
    log2 of the longest chain.  ``max_rounds`` only guards against a runaway
    loop: reaching it raises instead of returning incomplete components.
    """
    shared_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("customer_id").distinct().withColumn("label", F.col("customer_id")).checkpoint(eager=True)
    for _ in range(max_rounds):
        key_label = edges.join(labels, "customer_id").groupBy("key").agg(F.min("label").alias("label"))
        spread = edges.join(key_label, "key").groupBy("customer_id").agg(F.min("label").alias("label"))
        # Pointer jumping: also take the label of one's label, which halves label chains every round.
        parent = spread.select(F.col("customer_id").alias("_p"), F.col("label").alias("_pl"))
        new = (
            spread.join(parent, spread["label"] == parent["_p"], "left")
            .select("customer_id", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.join(labels.withColumnRenamed("label", "old"), "customer_id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"customer components did not settle within {max_rounds} rounds")
    return labels


def customer_identity_resolution(lines: DataFrame) -> DataFrame:
    """Every customer id with its entity (smallest id of its component) and the component size."""
    labels = connected_ids(identity_edges(lines))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_members"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("entity_id"), "n_members")
