"""Graph operators for grouping directly or transitively linked rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.operators.skew import lookup_join
from taplake.sources.scratch import materialize


def group_by_shared_keys(
    df: DataFrame, id_column: str, link_keys: Sequence[Column]
) -> DataFrame:
    """Return each unique id with the ``group_id`` (minimum id) and ``group_size`` of its connected component.

    Two rows are linked when one of ``link_keys`` has the same non-null value in both. No row pairs are
    generated: each shared value is represented by its minimum id (its leader), and edges exist only where
    a row has multiple leaders. Even a hot key shared by a third of all rows becomes a single node.
    """
    ids = df.select(id_column)
    links = df.select(
        id_column, F.posexplode(F.array(*link_keys)).alias("_kind", "_key")
    ).dropna(subset="_key")
    leaders = (
        links.groupBy("_kind", "_key")
        .agg(F.min(id_column).alias("_leader"), F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    members = materialize(
        lookup_join(links, leaders, ["_kind", "_key"])
        .groupBy(id_column)
        .agg(
            F.min("_leader").alias("node"), F.collect_set("_leader").alias("_leaders")
        ),
        "linked-rows",
    )
    components = connected_components(members.select("node", F.explode("_leaders")))
    nodes = members.groupBy("node").count().join(components, "node", "left")
    nodes = materialize(
        nodes.select(
            "node", "count", F.coalesce("component", "node").alias("group_id")
        ),
        "leaders",
    )
    group_sizes = nodes.groupBy("group_id").agg(F.sum("count").alias("group_size"))
    grouped = lookup_join(
        members, lookup_join(nodes, group_sizes, ["group_id"]), ["node"]
    )
    return ids.join(grouped, id_column, "left").select(
        id_column,
        F.coalesce("group_id", id_column).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the minimum node of its ``component``.

    ``edges`` has two columns. The graph is contracted until no edges remain: each pass relabels every node
    with the minimum of itself and its neighbours. This converges quickly on hubs but slowly on a sorted path,
    so every third pass compares hashes instead, which shrinks any graph by a constant factor (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_maps = []
    while not (edges := materialize(_deduplicate_edges(edges), "edges")).isEmpty():
        hash_seed = len(label_maps) if len(label_maps) % 3 == 2 else None
        label_maps.append(
            materialize(_min_neighbour_labels(edges, hash_seed), "renaming")
        )
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, label_maps[-1].toDF(endpoint, f"new_{endpoint}"), [endpoint]
            ).drop(endpoint)
    if not label_maps:
        return edges.toDF("node", "component")

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        resolved = lookup_join(
            label_map, labels.toDF("label", "_final"), ["label"], "left"
        )
        # A component that converged early keeps its label; no later pass reuses it for another component.
        labels = resolved.select("node", F.coalesce("_final", "label").alias("label"))
    labels = materialize(labels, "components")
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["label"]).select("node", "component")


def chain_origins(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the root of its chain as ``origin`` and the distance to it as ``hops``.

    ``links`` has two columns, a node and its only predecessor, and must be acyclic. Pointer jumping doubles
    the distance covered on each pass, so a chain of n links takes about log2(n) passes.
    """
    ancestors = links.toDF("node", "origin").withColumns(
        {"hops": F.lit(1), "_moved": F.lit(True)}
    )
    while True:
        ancestors = materialize(ancestors, "chains")
        if ancestors.filter("_moved").isEmpty():
            return ancestors.drop("_moved")
        next_ancestors = ancestors.selectExpr(
            "node as origin", "origin as _origin", "hops as _hops"
        )
        ancestors = ancestors.join(next_ancestors, "origin", "left").select(
            "node",
            F.coalesce("_origin", "origin").alias("origin"),
            (F.col("hops") + F.zeroifnull("_hops")).alias("hops"),
            F.col("_origin").isNotNull().alias("_moved"),
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Normalize edges to ``a`` < ``b``, dropping self-loops and duplicates."""
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _min_neighbour_labels(edges: DataFrame, hash_seed: int | None) -> DataFrame:
    """Label each ``node`` with the minimum of itself and its neighbours, ordered by hash if ``hash_seed`` is set."""
    endpoints = [
        F.struct(
            F.lit(0) if hash_seed is None else F.xxhash64(F.lit(hash_seed), column),
            F.col(column).alias("label"),
        )
        for column in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("choice")
    )
    return candidates.groupBy("node").agg(F.min("choice")["label"].alias("label"))
