"""Client identity clusters: ids that likely belong to one person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import folded, full_name
from stagedoor.model import Venue
from stagedoor.operators.components import connected_components


def _groups(clients: DataFrame, keys: list, kind: int) -> DataFrame:
    """(node, group) memberships: a group per distinct key, named by its smallest client id."""
    keyed = clients.select("client_id", *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    names = [f"_k{i}" for i in range(len(keys))]
    firsts = keyed.groupBy(*names).agg((F.min("client_id") * 2 + kind).alias("group"))
    return keyed.join(firsts, names).select(F.col("client_id").alias("node"), "group")


def client_identity_clusters(v: Venue) -> DataFrame:
    """Clusters of clients linked by shared email, or by equal full name and age.

    Emails and names compare ignoring case and accents.  Returns client_id,
    cluster_id (smallest id in the cluster) and cluster_size.
    """
    clients = v.patron_rows("name", "surname", "age", "email")
    by_email = _groups(clients.where(F.col("email").isNotNull()), [folded("email")], 0)
    named = clients.where(F.col("age").isNotNull() & full_name().isNotNull())
    by_name = _groups(named, [folded(full_name()), F.col("age")], 1)
    components = connected_components(clients.select(F.col("client_id").alias("node")),
                                      by_email.unionByName(by_name))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("client_id"), F.col("component").alias("cluster_id"), "cluster_size"))
