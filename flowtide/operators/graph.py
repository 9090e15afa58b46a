"""Connected components of undirected graphs, such as hosts linked by flows.

Every node points to a parent.  Each round passes the smallest grandparent among
a node's neighbours to the node and to its parent, then shortens the pointers,
so whole groups merge at once and long chains need few rounds.  Rounds are joins
and aggregates whose inputs are written to the shared folder: lineage stays
short, a lost executor only redoes one round, and Spark can split the joins of
nodes with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions.ipv4 import ipv4_to_long, long_to_ipv4
from flowtide.session import work_folder

ROWS_PER_PART = 500_000


def _saved(df: DataFrame, parts: int) -> DataFrame:
    path = work_folder(df.sparkSession, "components")
    df.coalesce(parts).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one ordered type, such as numbers; their names
    do not matter.  Rows with a null are ignored, and a row that links a node to
    itself gives the node a component of its own.
    """
    pairs = edges.toDF("u", "v").dropna()
    parts = 1 + pairs.count() // ROWS_PER_PART
    both = _saved(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct(), parts)
    nodes = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
    parents = _saved(nodes.select("node", F.least("node", "least").alias("parent")), parts)
    state = F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
    before, now = None, parents.agg(state).first()[0]
    while now != before:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        tree = _saved(parents.join(up, "parent").select("node", "parent", "top"), parts)
        near = both.join(tree.select(F.col("node").alias("v"), "top"), "v").groupBy(F.col("u").alias("node")).agg(F.min("top").alias("near"))
        offer = F.explode(F.array(F.struct("node", F.least("parent", "top", "near").alias("parent")), F.struct(F.col("parent").alias("node"), F.col("near").alias("parent"))))
        offers = tree.join(near, "node").select(offer.alias("offer")).select("offer.*")
        parents = _saved(offers.groupBy("node").agg(F.min("parent").alias("parent")), parts)
        before, now = now, parents.agg(state).first()[0]
    return parents.withColumnRenamed("parent", "component")


def peer_components(flows: DataFrame) -> DataFrame:
    """One row per address: its component (smallest address in it) and the component size."""
    edges = flows.select(ipv4_to_long(F.col("src_ip")).alias("u"), ipv4_to_long(F.col("dst_ip")).alias("v"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        long_to_ipv4(F.col("node")).alias("ip"), long_to_ipv4(F.col("component")).alias("component"), "component_size"
    )
