"""Connected components over bigint nodes, using alternating large-star and small-star (Kiveris et al., 2014).

An edge is a row with a `node` and a smaller `root`. Each iteration is materialized as a table. No task needs
all edges of a node: its minimum neighbour is computed by aggregation and joined back with a salted join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.llm.batches import Batches
from lakeflux.operators.skew import salted_left_join
from lakeflux.workspace import Workspace

EDGE_SCHEMA = "node bigint, root bigint"

_EDGES_AT_ONCE = 1 << 19


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on a batch of edges and return an edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "root": nodes[parent[children]]})


def thin_out(edges: Batches) -> Batches:
    """Reduce a partition's edges to spanning stars using a bounded buffer. Connectivity is preserved."""
    buffer, n_buffered = [], 0
    for batch in edges:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _EDGES_AT_ONCE:
            stars = _contract_to_stars(pa.concat_batches(buffer))
            buffer, n_buffered = [stars], len(stars)
            if n_buffered >= _EDGES_AT_ONCE // 2:
                yield stars
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    min_root_df = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return salted_left_join(edges, min_root_df, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    min_root_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    neighbour_edges_df = (
        salted_left_join(edges, min_root_df, ["node"])
        .filter("root > least")
        .select("root", "least")
    )
    return min_root_df.union(neighbour_edges_df).toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.select("node", F.lit(True).alias("is_leaf")).union(
        edges.select("root", F.lit(False))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_leaf AND edges > 1").isEmpty()


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each `node` with the minimum node of its component as `root`. Roots have no row of their own."""
    while True:
        # Reading back from a table packs the edges into full partitions, so each task can prune many more of them.
        edges = workspace.materialize(
            workspace.materialize(edges).mapInArrow(thin_out, EDGE_SCHEMA).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(workspace.materialize(_large_star(edges)))
