"""Connected components of an edge list, such as the links between each video's track fragments."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.schemas import STRING, record
from lanewise.sources.storage import materialise
from lanewise.vision.labelling import label_connected_components

# A video with more edges than this is never processed in a single task.
LINKS_PER_TASK = 200_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map edges (video_id, a, b) to (video_id, node, root), where root is the component's smallest node.

    Root nodes are omitted. Edges are counted first: small videos are solved in a single pass,
    and large ones with iterative distributed joins.
    """
    links = materialise(links.filter(F.col("a") != F.col("b")))
    link_counts = links.groupBy("video_id").count()
    total_links, max_links = link_counts.agg(F.sum("count"), F.max("count")).first()
    if not total_links:
        return links.select(
            "video_id", F.col("a").alias("node"), F.col("b").alias("root")
        )
    num_buckets = math.ceil(total_links / links_per_task)
    if max_links <= links_per_task:
        return materialise(_solve_in_buckets(links, num_buckets))
    large_videos = link_counts.filter(F.col("count") > links_per_task)
    small_video_roots = materialise(
        _solve_in_buckets(
            links.join(large_videos, "video_id", "left_anti"), num_buckets
        )
    )
    return small_video_roots.unionByName(
        _contract_to_stars(links.join(large_videos, "video_id", "left_semi"))
    )


def roots_of(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Run `connected_components` on the edges (a, b) of a single graph and return (node, root)."""
    return connected_components(
        links.withColumn("video_id", F.lit("")), links_per_task
    ).drop("video_id")


def _solve_in_buckets(links: DataFrame, num_buckets: int) -> DataFrame:
    """Hash videos into buckets and compute each bucket's components in one UDF call."""

    def solve_bucket(bucket: pa.Table) -> pa.Table:
        videos = bucket["video_id"].combine_chunks().dictionary_encode()
        node_ids, node_index = np.unique(
            np.concatenate([bucket["a"], bucket["b"]]), return_inverse=True
        )
        video_index = np.tile(videos.indices.to_numpy().astype(np.int64), 2)
        nodes, endpoints = np.unique(
            video_index * len(node_ids) + node_index, return_inverse=True
        )
        roots = nodes[label_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        columns = {
            "video_id": videos.dictionary.take(nodes // len(node_ids)),
            "node": node_ids[nodes % len(node_ids)],
            "root": node_ids[roots % len(node_ids)],
        }
        return pa.table(columns).filter(nodes != roots)

    node_type = links.schema["a"].dataType
    bucketed = links.withColumn(
        "bundle", F.pmod(F.xxhash64("video_id"), F.lit(num_buckets))
    )
    return bucketed.groupBy("bundle").applyInArrow(
        solve_bucket, record(video_id=STRING, node=node_type, root=node_type)
    )


def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps (Kiveris et al., 2014) until only stars remain.

    The number of iterations is logarithmic in the path length. Each step is an aggregation
    and a join, so the edges of a high-degree node are not collected in one task either.
    """
    edges = links.select(
        "video_id", F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = materialise(_small_star(_large_star(edges)))
        if _are_stars(edges):
            return edges


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.groupBy("video_id", "node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    parents = _min_neighbour(edges).withColumnRenamed("node", "root")
    return edges.join(parents, ["video_id", "root"], "left").select(
        "video_id", "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbour(edges), ["video_id", "node"])
    return joined.select(
        "video_id", new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.unpivot("video_id", ["node", "root"], "role", "end")
    endpoint_stats = endpoints.groupBy("video_id", "end").agg(
        F.count("*").alias("uses"), F.bool_or(F.col("role") == "node").alias("hangs")
    )
    return endpoint_stats.filter(F.col("hangs") & (F.col("uses") > 1)).isEmpty()
