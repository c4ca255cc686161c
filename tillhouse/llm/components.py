"""Distributed connected components for graphs too large for one task, with unbounded degree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.hot_keys import salted_join
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.sources.scratch import materialize, release

LINK_SCHEMA = "node long, root long"


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node id in its component."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _contract_batches(batches: Batches) -> Batches:
    """Contract each batch of links, sorted by node, into star graphs with the same connectivity.

    The last node's link is carried over because the next batch may start with more of its links.
    """
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        links = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        nodes, node_indices = np.unique(links, return_inverse=True)
        roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        stars = np.stack([nodes, roots])[:, nodes != roots]
        carryover = stars[:, -1:]
        yield pa.record_batch(list(stars[:, :-1]), ["node", "root"])
    yield pa.record_batch(list(carryover), ["node", "root"])


def _contract_links(links: DataFrame) -> DataFrame:
    partitioned = links.repartition("node").sortWithinPartitions("node")
    return materialize(
        map_batches(partitioned, _contract_batches, LINK_SCHEMA), "components"
    )


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    parents = links.groupBy("node").agg(F.min("root")).toDF("root", "above")
    joined = salted_join(links, parents, ["root"], "left")
    return joined.select("node", F.coalesce("above", "root").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``links`` has long columns ``node`` and ``root``, with ``root < node``. Roots get no output row.
    Alternates the large-star and small-star steps of Kiveris et al. (2014), with small-star
    extended to all links in a batch. Links are only grouped by their larger endpoint, so the center
    of a very large star goes through a salted join instead of forming a single skewed group.
    """
    stars = _contract_links(links)
    while not _is_star_forest(stars):
        prev_stars = stars
        stars = _contract_links(_link_to_grandparents(stars))
        release(prev_stars)
    return stars
