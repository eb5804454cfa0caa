"""Connected components over an edge list of document ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelake.llm.jobs import materialize
from pricelake.operators.components import connected_components
from pricelake.storage.scratch import Scratch


def label_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return each ``doc_id`` in the edge list with its ``component_id``, the smallest id in its component.

    ``edges`` must have two id columns. Each partition is first contracted locally into star graphs, which
    reduces the number of edges and iterations in the distributed contraction.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = materialize(edges, scratch)
        partitioned_edges = edges.repartition(
            max(math.ceil(edges.count() / links_per_task), 1)
        )
        star_edges = partitioned_edges.mapInArrow(
            _contract_components, "node long, centre long"
        )
        return connected_components(star_edges, "node", "centre").toDF(
            "doc_id", "component_id"
        )


def _contract_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [
            np.zeros((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes = np.unique(edges)
    roots = np.arange(len(nodes))
    endpoints = np.searchsorted(nodes, edges)
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "centre": nodes[roots]})
