"""Distributed connected components, using graph contraction within tasks and pointer jumping across them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from fitwright.llm.batches import map_batches, map_groups
from fitwright.llm.stored import LookupTable

_COMPONENTS_SCHEMA = "id bigint, component bigint"


def connected_components(edges_df: DataFrame) -> LookupTable:
    """Map each `id` in a two-column edge list to its `component`, the smallest id reachable from it.

    The smallest id of each component has no row. Contraction and pointer jumping each at least halve
    long paths, and neither shuffles all edges of a high-degree vertex into one task.
    """
    contracted_df = map_batches(edges_df, contract, _COMPONENTS_SCHEMA)
    while True:
        forest = LookupTable.of(map_groups(contracted_df, contract, _COMPONENTS_SCHEMA))
        endpoints_df = forest.table.selectExpr(
            "stack(2, id, component, component, bigint(NULL)) AS (component, above)"
        )
        unconverged = LookupTable.of(
            endpoints_df.groupBy("component")
            .agg(F.min("above").alias("above"), count("*").alias("edges"))
            .where("above IS NOT NULL AND edges > 1")
        )
        if not unconverged:
            return forest
        contracted_df = unconverged.join(forest.table, "component", "left").selectExpr(
            "id", "coalesce(above, component)"
        )


def add_component_id(
    df: DataFrame, components: LookupTable, id_column: str, output_column: str
) -> DataFrame:
    """Add the component id of `id_column` as `output_column`, defaulting to the id itself."""
    joined_df = components.named(id_column, output_column).join(df, id_column, "left")
    return joined_df.withColumn(output_column, coalesce(output_column, id_column))


def contract(
    first: pa.Array | np.ndarray, second: pa.Array | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a batch of edges into star graphs, linking each vertex to the smallest id reachable within the batch."""
    ids, endpoints = np.unique(np.stack([first, second]), return_inverse=True)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids[parent] != ids
    return ids[is_non_root], ids[parent[is_non_root]]
