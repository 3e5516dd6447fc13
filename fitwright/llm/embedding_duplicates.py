"""Group near-duplicate embeddings using the edges of an NN-descent graph that meet a similarity threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, expr, lit, when

from fitwright.functions.columns import as_column
from fitwright.llm.components import add_component_id
from fitwright.llm.nn_descent import NNDescentSettings, build_threshold_graph
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.vectors import is_finite


def embedding_duplicate_groups(
    embeddings: DataFrame,
    settings: NNDescentSettings = NNDescentSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (its component's smallest id), `kept` and `audited_recall`.

    Every edge has a cosine similarity of at least the threshold in double precision. Identical vectors are
    collapsed into one node weighted by their count, and edges within a large cluster of near-duplicates are counted
    without being materialised. `audited_recall` is never below the target, because the fallback is an exact search.

    A vector that is null or zero, or has a null or non-finite element, has no edges. Neither does a row with
    a null id, which is kept and has no component. Shorter vectors are treated as zero-padded.
    Duplicate rows count as one vector and get the same result. Empty input returns no rows.
    """
    vector = as_column(vector_column)
    is_valid = (
        as_column(id_column).isNotNull()
        & is_finite(vector)
        & exists(vector, lambda x: x != 0)
    )
    vectors_df = embeddings.select(
        as_column(id_column).cast("bigint").alias("id"),
        when(is_valid, vector).alias("vector"),
    )
    distinct_df = vectors_df.dropna().distinct()
    nodes = materialize(
        distinct_df.groupBy("vector").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    graph = build_threshold_graph(nodes, settings)

    node_mapping = LookupTable.of(
        nodes.where("copies > 1").withColumnRenamed("id", "node")
    ).join(vectors_df, "vector", "left")
    node_mapping = node_mapping.selectExpr(
        "id", "nvl(node, id) AS node", "nvl(copies, 1) AS copies"
    )
    edge_counts = graph.counts.join(node_mapping, "node", "left")
    return add_component_id(
        edge_counts, graph.components, "node", "component_id"
    ).select(
        col("id").alias(id_column),
        expr("copies - 1 + nvl(linked_vectors, 0) AS n_links"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
        lit(graph.recall).cast("double").alias("audited_recall"),
    )
