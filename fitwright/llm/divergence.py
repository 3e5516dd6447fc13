"""Measure how term distributions diverge between the sources of a corpus, and which terms are over-represented.

Within a language, each source has a smoothed probability (share) for every frequent term, in integer billionths.
Shares p and q contribute `floor((p - q)^2 / (p + q))`; the sum over all terms is the triangular discrimination
between two sources.

The source-by-term matrix is sparse, but smoothing makes every zero contribute. It is partitioned into bands of
sources and stripes of terms, and each tile (one stripe of two bands) is compared as quadtrees. Large sources and
frequent terms are sorted first so that zeros cluster into empty quadrants, whose contribution is computed without
scanning them. Task size does not grow with a source, a language or the vocabulary, and the texts are read once
and never shuffled.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import find_run_offsets
from fitwright.llm.batches import map_groups
from fitwright.llm.quadtree import Quadtree, compare_rows
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.term_counts import count_frequent_terms
from fitwright.operators.ordering import add_row_number

PROBABILITY_SCALE = 10**9
SOURCES_PER_BAND = 64
TERMS_PER_STRIPE = 4096

_GROUP_COLUMNS = ["lang", "source"]
_TILE_COLUMNS = (
    "is_second",
    "row",
    "share",
    "term",
    "lang_count",
    "lang",
    "source",
    "n_terms",
)
_PAIRS_SCHEMA = "lang string, source string, item string, n_terms bigint, blank_cost bigint, cost bigint, compared bigint"


@dataclass(frozen=True)
class DivergenceSettings:
    """Settings for `source_divergence`.

    `min_documents` is a term's minimum document frequency within a language, `smoothing` is added to every
    count, and `top_terms` is the number of terms reported per source.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10

    def share(self, count: str, total: str) -> str:
        """Build SQL for the smoothed share (at least 1), using slower decimals only where bigint would overflow."""
        smoothed = f"bigint({count} + {self.smoothing})"
        scale = f"* {PROBABILITY_SCALE} DIV greatest({total} + {self.smoothing} * n_terms, 1)"
        return f"1 + if({smoothed} < {2**63 // PROBABILITY_SCALE}, {smoothed} {scale}, {smoothed}::decimal(20) {scale})"


def source_divergence(
    docs: DataFrame,
    settings: DivergenceSettings = DivergenceSettings(),
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return two rankings per `lang` and `source`, as rows of `part`, `item`, `value` and `rank`.

    Part `pair` lists the divergence from every other source in the language. Part `term` lists the terms most
    over-represented in the source relative to the whole language. Ranks start at 1 in descending order of value,
    with ties broken by item in UTF-8 order. All arithmetic is exact. See `term_counts` for the definition of a term.

    A null text, language or source is treated as an empty string, and texts are never truncated. A source with no
    frequent terms is still compared; if a language has none, all its divergences are 0. Duplicate rows are
    counted each time, other columns are ignored, and empty input returns no rows.
    """
    input_columns = (
        as_column(name).cast("string")
        for name in (language_column, source_column, text_column)
    )
    term_counts = materialize(
        count_frequent_terms(
            docs.select(*input_columns).toDF(*_GROUP_COLUMNS, "text").fillna(""),
            settings.min_documents,
        )
    )
    group_index = _build_group_index(term_counts)
    shares = group_index.join(term_counts, _GROUP_COLUMNS).withColumn(
        "share", expr(settings.share("count", "total"))
    )

    term_scores = (
        shares.withColumn("usual", expr(settings.share("lang_count", "lang_total")))
        .where("term IS NOT NULL AND share > usual")
        .selectExpr(
            *_GROUP_COLUMNS,
            "term AS item",
            "(share - usual) * (share - usual) DIV (share + usual) AS value",
        )
    )
    return _rank_within_source(_compute_pairwise_divergence(shares), "pair").union(
        _rank_within_source(term_scores, "term").where(
            col("rank") <= settings.top_terms
        )
    )


def _build_group_index(term_counts: DataFrame) -> LookupTable:
    """Build a lookup of each group's `total`, its `position` by descending total, and its language's totals."""
    aggregations = (
        "sum(count) AS lang_total",
        "count_if(is_first) AS n_terms",
        "count_if(term IS NULL) AS n_sources",
    )
    language_totals = LookupTable.of(
        term_counts.groupBy("lang").agg(*map(expr, aggregations))
    )
    group_totals = (
        term_counts.groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("count").alias("total"))
        .withColumn("falling", -col("total"))
    )
    ranked_df = add_row_number(
        materialize(group_totals), ["falling", "source"], by=["lang"]
    ).drop("falling")
    return LookupTable.of(language_totals.join(ranked_df, "lang"))


def _compute_pairwise_divergence(shares: DataFrame) -> DataFrame:
    """Compute the divergence of each pair of sources by partitioning the matrix into tiles.

    Each group's null-term row holds its smoothed share for a zero count, so it is replicated to every stripe.
    """
    n_stripes_sql = f"greatest(ceil(n_terms / {TERMS_PER_STRIPE}), 1)"
    n_bands_sql = f"ceil(n_sources / {SOURCES_PER_BAND})"
    stripe_ids_sql = f"if(term IS NULL, sequence(0L, {n_stripes_sql} - 1), array(pmod(xxhash64(term), {n_stripes_sql})))"
    tiled_df = (
        shares.selectExpr(
            "*",
            f"(position - 1) DIV {SOURCES_PER_BAND} AS band",
            f"explode({stripe_ids_sql}) AS stripe",
        )
        .selectExpr("*", f"explode(sequence(0L, {n_bands_sql} - 1)) AS met")
        .selectExpr(
            "xxhash64(lang, stripe, least(band, met), greatest(band, met)) AS tile",
            "band > met AS is_second",
            f"(position - 1) % {SOURCES_PER_BAND} AS row",
            "share",
            "term",
            "lang_count",
            *(
                f"if(term IS NULL, {name}, NULL) AS {name}"
                for name in (*_GROUP_COLUMNS, "n_terms")
            ),
        )
    )
    n_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_sums = map_groups(tiled_df, _compare_tiles, _PAIRS_SCHEMA, n_partitions)
    divergence = expr("sum(cost) + (n_terms - sum(compared)) * blank_cost AS value")
    unique_pairs = partial_sums.groupBy(
        *_GROUP_COLUMNS, "item", "n_terms", "blank_cost"
    ).agg(divergence)
    return unique_pairs.selectExpr(
        "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
    )


def _compare_tiles(tiles: pa.Array, *columns: pa.Array) -> list:
    batch = pa.record_batch(list(columns), names=_TILE_COLUMNS)
    tile_results = [
        _compare_tile(batch[start:end])
        for start, end in pairwise(find_run_offsets(tiles.to_numpy()))
    ]
    return [pa.concat_arrays(column) for column in zip(*tile_results)]


def _compare_tile(tile: pa.RecordBatch) -> list[pa.Array]:
    """Compare each pair of sources once, across the tile's two bands or within its only band."""
    groups = tile.filter(tile["term"].is_null()).sort_by(
        [("is_second", "ascending"), ("row", "ascending")]
    )
    cells = tile.filter(tile["term"].is_valid()).sort_by([("lang_count", "descending")])
    terms = cells["term"].dictionary_encode()
    coo_matrix = np.stack(
        [cells["row"].to_numpy(), terms.indices.to_numpy(), cells["share"].to_numpy()]
    )
    cell_bands, group_bands = (
        batch["is_second"].to_numpy(zero_copy_only=False) for batch in (cells, groups)
    )
    default_shares = groups["share"].to_numpy()
    side_length = max(len(terms.dictionary), len(groups))
    trees = [
        Quadtree.of(
            *coo_matrix[:, cell_bands == band],
            default_shares[group_bands == band],
            side_length,
        )
        for band in np.unique(group_bands)
    ]

    costs, n_compared = compare_rows(trees[0], trees[-1], _divergence_term)
    left_idx, right_idx = np.indices(costs.shape)
    right_idx += len(groups) - len(trees[-1].blanks)
    pair_mask = left_idx < right_idx
    left_idx = left_idx[pair_mask]
    right_idx = right_idx[pair_mask]
    metrics = map(
        pa.array,
        (
            _divergence_term(default_shares[left_idx], default_shares[right_idx]),
            costs[pair_mask],
            n_compared[pair_mask],
        ),
    )
    left_groups = groups.take(left_idx)
    right_groups = groups.take(right_idx)
    return [
        left_groups["lang"],
        left_groups["source"],
        right_groups["source"],
        left_groups["n_terms"],
        *metrics,
    ]


def _divergence_term(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first - second) ** 2 // (first + second)


def _rank_within_source(values: DataFrame, part: str) -> DataFrame:
    """Rank each source's items by descending value.

    Spark applies a limit on this rank in each task before the shuffle, so large sources do not cause skew.
    """
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return values.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
