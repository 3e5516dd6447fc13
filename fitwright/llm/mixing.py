"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document gets one guaranteed copy and the remaining 0.4 is
sampled without replacement. Sampling is stratified by document length, with a fixed sample size per stratum.
This preserves each source's length distribution and stops a few long documents from pushing it off target.
Within a stratum, inclusion probabilities are proportional to length: documents are ranked by the ratio of
random odds to inclusion odds, and those with the lowest ratios are selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitwright.functions.columns import as_column
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.words import word_count
from fitwright.operators.ordering import add_row_number

LENGTH_CLASSES_PER_DOUBLING = 4

_STRATUM_COLUMNS = ["source", "length_class"]

# Folds over a source's strata from longest to shortest, carrying the rounding error (`owed`) into the next one.
# With length-proportional sampling, the expected word count of a sampled document is `squares / words`.
_QUOTAS_SQL = """
    aggregate(
        classes,
        named_struct('owed', 0D, 'quotas', CAST(array() AS array<bigint>)),
        (state, c) -> transform(
            array(greatest(0, least(c.docs, bigint(round((state.owed + rest * c.words) * c.words / c.squares))))),
            quota -> named_struct(
                'owed', state.owed + rest * c.words - if(quota = c.docs, c.words, quota * c.squares / c.words),
                'quotas', array_append(state.quotas, quota)
            )
        )[0]
    ).quotas"""


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return `source` and `weight`, assigning weights round-robin to the sources in code point order, nulls last."""
    sources = (
        docs.select(as_column(source_column).alias("source"))
        .distinct()
        .withColumn("last", isnull("source"))
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return add_row_number(sources, ["last", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its `copies` in the mix.

    A budget of `volume` times the total word count is split across sources by `weights`, a table of `source` and
    `weight` in which missing sources default to 0. Each target is capped at `max_epochs` times the source size,
    and the excess is redistributed by weight. The sample depends on the seed and the rows, not on their order
    or partitioning.

    A null source is treated like any other. A text that is null or has no words has size 0 and gets only its
    source's guaranteed copies. Very long texts are counted and sampled without truncation, and shorter strata
    compensate for the surplus or shortfall. Duplicate rows tie in the ranking and get the same result, and rows
    with a null id are sampled by their text. Empty input returns no rows.
    """
    text = as_column(text_column)
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), as_column(id_column), text), 12) + 0.5
    ) / 2**52
    sampling_columns = {
        "source": as_column(source_column),
        "size": word_count(text),
        "uniform": uniform,
    }
    rows = docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in sampling_columns.items()),
    )
    rows = rows.withColumn(
        "length_class", floor(LENGTH_CLASSES_PER_DOUBLING * log2("size"))
    )

    doc_stats = materialize(rows.drop("row"))
    agg_exprs = (
        count("*").alias("docs"),
        F.sum("size").alias("words"),
        F.sum(F.pow("size", 2)).alias("squares"),
    )
    strata = materialize(doc_stats.groupBy(*_STRATUM_COLUMNS).agg(*agg_exprs))
    source_targets = _compute_source_targets(strata, weights, volume, max_epochs)
    quotas = _compute_stratum_quotas(strata, source_targets)

    keyed_docs = quotas.join(doc_stats, _STRATUM_COLUMNS).withColumn(
        "cutoff", _pareto_sampling_key()
    )
    cutoff_rows = add_row_number(keyed_docs, ["cutoff"], by=_STRATUM_COLUMNS).where(
        "position = quota"
    )
    cutoffs = LookupTable.of(
        cutoff_rows.select(*_STRATUM_COLUMNS, "quota", "words", "cutoff")
    )

    is_sampled = coalesce(_pareto_sampling_key() <= col("cutoff"), lit(False))
    added_columns = {name: col(name) for name in ("size", "source_size", "target")}
    added_columns["copies"] = (col("certain") + is_sampled.cast("int")).cast("int")
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    )
    plan = cutoffs.join(source_targets.join(rows, "source"), _STRATUM_COLUMNS, "left")
    return plan.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in added_columns.items()),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, with all its columns, as often as `plan_mix` specifies. Requires `doc_id`, `text` and `source`."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    plan = plan_mix(packed, weights, volume, max_epochs, seed)
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> LookupTable:
    """Return each source's size and target, with target / size split into whole (`certain`) and fractional (`rest`) epochs."""
    source_sizes = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        LookupTable.of(source_weights.where("weight > 0"))
        .join(source_sizes, "source", "left")
        .fillna(0.0, ["weight"])
    )
    max_words = col("source_size") * float(max_epochs)

    # Water-filling: the words per unit of weight only increase as more sources hit their cap, so the loop converges.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * col("weight") >= max_words
        remaining_budget = F.sum(
            col("source_size") * volume - when(is_capped, max_words).otherwise(0)
        )
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            remaining_budget,
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped

    targets = sources.withColumn(
        "target", least(words_per_weight * col("weight"), max_words)
    )
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    return LookupTable.of(
        targets.drop("weight").withColumns(
            {"certain": floor(epochs), "rest": epochs % 1}
        )
    )


def _compute_stratum_quotas(
    strata: DataFrame, source_targets: LookupTable
) -> LookupTable:
    """Return the sample size (`quota`) and word count of each stratum with a positive quota."""
    sorted_strata = sort_array(
        collect_list(struct("length_class", "docs", "words", "squares")), asc=False
    )
    strata_by_source = source_targets.join(
        strata.where("words > 0").groupBy("source").agg(sorted_strata.alias("classes")),
        "source",
    )
    quotas = strata_by_source.selectExpr(
        "source", f"inline(arrays_zip(classes, {_QUOTAS_SQL})) AS (class, quota)"
    )
    return LookupTable.of(
        quotas.where("quota > 0").select(
            "source", "class.length_class", "quota", "class.words"
        )
    )


def _pareto_sampling_key() -> Column:
    """Return random odds divided by inclusion odds. Documents with inclusion probability >= 1 get a key <= 0 and rank first."""
    uniform = col("uniform")
    inclusion_prob = col("quota") * col("size") / col("words")
    return uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob
