"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models share the same order, smoothing and vocabulary, so their
per-token losses can be subtracted. Both use exact counts over all of their documents.

The vocabulary and the n-gram counts grow with the corpus and are never collected or broadcast. The corpus is
stored as chunks, which make two rounds of requests to hash-partitioned shards. First each chunk sends its distinct
words with their counts and receives their vocabulary ids. Then it sends its distinct n-grams of these ids, receives
their global counts, and scores its own tokens. A chunk sends each word or n-gram once, however frequent it is, and
with very many chunks the requests are pre-aggregated in pools. Keys are composites of several integers, so ids may
be of any size.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    from_lists,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from fitwright.llm.batches import BatchFunction, map_batches, map_groups
from fitwright.llm.packing import pack, pack_ascending, unpack, unpack_ascending
from fitwright.llm.stored import materialize
from fitwright.llm.words import TokenizedTexts

TOKENS_PER_SHARD = 2**20
CHUNKS_PER_POOL = 2**16

# Id 0 is reserved for padding, so keys of n-grams with different lengths cannot collide.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
# A word's key is its hash split into high and low parts. The low part packs into four bytes.
_LOW_HASH_MODULUS = np.uint64(2**28)

_TOKENIZED_SCHEMA = "ids array<bigint>, in_target array<boolean>, tokens binary"
_CHUNK_SCHEMA = f"{_TOKENIZED_SCHEMA}, words array<bigint>, times binary, target bigint, background bigint"
_REQUEST_SCHEMA = "shard bigint, chunk bigint, heads binary, tails binary"
_LOSSES_SCHEMA = (
    "id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary has no size limit and contains every word that occurs at least `min_count` times across
    all documents. All other words map to a single unknown token.
    The probability of word w after history h is `(count(h w) + prior * p) / (count(h) + prior)`, where p is
    the probability under the next lower order. Unigrams use add-one smoothing.

    `fold_case` lower-cases A-Z. `leave_out` enables leave-one-out scoring, which excludes a token's own occurrence
    so that neither model favours text it has merely memorised. `marks` enables the end-of-text and unknown
    tokens; it can only be disabled for a unigram model with a `min_count` of 1.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 500.0
    fold_case: bool = True
    leave_out: bool = True
    marks: bool = True

    def __post_init__(self) -> None:
        if not (
            1 <= self.order <= 3
            and self.prior > 0
            and (self.marks or self.order == self.min_count == 1)
        ):
            raise ValueError(f"Not a usable model: {self}")


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    settings: NgramSettings = NgramSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens`, `target_loss`, `background_loss` and the loss difference as `score`.

    The target model is trained on the rows where `in_target` is true, and the background model on all rows.
    Losses are in bits per token, so the documents most similar to the target have the lowest scores.

    Tokens are the words plus the end-of-text token. Texts are never truncated, and a null text or one with no
    words has no tokens and null scores. Duplicate rows are each counted and get the same score. Ids are passed
    through, including nulls. With no target rows, the target model is uniform over all tokens. An empty input
    returns no rows.
    """
    target_flag = coalesce(in_target, lit(False))
    input_df = docs.select(
        as_column(id_column).cast("bigint"), target_flag, as_column(text_column)
    ).toDF("id", "target", "text")
    tokenized_df = map_batches(
        input_df, partial(_tokenize_chunk, settings), _CHUNK_SCHEMA
    )
    tokenized_df = materialize(
        tokenized_df.select(monotonically_increasing_id().alias("chunk"), "*")
    )
    sizes = tokenized_df.selectExpr(
        "count(*) AS chunks",
        "sum(size(words)) AS words",
        "sum(target) AS target",
        "sum(background) AS background",
    ).first()
    n_word_shards, n_ngram_shards = (
        math.ceil((size or 1) / TOKENS_PER_SHARD)
        for size in (sizes.words, sizes.background)
    )
    encoded_df, vocabulary_size = _encode(
        tokenized_df, sizes.chunks, n_word_shards, settings.min_count
    )

    build_requests = partial(_build_ngram_requests, settings, n_ngram_shards)
    schema = f"{_REQUEST_SCHEMA}, target binary, background binary"
    requests_df = map_batches(
        encoded_df.select("chunk", "in_target", "tokens"), build_requests, schema
    )
    responses_df = materialize(
        _resolve_requests(requests_df, sizes.chunks, _sum_shard_counts)
    )
    scorer = _ChunkScorer(
        settings,
        n_ngram_shards,
        vocabulary_size + settings.marks * (_FIRST_WORD - 1),
        sizes.asDict(),
    )
    cogrouped = encoded_df.groupBy("chunk").cogroup(responses_df.groupBy("chunk"))
    losses_df = cogrouped.applyInArrow(
        lambda chunk, responses: scorer.losses(chunk, responses), _LOSSES_SCHEMA
    )
    return losses_df.withColumn(
        "score", expr("target_loss - background_loss")
    ).withColumnRenamed("id", id_column)


def _tokenize_chunk(
    settings: NgramSettings, ids: pa.Array, in_target: pa.Array, texts: pa.Array
) -> tuple:
    """Tokenise a batch into one chunk with local word ids, most frequent first. A boundary token follows each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts) if settings.fold_case else texts)
    hashes, inverse, word_counts = np.unique(
        words.hashes().view(np.int64), return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-word_counts, kind="stable")
    tokens = np.insert(
        _FIRST_WORD + np.argsort(frequency_order)[inverse], words.bounds[1:], _BOUNDARY
    )
    lengths = words.counts + settings.marks * (words.counts > 0)
    token_totals = [lengths @ in_target.to_numpy(zero_copy_only=False)], [lengths.sum()]
    local_vocabulary = to_list_array(
        hashes[frequency_order], [len(hashes)]
    ), _pack_single_row(word_counts[frequency_order])
    return (
        to_list_array(ids, [len(ids)]),
        to_list_array(in_target, [len(ids)]),
        _pack_single_row(tokens),
        *local_vocabulary,
        *token_totals,
    )


def _pack_single_row(values: np.ndarray) -> pa.Array:
    return pack(values, lengths_to_offsets([len(values)])).cast(pa.binary())


def _encode(
    split: DataFrame, chunks: int, shards: int, min_count: int
) -> tuple[DataFrame, int]:
    """Map chunk-local token ids to global vocabulary ids. Return the materialised chunks and the vocabulary size."""

    def get_max_word_ranks(shard_ids: pa.Array, packed_ids: pa.Array) -> tuple:
        ids, offsets = unpack(packed_ids)
        return (
            shard_ids,
            (np.maximum.reduceat(ids, offsets[:-1]) - _FIRST_WORD) // shards + 1,
        )

    def remap_token_ids(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        ids, _ = unpack(responses.sort_by("shard")["word_ids"].combine_chunks())
        local_to_global = np.append(
            np.arange(_FIRST_WORD),
            ids[_build_word_keys(shards, chunk["words"].combine_chunks()).places],
        )
        tokens, _ = unpack(chunk["tokens"].combine_chunks())
        return chunk.select(["chunk", "ids", "in_target"]).append_column(
            "tokens", _pack_single_row(local_to_global[tokens])
        )

    build_requests = partial(_build_word_requests, shards)
    requests_df = map_batches(
        split.select("chunk", "words", "times"),
        build_requests,
        f"{_REQUEST_SCHEMA}, times binary",
    )
    word_ids_df = _resolve_requests(
        requests_df, chunks, partial(_assign_word_ids, shards, min_count)
    )
    responses_df = materialize(word_ids_df.withColumnRenamed("times", "word_ids"))
    max_ranks_df = map_batches(
        responses_df.drop("chunk"), get_max_word_ranks, "shard bigint, words bigint"
    )
    vocabulary_size = (
        max_ranks_df.groupBy("shard")
        .agg(F.max("words").alias("words"))
        .agg(F.sum("words"))
        .first()[0]
    )
    cogrouped = (
        split.drop("times").groupBy("chunk").cogroup(responses_df.groupBy("chunk"))
    )
    return (
        materialize(
            cogrouped.applyInArrow(
                remap_token_ids, f"chunk bigint, {_TOKENIZED_SCHEMA}"
            )
        ),
        vocabulary_size or 0,
    )


class _ShardedKeys:
    """A chunk's distinct keys, one per matrix column, sorted by shard and first integer. Key `k` is at `places[k]`."""

    def __init__(self, shards: int, keys: np.ndarray):
        hashes = reduce(chain_hashes, keys.view(np.uint64), np.uint64(0))
        shard_ids = (hashes % np.uint64(shards)).astype(np.min_scalar_type(shards))
        self.order = np.lexsort((keys[0], shard_ids))
        self.places = np.empty_like(self.order)
        self.places[self.order] = np.arange(len(shard_ids))
        self.keys, self.shards = keys[:, self.order], shard_ids[self.order]

    def requests(self, chunk_id: pa.Scalar, *counts: np.ndarray) -> list:
        """Build one request row per shard with its keys and their counts. `counts` must be in sorted key order."""
        offsets = find_run_offsets(self.shards)
        routing_columns = pa.array(self.shards[offsets[:-1]]), pa.repeat(
            chunk_id, len(offsets) - 1
        )
        return [
            *routing_columns,
            *_pack_keys(self.keys, offsets),
            *(pack(values, offsets) for values in counts),
        ]


def _build_word_keys(shards: int, words: pa.Array) -> _ShardedKeys:
    hashes, _ = from_lists(words)
    return _ShardedKeys(
        shards,
        np.stack(np.divmod(hashes.view(np.uint64), _LOW_HASH_MODULUS)).view(np.int64),
    )


class _ChunkNgrams:
    """A chunk's distinct n-grams, sorted by shard and key. `at[n, t]` indexes the (n + 1)-gram ending at token `t`."""

    def __init__(
        self,
        settings: NgramSettings,
        shards: int,
        in_target: pa.Array,
        packed_tokens: pa.Array,
    ):
        (tokens, _), order = unpack(packed_tokens), settings.order
        lengths = np.diff(np.flatnonzero(tokens == _BOUNDARY), prepend=-1)
        tokens = tokens[
            np.repeat(lengths > 1, lengths) if settings.marks else tokens != _BOUNDARY
        ]
        self.lengths = np.where(lengths > 1, lengths - 1 + settings.marks, 0)
        self.firsts = lengths_to_offsets(self.lengths)[:-1][lengths > 1]
        self.in_target = np.repeat(
            in_target.flatten().to_numpy(zero_copy_only=False), self.lengths
        )

        words, word_indices = np.unique(tokens, return_inverse=True)
        ngrams = [np.pad(words[np.newaxis], [(0, order - 1), (0, 0)])]
        ngram_indices = [word_indices]
        for lag in range(1, order):
            word_indices = np.roll(word_indices, 1)
            word_indices[self.firsts] = np.searchsorted(words, _BOUNDARY)
            pairs, inverse = np.unique(
                ngram_indices[-1] * len(words) + word_indices, return_inverse=True
            )
            extended_ngrams = ngrams[-1].take(pairs // len(words), axis=1)
            extended_ngrams[lag] = words[pairs % len(words)]
            ngrams.append(extended_ngrams)
            ngram_indices.append(inverse)
        offsets = lengths_to_offsets([keys.shape[1] for keys in ngrams])
        self.keys = _ShardedKeys(shards, np.hstack(ngrams))
        self.count = offsets[-1]
        self.at = self.keys.places[np.stack(ngram_indices) + offsets[:-1, np.newaxis]]


def _build_word_requests(
    shards: int, chunks: pa.Array, words: pa.Array, times: pa.Array
) -> list:
    requests = []
    for i, chunk_id in enumerate(chunks):
        keys = _build_word_keys(shards, words.slice(i, 1))
        requests.append(
            keys.requests(chunk_id, unpack(times.slice(i, 1))[0][keys.order])
        )
    return [pa.concat_arrays(column) for column in zip(*requests)]


def _build_ngram_requests(
    settings: NgramSettings,
    shards: int,
    chunks: pa.Array,
    in_target: pa.Array,
    tokens: pa.Array,
) -> list:
    requests = []
    for i, chunk_id in enumerate(chunks):
        ngrams = _ChunkNgrams(
            settings, shards, in_target.slice(i, 1), tokens.slice(i, 1)
        )
        counts = (
            np.bincount(indices.ravel(), minlength=ngrams.count)
            for indices in (ngrams.at[:, ngrams.in_target], ngrams.at)
        )
        requests.append(ngrams.keys.requests(chunk_id, *counts))
    return [pa.concat_arrays(column) for column in zip(*requests)]


def _resolve_requests(
    requests_df: DataFrame, chunks: int, handler: BatchFunction
) -> DataFrame:
    """Apply `handler` per shard to get a response for each count column. Pool requests to bound a shard's fan-in."""
    counts_schema = ", ".join(
        f"{name} binary"
        for name in requests_df.drop("shard", "chunk", "heads", "tails").columns
    )
    schema = f"chunk bigint, shard bigint, {counts_schema}"
    n_pools = math.ceil(chunks / CHUNKS_PER_POOL)
    if n_pools <= 1:
        return map_groups(requests_df, handler, schema)
    pooled_df = materialize(
        requests_df.selectExpr(
            f"shard * {n_pools} + pmod(xxhash64(chunk), {n_pools}) AS pool", "*"
        )
    )
    merged_df = map_groups(
        pooled_df.drop("shard", "chunk"),
        partial(_merge_pool_requests, n_pools),
        f"{_REQUEST_SCHEMA}, {counts_schema}",
    )
    responses_df = _resolve_requests(merged_df, n_pools, handler).selectExpr(
        f"shard * {n_pools} + chunk AS pool", "* EXCEPT (chunk, shard)"
    )
    return map_groups(
        pooled_df.unionByName(responses_df, allowMissingColumns=True),
        _split_pool_response,
        schema,
    )


def _deduplicate_keys(
    groups: pa.Array, heads: pa.Array, tails: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, key) pairs, each requested key's index into them, and the request offsets."""
    head_values, offsets = unpack_ascending(heads)
    tail_values = unpack(tails)[0].reshape(len(head_values), -1).T
    pairs = np.stack(
        [np.repeat(groups.to_numpy(), np.diff(offsets)), head_values, *tail_values]
    )
    order = np.lexsort(pairs[::-1])
    inverse = np.empty_like(head_values)
    run_offsets = find_run_offsets(*pairs.take(order, axis=1))
    inverse[order] = lengths_to_segment_ids(np.diff(run_offsets))
    return pairs[:, order[run_offsets[:-1]]], inverse, offsets


def _merge_pool_requests(
    n_pools: int, pools: pa.Array, heads: pa.Array, tails: pa.Array, *counts: pa.Array
) -> tuple:
    """Merge a pool's requests to a shard into one request, summing the counts per key."""
    pairs, inverse, _ = _deduplicate_keys(pools, heads, tails)
    offsets = find_run_offsets(pairs[0])
    sums = (pack(_sums(inverse, column), offsets) for column in counts)
    return (
        *np.divmod(pairs[0, offsets[:-1]], n_pools),
        *_pack_keys(pairs[1:], offsets),
        *sums,
    )


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Pack keys into heads (the first integer of each key, ascending) and tails (the remaining integers)."""
    return pack_ascending(keys[0], offsets), pack(
        keys[1:].T.ravel(), offsets * (len(keys) - 1)
    )


def _split_pool_response(
    pools: pa.Array,
    shards: pa.Array,
    chunks: pa.Array,
    heads: pa.Array,
    tails: pa.Array,
    *counts: pa.Array,
) -> tuple:
    """Fan out a pool's merged response, which is the row with null keys, to its original requests."""
    is_request = heads.is_valid()
    _, inverse, offsets = _deduplicate_keys(
        pools.filter(is_request), heads.filter(is_request), tails.filter(is_request)
    )
    totals = (unpack(column.filter(heads.is_null()))[0] for column in counts)
    return (
        chunks.filter(is_request),
        shards.filter(is_request),
        *(pack(total[inverse], offsets) for total in totals),
    )


def _assign_word_ids(
    n_shards: int,
    min_count: int,
    shards: pa.Array,
    chunks: pa.Array,
    heads: pa.Array,
    tails: pa.Array,
    times: pa.Array,
) -> tuple:
    """Return word ids for the requests to complete shards. Frequent words get low ids, which pack into fewer bytes.

    Ids are interleaved across shards, so no shard needs to know the vocabulary size of the others.
    """
    (shard_ids, *_), inverse, offsets = _deduplicate_keys(shards, heads, tails)
    totals = _sums(inverse, times)
    ranks = np.empty_like(shard_ids)
    ranks[np.lexsort((-totals, shard_ids))] = concat_ranges(
        0, np.diff(find_run_offsets(shard_ids))
    )
    ids = np.where(
        totals >= min_count, _FIRST_WORD + ranks * n_shards + shard_ids, _UNKNOWN
    )
    return chunks, shards, pack(ids[inverse], offsets)


def _sum_shard_counts(
    shards: pa.Array,
    chunks: pa.Array,
    heads: pa.Array,
    tails: pa.Array,
    *counts: pa.Array,
) -> tuple:
    """Return counts summed over all chunks for the requests to complete shards, in request order."""
    _, inverse, offsets = _deduplicate_keys(shards, heads, tails)
    return (
        chunks,
        shards,
        *(pack(_sums(inverse, column)[inverse], offsets) for column in counts),
    )


def _sums(key_indices: np.ndarray, packed_counts: pa.Array) -> np.ndarray:
    return np.bincount(key_indices, unpack(packed_counts)[0]).astype(np.int64)


@dataclass(frozen=True)
class _ChunkScorer:
    """Scores chunks, given the vocabulary size and each model's total token count."""

    settings: NgramSettings
    shards: int
    symbols: int
    sizes: dict[str, int]

    def losses(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each document's mean per-token loss under both models."""
        ids, in_target, tokens = (
            chunk[name].combine_chunks() for name in ("ids", "in_target", "tokens")
        )
        ngrams = _ChunkNgrams(self.settings, self.shards, in_target, tokens)
        responses = responses.sort_by("shard")
        result = {"id": ids.flatten(), "n_tokens": ngrams.lengths}
        for model, in_training_set in (("target", ngrams.in_target), ("background", 1)):
            (totals, _), held_out = (
                unpack(responses[model].combine_chunks()),
                int(self.settings.leave_out) * in_training_set,
            )
            token_losses = -np.log2(
                self._probabilities(
                    ngrams, totals[ngrams.at] - held_out, self.sizes[model] - held_out
                )
            )
            total_bits = np.bincount(
                lengths_to_segment_ids(ngrams.lengths),
                token_losses,
                len(ngrams.lengths),
            )
            result[f"{model}_loss"] = pa.array(
                total_bits / np.maximum(ngrams.lengths, 1), mask=ngrams.lengths == 0
            )
        return pa.table(result)

    def _probabilities(
        self, ngrams: _ChunkNgrams, counts: np.ndarray, size: np.ndarray | int
    ) -> np.ndarray:
        probabilities = (counts[0] + 1) / (size + self.symbols)
        last_token_indices = np.cumsum(ngrams.lengths)[ngrams.lengths > 0] - 1
        for lower_order_counts, higher_order_counts in zip(counts, counts[1:]):
            # The history is the lower-order n-gram ending at the previous token. A text's first token
            # uses the end-of-text count instead, since texts have as many starts as ends.
            history_counts = np.roll(lower_order_counts, 1)
            history_counts[ngrams.firsts] = counts[0, last_token_indices]
            probabilities = (
                higher_order_counts + self.settings.prior * probabilities
            ) / (history_counts + self.settings.prior)
        return probabilities
