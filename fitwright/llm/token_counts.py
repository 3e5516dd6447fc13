"""Exact token counts that are updated incrementally after edits, without re-encoding whole documents.

`count_tokens` encodes each text once and keeps its segment tree in a column, which can be persisted with
the table. `apply_edits` then re-encodes only the edited regions, and can be called again as new edits arrive.
"""

import base64
import re
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from fitwright.functions.columns import as_column, quoted
from fitwright.llm.batches import add_columns
from fitwright.llm.environment import resolve_tokenizer_path
from fitwright.llm.segment_tree import Edit, SegmentTree, splice_edits
from fitwright.llm.stored import LookupTable

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols, whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_RUN = 1000
# A document's edits are collected into one row, so cap them per call to bound the row size.
MOST_EDITS = 2**20

# Characters with the Unicode White_Space property, which is what \s matches in the pattern above.
_WHITE_SPACE = re.compile(
    r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"
)
_WHOLE_TEXT_PATTERN = r"[\s\S]+"
_TOKEN_COUNTS_SCHEMA = (
    "token_tree struct<chars: array<int>, tokens: array<int>>, n_tokens bigint"
)


class ByteBpe:
    """Byte-level BPE token counter, loaded from a file of base64-encoded tokens and their ranks.

    Special tokens are treated as ordinary text. The default file is `byte_bpe_50k.tiktoken` in `TOKENIZER_DIR`.
    The ranks are broadcast, so executors do not need a copy of the file.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None):
        lines = (
            resolve_tokenizer_path(path, "byte_bpe_50k.tiktoken")
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._encodings = {}

    def count(self, text: str) -> int:
        """Return the number of tokens in a text.

        The pattern backtracks over whitespace and would overflow the stack on a very long run. Such a run is a
        single pre-token, so it is encoded directly as one. Its last character belongs to the following text, if any.
        """
        total, start = 0, 0
        for run in _WHITE_SPACE.finditer(text) if len(text) > LONG_RUN else ():
            if len(run[0]) > LONG_RUN:
                total += self._count(PRE_TOKEN_PATTERN, text[start : run.start()])
                start = run.end() - (run.end() < len(text))
                total += self._count(_WHOLE_TEXT_PATTERN, text[run.start() : start])
        return total + self._count(PRE_TOKEN_PATTERN, text[start:])

    def _count(self, pattern: str, text: str) -> int:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "byte_bpe",
                pat_str=pattern,
                mergeable_ranks=self._ranks.value,
                special_tokens={},
            )
        return len(self._encodings[pattern].encode_ordinary(text))


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Add each text's total token count as `n_tokens`, and the `token_tree` that `apply_edits` requires.

    Null and empty texts have 0 tokens. Counts are exact for very long texts, even if millions of spaces, line
    breaks or letters form a single pre-token. Rows are counted independently, so duplicates, nulls in other
    columns and empty tables need no special handling.
    """

    def count_batch(texts: pa.Array) -> tuple:
        trees = [
            SegmentTree.of(text or "", tokenizer.count) for text in texts.to_pylist()
        ]
        return list(map(vars, trees)), [tree.total for tree in trees]

    return add_columns(
        docs, [as_column(text_column)], count_batch, _TOKEN_COUNTS_SCHEMA
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    tokenizer: ByteBpe,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply edits to the text, update `token_tree` and `n_tokens`, and add `n_edits` and `reencoded_chars`.

    `edits` has the id column, `start`, `end` and `replacement`. Positions are zero-based, end-exclusive character
    offsets into the original text, and are clamped to its bounds. Edits are applied in order of start, end and
    replacement. An edit that overlaps an earlier one starts where the earlier one ends.

    Edits are deduplicated, and those with a null id, start or end, or with no matching document, are ignored. A
    null replacement deletes the range. A null text is edited as an empty string, and stays null if it has no edits.
    Duplicate documents receive the same edits, and documents with a null id receive none. All edits to a document
    are applied in one pass, so even for a very long text they cost no more than a full recount. Raises ValueError
    if a document has more than `MOST_EDITS` distinct edits.
    """
    edit_exprs = (
        "bigint(start) AS start",
        "bigint(end) AS end",
        "coalesce(replacement, '') AS replacement",
    )
    valid_edits = edits.selectExpr(f"{quoted(id_column)} AS id", *edit_exprs).dropna()
    most_edited = (
        valid_edits.distinct().groupBy("id").count().orderBy(desc("count")).first()
    )
    if most_edited and most_edited["count"] > MOST_EDITS:
        raise ValueError(
            f"Document {most_edited.id} has over {MOST_EDITS} edits. Apply them in parts, from its end."
        )
    sorted_edits = expr(
        "sort_array(collect_set(struct(start, end, replacement))) AS edits"
    )
    edits_by_doc = LookupTable.of(valid_edits.groupBy("id").agg(sorted_edits))
    # Name the edits column after an output column, so it cannot collide with another and is overwritten in the result.
    joined = edits_by_doc.named(id_column, "n_edits").join(
        counted_docs.drop("n_edits"), id_column, "left", hot_keys=False
    )

    def update_batch(*columns: pa.Array) -> list:
        rows = zip(*(column.to_pylist() for column in columns))
        return list(
            zip(
                *(
                    _apply_document_edits(
                        text, SegmentTree(**tree), doc_edits or [], tokenizer
                    )
                    for text, tree, doc_edits in rows
                )
            )
        )

    schema = f"{quoted(text_column)} string, {_TOKEN_COUNTS_SCHEMA}, n_edits int, reencoded_chars bigint"
    return add_columns(
        joined,
        [as_column(text_column), col("token_tree"), col("n_edits")],
        update_batch,
        schema,
    )


def _apply_document_edits(
    text: str | None, tree: SegmentTree, raw_edits: list[dict], tokenizer: ByteBpe
) -> tuple:
    original, edits, last_end = text or "", [], 0
    for edit in raw_edits:
        start = min(max(edit["start"], last_end), len(original))
        last_end = min(max(edit["end"], start), len(original))
        edits.append(Edit(start, last_end, edit["replacement"]))
    reencoded_chars = tree.edit(original, edits, tokenizer.count)
    return (
        splice_edits(original, edits) if edits else text,
        vars(tree),
        tree.total,
        len(edits),
        reencoded_chars,
    )
