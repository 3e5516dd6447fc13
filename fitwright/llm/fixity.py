"""Fixity audits of WARC replicas using Merkle trees.

Each leaf hashes one record's offset and bytes. An extra tail leaf per file hashes everything after the last
record, or the whole file if it is not in the index. Inner nodes hash ordered offset ranges up to one node per
file, which includes the file name, and then groups of files up to one root per replica. Equal roots prove that
the replicas have the same files with the same bytes. Otherwise only the differing branches are traversed. Each
site can hash its own replica, so the data exchanged grows only with the amount of corruption.
"""

import hashlib
import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from fitwright.llm.batches import BATCH_BYTES, map_groups
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.warc import list_files, resolve_filesystem
from fitwright.sources.files import get_qualified_uri
from fitwright.sources.parameters import load_parameters, save_parameters
from fitwright.sources.tables import small_table

# File split size. Records that start within the same split are read by the same task.
STRETCH_BYTES = 32 * 2**20

_LEAF, _INNER = b"\x00", b"\x01"
_NODE_KEY_COLUMNS = ["file", "position"]
_PARENT_KEY_COLUMNS = ["parent_file", "parent_position"]
_PROBLEMS_SCHEMA = (
    "file string, ordinal bigint, offset bigint, length bigint, problem string"
)


@dataclass(frozen=True)
class TreeShape:
    """The fan-out of a tree, and the levels of its per-file nodes and its root."""

    fan_out: int
    file_level: int
    root_level: int

    @classmethod
    def of(cls, n_files: int, max_leaves: int, fan_out: int) -> Self:
        """Return the shallowest shape that fits `n_files` files with up to `max_leaves` leaves each."""
        levels_in_file, levels_above_file = (
            next(n for n in range(1, 64) if fan_out**n >= count)
            for count in (max_leaves, n_files)
        )
        return cls(fan_out, levels_in_file, levels_in_file + levels_above_file)

    def parent(self, level: int) -> list[Column]:
        """Return a node's parent key columns. Nodes above the file level have no file name and bucket files by hash."""
        file = col("file")
        position = expr(f"position DIV {self.fan_out}")
        if level == self.file_level:
            file = lit("")
            position = pmod(
                xxhash64("file"), self.fan_out ** (self.root_level - level - 1)
            )
        return [file.alias("parent_file"), position.alias("parent_position")]


@dataclass(frozen=True)
class MerkleTree:
    """The Merkle tree of one replica, with one materialised DataFrame per level, leaves first."""

    shape: TreeShape
    levels: list[DataFrame]

    @classmethod
    def of(cls, index: DataFrame, replica_dir: str, fan_out: int = 32) -> Self:
        """Build the tree for `replica_dir` from an index of `file`, `ordinal`, `offset` and `length`.

        Missing and truncated files are hashed as found, and files not in the index are hashed in full. Index
        rows with a null in those columns are ignored, and duplicates count once. Records of any length are
        read in chunks. Raises FileNotFoundError if the directory does not exist.
        """
        uri = get_qualified_uri(index.sparkSession, replica_dir)
        files_df = small_table(index.sparkSession, zip(list_files(uri)), "file string")
        records = index.selectExpr(
            "file", "ordinal AS position", "offset AS start", "offset + length AS end"
        ).dropna()
        ends = records.selectExpr("file", "position + 1 AS position", "end").union(
            files_df.selectExpr("*", "0L", "0L")
        )
        tails = materialize(
            ends.groupBy("file").agg(F.max("position").alias("position"), F.max("end"))
        )
        # Derive the shape from the index alone so that it is the same for all replicas.
        shape = TreeShape.of(
            *tails.selectExpr(
                "count_if(position > 0)", "nvl(max(position), 0) + 1"
            ).first(),
            fan_out,
        )

        ranges = records.union(tails.withColumn("end", lit(None)))
        splits_df = ranges.select(
            xxhash64("file", expr(f"start DIV {STRETCH_BYTES}")).alias("stretch"), "*"
        )
        schema = "file string, position bigint, start bigint, end bigint, found bigint, digest string"
        n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        levels = [
            materialize(
                map_groups(splits_df, partial(_hash_leaves, uri), schema, n_partitions)
            )
        ]

        child_digests = array_join(
            sort_array(collect_list(F.struct(*_NODE_KEY_COLUMNS, "digest"))).digest, ""
        )
        hash_input = concat_ws(
            ":", col("parent_file"), F.min("start"), F.max("end"), child_digests
        )
        digest = sha2(concat(lit(_INNER), hash_input.cast("binary")), 256)
        for level in range(shape.root_level):
            parents = (
                levels[-1]
                .select("*", *shape.parent(level))
                .groupBy(_PARENT_KEY_COLUMNS)
            )
            nodes = parents.agg(F.min("start"), F.max("end"), digest)
            levels.append(
                materialize(nodes.toDF(*_NODE_KEY_COLUMNS, "start", "end", "digest"))
            )
        return cls(shape, levels)

    def root(self) -> str | None:
        """Return the root digest, or None if there are no records or files."""
        return next((node.digest for node in self.levels[-1].collect()), None)

    def differences(self, replica: Self) -> DataFrame:
        """Diff a replica against this trusted tree, returning `file`, `ordinal`, `offset`, `length` and `problem`.

        A record is `missing` (its file is absent), `truncated` or `altered`. Bytes after a file's last record
        are reported as `appended`, with the next ordinal. A file not in the index counts as one record, and
        is `unexpected` if only the replica has it. Both trees must be built from the same index.
        """
        if replica.shape != self.shape:
            raise ValueError("Trees of different shapes cannot be compared.")
        diff_df = _differing(self.levels[-1], replica.levels[-1])
        for level in reversed(range(self.shape.root_level)):
            if not (
                mismatched_keys := LookupTable.of(diff_df.select(_NODE_KEY_COLUMNS))
            ):
                return small_table(diff_df.sparkSession, [], _PROBLEMS_SCHEMA)
            diff_df = _differing(
                self._children(level, mismatched_keys),
                replica._children(level, mismatched_keys),
            )
        problem_sql = """CASE WHEN ours.found IS NULL THEN 'unexpected' WHEN theirs.found IS NULL THEN 'missing'
                          WHEN ours.end IS NULL AND ours.found = 0 THEN 'appended'
                          WHEN theirs.found < ours.found THEN 'truncated' ELSE 'altered' END AS problem"""
        # Skip the empty tail of a missing file unless it is the file's only leaf.
        length_sql = "coalesce(ours.end - ours.start, nullif(ours.found, 0), theirs.found, if(position = 0, 0, NULL))"
        location_exprs = (
            "position AS ordinal",
            "nvl(ours.start, 0) AS offset",
            f"{length_sql} AS length",
        )
        return diff_df.selectExpr("file", *location_exprs, problem_sql).where(
            "length IS NOT NULL"
        )

    def _children(self, level: int, parents: LookupTable) -> DataFrame:
        nodes = self.levels[level].select("*", *self.shape.parent(level))
        return parents.named(*_PARENT_KEY_COLUMNS).join(
            nodes, _PARENT_KEY_COLUMNS, "semi", hot_keys=False
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tree to a new directory as the baseline for later audits."""
        save_parameters(spark, f"{path}/shape", asdict(self.shape))
        for level, nodes in enumerate(self.levels):
            nodes.write.parquet(f"{path}/level_{level}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a tree written by `save`."""
        shape = TreeShape(**load_parameters(spark, f"{path}/shape"))
        return cls(
            shape,
            [
                spark.read.parquet(f"{path}/level_{level}")
                for level in range(shape.root_level + 1)
            ],
        )


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Join nodes by key as structs `ours` and `theirs`, keeping rows where the digests differ or one is missing."""
    ours, theirs = (
        nodes.select(*_NODE_KEY_COLUMNS, F.struct("*")) for nodes in (ours, theirs)
    )
    pairs = ours.toDF(*_NODE_KEY_COLUMNS, "ours").join(
        theirs.toDF(*_NODE_KEY_COLUMNS, "theirs").hint("merge"),
        _NODE_KEY_COLUMNS,
        "full",
    )
    return pairs.where("ours.digest IS DISTINCT FROM theirs.digest")


def _hash_leaves(uri: str, stretches: pa.Array, *columns: pa.Array) -> list:
    filesystem, path = resolve_filesystem(uri)
    ranges = sorted(
        set(zip(*(column.to_pylist() for column in columns))), key=lambda row: row[:2]
    )
    ranges_by_file = groupby(ranges, lambda row: row[0])
    return list(
        zip(
            *(
                leaf
                for name, file_ranges in ranges_by_file
                for leaf in _hash_file(filesystem, f"{path}/{name}", file_ranges)
            )
        )
    )


def _hash_file(
    filesystem: FileSystem, path: str, ranges: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each range with the number of bytes read and their digest. A range with no end reads to end of file."""
    try:
        file = filesystem.open_input_file(path)
    except FileNotFoundError:
        yield from ((*row, None, hashlib.sha256(_LEAF).hexdigest()) for row in ranges)
        return
    with file:
        size = file.size()
        for name, position, start, end in ranges:
            stop = min(size, math.inf if end is None else end)
            digest = hashlib.sha256(_LEAF + struct.pack(">q", start))
            for offset in range(start, stop, BATCH_BYTES):
                digest.update(file.read_at(min(BATCH_BYTES, stop - offset), offset))
            yield name, position, start, end, max(stop - start, 0), digest.hexdigest()
