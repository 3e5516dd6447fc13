"""Write and read WARC 1.1 files (ISO 28500). Each record is written as its own gzip member.

Tasks stream the files through Arrow's file systems, so a folder may be local, or on HDFS, S3 or GCS. As in
Spark, a path without a scheme resolves against the cluster's default file system.
Both writing and reading produce an index of record offsets, which is the input to a fixity audit.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, takewhile
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitwright.llm.arrays import lengths_to_offsets
from fitwright.llm.batches import BATCH_BYTES, Batches, Columns, map_partitions
from fitwright.llm.stored import materialize
from fitwright.sources.files import get_qualified_uri
from fitwright.sources.tables import small_table

SUFFIX, PLAIN_SUFFIX = ".warc.gz", ".warc"
INDEX_SCHEMA = (
    "file string, ordinal bigint, offset bigint, length bigint, page_id bigint"
)

_GZIP_WBITS = 31
_READ_BYTES = 2**16
_HEAD_BYTES = 256
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from `get_qualified_uri` to an Arrow file system and a path within it."""
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem, path.rstrip("/")


def list_files(uri: str) -> list[str]:
    """List the relative paths of all files under a folder. Raises FileNotFoundError if the folder does not exist."""
    filesystem, path = resolve_filesystem(uri)
    listing = filesystem.get_file_info(FileSelector(path, recursive=True))
    return sorted(
        file.path.removeprefix(f"{path}/") for file in listing if file.is_file
    )


def format_record(
    page_id: int | None, url: str | None, html: bytes | None, captured_at: datetime
) -> bytes:
    """Serialize a page as a `resource` record. Invalid URI characters, including line breaks, are percent-encoded."""
    body = html or b""
    digest = base64.b32encode(hashlib.sha256(body).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url and quote(url, _URL_SAFE_CHARS),
        "WARC-Block-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": None if html is None else "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, body, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields, keyed by lowercase name, and the content block. Raises ValueError if malformed."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields, length = _parse_header(header)
    if rest[length:] != _BLANK_LINE:
        raise ValueError("Not a whole WARC record.")
    return fields, rest[:length]


def _parse_header(header: bytes) -> tuple[dict[str, str], int]:
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0:
        raise ValueError("Not the head of a WARC record.")
    return fields, length


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 2**30,
    level: int = 1,
) -> DataFrame:
    """Write `page_id`, `url` and `html` to WARC files in a new folder, and return the materialized record index.

    Every row becomes a record, including duplicates. A null value omits its header field and is read back as
    null, and an empty table leaves the folder empty. Files roll over once they reach `file_bytes`. Each is
    written to a temporary path and renamed when complete, so a retried task simply overwrites its own files.
    """
    uri = get_qualified_uri(pages.sparkSession, folder)
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)
    if list_files(uri):
        raise FileExistsError(f"{folder} already holds files.")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        members = (
            (
                row[0],
                zlib.compress(format_record(*row, captured_at), level, _GZIP_WBITS),
            )
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}{SUFFIX}"
            )
            page_ids, lengths = _write_file(
                uri, name, chain([first_member], members), file_bytes
            )
            yield [name] * len(lengths), range(len(lengths)), lengths_to_offsets(
                lengths
            )[:-1], lengths, page_ids

    return materialize(
        map_partitions(
            pages.selectExpr("bigint(page_id)", "url", "binary(html)"),
            write_partition,
            INDEX_SCHEMA,
        )
    )


def _write_file(
    uri: str, name: str, members: Iterator[tuple[int, bytes]], file_bytes: int
) -> tuple[list, list]:
    """Write gzip members until the file reaches `file_bytes`, and return their page ids and lengths."""
    filesystem, path = resolve_filesystem(uri)
    temp_path = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}.open"
    page_ids = []
    lengths = []
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        for page_id, member in members:
            page_ids.append(page_id)
            lengths.append(stream.write(member))
            if stream.tell() >= file_bytes:
                break
    filesystem.move(temp_path, f"{path}/{name}")
    return page_ids, lengths


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `.warc.gz` and `.warc` files under a folder into the index columns, `warc_type`, `url` and `body`.

    Files of any size and origin are streamed, one per task. A corrupt record fails the job with its file name and
    offset. A folder without WARC files gives an empty result, and a missing folder raises FileNotFoundError.
    """
    return _scan_warc_files(
        spark, folder, f"{INDEX_SCHEMA}, warc_type string, url string, body binary"
    )


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized index of the records `read_warc` finds. Each is parsed, but its body is discarded."""
    return materialize(_scan_warc_files(spark, folder, INDEX_SCHEMA))


def _scan_warc_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    uri = get_qualified_uri(spark, folder)
    num_columns = len(StructType.fromDDL(schema))

    def read_partition(batches: Batches) -> Iterator[Columns]:
        filesystem, path = resolve_filesystem(uri)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with io.BufferedReader(
                filesystem.open_input_stream(f"{path}/{name}", compression=None),
                _READ_BYTES,
            ) as stream:
                for records in _batch_records(_iter_records(name, stream)):
                    yield list(zip(*records))[:num_columns]

    file_rows = [
        [name] for name in list_files(uri) if name.endswith((SUFFIX, PLAIN_SUFFIX))
    ]
    return map_partitions(
        small_table(spark, file_rows, "file string").repartition(
            max(len(file_rows), 1)
        ),
        read_partition,
        schema,
    )


def _batch_records(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Group records into batches of about `BATCH_BYTES`, measured by uncompressed size."""
    batch, size_bytes = [], 0
    for record in records:
        batch.append(record)
        size_bytes += _HEAD_BYTES + len(record[-1] or b"")
        if size_bytes >= BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _iter_records(name: str, stream: io.BufferedReader) -> Iterator[tuple]:
    ordinal, offset = 0, 0
    while stream.peek(1):
        try:
            record, length = (
                _read_gzip_member(stream)
                if name.endswith(SUFFIX)
                else _read_uncompressed_record(stream)
            )
            fields, block = parse_record(record)
            page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{name} is damaged in the record at byte {offset}."
            ) from error
        body = block if block or "content-type" in fields else None
        yield name, ordinal, offset, length, page_id, fields.get(
            "warc-type"
        ), fields.get("warc-target-uri"), body
        ordinal, offset = ordinal + 1, offset + length


def _read_gzip_member(stream: io.BufferedReader) -> tuple[bytes, int]:
    """Return the decompressed content of the next gzip member and its compressed length in bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    length = 0
    while not decompressor.eof:
        if not (buffered := stream.peek(1)):
            raise ValueError("The file ends inside a gzip member.")
        chunks.append(decompressor.decompress(buffered))
        length += len(stream.read(len(buffered) - len(decompressor.unused_data)))
    return b"".join(chunks), length


def _read_uncompressed_record(stream: io.BufferedReader) -> tuple[bytes, int]:
    """Return the next uncompressed record and its length, using the Content-Length header to find its end."""
    header = b"".join(takewhile(bytes.strip, stream)).removesuffix(b"\r\n")
    record = (
        header + _BLANK_LINE + stream.read(_parse_header(header)[1] + len(_BLANK_LINE))
    )
    return record, len(record)
