import gzip
import random
import shutil
from collections import Counter
from datetime import UTC, datetime

import pytest

from fitwright.llm import fixity
from fitwright.llm.fixity import MerkleTree
from fitwright.llm.queries import replica_audit
from fitwright.llm.warc import (
    format_record,
    index_warc,
    parse_record,
    read_warc,
    write_warc,
)
from fitwright.sources.tables import small_table
from tests.helpers import rows

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
PAGE_SCHEMA = "page_id bigint, url string, html string"


def write_test_archive(spark, directory, num_pages, file_bytes):
    pages_df = small_table(
        spark,
        [(n, f"http://example.org/{n}", f"<p>{n}</p>") for n in range(num_pages)],
        PAGE_SCHEMA,
    )
    return write_warc(pages_df.coalesce(1), str(directory), CAPTURED_AT, file_bytes)


def corrupt_byte(path, offset):
    """Flip one bit of the byte at the given offset to simulate file corruption."""
    data = bytearray(path.read_bytes())
    data[offset] ^= 1
    path.write_bytes(data)


def test_edge_case_pages_round_trip_and_index_points_to_gzip_members(spark, tmp_path):
    # The third page mimics a WARC record boundary.
    pages = [(1, "http://example.org/a?b=%20", "é🏠")] * 2 + [
        (2, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")
    ]
    pages += [
        (None, None, None),
        (3, "http://example.org/", ""),
        (4, "a\r\nb: é", "long " * 2_000_000),
    ]
    pages_df = small_table(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS file", "'x' AS offset"
    )
    index_df = write_warc(pages_df, tmp_path.as_uri(), CAPTURED_AT)
    records_df = read_warc(spark, str(tmp_path))
    assert rows(records_df.select(index_df.columns)) == rows(index_df)
    expected = [*pages[:-1], (4, "a%0D%0Ab:%20%C3%A9", pages[-1][2])]
    assert Counter(
        map(tuple, records_df.selectExpr("page_id", "url", "string(body)").collect())
    ) == Counter(expected)
    for name, _, offset, length, _ in rows(index_df):
        headers, _ = parse_record(
            gzip.decompress((tmp_path / name).read_bytes()[offset : offset + length])
        )
        assert (headers["warc-type"], headers["warc-date"]) == (
            "resource",
            "2024-05-06T07:08:09Z",
        )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path), CAPTURED_AT)


def test_reads_third_party_warc_and_raises_on_truncation(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org\r\nContent-Length: 2"
    member = gzip.compress(header + b"\r\n\r\nok\r\n\r\n")
    (tmp_path / "other.warc.gz").write_bytes(member * 2)
    actual = rows(read_warc(spark, str(tmp_path)).drop("file", "page_id"))
    assert actual == [
        (n, n * len(member), len(member), "response", "http://example.org", b"ok")
        for n in range(2)
    ]
    (tmp_path / "other.warc.gz").write_bytes(member + member[:-1])
    with pytest.raises(
        Exception, match=f"other.warc.gz is damaged in the record at byte {len(member)}"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_uncompressed_warc_recursively_and_raises_on_truncation(spark, tmp_path):
    bodies = [b"one\r\n\r\nWARC/1.1\r\n", b"", b"long " * 100_000]
    directory = tmp_path / "an archive é"
    records = [
        format_record(page_id, None, body, CAPTURED_AT)
        for page_id, body in enumerate(bodies)
    ]
    (directory / "2024").mkdir(parents=True)
    (directory / "2024/a.warc").write_bytes(b"".join(records))
    (directory / "notes.txt").write_text("no archive")
    actual = rows(
        read_warc(spark, str(directory)).select("file", "page_id", "length", "body")
    )
    assert actual == [
        ("2024/a.warc", page_id, len(records[page_id]), body)
        for page_id, body in enumerate(bodies)
    ]
    (directory / "2024/a.warc").write_bytes(records[0] + records[2][:-1])
    with pytest.raises(
        Exception, match=f"a.warc is damaged in the record at byte {len(records[0])}"
    ):
        index_warc(spark, str(directory))


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        MerkleTree.of(index_warc(spark, str(tmp_path)), str(tmp_path / "mistyped"))


def test_replica_audit_of_third_party_archive_matches_bytewise_comparison(
    spark, tmp_path
):
    rng, expected = random.Random(3), [(None, "new/extra.warc", 0, 0, 5, "unexpected")]
    files = {
        "new/extra.warc": (None, b"extra"),
        "same.cdx": (b"ab", b"ab"),
        "other.cdx": (b"ab", b"ac"),
    }
    files["lost.txt"] = b"", None
    expected += [
        (None, "other.cdx", 0, 0, 2, "altered"),
        (None, "lost.txt", 0, 0, 0, "missing"),
    ]
    for file_id in range(40):
        name, encode = rng.choice(
            [(f"{file_id}.warc", bytes), (f"{file_id}.warc.gz", gzip.compress)]
        )
        records = [
            encode(format_record(n, None, rng.randbytes(50), CAPTURED_AT))
            for n in range(rng.randrange(1, 50))
        ]
        original = b"".join(records)
        replica = bytearray(
            rng.choice(
                [
                    original,
                    original,
                    original + b"\r\n",
                    original[: rng.randrange(len(original))],
                ]
            )
        )
        for position in rng.sample(
            range(len(replica)), min(len(replica), rng.choice([0, 0, 1, 5]))
        ):
            replica[position] ^= 1 << rng.randrange(8)
        files[name], offset = (original, None if file_id % 13 == 0 else replica), 0
        for ordinal, record in enumerate(records):
            replica_record = replica[offset : offset + len(record)]
            status = (
                "intact"
                if replica_record == record
                else "truncated" if len(replica_record) < len(record) else "altered"
            )
            expected.append(
                (
                    ordinal,
                    name,
                    ordinal,
                    offset,
                    len(record),
                    "missing" if file_id % 13 == 0 else status,
                )
            )
            offset += len(record)
        if len(files[name][1] or b"") > offset:
            expected.append((None, name, len(records), offset, 2, "appended"))

    for name, versions in files.items():
        for location, content in zip(("primary", "mirror"), versions):
            (tmp_path / location / name).parent.mkdir(parents=True, exist_ok=True)
            if content is not None:
                (tmp_path / location / name).write_bytes(content)
    assert Counter(
        rows(replica_audit(spark, str(tmp_path / "primary"), str(tmp_path / "mirror")))
    ) == Counter(expected)
    assert len({row[-1] for row in expected}) == 6


def test_adding_empty_file_changes_merkle_root(spark, tmp_path):
    index_df = write_test_archive(spark, tmp_path, 3, file_bytes=10**6)
    baseline_tree = MerkleTree.of(index_df, str(tmp_path))
    (tmp_path / "added.warc.gz").touch()
    updated_tree = MerkleTree.of(index_df, str(tmp_path))
    assert baseline_tree.root() != updated_tree.root()
    assert rows(baseline_tree.differences(updated_tree)) == [
        ("added.warc.gz", 0, 0, 0, "unexpected")
    ]


def test_saved_merkle_tree_locates_all_corruption_types(spark, as_if_large, tmp_path):
    primary = tmp_path / "primary"
    mirror = tmp_path / "mirror"
    index_df = write_test_archive(spark, primary, 120, file_bytes=5000)
    MerkleTree.of(index_df, str(primary), fan_out=5).save(spark, str(tmp_path / "seal"))
    shutil.copytree(primary, mirror)
    files = sorted(mirror.iterdir())
    altered, truncated, appended, missing = (
        [row[:4] for row in rows(index_df) if row[0] == file.name] for file in files[:4]
    )
    corrupt_byte(files[0], 0)
    corrupt_byte(files[0], altered[8][2] - 1)
    files[1].write_bytes(files[1].read_bytes()[: truncated[-2][2] + 1])
    files[2].write_bytes(files[2].read_bytes() + b"more")
    files[3].unlink()

    expected = [
        (*altered[0], "altered"),
        (*altered[7], "altered"),
        (*truncated[-2], "truncated"),
        (*truncated[-1], "truncated"),
    ]
    expected += [
        (files[2].name, len(appended), sum(appended[-1][2:]), 4, "appended"),
        *((*r, "missing") for r in missing),
    ]
    baseline_tree = MerkleTree.load(spark, str(tmp_path / "seal"))
    corrupted_tree = MerkleTree.of(index_df, str(mirror), fan_out=5)
    assert len(files) > 5 and baseline_tree.root() != corrupted_tree.root()
    assert rows(baseline_tree.differences(corrupted_tree)) == expected


def test_merkle_diff_traverses_only_corrupted_branch(spark, tmp_path, monkeypatch):
    index_df = write_test_archive(spark, tmp_path, 500, file_bytes=10**6)
    compared_counts = []
    baseline_tree = MerkleTree.of(index_df, str(tmp_path), fan_out=8)
    dirty_index_df = (
        index_df.union(index_df)
        .union(small_table(spark, [[None] * 5], index_df.schema))
        .selectExpr("*", "0 AS position")
    )
    equivalent_tree = MerkleTree.of(dirty_index_df, str(tmp_path), fan_out=8)
    name, ordinal, offset, length, _ = rows(index_df)[100]
    corrupt_byte(tmp_path / name, offset + 20)
    corrupted_tree = MerkleTree.of(index_df, str(tmp_path), fan_out=8)

    def compare_spy(left_df, right_df, compare=fixity._differing):
        compared_counts.append(left_df.count())
        return compare(left_df, right_df)

    monkeypatch.setattr(fixity, "_differing", compare_spy)
    assert (
        baseline_tree.root() == equivalent_tree.root()
        and rows(baseline_tree.differences(equivalent_tree)) == []
    )
    assert rows(baseline_tree.differences(corrupted_tree)) == [
        (name, ordinal, offset, length, "altered")
    ]
    assert compared_counts == [1, 1, 1, 8, 8, 8]


def test_empty_archive_has_no_root_or_differences(spark, tmp_path):
    tree = MerkleTree.of(
        write_test_archive(spark, tmp_path / "none", 0, 1), str(tmp_path / "none")
    )
    assert tree.root() is None
    assert (
        tree.differences(tree).collect()
        == read_warc(spark, str(tmp_path / "none")).collect()
        == []
    )
