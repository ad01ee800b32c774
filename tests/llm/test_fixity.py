"""Tests that WARC files round-trip and the fixity audit reports exactly the injected corruption."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime

import pytest

from echofall.llm.fixity import MerkleTrees, audit_replicas, list_replica_files
from echofall.llm.queries import fixity_report
from echofall.llm.tables import SCHEMAS
from echofall.llm.warc import scan_records, write_warc
from tests.llm.rows import make_df, generate_text, with_clashing_columns


def make_record(record_id, body=None):
    body = body or generate_text(record_id, 30).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


UNCOMPRESSED_RECORDS = [make_record(record_id) for record_id in range(40)]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def corrupt_record(records, index):
    """Return a copy of ``records`` with one bit flipped in the record at ``index``."""
    corrupted = bytearray(records[index])
    corrupted[len(corrupted) // 2] ^= 1
    return [*records[:index], bytes(corrupted), *records[index + 1 :]]


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    # Synthetic pages; one URL attempts header injection.
    pages = [
        *(
            (page_id, f"http://example.com/{page_id}", generate_text(page_id, 20))
            for page_id in range(20)
        ),
        (20, "http://example.com/\r\nContent-Length: 1", "é\r\n\r\nWARC/1.1\r\n"),
        (21, "http://example.com/long", generate_text(0, 200_000)),
        *[(None, None, None)] * 2,
    ]
    pages_df = with_clashing_columns(make_df(spark, pages, SCHEMAS["pages"]))
    assert (
        write_warc(
            pages_df, f"{tmp_path}/warc", datetime(2024, 5, 6), records_per_file=10
        )
        == 3
    )
    actual = []
    for content in (path.read_bytes() for path in tmp_path.glob("warc/*.warc.gz")):
        for entry in scan_records(io.BytesIO(content), is_compressed=True):
            record = gzip.decompress(content[entry["offset"] :][: entry["length"]])
            (decompressed_entry,) = scan_records(
                io.BytesIO(record), is_compressed=False
            )
            assert decompressed_entry["is_readable"]
            actual.append(
                (entry["target_uri"], record.partition(b"\r\n\r\n")[2][:-4].decode())
            )
    expected = [((url or "").replace("\r\n", ""), html or "") for _, url, html in pages]
    assert sorted(actual) == sorted(expected)


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    copies_by_file = {
        "sound.warc.gz": (GZIPPED_RECORDS, GZIPPED_RECORDS, GZIPPED_RECORDS),
        "sub folder/flipped.warc.gz": (
            corrupt_record(GZIPPED_RECORDS, 7),
            GZIPPED_RECORDS,
            corrupt_record(GZIPPED_RECORDS, 30),
        ),
        "altered.warc": (
            corrupt_record(UNCOMPRESSED_RECORDS, 3),
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS,
        ),
        "short.warc.gz": (
            GZIPPED_RECORDS[:39],
            [*GZIPPED_RECORDS[:38], GZIPPED_RECORDS[38][:-3]],
            GZIPPED_RECORDS,
        ),
        "shifted.warc.gz": (
            GZIPPED_RECORDS,
            [*GZIPPED_RECORDS[:38], b"junk", *GZIPPED_RECORDS[38:]],
            GZIPPED_RECORDS,
        ),
        "lost.warc.gz": (GZIPPED_RECORDS[:1], None, []),
        "rotten.warc.gz": (corrupt_record(GZIPPED_RECORDS, 0),) * 3,
    }
    folders = {replica: tmp_path_factory.mktemp(replica) for replica in "abc"}
    for name, copies in copies_by_file.items():
        for folder, records in zip(folders.values(), copies):
            if records is not None:
                (folder / name).parent.mkdir(exist_ok=True)
                (folder / name).write_bytes(b"".join(records))
    copies = list_replica_files(
        spark, {replica: str(folder) for replica, folder in folders.items()}
    )
    invalid_df = make_df(
        spark, [("a", "x", None), ("z", "x", "y")], "replica string, f string, p string"
    )
    listing_df = with_clashing_columns(copies.union(copies).union(invalid_df))
    return audit_replicas(listing_df, "abc", range_bytes=1024, fanout=4)


def test_findings_list_corrupted_records_and_repair_sources(audit):
    def get_offset(index, records=GZIPPED_RECORDS):
        return sum(map(len, records[:index]))

    actual = [
        (
            r.file_name,
            r.replica,
            r.offset,
            r.problem,
            r.record_id,
            "".join(r.repair_from or ""),
        )
        for r in audit.findings.collect()
    ]
    assert sorted(actual) == [
        (
            "altered.warc",
            "a",
            get_offset(3, UNCOMPRESSED_RECORDS),
            "altered",
            "3",
            "bc",
        ),
        ("lost.warc.gz", "b", 0, "missing", "0", "a"),
        ("lost.warc.gz", "c", 0, "missing", "0", "a"),
        *(("rotten.warc.gz", replica, 0, "unreadable", None, "") for replica in "abc"),
        ("shifted.warc.gz", "b", get_offset(38), "unreadable", "38", "ac"),
        ("shifted.warc.gz", "b", get_offset(39), "moved", "39", "ac"),
        ("short.warc.gz", "a", get_offset(39), "missing", "39", "c"),
        ("short.warc.gz", "b", get_offset(38), "unreadable", "38", "ac"),
        ("short.warc.gz", "b", get_offset(39), "missing", "39", "c"),
        ("sub folder/flipped.warc.gz", "a", get_offset(7), "unreadable", "7", "bc"),
        ("sub folder/flipped.warc.gz", "c", get_offset(30), "unreadable", "30", "ab"),
    ]


def test_identical_copies_have_equal_merkle_roots(audit):
    copies = {(row.file_name, row.replica): row for row in audit.copies.collect()}
    assert len(copies) == 21
    short_file_copies = [copies["short.warc.gz", replica] for replica in "abc"]
    assert [row.status for row in short_file_copies] == ["damaged", "damaged", "intact"]
    assert [
        row.root == copies["sound.warc.gz", "a"].root for row in short_file_copies
    ] == [False, False, True]
    assert [copies["lost.warc.gz", r].status for r in "abc"] == [
        "intact",
        "missing",
        "missing",
    ]


def test_empty_table(spark, tmp_path):
    folder = f"{tmp_path}/warc"
    assert (
        write_warc(make_df(spark, [], SCHEMAS["pages"]), folder, datetime(2024, 5, 6))
        == 0
    )
    result = audit_replicas(list_replica_files(spark, {"only": folder}), ["only"])
    assert result.copies.collect() == result.findings.collect() == []


def test_small_file_listing_is_hashed_in_parallel(spark, tmp_path):
    for index in range(20):
        (tmp_path / f"{index}.warc").write_bytes(UNCOMPRESSED_RECORDS[index])
    listing_df = list_replica_files(spark, {"only": str(tmp_path)}).dropDuplicates(
        ["replica", "file_name"]
    )
    assert len(MerkleTrees.build(listing_df).leaves.inputFiles()) > 1


def make_record_with_digest(record_id, extra_header=""):
    """Build a record with a WARC-Block-Digest header, as written by crawlers."""
    body = generate_text(record_id, 90).encode()
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    headers = f"\r\n{extra_header}WARC-Block-Digest: sha1:{digest}\r\n"
    return make_record(record_id, body).replace(b"\r\n", headers.encode(), 1)


RECORDS_WITH_DIGEST = [make_record_with_digest(record_id) for record_id in range(30)]


def run_audit(spark, folder, copies_by_file):
    """Write and audit each file's replicas, returning the statuses by file and the findings."""
    replicas = "abc"[: max(map(len, copies_by_file.values()))]
    for name, copies in copies_by_file.items():
        for replica, records in zip(replicas, copies):
            (folder / replica).mkdir(exist_ok=True)
            (folder / replica / name).write_bytes(b"".join(records))
    copies = list_replica_files(
        spark, {replica: f"{folder}/{replica}" for replica in replicas}
    )
    report_df = fixity_report(copies, replicas)
    statuses = {}
    for name, _, status in sorted(
        set(report_df.select("file_name", "replica", "status").collect())
    ):
        statuses.setdefault(name, []).append(status)
    findings_df = report_df.select(
        "file_name", "replica", "offset", "problem", "repair_from"
    )
    return statuses, sorted(map(tuple, findings_df.dropna(subset="problem").collect()))


def test_two_replicas_require_digest_to_identify_intact_copy(spark, tmp_path):
    copies_by_file = {
        "sealed.warc": (corrupt_record(RECORDS_WITH_DIGEST, 0), RECORDS_WITH_DIGEST),
        "repacked.warc.gz": (
            [gzip.compress(corrupt_record(RECORDS_WITH_DIGEST, 0)[0])],
            [gzip.compress(RECORDS_WITH_DIGEST[0])],
        ),
        "unsealed.warc": (
            corrupt_record(UNCOMPRESSED_RECORDS, 0),
            UNCOMPRESSED_RECORDS,
        ),
        "empty.warc": ([], []),
    }
    statuses, findings = run_audit(spark, tmp_path, copies_by_file)
    assert (
        statuses["sealed.warc"] == statuses["repacked.warc.gz"] == ["damaged", "intact"]
    )
    assert statuses["unsealed.warc"] == ["disputed"] * 2
    assert statuses["empty.warc"] == ["missing"] * 2
    assert findings == [
        ("repacked.warc.gz", "a", 0, "altered", ["b"]),
        ("sealed.warc", "a", 0, "altered", ["b"]),
        *(("unsealed.warc", replica, 0, "disputed", None) for replica in "ab"),
    ]


def test_random_corruption_findings_match_brute_force_comparison(spark, tmp_path):
    rng = random.Random(0)
    copies_by_file = {}
    expected = []
    for name in (f"{index}.warc" for index in range(8)):
        copies_by_file[name] = [RECORDS_WITH_DIGEST] * 3
        for replica, index in {
            (rng.randrange(3), rng.randrange(30)) for _ in range(30)
        }:
            copies_by_file[name][replica] = corrupt_record(
                copies_by_file[name][replica], index
            )
        for index, record in enumerate(RECORDS_WITH_DIGEST):
            intact_replicas = [
                r
                for r, copy in zip("abc", copies_by_file[name])
                if copy[index] == record
            ]
            finding = (
                sum(map(len, RECORDS_WITH_DIGEST[:index])),
                "altered",
                intact_replicas or None,
            )
            expected += [
                (name, replica, *finding)
                for replica in "abc"
                if replica not in intact_replicas
            ]
    copies_by_file["longer.warc"] = (
        RECORDS_WITH_DIGEST[:1],
        RECORDS_WITH_DIGEST[:2],
        RECORDS_WITH_DIGEST[:1],
    )
    expected += [
        ("longer.warc", replica, len(RECORDS_WITH_DIGEST[0]), "disputed", None)
        for replica in "abc"
    ]
    statuses, findings = run_audit(spark, tmp_path, copies_by_file)
    assert findings == sorted(expected)
    assert statuses["longer.warc"] == ["disputed"] * 3


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_very_long_header(pack):
    content = pack(make_record_with_digest(7, f"Note: {generate_text(0, 50_000)}\r\n"))
    (entry,) = scan_records(io.BytesIO(content), is_compressed=pack is gzip.compress)
    assert (entry["record_id"], entry["is_verified"], entry["length"]) == (
        "7",
        True,
        len(content),
    )
