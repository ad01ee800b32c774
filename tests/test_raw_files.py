"""Tests comparing headers, blobs and sweeps of synthetic raw files with a brute-force decoder."""

import tracemalloc
import zlib
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echofall.plans import raw_files
from echofall.sources import volume_format
from tests.brute_force import delivered_files, group_files_by_volume
from tests.builders import (
    XML_END_MARKER,
    make_blob,
    codes,
    make_delivery,
    qt_compress,
    make_valid_file,
    make_volume_file,
    write_tables,
)
from tests.comparison import assert_rows_match


def test_headers(spark, data_dir):
    expected = [
        {
            "file_id": file.file_id,
            "version": file.attributes.get("version"),
            "volume_type": file.attributes.get("type"),
            "owner": file.attributes.get("owner", ""),
            **dict(zip(("sweep_time", "time_source"), file.time_and_source)),
        }
        for file in delivered_files(data_dir)
        if XML_END_MARKER in file.content
    ]
    assert_rows_match(raw_files.volume_headers(spark, data_dir), expected)


def test_blobs(spark, data_dir):
    expected = []
    for file in delivered_files(data_dir):
        for blob_id, blob in file.blobs.items():
            data = blob["data"]
            row = {**blob, "status": "corrupt", "data_bytes": None, "data_crc32": None}
            if data is not None:
                status = "inflated" if blob["compression"] == "qt" else "plain"
                row.update(
                    status=status, data_bytes=len(data), data_crc32=zlib.crc32(data)
                )
            row.update(file_id=file.file_id, blob_id=blob_id)
            expected.append({**row, "is_data_blob": blob_id == file.data_blob_id})
    assert_rows_match(raw_files.blob_inventory(spark, data_dir), expected)


def test_sweep_layouts(spark, data_dir):
    expected = []
    for file in delivered_files(data_dir):
        if not file.failure:
            valid_dbz = [dbz for dbz in file.sweep["dbz"] if dbz is not None]
            expected.append(
                {
                    "file_id": file.file_id,
                    "decode_method": file.sweep["method"],
                    "code_type": file.sweep["type"],
                    "num_gates": file.sweep["gates"],
                    "valid_gates": len(valid_dbz),
                    "min_dbz": min(valid_dbz, default=None),
                    "max_dbz": max(valid_dbz, default=None),
                    "mean_dbz": fmean(valid_dbz) if valid_dbz else None,
                }
            )
    assert_rows_match(raw_files.decode_sweeps(spark, data_dir), expected)


def test_rays(spark, data_dir):
    expected = []
    for file in delivered_files(data_dir):
        for ray in range(0 if file.failure else 360):
            ray_slice = slice(
                ray * file.sweep["gates"], (ray + 1) * file.sweep["gates"]
            )
            valid_dbz = [dbz for dbz in file.sweep["dbz"][ray_slice] if dbz is not None]
            row = dict(
                file_id=file.file_id,
                ray_idx=ray,
                codes=list(file.sweep["codes"][ray_slice]),
            )
            expected.append({**row, "max_dbz": max(valid_dbz, default=None)})
    assert_rows_match(raw_files.decode_rays(spark, data_dir), expected)


def test_rejected_files_are_quarantined_with_raw_content(spark, data_dir, tmp_path):
    files = delivered_files(data_dir)
    expected = [{**vars(file), "reason": file.reason} for file in files if file.reason]
    assert_rows_match(
        raw_files.volume_rejects(spark, data_dir, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine.parquet")
    assert_rows_match(quarantine_df.select("file_id", "reason", "content"), expected)


def test_edge_case_files_cover_every_reject_reason(awkward_dir):
    reasons = {file.reason for file in delivered_files(awkward_dir)}
    assert reasons == {
        None,
        "bad_name",
        "no_marker",
        "no_data_blob",
        "corrupt_blob",
        "too_short",
    }


def test_sweep_numbering(spark, data_dir):
    expected = [
        dict(
            vars(file),
            sweep_number=n,
            moment=file.moment,
            sweep_time=file.time_and_source[0],
        )
        for files in group_files_by_volume(data_dir).values()
        for n, file in enumerate(files)
    ]
    assert_rows_match(raw_files.sweep_numbering(spark, data_dir), expected)


def test_missing_header_time_does_not_shift_other_sweep_times(spark, tmp_path):
    deliveries = [
        make_delivery(1, make_valid_file(), "2024050607000000dBZ.vol"),
        make_delivery(2, make_valid_file(header=b"<volume>"), "2024050607000000V.vol"),
        make_delivery(3, b"", "2024050607000000dBZ.vol"),
    ]
    numbered = raw_files.sweep_numbering(
        spark, write_tables(tmp_path, volume_files=deliveries)
    )
    assert numbered.sort("sweep_number").select("file_id", "sweep_time").collect() == [
        (2, datetime(2024, 5, 6, 7, 0, 0)),
        (1, datetime(2024, 5, 6, 7, 8, 9)),
    ]


@pytest.mark.parametrize(
    ("gates", "low", "high", "kind", "expected"),
    [
        (500, 0, 199, "u1", (True, "uint8", 500)),
        (250, 10, 13, "u1", (True, "uint8", 250)),
        (499, 0, 199, "u1", (True, "uint8", 250)),
        (250, 10, 12, "u1", (False, "uint8", 250)),
        (250, 0, 200, "u1", (False, "uint8", 250)),
        (250, -60, 100, "i1", (True, "int8", 250)),
        (500, 0, 9999, "u2", (True, "uint16", 500)),
        (250, 0, 10000, "u2", (False, "uint8", 500)),
        (250, -3000, 6000, "i2", (True, "int16", 250)),
        (11, 0, 255, "u1", (False, "uint8", 11)),
    ],
)
def test_shape_and_code_type_are_inferred(gates, low, high, kind, expected):
    data = codes(gates, low, high, kind)
    sweep = volume_format.read_sweep(make_volume_file(make_blob(data)))
    (decoded,) = sweep.slices()
    assert (sweep.structured, decoded.dtype.name, decoded.shape[1]) == expected
    assert data.startswith(decoded.tobytes())


def test_tolerates_oversized_number_in_blob_tag():
    content = make_volume_file(make_blob(codes(11)).replace(b"3960", b"9" * 5000))
    assert np.vstack([*volume_format.read_sweep(content).slices()]).tobytes() == codes(
        11
    )


def test_peak_memory_stays_well_below_decompressed_blob_size():
    compressor = zlib.compressobj(1)
    ray = bytes(1 << 19)
    compressed = (
        b"".join(compressor.compress(ray) for _ in range(360)) + compressor.flush()
    )
    tracemalloc.start()
    sweep = volume_format.read_sweep(
        make_volume_file(make_blob(compressed, compression="qt"))
    )
    num_rays = sum(map(len, sweep.slices()))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (num_rays, sweep.num_gates) == (360, len(ray))
    assert peak_bytes < sweep.data.size / 10


def test_multi_chunk_sweep_is_fully_decoded(spark, tmp_path):
    data = codes(7001, high=255) + b"spare"
    payloads = [
        make_blob(data),
        make_blob(qt_compress(data), compression="qt"),
        make_blob(qt_compress(data)[:-9], compression="qt"),
    ]
    deliveries = [
        make_delivery(i, make_volume_file(payload))
        for i, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, volume_files=deliveries)

    rays = raw_files.decode_rays(spark, data_dir).sort("file_id", "ray_idx").toArrow()
    assert rays["ray_idx"].to_pylist() == 2 * list(range(360))
    assert np.hstack(rays["codes"].to_numpy()).astype("u1").tobytes() == 2 * data[:-5]
    blobs = raw_files.blob_inventory(spark, data_dir).sort("file_id").collect()
    assert [row.data_crc32 for row in blobs] == [
        zlib.crc32(data),
        zlib.crc32(data),
        None,
    ]
    valid_counts = [
        row.valid_gates for row in raw_files.decode_sweeps(spark, data_dir).collect()
    ]
    assert valid_counts == 2 * [360 * 7001 - data.count(0)]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.binary(max_size=40)
        | st.sampled_from([b"\n</BLOB>", make_blob(b"x"), XML_END_MARKER])
    )
)
def test_arbitrary_payload_round_trips(chunks):
    payload = b"".join(chunks)
    blobs = volume_format.find_blobs(
        make_volume_file(make_blob(payload, 0), make_blob(b"next", 7))
    )
    assert {blob_id: blob.payload for blob_id, blob in blobs.items()} == {
        0: payload,
        7: b"next",
    }


@settings(database=None, deadline=None)
@given(st.integers(0, 400), st.binary(max_size=8), st.integers(0, 4000))
def test_corrupt_files_fail_only_with_known_reject_reasons(offset, noise, length):
    valid_content = make_valid_file()
    content = (valid_content[:offset] + noise + valid_content[offset + len(noise) :])[
        :length
    ]
    volume_format.parse_root_attributes(content)
    try:
        volume_format.read_sweep(content)
    except volume_format.UnusableFileError as error:
        assert str(error) in {"no_marker", "no_data_blob", "corrupt_blob", "too_short"}
