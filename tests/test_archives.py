"""Tests that corrupt archives are reported without failing the task. The corruption is synthetic."""

import io
import lzma
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from shotlake.sources import archives
from shotlake.sources.archives import (
    CORRUPT,
    NO_MEMBER,
    UnreadableArchiveError,
    open_member,
)
from tests.support import make_tar

MEMBER = b"A,B\n" + b"1,2\n" * 200
TAR = make_tar(
    {"n" * 120: "a name this long needs an extended header", "a.csv": MEMBER}
)
ARCHIVE = lzma.compress(TAR)


def outcome(payload: bytes) -> bytes | str:
    try:
        return open_member({"name": "a", "found": True, "payload": payload}).read()
    except UnreadableArchiveError as error:
        return str(error)


def test_archive_truncated_at_any_byte_is_corrupt():
    assert outcome(ARCHIVE) == MEMBER
    assert {outcome(ARCHIVE[:length]) for length in range(len(ARCHIVE))} == {CORRUPT}


@pytest.mark.parametrize("length", [0, 100, 512, 2048, 2600, 3584])
def test_tar_truncated_before_compression_is_corrupt(length):
    assert outcome(lzma.compress(TAR[:length], preset=0)) == CORRUPT


def test_detects_bit_flip_at_any_offset():
    payloads = (
        ARCHIVE[:offset] + bytes([ARCHIVE[offset] ^ 1]) + ARCHIVE[offset + 1 :]
        for offset in range(len(ARCHIVE))
    )
    assert set(map(outcome, payloads)) == {CORRUPT}


@settings(deadline=None, derandomize=True)
@given(st.integers(0, 2560), st.binary(min_size=1, max_size=16))
def test_corrupt_tar_header_raises_no_unexpected_error(offset, garbage):
    result = outcome(
        lzma.compress(TAR[:offset] + garbage + TAR[offset + len(garbage) :], preset=0)
    )
    assert result in (CORRUPT, NO_MEMBER) or len(result) == len(MEMBER)


def test_member_exceeding_buffer_limit_is_streamed(monkeypatch):
    monkeypatch.setattr(archives, "BUFFERED_MEMBER_BYTES", 10)
    assert outcome(ARCHIVE) == MEMBER and outcome(ARCHIVE[:-1]) == CORRUPT


def test_peak_memory_does_not_grow_with_archive_size(tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BUFFERED_MEMBER_BYTES", 1 << 16)
    peak_bytes = []
    for num_lines in 40_000, 160_000:
        member = (
            b"A\n" + random.Random(0).randbytes(32 * num_lines).hex("\n", 32).encode()
        )
        (path := tmp_path / f"{num_lines}.tar.xz").write_bytes(
            lzma.compress(make_tar({"a.csv": member}), preset=0)
        )
        tracemalloc.start()
        chunks = archives._iter_archive_chunks(
            {"name": "a", "found": True, "path": path.as_uri()}, 1 << 16
        )
        assert sum(len(chunk["body"]) - 2 for chunk in chunks) == len(member) - 2
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < 1.1 * peak_bytes[0] and peak_bytes[1] < path.stat().st_size


@pytest.mark.parametrize("size", [100_000, 2**17 - 512, 2**17])
def test_extracting_to_file_reads_payload_once(tmp_path, monkeypatch, size):
    member = random.Random(0).randbytes(size)
    bytes_read = []
    payload = lzma.compress(make_tar({"a.csv": member}), preset=0)

    class CountingBytesIO(io.BytesIO):
        def read(self, size=-1):
            bytes_read.append(len(block := super().read(size)))
            return block

    monkeypatch.setattr(archives.io, "BytesIO", CountingBytesIO)
    (tmp_path / archives.STAGING_FOLDER).mkdir()
    archive = {"source_id": 1, "name": "a", "found": True, "payload": payload}
    archives._store_file(archive, LocalFileSystem(), str(tmp_path), unpack=True)
    assert (tmp_path / "csv" / "source_id=1" / "a.csv").read_bytes() == member and sum(
        bytes_read
    ) == len(payload)
