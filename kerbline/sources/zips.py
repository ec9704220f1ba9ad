"""Read uploaded zip archives from rows of ``archive_name``, ``modified_at`` and either ``body`` or ``origin``.

Spark has no zip codec, so members are decompressed in Python workers, and streamed unless they are small.
An archive is valid only if all its entries pass their checksums. An invalid one yields no members and does not
fail the job. The same task validates and extracts an archive, so its bytes are never shuffled.
Archives in a folder are read in place, and objects without a zip extension are not opened.
Large archives are split by byte range, with each task reading the members that start in its range.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import with_columns, first_per_group
from kerbline.runtime import (
    materialize_as_parquet,
    broadcast_if_small,
    map_files,
    materialize,
)
from kerbline.sources.decoding import (
    CHUNK_SCHEMA,
    split_chunks_into_lines,
    iter_text_chunks,
)
from kerbline.sources.files import ObjectOpener, content_column
from kerbline.storage import StagedFiles

CHUNK_BYTES = 1024 * 1024
# Members up to this total size are buffered during validation to avoid fetching and decompressing them twice.
HELD_BYTES = 32 * 1024 * 1024
ZIP_EXTENSION = ".zip"

# Logs compress about 10:1, so a range of this size decompresses to several hundred megabytes.
RANGE_BYTES_SETTING = "spark.kerbline.archiveRangeBytes"
DEFAULT_RANGE_BYTES = 64 * 1024 * 1024

# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ARCHIVE_SCHEMA = (
    "archive_name string, modified_at timestamp_ntz, outcome string, problem string"
)
_MEMBER_SCHEMA = "member_no int, member_name string"
_CONTENTS_SCHEMA = f"{_ARCHIVE_SCHEMA}, {_MEMBER_SCHEMA}, size_bytes bigint, sha256 string, first_line_sha256 string, draft string"

# _Members pairs each member's number and name with its zip entry. A _Reader converts an archive's members to rows.
_Members = list[tuple[dict, zipfile.ZipInfo]]
_Reader = Callable[[zipfile.ZipFile, _Members], Iterable[dict]]


class _UnreadableArchiveError(Exception):
    """Raised when the archive cannot be read, as opposed to a storage failure while writing its members."""


def archive_contents(
    archives_df: DataFrame, drafts: StagedFiles | None = None
) -> DataFrame:
    """Return one row per member, with outcome ``extracted``, and one row per object that yields no members.

    The latter have outcome ``skipped`` (no zip extension), ``unreadable`` or ``empty``. If ``drafts`` is given, each
    member is also staged there byte for byte, under the name in the ``draft`` column.
    """
    return _map_uploads(
        archives_df, partial(_extract_members, drafts=drafts), _CONTENTS_SCHEMA
    )


def member_lines(archives_df: DataFrame) -> DataFrame:
    """Return the numbered lines of all members of readable zips. Members are numbered from 1 in directory order."""
    zips_df = archives_df.where(archives_df.archive_name.endswith(ZIP_EXTENSION))
    chunks_df = _map_uploads(
        zips_df, _decode_members, f"{_ARCHIVE_SCHEMA}, {_MEMBER_SCHEMA}, {CHUNK_SCHEMA}"
    )
    return split_chunks_into_lines(chunks_df.drop("modified_at", "outcome", "problem"))


def contents_and_lines(archives_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the outcomes and members of :func:`archive_contents`, plus :func:`member_lines`, in a single pass.

    Both DataFrames include ``upload_no``, which uniquely identifies each archive.
    """
    schema = f"upload_no bigint, {_ARCHIVE_SCHEMA}, {_MEMBER_SCHEMA}, {CHUNK_SCHEMA}"
    results_df = _map_uploads(
        archives_df.withColumn("upload_no", F.monotonically_increasing_id()),
        _decode_members,
        schema,
        "upload_no",
    )
    results_df = materialize_as_parquet(
        split_chunks_into_lines(results_df.fillna("", "piece"))
    )
    return results_df.where("outcome IS NOT NULL").drop(
        "line_no", "line"
    ), results_df.where("outcome IS NULL")


def _map_uploads(
    archives_df: DataFrame, reader: _Reader, schema: str, *extra_cols: str
) -> DataFrame:
    """Apply ``reader`` to each zip, or emit a single outcome row explaining why it yields no members.

    ``reader`` must raise any error before yielding its first row.
    """
    passthrough_cols = ["archive_name", "modified_at", *extra_cols]
    range_bytes = int(
        archives_df.sparkSession.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
    )
    is_large = F.expr(
        f"size_bytes > {range_bytes} AND endswith(archive_name, '{ZIP_EXTENSION}')"
    )
    if content_column(archives_df) == "body" or archives_df.where(is_large).isEmpty():
        return _map_ranges(archives_df, reader, schema, passthrough_cols)
    # Materialize so both branches see the same generated ids in ``extra_cols``.
    archives_df = materialize(archives_df)
    unsplit_df = _map_ranges(
        archives_df.where(~is_large), reader, schema, passthrough_cols
    )
    return unsplit_df.unionByName(
        _map_archives_in_ranges(
            archives_df.where(is_large), reader, schema, passthrough_cols, range_bytes
        )
    )


def _map_archives_in_ranges(
    archives_df: DataFrame,
    reader: _Reader,
    schema: str,
    kept: list[str],
    range_bytes: int,
) -> DataFrame:
    """Read each byte range in its own task. If a range fails, discard the rows from the archive's other ranges."""
    ranges_df = with_columns(
        archives_df,
        path="origin.path",
        last_range=f"(size_bytes - 1) DIV {range_bytes}",
    )
    ranges_df = with_columns(ranges_df, range_no="explode(sequence(0L, last_range))")
    ranges_df = ranges_df.repartitionByRange(ranges_df.count(), "path", "range_no")
    range_cols = ["path", "range_no", "last_range"]
    schema = f"{schema}, path string, range_no bigint, last_range bigint"
    results_df = materialize_as_parquet(
        _map_ranges(ranges_df, reader, schema, kept + range_cols, range_bytes)
    )
    failures_df = materialize(
        first_per_group(
            results_df.where("outcome != 'extracted'"), ["path"], ["range_no"]
        )
    )
    valid_df = results_df.join(
        broadcast_if_small(failures_df.select("path")), "path", "left_anti"
    )
    return valid_df.unionByName(failures_df).drop(*range_cols)


def _map_ranges(
    uploads_df: DataFrame,
    reader: _Reader,
    schema: str,
    kept: list[str],
    range_bytes: int | None = None,
) -> DataFrame:
    """Apply ``reader`` to each row's whole archive, or only to byte range ``range_no`` if ``range_bytes`` is given."""
    opener = ObjectOpener()

    def is_in_range(entry: zipfile.ZipInfo, upload: dict) -> bool:
        """Check whether the entry starts in this row's byte range.

        A corrupt directory may point outside the file, so the range is clamped to ensure some task detects the error.
        """
        if range_bytes is None:
            return True
        return (
            min(max(entry.header_offset // range_bytes, 0), upload["last_range"])
            == upload["range_no"]
        )

    def read_upload(upload: dict) -> Iterator[dict]:
        if not upload["archive_name"].endswith(ZIP_EXTENSION):
            yield {"outcome": "skipped"}
            return
        with opener(upload) as stream:
            try:
                with _translate_zip_errors():
                    archive = zipfile.ZipFile(stream)
                _validate_entries(
                    archive,
                    (
                        entry
                        for entry in archive.infolist()
                        if entry.is_dir() and is_in_range(entry, upload)
                    ),
                )
                members = _list_members(archive)
                members_in_range = [
                    (member, entry)
                    for member, entry in members
                    if is_in_range(entry, upload)
                ]
                yield from (
                    reader(archive, members_in_range)
                    if members
                    else [{"outcome": "empty"}]
                )
            except _UnreadableArchiveError as error:
                yield {"outcome": "unreadable", "problem": str(error)}

    def process_upload(upload: dict) -> Iterator[dict]:
        return (
            {column: upload[column] for column in kept} | row
            for row in read_upload(upload)
        )

    return map_files(
        uploads_df.select(*kept, content_column(uploads_df)), process_upload, schema
    )


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    try:
        yield
    except _ZIP_ERRORS as error:
        raise _UnreadableArchiveError(ascii(error)) from error


def _read_chunks(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    with _translate_zip_errors(), archive.open(entry) as stream:
        yield from iter(partial(stream.read, CHUNK_BYTES), b"")


def _validate_entries(
    archive: zipfile.ZipFile, entries: Iterable[zipfile.ZipInfo]
) -> None:
    for entry in entries:
        for _ in _read_chunks(archive, entry):
            pass


def _list_members(archive: zipfile.ZipFile) -> _Members:
    entries = (entry for entry in archive.infolist() if not entry.is_dir())
    return [
        ({"member_no": member_no, "member_name": entry.filename}, entry)
        for member_no, entry in enumerate(entries, 1)
    ]


def _decode_members(archive: zipfile.ZipFile, members: _Members) -> Iterator[dict]:
    """Yield an outcome row for each member, followed by one row per chunk of its text."""
    for (member, _), stream in zip(
        members, _open_validated_entries(archive, [entry for _, entry in members])
    ):
        yield member | {"outcome": "extracted"}
        with stream:
            yield from (member | chunk for chunk in iter_text_chunks(stream))


def _open_validated_entries(
    archive: zipfile.ZipFile, entries: list[zipfile.ZipInfo]
) -> Iterable[BinaryIO]:
    """Validate all entries, then return a stream for each. No entry yields more bytes than its declared size."""
    if sum(entry.file_size for entry in entries) <= HELD_BYTES:
        return [io.BytesIO(b"".join(_read_chunks(archive, entry))) for entry in entries]
    _validate_entries(archive, entries)
    return map(archive.open, entries)


def _extract_members(
    archive: zipfile.ZipFile, members: _Members, drafts: StagedFiles | None
) -> list[dict]:
    extracted_members = (
        member | _extract_member(_read_chunks(archive, entry), drafts)
        for member, entry in members
    )
    return [member | {"outcome": "extracted"} for member in extracted_members]


def _extract_member(chunks: Iterator[bytes], drafts: StagedFiles | None) -> dict:
    if drafts is None:
        return _fingerprint(chunks, None)
    staged_name, output_stream = drafts.new()
    with output_stream:
        return {"draft": staged_name, **_fingerprint(chunks, output_stream)}


def _fingerprint(chunks: Iterator[bytes], output_stream: BinaryIO | None) -> dict:
    """Return a member's size, its SHA-256 digest, and the digest of its bytes before the first CRLF."""
    content_hash = hashlib.sha256()
    first_line_hash = hashlib.sha256()
    size, pending_byte, line_ending = 0, b"", b""
    for chunk in chunks:
        if output_stream is not None:
            output_stream.write(chunk)
        size += len(chunk)
        content_hash.update(chunk)
        if not line_ending:
            # Hold back the last byte in case a CRLF spans the chunk boundary.
            head, line_ending, _ = (pending_byte + chunk).partition(b"\r\n")
            first_line_hash.update(head[:-1])
            pending_byte = head[-1:]
    first_line_hash.update(pending_byte)
    return {
        "size_bytes": size,
        "sha256": content_hash.hexdigest(),
        "first_line_sha256": first_line_hash.hexdigest(),
    }
