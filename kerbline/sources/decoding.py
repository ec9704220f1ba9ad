"""Decode bytes into numbered text lines, using Spark built-ins for whole files and bounded chunks for streams.

A UTF-16 byte order mark (BOM) selects UTF-16; anything else is read as UTF-8. Invalid bytes become U+FFFD.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8, BOM_UTF16_BE, BOM_UTF16_LE
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

PIECE_CHARACTERS = 1024 * 1024
CHUNK_SCHEMA = "first_line_no bigint, piece string"

_ENCODINGS = {
    BOM_UTF16_LE: "utf-16-le",
    BOM_UTF16_BE: "utf-16-be",
    BOM_UTF8: "utf-8",
    b"": "utf-8",
}
_SEARCH_BYTES = 64 * 1024


def decode_to_text(files: DataFrame) -> DataFrame:
    """Replace each file's binary ``content`` with its decoded ``text``."""
    text_sql = f"""CASE WHEN startswith(content, X'{BOM_UTF16_LE.hex()}') THEN {_decode_utf16_sql("utf-16le", "..{}")}
                    WHEN startswith(content, X'{BOM_UTF16_BE.hex()}') THEN {_decode_utf16_sql("utf-16be", "{}..")}
                    WHEN startswith(content, X'{BOM_UTF8.hex()}') THEN make_valid_utf8(string(substring(content, 4)))
                    ELSE make_valid_utf8(string(content)) END"""
    # Wrap the expression in a generator so each file is decoded once, however often its text is referenced.
    return files.selectExpr("* EXCEPT (content)", f"explode(array({text_sql})) AS text")


def decode_to_lines(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with one row per line, as ``line_no`` and ``line``."""
    decoded_df = decode_to_text(files).where("text != ''")
    chunk_sql = r"if(endswith(text, '\n'), string(left(binary(text), octet_length(text) - 1)), text)"
    return split_chunks_into_lines(
        decoded_df.selectExpr(
            "* EXCEPT (text)", "1L AS first_line_no", f"{chunk_sql} AS piece"
        )
    )


def iter_text_chunks(content: BinaryIO) -> Iterator[dict]:
    """Decode a file into chunks of about ``PIECE_CHARACTERS`` characters, split at line feeds."""
    return _iter_chunks(content, _skip_bom(content))


def iter_range_chunks(content: BinaryIO, start: int, stop: int) -> Iterator[dict]:
    """Yield chunks of the lines that start within a byte range, numbering lines from 1. Both bounds must be even."""
    encoding = _skip_bom(content)
    start_offset = (
        _find_line_start(content, start, encoding) if start else content.tell()
    )
    end_offset = _find_line_start(content, stop, encoding)
    content.seek(start_offset)
    return _iter_chunks(io.BytesIO(content.read(end_offset - start_offset)), encoding)


def split_chunks_into_lines(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per line, as ``line_no`` and ``line``. Carriage returns are preserved."""
    lines = chunks.selectExpr(
        "* EXCEPT (piece)", r"posexplode(split(piece, '\n')) AS (_offset, line)"
    )
    return lines.selectExpr(
        "* EXCEPT (first_line_no, _offset, line)",
        "first_line_no + _offset AS line_no",
        "line",
    )


def _decode_utf16_sql(charset: str, unit_template: str) -> str:
    """Build SQL to decode the text after the BOM. ``unit_template`` is a hex code unit with a high-byte placeholder.

    Spark's decoder fails on unpaired surrogates and truncated code units, so these are replaced first.
    """
    surrogate, high, low = (
        unit_template.format(byte) for byte in ("D[89A-F]", "D[89AB]", "D[C-F]")
    )
    invalid_unit_pattern = (
        rf"\G((?:(?!{surrogate})....|{high}{low})*+)(?:{high}..\z|....|..\z)"
    )
    replacement = "\N{REPLACEMENT CHARACTER}".encode(charset).hex()
    sanitized_sql = f"regexp_replace(hex(substring(content, 3)), r'{invalid_unit_pattern}', '$1{replacement}')"
    return f"decode(unhex({sanitized_sql}), '{charset}')"


def _skip_bom(content: BinaryIO) -> str:
    """Seek past the BOM, if any, and return the detected encoding."""
    head = content.read(3)
    bom = next(bom for bom in _ENCODINGS if head.startswith(bom))
    content.seek(len(bom))
    return _ENCODINGS[bom]


def _find_line_start(content: BinaryIO, offset: int, encoding: str) -> int:
    """Return the first position at or after ``offset`` that follows a line feed, or the end of the file if none does."""
    newline = "\n".encode(encoding)
    line_pattern = re.compile(b"(?s)(?:.{%d})*?%b" % (len(newline), newline))
    content.seek(min(offset - len(newline), content.seek(0, io.SEEK_END)))
    while chunk := content.read(_SEARCH_BYTES):
        if match := line_pattern.match(chunk):
            return content.tell() - len(chunk) + match.end()
    return content.tell()


def _iter_chunks(content: BinaryIO, encoding: str) -> Iterator[dict]:
    reader = io.TextIOWrapper(content, encoding, errors="replace", newline="\n")
    line_no = 1
    while chunk := reader.read(PIECE_CHARACTERS) + reader.readline():
        yield {"first_line_no": line_no, "piece": chunk.removesuffix("\n")}
        line_no += chunk.count("\n")
