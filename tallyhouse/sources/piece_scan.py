"""Determine the layout of a large CSV file by scanning fixed-size chunks independently.

Whether a separator or line break is quoted depends on all preceding bytes, so each chunk is scanned once for each of
the three possible initial parser states. Merging the matching result from each chunk gives the header and record
boundaries and shows whether the file is well formed, without loading more than one chunk at a time.
"""

import codecs
import re
from collections.abc import Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from tallyhouse.functions.csv_text import Dialect
from tallyhouse.sources.order_files import (
    TOO_MANY_FIELDS,
    NO_HEADER,
    NOT_TEXT,
    UNCLOSED_QUOTE,
)

# Parser states: a quote opens a field (or resumes it right after a closing quote), is a literal, or closes a field.
_OPENS, _PLAIN, _CLOSES = range(3)
# The one-byte prefix that puts the parser in each state.
_SCAN_PREFIXES = (b"\n", b"x", b'"')

_LINE_SCHEMA = "struct<start bigint, end bigint, separators bigint, cuts array<bigint>>"
_SCAN_RESULT_SCHEMA = f"struct<state int, first {_LINE_SCHEMA}, filled {_LINE_SCHEMA}, widest bigint, trailing bigint>"
SCAN_SCHEMA = f"struct<is_text boolean, readings array<{_SCAN_RESULT_SCHEMA}>>"
LAYOUT_SCHEMA = "problem string, header_end bigint, names array<array<bigint>>, parts array<array<bigint>>"

_UTF8_CONTINUATION = re.compile(rb"[\x80-\xbf]{0,3}")
_BLANKS = re.compile(rb"(?:[ \n]|\r\n)*+")


def scan_piece(dialect: Dialect, file: BinaryIO, row: dict) -> dict:
    """Scan a byte range into ``SCAN_SCHEMA``. A character or line ending spanning chunks belongs to the first one."""
    start = row["start"]
    size = row["end"] - row["start"]
    file.seek(start)
    data = file.read(size + 3)
    text_start, text_end = 0, size
    if dialect.encoding == "utf-8":
        text_start = _UTF8_CONTINUATION.match(data).end() if start else 0
        text_end = _UTF8_CONTINUATION.match(data, size).end()
        if not start and data.startswith(codecs.BOM_UTF8):
            data = b"\n\n\n" + data[3:]
    try:
        data[text_start:text_end].decode(dialect.encoding)
    except UnicodeDecodeError:
        return {"is_text": False}
    whitespace_end = _BLANKS.match(data).end()
    results = [
        _scan_with_prefix(
            prefix + data[:size], start, whitespace_end, dialect.separator.encode()
        )
        for prefix in _SCAN_PREFIXES
    ]
    return {"is_text": True, "readings": results}


def build_file_layout(scans: Sequence[dict], file_size: int) -> dict:
    """Merge a file's chunk scans into ``LAYOUT_SCHEMA``: a parse error, or byte ranges of header names and records."""
    if not all(scan["is_text"] for scan in scans):
        return {"problem": NOT_TEXT}
    state = _OPENS
    line_separators = 0
    max_separators = 0
    header_separators = 0
    name_boundaries, record_boundaries = [], []
    for scan in scans:
        result = scan["readings"][state]
        line = result["first" if name_boundaries else "filled"]
        if line and not record_boundaries:
            name_boundaries += (
                line["cuts"] if name_boundaries else [line["start"] - 1, *line["cuts"]]
            )
            header_separators += line["separators"]
        if line and line["end"]:
            record_boundaries.append(line["end"])
        line_separators += result["first"]["separators"]
        state = result["state"]
        max_separators = max(max_separators, line_separators, result["widest"])
        if result["first"]["end"]:
            line_separators = result["trailing"]

    for error, detected in (
        (UNCLOSED_QUOTE, state == _CLOSES),
        (NO_HEADER, not name_boundaries),
        (TOO_MANY_FIELDS, max_separators > header_separators),
    ):
        if detected:
            return {"problem": error}
    record_boundaries.append(file_size)
    return {
        "header_end": record_boundaries[0],
        "names": [
            [prev_end + 1, end]
            for prev_end, end in pairwise([*name_boundaries, record_boundaries[0]])
        ],
        "parts": [
            [start, end] for start, end in pairwise(record_boundaries) if start < end
        ],
    }


def _scan_with_prefix(
    text: bytes, start: int, whitespace_end: int, separator: bytes
) -> dict:
    """Scan a state-prefixed chunk for its first line, first non-blank line, separator counts and final state."""
    masked = bytearray(text)
    state = _OPENS if text[-1:] in (separator, b"\n") else _PLAIN
    for quoted in re.finditer(rb'"(?<![^%b\n]")(?:[^"]++|"")*+("?)' % separator, text):
        masked[quoted.start() : quoted.end()] = bytes(len(quoted[0]))
        if quoted.end() == len(text):
            state = _OPENS if quoted[1] else _CLOSES
    values = np.frombuffer(masked, np.uint8)[1:]
    separator_offsets = np.flatnonzero(values == ord(separator))
    newline_offsets = np.flatnonzero(values == ord("\n"))
    bounds = np.concatenate(
        (
            [0],
            np.searchsorted(separator_offsets, newline_offsets),
            [len(separator_offsets)],
        )
    )

    def summarize_line(offset: int) -> dict:
        index = np.searchsorted(newline_offsets, offset)
        separators = separator_offsets[bounds[index] : bounds[index + 1]] + start
        end = (
            start + int(newline_offsets[index]) + 1
            if index < len(newline_offsets)
            else None
        )
        return {
            "start": start + offset,
            "end": end,
            "separators": len(separators),
            "cuts": sorted({*separators[:1], *separators[-1:]}),
        }

    # Keep one leading space, because a quote after a space does not open a quoted field.
    first_nonblank = (
        summarize_line(whitespace_end - (text[whitespace_end] != ord("\n")))
        if whitespace_end < len(values)
        else None
    )
    counts = np.diff(bounds)
    return {
        "state": state,
        "first": summarize_line(0),
        "filled": first_nonblank,
        "widest": counts.max(),
        "trailing": counts[-1],
    }
