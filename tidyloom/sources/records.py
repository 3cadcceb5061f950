"""Find record boundaries within a byte range of a file without reading the preceding data."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa

# A quote opens a quoted value only at the start of a field. Anywhere else it is a literal character.
_QUOTE_PATTERN = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_CLOSED_VALUES = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE_PATTERN)
_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+(?:\n|\Z)' % _QUOTE_PATTERN)
_LINE = re.compile(rb"[^\n]*+(?:\n|\Z)")
_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")
_PEEK_BYTES = 1 << 16


def record_too_long_message(max_record_bytes: int) -> str:
    return f"a record is longer than {max_record_bytes} bytes"


@dataclass(frozen=True)
class RecordSplitter:
    """Splits a file roughly every ``step`` bytes. CSV has a header and quoted values; other files are plain lines."""

    is_csv: bool
    step: int
    max_record_bytes: int

    def survey(self, file: pa.NativeFile, offset: int) -> list[tuple[int | None, bool]]:
        """Scan the lines that start within ``step`` bytes of ``offset`` under both possible quote states.

        The first scan starts outside a quoted value and the second inside one. Each returns the offset of the
        first record (None if no record starts here) and whether the scan ends inside a quoted value.
        """
        start, lines = self._lines_from(file, offset)

        def scan_lines(quote_prefix: bytes) -> tuple[int | None, bool]:
            text, record_start = quote_prefix + lines, 0
            if quote_prefix:
                record_start = (
                    match.end() if (match := _RECORD.match(text)) else len(text)
                )
            record_start = _EMPTY_LINES.match(text, record_start).end()
            ends_in_quotes = self.is_csv and _CLOSED_VALUES.match(text).end() < len(
                text
            )
            return (
                start + record_start - len(quote_prefix)
                if record_start < len(text)
                else None
            ), ends_in_quotes

        return [scan_lines(b""), scan_lines(b'"' * self.is_csv)]

    def ranges(self, file: pa.NativeFile) -> list[tuple[int, int]]:
        """Compute a file's split byte ranges within one task. A file with no records has a single empty split."""
        starts, in_quotes = [], False
        for offset in range(0, file.size(), self.step):
            start, in_quotes = self.survey(file, offset)[in_quotes]
            starts += [] if start is None else [start]
        return list(pairwise([*(starts or [file.size()]), file.size()]))

    def read(
        self, file: pa.NativeFile, first_offset: int, start: int, end: int
    ) -> tuple[bytes | None, str | None]:
        """Read a split as a standalone file and return ``(content, error)``.

        ``first_offset`` is the byte offset of the first record in the whole file.
        """
        limit = self.max_record_bytes
        if end - start > self.step + limit + 1:
            return None, record_too_long_message(limit)
        content = file.read_at(end - start, start)
        if len(content) > limit and max(self._record_lengths(content)) > limit:
            return None, record_too_long_message(limit)
        if not self.is_csv:
            # Prepend an empty line so that a mid-file byte order mark is not mistaken for the file's leading BOM.
            return b"\n" * (start > first_offset) + content, None
        return (
            BOM_UTF8
            + (self._header(file, first_offset) if start > first_offset else b"")
            + content,
            None,
        )

    def _lines_from(self, file: pa.NativeFile, offset: int) -> tuple[int, bytes]:
        if offset:
            data = file.read_at(self.step + 1, offset - 1)
            if not (skip_bytes := data.find(b"\n", 0, self.step) + 1):
                return offset, b""
            start = offset - 1 + skip_bytes
        else:
            data = file.read_at(self.step, 0)
            start = skip_bytes = len(BOM_UTF8) * data.startswith(BOM_UTF8)
        chunks, end = [data], offset + self.step
        while not chunks[-1].endswith(b"\n") and end < min(
            file.size(), offset + self.step + self.max_record_bytes
        ):
            chunks.append(_LINE.match(file.read_at(_PEEK_BYTES, end))[0])
            end += len(chunks[-1])
        return start, b"".join(chunks)[skip_bytes:]

    def _header(self, file: pa.NativeFile, first_offset: int) -> bytes:
        read_size = _PEEK_BYTES
        while True:
            data = file.read_at(read_size, first_offset)
            if (match := _RECORD.match(data)) and match.end() < len(data):
                return match[0]
            if read_size > min(self.max_record_bytes + 1, file.size()):
                return b""
            read_size *= 4

    def _record_lengths(self, content: bytes) -> Iterator[int]:
        start = 0
        pattern = _RECORD if self.is_csv else _LINE
        while start < len(content):
            end = (
                match.end()
                if (match := pattern.match(content, start))
                else len(content)
            )
            yield end - start - content.endswith(b"\n", start, end)
            start = end
