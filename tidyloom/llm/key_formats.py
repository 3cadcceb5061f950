"""Detect private keys and signed tokens by decoding candidates and validating their structure."""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import accumulate

# DER tags, and the object identifiers of password-based encryption in PKCS #5 and PKCS #12.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_MAX_NESTING = 16
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP secret-key packet tag, packet versions and public-key algorithm IDs.
_PGP_SECRET_KEY = 5
_PGP_VERSIONS = (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025)
    ),
}

_ARMOUR_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----((?:(?!-----BEGIN ).)*?)-----END [A-Z0-9 ]+-----\s*",
    re.DOTALL,
)
# Separators between the lines of a key in source code, JSON and email. These behave the same in Java and Python regex.
_ESCAPED_NEWLINE = r"(?:\\{1,2}r)?\\{1,2}n"
_STRING_CONCATENATION = r"""["'`][ \t]*+[+,.&\\]?\s*+(?:[+.][ \t]*+)?b?["'`]"""
_LINE_PREFIX = r"(?:[ \t]*+(?:[#>*;%|]++|(?://++|--)(?=\s)))*+[ \t]*+"
LINE_BREAK = rf"(?:(?:{_ESCAPED_NEWLINE})?{_STRING_CONCATENATION}|{_ESCAPED_NEWLINE}|\\?\r?\n{_LINE_PREFIX})"
BASE64_CHAR = "[A-Za-z0-9+/_-]"

_LINE_BREAK_PATTERN = re.compile(rf"{LINE_BREAK}|\\r|\r")
_FORMATTING_PATTERN = re.compile(r"\s|\\(?=/)")
_UNICODE_ESCAPE_PATTERN = re.compile(r"\\u(00[0-9A-Fa-f]{2})")
_ENCODED_LINE_PATTERN = re.compile(rf"{LINE_BREAK}|({BASE64_CHAR}+)=*")
_HEX = re.compile("[0-9A-Fa-f]{40,}")
_DECODED_TOKEN = re.compile(rb"ey[\w+/=-]*+(?:\.[\w+/=-]*+){2,4}\s*")

# (secret kind, start offset, end offset)
Span = tuple[str, int, int]


def _try_parse(
    parse: Callable[..., tuple[str | None, int]], *args: object
) -> tuple[str | None, int]:
    try:
        return parse(*args)
    except (ValueError, RecursionError):
        return None, 0


def _decode_base64(text: str) -> bytes:
    trimmed = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(
        trimmed.replace("-", "+").replace("_", "/") + "=" * (-len(trimmed) % 4),
        validate=True,
    )


def _read_bytes(data: bytes, start: int, length: int) -> tuple[bytes, int]:
    if start + length > len(data):
        raise ValueError("A declared length runs past the end.")
    return bytes(data[start : start + length]), start + length


def _parse_der_element(
    data: bytes, start: int, depth: int = 0
) -> tuple[int, bytes | list, int]:
    """Parse a DER element and return its tag, content and end offset.

    Constructed content is returned as a list of (tag, content) children, which must fill the declared length exactly.
    """
    (tag, length), start = _read_bytes(data, start, 2)
    if length == 0x80 or depth > _MAX_NESTING:
        raise ValueError("Not a definite encoding.")
    if length > 0x80:
        length_bytes, start = _read_bytes(data, start, length - 0x80)
        length = int.from_bytes(length_bytes)
    content, end = _read_bytes(data, start, length)
    if not tag & _CONSTRUCTED:
        return tag, content, end
    children, offset = [], 0
    while offset < length:
        child_tag, child, offset = _parse_der_element(content, offset, depth + 1)
        children.append((child_tag, child))
    return tag, children, end


def _parse_der_key(data: bytes) -> tuple[str | None, int]:
    _, children, end = _parse_der_element(data, 0)
    tags = [tag for tag, _ in children]
    values = [value for _, value in children]
    integers = [int.from_bytes(value) for tag, value in children if tag == _INTEGER]
    if tags == [_SEQUENCE, _OCTETS]:
        is_encrypted = any(
            tag == _OID and value.startswith(_PASSWORD_SCHEMES)
            for tag, value in values[0]
        )
        return "encrypted_private_key" if is_encrypted else None, end
    if (
        tags[:2] == [_INTEGER, _SEQUENCE]
        and integers == [3]
        and [tag for tag, _ in values[1][:1]] == [_OID]
    ):
        return "key_store", end
    if tags[:1] != [_INTEGER] or integers[0] > 1:
        return None, end
    if tags == [_INTEGER] * 9:
        return "rsa_private_key", end
    if tags == [_INTEGER] * 6:
        return "dsa_private_key", end
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and integers == [1]
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_private_key", end
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and [
        tag for tag, _ in values[1][:1]
    ] == [_OID]:
        return (
            "pkcs8_private_key"
            if _parse_der_element(values[2], 0)[2] == len(values[2])
            else None
        ), end
    return None, end


def _parse_openssh_key(data: bytes) -> tuple[str | None, int]:
    def read_string(start: int) -> tuple[bytes, int]:
        length_bytes, start = _read_bytes(data, start, 4)
        return _read_bytes(data, start, int.from_bytes(length_bytes))

    cipher, offset = read_string(len(_OPENSSH_MAGIC))
    for _ in ("key derivation", "its options"):
        _, offset = read_string(offset)
    n_keys, offset = _read_bytes(data, offset, 4)
    _, offset = read_string(offset)
    private, end = read_string(offset)
    # An unencrypted private section starts with two identical checkint values.
    is_valid = (
        len(private) >= 16
        and len(private) % 8 == 0
        and (cipher != b"none" or private[:4] == private[4:8])
    )
    return (
        "openssh_private_key" if is_valid and int.from_bytes(n_keys) == 1 else None
    ), end


def _parse_pgp_packet(data: memoryview, offset: int) -> tuple[int, bytes, int]:
    """Parse an OpenPGP packet and return its tag, body and end offset."""
    (tag_byte, length_octet), _ = _read_bytes(data, offset, 2)
    if tag_byte < 0x80:
        raise ValueError("Not a packet.")
    if tag_byte < 0xC0:
        length_bytes, offset = _read_bytes(data, offset + 1, 1 << (tag_byte & 3))
        tag = tag_byte >> 2 & 15
        length = int.from_bytes(length_bytes)
    else:
        length_bytes, offset = _read_bytes(
            data,
            offset + 1,
            1 if length_octet < 192 else 2 if length_octet < 255 else 5,
        )
        tag = tag_byte & 63
        length = int.from_bytes(length_bytes[-4:]) - (
            0xC000 - 192 if len(length_bytes) == 2 else 0
        )
    return tag, *_read_bytes(data, offset, length)


def _parse_pgp_key(
    data: memoryview, may_end: Callable[[int], bool]
) -> tuple[str | None, int]:
    """Parse a secret-key packet and subsequent packets, up to the next key or the last offset ``may_end`` accepts."""
    tag, body, offset = _parse_pgp_packet(data, 0)
    if not (
        tag == _PGP_SECRET_KEY
        and len(body) > 32
        and body[0] in _PGP_VERSIONS
        and body[5] in _PGP_ALGORITHMS
    ):
        return None, 0
    end = 0
    with suppress(ValueError):
        while True:
            end = offset if may_end(offset) else end
            tag, _, next_offset = _parse_pgp_packet(data, offset)
            if tag == _PGP_SECRET_KEY:
                return "pgp_private_key", offset
            offset = next_offset
    return "pgp_private_key" if end else None, end


def _parse_decoded_token(
    text: str, may_end: Callable[[int], bool]
) -> tuple[str | None, int]:
    """Parse a token by trying each allowed end offset, longest first.

    Tokens have no length field, so the next line can look like a continuation of the signature.
    """
    for end in filter(may_end, range(len(text), 0, -1)):
        kind, length = _try_parse(_parse_token, text[:end])
        if kind and length == end:
            return kind, end
    return _parse_token(text.strip())[0], len(text)


def _parse_decoded_key(
    data: memoryview, may_end: Callable[[int], bool]
) -> tuple[str | None, int]:
    """Return the secret kind (None if not a secret) and the length of the structure at the start of ``data``."""
    if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
        return _parse_openssh_key(data)
    if token_match := _DECODED_TOKEN.match(data):
        return _parse_decoded_token(token_match[0].decode("ascii"), may_end)
    (first_byte,), _ = _read_bytes(data, 0, 1)
    return (
        _parse_der_key(data)
        if first_byte == _SEQUENCE
        else _parse_pgp_key(data, may_end)
    )


def _parse_armoured_body(body: str) -> tuple[str | None, int]:
    lines = _LINE_BREAK_PATTERN.split(
        _UNICODE_ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), body)
    )
    # A line prefix can look like base64 (e.g. "+" in a diff). It also precedes the END line, so detect it there.
    if len(lines) > 2 and all(line.startswith(lines[-1]) for line in lines[1:]):
        lines = [line.removeprefix(lines[-1]) for line in lines]
    encoded = _FORMATTING_PATTERN.sub(
        "", "".join(line for line in lines if ":" not in line)
    ).partition("=")[0]
    if "DEK-Info:" in body:
        n_bytes = len(_decode_base64(encoded))
        return (
            "encrypted_private_key" if n_bytes >= 32 and n_bytes % 8 == 0 else None
        ), len(body)
    return next(
        (kind for kind, _, _ in _scan_encoded_chars(encoded, [0, len(encoded)])), None
    ), len(body)


def _find_armoured_secrets(text: str) -> Iterator[Span]:
    for block in _ARMOUR_PATTERN.finditer(text):
        if kind := _try_parse(_parse_armoured_body, block[1])[0]:
            yield kind, *block.span()


class _DecodedBuffer:
    """Hex (``bits=4``) or base64 (``bits=6``) text, decoded once and reused for all offsets aligned with ``origin``."""

    def __init__(self, encoded: str, origin: int, stop: int, bits: int) -> None:
        chunk = encoded[origin:stop]
        self.data = (
            bytes.fromhex(chunk[: len(chunk) // 2 * 2])
            if bits == 4
            else _decode_base64(chunk)
        )
        self.origin = origin
        self.bits = bits
        self.tried = set()

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Convert a decoded byte range to a character range in the encoded text."""
        return self.origin + 8 * start // self.bits, self.origin - (
            -8 * end // self.bits
        )

    def structures(
        self, start: int, line_ends: set[int]
    ) -> Iterator[tuple[str | None, int, int]]:
        """Yield consecutive unvisited structures from character offset ``start``. The kind is None for non-secrets."""
        offset = (start - self.origin) * self.bits // 8

        def may_end(length: int) -> bool:
            return (
                offset + length == len(self.data)
                or self.span(offset, offset + length)[1] in line_ends
            )

        while offset not in self.tried:
            self.tried.add(offset)
            kind, length = _try_parse(
                _parse_decoded_key, memoryview(self.data)[offset:], may_end
            )
            if length:
                yield kind, *self.span(offset, offset + length)
            offset += length


def _scan_encoded_chars(encoded: str, line_offsets: list[int]) -> Iterator[Span]:
    """Yield, in order, secrets that start at a line boundary, follow another structure, or are ASCII-armoured."""
    hex_runs = [(0, 0), *[run.span() for run in _HEX.finditer(encoded)]]
    line_ends = set(line_offsets)
    buffers = {}
    matches = []
    pending = line_offsets[-2::-1]
    while pending:
        candidate_start = pending.pop()
        data_start = candidate_start + 2 * encoded.startswith("0x", candidate_start)
        hex_start, hex_end = hex_runs[
            bisect_right(hex_runs, (data_start, len(encoded))) - 1
        ]
        if hex_end - data_start >= 40:
            buffer_key = hex_start + (data_start - hex_start) % 2, hex_end, 4
        else:
            data_start = candidate_start
            buffer_key = (candidate_start % 4, len(encoded), 6)
        if buffer_key not in buffers:
            buffers[buffer_key] = _DecodedBuffer(encoded, *buffer_key)
            for kind, *byte_range in _find_armoured_secrets(
                buffers[buffer_key].data.decode("latin-1")
            ):
                start, end = buffers[buffer_key].span(*byte_range)
                # Also mask any data encoded together with the block, such as its certificate.
                matches.append(
                    (
                        start,
                        end,
                        kind,
                        start if start in line_ends else min(candidate_start, start),
                    )
                )
        for kind, start, end in buffers[buffer_key].structures(data_start, line_ends):
            if end not in line_ends:
                pending.append(end)
            if kind:
                matches.append(
                    (
                        start,
                        end,
                        kind,
                        candidate_start if start == data_start else start,
                    )
                )
    prev_end = 0
    for _, end, kind, start in sorted(matches, key=lambda match: (match[0], -match[1])):
        if end > prev_end:
            yield kind, max(start, prev_end), end
            prev_end = end


def _find_encoded_secrets(text: str) -> Iterator[Span]:
    lines = [line for line in _ENCODED_LINE_PATTERN.finditer(text) if line[1]]
    line_offsets = [0, *accumulate(len(line[1]) for line in lines)]
    for kind, start, end in _scan_encoded_chars(
        "".join(line[1] for line in lines), line_offsets
    ):
        first = bisect_right(line_offsets, start) - 1
        last = bisect_left(line_offsets, end) - 1
        text_end = (
            lines[last].end()
            if end == line_offsets[last + 1]
            else lines[last].start() + end - line_offsets[last]
        )
        yield kind, lines[first].start() + start - line_offsets[first], text_end


def _parse_token(text: str) -> tuple[str | None, int]:
    parts = text.split(".")
    header = json.loads(_decode_base64(parts[0]))
    if (
        not isinstance(header, dict)
        or not isinstance(header.get("alg"), str)
        or len(parts) < 3
    ):
        return None, 0
    if "enc" in header:
        is_valid = (
            len(parts) == 5
            and len(_decode_base64(parts[2])) in (12, 16)
            and len(_decode_base64(parts[4])) in (16, 24, 32)
        )
        return "encrypted_token" if is_valid else None, len(text)
    is_valid = len(_decode_base64(parts[2])) in _SIGNATURE_BYTES.get(header["alg"], ())
    return "signed_token" if is_valid else None, len(".".join(parts[:3]))


def _find_tokens(text: str) -> Iterator[Span]:
    parts, start, prev_end = text.split("."), 0, 0
    for index, part in enumerate(parts[:-2]):
        if start >= prev_end:
            kind, length = _try_parse(_parse_token, ".".join(parts[index : index + 5]))
            if kind:
                prev_end = start + length
                yield kind, start, prev_end
        start += len(part) + 1


def find_valid_secrets(candidate_type: str, candidate: str) -> Iterator[Span]:
    """Yield every secret in an ``armoured``, ``encoded`` or ``token`` candidate, in order and without overlaps."""
    with suppress(ValueError):
        yield from {
            "armoured": _find_armoured_secrets,
            "encoded": _find_encoded_secrets,
            "token": _find_tokens,
        }[candidate_type](candidate)


def find_first_valid_secret(
    candidate_type: str, candidate: str
) -> tuple[str | None, int]:
    """Return the kind and end offset of the first secret in ``candidate``, or ``(None, 0)`` if there is none."""
    return next(
        ((kind, end) for kind, _, end in find_valid_secrets(candidate_type, candidate)),
        (None, 0),
    )
