"""All keys, tokens and passwords in these tests are synthetic: structurally valid, with arbitrary content."""

import base64
import json
import textwrap
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table
from tidyloom.llm.key_formats import find_first_valid_secret, find_valid_secrets
from tidyloom.llm.secrets import redact_secrets, scan_secrets

random_bytes = Random(0).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data, headers=""):
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(encode_base64(data), 64)}\n-----END {label}-----"


def make_jwt(header, *parts):
    parts = (json.dumps(header).encode(), *parts)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(64)) for _ in range(8)]
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
PKCS8_KEY = encode_der(
    0x30, encode_der(2, b"\0"), RSA_ALGORITHM_ID, encode_der(4, RSA_KEY)
)
ENCRYPTED_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, random_bytes(96)),
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
)
OPENSSH_KEY = OPENSSH_HEADER + encode_length_prefixed(
    random_bytes(51), b"same" * 2 + random_bytes(88)
)
PGP_KEY = (
    b"\x95\x00\x46\x04"
    + random_bytes(4)
    + b"\x01"
    + random_bytes(64)
    + b"\xcd\x03ann"
    + b"\xc2\xc0\x08"
    + random_bytes(200)
)
SIGNED_JWT = make_jwt({"alg": "HS256", "typ": "JWT"}, b'{"sub":"1"}', random_bytes(32))

SECRETS = [
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA_KEY)),
    ("rsa_private_key", encode_base64(RSA_KEY)),
    ("rsa_private_key", textwrap.fill(encode_base64(RSA_KEY), 76)),
    ("ec_private_key", EC_KEY.hex().upper()),
    ("ec_private_key", encode_base64(encode_pem("EC PRIVATE KEY", EC_KEY).encode())),
    ("pkcs8_private_key", encode_pem("PRIVATE KEY", PKCS8_KEY).replace("\n", "\\n")),
    ("encrypted_private_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED_KEY)),
    (
        "encrypted_private_key",
        encode_pem(
            "RSA PRIVATE KEY", random_bytes(96), "DEK-Info: AES-128-CBC,00FF\n\n"
        ),
    ),
    ("openssh_private_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH_KEY)),
    ("pgp_private_key", encode_pem("PGP PRIVATE KEY BLOCK", PGP_KEY, "Version: 1\n\n")),
    ("signed_token", SIGNED_JWT),
    (
        "encrypted_token",
        make_jwt(
            {"alg": "dir", "enc": "A128GCM"},
            b"",
            random_bytes(12),
            random_bytes(40),
            random_bytes(16),
        ),
    ),
]
NON_SECRETS = [
    encode_pem(
        "PUBLIC KEY",
        encode_der(0x30, RSA_ALGORITHM_ID, encode_der(3, random_bytes(140))),
    ),
    encode_pem("RSA PRIVATE KEY", RSA_KEY[:-9]),
    encode_pem("RSA PRIVATE KEY", RSA_KEY[:8] + b"\x41" + RSA_KEY[9:]),
    "-----BEGIN PRIVATE KEY-----\n<your key here>\n-----END PRIVATE KEY-----",
    make_jwt({"alg": "HS256"}, b"{}", random_bytes(20)),
    make_jwt({"alg": "none"}, b"{}", b""),
    make_jwt({"name": "no header"}, b"{}", random_bytes(32)),
    *[encode_base64(random_bytes(90)) for _ in range(200)],
]


def test_reports_only_structurally_valid_candidates(spark):
    texts = [
        f"😀 see {candidate}\nand more"
        for candidate in [*[secret for _, secret in SECRETS], *NON_SECRETS]
    ]
    rows = collect_by_id(scan_secrets(make_documents_df(spark, texts)))
    for doc_id, (kind, secret) in enumerate(SECRETS):
        assert [tuple(span) for span in rows[doc_id].spans] == [
            (kind, 6, 6 + len(secret))
        ]
        assert rows[doc_id].text == "😀 see [SECRET]\nand more"
    assert [rows[doc_id].text for doc_id in range(len(SECRETS), len(texts))] == texts[
        len(SECRETS) :
    ]


KEY_FORMATTERS = {
    "joined literals": lambda lines: "key = "
    + " +\n    ".join(f'"{line}\\n"' for line in lines),
    "leading operators": lambda lines: "key = "
    + "\n    + ".join(f"'{line}'" for line in lines),
    "adjacent bytes": lambda lines: "key = ("
    + "\r\n    ".join(f'b"{line}\\n"' for line in lines)
    + ")",
    "list": lambda lines: json.dumps(lines, indent=2),
    "script comment": lambda lines: "\n".join(f"  # {line}" for line in lines),
    "line comment": lambda lines: "\n".join(f"// {line}" for line in lines),
    "block comment": lambda lines: "\n".join(f" * {line}" for line in lines),
    "quoted mail": lambda lines: "\r\n".join(f"> > {line}" for line in lines),
    "escaped slashes": lambda lines: json.dumps("\n".join(lines)).replace("/", "\\/"),
    "escaped twice": lambda lines: json.dumps(json.dumps("\r\n".join(lines))),
}


def test_masks_keys_embedded_in_code_and_email(spark):
    pem_blocks = [
        encode_pem("PRIVATE KEY", data)
        for data in (RSA_KEY, EC_KEY, PKCS8_KEY, ENCRYPTED_KEY, OPENSSH_KEY, PGP_KEY)
    ]
    keys = [
        *[block.split("\n") for block in pem_blocks],
        *[block.split("\n")[1:-1] for block in pem_blocks],
    ]
    cases = [
        (formatter(lines), formatter(["[SECRET]"]))
        for formatter in KEY_FORMATTERS.values()
        for lines in keys
    ]
    cases += [
        (textwrap.indent(pem_blocks[0], "+"), "+[SECRET]"),
        (pem_blocks[0].replace("+", "\\u002B"), "[SECRET]"),
    ]
    cases += [
        (formatter(NON_SECRETS[0].split("\n")),) * 2
        for formatter in KEY_FORMATTERS.values()
    ]
    rows = collect_by_id(
        scan_secrets(make_documents_df(spark, [text for text, _ in cases]))
    )
    assert [rows[doc_id].text for doc_id in range(len(cases))] == [
        masked for _, masked in cases
    ]


def make_ed25519_key():
    """Return a base64-encoded Ed25519 key, which is 64 characters long with no padding."""
    return encode_base64(
        encode_der(
            0x30,
            encode_der(2, b"\0"),
            encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
            encode_der(4, encode_der(4, random_bytes(32))),
        )
    )


def test_masks_every_secret_within_a_candidate(spark):
    public_key = encode_der(0x30, RSA_ALGORITHM_ID, encode_der(3, random_bytes(141)))
    digest = random_bytes(32).hex().upper()
    certificate = encode_pem("CERTIFICATE", public_key)
    private_key = encode_pem("EC PRIVATE KEY", EC_KEY)
    cases = {
        "\n".join(make_ed25519_key() for _ in range(3)): "[SECRET]\n[SECRET]\n[SECRET]",
        f"{make_ed25519_key()}\\n{make_ed25519_key()}{make_ed25519_key()}": "[SECRET]\\n[SECRET][SECRET]",
        f"{digest}\r\n  {make_ed25519_key()}\n{digest}": f"{digest}\r\n  [SECRET]\n{digest}",
        f"{SIGNED_JWT}\n{make_ed25519_key()}": "[SECRET]\n[SECRET]",
        f"{SIGNED_JWT}.{SIGNED_JWT}": "[SECRET].[SECRET]",
        encode_base64(f"{certificate}\n{private_key}\n".encode()): "[SECRET]",
        encode_base64(
            f"{private_key}\n{NON_SECRETS[3]}\n{private_key}".encode()
        ): "[SECRET][SECRET]",
        encode_base64(public_key + EC_KEY): encode_base64(public_key + EC_KEY)[
            : 4 * len(public_key) // 3
        ]
        + "[SECRET]",
    }
    rows = collect_by_id(scan_secrets(make_documents_df(spark, cases)))
    assert [rows[doc_id].text for doc_id in range(len(cases))] == list(cases.values())


@pytest.mark.parametrize("width", range(40, 44))
def test_detects_all_key_formats_among_unrelated_lines(width):
    raw_secrets = [
        RSA_KEY,
        EC_KEY,
        PKCS8_KEY,
        ENCRYPTED_KEY,
        OPENSSH_KEY,
        PGP_KEY,
        SIGNED_JWT.encode(),
        encode_pem("EC PRIVATE KEY", EC_KEY).encode(),
    ]
    keys = [
        *[encode_base64(data).rstrip("=") for data in raw_secrets],
        EC_KEY.hex(),
        f"0x{RSA_KEY.hex()}",
    ]
    text = "\n".join(
        line for key in keys for line in ("A" * width, key, key, "Z" * width)
    )
    assert [
        text[start:end] for _, start, end in find_valid_secrets("encoded", text)
    ] == [key for key in keys for _ in "12"]


def test_plaintext_credential_detection_matches_reference_regexes(spark):
    rng = Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "AKIA",
        "ABCDEFGHIJKL",
        "0123456789abcdef" * 2,
        "short",
        *"=:\"'  é\n",
    ]
    texts = [
        "token=token:abcdefgh",
        "",
        None,
        *["".join(rng.choices(fragments, k=25)) for _ in range(400)],
    ]
    rows = collect_by_id(scan_secrets(make_documents_df(spark, texts)))
    assert [
        list(map(tuple, rows[doc_id].spans)) for doc_id in range(len(texts))
    ] == list(map(brute_force.credentials, texts))


@pytest.mark.parametrize(
    "start",
    [b"", b"\x30", b"\x30\x82", b"\xc5", b"ey.", b"openssh-key-v1\0", b"-----BEGIN "],
)
@given(rest=st.binary(min_size=30, max_size=200))
def test_malformed_encodings_do_not_raise(start, rest):
    for candidate_type, candidate in (
        ("encoded", encode_base64(start + rest)),
        ("armoured", encode_pem("X", start + rest)),
    ):
        assert find_first_valid_secret(candidate_type, candidate)[1] <= len(candidate)


def test_handles_duplicates_nulls_and_very_long_texts(spark):
    filler = "Z" * 400_000 + " -----BEGIN X----- " * 10_000
    rows = [
        (1, f"token={SIGNED_JWT}."),
        (1, f"token={SIGNED_JWT}."),
        (None, None),
        (2, filler + SIGNED_JWT),
    ]
    expected = [(1, "[SECRET]"), (1, "[SECRET]"), (None, ""), (2, filler + "[SECRET]")]
    assert_same_rows(
        scan_secrets(make_documents_df_with_ids(spark, rows)).drop("spans"), expected
    )
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_redaction_changes_only_rows_with_secrets(spark):
    rows = [(1, "my passwd: correct-horse!", 25), (2, "nothing", 99), (3, None, None)]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, n_chars long", rows)
    )
    result = redact_secrets(docs, length_column="n_chars")
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "text", "n_chars"), [(1, "my [SECRET]!", 12), *rows[1:]]
    )
