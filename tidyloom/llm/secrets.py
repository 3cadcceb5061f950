"""Secret detection and redaction, with structural validation of encoded secrets.

Column expressions find plaintext credentials and candidates for encoded secrets: ASCII-armoured blocks, base64 or
hex runs, and dot-separated tokens. Only the candidates leave the JVM. Each is decoded and reported only if it parses
as a private key (DER, OpenSSH or OpenPGP, with consistent nested lengths) or as a token whose header declares an
algorithm that matches its signature. Certificates, public keys, images and placeholders are therefore not redacted.
Each candidate is scanned in full: from every line, after every structure and in every block of a decoded bundle.
A key's lines may be concatenated string literals, prefixed with comment or quote markers, or JSON-escaped.
No shuffle is required.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.corpus import select_standard_columns, text_or_empty
from tidyloom.llm.key_formats import LINE_BREAK, BASE64_CHAR, find_valid_secrets
from tidyloom.llm.spans import (
    SpanPattern,
    sort_by_start,
    select_fields,
    find_spans,
    replace_spans,
)
from tidyloom.runtime import spread

MASK = "[SECRET]"
_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_JSON_BASE64_CHAR = rf"(?:{BASE64_CHAR}|\\/)"

CREDENTIAL_PATTERNS = (
    SpanPattern(
        "assign",
        _ASSIGNMENT_PATTERN,
        accept=lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1))
        >= 8,
    ),
    SpanPattern("access", "AKIA[A-Z0-9]{12,}", "AKIA"),
    SpanPattern("hex", "[0-9a-f]{32,}"),
)
_CANDIDATE_PATTERNS = (
    SpanPattern(
        "armoured",
        "-----BEGIN [A-Z0-9 ]++-----(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----",
        "-----BEGIN ",
    ),
    SpanPattern("token", r"e(?<![\w-]e)[wy][\w-]{8,}+(?:\.[\w-]*+){2,}+", "."),
    SpanPattern(
        "encoded",
        rf"{BASE64_CHAR}{{40,}}+(?:(?<={BASE64_CHAR}{{40}}){LINE_BREAK}{BASE64_CHAR}++)*+={{0,2}}",
    ),
    SpanPattern(
        "encoded",
        rf"{_JSON_BASE64_CHAR}{{40,}}+(?:{LINE_BREAK}{_JSON_BASE64_CHAR}++)*+={{0,2}}",
        r"\/",
    ),
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def _validate_candidates(candidates: list[dict]) -> list[tuple[str, int, int]]:
    """Return the secret spans among one text's sorted candidates. A validated block's body is not reported twice."""
    spans, max_end = [], 0
    for candidate in candidates:
        if candidate["end"] > max_end:
            offset = candidate["start"]
            for kind, start, end in find_valid_secrets(
                candidate["kind"], candidate["value"]
            ):
                if offset + end > max_end:
                    spans.append((kind, max(offset + start, max_end), offset + end))
                    max_end = offset + end
    return spans


def _validate_candidates_batch(candidates: pa.Array) -> pa.Array:
    return pa.array(
        [
            _validate_candidates(row_candidates)
            for row_candidates in candidates.to_pylist()
        ],
        _SPANS_TYPE,
    )


def _scan_and_redact(df: DataFrame) -> DataFrame:
    """Scan ``text`` and add ``spans`` (sorted by start, plaintext credentials first on ties) and ``redacted``."""
    text = text_or_empty(F.col("text"))
    plaintext_spans = F.transform(
        find_spans(text, CREDENTIAL_PATTERNS),
        lambda span: F.struct(*select_fields(span, "kind", "start", "end")),
    )
    validate_udf = F.arrow_udf(
        _validate_candidates_batch, "array<struct<kind: string, start: int, end: int>>"
    )
    # Spark cannot run a Python UDF whose argument contains a lambda. The explode keeps them in separate plan nodes.
    return (
        df.withColumn(
            "candidates",
            F.explode_outer(
                F.array(sort_by_start(find_spans(text, _CANDIDATE_PATTERNS)))
            ),
        )
        .withColumn(
            "spans",
            sort_by_start(F.concat(plaintext_spans, validate_udf("candidates"))),
        )
        .withColumn(
            "redacted",
            replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit(MASK)),
        )
    )


def scan_secrets(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per document with ``doc_id``, the redacted ``text`` and the secret ``spans`` in the original.

    Each row is scanned independently, regardless of its id. Null text becomes an empty string with no spans.
    """
    scanned_df = _scan_and_redact(
        spread(select_standard_columns(docs, id_column, text_column))
    )
    return scanned_df.select("doc_id", F.col("redacted").alias("text"), "spans")


def redact_secrets(
    docs: DataFrame, *, text_column: str = "text", length_column: str | None = None
) -> DataFrame:
    """Mask secrets in ``docs``, keeping all rows and columns. Rows with no secrets or with null text are unchanged.

    ``length_column`` names a character-count column to update for rows whose text changes.
    """
    aliases = [
        "text" if name == text_column else f"kept_{index}"
        for index, name in enumerate(docs.columns)
    ]
    updates = {"text": F.col("redacted")}
    if length_column is not None:
        alias = aliases[docs.columns.index(length_column)]
        updates[alias] = F.when(
            F.col("redacted") != F.col("text"), F.length("redacted")
        ).otherwise(F.col(alias))
    return (
        _scan_and_redact(docs.toDF(*aliases))
        .withColumns(updates)
        .select(*aliases)
        .toDF(*docs.columns)
    )
