"""Information-theoretic sanitisation of personal data (PII), using only DataFrame operations.

Patterns detect the protected entities: addresses and numbers that identify a person. Removing them is not enough,
because other terms can disclose them. Following Sánchez and Batet (2016), a term ``t`` reveals an entity ``c`` if

    PMI(c; t) >= IC(c) / alpha,   where PMI(c; t) = log(p(c, t) / (p(c) p(t))) and IC(c) = -log p(c).

The probabilities are relative document frequencies. With ``alpha`` = 1 a term must identify the entity with
certainty; larger values also catch partial disclosure. A revealing term is replaced by its most specific
generalisation that is safe under the same test, or removed if there is none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyloom.llm.corpus import select_standard_columns, inner_join_narrow
from tidyloom.llm.spans import (
    SpanPattern,
    sort_by_start,
    select_fields,
    find_spans,
    let,
    matches,
    compute_running_max_ends,
    replace_spans,
)
from tidyloom.operators.joins import lookup, with_group_aggregates
from tidyloom.runtime import materialize, spread

Generalisation = Callable[[Column], Column]

GENERALISED, REMOVED = "generalised", "removed"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Ensures that a disclosure exactly at the threshold is detected despite floating-point error.
_TOLERANCE = 1e-9
# Salts the term-entity join with one block per this many entities in a text. Does not affect results.
ENTITIES_PER_BLOCK = 256


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    return F.length(_extract_digits(value)).between(12, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep the search linear on long runs.
PII_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    SpanPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ipv4_address
    ),
    SpanPattern(
        "card", r"[0-9](?:[ -]?[0-9]){11,}+", "", _is_card_number, _extract_digits
    ),
    SpanPattern(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
)


def phrases(kind: str, entities: Iterable[str]) -> SpanPattern:
    """Build a case-insensitive, whole-word pattern for additional protected entities, such as names or diagnoses."""
    literals = [
        r"\Q" + entity.replace(r"\E", r"\E\\E\Q") + r"\E"
        for entity in entities
        if entity
    ]
    alternation = "|".join(sorted(literals, key=len, reverse=True)) or "(?!)"
    return SpanPattern(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def generalise_by_prefix(length: int) -> Generalisation:
    """Generalise terms of at least ``2 * length`` characters to a prefix: 02139 to 02*, or a name to its initial."""
    return lambda term: F.when(
        F.length(term) >= 2 * length, F.concat(F.left(term, F.lit(length)), F.lit("*"))
    )


def generalise_by_taxonomy(taxonomy: Mapping[str, str]) -> Generalisation:
    """Generalise lowercase terms to broader concepts, shown in brackets, using a small lookup map."""
    concept_map = F.create_map(
        *[
            F.lit(part)
            for term, concept in taxonomy.items()
            for part in (term, f"[{concept}]")
        ]
    )
    return lambda term: F.try_element_at(concept_map, term)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for which entities are protected and how strictly.

    A term must co-occur with an entity in at least ``min_support`` distinct texts to count as revealing it.
    ``generalisations`` are ordered from specific to general and return null where they do not apply. A revealing
    term is replaced in the documents that mention its entity, or in all documents if ``everywhere`` is set.
    """

    identifiers: Sequence[SpanPattern] = PII_PATTERNS
    alpha: float = 1.1
    min_support: int = 2
    generalisations: Sequence[Generalisation] = (
        generalise_by_prefix(3),
        generalise_by_prefix(1),
    )
    everywhere: bool = False

    def __post_init__(self) -> None:
        if self.alpha < 1:
            raise ValueError(
                "No term discloses more than all of an entity: alpha must be at least 1."
            )

    def forms(self, term: Column) -> Column:
        """Return an array of a lowercase term followed by its generalisations."""
        return F.array_compact(
            F.array(term, *[generalise(term) for generalise in self.generalisations])
        )

    def entity(self, span: Column) -> Column:
        canonical_values = [
            F.when(span["kind"] == pattern.kind, pattern.canonical(span["value"]))
            for pattern in self.identifiers
        ]
        return F.xxhash64(span["kind"], F.coalesce(*canonical_values))

    def reveals(
        self,
        joint_count_col: str,
        entity_count_col: str,
        form_count_col: str,
        n_docs: int,
    ) -> Column:
        """Evaluate the disclosure test on the named document-count columns."""
        information_content = F.log(n_docs / F.col(entity_count_col))
        pmi = information_content + F.log(
            F.col(joint_count_col) / F.col(form_count_col)
        )
        return (pmi > _TOLERANCE) & (
            pmi >= information_content / self.alpha - _TOLERANCE
        )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, the sanitised ``text`` and the ``spans`` replaced in the original.

    Spans have ``kind``, ``start``, ``end`` and ``replacement``, and are sorted by start, then by policy order. The
    kind is an identifier's kind, ``generalised`` or ``removed``. Null text becomes an empty string. Duplicate rows
    and rows with null ids are sanitised like any other; duplicates count towards probabilities but not support.
    """
    df = spread(select_standard_columns(docs, id_column, text_column))
    scanned_df = df.withColumn("found", find_spans(F.col("text"), policy.identifiers))
    is_at_risk = F.lit(policy.everywhere) | (F.size("found") > 0)
    at_risk_df = materialize(scanned_df.filter(is_at_risk), "exposed")
    texts = materialize(
        at_risk_df.groupBy("text_hash").agg(
            F.first("text").alias("text"),
            F.first("found").alias("found"),
            F.count("*").alias("copies"),
        ),
        "exposed_texts",
    )
    replacements = _build_term_replacements(
        texts, _find_revealing_forms(df, texts, docs.count(), policy), policy
    )
    combined_df = lookup(at_risk_df, replacements, ["text_hash"]).unionByName(
        scanned_df.filter(~is_at_risk), allowMissingColumns=True
    )

    def mask_identifier(span: Column) -> Column:
        mask = F.format_string("[%s]", F.upper(span["kind"]))
        return F.struct(
            *select_fields(span, "kind", "start", "end"), mask.alias("replacement")
        )

    def drop_covered_terms(spans: Column) -> Column:
        def null_if_covered_term(span: Column, max_end: Column) -> Column:
            return F.when(
                ~span["kind"].isin(GENERALISED, REMOVED) | (span["end"] > max_end), span
            )

        return F.array_compact(
            F.zip_with(spans, compute_running_max_ends(spans), null_if_covered_term)
        )

    sorted_spans = sort_by_start(
        F.concat(F.transform("found", mask_identifier), F.coalesce("terms", F.array()))
    )
    result = combined_df.withColumn("spans", let(sorted_spans, drop_covered_terms))
    text = replace_spans(
        F.col("text"), F.col("spans"), lambda span: span["replacement"]
    )
    return result.select("doc_id", text.alias("text"), "spans")


def _extract_term_forms(
    texts: DataFrame, policy: SanitisationPolicy, *keep: str
) -> DataFrame:
    """Return one row per distinct term or generalisation in each text, in the ``form`` column."""

    def add_generalisations(terms: Column) -> Column:
        levels = [
            F.array_compact(F.transform(terms, generalise))
            for generalise in policy.generalisations
        ]
        return F.array_distinct(F.concat(terms, *levels))

    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0))
    forms = let(F.transform(words, lambda word: F.lower(word)), add_generalisations)
    return texts.select(*keep, F.explode(forms).alias("form"))


def _find_entity_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per text and ``entity`` that meets the minimum support, with the entity's document count.

    Entities that occur in exactly the same texts have identical statistics, so only one representative is kept.
    A long address list is therefore joined to its terms once instead of once per address.
    """
    entities = F.array_distinct(F.transform("found", lambda span: policy.entity(span)))
    mentions = texts.select("text_hash", "copies", F.explode(entities).alias("entity"))
    supported_entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("support"),
            F.bit_xor("text_hash").alias("texts"),
        )
        .filter(F.col("support") >= policy.min_support)
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return (
        lookup(mentions, supported_entities.drop("texts"), ["entity"])
        .filter("with_entity IS NOT NULL")
        .select("text_hash", "copies", "entity", "with_entity")
    )


def _co_occurrences(
    suspects: DataFrame, mentions: DataFrame, is_possible: Column, min_support: int
) -> DataFrame:
    """Return the (form, entity) pairs in each text, pruning pairs that cannot reach ``min_support`` texts.

    A pair that occurs in two texts must occur outside the entity's ``busiest`` text, the one with the most entities.
    Pairs are therefore generated only from the other texts and then looked up in that one. This keeps the cost of
    a long address list linear in its length.
    """
    n_blocks = F.ceil(F.col("n_entities") / ENTITIES_PER_BLOCK)
    rank_key = F.struct("n_entities", "text_hash")
    join_keys = ["text_hash", "n_entities"]
    ranked_df = with_group_aggregates(
        mentions, ["entity"], "text_hash", F.max(rank_key).alias("busiest")
    )
    flagged_df = materialize(
        ranked_df.withColumn(
            "busiest", (rank_key == F.col("busiest")) & (min_support > 1)
        ),
        "mentions",
    )
    entities = flagged_df.filter("NOT busiest").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    forms = suspects.withColumn("block", F.pmod(F.xxhash64("form"), n_blocks))
    pairs = materialize(
        forms.join(entities.hint("merge"), [*join_keys, "block"])
        .filter(is_possible)
        .drop("block"),
        "pairs",
    )
    candidate_pairs = lookup(
        pairs.select("entity", "form").distinct(),
        flagged_df.filter("busiest"),
        ["entity"],
    )
    return pairs.unionByName(
        materialize(candidate_pairs.join(suspects, [*join_keys, "form"]), "pairs")
    )


def _find_revealing_forms(
    rows: DataFrame, texts: DataFrame, n_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``text_hash`` and ``form`` for each form that reveals an entity mentioned in the same text."""
    text_aggregates = F.max("with_entity").alias("most"), F.count("*").alias(
        "n_entities"
    )
    mentions = materialize(_find_entity_mentions(texts, policy), "mentions")
    mentions = materialize(
        with_group_aggregates(mentions, ["text_hash"], "entity", *text_aggregates),
        "mentions",
    )
    text_stats = mentions.select("text_hash", "most", "n_entities").distinct()
    frequencies = (
        _extract_term_forms(rows, policy)
        .groupBy("form")
        .agg(F.count("*").alias("with_form"))
    )
    forms = _extract_term_forms(
        inner_join_narrow(texts, text_stats, ["text_hash"]), policy, *text_stats.columns
    )
    # Prune early: most forms are too common to reveal an entity even if they occurred in all of its documents.
    is_candidate = policy.reveals("most", "most", "with_form", n_docs) & (
        F.col("with_form") >= policy.min_support
    )
    candidates = materialize(
        lookup(forms, frequencies, ["form"]).filter(is_candidate).drop("most"),
        "suspects",
    )
    can_reveal = policy.reveals("with_entity", "with_entity", "with_form", n_docs)
    pairs = _co_occurrences(
        candidates, mentions.drop("most"), can_reveal, policy.min_support
    )
    revealing_pairs = (
        pairs.groupBy("entity", "form", "with_entity", "with_form")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("support"))
        .filter(F.col("support") >= policy.min_support)
        .filter(policy.reveals("together", "with_entity", "with_form", n_docs))
        .select("entity", "form", "together")
    )
    return (
        lookup(pairs, revealing_pairs, ["entity", "form"])
        .filter("together IS NOT NULL")
        .select("text_hash", "form")
    )


def _build_term_replacements(
    texts: DataFrame, revealing_forms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``text_hash`` and the spans of each text's revealing ``terms``, with their replacements."""
    join_keys = ["form"] if policy.everywhere else ["text_hash", "form"]
    revealing_forms = materialize(
        revealing_forms.select(*join_keys, F.lit(True).alias("reveals")).distinct(),
        "revealing",
    )
    if not policy.everywhere:
        texts = inner_join_narrow(
            texts, revealing_forms.select("text_hash").distinct(), ["text_hash"]
        )
    occurrences = (
        texts.select("text_hash", F.inline(matches(F.col("text"), _TERM_PATTERN)))
        .select(
            "text_hash",
            "start",
            "end",
            let(F.lower("value"), policy.forms).alias("forms"),
        )
        .withColumn("form", F.explode("forms"))
    )
    safe_form = F.get(F.array_except("forms", "unsafe"), 0)
    kind = F.when(safe_form.isNull(), REMOVED).otherwise(GENERALISED)
    span = F.struct(
        kind.alias("kind"),
        "start",
        "end",
        F.coalesce(safe_form, F.lit("[REMOVED]")).alias("replacement"),
    )
    return (
        lookup(occurrences, revealing_forms, join_keys)
        .filter("reveals")
        .groupBy("text_hash", "start", "end", "forms")
        .agg(F.collect_list("form").alias("unsafe"))
        .filter(F.array_contains("unsafe", F.col("forms")[0]))
        .groupBy("text_hash")
        .agg(F.collect_list(span).alias("terms"))
    )
