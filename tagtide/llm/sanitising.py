"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Masking an address is not enough if a nearby surname or street name re-identifies the person. The
information content of entity ``c`` is ``IC(c) = -log P(c)``, of which a term ``t`` discloses
``PMI(c, t) = log(P(c, t) / (P(c) P(t)))``. Probabilities are estimated over the whole corpus. A
term that reaches the disclosure threshold is replaced by its most specific safe generalisation,
or removed if it has none.

With raw counts, any word that occurs once fully discloses an entity in the same text. The PMI is
therefore discounted by the probability that the co-occurrence is coincidental. The discount shrinks
as the pair co-occurs in more texts and as the term gets closer to the entity.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tagtide.llm.columns import per_row, join_lookup, with_struct_fields
from tagtide.llm.identifiers import Span, canonicalise, find_identifiers
from tagtide.operators.balance import attach, broadcast_if_small
from tagtide.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

_WORD = re.compile(r"\w+")
_LETTERS = re.compile(r"[^\W\d_]+")
_STEM_CHARS = 3
_MAX_TERMS_IN_MEMORY = 500_000

# Per-row overhead in a broadcast table, excluding string data.
_ROW_BYTES = 48


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the disclosure threshold for co-occurring terms.

    Identifiers are always protected, as are the given ``names`` (case-insensitive). A term
    co-occurs with an entity in every document that contains both, regardless of distance. It is
    *disclosing* if its discounted PMI is at least ``max_disclosure`` of the entity's information
    content. ``taxonomy`` maps a lower-case term to a broader one; unlisted terms are generalised
    to a prefix.

    ``name_odds`` are the prior odds that a capitalised word adjacent to an entity is associated
    with it, and ``word_odds`` those for any other word. Both are divided by the distance in words.
    A word contained in the entity, such as a surname in an address, gets ``name_odds`` at any
    distance.
    """

    max_disclosure: float = 0.9
    names: Sequence[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    name_odds: float = 100.0
    word_odds: float = 10.0

    def protected(self, text: str) -> list[Span]:
        """Return the spans of all protected entities in ``text``, sorted by start offset."""
        name_spans = (
            [Span("name", *m.span()) for m in self._names.finditer(text)]
            if self.names
            else []
        )
        return sorted(find_identifiers(text) + name_spans, key=lambda span: span.start)

    def broader(self, term: str) -> list[str]:
        """Return the generalisations of ``term``, most specific first."""
        if term not in self.taxonomy:
            return [f"{term[:_STEM_CHARS]}*"] if len(term) > _STEM_CHARS else []
        chain = [term]
        while (parent := self.taxonomy.get(chain[-1])) and parent not in chain:
            chain.append(parent)
        return chain[1:]

    def terms(self, words: Iterable[str]) -> set[str]:
        """Return the lower-cased ``words`` and their generalisations."""
        lowered = set(map(str.lower, words))
        return lowered.union(*map(self.broader, lowered))

    @cached_property
    def _names(self) -> re.Pattern:
        alternatives = "|".join(
            map(re.escape, sorted(self.names, key=len, reverse=True))
        )
        return re.compile(rf"(?<!\w)(?:{alternatives})(?!\w)", re.IGNORECASE)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``pii_spans`` and ``sanitised_text`` to a DataFrame with a ``text`` column.

    ``pii_spans`` lists ``kind``, ``start`` and exclusive ``end`` in code points, sorted by start.
    The kind is an identifier type, ``name``, or ``term`` for a word that discloses an entity in
    the same text; a text without entities is never changed. In ``sanitised_text``, entities are
    masked with placeholders such as ``[EMAIL]``, and disclosing terms are generalised or replaced
    with ``[REMOVED]``.

    A null text has no spans and stays null. Every row counts towards the probabilities, but
    duplicate texts count once when testing for chance co-occurrence, so duplication alone does not
    reduce the discount.
    """
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    extract_udf = per_row(
        lambda text: _extract_entities_and_terms(text or "", policy),
        "mentions array<struct<entity: binary, gaps: array<int>, spelled: array<string>>>, "
        "terms array<struct<term: string, places: array<int>, capitalised: boolean>>",
    )
    extracted, num_docs = materialize_with_count(
        with_struct_fields(texts, extract_udf("text")).drop("text")
    )
    texts_with_entities = materialize(
        extracted.filter(F.size("mentions") > 0)
        .groupBy("text_hash")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("mentions", "terms")),
        )
    )
    release(extracted)
    disclosing_terms = materialize(
        _find_disclosing_terms(
            texts_with_entities,
            _compute_document_frequencies(texts, policy),
            num_docs,
            policy,
        )
    )
    terms_to_replace, metrics = materialize_with_metrics(
        texts_with_entities.select("text_hash", F.explode("terms.term").alias("term"))
        .join(disclosing_terms, "term")
        .join(
            texts_with_entities.select("text_hash", F.inline("mentions")),
            ["text_hash", "entity"],
            "semi",
        )
        .groupBy("text_hash")
        .agg(F.collect_set("term").alias("pii_spans")),
        bytes=F.sum(F.octet_length(F.concat_ws(" " * 16, "pii_spans")) + _ROW_BYTES),
    )
    release(texts_with_entities, disclosing_terms)

    sanitise_udf = per_row(
        lambda text, terms: _sanitise_text(text, set(terms or ()), policy),
        "pii_spans array<struct<kind: string, start: int, end: int>>, sanitised_text string",
    )
    terms_lookup = broadcast_if_small(terms_to_replace, metrics["bytes"])
    flagged = join_lookup(docs, F.xxhash64("text"), terms_lookup)
    return with_struct_fields(flagged, sanitise_udf("text", "pii_spans"))


def _find_disclosing_terms(
    texts_with_entities: DataFrame,
    doc_frequencies: DataFrame,
    num_docs: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach the disclosure threshold."""
    mentions = texts_with_entities.select("text_hash", "copies", F.inline("mentions"))
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), F.count("*").alias("entity_texts")
    )
    # A more frequent term cannot reach the threshold, even if it is in all the entity's documents.
    max_doc_freq = F.col("with_entity") * F.pow(
        num_docs / F.col("with_entity"), 1 - policy.max_disclosure
    )
    mentions = attach(
        mentions, entity_counts.withColumn("ceiling", F.ceil(max_doc_freq)), "entity"
    )
    max_freq_by_text = mentions.groupBy("text_hash").agg(
        F.max("ceiling").alias("text_ceiling")
    )
    terms = texts_with_entities.join(max_freq_by_text, "text_hash").select(
        *max_freq_by_text.columns, F.inline("terms")
    )
    rare_terms = attach(terms, doc_frequencies, "term").filter(
        F.col("with_term") <= F.col("text_ceiling")
    )
    # Test pairs that cannot occur in another text early, so only the disclosing ones are shuffled.
    may_recur = (F.col("entity_texts") > 1) & (F.col("with_term") > F.col("copies"))
    return (
        rare_terms.join(mentions, "text_hash")
        .filter(F.col("with_term") <= F.col("ceiling"))
        .withColumn("odds", _association_odds(policy))
        .filter(
            may_recur | _discloses_entity(F.col("copies"), F.lit(1), num_docs, policy)
        )
        .groupBy("entity", "with_entity", "entity_texts", "term", "with_term")
        .agg(
            F.count("*").alias("texts"),
            *(F.sum(c).alias(c) for c in ("copies", "odds")),
        )
        .filter(_discloses_entity(F.col("copies"), F.col("texts"), num_docs, policy))
        .select("entity", "term")
    )


def _discloses_entity(
    joint_count: Column, num_texts: Column, num_docs: int, policy: SanitisationPolicy
) -> Column:
    """Check whether a term's discounted PMI with an entity reaches the disclosure threshold.

    The pair co-occurs in ``joint_count`` rows, which contain ``num_texts`` distinct texts.
    """
    information_content = F.log(num_docs / F.col("with_entity"))
    discount = _cooccurrence_chernoff_bound(joint_count, num_texts, num_docs) / (
        1 + F.col("odds") / F.col("entity_texts")
    )
    discounted_pmi = (1 - discount) * (
        information_content + F.log(joint_count / F.col("with_term"))
    )
    return (discounted_pmi > 0) & (
        discounted_pmi >= policy.max_disclosure * information_content
    )


def _cooccurrence_chernoff_bound(
    joint_count: Column, num_texts: Column, num_docs: int
) -> Column:
    """Return the Chernoff bound on the probability of chance co-occurrence in ``num_texts`` texts.

    The first co-occurrence is not evidence, since every term must occur in some text. Duplicates
    of the entity's texts are excluded too.
    """
    hits = num_texts - 1
    misses = F.col("with_term") - joint_count
    entity_trials = F.col("entity_texts") - 1
    background_trials = num_docs - F.col("with_entity")

    def kl_term(observed: Column, trials: Column) -> Column:
        expected = (hits + misses) * F.try_divide(
            trials, entity_trials + background_trials
        )
        return F.coalesce(
            observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    hit_divergence = kl_term(hits, entity_trials)
    return F.when(
        hit_divergence > 0, F.exp(-hit_divergence - kl_term(misses, background_trials))
    ).otherwise(1.0)


def _association_odds(policy: SanitisationPolicy) -> Column:
    """Estimate term-entity association odds in one text from case, distance and containment."""
    base_odds = F.when(F.col("capitalised"), policy.name_odds).otherwise(
        policy.word_odds
    )
    is_in_entity = F.array_contains("spelled", F.col("term"))
    return F.when(is_in_entity, policy.name_odds).otherwise(
        base_odds / _distance_to_entity()
    )


def _distance_to_entity() -> Column:
    """Return the minimum distance in words from a term to an entity, where 1 means adjacent.

    An entity at gap ``n`` lies just before word ``n``.
    """

    def min_distance(position: Column) -> Column:
        return F.array_min(
            F.transform(
                "gaps", lambda gap: F.greatest(gap - position, position - gap + 1)
            )
        )

    return F.array_min(F.transform("places", min_distance))


def _compute_document_frequencies(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Count the documents containing each ``term`` outside entity spans, as ``with_term``."""

    def to_record_batch(counts: Counter) -> pa.RecordBatch:
        terms = pa.array(counts.keys(), pa.string())
        frequencies = pa.array(counts.values(), pa.int64())
        return pa.record_batch({"term": terms, "count": frequencies})

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for text in (
            value.as_py() or "" for batch in batches for value in batch["text"]
        ):
            tokens = set(_mask_spans(text, policy.protected(text)).split())
            counts.update(policy.terms(_WORD.findall(" ".join(tokens))))
            if len(counts) > _MAX_TERMS_IN_MEMORY:
                yield to_record_batch(counts)
                counts.clear()
        yield to_record_batch(counts)

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term string, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))


def _extract_entities_and_terms(
    text: str, policy: SanitisationPolicy
) -> tuple[list[tuple], list[tuple]]:
    """Extract entity mentions and terms, or return two empty lists if ``text`` has no entities.

    Mentions are (digest, gaps, contained terms); terms are (term, positions, is capitalised).
    """
    spans = policy.protected(text)
    if not spans:
        return [], []
    word_starts = []
    word_positions = defaultdict(list)
    for position, word in enumerate(_WORD.finditer(_mask_spans(text, spans))):
        word_starts.append(word.start())
        word_positions[word[0]].append(position)
    entity_positions = defaultdict(set)
    term_positions = defaultdict(list)
    for span in spans:
        entity_positions[canonicalise(text, span)].add(
            bisect_left(word_starts, span.start)
        )
    for word, positions in word_positions.items():
        for term in policy.terms([word]):
            term_positions[term] += positions
    capitalised = policy.terms(word for word in word_positions if word[0].isupper())
    mentions = []
    for entity, positions in entity_positions.items():
        contained_terms = policy.terms(_LETTERS.findall(entity.partition(":")[2]))
        mentions.append(
            (xxh3_128_digest(entity.encode()), list(positions), list(contained_terms))
        )
    return mentions, [
        (term, positions, term in capitalised)
        for term, positions in term_positions.items()
    ]


def _sanitise_text(
    text: str | None, disclosing_terms: set[str], policy: SanitisationPolicy
) -> tuple[list, str | None]:
    if text is None:
        return [], None
    spans = policy.protected(text)
    edits = [(span, f"[{span.kind.upper()}]") for span in spans]
    for word in _WORD.finditer(_mask_spans(text, spans)) if disclosing_terms else ():
        if (term := word[0].lower()) in disclosing_terms:
            safe_terms = (
                broader
                for broader in policy.broader(term)
                if broader not in disclosing_terms
            )
            edits.append((Span("term", *word.span()), next(safe_terms, "[REMOVED]")))
    edits.sort(key=lambda edit: edit[0].start)
    return [span for span, _ in edits], _apply_edits(text, edits)


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace ``spans`` in ``text`` with spaces, preserving character offsets."""
    parts, cursor = [], 0
    for _, start, end in spans:
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _apply_edits(text: str, edits: list[tuple[Span, str]]) -> str:
    """Replace each span. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span, replacement in edits:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
