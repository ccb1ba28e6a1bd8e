"""Detect benchmark contamination in a corpus with a positional inverted index, in pure Spark SQL.

Every word of the corpus is stored as a posting: term, document and position. A phrase matches where
the posting lists of its terms, each shifted back by the term's offset, share a position. The lists
are intersected starting from the rarest term, so the long posting lists of common words are read
only for the few candidate documents in which the rare terms already match.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.columns import document_key, join_lookup, without_keys
from tagtide.operators.balance import attach, broadcast_if_small
from tagtide.runtime.scratch import materialize, materialize_with_metrics, release

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Estimated size of a row in a broadcast table, excluding its strings.
_ROW_BYTES = 48


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``position`` (zero-based) and ``term`` for every word of every document.

    Persist the index to check multiple benchmarks with :func:`find_phrases`.
    """
    words = docs.select(document_key().alias("doc"), "text").select(
        "doc", F.posexplode(_words("text")).alias("position", "word")
    )
    return words.select("doc", "position", _lower_ascii(F.col("word")).alias("term"))


def extract_benchmark_phrases(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return ``item_id``, ``words`` and their hash ``phrase`` for each distinct n-gram of an item.

    An item with fewer than ``window`` words yields one phrase; an item without words yields none.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        "item_id", F.transform(_words("text"), _lower_ascii).alias("all")
    )
    length = F.least(F.size("all"), F.lit(window))

    def get_ngram(start: Column) -> Column:
        return F.transform(
            F.sequence(start, start + length - 1), lambda i: F.get("all", i)
        )

    ngrams = F.transform(F.sequence(F.lit(0), F.size("all") - length), get_ngram)
    phrases = items.filter(F.size("all") > 0).select(
        "item_id", F.explode(ngrams).alias("words")
    )
    return phrases.distinct().withColumn("phrase", F.xxhash64("words"))


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``phrase``, ``doc``, ``start`` and the matched ``positions`` for every phrase match.

    With ``slop`` 0 the words must be consecutive. Otherwise each may be up to ``slop`` positions
    from its expected position relative to the phrase's rarest word, which matches passages with
    inserted or swapped words. ``exact`` distinguishes exact matches from approximate ones.
    """
    terms = _RankedTerms.of(index, phrases)
    is_rarest = F.col("rank") == 1
    rarest_postings = terms.lists(index, is_rarest).join(
        terms.ranked(is_rarest), "term"
    )
    candidates = rarest_postings.select(
        "phrase",
        "length",
        "doc",
        (F.col("position") - F.col("offset")).alias("start"),
        F.array("position").alias("positions"),
        F.lit(True).alias("exact"),
    )
    pair_matches, metrics = materialize_with_metrics(
        _intersect_postings(candidates, index, terms, 2, 2, slop),
        bytes=F.count("*") * _ROW_BYTES,
    )
    candidate_docs = broadcast_if_small(
        pair_matches.select("doc").distinct(), metrics["bytes"]
    )
    pruned_index = index.join(candidate_docs, "doc", "semi")
    matches = materialize(
        _intersect_postings(
            pair_matches, pruned_index, terms, 3, terms.longest, slop
        ).drop("length")
    )
    release(pair_matches, terms.table)
    return matches


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Annotate documents (``doc_id``, ``text``) with benchmark (``item_id``, ``text``) overlap.

    ``n_words`` is the document's word count, ``hit_positions`` lists the word positions covered by
    any benchmark n-gram, ``item_ids`` is the sorted list of matching items, and ``contaminated``
    flags any hit. A null or empty text has no words in either input, and an empty benchmark leaves
    all documents clean. Duplicate documents get the same result, duplicate items count once, and
    an item with a null id produces hits but is not listed.
    """
    index = materialize(build_inverted_index(docs))
    phrases = materialize(extract_benchmark_phrases(benchmark, window))
    matches = find_phrases(index, phrases, slop)
    hits = matches.select("doc", F.explode("positions").alias("hit"))
    matched_items = matches.join(phrases, "phrase").select("doc", "item_id")
    last_positions = index.groupBy("doc.doc_id", "doc.text_hash").agg(
        F.max("position").alias("last")
    )
    last_positions = last_positions.select(
        F.struct("doc_id", "text_hash").alias("doc"), "last"
    )
    doc_stats = materialize(
        last_positions.unionByName(hits, allowMissingColumns=True)
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            (F.max("last").cast("long") + 1).alias("n_words"),
            F.sort_array(F.collect_set("hit")).alias("hit_positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    release(index, phrases, matches)
    annotated = join_lookup(docs, document_key(), doc_stats).withColumns(
        {
            "n_words": F.coalesce("n_words", F.lit(0)),
            "hit_positions": F.coalesce("hit_positions", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )
    return annotated.withColumn("contaminated", F.size("hit_positions") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, keeping the schema of ``docs``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Documents are
    joined only against the contaminated keys, rather than against statistics for every document.
    """
    index = materialize(build_inverted_index(docs))
    phrases = materialize(extract_benchmark_phrases(benchmark, window))
    matches = find_phrases(index, phrases, slop)
    clean_docs = without_keys(docs, document_key(), matches.select("doc").distinct())
    release(index, phrases, matches)
    return clean_docs


@dataclass(frozen=True)
class _RankedTerms:
    """The ``term`` at each ``offset`` of each ``phrase``, with ``rank`` 1 for the rarest."""

    table: DataFrame
    bytes: int
    longest: int

    @classmethod
    def of(cls, index: DataFrame, phrases: DataFrame) -> "_RankedTerms":
        distinct_phrases = phrases.select("phrase", "words").distinct()
        terms, metrics = materialize_with_metrics(
            distinct_phrases.select(
                "phrase",
                F.size("words").alias("length"),
                F.posexplode("words").alias("offset", "term"),
            ),
            bytes=F.sum(F.octet_length("term") + _ROW_BYTES),
            longest=F.max("length"),
        )
        vocabulary = broadcast_if_small(
            terms.select("term").distinct(), metrics["bytes"]
        )
        frequencies = index.join(vocabulary, "term", "semi").groupBy("term").count()
        phrase_window = Window.partitionBy("phrase")
        # Drop phrases with a term that is missing from the corpus, since they cannot match.
        ranked = materialize(
            attach(terms, frequencies, "term")
            .withColumn("known", F.count("*").over(phrase_window))
            .withColumn(
                "rank", F.row_number().over(phrase_window.orderBy("count", "offset"))
            )
            .filter(F.col("known") == F.col("length"))
            .drop("known", "count")
        )
        release(terms)
        return cls(ranked, metrics["bytes"] or 0, metrics["longest"] or 0)

    def ranked(self, condition: Column, *columns: str) -> DataFrame:
        """Return rows matching ``condition``, or their distinct ``columns``, broadcast if small."""
        df = self.table.filter(condition)
        return broadcast_if_small(
            df.select(*columns).distinct() if columns else df, self.bytes
        )

    def lists(self, index: DataFrame, condition: Column) -> DataFrame:
        """Return postings for terms matching ``condition``; duplicate documents count once."""
        return index.join(self.ranked(condition, "term"), "term", "semi").distinct()


def _intersect_postings(
    matches: DataFrame,
    index: DataFrame,
    terms: _RankedTerms,
    min_rank: int,
    max_rank: int,
    slop: int,
) -> DataFrame:
    """Keep matches whose terms ranked ``min_rank`` to ``max_rank`` all align within ``slop``."""
    in_rank_range = F.col("rank").between(min_rank, max_rank)
    probes = (
        matches.join(terms.ranked(in_rank_range, "phrase", "offset", "term"), "phrase")
        .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
        .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
    )
    n_required = F.least("length", F.lit(max_rank)) - min_rank + 1
    n_exact = F.size(F.collect_set(F.when(F.col("shift") == 0, F.col("offset"))))
    confirmed = (
        probes.join(terms.lists(index, in_rank_range), ["term", "doc", "position"])
        .groupBy("phrase", "length", "doc", "start")
        .agg(
            F.array_union(F.first("positions"), F.collect_set("position")).alias(
                "positions"
            ),
            (F.first("exact") & (n_exact == n_required)).alias("exact"),
            F.size(F.collect_set("offset")).alias("present"),
        )
        .filter(F.col("present") == n_required)
    )
    return confirmed.drop("present").unionByName(
        matches.filter(F.col("length") < min_rank)
    )


def _words(column_name: str) -> Column:
    return F.regexp_extract_all(column_name, F.lit(_WORD), 0)


def _lower_ascii(word: Column) -> Column:
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )
