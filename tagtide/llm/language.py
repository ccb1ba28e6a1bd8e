"""Language identification by compression (after Benedetto, Caglioti and Loreto, 2002).

Each language is modelled by a text sample, used as a raw-content Zstandard dictionary. A text is
assigned the language whose dictionary compresses it to the fewest bytes. Texts are compressed in
short blocks: in one long frame, matches within the text itself dominate and the margins vanish.
"""

from collections.abc import Mapping

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.columns import per_row, with_struct_fields
from tagtide.operators.mentions import prevent_filter_pushdown
from tagtide.runtime.scratch import materialize_with_metrics, release

UNDETERMINED = "und"

# Limit on the combined size of the dictionaries, since every task holds all of them in memory.
MAX_MODEL_BYTES = 64 * 1024**2

_BLOCK_BYTES = 2048


def fit_dictionaries(
    labelled_docs: DataFrame, excerpts: int = 1000, excerpt_chars: int = 128
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from a bounded sample of ``text``.

    Each language's texts are hashed into ``excerpts`` slots. Each slot keeps the text with the
    smallest hash and takes ``excerpt_chars`` characters from a hash-derived offset, so duplicates
    count once. Rows with a null language or no letter in their excerpt are ignored. Empty input
    returns no dictionaries.
    """
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)))
        + 1
    )
    excerpt = F.substring("text", start.cast("int"), excerpt_chars)
    sample, metrics = materialize_with_metrics(
        labelled_docs.select(
            "lang",
            text_hash.alias("draw"),
            prevent_filter_pushdown(excerpt).alias("excerpt"),
        )
        .filter(F.col("lang").isNotNull() & _has_letter("excerpt"))
        .groupBy("lang", F.pmod(F.xxhash64("draw"), F.lit(excerpts)).alias("slot"))
        .agg(F.min_by("excerpt", "draw").alias("excerpt")),
        bytes=F.sum(F.octet_length("excerpt") + F.octet_length("lang")),
    )
    if (metrics["bytes"] or 0) > MAX_MODEL_BYTES:
        raise ValueError(
            "Too many languages for dictionaries of this size; lower `excerpts`"
        )
    excerpts_by_lang: dict[str, list[str]] = {}
    for lang, _, text in sorted(sample.collect()):
        excerpts_by_lang.setdefault(lang, []).append(text)
    release(sample)
    return {
        lang: _normalise_text(" ".join(parts))
        for lang, parts in excerpts_by_lang.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

    ``score`` is a margin from 0 to 1: the fraction of bytes the best dictionary saves over the
    runner-up, or over no dictionary if there is only one language. A row is ``rejected`` if its
    score is below ``min_margin``, but ``lang_pred`` still holds the best guess. Ties go to the
    language that sorts first. If the text is null or has no letters, or ``dictionaries`` is empty,
    the row is labelled ``und`` with score 0 and rejected.
    """
    classify_udf = per_row(_Classifier(dictionaries), "lang_pred string, score double")
    scored = with_struct_fields(
        docs, classify_udf(F.when(_has_letter("text"), F.col("text")))
    )
    is_undetermined = F.col("lang_pred").isNull()
    return scored.withColumns(
        {
            "lang_pred": F.coalesce("lang_pred", F.lit(UNDETERMINED)),
            "rejected": is_undetermined | (F.col("score") < min_margin),
        }
    )


class _Classifier:
    """Language classifier. Compressors cannot be pickled, so each task builds its own lazily."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self.dictionaries = dict(dictionaries)
        self.compressors: dict[str, zstandard.ZstdCompressor] = {}

    def __call__(self, text: str | None) -> tuple[str | None, float]:
        if text is None or not self.dictionaries:
            return None, 0.0
        if not self.compressors:
            self.compressors = {
                lang: _build_compressor(raw) for lang, raw in self.dictionaries.items()
            }
        data = _normalise_text(text)
        blocks = [
            data[start : start + _BLOCK_BYTES]
            for start in range(0, len(data), _BLOCK_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, blocks)))

        sizes = sorted(
            (compressed_size(c), lang) for lang, c in self.compressors.items()
        )
        best_size, lang = sizes[0]
        runner_up_size = (
            sizes[1][0] if len(sizes) > 1 else compressed_size(_build_compressor(b""))
        )
        return lang, max(0.0, 1 - best_size / runner_up_size)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Allow 4-byte matches because words and syllables are short. Omit optional frame header fields.
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_DFAST,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=1,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalise_text(text: str) -> bytes:
    return f" {text.lower()} ".replace("\n", " ").encode()


def _has_letter(col_name: str) -> Column:
    return F.col(col_name).rlike(r"\p{L}")
