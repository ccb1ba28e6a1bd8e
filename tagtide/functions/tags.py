"""Hashtag extraction rules.

Hashtags appear in two places in a post: in a list literal such as ``['JabDay', 'Zorvexa']`` and
after ``#`` in the text. Each occurrence in either place is a *mention*, so a tag is normally
counted twice. A post's *tags* are its distinct mentions.

The default rule is ASCII-only and requires no word boundary: ``#Café`` yields ``caf`` and ``a#b2``
yields ``b2``. :func:`extract_unicode_tag_candidates` applies a stricter, Unicode-aware rule.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.text import fold_case, null_to_empty

# Default patterns for the lowercased list and text. Tags need at least two characters.
# Single-character list items are matched but not captured, so that their closing quote is not
# mistaken for an opening quote.
LIST_TAG_PATTERN = r"'(?:([a-z0-9_]{2,})|[a-z0-9_])'"
TEXT_TAG_PATTERN = r"#([a-z0-9_]{2,})"

# The first alternative consumes a '#' that follows a word character or is part of an HTML entity.
# A lookbehind would not work: Java steps back only half a surrogate pair for non-BMP letters.
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"
_UNICODE_TAG = rf"[{_WORD_CHARACTERS}&]#|#(?=([{_WORD_CHARACTERS}]+))"


def list_mentions(hashtags: Column | str = "hashtags") -> Column:
    """Extract mentions from the tag list, in order, as a non-null array."""
    matches = F.regexp_extract_all(
        fold_case(null_to_empty(hashtags)), F.lit(LIST_TAG_PATTERN), 1
    )
    return F.array_remove(matches, "")


def text_mentions(text: Column | str = "text") -> Column:
    """Extract mentions from the text, in order, as a non-null array."""
    return F.regexp_extract_all(
        fold_case(null_to_empty(text)), F.lit(TEXT_TAG_PATTERN), 1
    )


def mentions(
    hashtags: Column | str = "hashtags", text: Column | str = "text"
) -> Column:
    """Return the mentions in the tag list followed by those in the text."""
    return F.concat(list_mentions(hashtags), text_mentions(text))


def tag_set(hashtags: Column | str = "hashtags", text: Column | str = "text") -> Column:
    """Return a post's distinct tags, sorted ascending so that equal sets give equal arrays."""
    return F.sort_array(F.array_distinct(mentions(hashtags, text)))


def has_tag_list(hashtags: str = "hashtags") -> Column:
    """Check that the tag list is neither null nor ``[]``. Supports Parquet predicate pushdown."""
    return F.col(hashtags).isNotNull() & (F.col(hashtags) != "[]")


def extract_unicode_tag_candidates(text: Column | str = "text") -> Column:
    """Extract the Unicode word characters after each ``#`` that starts a token, preserving case."""
    return F.regexp_extract_all(text, F.lit(_UNICODE_TAG), 1)


def is_unicode_tag(candidate: Column) -> Column:
    """Check whether a tag candidate has at least two characters and contains a letter."""
    return (F.length(candidate) > 1) & candidate.rlike(r"\p{L}")
