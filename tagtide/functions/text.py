"""Case folding, tokenization and account handle extraction for post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first alternative consumes any whitespace-delimited token containing a tag, a handle or an
# HTML entity; the second captures the remaining words.
_WORD = r"\s[^\s#@&]*+[#@&]\S*+|([a-z]{3,})"
_HANDLE = r"@(?<![a-z0-9_]@)([a-z0-9_]+)"
_RETWEET_PREFIX = r"^RT @([A-Za-z0-9_]+):"


def fold_case(text: Column | str) -> Column:
    """Lowercase ``text``, mapping İ to a plain i because a combining dot would truncate a tag."""
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def fold_case_unicode(text: Column | str) -> Column:
    """Apply :func:`fold_case`, also mapping Σ to σ regardless of its position in the word."""
    return fold_case(F.replace(text, F.lit("Σ"), F.lit("σ")))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str = "text") -> Column:
    """Extract distinct words of three or more letters (a-z), excluding tags, handles and links."""
    marked_text = F.replace(fold_case(null_to_empty(text)), F.lit("://"), F.lit("#"))
    matches = F.regexp_extract_all(F.concat(F.lit(" "), marked_text), F.lit(_WORD), 1)
    return F.array_distinct(F.array_remove(matches, ""))


def extract_handles(text: Column | str = "text") -> Column:
    """Extract lowercased @handles from ``text``, ignoring email addresses."""
    return F.regexp_extract_all(fold_case(text), F.lit(_HANDLE), 1)


def extract_retweeted_author(text: Column | str = "text") -> Column:
    """Extract the handle from an ``RT @name:`` prefix, preserving case; empty if there is none."""
    return F.regexp_extract(null_to_empty(text), _RETWEET_PREFIX, 1)


def build_retweet_text(
    author: Column | str = "user_name", text: Column | str = "text"
) -> Column:
    """Build the untruncated retweet text for a post."""
    return F.concat(F.lit("RT @"), author, F.lit(": "), text)
