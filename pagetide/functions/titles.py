"""Page title parsing: tokenization, image detection, namespaces and percent-decoding."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions that identify a title as an image.
IMAGE_EXTENSIONS = ("jpg", "png", "gif")

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def extract_file_extension(title: Column) -> Column:
    """Return the lowercased text after a title's last dot, or null if there is no dot."""
    return F.when(title.contains("."), F.lower(F.substring_index(title, ".", -1)))


def is_image(title: Column, extensions: Sequence[str] = IMAGE_EXTENSIONS) -> Column:
    """Check whether a title's lowercased file extension is in `extensions`. Never returns null."""
    return F.coalesce(extract_file_extension(title).isin(*extensions), F.lit(False))


def strip_non_term_characters(text: Column) -> Column:
    """Remove every character other than a-z, 0-9 and the underscore."""
    # Java compiles a list of single characters into a lookup table, but tests ranges one by one.
    return F.regexp_replace(text, f"[^{string.ascii_lowercase}{string.digits}_]+", "")


def split_title_words(title: Column) -> Column:
    """Split a title on underscores, keeping empty strings."""
    return F.split(title, "_")


def terms_without_capitals(title: Column) -> Column:
    """Tokenize a title without lowercasing it first: `Front_Page` gives `ront` and `age`."""
    return F.array_remove(split_title_words(strip_non_term_characters(title)), "")


def title_terms(title: Column) -> Column:
    """A title's terms in order, repeats kept: `File:Old_Oak.JPG` gives `fileold` and `oakjpg`.

    Only underscores separate terms. Percent escapes are not decoded.
    """
    return terms_without_capitals(F.lower(title))


def build_bigrams(terms: Column) -> Column:
    """Return adjacent term pairs as an array of (first_term, second_term) structs."""
    pair_count = F.greatest(F.size(terms) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(terms, 1, pair_count).alias("first_term"),
        F.slice(terms, 2, pair_count).alias("second_term"),
    )


def namespace(title: Column) -> Column:
    """Return the prefix before the first colon, as in `Talk:Oak`, or "" for a plain article.

    A trailing colon or one followed by an underscore is punctuation, as in `Oak:_A_Tale`.
    """
    prefix = F.regexp_extract(title, r"\A([^:]*+):[^_]", 1)
    return F.when(title.contains(":"), prefix).otherwise("")


def percent_decoded(title: Column) -> Column:
    """Percent-decode a title once as UTF-8, preserving plus signs.

    Titles with a malformed escape or invalid UTF-8 are returned unchanged.
    """

    def decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    # The decoder replaces invalid bytes with U+FFFD, so mask existing occurrences before checking.
    masked = F.regexp_replace(title, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "?")
    is_decodable = (
        title.contains("%")
        & ~title.rlike(r"%(?!\p{XDigit}{2})")
        & ~decode(masked).contains(_REPLACEMENT_CHARACTER)
    )
    return F.when(is_decodable, decode(title)).otherwise(title)
