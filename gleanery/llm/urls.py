"""Column expressions that parse and canonicalize URLs without failing on malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

# Query parameters that track the traffic source and do not identify the resource.
TRACKING_PARAMETERS = ("utm_[a-z]+", "fbclid", "gclid", "msclkid")
# Characters that are equivalent to their percent-encoded form (RFC 3986, section 2.3).
UNRESERVED = "[A-Za-z0-9._~-]"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def url_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII letters.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _lower_ascii(_extract_url_part(url, "://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, ``www.``, the host's trailing dot, ports 80 and 443, the
    fragment and tracking parameters. Lowercases the host, defaults the path to ``/`` and sorts the
    remaining parameters. Decodes percent-encoded unreserved characters, uppercases other escapes
    and resolves ``.`` and ``..`` path segments.
    """
    url = when(url.contains("%"), _normalize_percent_encoding(url)).otherwise(url)
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", "")
    path = regexp_replace(url_path(url), r"\A\z", "/")
    path = when(url.contains("/."), _remove_dot_segments(path)).otherwise(path)
    parameters = split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&")
    drop_pattern = rf"(?i)\A(({'|'.join(TRACKING_PARAMETERS)})(=|\z)|\z)"
    query = array_join(
        sort_array(F.filter(parameters, lambda p: ~p.rlike(drop_pattern))), "&"
    )
    canonical = concat(host, path, regexp_replace(query, r"\A(?!\z)", "?"))
    return when(_extract_url_part(url, "://([^/?#]?)") != "", canonical)


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        hex_digits = upper(substring(part, 2, 2))
        character = char(conv(hex_digits, 16, 10).cast("int"))
        escape = concat(lit("%"), hex_digits)
        prefix = when(character.rlike(UNRESERVED), character).otherwise(escape)
        normalized = concat(prefix, substr(part, lit(4)))
        return when(part.rlike(r"\A%\p{XDigit}{2}"), normalized).otherwise(part)

    return array_join(transform(split(url, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = left(acc, length(acc) - length(substring_index(acc, "/", -1)) - 1)
        child = concat(acc, segment)
        return (
            when(segment == "/.", acc).when(segment == "/..", parent).otherwise(child)
        )

    # A trailing dot segment refers to a directory, so append a slash.
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    return aggregate(segments, lit(""), apply_segment)
