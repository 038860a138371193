"""Column expressions that extract hosts and sort keys from URLs and tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    split,
    trim,
    when,
)

from tallyhouse.llm.documents import sanitize_text

# Capture groups: scheme, host, port, and path including the query string.
_URL = r"^(?:(?:([A-Za-z][A-Za-z0-9+.-]*):)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)(?::([0-9]*))?)?([^#]*)"


def _part(url: Column | str, group: int) -> Column:
    return regexp_extract(trim(sanitize_text(url)), _URL, group)


def url_host(url: Column | str) -> Column:
    """Return the lowercase host without a trailing dot, or an empty string if the URL is null or has no host."""
    return rtrim(lower(_part(url, 2)), lit("."))


def reversed_host(host: Column) -> Column:
    """Convert ``blog.example.org`` to ``org,example,blog`` so that hosts sort by domain. Strip a leading ``www``."""
    return array_join(reverse(split(regexp_replace(host, r"^www\.", ""), r"\.")), ",")


def surt_key(url: Column | str) -> Column:
    """Return the SURT sort key used by web archives: ``org,example)/a?b`` for ``https://www.example.org/a?b#c``.

    The scheme, user info, default port and fragment are dropped. Keys contain no spaces or control characters.
    Null and empty URLs map to ``)/``.
    """
    port, path = _part(url, 3), _part(url, 4)
    is_default_port = (port == "") | concat(lower(_part(url, 1)), port).isin(
        "http80", "https443"
    )
    key = concat(
        reversed_host(url_host(url)),
        when(is_default_port, ")").otherwise(concat(lit(":"), port, lit(")"))),
        regexp_replace(path, "^/?", "/"),
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")
