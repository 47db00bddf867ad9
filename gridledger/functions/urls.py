"""Resolve URLs according to RFC 3986. Percent-encoding is never added or removed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.columns import ColumnOrName

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_PARTS = rf"(?s)^((?:{_SCHEME})?(?://[^/?#]*+)?)([^?#]*+)(.*)"
_ORIGIN, _PATH, _QUERY_AND_FRAGMENT = 1, 2, 3


def resolve_urls(base_url: ColumnOrName, hrefs: Column) -> Column:
    """Resolve an array of possibly relative URLs against ``base_url``. Null elements stay null."""
    absolute_urls = F.transform(
        hrefs, lambda href: F.concat(_base_url_prefix(base_url, href), href)
    )
    return F.transform(absolute_urls, _remove_dot_segments)


def url_file_name(url: ColumnOrName) -> Column:
    """Return the last path segment, without query, fragment or ``;`` parameters. The result may be empty."""
    segment = F.substring_index(F.regexp_extract(url, _PARTS, _PATH), "/", -1)
    return F.substring_index(segment, ";", 1)


def _base_url_prefix(base_url: ColumnOrName, href: Column) -> Column:
    """Return the prefix of ``base_url`` needed to make ``href`` absolute."""
    origin = F.regexp_extract(base_url, _PARTS, _ORIGIN)
    path = F.regexp_extract(base_url, _PARTS, _PATH)
    return (
        F.when(href.startswith("//"), F.regexp_extract(base_url, "^" + _SCHEME, 0))
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), F.concat(origin, path))
        .when(href.rlike("^" + _SCHEME), "")
        .when(href.rlike(r"^(?:#|\z)"), F.substring_index(base_url, "#", 1))
        .otherwise(
            F.concat(origin, F.regexp_extract(path, "(?s)^(.*)/", 1), F.lit("/"))
        )
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    path = F.regexp_replace(F.regexp_extract(url, _PARTS, _PATH), r"/\.\.?\z", "$0/")
    resolved = F.concat(
        F.regexp_extract(url, _PARTS, _ORIGIN),
        F.aggregate(
            F.regexp_extract_all(path, F.lit("/([^/]*)")),
            F.substring_index(path, "/", 1),
            apply_segment,
        ),
        F.regexp_extract(url, _PARTS, _QUERY_AND_FRAGMENT),
    )
    return F.when(url.contains("/."), resolved).otherwise(url)
