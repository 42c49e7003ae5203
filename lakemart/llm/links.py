"""URL parsing and normalization, and extraction of redirects and canonical links from HTML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    substr,
    when,
)

from lakemart.llm.corpus import ascii_lower

HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER = r"^(utm_\w+|gclid|fbclid|ref)(=|$)|^$"

# Link and meta tags; comments and scripts are matched only to skip them.
HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)
CANONICAL_TAG = r"""(?i)^link\b[^>]*\srel\s*=\s*(["'][\w\s-]*)?\bcanonical\b"""
REFRESH_TAG = r"""(?i)^meta\b[^>]*\shttp-equiv\s*=\s*["']?refresh\b"""
CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
REFRESH_TARGET = (
    r"""(?i)\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)


def host(url: Column) -> Column:
    """Return the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column) -> Column:
    """Return the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Return a normalized key shared by equivalent URLs. A URL without a host matches only itself.

    Strips the scheme, user, ``www.``, default port, trailing slash, fragment and tracking parameters.
    """
    domain = regexp_replace(host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(TRACKING_PARAMETER),
    )
    query = array_join(sort_array(parameters), "&")
    normalized = concat(domain, rtrim(path(url), lit("/")), lit("?"), query)
    return when(_extract_url_part(url, 1) != "", normalized).otherwise(
        concat(lit("#"), url)
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and absolute ``target`` of each canonical link and meta refresh in ``html``."""
    tags = array_remove(regexp_extract_all("html", lit(HEAD_TAGS), lit(1)), "")
    tag = col("tag")
    reference = when(
        tag.rlike(CANONICAL_TAG), regexp_extract(tag, CANONICAL_TARGET, 1)
    ).when(tag.rlike(REFRESH_TAG), regexp_extract(tag, REFRESH_TARGET, 1))
    return (
        pages.filter(_extract_url_part(col("url"), 1) != "")
        .select("url", explode(tags).alias("tag"))
        .select("url", replace(reference, lit("&amp;"), lit("&")).alias("reference"))
        .filter("reference <> ''")
        .select("url", resolve_url(col("url"), col("reference")).alias("target"))
        .filter(_extract_url_part(col("target"), 1) != "")
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    reference_path = regexp_extract(reference, r"^[^?#]*", 0)
    query_and_fragment = regexp_extract(reference, r"(?s)[?#].*", 0)
    base_dir = regexp_extract(path(base), r"(?s)^(.*)/", 1)
    merged_path = (
        when(reference_path == "", path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(concat(base_dir, lit("/"), reference_path))
    )
    return (
        when(reference.rlike(r"^[A-Za-z][\w+.-]*:"), reference)
        .when(reference.startswith("#"), base)
        .when(reference.startswith("//"), concat(split(base, "//")[0], reference))
        .otherwise(
            concat(origin, _remove_dot_segments(merged_path), query_and_fragment)
        )
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_extract(acc, r"(?s)^(.*)/", 1))
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(substr(absolute_path, lit(2)), "/"), lit(""), apply_segment)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), HOST_PATH_QUERY, group_index)
