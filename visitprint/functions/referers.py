"""Parse referer URLs into domain and path."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitprint.functions.values import fill_unknown

# Unanchored and case-sensitive, so it also matches an HTTPS URL embedded in a redirect.
DOMAIN_PATTERN = "https://([^/]+)"
# (?d) makes the dot match any character except a line feed.
URL_PATTERN = "(?d)https://([^/]+)/?(.*)"


def has_domain(referer: Column) -> Column:
    """Return whether the referer contains an HTTPS URL. Null input gives false."""
    return F.coalesce(referer.rlike(DOMAIN_PATTERN), F.lit(False))


def referer_domain(referer: Column) -> Column:
    """Extract the text between `https://` and the next slash, including port and query, or 'unknown' if no match."""
    return fill_unknown(
        F.nullif(F.regexp_extract(referer, DOMAIN_PATTERN, 1), F.lit(""))
    )


def referer_path(referer: Column) -> Column:
    """Extract the text after the domain and its slash: empty for a bare host, 'unknown' if there is no match."""
    return fill_unknown(
        F.when(has_domain(referer), F.regexp_extract(referer, URL_PATTERN, 2))
    )


def split_referer(referer: Column) -> dict[str, Column]:
    """Return the domain and path expressions as a mapping for `withColumns`."""
    return {
        "referer_domain": referer_domain(referer),
        "referer_path": referer_path(referer),
    }
