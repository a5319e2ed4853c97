"""Repository link handling: canonical join keys and link triage parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hosts whose repository path is exactly ORG/REPO.
TWO_PART_HOSTS = ["github.com", "gitlab.com", "bitbucket.org"]

_SCHEME_NETLOC = r"^[\x00-\x20]*[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
_SCHEME_NETLOC_PATH = r"^[\x00-\x20]*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def rewrite_scp_syntax(url: Column) -> Column:
    """'git@HOST:PATH' anywhere in the link becomes 'https://HOST/PATH'."""
    return F.regexp_replace(url, r"git@([^:]+):(.+)", "https://$1/$2")


def url_hostname(url: Column) -> Column:
    """Lower-cased host of a 'scheme://netloc/...' link, without user part
    and port; null when there is none."""
    netloc = F.regexp_extract(url, _SCHEME_NETLOC, 1)
    host = F.regexp_replace(F.regexp_replace(netloc, r"^.*@", ""), r":.*$", "")
    return F.when(host != "", F.lower(host))


def canonical_source_url(url: Column) -> Column:
    """Canonical repository link.

    Null or empty gives null. SSH syntax is rewritten to https. For the
    two-part hosts the path must be ORG/REPO (a final '.git' dropped) and
    the link becomes 'https://host/ORG/REPO'; anything else is kept as
    rewritten, spaces and case included.
    """
    rewritten = rewrite_scp_syntax(url)
    host = url_hostname(rewritten)
    path = F.regexp_extract(rewritten, _SCHEME_NETLOC_PATH, 1)
    parts = F.split(F.regexp_replace(path, r"^/+|/+$", ""), "/")
    repo = F.regexp_replace(F.get(parts, 1), r"\.git$", "")
    two_part = F.concat(F.lit("https://"), host, F.lit("/"), F.get(parts, 0), F.lit("/"), repo)
    return (F.when(url.isNull() | (url == ""), F.lit(None).cast("string"))
            .when(host.isin(TWO_PART_HOSTS), F.when(F.size(parts) == 2, two_part))
            .otherwise(rewritten))


def link_scheme(url: Column) -> Column:
    """Text before the first '://', or null when absent."""
    return F.when(url.contains("://"), F.substring_index(url, "://", 1))


def link_host(url: Column) -> Column:
    """Text after the first '://' up to the next '/', without user part."""
    rest = F.substring(url, F.instr(url, "://") + 3, 1 << 30)
    netloc = F.substring_index(rest, "/", 1)
    return F.when(url.contains("://"), F.regexp_replace(netloc, r"^.*@", ""))
