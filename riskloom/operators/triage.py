"""Repository link triage: usable, or why a repository cannot be analysed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.urls import link_host, link_scheme

# Triage label of a repository that cannot be analysed, and its note.
TRIAGE_NOTES = {
    "insecure": "NO_SOURCE_INSECURE_CONNECTION",
    "localhost": "NO_SOURCE_LOCALHOST_URL",
    "invalid": "NO_SOURCE_INVALID_URL",
    "missing": "NO_SOURCE_REPO_NOT_FOUND",
    "not_cloned": "NO_SOURCE_REPO_NOT_FOUND",
    "private": "NO_SOURCE_PRIVATE_REPO",
    "timeout": "NO_SOURCE_GIT_TIMEOUT",
    "unsafe": "NO_SOURCE_UNSAFE_GIT_PROTOCOL",
    "other_error": "NO_SOURCE_OTHER_GIT_ERROR",
}


def triage_note(triage: Column) -> Column:
    expr = None
    for label, note in TRIAGE_NOTES.items():
        expr = F.when(triage == label, note) if expr is None else expr.when(triage == label, note)
    return expr


def link_label(url: Column) -> Column:
    """'usable' for https and git links, else why the link is unusable."""
    scheme = link_scheme(url)
    host = link_host(url)
    return (F.when(scheme.isin("https", "git"), "usable")
            .when(scheme == "http", "insecure")
            .when(host == "localhost", "localhost")
            .when(host.isNull() | (host == "") | ~host.contains(".") | host.contains(":"), "invalid")
            .when(host.startswith("127."), "localhost")
            .otherwise("invalid"))


def latest_clone(clone_log: DataFrame) -> DataFrame:
    """Latest clone attempt per source_url; ties keep the greatest exit_status
    (then the remaining columns, so the choice is deterministic)."""
    best = F.max(F.struct("fetched_at", "exit_status", "unsafe_protocol", "stderr"))
    return clone_log.groupBy("source_url").agg(best.alias("_c")).select("source_url", "_c.*")


def clone_label(exit_status: Column, stderr: Column, unsafe: Column) -> Column:
    err = F.lower(stderr)
    return (F.when(exit_status.isNull(), "not_cloned")
            .when(unsafe.eqNullSafe(True), "unsafe")
            .when(exit_status == 0, "ok")
            .when((exit_status == 128) & err.contains("not found"), "missing")
            .when((exit_status == 128) & err.contains("could not read username for"), "private")
            .when((exit_status == -9) & err.contains("timeout:"), "timeout")
            .otherwise("other_error"))


def triage_label(link: Column) -> Column:
    """The label of a link (see ``link_label``), or of its clone attempt where the link is usable."""
    return F.when(link != "usable", link).otherwise(
        clone_label(F.col("exit_status"), F.col("stderr"), F.col("unsafe_protocol")))


def triage_sources(links: DataFrame, clone_log: DataFrame) -> DataFrame:
    """source_url, triage for each distinct link in ``links``.

    Labels: ok, insecure, localhost, invalid, not_cloned, unsafe, missing,
    private, timeout, other_error.
    """
    urls = links.select("source_url").distinct()
    labelled = urls.withColumn("_label", link_label(F.col("source_url")))
    joined = labelled.join(latest_clone(clone_log), "source_url", "left")
    return joined.select("source_url", triage_label(F.col("_label")).alias("triage"))
