"""Thresholds of the rules, in one frozen place.

The defaults are the scoring model's published constants; callers may pass
another ``Policy`` to every rule job.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Commits whose author email ends in this suffix are automation.
    bot_suffix: str = "github.com"
    # Recent commit authors are counted over this many days.
    recent_days: int = 365
    # Last commit older than this is legacy; older than recent_days is stale.
    legacy_days: int = 1825
    # Health: peak 30-day author-days under this is too few maintainers.
    few_monthly_authors: int = 3
    # Rolling window of the peak author count, in days.
    monthly_window_days: int = 30
    # Security: median days to fix above this is slow; advisories newer
    # than this count as recent.
    long_time_to_fix_days: int = 600
    recent_advisory_days: int = 600
    many_recent_advisories: int = 3
    severe_score: float = 7.0
    # Provenance: release and last commit further apart than this.
    release_skew_days: int = 365
    # Licenses.
    similarity_threshold: float = 0.9
    max_license_files: int = 2500
    long_declared_license_chars: int = 100
    # Stored results stay fresh for this many whole days.
    package_ttl_days: int = 1
    source_ttl_days: int = 1
    advisory_ttl_days: int = 7


DEFAULT_POLICY = Policy()
