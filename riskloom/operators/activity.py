"""Commit history facts per repository: activity, peak authors, profiles.

Every statistic here is insensitive to exported duplicates (min, max,
distinct counts), so the commit table is aggregated directly instead of
being de-duplicated first: one map-side-combined shuffle on
(source_url, day, email) feeds all the per-repository numbers. A hot
repository is spread over many (day, email) keys, and the daily table it
collapses to is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import MICROS_PER_DAY, as_of_literal, micros_between
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize

COMMIT_KEY = ["source_url", "sha", "email", "authored_at"]


def is_bot(email: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Automation account: null email or one ending in the platform suffix."""
    return email.isNull() | email.endswith(policy.bot_suffix)


def read_commit_rows(commits: DataFrame) -> DataFrame:
    """One row per distinct (source_url, sha, email, authored_at); null sha dropped."""
    return commits.select(*COMMIT_KEY).where(F.col("sha").isNotNull()).distinct()


def human_commits(commits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct commit rows whose author is not an automation account."""
    return read_commit_rows(commits).where(~is_bot(F.col("email"), policy))


def author_days(commits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, day, email, human, first_ts, last_ts: one row per author
    and UTC day of each repository."""
    return (commits.select("source_url", "email", "authored_at")
            .groupBy("source_url", F.to_date("authored_at").alias("day"), "email")
            .agg(F.min("authored_at").alias("first_ts"), F.max("authored_at").alias("last_ts"))
            .withColumn("human", ~is_bot(F.col("email"), policy)))


def author_days_until(commits: DataFrame, times: list[Column], policy: Policy = DEFAULT_POLICY) -> list[DataFrame]:
    """``author_days`` of the commits until each of ``times``, from one table that is written once."""
    latest = F.array_max(F.array(*times))
    last = [F.max(F.when(F.col("authored_at") <= time, F.col("authored_at"))).alias(f"last_{i}") for i, time in enumerate(times)]
    days = materialize(commits.where(F.col("authored_at") <= latest)
                       .groupBy("source_url", F.to_date("authored_at").alias("day"), "email")
                       .agg(F.min("authored_at").alias("first_ts"), *last)
                       .withColumn("human", ~is_bot(F.col("email"), policy)), "author_days_until")
    return [days.select("source_url", "day", "email", "human", "first_ts", F.col(f"last_{i}").alias("last_ts"))
            .where("last_ts IS NOT NULL") for i in range(len(times))]


def commit_activity(commits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY,
                    days: DataFrame | None = None) -> DataFrame:
    """source_url, first_commit, latest_commit, recent_authors per repository
    present in ``commits``; only human commits count."""
    days = days if days is not None else author_days(commits, policy)
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {policy.recent_days} DAYS")
    human = F.col("human")
    return days.groupBy("source_url").agg(
        F.min(F.when(human, F.col("first_ts"))).alias("first_commit"),
        F.max(F.when(human, F.col("last_ts"))).alias("latest_commit"),
        F.count_distinct(F.when(human & (F.col("last_ts") > cutoff), F.col("email")))
        .alias("recent_authors"),
    )


def peak_monthly_authors(commits: DataFrame, policy: Policy = DEFAULT_POLICY,
                         days: DataFrame | None = None) -> DataFrame:
    """source_url, peak: the largest 30-day rolling sum of daily distinct
    human authors (an author active on three days counts three times)."""
    days = days if days is not None else author_days(commits, policy)
    daily = (days.where(F.col("human")).groupBy("source_url", "day")
             .agg(F.count(F.lit(1)).alias("authors")))
    window = (Window.partitionBy("source_url").orderBy(F.unix_date("day"))
              .rangeBetween(-(policy.monthly_window_days - 1), 0))
    rolling = daily.withColumn("rolling", F.sum("authors").over(window))
    return rolling.groupBy("source_url").agg(F.max("rolling").cast("long").alias("peak"))


def repository_facts(commits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Activity and peak per repository present in commits, from one
    author-day aggregation: source_url, first_commit, latest_commit,
    recent_authors, peak (null without human commits)."""
    return facts_of_days(materialize(author_days(commits, policy), "author_days"), as_of, policy)


def facts_of_days(days: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``repository_facts`` from author days."""
    activity = commit_activity(days, as_of, policy, days)
    return activity.join(peak_monthly_authors(days, policy, days), "source_url", "left")


def commit_events(commits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, at, human_at, authors, peak: everything that changes a repository's facts, and when.

    A commit moves the first and latest commit (``human_at``, null for automation). An author counts
    as recent (``authors`` 1) from a commit on, until ``recent_days`` have passed without another (-1).
    The first commit of an author's day raises the rolling number of author days, here ``peak``.
    """
    days = materialize(author_days(commits, policy).where("human"), "human_author_days")
    lifetime = F.expr(f"INTERVAL {policy.recent_days} DAYS")
    by_author = Window.partitionBy("source_url", "email").orderBy("day")
    spans = days.select("source_url", "first_ts", (F.col("last_ts") + lifetime).alias("expires"),
                        (F.lag("last_ts").over(by_author) + lifetime).alias("expired"),
                        F.lead("first_ts").over(by_author).alias("next_ts"))
    changes = [spans.where("expired IS NULL OR expired <= first_ts").select("source_url", F.col("first_ts").alias("at"), F.lit(1).alias("authors")),
               spans.where("next_ts IS NULL OR expires <= next_ts").select("source_url", F.col("expires").alias("at"), F.lit(-1).alias("authors"))]
    month = (Window.partitionBy("source_url").orderBy(F.unix_date("day"))
             .rangeBetween(-(policy.monthly_window_days - 1), -1))
    before = (days.groupBy("source_url", "day").agg(F.count(F.lit(1)).alias("n"))
              .select("source_url", "day", F.coalesce(F.sum("n").over(month), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("source_url", "day").orderBy("first_ts"))
    changes.append(days.withColumn("place", place).join(before, ["source_url", "day"])
                   .select("source_url", F.col("first_ts").alias("at"), (F.col("before") + F.col("place")).alias("peak")))
    events = commits.select("source_url", F.col("authored_at").alias("at"),
                            F.when(~is_bot(F.col("email"), policy), F.col("authored_at")).alias("human_at"))
    for rows in changes:
        events = events.unionByName(rows, allowMissingColumns=True)
    return events


def facts_at(events: DataFrame, moments: DataFrame) -> DataFrame:
    """``repository_facts`` of each ``source_url`` and time ``at`` in ``moments``, from the commits until then.

    Whole days before a moment come from daily totals, of which a repository has one per calendar
    day; only the events of the moment's own day are sorted, so that a busy repository is spread over its days.
    """
    def measures(over=None) -> list[Column]:
        found = {"first_commit": F.min("first_commit"), "latest_commit": F.max("latest_commit"),
                 "recent_authors": F.sum("recent_authors"), "peak": F.max("peak"), "any_commit": F.max("any_commit")}
        return [(c.over(over) if over else c).alias(name) for name, c in found.items()]

    key = ["source_url", "day"]
    marks = events.select("source_url", "at", F.to_date("at").alias("day"), F.col("human_at").alias("first_commit"),
                          F.col("human_at").alias("latest_commit"), F.col("authors").alias("recent_authors"), "peak",
                          (F.col("authors").isNull() & F.col("peak").isNull()).alias("any_commit"), F.lit(False).alias("asked"))
    asked = moments.select("source_url", "at").distinct().withColumns({"day": F.to_date("at"), "asked": F.lit(True)})
    marks = marks.join(asked.select("source_url").distinct(), "source_url", "left_semi")
    totals = marks.unionByName(asked, allowMissingColumns=True).groupBy(*key).agg(*measures())
    earlier = totals.select(*key, F.struct(*measures(
        Window.partitionBy("source_url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))).alias("earlier"))
    same_day = marks.join(asked.select(*key).distinct(), key, "left_semi").unionByName(asked, allowMissingColumns=True)
    until = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = same_day.select(*key, "at", "asked", F.struct(*measures(until)).alias("today")).where("asked").join(earlier, key)
    authors = F.coalesce("earlier.recent_authors", F.lit(0)) + F.coalesce("today.recent_authors", F.lit(0))
    return found.where("earlier.any_commit OR today.any_commit").select(
        "source_url", "at", F.least("earlier.first_commit", "today.first_commit").alias("first_commit"),
        F.greatest("earlier.latest_commit", "today.latest_commit").alias("latest_commit"),
        authors.alias("recent_authors"), F.greatest("earlier.peak", "today.peak").cast("long").alias("peak"))


def author_summaries(commits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, day, n_commits, authors: a mergeable sketch of the human authors of each repository and UTC day.

    Sketches count some thousand authors exactly and more with a standard error of 0.8 %.
    """
    return (human_commits(commits, policy).groupBy("source_url", F.to_date("authored_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_commits"), F.hll_sketch_agg("email", F.lit(14)).alias("authors")))


def author_history(summaries: DataFrame, months: int = 12) -> DataFrame:
    """source_url, month, n_commits, authors, authors_span: distinct authors of each month, and of the
    ``months`` calendar months that end with it, merged from daily summaries."""
    if months < 1:
        raise ValueError(f"a span has at least one month, not {months}")
    monthly = summaries.groupBy("source_url", F.trunc("day", "month").alias("month")).agg(
        F.sum("n_commits").alias("n_commits"), F.hll_union_agg("authors").alias("authors"))
    # Each month counts in its own span and in those of the following months.
    spans = (monthly.select("source_url", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)),
                                                                lambda i: F.add_months("month", i))).alias("month"), "authors")
             .groupBy("source_url", "month").agg(F.hll_union_agg("authors").alias("span")))
    return monthly.join(spans, ["source_url", "month"]).select(
        "source_url", "month", "n_commits", F.hll_sketch_estimate("authors").cast("double").alias("authors"),
        F.hll_sketch_estimate("span").cast("double").alias("authors_span"))


def author_concentration(commits: DataFrame, as_of, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """source_url, n_commits, n_authors, top_commits, top_share: how much of
    each repository's recent human work its most active author did."""
    recent = days_newer(F.col("authored_at"), as_of, policy.recent_days) & ~is_bot(F.col("email"), policy)
    by_author = (read_commit_rows(commits).groupBy("source_url", "email")
                 .agg(F.count_if(recent).alias("n")))
    return (by_author.groupBy("source_url")
            .agg(F.sum("n").alias("n_commits"), F.count_if(F.col("n") > 0).alias("n_authors"),
                 F.max("n").alias("top_commits"))
            .withColumn("top_share", F.when(F.col("n_commits") > 0, F.col("top_commits") / F.col("n_commits"))))


def cloned_repositories(clone_log: DataFrame) -> DataFrame:
    """source_url of repositories whose latest clone attempt succeeded safely."""
    from .triage import latest_clone
    latest = latest_clone(clone_log)
    return latest.where((F.col("exit_status") == 0)
                        & ~F.col("unsafe_protocol").eqNullSafe(True)).select("source_url")


def repository_commit_profile(clone_log: DataFrame, commits: DataFrame, as_of,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Commit facts of each cloned repository: n_commits, n_bot,
    first_commit, latest_commit, recent_authors, peak."""
    repos = cloned_repositories(clone_log)
    rows = read_commit_rows(commits)
    counts = rows.groupBy("source_url").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.count_if(is_bot(F.col("email"), policy)).alias("n_bot"))
    facts = repository_facts(commits.where(F.col("sha").isNotNull()), as_of, policy)
    out = repos.join(counts, "source_url", "left").join(facts, "source_url", "left")
    return out.select(
        "source_url",
        F.coalesce("n_commits", F.lit(0)).cast("long").alias("n_commits"),
        F.coalesce("n_bot", F.lit(0)).cast("long").alias("n_bot"),
        "first_commit", "latest_commit",
        F.coalesce("recent_authors", F.lit(0)).cast("long").alias("recent_authors"),
        "peak",
    )


def days_older(ts: Column, as_of, days: int) -> Column:
    """ts lies strictly more than ``days`` days before as_of."""
    return micros_between(as_of_literal(as_of), ts) > F.lit(days * MICROS_PER_DAY)


def days_newer(ts: Column, as_of, days: int) -> Column:
    """ts lies strictly less than ``days`` days before as_of."""
    return micros_between(as_of_literal(as_of), ts) < F.lit(days * MICROS_PER_DAY)
