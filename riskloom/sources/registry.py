"""Registry documents: usable fetches, quarantined rows and parsed packages.

A registry fetch is usable when its ecosystem is supported, it names a
package, and it is either a 404 or a 200 whose body is a JSON object. The
latest usable fetch of each (ecosystem, name) is the package's current
state. Bad rows never fail a run; they go to ``registry_rejects``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ECOSYSTEMS = ["pypi", "npm", "conda"]

# One narrow schema that covers the fields read from PyPI, npm and conda
# documents. Fields that may be a string or an object are variants.
DOCUMENT_SCHEMA = (
    "info struct<version: string, license: string, classifiers: array<string>, "
    "requires_dist: array<string>, project_urls: map<string, string>>, "
    "releases map<string, array<struct<upload_time: string>>>, "
    "`dist-tags` struct<latest: string>, "
    "time map<string, string>, "
    "versions map<string, struct<dependencies: map<string, string>>>, "
    "repository variant, license variant, "
    "full_name string, latest_version string, modified_at string, "
    "dev_url string, source_git_url string, "
    "files array<struct<version: string, ndownloads: bigint, "
    "attrs: struct<depends: array<string>>>>"
)


def is_json_object(body: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    As the only element of an array the object must end where the text does.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<_: string>>",
                         {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(listed) == 1) & listed[0].isNotNull() & F.ltrim(body).rlike(r"^\s*\{"), F.lit(False))


def reject_reason(ecosystem: Column, name: Column, status: Column, body: Column,
                  supported=ECOSYSTEMS) -> Column:
    """Why a fetch row cannot become a package; null when it can."""
    return (F.when(~ecosystem.isin(supported) | ecosystem.isNull(), "unsupported_ecosystem")
            .when(name.isNull() | (name == ""), "missing_name")
            .when(~status.isin(200, 404), "fetch_failed")
            .when((status == 200) & ~is_json_object(body), "malformed_body"))


def flag_fetches(raw: DataFrame) -> DataFrame:
    """Registry rows with a ``reject`` column (null for usable rows)."""
    return raw.withColumn("reject", reject_reason(
        F.col("ecosystem"), F.col("name"), F.col("http_status"), F.col("body")))


def registry_rejects(raw: DataFrame) -> DataFrame:
    """Quarantined fetch rows, one per input row, with the first failing reason."""
    return (flag_fetches(raw).where(F.col("reject").isNotNull())
            .select("ecosystem", "name", "http_status", "fetched_at",
                    F.col("reject").alias("reason")))


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the latest fetched_at; ties keep the greatest body,
    then the greatest value of the remaining columns, so the choice never
    depends on how rows are split between tasks.

    One partial-then-final aggregation: each map task keeps only its best
    row per key before the shuffle, so a key fetched many times is cheap.
    """
    rest = [c for c in rows.columns if c not in (*keys, "fetched_at", "body")]
    best = F.max(F.struct("fetched_at", "body", *rest))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*").select(*rows.columns)


def latest_per_time(rows: DataFrame, keys: list[str], times: list[Column]) -> DataFrame:
    """Per key, the row with the latest fetched_at until each of ``times``, in one aggregation.

    Ties keep the greatest values of the remaining columns, in their order. A row that is current at several times comes once; ``states`` lists their positions in ``times``.
    """
    rest = [c for c in rows.columns if c not in (*keys, "fetched_at")]
    row = F.struct("fetched_at", *rest)
    current = F.array(*[F.max(F.when(F.col("fetched_at") <= time, row)) for time in times])
    found = rows.groupBy(*keys).agg(current.alias("_current")).select(
        *keys, "_current", F.explode(F.array_distinct(F.array_compact("_current"))).alias("_row"))
    states = F.filter(F.array(*[F.lit(i) for i in range(len(times))]), lambda i: F.get("_current", i).eqNullSafe(F.col("_row")))
    return found.select(*keys, "_row.*", states.alias("states"))


def latest_usable_fetches(raw: DataFrame) -> DataFrame:
    """The current fetch of each package: ecosystem, name, http_status, body, fetched_at."""
    usable = flag_fetches(raw).where(F.col("reject").isNull()).drop("reject")
    return latest_per_key(usable.select("ecosystem", "name", "http_status", "body", "fetched_at"),
                          ["ecosystem", "name"])


def package_documents(raw: DataFrame) -> DataFrame:
    """Current fetch per package with its parsed document.

    Columns: ecosystem, name, status ('ok' or 'not_found'), fetched_at,
    doc (null when not found).
    """
    return parsed_documents(latest_usable_fetches(raw))


def parsed_documents(latest: DataFrame, *others: str) -> DataFrame:
    """The documents of usable fetches, with further columns of theirs."""
    ok = F.col("http_status") == 200
    return latest.select(
        "ecosystem", "name",
        F.when(ok, "ok").otherwise("not_found").alias("status"),
        "fetched_at",
        F.when(ok, F.from_json("body", DOCUMENT_SCHEMA)).alias("doc"), *others,
    )
