"""Package tables from parsed registry documents (PyPI, npm, conda).

All functions take the output of ``sources.registry.package_documents``:
one current, parsed fetch per (ecosystem, name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.license_kinds import declared_kind
from ..functions.text import WS, nonempty, sorted_join
from ..functions.times import parse_utc
from ..functions.urls import canonical_source_url

# Keys of PyPI project_urls that may name the repository, in priority order.
PYPI_URL_KEYS = ["code", "repository", "source", "source code", "github", "homepage"]

_STRIP = r"(?U)^" + WS + r"+|" + WS + r"+$"


def py_strip(col: Column) -> Column:
    """Trim whitespace at both ends, as Python's str.strip() does."""
    return F.regexp_replace(col, _STRIP, "")


def _ok(docs: DataFrame, ecosystem: str) -> DataFrame:
    return docs.where((F.col("ecosystem") == ecosystem) & (F.col("status") == "ok"))


# ---------------------------------------------------------------- PyPI

def pypi_source_url(project_urls: Column) -> Column:
    """First non-null canonical link among the priority keys; keys compared
    lower-cased, a later duplicate key winning."""
    entries = F.map_entries(project_urls)

    def last_value(key: str) -> Column:
        values = F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == key),
                             lambda e: e["value"])
        return F.try_element_at(values, F.lit(-1))

    # One canonicaliser applied over the candidates in priority order keeps
    # the generated code small.
    candidates = F.array(*[last_value(k) for k in PYPI_URL_KEYS])
    canonical = F.filter(F.transform(candidates, canonical_source_url), lambda u: u.isNotNull())
    return F.try_element_at(canonical, F.lit(1))


def classifier_license(classifier: Column) -> Column:
    """License named by one 'License :: ...' classifier, else null."""
    segs = F.split(classifier, " :: ")
    n = F.size(segs)
    return (F.when((F.lower(F.get(segs, 0)) == "license") & (n > 1),
                   F.when(n == 2, F.get(segs, 1))
                   .otherwise(F.array_join(F.slice(segs, 3, n - 2), " :: "))))


def pypi_license_text(info: Column) -> Column:
    """Declared license text: the license field if non-empty, else the first
    license classifier."""
    from_classifiers = F.try_element_at(
        F.filter(F.transform(info["classifiers"], classifier_license),
                 lambda x: x.isNotNull() & (x != "")),
        F.lit(1))
    return F.coalesce(nonempty(info["license"]), from_classifiers)


def pypi_release_files(doc: Column) -> Column:
    return F.try_element_at(doc["releases"], doc["info"]["version"])


def pypi_release_date(doc: Column) -> Column:
    """Earliest readable upload time among the current version's files."""
    files = pypi_release_files(doc)
    return F.array_min(F.transform(files, lambda f: parse_utc(nonempty(f["upload_time"]))))


def pypi_packages(docs: DataFrame) -> DataFrame:
    """name, version, license_text, source_url, release_date per PyPI package."""
    d = F.col("doc")
    return _ok(docs, "pypi").select(
        "name",
        d["info"]["version"].alias("version"),
        pypi_license_text(d["info"]).alias("license_text"),
        pypi_source_url(d["info"]["project_urls"]).alias("source_url"),
        pypi_release_date(d).alias("release_date"),
    )


def release_dates(docs: DataFrame) -> DataFrame:
    """name, version, n_files, release_date of each PyPI package's current version."""
    d = F.col("doc")
    files = pypi_release_files(d)
    return _ok(docs, "pypi").select(
        "name",
        d["info"]["version"].alias("version"),
        F.when(files.isNull(), 0).otherwise(F.size(files)).cast("int").alias("n_files"),
        pypi_release_date(d).alias("release_date"),
    )


def declared_licenses(docs: DataFrame) -> DataFrame:
    """name, license_text, kind for PyPI packages that declare a license."""
    return (pypi_packages(docs).where(F.col("license_text").isNotNull())
            .select("name", "license_text", declared_kind(F.col("license_text")).alias("kind")))


# ---------------------------------------------------------------- npm

def variant_string(v: Column) -> Column:
    """The variant's value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def npm_repository_link(doc: Column) -> Column:
    repo = doc["repository"]
    kind = F.schema_of_variant(repo)
    return (F.when(kind == "STRING", F.try_variant_get(repo, "$", "string"))
            .when(kind.startswith("OBJECT"), F.try_variant_get(repo, "$.url", "string")))


def npm_dependencies(doc: Column) -> Column:
    version = doc["dist-tags"]["latest"]
    return F.try_element_at(doc["versions"], version)["dependencies"]


def npm_packages(docs: DataFrame) -> DataFrame:
    """name, version, release_date, license, source_url, n_dependencies per npm package."""
    d = F.col("doc")
    version = d["dist-tags"]["latest"]
    deps = npm_dependencies(d)
    return _ok(docs, "npm").select(
        "name",
        version.alias("version"),
        parse_utc(F.try_element_at(d["time"], version)).alias("release_date"),
        variant_string(d["license"]).alias("license"),
        canonical_source_url(npm_repository_link(d)).alias("source_url"),
        F.when(deps.isNull(), F.lit(0)).otherwise(F.size(deps)).cast("long").alias("n_dependencies"),
    )


# ---------------------------------------------------------------- conda

def conda_source_url(doc: Column) -> Column:
    return F.coalesce(nonempty(doc["dev_url"]), doc["source_git_url"])


def conda_packages(docs: DataFrame) -> DataFrame:
    """name, full_name, version, release_date, source_url per conda package."""
    d = F.col("doc")
    return _ok(docs, "conda").select(
        "name",
        d["full_name"].alias("full_name"),
        d["latest_version"].alias("version"),
        parse_utc(d["modified_at"]).alias("release_date"),
        conda_source_url(d).alias("source_url"),
    )


def conda_downloads(docs: DataFrame) -> DataFrame:
    """package, total_downloads over all build files of any version."""
    total = F.aggregate(F.coalesce(F.col("doc")["files"], F.array()), F.lit(0).cast("long"),
                        lambda acc, f: acc + F.coalesce(f["ndownloads"], F.lit(0).cast("long")))
    return _ok(docs, "conda").select(F.col("name").alias("package"),
                                     total.alias("total_downloads"))


def conda_dependencies(docs: DataFrame) -> DataFrame:
    """package, dep_name, position, specifier of each conda package's latest version.

    Depends strings of the latest version's files, in order; a name's
    position is its first occurrence and its specifier its last.
    """
    d = F.col("doc")
    files = F.filter(d["files"], lambda f: f["version"] == d["latest_version"])
    depends = F.flatten(F.transform(files, lambda f: F.coalesce(f["attrs"]["depends"], F.array().cast("array<string>"))))
    exploded = _ok(docs, "conda").select(
        F.col("name").alias("package"), F.posexplode(depends).alias("pos", "dep"))
    channel = F.substring_index(F.col("package"), "/", 1)
    split = exploded.select(
        "package", "pos",
        F.concat(channel, F.lit("/"), F.substring_index(F.col("dep"), " ", 1)).alias("dep_name"),
        F.when(F.instr(F.col("dep"), " ") > 0,
               F.expr("substring(dep, instr(dep, ' ') + 1)")).alias("specifier"),
    )
    return (split.groupBy("package", "dep_name")
            .agg(F.min("pos").cast("int").alias("position"),
                 F.max_by("specifier", "pos").alias("specifier")))


# ---------------------------------------------------------------- all ecosystems

NAME = r"^[a-zA-Z_][a-zA-Z0-9._-]*"
VERSION_LIMIT = r"(?U)[><=!~]+[^,;\s]+"


def parse_requirement(line: Column) -> dict[str, Column]:
    """Parts of one PyPI requirement line; ``valid`` is false when it does not
    start with a name.

    A line is a name, optional extras in brackets, then version limits or a
    link; conditions follow the first semicolon.
    """
    halves = F.split(line, ";", 2)
    wanted, conditions = py_strip(halves[0]), py_strip(F.get(halves, F.lit(1)))
    name = F.regexp_extract(wanted, NAME, 0)
    after_name = py_strip(F.substring(wanted, F.length(name) + 1, F.length(wanted)))
    closing = F.when(after_name.startswith("["), F.instr(after_name, "]")).otherwise(0)
    listed = F.split(F.substring(after_name, F.lit(2), F.greatest(closing - 2, F.lit(0))), ",")
    limits = py_strip(F.substring(after_name, closing + 1, F.length(after_name)))
    # The value compared with "extra" stands between the next two equal quotes.
    quoted = F.regexp_extract(conditions, r"(?U)\bextra\s*==\s*((['\"]).+?\2)", 1)
    return {
        "valid": name != "",
        "dep_name": name,
        "requirement": py_strip(F.when(limits.startswith("(") & limits.endswith(")"),
                                       F.substring(limits, F.lit(2), F.length(limits) - 2)).otherwise(limits)),
        "specifiers": F.when(limits.startswith("@"), "").otherwise(
            F.array_join(F.regexp_extract_all(limits, F.lit(VERSION_LIMIT), F.lit(0)), ",")),
        "extras": F.array_join(F.filter(F.transform(listed, py_strip), lambda extra: extra != ""), ","),
        "environment_marker": conditions,
        "extra_marker": nonempty(F.substring(quoted, F.lit(2), F.greatest(F.length(quoted) - 2, F.lit(0)))),
    }


def dependency_edges(docs: DataFrame) -> DataFrame:
    """ecosystem, package, position, dep_name, specifiers, extras,
    environment_marker, extra_marker: PyPI requirement lines and npm
    dependency maps of each package's current version."""
    return _registry_edges(docs).drop("requirement")


def declared_requirements(docs: DataFrame) -> DataFrame:
    """ecosystem, package, position, dep_name, requirement: what each package
    of the three ecosystems asks of its dependencies, '' for any version."""
    columns = ["ecosystem", "package", "position", "dep_name"]
    conda = conda_dependencies(docs).withColumn("ecosystem", F.lit("conda")).withColumnRenamed("specifier", "requirement")
    return (_registry_edges(docs).select(*columns, "requirement").union(conda.select(*columns, "requirement"))
            .withColumn("requirement", py_strip(F.coalesce("requirement", F.lit("")))))


def _registry_edges(docs: DataFrame) -> DataFrame:
    """``dependency_edges`` with the whole requirement."""
    pypi = _ok(docs, "pypi").select(
        "ecosystem", F.col("name").alias("package"),
        F.posexplode(F.col("doc")["info"]["requires_dist"]).alias("position", "_line"))
    parts = parse_requirement(F.col("_line"))
    pypi = pypi.where(F.col("_line").isNotNull() & parts["valid"]).select(
        "ecosystem", "package", F.col("position").cast("int"),
        *[parts[k].alias(k) for k in ["dep_name", "requirement", "specifiers", "extras",
                                      "environment_marker", "extra_marker"]])
    npm = _ok(docs, "npm").select(
        "ecosystem", F.col("name").alias("package"),
        F.posexplode(F.map_entries(npm_dependencies(F.col("doc")))).alias("position", "_e"))
    npm = npm.select(
        "ecosystem", "package", F.col("position").cast("int"),
        F.col("_e")["key"].alias("dep_name"),
        F.col("_e")["value"].alias("requirement"),
        F.coalesce(F.col("_e")["value"], F.lit("")).alias("specifiers"),
        F.lit("").alias("extras"),
        F.lit(None).cast("string").alias("environment_marker"),
        F.lit(None).cast("string").alias("extra_marker"))
    return pypi.unionByName(npm)


def resolve_source_urls(docs: DataFrame) -> DataFrame:
    """ecosystem, name, source_url: the canonical repository key of each
    PyPI and npm package."""
    d = F.col("doc")
    link = (F.when(F.col("ecosystem") == "pypi", pypi_source_url(d["info"]["project_urls"]))
            .otherwise(canonical_source_url(npm_repository_link(d))))
    return (docs.where(F.col("ecosystem").isin("pypi", "npm") & (F.col("status") == "ok"))
            .select("ecosystem", "name", link.alias("source_url")))


def _n_requirements(doc: Column) -> Column:
    lines = F.coalesce(doc["info"]["requires_dist"], F.array().cast("array<string>"))
    return F.size(F.filter(lines, lambda ln: ln.isNotNull() & py_strip(
        F.substring_index(ln, ";", 1)).rlike(r"^[a-zA-Z_]"))).cast("long")


def package_table(docs: DataFrame, *others: str) -> DataFrame:
    """Every current package with the fields the rules need, and further columns of its document.

    Columns: ecosystem, name, status, version, release_date, source_url,
    n_dependencies, fetched_at, license_text, license_kind.
    """
    d = F.col("doc")
    eco = F.col("ecosystem")
    npm_version = d["dist-tags"]["latest"]
    npm_deps = npm_dependencies(d)
    version = (F.when(eco == "pypi", d["info"]["version"])
               .when(eco == "npm", npm_version)
               .otherwise(d["latest_version"]))
    release = (F.when(eco == "pypi", pypi_release_date(d))
               .when(eco == "npm", parse_utc(F.try_element_at(d["time"], npm_version)))
               .otherwise(parse_utc(d["modified_at"])))
    source = (F.when(eco == "pypi", pypi_source_url(d["info"]["project_urls"]))
              .when(eco == "npm", canonical_source_url(npm_repository_link(d)))
              .otherwise(conda_source_url(d)))
    n_deps = (F.when(eco == "pypi", _n_requirements(d))
              .when(eco == "npm", F.when(npm_deps.isNull(), F.lit(0)).otherwise(F.size(npm_deps)))
              .otherwise(F.lit(0))).cast("long")
    license_text = (F.when(eco == "pypi", pypi_license_text(d["info"]))
                    .when(eco == "npm", variant_string(d["license"])))
    license_kind = (F.when(eco == "pypi", declared_kind(license_text))
                    .when(eco == "npm", license_text))
    ok = F.col("status") == "ok"
    return docs.select(
        "ecosystem", "name", "status",
        F.when(ok, version).alias("version"),
        F.when(ok, release).alias("release_date"),
        F.when(ok, source).alias("source_url"),
        F.when(ok, n_deps).alias("n_dependencies"),
        "fetched_at",
        F.when(ok, license_text).alias("license_text"),
        F.when(ok, license_kind).alias("license_kind"),
        *others,
    )


ALL_PACKAGES_COLUMNS = ["ecosystem", "name", "status", "version", "release_date",
                        "source_url", "n_dependencies", "fetched_at"]


def all_packages(docs: DataFrame) -> DataFrame:
    """One package table for the three ecosystems."""
    return package_table(docs).select(*ALL_PACKAGES_COLUMNS)


def release_history(docs: DataFrame) -> DataFrame:
    """ecosystem, name, version, released_at, is_current: one row per package
    and published version. Of a version listed twice the last entry counts."""
    d = F.col("doc")

    def releases(versions: Column, released) -> Column:
        return F.transform(versions, lambda v: F.struct(v.alias("version"), released(v).alias("released_at")))

    uploads = F.map_entries(d["releases"])
    pypi = F.transform(uploads, lambda e: F.struct(e["key"].alias("version"), F.array_min(
        F.transform(e["value"], lambda file: parse_utc(file["upload_time"]))).alias("released_at")))
    times = F.map_entries(d["time"])
    npm = releases(F.map_keys(d["versions"]), lambda v: parse_utc(
        F.try_element_at(F.filter(times, lambda e: e["key"] == v), F.lit(-1))["value"]))
    built = F.array_distinct(F.array_compact(F.transform(d["files"], lambda file: file["version"])))
    conda = releases(built, lambda v: F.when(v == d["latest_version"], parse_utc(d["modified_at"])))
    eco = F.col("ecosystem")
    current = F.when(eco == "pypi", d["info"]["version"]).when(eco == "npm", d["dist-tags"]["latest"]).otherwise(d["latest_version"])
    listed = docs.where("status = 'ok'").select(
        "ecosystem", "name", current.alias("current"),
        F.posexplode(F.when(eco == "pypi", pypi).when(eco == "npm", npm).otherwise(conda)).alias("at", "release"))
    return (listed.groupBy("ecosystem", "name", "current", F.col("release.version").alias("version"))
            .agg(F.max_by("release.released_at", "at").alias("released_at"))
            .select("ecosystem", "name", "version", "released_at",
                    F.coalesce(F.col("version") == F.col("current"), F.lit(False)).alias("is_current")))


def _middle(sorted_days: Column) -> Column:
    """Median of a sorted array, rounded down; null if it is empty."""
    last = F.size(sorted_days) - 1
    return F.floor((F.get(sorted_days, F.floor(last / 2).cast("int")) + F.get(sorted_days, F.ceil(last / 2).cast("int"))) / 2)


def release_cadence(history: DataFrame) -> DataFrame:
    """ecosystem, name, n_releases, latest_release, median_days, trend_days: the days between a package's
    releases, and by how much the later half of these gaps exceeds the earlier half.

    Versions of one day count as one release. A package's release days form one row; it has one per day at most.
    """
    days = history.groupBy("ecosystem", "name").agg(F.sort_array(F.collect_set(F.to_date("released_at"))).alias("days"))
    gaps = F.transform(F.slice("days", F.lit(2), F.greatest(F.size("days") - 1, F.lit(0))),
                       lambda day, i: F.datediff(day, F.get("days", i)))
    half = F.floor(F.size("gaps") / 2).cast("int")
    earlier, later = F.slice("gaps", F.lit(1), half), F.slice("gaps", F.size("gaps") - half + 1, half)
    return days.withColumn("gaps", gaps).select(
        "ecosystem", "name", F.size("days").cast("long").alias("n_releases"), F.array_max("days").alias("latest_release"),
        _middle(F.sort_array("gaps")).alias("median_days"),
        F.when(half > 0, _middle(F.sort_array(later)) - _middle(F.sort_array(earlier))).alias("trend_days"))


def source_worklist(packages: DataFrame) -> DataFrame:
    """source_url, n_packages, ecosystems: each repository named by an ok
    package, so it is analysed once."""
    named = packages.where((F.col("status") == "ok") & F.col("source_url").isNotNull()
                           & (F.col("source_url") != ""))
    return (named.groupBy("source_url")
            .agg(F.count(F.lit(1)).alias("n_packages"),
                 sorted_join(F.collect_set("ecosystem")).alias("ecosystems")))
