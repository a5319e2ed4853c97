"""License identification over whole repository trees.

Each distinct license text is classified once: an exact template match
(the template's comparison text contained in the file's) wins, else the
nearest template by Sorensen-Dice similarity of character trigrams. Both
matchers run off one trigram equi-join against the (fixed-size,
size-checked, broadcast) template index, so no text is compared with every
template by a nested loop and no cross join is planned.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_ws, comparison_text, fingerprint, sorted_join
from ..policy import DEFAULT_POLICY, Policy
from ..session import materialize
from .packages import py_strip

LICENSE_BASENAME = r"^(LICENSE|LICENCE|COPYING|license|licence|copying)(\.[^.]*)?$"
NOT_LICENSE_EXT = r"\.(json|csv|svg|jpg|jpeg)$"
MANIFEST_BASENAMES = ["pyproject.toml", "setup.cfg", "setup.py", "package.json", "METADATA.toml"]

# Restriction tags and the note each raises.
RESTRICTION_NOTES = [
    ("derivative-work-copyleft", "LICENSE_RESTRICTION_DERIVATIVE_WORK_COPYLEFT"),
    ("network-copyleft", "LICENSE_RESTRICTION_NETWORK_COPYLEFT"),
    ("patent-grant", "LICENSE_RESTRICTION_PATENT_GRANT"),
    ("commercial-restrictions", "LICENSE_RESTRICTION_COMMERCIAL"),
    ("user-data-access", "LICENSE_RESTRICTION_USER_DATA_ACCESS"),
    ("cryptographic-autonomy", "LICENSE_RESTRICTION_CRYPTOGRAPHIC_AUTONOMY"),
    ("weak-copyleft", "LICENSE_RESTRICTION_WEAK_COPYLEFT"),
]


def basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_license_candidate(path: Column) -> Column:
    """License file by name: no dot-folder, LICENSE/LICENCE/COPYING in one
    case with an optional suffix, not a data or image file."""
    return (basename(path).rlike(LICENSE_BASENAME)
            & ~path.rlike(r"(^|/)\.")
            & ~path.rlike(NOT_LICENSE_EXT))


def repo_file_scan(files: DataFrame) -> DataFrame:
    """source_url, path, kind ('manifest' or 'license'), content of the
    manifest and license files; other files are skipped at the scan."""
    name = basename(F.col("path"))
    is_license = name.rlike(LICENSE_BASENAME)
    kind = F.when(name.isin(MANIFEST_BASENAMES), "manifest").when(is_license, "license")
    return (files.select("source_url", "path", "content", kind.alias("kind"))
            .where(F.col("kind").isNotNull())
            .select("source_url", "path", "kind", "content"))


def rank_license_files(files: DataFrame, limit: int = DEFAULT_POLICY.max_license_files,
                       keep_content: bool = False) -> DataFrame:
    """source_url, path, rank: candidates ordered by path length then path,
    the first ``limit`` per repository."""
    cols = ["source_url", "path"] + (["content"] if keep_content else [])
    cands = files.where(is_license_candidate(F.col("path"))).select(*cols).dropDuplicates(["source_url", "path"])
    w = Window.partitionBy("source_url").orderBy(F.length("path"), "path")
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("source_url", "path", "rank", *(["content"] if keep_content else []))


def license_files(files: DataFrame, limit: int = DEFAULT_POLICY.max_license_files) -> DataFrame:
    """source_url, path, rank, content: ranked candidates less test copies and
    documentation include stubs, text stripped."""
    ranked = rank_license_files(files, limit, keep_content=True)
    lower = F.lower(F.col("path"))
    text = py_strip(F.col("content"))
    stub = (lower.startswith("docs")
            & ((lower.endswith("license.rst")
                & (text.contains(".. include::") | text.contains(".. literalinclude::")))
               | (lower.endswith("license.md") & text.contains("{include} ../LICENSE"))))
    return (ranked.where(~lower.contains("/test/") & ~stub)
            .select("source_url", "path", F.col("rank").cast("int"), text.alias("content")))


def normalize_license_corpus(license_rows: DataFrame) -> DataFrame:
    """content, comparison_text, fingerprint for each distinct license text."""
    distinct = license_rows.select("content").distinct()
    return distinct.select("content", comparison_text(F.col("content")).alias("comparison_text"),
                           fingerprint(F.col("content")).alias("fingerprint"))


# Every piece of one and of two characters.
SHORT_PIECES = (r"(?s)(?=([^\x{DC00}-\x{DFFF}]))", r"(?s)(?=([^\x{DC00}-\x{DFFF}].))")


def _trigrams(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=([^\x{DC00}-\x{DFFF}]..))"), F.lit(1)))


def prepare_templates(templates: DataFrame) -> DataFrame:
    """Templates with their comparison text and trigram count."""
    cmp = comparison_text(F.col("text"))
    return templates.select(
        "template_id", "text", "kind", "spdx_id", "name", "is_osi_approved", "restrictions",
        cmp.alias("t_cmp"), F.size(_trigrams(cmp)).alias("t_n"))


class TemplateSet:
    """Templates prepared once: comparison texts, trigram counts, and a
    single measured size that decides whether they are broadcast."""

    # Templates are broadcast while their total text stays under this many
    # characters. Their trigram index has at most one row per character, so
    # it stays within a few hundred megabytes; beyond the cap both sides
    # are shuffled on the trigram instead.
    MAX_BROADCAST_CHARS = 8 * 1024 * 1024

    def __init__(self, templates: DataFrame):
        stats = templates.agg(F.count(F.lit(1)).alias("n"),
                              F.sum(F.length("text")).alias("chars"),
                              F.min_by(F.struct("template_id", "kind"), "template_id").alias("least")
                              ).first()
        self.small = (stats["chars"] or 0) <= self.MAX_BROADCAST_CHARS
        least = stats["least"]
        self.fallback = (least["template_id"], least["kind"]) if least else (None, None)
        self.prepared = prepare_templates(templates)

    def side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df


def _template_index(prepared: DataFrame) -> DataFrame:
    return prepared.select("template_id", F.explode(_trigrams(F.col("t_cmp"))).alias("tri"))


def _texts(contents: DataFrame) -> DataFrame:
    """Distinct texts keyed by a content hash, with comparison text and its
    number of distinct trigrams.

    The trigram count is a stored column: computed in a later join's
    projection, generated code would evaluate it once per matched
    template instead of once per text.
    """
    d = spread_texts(materialize(contents.select("content").distinct(), "license_contents"))
    cmp = comparison_text(F.col("content"))
    with_cmp = d.select("content", F.sha2("content", 256).alias("cid"), cmp.alias("c_cmp"))
    return with_cmp.withColumn("c_n", F.size(_trigrams(F.col("c_cmp"))))


def spread_texts(texts: DataFrame) -> DataFrame:
    """``texts`` dealt over the session's shuffle partitions.

    Matching costs CPU per text (each of its trigrams meets every template
    holding it), not per byte, so few megabytes still need many tasks.
    """
    return texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _shared_counts(texts: DataFrame, ts: "TemplateSet") -> DataFrame:
    """cid, template_id, shared: shared distinct trigrams of each pair that
    has any; the template index side is size-checked before broadcast."""
    grams = spread_texts(texts).select("cid", F.explode(_trigrams(F.col("c_cmp"))).alias("tri"))
    index = ts.side(_template_index(ts.prepared))
    return grams.join(index, "tri").groupBy("cid", "template_id").agg(
        F.count(F.lit(1)).alias("shared"))


def _spdx_from(texts: DataFrame, shared: DataFrame, ts: "TemplateSet") -> DataFrame:
    spdx = ts.prepared.where(F.col("spdx_id").isNotNull() & (F.col("t_cmp") != ""))
    cand = shared.join(ts.side(spdx), "template_id").where(F.col("shared") == F.col("t_n"))
    # Templates under three characters have no trigram; they are looked up among the shorter pieces.
    pieces = F.array_distinct(F.concat(*(F.regexp_extract_all("c_cmp", F.lit(p), F.lit(1)) for p in SHORT_PIECES)))
    short = (texts.select("cid", F.explode(pieces).alias("t_cmp"))
             .join(ts.side(spdx.where("t_n = 0")), "t_cmp").withColumn("shared", F.lit(0).cast("long")))
    cand = cand.unionByName(short.select(*cand.columns))
    cand = cand.join(texts, "cid").where(F.instr(F.col("c_cmp"), F.col("t_cmp")) > 0)
    best = F.min_by(F.struct("template_id", "spdx_id", "name", "kind", "is_osi_approved",
                             "restrictions", "t_cmp"),
                    F.struct(-F.length("t_cmp"), F.col("template_id")))
    chosen = cand.groupBy("cid").agg(best.alias("m")).select("cid", "m.*")
    chosen = chosen.join(texts, "cid")
    pos = F.instr(F.col("c_cmp"), F.col("t_cmp"))
    leftover = F.concat(F.substring(F.col("c_cmp"), F.lit(1), pos - 1),
                        F.substring(F.col("c_cmp"), pos + F.length("t_cmp"), F.lit(1 << 30)))
    return chosen.select(
        "cid", "content", "template_id", "spdx_id", "name",
        F.coalesce(F.col("kind"), F.substring_index(F.col("spdx_id"), "-", 1)).alias("kind"),
        "is_osi_approved",
        F.coalesce(F.array_join(F.array_sort("restrictions"), ","), F.lit("")).alias("restrictions"),
        collapse_ws(leftover).alias("additional_text"))


def match_spdx(contents: DataFrame, templates: DataFrame) -> DataFrame:
    """content, template_id, spdx_id, name, kind, is_osi_approved,
    restrictions, additional_text for texts containing an identified
    template; the longest contained template wins, ties by least id."""
    texts = _texts(contents)
    ts = TemplateSet(templates)
    shared = _shared_counts(texts, ts)
    return _spdx_from(texts, shared, ts).drop("cid")


def _similar_from(texts: DataFrame, shared: DataFrame, ts: "TemplateSet",
                  threshold: float) -> DataFrame:
    """Nearest template per text. Texts sharing no trigram with any template
    score 0 against all of them, so their best match is ``fallback``, the
    least template id (and its kind)."""
    sizes = texts.select("cid", "c_n")
    tsizes = ts.side(ts.prepared.select("template_id", "t_n", "kind"))
    pairs = shared.join(sizes, "cid").join(tsizes, "template_id")
    dice = F.when(F.col("c_n") + F.col("t_n") == 0, F.lit(0.0)).otherwise(
        2.0 * F.col("shared") / (F.col("c_n") + F.col("t_n")))
    best = F.min_by(F.struct("template_id", "kind", dice.alias("dice")),
                    F.struct((-dice).alias("neg"), F.col("template_id")))
    chosen = pairs.groupBy("cid").agg(best.alias("b")).select("cid", "b.*")
    out = texts.join(chosen, "cid", "left")
    least_id, least_kind = ts.fallback
    matched = F.col("template_id").isNotNull()
    best_match = F.when(matched, F.col("template_id")).otherwise(F.lit(least_id))
    similarity = F.coalesce(F.col("dice"), F.lit(0.0))
    kind = F.coalesce(F.when(matched, F.col("kind")).otherwise(F.lit(least_kind)), best_match)
    close = similarity >= threshold
    return out.select(
        "cid", "content", best_match.alias("best_match"), similarity.alias("similarity"),
        F.when(close, best_match).otherwise("Unknown").alias("license"),
        F.when(close, kind).otherwise("Unknown").alias("kind"),
        close.alias("modified"),
        F.when(close, fingerprint(F.col("content"))).alias("fingerprint"))


def match_similar(contents: DataFrame, templates: DataFrame,
                  threshold: float = DEFAULT_POLICY.similarity_threshold,
                  exclude_spdx: bool = True) -> DataFrame:
    """content, best_match, similarity, license, kind, modified, fingerprint
    for each distinct text without an exact template match."""
    texts = _texts(contents)
    ts = TemplateSet(templates)
    shared = _shared_counts(texts, ts)
    if exclude_spdx:
        exact = _spdx_from(texts, shared, ts).select("cid")
        texts = texts.join(exact, "cid", "left_anti")
    out = _similar_from(texts, shared, ts, threshold)
    return out.drop("cid")


def classify_texts(contents: DataFrame, templates: DataFrame,
                   threshold: float = DEFAULT_POLICY.similarity_threshold) -> DataFrame:
    """One classification row per distinct text (the identify_licenses
    fields without the file columns)."""
    # Distinct texts and their shared-trigram counts feed both matchers.
    texts = materialize(_texts(contents), "license_texts")
    ts = TemplateSet(templates)
    shared = materialize(_shared_counts(texts, ts), "license_trigram_counts")
    exact = materialize(_spdx_from(texts, shared, ts), "license_exact_matches")
    rest = texts.join(exact.select("cid"), "cid", "left_anti")
    similar = _similar_from(rest, shared, ts, threshold)
    a = exact.select(
        "content", F.col("spdx_id").alias("license"), "kind", "spdx_id", "name",
        "is_osi_approved", "restrictions", "additional_text",
        F.lit(1.0).alias("similarity"), F.lit(False).alias("modified"),
        F.lit(None).cast("string").alias("fingerprint"),
        F.lit(None).cast("string").alias("best_match"))
    b = similar.select(
        "content", "license", "kind",
        F.lit(None).cast("string").alias("spdx_id"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("boolean").alias("is_osi_approved"), F.lit("").alias("restrictions"),
        F.lit(None).cast("string").alias("additional_text"),
        "similarity", "modified", "fingerprint",
        F.when(F.col("license") == "Unknown", F.col("best_match")).alias("best_match"))
    return a.unionByName(b)


IDENTIFY_COLUMNS = ["source_url", "path", "rank", "license", "kind", "spdx_id", "name",
                    "is_osi_approved", "restrictions", "additional_text", "similarity",
                    "modified", "fingerprint", "best_match"]


def identify_licenses(files: DataFrame, templates: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """License table per repository file: each distinct text classified once,
    then attached to every path holding it."""
    rows = materialize(license_files(files, policy.max_license_files), "license_files")
    classes = classify_texts(rows, templates, policy.similarity_threshold)
    return rows.join(classes, "content").select(*IDENTIFY_COLUMNS)


def _diff_udf():
    """Arrow-batched unified diff; self-contained so workers need only the
    standard library."""
    def unified(template: pd.Series, content: pd.Series, template_id: pd.Series) -> pd.Series:
        import difflib as _difflib
        out = []
        for t, c, tid in zip(template, content, template_id):
            lines = _difflib.unified_diff((t or "").splitlines(), (c or "").splitlines(),
                                          fromfile=f"template/{tid}", tofile="LICENSE",
                                          lineterm="")
            out.append("\n".join(lines))
        return pd.Series(out, dtype="object")
    return F.pandas_udf(unified, "string")


def license_diffs(files: DataFrame, templates: DataFrame,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """content, template_id, fingerprint, diff: a unified diff of each distinct
    modified license text against its nearest template (copyright lines of
    the template left out)."""
    from ..functions.text import drop_copyright_lines
    rows = license_files(files, policy.max_license_files)
    similar = match_similar(rows, templates, policy.similarity_threshold)
    modified = similar.where(F.col("modified")).select(
        "content", F.col("best_match").alias("template_id"), "fingerprint")
    base = templates.select("template_id", py_strip(drop_copyright_lines(F.col("text"))).alias("t_text"))
    joined = modified.join(TemplateSet(templates).side(base), "template_id")
    diff = _diff_udf()
    return joined.select("content", "template_id", "fingerprint",
                         diff("t_text", "content", "template_id").alias("diff"))


def file_codes(lic: DataFrame) -> Column:
    """Legal codes raised by one identified license file (Unknown excluded)."""
    restr = F.split(F.col("restrictions"), ",")
    codes = [F.when(F.col("additional_text").isNotNull() & (F.col("additional_text") != ""),
                    F.lit("LICENSE_ADDITIONAL_TEXT")),
             F.when(F.col("spdx_id").isNull(), F.lit("LICENSE_NOT_IN_SPDX")),
             F.when(F.col("spdx_id").isNotNull() & ~F.col("is_osi_approved").eqNullSafe(True),
                    F.lit("LICENSE_NOT_OSI_APPROVED"))]
    codes += [F.when(F.array_contains(restr, tag), F.lit(code)) for tag, code in RESTRICTION_NOTES]
    codes.append(F.when(F.col("modified"), F.lit("LICENSE_MODIFIED")))
    return F.array_compact(F.array(*codes))


def legal_codes(identified: DataFrame, repos: DataFrame) -> DataFrame:
    """source_url, legal_codes (sorted distinct array) for each repository in
    ``repos``: the walk over its license files in rank order stops at the
    first unknown one."""
    per_file = identified.select(
        "source_url", "rank", (F.col("license") == "Unknown").alias("unknown"),
        file_codes(identified).alias("codes"))
    agg = per_file.groupBy("source_url").agg(
        F.min(F.when(F.col("unknown"), F.col("rank"))).alias("stop"),
        F.collect_list(F.struct("rank", "codes")).alias("files"))
    walked = agg.select(
        "source_url",
        F.flatten(F.transform(
            F.filter("files", lambda f: F.col("stop").isNull() | (f["rank"] < F.col("stop"))),
            lambda f: f["codes"])).alias("_codes"),
        F.col("stop").isNotNull().alias("_unknown"))
    codes = F.array_union(F.col("_codes"),
                          F.when(F.col("_unknown"), F.array(F.lit("LICENSE_UNKNOWN")))
                          .otherwise(F.array().cast("array<string>")))
    out = repos.select("source_url").join(walked, "source_url", "left")
    return out.select("source_url", F.when(F.col("_codes").isNull(), F.array(F.lit("NO_LICENSE")))
                      .otherwise(F.array_sort(F.array_distinct(codes))).alias("legal_codes"))
