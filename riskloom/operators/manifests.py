"""Package names declared by repositories, and what each repository publishes.

JSON manifests and setup.py calls are read with built-in expressions; TOML
and INI need a real parser, so those two run in one Arrow-batched pandas
UDF over the standard library's ``tomllib`` and ``configparser``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_python_name
from ..session import materialize
from ..sources.registry import is_json_object

MANIFEST_KINDS = ["pyproject.toml", "setup.cfg", "setup.py", "package.json"]
# Order of destination kinds within a repository.
DESTINATION_ORDER = ["pyproject.toml", "setup.cfg", "setup.py", "package.json", "stubs"]

SETUP_PY_NAME = r"(?s)setup\(.*?name\s*=\s*(['\"])(.*?)\1"
STUB_METADATA = r"^stubs/(.+)/METADATA\.toml$"


def _config_name_udf():
    """Name declared by a pyproject.toml or setup.cfg text; null when the
    file does not parse or names nothing. Self-contained for the workers."""
    def names(kind: pd.Series, content: pd.Series) -> pd.Series:
        import configparser as _configparser
        import tomllib as _tomllib
        out = []
        for k, text in zip(kind, content):
            name = None
            try:
                if k == "pyproject.toml":
                    data = _tomllib.loads(text or "")
                    project = data.get("project")
                    name = project.get("name") if isinstance(project, dict) else None
                    if not name:
                        tool = data.get("tool")
                        poetry = tool.get("poetry") if isinstance(tool, dict) else None
                        name = poetry.get("name") if isinstance(poetry, dict) else None
                elif k == "setup.cfg":
                    parser = _configparser.ConfigParser()
                    parser.read_string(text or "")
                    if parser.has_option("metadata", "name"):
                        name = parser.get("metadata", "name")
            except Exception:
                name = None
            out.append(name if isinstance(name, str) and name else None)
        return pd.Series(out, dtype="object")
    return F.pandas_udf(names, "string")


def manifest_files(files: DataFrame) -> DataFrame:
    """source_url, path, file_kind, content of the four manifest kinds."""
    name = F.substring_index(F.col("path"), "/", -1)
    return (files.where(name.isin(MANIFEST_KINDS))
            .select("source_url", "path", name.alias("file_kind"), "content"))


def manifest_names(files: DataFrame) -> DataFrame:
    """source_url, path ('/' + file path), file_kind, ecosystem, name for
    each manifest that declares a name; PyPI names folded."""
    m = manifest_files(files)
    kind = F.col("file_kind")
    json_name = F.when(is_json_object(F.col("content")),
                       F.from_json("content", "name string")["name"])
    setup_py = F.regexp_extract(F.col("content"), SETUP_PY_NAME, 2)
    parsed = m.select(
        "source_url", "path", "file_kind",
        F.when(kind == "package.json", json_name)
         .when(kind == "setup.py", F.when(setup_py != "", setup_py))
         .alias("_direct"),
        F.when(kind.isin("pyproject.toml", "setup.cfg"), F.col("content")).alias("_config"))
    # Only TOML and INI texts reach the Python worker.
    config = _config_name_udf()
    raw_name = F.coalesce(F.col("_direct"),
                          F.when(F.col("_config").isNotNull(), config(kind, F.col("_config"))))
    named = parsed.select("source_url", "path", "file_kind", raw_name.alias("_name"))
    named = named.where(F.col("_name").isNotNull() & (F.col("_name") != ""))
    is_npm = kind == "package.json"
    return named.select(
        "source_url", F.concat(F.lit("/"), F.col("path")).alias("path"), "file_kind",
        F.when(is_npm, "npm").otherwise("pypi").alias("ecosystem"),
        F.when(is_npm, F.col("_name")).otherwise(fold_python_name(F.col("_name"))).alias("name"))


def package_destinations(names: DataFrame, files: DataFrame) -> DataFrame:
    """source_url, destination ('ecosystem/name'), path, rank.

    setup.py names count only for repositories with no pyproject.toml or
    setup.cfg name; a 'typeshed' pyproject adds one 'pypi/types-X' per
    stubs/X/METADATA.toml.
    """
    # Four branches read the names; the parser runs once.
    names = materialize(names, "manifest_names")
    primary_kinds = ["pyproject.toml", "setup.cfg"]
    has_primary = (names.where(F.col("file_kind").isin(primary_kinds))
                   .select("source_url").distinct())
    setup_py = (names.where(F.col("file_kind") == "setup.py")
                .join(has_primary, "source_url", "left_anti"))
    rows = names.where(F.col("file_kind").isin(primary_kinds + ["package.json"])).unionByName(setup_py)
    dest = rows.select("source_url", F.concat_ws("/", "ecosystem", "name").alias("destination"),
                       "path", F.col("file_kind").alias("_kind"))
    typeshed = (names.where((F.col("file_kind") == "pyproject.toml") & (F.col("name") == "typeshed"))
                .select("source_url").distinct())
    stub_files = files.where(F.col("path").rlike(STUB_METADATA)).select("source_url", "path")
    stubs = stub_files.join(typeshed, "source_url", "left_semi").select(
        "source_url",
        F.concat(F.lit("pypi/types-"), F.regexp_extract("path", STUB_METADATA, 1)).alias("destination"),
        F.concat(F.lit("/"), F.col("path")).alias("path"),
        F.lit("stubs").alias("_kind"))
    alld = dest.unionByName(stubs).dropDuplicates(["source_url", "destination", "path"])
    order = F.array_position(F.array(*[F.lit(k) for k in DESTINATION_ORDER]), F.col("_kind"))
    w = Window.partitionBy("source_url").orderBy(order, F.length("path"), "path", "destination")
    return alld.select("source_url", "destination", "path",
                       F.row_number().over(w).cast("int").alias("rank"))
