"""Shared building blocks of the composed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import materialize
from ..sources.registry import package_documents
from ..sources.tables import Inputs

# Evaluation time of the reports unless a caller passes another.
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Current parsed registry document per package."""
    return package_documents(inputs(spark, root).registry_raw)


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """``documents``, parsed once and written as a stage table, for reports
    that read them in several branches."""
    return materialize(documents(spark, root), "package_documents")
