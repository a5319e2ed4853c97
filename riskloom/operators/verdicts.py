"""The verdict fold: notes to the worst category of each dimension.

The catalog is a 48-entry constant, so it is applied as a literal map
inside the projection instead of a join: no shuffle, no broadcast, and
the fold stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import CATEGORIES, DIMENSIONS, category_name, category_rank, note_info


def unknown_code_guard(notes: Column) -> Column:
    """Null, or a job failure when any code is missing from the catalog."""
    return F.when(F.exists(notes, lambda n: note_info(n).isNull()),
                  F.raise_error(F.concat(F.lit("unknown note code in "),
                                         F.array_join(notes, ","))))


def dimension_notes(notes: Column, group: str) -> Column:
    return F.array_sort(F.filter(
        notes, lambda n: note_info(n)["group"].isin(group, "Any")))


def dimension_value(notes: Column, group: str, floor: str) -> Column:
    ranks = F.transform(dimension_notes(notes, group), lambda n: note_info(n)["rank"])
    rank = F.greatest(F.lit(CATEGORIES.index(floor)), F.coalesce(F.array_max(ranks), F.lit(0)))
    guarded = F.when(unknown_code_guard(notes).isNull(), rank)
    return category_name(guarded)


def verdict_columns(notes: Column) -> list[Column]:
    """maturity, health_risk, legal, security values, then their notes."""
    values = [dimension_value(notes, group, floor).alias(name)
              for name, group, floor in DIMENSIONS]
    lists = [F.coalesce(F.array_join(dimension_notes(notes, group), ","), F.lit(""))
             .alias(f"{name}_notes") for name, group, _ in DIMENSIONS]
    return values + lists


def worst_categories(names: list[str]) -> list[Column]:
    """Aggregates: the highest-ranked category of each verdict column."""
    return [category_name(F.max(category_rank(F.col(name)))).alias(name) for name in names]


def verdicts(package_notes: DataFrame, notes_col: str = "note_codes",
             keys=("ecosystem", "name")) -> DataFrame:
    """Worst category and contributing notes per dimension for each row."""
    notes = F.coalesce(F.col(notes_col), F.array().cast("array<string>"))
    return package_notes.select(*keys, *verdict_columns(notes))
