"""Names one typing slip apart, which is how imitations of popular packages look."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .provenance import name_key


def slips(keys: DataFrame) -> DataFrame:
    """ecosystem, key, similar_key (the greater one): keys of one ecosystem that differ by one
    character more, less or replaced, or by two neighbours swapped.

    Each key is filed under itself and under what is left without each of its characters. Two keys
    one slip apart always meet there, and where the missing characters stood tells which slip it is.
    Under one entry only keys with the same rest meet, so no name is compared with all others.
    """
    filed = (keys.select("ecosystem", "key").distinct()
             .select("ecosystem", "key", F.explode(F.sequence(F.lit(0), F.length("key"))).alias("at"))
             .select("ecosystem", "key", "at", F.when(F.col("at") > 0, F.substring("key", F.col("at"), F.lit(1))).alias("missing"),
                     F.when(F.col("at") == 0, F.col("key")).otherwise(F.concat(
                         F.substring("key", F.lit(1), F.col("at") - 1),
                         F.substring("key", F.col("at") + 1, F.length("key")))).alias("entry")))
    other = filed.select("ecosystem", "entry", F.col("key").alias("similar_key"), F.col("at").alias("its_at"),
                         F.col("missing").alias("its_missing"))
    longer = (F.col("at") == 0) != (F.col("its_at") == 0)
    replaced = F.col("at") == F.col("its_at")
    swapped = (F.abs(F.col("at") - F.col("its_at")) == 1) & (F.col("missing") == F.col("its_missing"))
    return (filed.join(other, ["ecosystem", "entry"])
            .where((F.col("key") < F.col("similar_key")) & (longer | replaced | swapped))
            .select("ecosystem", "key", "similar_key").distinct())


def similar_names(packages: DataFrame, graph: DataFrame) -> DataFrame:
    """ecosystem, name, similar_name, n_dependents, n_similar_dependents, same_source for packages
    (ecosystem, name, source_url) whose names are one slip apart; ``graph`` says who depends on whom.

    Python names count as the registry compares them, so that two spellings of one name don't pair.
    """
    dependents = (graph.where(F.col("src") != F.col("dst")).groupBy(F.col("dst_eco").alias("ecosystem"), F.col("dst").alias("name"))
                  .agg(F.count_distinct("src").alias("dependents")))
    named = (packages.join(dependents, ["ecosystem", "name"], "left")
             .select("ecosystem", name_key(F.col("ecosystem"), F.col("name")).alias("key"), F.struct(
                 "name", F.coalesce("dependents", F.lit(0)).alias("dependents"), "source_url").alias("one")))
    pairs = (slips(named).join(named, ["ecosystem", "key"])
             .join(named.select("ecosystem", F.col("key").alias("similar_key"), F.col("one").alias("other")), ["ecosystem", "similar_key"]))
    # Structs compare by name first.
    first, second = F.least("one", "other"), F.greatest("one", "other")
    shared = (F.col("one.source_url") == F.col("other.source_url")) & (F.col("one.source_url") != "")
    return pairs.select("ecosystem", first["name"].alias("name"), second["name"].alias("similar_name"),
                        first["dependents"].alias("n_dependents"), second["dependents"].alias("n_similar_dependents"),
                        F.coalesce(shared, F.lit(False)).alias("same_source"))
