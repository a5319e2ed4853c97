"""CVSS base scores as column arithmetic (versions 2.0, 3.0 and 3.1).

The weights below are those of FIRST's public specifications. Version 4.0
scores come from a caller-supplied (vector, score) table, since its
macro-vector table is not part of this package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# CVSS v3.x base metric weights (FIRST CVSS v3.1 specification, section 7.4).
V3_AV = {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}
V3_AC = {"L": 0.77, "H": 0.44}
V3_PR_UNCHANGED = {"N": 0.85, "L": 0.62, "H": 0.27}
V3_PR_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}
V3_UI = {"N": 0.85, "R": 0.62}
V3_CIA = {"H": 0.56, "L": 0.22, "N": 0.0}

# CVSS v2 base metric weights (FIRST CVSS v2 guide, section 3.2.1).
V2_AV = {"L": 0.395, "A": 0.646, "N": 1.0}
V2_AC = {"H": 0.35, "M": 0.61, "L": 0.71}
V2_AU = {"M": 0.45, "S": 0.56, "N": 0.704}
V2_CIA = {"N": 0.0, "P": 0.275, "C": 0.660}


def _metric(vector: Column, name: str) -> Column:
    value = F.regexp_extract(vector, r"(?:^|/|\()" + name + r":([A-Za-z])(?:/|\)|$)", 1)
    return F.when(value != "", value)


def _weight(value: Column, table: dict[str, float]) -> Column:
    items = []
    for key, weight in table.items():
        items += [F.lit(key), F.lit(weight)]
    return F.try_element_at(F.create_map(*items), value)


def _roundup_v31(x: Column) -> Column:
    scaled = F.round(x * 100000).cast("long")
    return F.when(scaled % 10000 == 0, scaled / 100000.0).otherwise(
        (F.floor(scaled / 10000.0) + 1) / 10.0)


def _roundup_v30(x: Column) -> Column:
    return F.ceil(F.round(x * 10, 6)) / 10.0


_V3_METRICS = ["AV", "AC", "PR", "UI", "S", "C", "I", "A"]
_V2_METRICS = ["AV", "AC", "Au", "C", "I", "A"]


def with_base_score(df: DataFrame, vector_type: str = "vector_type", vector: str = "vector",
                    out: str = "base_score") -> DataFrame:
    """Add the CVSS v2/v3.x base score of each row's vector as ``out``.

    Built in stages (metric letters, weights, sub-scores, score) so every
    stage stays a small generated method and no regex runs twice.
    """
    vt, vec = F.col(vector_type), F.col(vector)
    keep = df.columns
    m3 = {f"_m3{k}": F.when(vt == "CVSS_V3", _metric(vec, k)) for k in _V3_METRICS}
    m2 = {f"_m2{k}": F.when(vt == "CVSS_V2", _metric(vec, k)) for k in _V2_METRICS}
    staged = df.select(*keep, F.regexp_extract(vec, r"^CVSS:(3\.[01])/", 1).alias("_v3ver"),
                       *[c.alias(n) for n, c in {**m3, **m2}.items()])
    c = F.col
    w = {
        "_av3": _weight(c("_m3AV"), V3_AV), "_ac3": _weight(c("_m3AC"), V3_AC),
        "_pr3": F.when(c("_m3S") == "C", _weight(c("_m3PR"), V3_PR_CHANGED))
                 .when(c("_m3S") == "U", _weight(c("_m3PR"), V3_PR_UNCHANGED)),
        "_ui3": _weight(c("_m3UI"), V3_UI), "_c3": _weight(c("_m3C"), V3_CIA),
        "_i3": _weight(c("_m3I"), V3_CIA), "_a3": _weight(c("_m3A"), V3_CIA),
        "_av2": _weight(c("_m2AV"), V2_AV), "_ac2": _weight(c("_m2AC"), V2_AC),
        "_au2": _weight(c("_m2Au"), V2_AU), "_c2": _weight(c("_m2C"), V2_CIA),
        "_i2": _weight(c("_m2I"), V2_CIA), "_a2": _weight(c("_m2A"), V2_CIA),
    }
    staged = staged.select(*keep, "_v3ver", c("_m3S").alias("_s3"),
                           *[e.alias(n) for n, e in w.items()])
    iss = 1 - (1 - c("_c3")) * (1 - c("_i3")) * (1 - c("_a3"))
    imp3 = F.when(c("_s3") == "U", 6.42 * iss).otherwise(
        7.52 * (iss - 0.029) - 3.25 * F.pow(iss - 0.02, 15))
    exp3 = 8.22 * c("_av3") * c("_ac3") * c("_pr3") * c("_ui3")
    imp2 = 10.41 * (1 - (1 - c("_c2")) * (1 - c("_i2")) * (1 - c("_a2")))
    exp2 = 20 * c("_av2") * c("_ac2") * c("_au2")
    ok3 = (c("_v3ver") != "")
    for k in ["_av3", "_ac3", "_pr3", "_ui3", "_c3", "_i3", "_a3"]:
        ok3 = ok3 & c(k).isNotNull()
    ok2 = F.lit(True)
    for k in ["_av2", "_ac2", "_au2", "_c2", "_i2", "_a2"]:
        ok2 = ok2 & c(k).isNotNull()
    staged = staged.select(*keep, "_v3ver", "_s3", ok3.alias("_ok3"), ok2.alias("_ok2"),
                           imp3.alias("_imp3"), exp3.alias("_exp3"),
                           imp2.alias("_imp2"), exp2.alias("_exp2"))
    raw3 = F.when(c("_s3") == "U", F.least(c("_imp3") + c("_exp3"), F.lit(10.0))).otherwise(
        F.least(1.08 * (c("_imp3") + c("_exp3")), F.lit(10.0)))
    staged = staged.select(*keep, "_v3ver", "_ok3", "_ok2", "_imp3", "_imp2", "_exp2",
                           raw3.alias("_raw3"))
    v3 = F.when(c("_imp3") <= 0, F.lit(0.0)).otherwise(
        F.when(c("_v3ver") == "3.1", _roundup_v31(c("_raw3"))).otherwise(_roundup_v30(c("_raw3"))))
    f_imp = F.when(c("_imp2") == 0, F.lit(0.0)).otherwise(F.lit(1.176))
    v2 = F.round(((0.6 * c("_imp2")) + (0.4 * c("_exp2")) - 1.5) * f_imp, 1)
    score = (F.when((vt == "CVSS_V3") & c("_ok3"), F.round(v3, 1))
             .when((vt == "CVSS_V2") & c("_ok2") & ~vec.startswith("CVSS:"), v2))
    return staged.select(*keep, score.alias(out))


def severity_band(score: Column) -> Column:
    """CRITICAL from 9, HIGH from 7, MODERATE from 4, else LOW; UNKNOWN without a score."""
    return (F.when(score.isNull(), "UNKNOWN").when(score >= 9, "CRITICAL")
            .when(score >= 7, "HIGH").when(score >= 4, "MODERATE").otherwise("LOW"))
