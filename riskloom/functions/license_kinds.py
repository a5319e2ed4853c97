"""License family lookup for declared license names.

Values that must agree with the scoring model's published tables: nine
common spellings, then license ids with their family. Lookup keys are
compared lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common spellings of declared licenses and their family.
COMMON_LICENSE_NAMES = [
    ("BSD", "BSD"),
    ("BSD-2-Clause", "BSD"),
    ("BSD-3-Clause", "BSD"),
    ("The-Unlicense-(Unlicense)", "UNLICENSE"),
    ("Mozilla-Public-License-2.0-(MPL-2.0)", "MPL"),
    ("apache-2", "Apache"),
    ("apache-license-2.0", "Apache"),
    ("apache-license,-version-2.0", "Apache"),
    ("apache-software", "Apache"),
]

# License ids and their family.
LICENSE_ID_KINDS = [
    ("AAL", "AAL"), ("AFL-3.0", "AFL"), ("AGPL-3.0", "AGPL"), ("APL-1.0", "APL"),
    ("APSL-2.0", "APSL"), ("Apache-1.1", "Apache"), ("Apache-2.0", "Apache"),
    ("Artistic-1.0", "Artistic"), ("Artistic-2.0", "Artistic"), ("0BSD", "BSD"),
    ("BSD-1-Clause", "BSD"), ("BSD-2", "BSD"), ("BSD-3", "BSD"),
    ("BSD-3-Clause-LBNL", "BSD"), ("BSDplusPatent", "BSD"), ("BSL-1.0", "BSL"),
    ("CAL-1.0", "CAL"), ("CATOSL-1.1", "CATOSL"), ("CDDL-1.0", "CDDL"),
    ("CECILL-2.1", "CECILL"), ("CNRI-Python", "CNRI-Python"), ("CPAL-1.0", "CPAL"),
    ("CPL-1.0", "CPL"), ("CUA-OPL-1.0", "CUA-OPL"), ("CVW", "CVW"), ("ECL-1.0", "ECL"),
    ("ECL-2.0", "ECL"), ("EFL-1.0", "EFL"), ("EFL-2.0", "EFL"), ("EPL-1.0", "EPL"),
    ("EPL-2.0", "EPL"), ("EUDatagrid", "EUDatagrid"), ("EUPL-1.1", "EUPL"),
    ("EUPL-1.2", "EUPL"), ("Entessa", "Entessa"), ("Fair", "Fair"),
    ("Frameworx-1.0", "Frameworx"), ("GFDL-1.2", "GFDL"), ("GFDL-1.3", "GFDL"),
    ("GPL-1.0", "GPL"), ("GPL-2.0", "GPL"), ("GPL-3.0", "GPL"), ("HPND", "HPND"),
    ("IPA", "IPA"), ("IPL-1.0", "IPL"), ("ISC", "ISC"), ("Intel", "Intel"),
    ("LGPL-2.0", "LGPL"), ("LGPL-2.1", "LGPL"), ("LGPL-3.0", "LGPL"), ("LPL-1.0", "LPL"),
    ("LPL-1.02", "LPL"), ("LPPL-1.3c", "LPPL"), ("LiLiQ-P-1.1", "LiLi"),
    ("LiLiQ-R+", "LiLi"), ("LiLiQ-R-1.1", "LiLi"), ("MIT-CMU", "CMU"), ("MIT", "MIT"),
    ("MIT-0", "MIT"), ("MPL-1.0", "MPL"), ("MPL-1.1", "MPL"), ("MPL-2.0", "MPL"),
    ("MS-PL", "MS-PL"), ("MS-RL", "MS-RL"), ("MirOS", "MirOS"), ("Motosoto", "Motosoto"),
    ("Multics", "Multics"), ("NASA-1.3", "NASA"), ("NCSA", "NCSA"), ("NGPL", "NGPL"),
    ("NPOSL-3.0", "NPOSL"), ("NTP", "NTP"), ("Naumen", "Naumen"), ("Nokia", "Nokia"),
    ("OCLC-2.0", "OCLC"), ("OFL-1.1", "OFL"), ("OGTSL", "OGTSL"), ("OLDAP-2.8", "OLDAP"),
    ("OPL-2.1", "OPL"), ("OSL-1.0", "OSL"), ("OSL-2.1", "OSL"), ("OSL-3.0", "OSL"),
    ("PHP-3.0", "PHP"), ("PHP-3.01", "PHP"), ("PostgreSQL", "PostgreSQL"),
    ("Python-2.0", "Python"), ("QPL-1.0", "QPL"), ("RPL-1.1", "RPL"), ("RPL-1.5", "RPL"),
    ("RPSL-1.0", "RPSL"), ("RSCPL", "RSCPL"), ("SISSL", "SISSL"), ("SPL-1.0", "SPL"),
    ("Simple-2.0", "Simple"), ("Sleepycat", "Sleepycat"), ("UPL", "UPL"),
    ("VSL-1.0", "VSL"), ("W3C", "W3C"), ("WXwindows", "WXwindows"),
    ("Watcom-1.0", "Watcom"), ("Xnet", "Xnet"), ("ZPL-2.0", "ZPL"), ("Zlib", "Zlib"),
    ("jabberpl", "jabberpl"),
]


def declared_kind_lookup() -> dict[str, str]:
    """Lower-cased lookup key to family; ids override common spellings."""
    table = {}
    for key, kind in COMMON_LICENSE_NAMES + LICENSE_ID_KINDS:
        table[key.lower()] = kind
    return table


def template_kind_lookup() -> dict[str, str]:
    """License id (exact case) to family, for similarity matches."""
    return dict(LICENSE_ID_KINDS)


def lookup_key(license_text: Column) -> Column:
    """Lower-case, drop a final ' license', spaces to hyphens."""
    lowered = F.lower(license_text)
    cut = F.regexp_replace(lowered, r" license\z", "")
    return F.regexp_replace(cut, " ", "-")


def map_literal(table: dict[str, str]) -> Column:
    """A small constant map column; bounded by the table above."""
    items = []
    for key, value in table.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def declared_kind(license_text: Column) -> Column:
    """Family of a declared license name; the original text on a miss."""
    kind = F.element_at(map_literal(declared_kind_lookup()), lookup_key(license_text))
    return F.when(license_text.isNotNull(), F.coalesce(kind, license_text))


def kinds_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(declared_kind_lookup().items()), "key string, kind string")
