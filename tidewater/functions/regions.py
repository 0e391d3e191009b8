"""Short province names for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Administrative suffixes removed from province names, in the order applied.
# Each removal takes out the first occurrence only, anywhere in the name.
SUFFIXES = ["省", "市", "壮族自治区", "回族自治区", "维吾尔自治区", "自治区", "特别行政区"]
# Display name of a missing province.
UNKNOWN = "未知"


def short_region_name(name: Column) -> Column:
    """Remove the first occurrence of each suffix in turn; null or empty
    becomes ``未知``.  White space is kept."""
    out = name
    for s in SUFFIXES:
        # (?s) lets the lazy prefix span line breaks; $1 keeps what came before.
        out = F.regexp_replace(out, f"(?s)^(.*?){s}", "$1")
    return F.when(name.isNull() | (name == F.lit("")), F.lit(UNKNOWN)).otherwise(out)
