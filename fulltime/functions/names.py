"""Team-name canonicalisation.

A raw name is canonical after trimming white space at both ends, unless the trimmed text is
an alias listed for the same competition, in which case it becomes the alias's club name.
Matching is exact: case and accents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def trimmed(col: Column | str) -> Column:
    """The name without leading or trailing white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One row per (competition_id, alias_name); the alias table may repeat rows."""
    return (
        aliases.where(F.col("alias_name").isNotNull() & F.col("competition_id").isNotNull())
        .select("competition_id", "alias_name", "team_name")
        .distinct()
    )


def canonicalise(df: DataFrame, aliases: DataFrame, columns: list[str], competition_col: str = "competition_id",
                 keep_flags: bool = False) -> DataFrame:
    """Replace each name column by its canonical club name.

    One left join per column against the alias lookup. The lookup holds a few names per
    club, so the planner broadcasts it (its size is checked against
    ``spark.sql.autoBroadcastJoinThreshold``, and again by AQE at run time); a lookup beyond
    the threshold is joined by shuffle instead.
    With ``keep_flags`` a boolean ``<column>_is_alias`` records whether an alias matched.
    """
    lookup = alias_lookup(aliases)
    out = df
    for name in columns:
        key = f"__{name}_key"
        out = out.withColumn(key, trimmed(name))
        right = lookup.select(
            F.col("competition_id").alias(f"__{name}_comp"),
            F.col("alias_name").alias(f"__{name}_alias"),
            F.col("team_name").alias(f"__{name}_canonical"),
        )
        out = out.join(
            right,
            (out[competition_col] == right[f"__{name}_comp"]) & (out[key] == right[f"__{name}_alias"]),
            "left",
        )
        if keep_flags:
            out = out.withColumn(f"{name}_is_alias", F.col(f"__{name}_canonical").isNotNull())
        out = out.withColumn(name, F.coalesce(F.col(f"__{name}_canonical"), F.col(key))).drop(
            key, f"__{name}_comp", f"__{name}_alias", f"__{name}_canonical"
        )
    return out
