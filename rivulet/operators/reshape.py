"""Table-generating reshapes: child tables from nested arrays and child events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_children(df: DataFrame, array: Column, inherit: list[str], position: str = "position",
                     child: str = "child") -> DataFrame:
    """Child table of a nested array, one row per element, carrying parent columns."""
    return df.select(*inherit, F.posexplode(array).alias(position, child))


def extract_child_events(df: DataFrame, events: str, event_type: str, parent: dict[str, str],
                         child: dict[str, str], type_field: str = "type") -> DataFrame:
    """Children of one type from each parent event, child fields overriding the parent's.

    ``parent`` maps output names to parent columns; ``child`` maps output
    names to fields of the child structs. A name in both takes the child's
    value when it is not null.
    """
    kept = F.filter(events, lambda e: e[type_field] == F.lit(event_type))
    rows = df.select(*[F.col(c).alias(f"_p_{n}") for n, c in parent.items()], F.explode(kept).alias("_c"))
    cols = []
    for name in dict.fromkeys(list(parent) + list(child)):
        parts = []
        if name in child:
            parts.append(F.col("_c")[child[name]])
        if name in parent:
            parts.append(F.col(f"_p_{name}"))
        cols.append((F.coalesce(*parts) if len(parts) > 1 else parts[0]).alias(name))
    return rows.select(*cols)
