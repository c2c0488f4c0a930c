"""Role-shaped views and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

ANALYST, ML_ENGINEER = "analyst", "ml_engineer"
ROLES = (ANALYST, ML_ENGINEER)


def secure_view(df: DataFrame, role: str, columns, zone_access: dict[str, bool]) -> DataFrame:
    """Columns ``columns`` of ``df`` for ``role``, or no rows where it has no access.

    The view shapes data; it does not enforce grants. Unknown roles are refused.
    """
    if role not in zone_access:
        raise PermissionError(f"unknown role {role!r}; expected one of {sorted(zone_access)}")
    shaped = df.select(*columns)
    return shaped if zone_access[role] else shaped.filter(F.lit(False))


class SchemaChangeRejected(ValueError):
    """Raised when data carries columns that the table does not have."""


def conform(df: DataFrame, table_schema: StructType | None, evolve: bool = True) -> tuple[DataFrame, StructType]:
    """Conform ``df`` to a table's schema.

    Columns the table lacks are adopted (``evolve``) or rejected with
    ``SchemaChangeRejected``; columns the data lacks become NULL. Returns the
    conformed rows and the table's schema after the change, columns in table
    order followed by adopted ones in data order.
    """
    if table_schema is None:
        return df, df.schema
    known = {f.name for f in table_schema.fields}
    new = [f for f in df.schema.fields if f.name not in known]
    if new and not evolve:
        raise SchemaChangeRejected(
            "new columns not in the table: " + ", ".join(f.name for f in new))
    fields = list(table_schema.fields) + new
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType) if f.name in present
            else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    return df.select(*cols), StructType(fields)
