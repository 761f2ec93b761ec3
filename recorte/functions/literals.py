"""Large literal lists as single SQL expressions.

Building an `IN` list or an array literal element by element costs one
round trip to the JVM per element; a selection of thousands of codes would
spend seconds on the driver before any task runs. These helpers render the
whole list as SQL text and parse it once. Catalyst still sees an ordinary
`IN` (turned into a hash set, and pushed to the Parquet scan) or an array
literal.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value) -> str:
    """SQL text of a Python value (None, bool, int, float, date or str)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_in(name: str, values: Iterable) -> Column:
    """`name IN (values)` built in one call; false for an empty list."""
    items = [sql_literal(v) for v in values]
    if not items:
        return F.lit(False)
    return F.expr(f"{quoted(name)} IN ({', '.join(items)})")


def array_literal(values: Iterable) -> Column:
    """An array literal built in one call."""
    items = [sql_literal(v) for v in values]
    return F.expr(f"array({', '.join(items)})") if items else F.array().cast("array<string>")


def struct_array_sql(rows: Iterable[dict]) -> str:
    """SQL text of an array of structs; each dict maps field to (value, type)."""
    structs = []
    for row in rows:
        fields = ", ".join(
            f"'{k}', CAST({sql_literal(v)} AS {t})" for k, (v, t) in row.items()
        )
        structs.append(f"named_struct({fields})")
    return f"array({', '.join(structs)})"
