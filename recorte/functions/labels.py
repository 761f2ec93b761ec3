"""Period labels, batch tags and report formatting as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1024 ** 3
UNKNOWN_SIZE_LABEL = "indisponível"


def year_label(ano: Column | str) -> Column:
    """`YYYY`, zero-padded."""
    return F.format_string("%04d", _col(ano))


def month_label(ano: Column | str, mes: Column | str) -> Column:
    """`YYYY-MM`, zero-padded; null if either part is null."""
    a, m = _col(ano), _col(mes)
    return F.when(a.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", a, m))


def snapshot_label(data: Column | str) -> Column:
    """`YYYY-MM-DD` text of a snapshot date."""
    return F.date_format(_col(data), "yyyy-MM-dd")


def batch_tag(lote: Column | str) -> Column:
    """Batch number padded to at least two digits (`lpad` would truncate 100)."""
    return F.format_string("%02d", _col(lote))


def pipe_joined(codes: Column | str) -> Column:
    """Sorted codes joined by `|`; an empty or null array gives ''."""
    arr = F.coalesce(_col(codes), F.array().cast("array<string>"))
    return F.array_join(F.array_sort(arr), "|")


def gb_label(nbytes: Column | str) -> Column:
    """Bytes as GiB with three decimals (half-even) plus ` GB`, or the unknown label."""
    b = _col(nbytes)
    return F.when(b.isNull(), F.lit(UNKNOWN_SIZE_LABEL)).otherwise(
        F.format_string("%.3f GB", F.bround(b / F.lit(GIB), 3))
    )


def relative_to(path: Column | str, root: Column | str) -> Column:
    """Path after `root + '/'`; null when the path is not under root."""
    p, r = _col(path), _col(root)
    prefix = F.concat(r, F.lit("/"))
    start = F.length(prefix) + 1
    return F.when(p.startswith(prefix), p.substr(start, F.length(p) - start + 1))


def base_name(path: Column | str) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
