"""Foreign-reference checks: report orphans, or drop them until none dangle.

References are matched as joins.  Distinct referenced values are compared with
the parents' keys first (an aggregate with map-side combining), so a value
that a third of the child rows share costs one lookup, not one per row; only
then are the orphan values joined back to the child rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import ensure_checkpoint_dir


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def reference_rows(rows: DataFrame, references, group: list[str], row_id: str,
                   value_of) -> DataFrame:
    """Long form of every non-NULL reference, from one pass over mixed table rows.

    ``rows`` holds the rows of all child tables with a ``table_name`` column;
    ``value_of(column)`` gives a reference column's value for a row.  Output:
    group..., table_name, column_name, _parent, row_id, missing_value.
    """
    entries = [F.when(F.col("table_name") == F.lit(child),
                      F.struct(F.lit(col).alias("column_name"), F.lit(parent).alias("_parent"),
                               value_of(col).alias("value")))
               for child, col, parent in references]
    return (rows.select(*group, "table_name", F.col(row_id).alias("row_id"),
                        F.explode(F.filter(F.array(*entries),
                                           lambda e: e.isNotNull() & e["value"].isNotNull()))
                        .alias("_ref"))
            .select(*group, "table_name", "_ref.column_name", "_ref._parent", "row_id",
                    F.col("_ref.value").alias("missing_value")))


def find_orphans(refs: DataFrame, parents: DataFrame, group: list[str]) -> DataFrame:
    """Reference rows whose value has no parent key.

    ``refs`` is the long form from :func:`reference_rows`; ``parents`` holds
    group..., _parent (table name) and missing_value (a key value).  Distinct
    values are checked first, so a hot value is looked up once.
    """
    on = [*group, "_parent", "missing_value"]
    missing = refs.select(*on).distinct().join(parents.select(*on).distinct(), on, "left_anti")
    return (refs.join(missing, on, "left_semi")
            .select(*group, "table_name", "column_name", "row_id", "missing_value"))


def _dependency_order(names: list[str], references) -> list[str]:
    deps = {n: {p for c, _, p in references if c == n and p != n} for n in names}
    order, done = [], set()
    while len(order) < len(names):
        ready = [n for n in names if n not in done and deps[n] <= done]
        if not ready:
            raise ValueError("references between tables form a cycle")
        for n in sorted(ready):
            order.append(n)
            done.add(n)
    return order


def drop_orphans(spark: SparkSession, tables: dict[str, DataFrame], references, group: list[str],
                 row_key: str, parent_key: str, never_drop: tuple[str, ...] = ()):
    """Remove rows with a dangling non-NULL reference, repeating until nothing changes.

    A row whose parent is removed is removed too.  Tables are settled parents
    first; a table that references itself is iterated to a fixed point over its
    keys and references alone, checkpointed each round so the plan does not grow.  Returns
    (kept tables, report of kept_rows and dropped_rows per group and table).
    """
    ensure_checkpoint_dir(spark)
    kept: dict[str, DataFrame] = {}
    for name in _dependency_order(list(tables), references):
        df = tables[name]
        if name in never_drop:
            kept[name] = df
            continue
        outer = [(col, p) for c, col, p in references if c == name and p != name]
        for col, parent in outer:
            df = _drop_dangling(df, col, kept[parent], group, row_key, parent_key)
        inner = [col for c, col, p in references if c == name and p == name]
        if inner:
            columns = list(dict.fromkeys([*group, row_key, parent_key, *inner]))
            loaded = left = df.select(*columns).checkpoint()
            before, n = None, loaded.count()
            while n != before:
                settled = left
                for col in inner:
                    left = _drop_dangling(left, col, settled, group, row_key, parent_key)
                left = left.checkpoint()
                before, n = n, left.count()
            row = [*group, row_key]
            dropped = loaded.select(*row).distinct().join(left.select(*row).distinct(), row, "left_anti")
            # Other tables may refer to this one, so the whole rows are written once.
            df = df.join(dropped.dropna(subset=row), row, "left_anti").checkpoint()
        kept[name] = df
    report = _union([
        tables[name].select(*group, F.lit(name).alias("table_name"), F.lit(1).alias("_loaded"),
                            F.lit(0).alias("_kept"))
        .unionByName(kept[name].select(*group, F.lit(name).alias("table_name"),
                                       F.lit(0).alias("_loaded"), F.lit(1).alias("_kept")))
        for name in tables])
    report = (report.groupBy(*group, "table_name")
              .agg(F.sum("_kept").cast("long").alias("kept_rows"),
                   (F.sum("_loaded") - F.sum("_kept")).cast("long").alias("dropped_rows")))
    return kept, report


def _drop_dangling(df: DataFrame, col: str, parent: DataFrame, group: list[str], row_key: str,
                   parent_key: str) -> DataFrame:
    ids = parent.filter(F.col(parent_key).isNotNull()).select(
        *group, F.col(parent_key).alias("_ref")).distinct()
    values = df.filter(F.col(col).isNotNull()).select(*group, F.col(col).alias("_ref")).distinct()
    missing = values.join(ids, [*group, "_ref"], "left_anti")
    bad = (df.filter(F.col(col).isNotNull()).withColumn("_ref", F.col(col))
           .join(missing, [*group, "_ref"], "left_semi").select(*group, row_key))
    return df.join(bad, [*group, row_key], "left_anti")
