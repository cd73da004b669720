"""Comparing job results with reference SQL that DuckDB runs, and writing dumps as input tables."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def duck(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    """Run reference SQL in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def canon(rows) -> list[tuple]:
    """Order-free, type-tolerant form of result rows for comparison."""
    def norm(v):
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if isinstance(v, float):
            return round(v, 9)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def folder_of(path, scripts: dict[tuple[str, str], str], table: str = "dump_lines") -> str:
    """A folder of input tables: the scripts by (dump, file) in ``table``, and no rows in the other one."""
    rows = [(dump, file, i + 1, line.encode()) for (dump, file), text in scripts.items() for i, line in enumerate(text.split("\n"))]
    for name in ("dump_lines", "port_lines"):
        columns = list(zip(*rows)) if rows and name == table else [()] * 4
        types = [pa.string(), pa.string(), pa.int64(), pa.binary()]
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["dump", "file", "line_no", "line"]), path / f"{name}.parquet")
    return str(path)
