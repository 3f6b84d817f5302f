"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["metodo_interno", "pessoa", "pessoa_alteracao", "identificacao_registro", "atendimento", "agenda_cliente",
          "agenda_cliente_proc", "tbl_whatsapp_log", "tbl_agendamento_consulta", "tbl_cancel_consulta", "oc_item",
          "mat_marca_aval", "tbl_hemocomponente", "tbl_lembrete_whatsapp", "tbl_whatsapp_retorno"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_cols, spark_rows, duck_cols, duck_rows, max_show: int = 5) -> str | None:
    """None when equal as multisets of rows (columns matched by name), else a short report."""
    missing = [c for c in spark_cols if c not in duck_cols]
    if missing or len(spark_cols) != len(duck_cols):
        return f"columns differ: spark {spark_cols} vs duckdb {duck_cols}"
    idx = [duck_cols.index(c) for c in spark_cols]
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(r[i]) for i in idx) for r in duck_rows)
    if a == b:
        return None
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    return (f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows; "
            f"{len(only_a)} only in spark e.g. {only_a[:max_show]}; {len(only_b)} only in duckdb e.g. {only_b[:max_show]}")
