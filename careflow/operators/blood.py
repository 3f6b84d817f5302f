"""Blood-component rules over the procedure catalog: which procedures describe
platelets or red cells, and the transform-and-load of staged blood components with a per-row log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that mark a blood-component procedure (matched in the upper-cased text).
BLOOD_COMPONENT_WORDS = ("PLAQUETA", "HEMACIA")


def is_blood_component(text: Column) -> Column:
    """'S' when the upper-cased text contains a component word, else 'N' (NULL gives 'N')."""
    up = F.upper(text)
    hit = F.lit(False)
    for w in BLOOD_COMPONENT_WORDS:
        hit = hit | F.coalesce(up.contains(w), F.lit(False))
    return F.when(hit, "S").otherwise("N")


def blood_component_flag(methods: DataFrame) -> DataFrame:
    return methods.select("nr_sequencia", "ds_proc_exame", is_blood_component(F.col("ds_proc_exame"))
                          .alias("ie_hemocomponente"))


class LoadResult(NamedTuple):
    loaded: DataFrame  # rows written to the target
    log: DataFrame     # one row per input row, loaded or not


SOURCE_IDS = ("nr_seq_emprestimo", "nr_seq_producao", "nr_seq_reserva", "nr_seq_reserva_item")


def transform_load_log(staged: DataFrame) -> LoadResult:
    """Load the staged rows that are platelets or red cells, and log every row as loaded (S) or not (E) with the reason.

    The log carries the loan, production and reservation that a component came from. Repeated rows and keys each give a log row.
    """
    text = F.col("ds_hemocomponente")
    rows = staged.withColumn("ie_tipo", F.when(is_blood_component(text) == "S", "S").otherwise("E"))
    kind = F.when(F.upper(text).contains("PLAQUETA"), "PLAQUETAS").otherwise("HEMACIAS")
    loaded = rows.where("ie_tipo = 'S'").select("nr_seq_registro", "ds_hemocomponente", kind.alias("ds_tipo"), *SOURCE_IDS, "dt_atualizacao")
    reason = F.when(text.isNull(), "descricao ausente").otherwise("nao e plaqueta nem hemacia")
    log = rows.select("nr_seq_registro", "ie_tipo", F.when(F.col("ie_tipo") == "E", reason).alias("ds_stack"), *SOURCE_IDS)
    return LoadResult(loaded, log)


# Expected-result SQL (DuckDB, tables as views under their names) stating what the job returns.

BLOOD_COMPONENT_FLAG_SQL = """SELECT nr_sequencia, ds_proc_exame,
    CASE WHEN contains(upper(ds_proc_exame), 'PLAQUETA') OR contains(upper(ds_proc_exame), 'HEMACIA') THEN 'S'
      ELSE 'N' END AS ie_hemocomponente
  FROM metodo_interno"""


TRANSFORM_LOAD_LOG_SQL = """SELECT nr_seq_registro, CASE WHEN ok THEN 'S' ELSE 'E' END AS ie_tipo,
    CASE WHEN ok THEN NULL WHEN ds_hemocomponente IS NULL THEN 'descricao ausente' ELSE 'nao e plaqueta nem hemacia' END AS ds_stack,
    nr_seq_emprestimo, nr_seq_producao, nr_seq_reserva, nr_seq_reserva_item
  FROM (SELECT *, coalesce(regexp_matches(upper(ds_hemocomponente), 'PLAQUETA|HEMACIA'), false) AS ok FROM tbl_hemocomponente)"""
