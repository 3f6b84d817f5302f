"""Declared schemas of the tables the jobs read.

Staging tables are filled by an outside scheduling API, so they are read with
these schemas (never inferred) both as batch tables and as streams.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()
SEQ = T.DecimalType(30, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOOKING_STAGING = _schema(
    ("nr_sequencia", SEQ), ("tp_consulta", S), ("cd_unidade_executante", L), ("id_age_consulta_hor", L),
    ("id_age_consulta", L), ("age_consulta_nome", S), ("id_especialidade", L), ("nm_especialidade", S),
    ("cd_dia", I), ("dt_agenda", S), ("hr_ini", S), ("hr_fim", S), ("tp_evento", S), ("id_motivo", I),
    ("dt_ultima_atualiz", S), ("id_profissional", L), ("doc_profissional", S), ("origem", S),
    ("nm_profissional", S), ("subcateg", S), ("id_protocolo", L), ("nm_protocolo", S),
    ("cd_unidade_solicitante", L), ("nm_unidade_solicitante", S), ("nm_usuario_solicitante", S),
    ("cnes_unidade_solicitante", S), ("cd_cliente", L), ("nr_prontuario", L), ("nm_cliente", S),
    ("nm_mae", S), ("nm_pai", S), ("ie_sexo", S), ("dt_nasc", S), ("rg", S), ("cpf", S), ("nr_cns", L),
    ("cd_raca", I), ("cd_etnia", I), ("ds_endereco", S), ("ds_bairro", S), ("ds_municipio", S),
    ("ds_endereco_numero", S), ("uf", S), ("nr_cep", S), ("tel_res_ddd", S), ("tel_res", S),
    ("tel_celular_ddd", S), ("tel_celular", S), ("tel_com_ddd", S), ("tel_com", S), ("tel_com_ramal", S),
    ("ds_email", S), ("contato_nome", S), ("contato_tel_ddd", S), ("contato_tel", S),
    ("dt_atualizacao", TS), ("nr_seq_agend_sis", L), ("cd_pessoa_sis", S),
)

CANCEL_STAGING = _schema(
    ("nr_sequencia", SEQ), ("tp_consulta", S), ("cd_unidade_executante", L), ("id_age_consulta_hor", L),
    ("cd_cliente", L), ("tp_evento", S), ("id_motivo", I), ("cd_unidade_solicitante", L),
    ("nm_unidade_solicitante", S), ("cnes_unidade_solicitante", S), ("nm_usuario_solicitante", S),
    ("dt_ultima_atualiz", S), ("dt_atualizacao", TS),
)

WHATSAPP_LOG = _schema(
    ("dt_registro", TS), ("ie_envio_retorno", S), ("nr_seq_whatsapp", L), ("ds_json", S),
)

PATIENT_CHANGES = _schema(
    ("nr_seq_alteracao", L), ("dt_alteracao", TS), ("ie_operacao", S), ("cd_pessoa", L), ("nm_usuario", S),
    ("cd_perfil", L), ("nm_pessoa", S), ("ie_sexo", S), ("nr_celular", S), ("ds_email", S),
    ("dt_obito", TS), ("dt_obito_ant", TS),
)

BRAND_EVALUATIONS = _schema(
    ("nr_seq_evento", L), ("dt_evento", TS), ("nr_sequencia", L), ("cd_equipamento", L),
    ("cd_referencia", S), ("nr_seq_status_aval", L), ("nr_seq_status_ant", L), ("nm_usuario", S),
)

WHATSAPP_RETURNS = _schema(("nr_seq_retorno", L), ("dt_registro", TS), ("ds_json", S))

ORDER_ITEMS = _schema(
    ("nr_pedido", L), ("nr_item_oci", L), ("cd_equipamento", L), ("ds_equipamento", S), ("nr_seq_marca", L), ("ds_marca", S),
    ("dt_pedido", TS), ("dt_baixa", TS), ("dt_prevista_entrega", TS), ("qt_entrega", L),
)

# Widths declared for the text columns of the booking staging table.
BOOKING_STAGING_WIDTHS = {
    "tp_consulta": 100, "age_consulta_nome": 60, "nm_especialidade": 50, "dt_agenda": 10, "hr_ini": 8,
    "hr_fim": 8, "tp_evento": 1, "dt_ultima_atualiz": 20, "nm_cliente": 60, "nm_mae": 60, "nm_pai": 60,
    "ie_sexo": 1, "dt_nasc": 10, "cpf": 25, "ds_endereco": 60, "uf": 2, "nr_cep": 9, "ds_email": 80,
    "nm_unidade_solicitante": 100,
}

STREAM_SCHEMAS = {
    "tbl_agendamento_consulta": BOOKING_STAGING,
    "tbl_cancel_consulta": CANCEL_STAGING,
    "tbl_whatsapp_log": WHATSAPP_LOG,
    "pessoa_alteracao": PATIENT_CHANGES,
    "mat_marca_aval": BRAND_EVALUATIONS,
    "tbl_whatsapp_retorno": WHATSAPP_RETURNS,
    "oc_item": ORDER_ITEMS,
}
