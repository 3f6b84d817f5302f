"""Every batch job runs over the small tables with nulls, repeated rows and repeated keys,
and keeps the key promises it makes."""

from __future__ import annotations

import os

import pytest

from careflow.plans import jobs

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(jobs, n).__module__ == jobs.__name__)

KEYS = {
    "append_only_guard": ["nr_seq_alteracao"],
    "appointments_of_deceased": ["nr_sequencia"],
    "arrival_lead_time": ["nr_sequencia"],
    "attendance_message": ["nr_sequencia"],
    "backfill_candidates": ["cd_pessoa"],
    "backfill_report_lines": ["cd_pessoa"],
    "backfill_run_summary": ["id_ident_atual", "ie_atualizacao_sistema"],
    "blood_component_flag": ["nr_sequencia"],
    "booking_ingest": ["nr_sequencia"],
    "booking_lead_days": ["id_especialidade"],
    "brand_status_history": ["nr_seq_evento"],
    "button_reply_counts": ["dt_dia", "ds_payload"],
    "cancel_apply": ["nr_sequencia"],
    "cancellation_reasons": ["cd_unidade_executante", "id_motivo"],
    "channel_fanout": ["cd_pessoa", "channel", "pos"],
    "chat_log_profile": ["ie_envio_retorno", "ds_forma"],
    "chat_reply_time": ["nr_telefone", "dt_envio"],
    "chat_sessions": ["nr_telefone", "dt_inicio"],
    "cleanse_and_route": ["nr_seq_alteracao"],
    "daily_admissions_discharges": ["dt_dia"],
    "death_registration_guard": ["nr_seq_alteracao"],
    "discharge_blockers_by_specialty": ["ds_espec_med"],
    "distinct_patients_per_unit": ["cd_unidade_executante", "dt_mes"],
    "domain_validation": ["nr_seq_alteracao"],
    "duplicate_patient_candidates": ["cd_pessoa_a", "cd_pessoa_b"],
    "identifier_backfill": ["cd_pessoa"],
    "inpatient_census": ["nr_ficha"],
    "late_staging_events": ["ds_origem", "dt_dia"],
    "length_of_stay_by_clinic": ["ds_clinica", "dt_mes"],
    "lookup_requests": ["nm_login", "cpf"],
    "method_list_additional": ["nr_ficha"],
    "method_list_all": ["nr_ficha"],
    "method_list_primary": ["nr_ficha"],
    "modality_volume_by_month": ["ds_modalidade", "dt_mes"],
    "no_show_rate_by_room": ["nr_seq_local", "dt_mes"],
    "patient_appointment_summary": ["cd_pessoa"],
    "patient_change_merge": ["cd_pessoa"],
    "patient_identity_check": ["nr_sequencia"],
    "patient_identity_clusters": ["cd_cliente"],
    "patient_register_history": ["nr_seq_alteracao"],
    "pending_orders_by_brand": ["nr_seq_marca", "cd_equipamento"],
    "professional_workload": ["id_profissional", "dt_semana"],
    "punctuality_flag": ["nr_sequencia"],
    "readmission_30_days": ["nr_atendimento"],
    "recipient_load": ["cd_pessoa"],
    "referral_flows": ["cd_unidade_solicitante", "cd_unidade_executante"],
    "register_staging_discrepancy": ["nr_sequencia"],
    "rejected_brand_alert": ["nr_seq_evento"],
    "rejected_brand_exposure": ["nr_seq_marca", "cd_equipamento"],
    "reminder_outbox": ["nr_sequencia"],
    "room_occupancy_rate": ["nr_seq_local", "dt_mes"],
    "schedule_by_status": ["nr_seq_local", "dt_agenda", "ds_status_agendamento"],
    "slot_patient_conflicts": ["id_age_consulta_hor"],
    "slot_state_rebuild": ["id_age_consulta_hor"],
    "specialty_demand_by_unit": ["cd_unidade_executante", "id_especialidade", "dt_dia"],
    "staged_system_reconciliation": ["nr_sequencia"],
    "staging_duplicate_events": ["nr_seq_primeiro"],
    "staging_error_log": ["nr_sequencia"],
    "staging_schema_validation": ["nr_sequencia", "ds_regra"],
    "stay_length_quantiles": ["ds_clinica"],
    "supplier_delivery_delay": ["nr_seq_marca"],
    "top_chat_phones": ["rank"],
    "top_procedures_by_room": ["nr_seq_local", "rank"],
    "transfer_apply": ["nr_sequencia"],
    "unit_address": ["nr_sequencia"],
    "unit_name_variants": ["cd_unidade_solicitante"],
    "vacant_time": ["nr_seq_local", "dt_agenda"],
    "ward_occupancy_by_day": ["ds_setor", "dt_dia"],
    "weekday_mismatch": ["nr_sequencia"],
}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    rows = df.collect()
    key = KEYS.get(name)
    if key:
        keys = [tuple(r[k] for k in key) for r in rows]
        assert len(keys) == len(set(keys)), f"{name}: repeated key"
