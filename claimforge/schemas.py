"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips schema inference (no footer reads on the
driver) and fails early when a delivery's types drift from what the jobs expect.
"""

from __future__ import annotations

from claimforge.contracts import AMOUNT_MEASURES

CLAIMS = ", ".join([
    "claim_id bigint",
    "claim_ud string",
    "repriced_network string",
    "adjudication_status_id int",
    "received_date timestamp_ntz",
    "modified_date timestamp_ntz",
    "modified_user_name string",
])
CLAIM_LINES = ", ".join([
    "claim_procedure_id bigint",
    "claim_id bigint",
    "claim_line_sequence int",
    "procedure_code string",
    "is_negated boolean",
])
RESULT_KEYS = ", ".join([
    "adjudication_result_key_id bigint",
    "claim_procedure_id bigint",
    "plan_iteration_index int",
    "provider_network_id int",
])
NETWORK_OVERRIDES = ", ".join([
    "adjudication_result_key_id bigint",
    "provider_network_id int",
    "network_level_id int",
    "network_reason_id int",
    "level_reason_id int",
    "created_user_name string",
    "created_date timestamp_ntz",
    "modified_user_name string",
    "modified_date timestamp_ntz",
    "active boolean",
])
NETWORKS = ", ".join([
    "provider_network_id int",
    "provider_network_nm string",
    "active boolean",
    "created_date timestamp_ntz",
])
NETWORK_MAP = ", ".join([
    "repriced_network string",
    "provider_network_id int",
    "provider_network_nm string",
])
RESULT_CODES = ", ".join([
    "result_code_id int",
    "result_code_description string",
])
CLAIM_CODES = ", ".join([
    "claim_id bigint",
    "result_code_id int",
    "created_date timestamp_ntz",
])
MISMATCH_QUEUE = ", ".join([
    "claim_id bigint",
    "claim_ud string",
    "repriced_network string",
    "ark_network string",
    "arko_network string",
    "expected_network string",
    "to_process boolean",
    "created_user_name string",
    "created_date timestamp_ntz",
    "modified_date timestamp_ntz",
    "modified_user_name string",
])
BATCH_ITEMS = ", ".join([
    "item_id bigint",
    "batch_id int",
    "claim_id bigint",
    "new_claim_id bigint",
    "to_negate boolean",
    "to_clear boolean",
    "to_adjudicate boolean",
    "negate_time timestamp_ntz",
    "clear_time timestamp_ntz",
    "adjudicate_time timestamp_ntz",
])
UPLOAD_FILES = ", ".join([
    "file_name string",
    "content string",
    "received_at timestamp_ntz",
])
AGENT_JOBS = ", ".join([
    "job_id string",
    "name string",
    "enabled int",
    "description string",
    "date_created timestamp_ntz",
    "date_modified timestamp_ntz",
    "version_number int",
    "start_step_id int",
    "category_id int",
    "category_name string",
    "owner_sid binary",
    "notify_level_eventlog int",
    "notify_level_email int",
    "notify_level_netsend int",
    "notify_level_page int",
    "notify_email_operator_id int",
    "notify_netsend_operator_id int",
    "notify_page_operator_id int",
    "delete_level int",
    "originating_server_id int",
    "master_server_id int",
    ("steps array<struct<"
     "step_id:int,step_name:string,subsystem:string,command:string,"
     "database_name:string,database_user_name:string,retry_attempts:int,"
     "retry_interval:int,on_success_action:int,on_fail_action:int,"
     "last_run_outcome:int,last_run_date:int,last_run_time:int,"
     "last_run_duration:int"
     ">>"),
    ("schedules array<struct<"
     "schedule_id:int,name:string,enabled:int,freq_type:int,"
     "freq_interval:int,freq_subday_type:int,freq_subday_interval:int,"
     "active_start_time:int,next_run_date:int,next_run_time:int"
     ">>"),
    ("runs array<struct<"
     "start_execution_date:timestamp_ntz,stop_execution_date:timestamp_ntz"
     ">>"),
])
RESULT_AMOUNTS = ", ".join(
    ["adjudication_result_amount_id bigint", "claim_procedure_id bigint",
     "plan_iteration_index int"]
    + [f"{m} decimal(19,4)" for m in AMOUNT_MEASURES]
    + ["is_capitated boolean", "active boolean", "created_user_name string",
       "created_date timestamp_ntz", "modified_user_name string",
       "modified_date timestamp_ntz"])

SCHEMAS = {
    "claims": CLAIMS,
    "claim_lines": CLAIM_LINES,
    "result_keys": RESULT_KEYS,
    "network_overrides": NETWORK_OVERRIDES,
    "networks": NETWORKS,
    "network_map": NETWORK_MAP,
    "result_codes": RESULT_CODES,
    "claim_codes": CLAIM_CODES,
    "mismatch_queue": MISMATCH_QUEUE,
    "batch_items": BATCH_ITEMS,
    "upload_files": UPLOAD_FILES,
    "agent_jobs": AGENT_JOBS,
    "result_amounts": RESULT_AMOUNTS,
}
