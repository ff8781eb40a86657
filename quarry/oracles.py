"""Reference SQL (DuckDB dialect) stating what some queries return, keyed by query name.

The SQL constants live beside each query's code; this module only gathers them. Each runs
over views named after the platform tables."""

from __future__ import annotations

from quarry.operators import conversations, curate, grounding, linking, mart, quality, requests

ORACLES: dict[str, str] = {
    "clean_claims": curate.CLEAN_CLAIMS_SQL,
    "curate_technology_silver": curate.CURATE_TECHNOLOGY_SILVER_SQL,
    "technology_dimension": curate.TECHNOLOGY_DIMENSION_SQL,
    "category_claim_summary": curate.CATEGORY_CLAIM_SUMMARY_SQL,
    "category_dimension": curate.CATEGORY_DIMENSION_SQL,
    "category_summary": curate.CATEGORY_SUMMARY_SQL,
    "technology_layers": curate.TECHNOLOGY_LAYERS_SQL,
    "technology_explorer": curate.TECHNOLOGY_EXPLORER_SQL,
    "catalog_slice": curate.CATALOG_SLICE_SQL,
    "technology_chunks": curate.TECHNOLOGY_CHUNKS_SQL,
    "quarantined_flow_fragments": curate.QUARANTINED_FLOW_FRAGMENTS_SQL,
    "single_arrow_relations": curate.SINGLE_ARROW_RELATIONS_SQL,
    "bronze_claims_typed": curate.BRONZE_CLAIMS_TYPED_SQL,
    "technology_name_keys": curate.TECHNOLOGY_NAME_KEYS_SQL,
    "layer_coverage": mart.LAYER_COVERAGE_SQL_TEMPLATE.format(explorer=curate.TECHNOLOGY_EXPLORER_SQL),
    "latest_request_status": mart.LATEST_REQUEST_STATUS_SQL,
    "request_detail": mart.REQUEST_DETAIL_SQL,
    "request_daily_summary": mart.REQUEST_DAILY_SUMMARY_SQL,
    "grounded_by_technology": mart.GROUNDED_BY_TECHNOLOGY_SQL,
    "report_measures": mart.REPORT_MEASURES_SQL,
    "key_uniqueness_check": quality.KEY_UNIQUENESS_CHECK_SQL,
    "verify_mart_tables": quality.VERIFY_MART_TABLES_SQL,
    "question_validate": grounding.QUESTION_VALIDATE_SQL,
    "feedback_validate": conversations.FEEDBACK_VALIDATE_SQL,
    "session_upsert": conversations.SESSION_UPSERT_SQL,
    "store_conversations": conversations.STORE_CONVERSATIONS_SQL,
    "catalog_semantic_keys": linking.CATALOG_SEMANTIC_KEYS_SQL,
    "valid_alias_seeds": linking.VALID_ALIAS_SEEDS_SQL,
    "flow_stages": linking.FLOW_STAGES_SQL,
    "interaction_daily_summary": mart.INTERACTION_DAILY_SUMMARY_SQL_TEMPLATE.replace(
        "{logged}", conversations.LOGGED_EXCHANGES_SQL
    ).replace("{feedback}", conversations.FEEDBACK_VALIDATE_SQL),
    "request_bridge_build": requests.REQUEST_BRIDGE_BUILD_SQL_TEMPLATE.replace("{logged}", conversations.LOGGED_EXCHANGES_SQL),
    "request_surrogate_keys": requests.REQUEST_SURROGATE_KEYS_SQL_TEMPLATE.replace("{logged}", conversations.LOGGED_EXCHANGES_SQL),
}
