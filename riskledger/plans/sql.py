"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

The SQL reads the raw source tables registered as views under their own
names (``claims``, ``policies``, ``customer_docs``, ``agents``,
``coverages``, ``load_marks``).  Tests run it and compare with the Spark jobs.
"""

from __future__ import annotations

from riskledger.plans import analytics, exposure, gold_loads, ingest, quality, replay, reports, silver

REFERENCE_SQL: dict[str, str] = {
    "silver_claims": silver.SILVER_CLAIMS_SQL,
    "silver_policy": silver.SILVER_POLICY_SQL,
    "silver_customer": silver.SILVER_CUSTOMER_SQL,
    "silver_agent": silver.SILVER_AGENT_SQL,
    "silver_coverage": silver.SILVER_COVERAGE_SQL,
    "loss_ratio_by_line": reports.LOSS_RATIO_BY_LINE_SQL,
    "loss_ratio_by_state": reports.LOSS_RATIO_BY_STATE_SQL,
    "agent_scorecard": reports.AGENT_SCORECARD_SQL,
    "customer_summary": reports.CUSTOMER_SUMMARY_SQL,
    "claim_frequency_by_risk_tier": reports.CLAIM_FREQUENCY_BY_RISK_TIER_SQL,
    "claims_by_coverage": reports.CLAIMS_BY_COVERAGE_SQL,
    "cancellations_by_reason_month": reports.CANCELLATIONS_BY_REASON_MONTH_SQL,
    "top_policies_by_incurred": reports.TOP_POLICIES_BY_INCURRED_SQL,
    "adjuster_workload": reports.ADJUSTER_WORKLOAD_SQL,
    "catastrophe_event_summary": reports.CATASTROPHE_EVENT_SUMMARY_SQL,
    "fnol_lag_by_peril": reports.FNOL_LAG_BY_PERIL_SQL,
    "settlement_days_by_peril": reports.SETTLEMENT_DAYS_BY_PERIL_SQL,
    "executive_kpis": reports.EXECUTIVE_KPIS_SQL,
    "claims_kpis": reports.CLAIMS_KPIS_SQL,
    "policies_by_line": reports.POLICIES_BY_LINE_SQL,
    "policies_by_status": reports.POLICIES_BY_STATUS_SQL,
    "premium_by_state": reports.PREMIUM_BY_STATE_SQL,
    "claims_by_status": reports.CLAIMS_BY_STATUS_SQL,
    "claims_by_month": reports.CLAIMS_BY_MONTH_SQL,
    "claims_by_peril": reports.CLAIMS_BY_PERIL_SQL,
    "fraud_cat_by_status": reports.FRAUD_CAT_BY_STATUS_SQL,
    "validate_bronze": quality.VALIDATE_BRONZE_SQL,
    "validate_silver": quality.VALIDATE_SILVER_SQL,
    "orphan_claims": quality.ORPHAN_CLAIMS_SQL,
    "claims_on_cancelled_policies": quality.CLAIMS_ON_CANCELLED_POLICIES_SQL,
    "defect_census": quality.DEFECT_CENSUS_SQL,
    "duplicate_customer_documents": quality.DUPLICATE_CUSTOMER_DOCUMENTS_SQL,
    "load_reconciliation": quality.LOAD_RECONCILIATION_SQL,
    "late_arriving_changes": quality.LATE_ARRIVING_CHANGES_SQL,
    "silver_claims_daily": replay.SILVER_CLAIMS_DAILY_SQL,
    "silver_policy_daily": replay.SILVER_POLICY_DAILY_SQL,
    "dim_policy": replay.DIM_POLICY_HISTORY_SQL,
    "fact_claims": replay.FACT_CLAIMS_HISTORY_SQL,
    **analytics.REFERENCE_SQL,
    **ingest.REFERENCE_SQL,
    "silver_claims_since_mark": silver.SILVER_CLAIMS_SINCE_MARK_SQL,
    "silver_customer_since_mark": silver.SILVER_CUSTOMER_SINCE_MARK_SQL,
    "stream_claims_to_silver": silver.SILVER_CLAIMS_SQL,
    "restart_claims_stream": silver.SILVER_CLAIMS_SQL,
    "stream_policies_to_silver": silver.SILVER_POLICY_SQL,
    "stream_claims_by_status": reports.CLAIMS_BY_STATUS_SQL,
    **quality.REFERENCE_SQL,
    "claims_outside_cover": exposure.CLAIMS_OUTSIDE_COVER_SQL,
    "reserve_runoff": exposure.RESERVE_RUNOFF_SQL,
    "restore_gold_history": gold_loads.RESTORE_GOLD_HISTORY_SQL,
    "replay_gold_loads": gold_loads.REPLAY_GOLD_LOADS_SQL,
    "open_claim_aging": reports.OPEN_CLAIM_AGING_SQL,
}
