"""Registry of jobs that the CLI can run by name."""

from collections.abc import Callable

from txnsieve.plans.anomalies import classifier, clusters, deviations, drift, robust
from txnsieve.plans.broker import consumers, restamping, topics
from txnsieve.plans.dead_letters import reports, reprocessing, republishing
from txnsieve.plans.delivery import audit
from txnsieve.plans.history import publishing, summaries, upkeep
from txnsieve.plans.reporting import batches, incidents, lateness, rate_limit, totals
from txnsieve.plans.validation import backfill, duplicates, payloads, rules, verdicts
from txnsieve.streaming import (
    letter_retry,
    monitoring,
    recovery,
    scoring,
    state_metrics,
    stateful_routing,
    stateless_routing,
    table_sink,
    users,
    validator,
    window_report,
    windows,
)

_JOBS = (
    classifier.amount_anomaly_classifier,
    clusters.amount_cluster_anomalies,
    deviations.amount_zscore_anomalies,
    deviations.anomaly_threshold_evaluation,
    deviations.window_total_anomalies,
    drift.amount_drift,
    robust.amount_robust_anomalies,
    robust.amount_clipped_baselines,
    consumers.consumer_group_lag,
    consumers.consumer_lag_history,
    consumers.retention_losses,
    restamping.input_restamp_job,
    topics.topic_peek,
    topics.topic_message_counts,
    topics.offset_gaps,
    topics.partition_key_audit,
    topics.partition_idle_periods,
    reports.dlq_reason_summary,
    reports.dlq_backlog_aging,
    reports.dlq_top_users,
    reports.dlq_value_patterns,
    reports.dlq_review_sample,
    reprocessing.dlq_apply_fixes,
    reprocessing.dlq_auto_repair,
    reprocessing.dlq_reprocess,
    republishing.dlq_republish_job,
    audit.decode_sink_messages,
    audit.sink_replay_dedup,
    audit.sink_reconciliation,
    audit.sink_latency_report,
    publishing.encode_input_messages,
    summaries.history_window_rollup,
    summaries.approx_active_users,
    summaries.approx_amount_quantiles,
    upkeep.history_upsert,
    upkeep.history_compaction,
    batches.batch_summary,
    batches.outcome_counts,
    batches.batch_detail_report,
    incidents.reject_rate_incidents,
    lateness.late_threshold_sweep,
    lateness.approx_arrival_delays,
    lateness.watermark_progress,
    rate_limit.rate_limited_batches,
    totals.window_running_totals,
    totals.batch_window_totals,
    totals.late_event_restatement,
    backfill.transaction_backfill_job,
    duplicates.flag_batch_duplicates,
    duplicates.shadowed_transactions,
    duplicates.duplicate_groups,
    payloads.payload_field_profile,
    payloads.schema_conformance,
    rules.rule_violation_overlap,
    rules.rule_table_validation,
    rules.rule_change_impact,
    verdicts.decode_messages,
    verdicts.validate_fields,
    verdicts.flag_late_events,
    verdicts.classify_messages,
    verdicts.encode_sink_values,
    verdicts.strict_classification,
    letter_retry.stream_dlq_retry,
    monitoring.stream_quality_metrics,
    monitoring.stream_progress_metrics,
    recovery.stream_restart_recovery,
    recovery.resume_from_committed_offsets,
    scoring.stream_amount_alerts,
    scoring.stream_model_scoring,
    state_metrics.stream_state_metrics,
    stateful_routing.stream_cross_batch_dedup,
    stateful_routing.stream_watermark_routing,
    stateless_routing.stream_independent_outputs,
    table_sink.stream_table_sink,
    users.stream_user_totals,
    users.stream_heavy_keys,
    validator.transaction_stream_job,
    validator.stream_detail_report,
    validator.live_clock_stream_job,
    window_report.stream_window_report,
    windows.stream_window_upsert,
    windows.stream_closed_windows,
    windows.stream_window_users,
)

# Each job takes a SparkSession and a data directory and returns a DataFrame.
CATALOG = {job.__name__: job for job in _JOBS}

# Long-running jobs over a stream of input messages.
STREAM_JOBS = {
    "validate": validator.TransactionJob,
    "cross-batch-dedup": stateful_routing.CrossBatchDedupJob,
    "state-metrics": state_metrics.StateMetricsJob,
    "watermark-routing": stateful_routing.WatermarkRoutingJob,
    "independent-outputs": stateless_routing.IndependentOutputsJob,
    "table-sink": table_sink.TableSinkJob,
    "window-report": window_report.WindowReportJob,
    "window-upsert": windows.WindowUpsertJob,
    "closed-windows": windows.ClosedWindowsJob,
    "window-users": windows.WindowUsersJob,
    "quality-metrics": monitoring.QualityMetricsJob,
    "user-totals": users.UserTotalsJob,
    "heavy-keys": users.HeavyKeysJob,
    "amount-alerts": scoring.AmountAlertJob,
    "model-scoring": scoring.ModelScoringJob,
}


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return job.__doc__.splitlines()[0]
