"""Every named job with the columns that identify one output row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from tickwise.plans import alerts, changelog, messages, reports, snapshots, statistics, streams


@dataclass(frozen=True)
class Job:
    run: Callable
    key: tuple[str, ...]
    purpose: str


def _job(run: Callable, *key: str) -> Job:
    return Job(run, key, (run.__doc__ or "").strip().splitlines()[0])


JOBS: dict[str, Job] = {
    # statistics over the sample history
    "hourly_statistics": _job(statistics.hourly_statistics, "key", "window_start"),
    "hourly_statistics_clamped": _job(statistics.hourly_statistics_clamped, "key", "window_start"),
    "hourly_statistics_by_labels": _job(
        statistics.hourly_statistics_by_labels, "key", "market", "instrument", "window_start"
    ),
    "window_statistics": _job(statistics.window_statistics, "key", "window_start"),
    "daily_statistics": _job(statistics.daily_statistics, "key", "window_start"),
    "sliding_window_statistics": _job(statistics.sliding_window_statistics, "key", "window_start"),
    "statistics_records": _job(statistics.statistics_records, "key", "start"),
    "hourly_variance": _job(statistics.hourly_variance, "key", "window_start"),
    "window_sample_lists": _job(statistics.window_sample_lists, "key", "window_start"),
    "last_labels": _job(statistics.last_labels, "key", "window_start"),
    "negative_value_windows": _job(statistics.negative_value_windows, "key", "window_start", "metric"),
    "revision_replay": _job(statistics.revision_replay, "seq"),
    "hourly_price_change": _job(statistics.hourly_price_change, "key", "window_start"),
    "hourly_statistics_centred": _job(statistics.hourly_statistics_centred, "key", "window_start"),
    "cross_market_spread": _job(statistics.cross_market_spread, "product", "window_start"),
    "reference_prices": _job(statistics.reference_prices, "product", "window_start"),
    "price_comovement": _job(statistics.price_comovement, "key_a", "key_b"),
    # sample quality reports
    "stage_coverage": _job(reports.stage_coverage, "key", "window_start"),
    "stale_key_report": _job(reports.stale_key_report, "key"),
    "sample_rejects": _job(reports.sample_rejects, "seq"),
    "key_split": _job(reports.key_split, "key"),
    "label_mismatch_report": _job(reports.label_mismatch_report, "seq"),
    "duplicate_sample_report": _job(reports.duplicate_sample_report, "key", "window_start"),
    "late_sample_report": _job(reports.late_sample_report, "seq"),
    "sample_gap_report": _job(reports.sample_gap_report, "key", "gap_start"),
    "latest_prices": _job(reports.latest_prices, "key"),
    "top_volatile_keys": _job(reports.top_volatile_keys, "window_start", "rank"),
    "price_quantiles_approx": _job(reports.price_quantiles_approx, "key", "window_start"),
    "active_keys_approx": _job(reports.active_keys_approx, "window_start"),
    "market_coverage_daily": _job(reports.market_coverage_daily, "day", "market"),
    "reject_summary_daily": _job(reports.reject_summary_daily, "day", "source", "reason"),
    # sample message log
    "sample_decode": _job(messages.sample_decode, "partition", "offset"),
    "message_rejects": _job(messages.message_rejects, "partition", "offset"),
    "message_dedup": _job(messages.message_dedup, "partition", "offset"),
    "message_archive": _job(messages.message_archive, "partition", "offset"),
    "message_hourly_statistics": _job(messages.message_hourly_statistics, "key", "window_start"),
    "late_message_report": _job(messages.late_message_report, "partition", "offset"),
    "partition_load_hourly": _job(messages.partition_load_hourly, "partition", "window_start"),
    "sample_publish": _job(messages.sample_publish, "seq"),
    # landed snapshots
    "snapshot_ingest": _job(snapshots.snapshot_ingest, "snapshot_id", "key"),
    "snapshot_rejects": _job(snapshots.snapshot_rejects, "snapshot_id", "key"),
    "snapshot_audit": _job(snapshots.snapshot_audit, "snapshot_id"),
    "low_credit_report": _job(snapshots.low_credit_report, "day"),
    "snapshot_flatten_full": _job(snapshots.snapshot_flatten_full, "snapshot_id", "key"),
    "snapshot_hourly_statistics": _job(snapshots.snapshot_hourly_statistics, "key", "window_start"),
    # statistics changelog and stored table
    "statistics_decode": _job(changelog.statistics_decode, "partition", "offset"),
    "statistics_encode": _job(changelog.statistics_encode, "partition", "offset"),
    "statistics_upsert": _job(changelog.statistics_upsert, "key", "window_start"),
    "latest_statistics": _job(changelog.latest_statistics, "key"),
    "statistics_lookup": _job(changelog.statistics_lookup, "key", "window_start"),
    "statistics_rollup_daily": _job(changelog.statistics_rollup_daily, "key", "day"),
    "statistics_rollup_market": _job(changelog.statistics_rollup_market, "market", "window_start"),
    "statistics_rollup_instrument": _job(
        changelog.statistics_rollup_instrument, "instrument", "window_start"
    ),
    "statistics_rollup_cube": _job(changelog.statistics_rollup_cube, "market", "instrument", "day"),
    "changelog_revision_counts": _job(changelog.changelog_revision_counts, "key", "window_start"),
    "changelog_regressions": _job(changelog.changelog_regressions, "partition", "offset"),
    "statistics_reconcile": _job(changelog.statistics_reconcile, "key", "window_start"),
    "statistics_repair": _job(changelog.statistics_repair, "key", "window_start"),
    # alerts and notifications
    "spike_incidents": _job(alerts.spike_incidents, "key", "measure", "started_at"),
    "notice_reconcile": _job(alerts.notice_reconcile, "key", "ts", "measure", "value"),
    "previous_hour_baseline": _job(alerts.previous_hour_baseline, "seq"),
    "spike_alerts": _job(alerts.spike_alerts, "seq", "metric"),
    "changelog_spike_alerts": _job(alerts.changelog_spike_alerts, "partition", "offset", "metric"),
    "notification_digest": _job(alerts.notification_digest, "window_start"),
    "notification_dedup": _job(alerts.notification_dedup, "notice_id"),
    "spike_counts_daily": _job(alerts.spike_counts_daily, "day", "market", "metric"),
    "notice_validation": _job(alerts.notice_validation, "notice_id"),
    "notification_latency_hourly": _job(alerts.notification_latency_hourly, "hour_start"),
    "notice_context": _job(alerts.notice_context, "notice_id"),
    # continuous jobs
    "hourly_statistics_stream": _job(streams.hourly_statistics_stream, "key", "window_start"),
    "late_data_policy": _job(streams.late_data_policy, "key", "window_start"),
    "message_statistics_stream": _job(streams.message_statistics_stream, "key", "window_start"),
    "snapshot_ingest_stream": _job(streams.snapshot_ingest_stream, "snapshot_id", "key"),
    "snapshot_statistics_stream": _job(streams.snapshot_statistics_stream, "key", "window_start"),
    "statistics_upsert_stream": _job(streams.statistics_upsert_stream, "key", "window_start"),
    "spike_alerts_stream": _job(streams.spike_alerts_stream, "seq", "metric"),
    "notification_digest_stream": _job(streams.notification_digest_stream, "window_start"),
    "statistics_publish": _job(streams.statistics_publish, "key", "window_start"),
    "active_monitoring": _job(streams.active_monitoring, "window_start"),
    "final_statistics_stream": _job(streams.final_statistics_stream, "key", "window_start"),
    "statistics_rollup_stream": _job(streams.statistics_rollup_stream, "market", "instrument", "day"),
}
