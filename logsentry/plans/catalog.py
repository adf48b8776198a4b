"""Job names and where each job lives, for the command line and for checks."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES: dict[str, list[str]] = {
    "logsentry.plans.detection": [
        "login_bursts", "login_bursts_codes_528_529", "login_bursts_codes_537_529",
        "login_bursts_by_collector", "login_bursts_sliding", "distinct_alerts", "preview_first_alerts",
        "top_attack_sources_daily", "brute_force_targets_summary", "failed_logins",
        "failed_login_ratio_by_target", "login_result_frequency", "approx_distinct_sources_hourly",
        "source_sketches_daily", "break_in_suspects", "abnormal_logon_hours", "frequent_sources_daily",
        "break_in_spread", "logons_for_sharing", "alert_corrections",
    ],
    "logsentry.plans.messages": [
        "parse_login_messages", "quarantine_bad_messages", "dedupe_redeliveries",
        "count_by_topic", "late_messages_report", "topic_schema_fields",
        "json_field_extract", "tag_requests_json",
    ],
    "logsentry.plans.alerts": [
        "net_alerts_normalize", "url_alerts", "alert_union", "alert_counts_by_type_hourly",
        "alerts_by_country_hourly", "attack_flows", "attack_incidents", "attack_list_enriched",
        "connections_during_incidents", "attack_campaigns", "address_profiles",
    ],
    "logsentry.plans.web": [
        "url_classify", "url_attack_counts_hourly", "url_label_conflicts", "calendar_parts",
        "request_bytes_totals", "url_attack_model",
    ],
    "logsentry.plans.blocklist": [
        "blocklist_join", "blocklist_hits_by_department", "connections_not_blocklisted",
        "blocked_ips_seen_in_logins", "blocklisted_login_sources", "blocklist_semi",
        "blocklist_hits_by_source_list",
    ],
    "logsentry.plans.vulns": [
        "vulnerability_lookup", "asset_vuln_summary", "asset_exposure_report", "term_search",
        "search_first_hit", "vuln_search_ranked",
    ],
    "logsentry.plans.counters": [
        "period_labels", "attack_counts_hourly", "attack_counts_daily",
        "dense_hourly_label_counts", "attack_counter_upsert", "counters_to_forecast",
        "counter_store_compaction",
    ],
    "logsentry.plans.forecasts": [
        "forecast_hourly", "forecast_daily", "growth_rates", "series_latest_points",
        "read_metric_series", "forecast_track_record", "seasonal_forecast",
    ],
    "logsentry.plans.text": ["scan_text_lines", "split_tokens", "word_count"],
    "logsentry.plans.exports": [
        "index_alert_docs", "search_docs_keyed", "publish_alerts_topic", "sink_console_preview",
        "export_blocklist_hits",
    ],
    "logsentry.plans.streams": [
        "archive_topics_hourly", "stream_login_bursts", "stream_alert_fanout", "stream_url_alerts",
        "stream_blocklist_alerts", "stream_attack_counters", "stream_word_count", "stream_incidents",
    ],
}

# job name -> (module, function); every function takes (spark, data_folder).
JOBS: dict[str, tuple[str, str]] = {
    name: (module, name) for module, names in _MODULES.items() for name in names
}


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, func_name = JOBS[name]
    return getattr(importlib.import_module(module_name), func_name)
