"""Ready-to-run jobs: each reads the source tables from one folder and returns
the result DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword parameters with working
defaults, so a scheduler (or a notebook) can call it directly.  The folder
holds one Parquet file or folder per table: ``txn_ledger``,
``receiver_registry``, ``fx_rates``, ``txn_feed``, ``guarantor_limits`` and
``txn_closings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backstop.config import DEFAULT_MONTHS_BACK, DEFAULT_REPORT_DATE, DEFAULT_STATUS, DEFAULT_TARGET_CURRENCY, SQL_RULES
from backstop.functions.dates import previous_month_end, resolve_report_date
from backstop.functions.guarantors import strict_guarantors
from backstop.operators import (
    allocation, analytics, approx, default_cascade, enrich, exposure_changes, graph, history, models, pivot, quality,
    running_exposure, selection,
)
from backstop.plans import current_state, report, runs
from backstop.plans.many_reports import ReportView, view_allocations
from backstop.session import new_run_dir
from backstop.sources import files
from backstop.sources.tables import LEDGER, Sources, bind_schema, table_path
from backstop.streaming import exposure_view, ingest, payload, views


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# --- selection -----------------------------------------------------------


def status_filter(spark: SparkSession, source_dir: str, status: str = DEFAULT_STATUS) -> DataFrame:
    return selection.status_filter(_src(spark, source_dir).ledger, status)


def month_lookback(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, months_back: int = DEFAULT_MONTHS_BACK
) -> DataFrame:
    return selection.month_lookback(_src(spark, source_dir).ledger, report_date, months_back)


def partition_cutoff(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return selection.partition_cutoff(_src(spark, source_dir).ledger, report_date)


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return selection.distinct_rows(_src(spark, source_dir).ledger)


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return selection.dedup_by_key(_src(spark, source_dir).ledger)


def typed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger as stored (any column order, extra columns allowed) bound
    to the declared schema."""
    raw = spark.read.parquet(table_path(source_dir, "txn_ledger"))
    return bind_schema(raw, LEDGER)


def open_transactions(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return selection.open_transactions(_src(spark, source_dir).ledger, report_date)


def current_registry(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return selection.current_registry(_src(spark, source_dir).registry, report_date)


def current_rates(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, target: str = DEFAULT_TARGET_CURRENCY
) -> DataFrame:
    return selection.current_rates(_src(spark, source_dir).rates, report_date, target)


def snapshot_date(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    s = _src(spark, source_dir)
    return selection.snapshot_dates(s.registry, s.rates, report_date)


# --- report chain ----------------------------------------------------------


def _stages(spark: SparkSession, source_dir: str, report_date: str, rules=None) -> report.ReportStages:
    s = _src(spark, source_dir)
    kwargs = {} if rules is None else {"rules": rules}
    return report.report_stages(s.ledger, s.registry, s.rates, report_date, **kwargs)


def registered_receivers(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return _stages(spark, source_dir, report_date).registered


def registered_receivers_sql(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    s = _src(spark, source_dir)
    open_ = selection.open_transactions(s.ledger, report_date)
    return enrich.registered_receivers_any_snapshot(open_, s.registry, report_date)


def convert_currency(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return _stages(spark, source_dir, report_date).converted


def parse_guarantors_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.parse_strict(_src(spark, source_dir).ledger)


def parse_guarantors_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation.parse_lenient(_src(spark, source_dir).ledger)


def allocate_guarantors(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return allocation.allocate_guarantors(_stages(spark, source_dir, report_date).converted)


def allocate_guarantors_lenient(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    return allocation.allocate_guarantors_lenient(_stages(spark, source_dir, report_date).converted)


def class_pivot(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return _stages(spark, source_dir, report_date).report


def transaction_pivot(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    conv = _stages(spark, source_dir, report_date).converted
    return pivot.transaction_pivot(allocation.allocate(conv, "lenient", 2), fold_case=False)


def pivot_totals(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    conv = _stages(spark, source_dir, report_date).converted
    per_txn = pivot.transaction_pivot(allocation.allocate(conv, "lenient", 2), fold_case=False)
    return pivot.pivot_totals(per_txn, report_date)


def guarantee_report(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """The exposure report for D under the DataFrame rules."""
    return _stages(spark, source_dir, report_date).report


def guarantee_report_sql_rules(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    """The exposure report for D under the SQL rules, as one SQL statement."""
    s = _src(spark, source_dir)
    return report.guarantee_report_sql(spark, s.ledger, s.registry, s.rates, report_date)


def guarantee_report_sql_rules_dataframe(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    """The same report through the DataFrame front end with the SQL preset."""
    return _stages(spark, source_dir, report_date, SQL_RULES).report


# --- views on the report chain ------------------------------------------------



def top_guarantors(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, k: int = 10) -> DataFrame:
    return analytics.top_guarantors(_stages(spark, source_dir, report_date).report, k)


def guarantor_concentration(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return analytics.guarantor_concentration(_stages(spark, source_dir, report_date).report)


def exposure_rollup(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return analytics.exposure_rollup(_stages(spark, source_dir, report_date).allocations)


def exposure_cube(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return analytics.exposure_cube(_stages(spark, source_dir, report_date).allocations)


def receiver_exposure(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return analytics.receiver_exposure(_stages(spark, source_dir, report_date).converted)


def sender_receiver_flows(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return analytics.sender_receiver_flows(_stages(spark, source_dir, report_date).converted)


def exposure_by_initiation_month(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    return analytics.exposure_by_initiation_month(_stages(spark, source_dir, report_date).allocations)


def guarantor_co_exposure(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return analytics.guarantor_co_exposure(_stages(spark, source_dir, report_date).allocations)


def approx_distinct_guarantors(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    return approx.approx_distinct_guarantors(_stages(spark, source_dir, report_date).allocations)


def approx_allocation_quantiles(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    return approx.approx_allocation_quantiles(_stages(spark, source_dir, report_date).allocations)


def approx_top_receivers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return approx.top_receivers(_src(spark, source_dir).ledger, k)


def sampled_class_counts(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    st = _stages(spark, source_dir, report_date)
    return approx.sampled_class_counts(st.filtered, selection.latest_load_per_transaction, fraction, seed)


def exposure_month_over_month(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    now = _stages(spark, source_dir, report_date).report
    before = _stages(spark, source_dir, previous_month_end(report_date)).report
    return analytics.month_over_month(now, before)


def late_loads_effect(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return analytics.late_loads(selection.open_transactions(_src(spark, source_dir).ledger, report_date), report_date)


def report_stage_counts(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    return report.stage_counts(_stages(spark, source_dir, report_date), _src(spark, source_dir).ledger)


def report_paths_diff(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    df_report = _stages(spark, source_dir, report_date).report
    sql_report = guarantee_report_sql_rules(spark, source_dir, report_date)
    return analytics.report_paths_diff(df_report, sql_report)


def unregistered_receivers(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.unregistered_receivers(
        selection.open_transactions(s.ledger, report_date), selection.current_registry(s.registry, report_date)
    )


def unconverted_transactions(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    s = _src(spark, source_dir)
    st = _stages(spark, source_dir, report_date)
    return analytics.unconverted_by_currency(
        enrich.unconverted(st.registered, selection.current_rates(s.rates, report_date))
    )


def rate_asof_conversion(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    s = _src(spark, source_dir)
    last_day = s.ledger.agg(F.max("initiation_date")).scalar()
    return analytics.rate_asof_conversion(_stages(spark, source_dir, report_date).registered, s.rates, last_day=last_day)


# --- what moves an exposure ---------------------------------------------------


def guarantor_limit_breaches(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Guarantors above the limit approved for them in a country on the report date."""
    limits = _src(spark, source_dir).limits
    return exposure_changes.limit_breaches(_stages(spark, source_dir, report_date).allocations, limits, report_date)


def report_restatement(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, known_until: str = "2025-05-31"
) -> DataFrame:
    """Rows of the report for D that differ once the loads up to ``known_until`` are in.

    Both states of knowledge come from one pass over the ledger and leave out
    transactions that began after D.
    """
    s = _src(spark, source_dir)
    views = [
        ReportView.on(report_date, name, loaded_until=until, initiated_until=report_date)
        for name, until in (("filed", report_date), ("restated", resolve_report_date(known_until)))
    ]
    return exposure_changes.restated_rows(view_allocations(s.ledger, s.registry, s.rates, views), report_date)


def exposure_change_drivers(
    spark: SparkSession, source_dir: str, date_before: str = "2025-01-31", report_date: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    """What changed each exposure between two report dates: the look-back window,
    the registry or the exchange rates, taken over from the later date in this order."""
    s = _src(spark, source_dir)
    a, b = resolve_report_date(date_before), resolve_report_date(report_date)
    views = [ReportView("before", a, a, a), ReportView("window", b, a, a), ReportView("registry", b, b, a), ReportView("now", b, b, b)]
    return exposure_changes.change_drivers(view_allocations(s.ledger, s.registry, s.rates, views), *(v.name for v in views))


def exposure_currency_risk(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, level: float = 0.99
) -> DataFrame:
    """What each exposure would gain if the rate changes of any past day came again."""
    changes = history.rate_daily_change(_src(spark, source_dir).rates).where(F.col("partition_date") <= F.lit(report_date))
    return exposure_changes.currency_risk(_stages(spark, source_dir, report_date).allocations, changes, level)


def exposure_peaks(
    spark: SparkSession, source_dir: str, first_day: str = "2024-12-01", last_day: str = DEFAULT_REPORT_DATE
) -> DataFrame:
    """The highest and mean daily exposure of each guarantor over a period.

    Every open load counts, whatever its age; settlement notices say when a
    transaction ended. Registry and rates are those of the last day.
    """
    s, last_day = _src(spark, source_dir), resolve_report_date(last_day)
    open_ = selection.latest_load_per_transaction(selection.status_filter(s.ledger))
    known = enrich.registered_receivers(open_, selection.current_registry(s.registry, last_day))
    converted = enrich.convert_currency(known, selection.current_rates(s.rates, last_day))
    dated = converted.join(running_exposure.first_closings(s.closings), "transaction_id", "left")
    allocations = allocation.allocate_entries(dated, strict_guarantors("guarantors"), "percentage", keep=["closed_on"])
    return running_exposure.exposure_peaks(allocations, resolve_report_date(first_day), last_day)


def limit_overrun_transactions(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Transactions that need another guarantor, as earlier ones had used up the limit of theirs."""
    limits = _src(spark, source_dir).limits
    return running_exposure.limit_overruns(_stages(spark, source_dir, report_date).allocations, limits, report_date)


def guarantor_default_cascade(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, first: str = "GRT-HUB-0001", growth: float = 0.2
) -> DataFrame:
    """Which guarantors fail one after another once ``first`` has failed."""
    return default_cascade.default_cascade(_stages(spark, source_dir, report_date).allocations, first, growth)


# --- quality and history -------------------------------------------------------


def ledger_row_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ledger_row_checks(_src(spark, source_dir).ledger)


def guarantor_json_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.guarantor_json_profile(_src(spark, source_dir).ledger)


def share_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.share_total_check(_src(spark, source_dir).ledger)


def duplicate_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_id_conflicts(_src(spark, source_dir).ledger)


def registry_multi_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.registry_multi_country(_src(spark, source_dir).registry)


def rate_snapshot_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rate_snapshot_gaps(_src(spark, source_dir).rates)


def registry_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.registry_changes(_src(spark, source_dir).registry)


def registry_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.registry_validity(_src(spark, source_dir).registry)


def transaction_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.transaction_status_history(_src(spark, source_dir).ledger)


def rate_daily_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.rate_daily_change(_src(spark, source_dir).rates)


def partition_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.partition_lag_profile(_src(spark, source_dir).ledger)


# --- sinks and sources ------------------------------------------------------------


def guarantee_report_overwrite(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, target: str | None = None
) -> DataFrame:
    """Write D's report into a folder partitioned by report date, replacing
    only D's partition, and return D's rows read back."""
    s = _src(spark, source_dir)
    target = target or new_run_dir(spark, "guarantees")
    return runs.overwrite_report(spark, s.ledger, s.registry, s.rates, target, report_date)


def guarantee_report_backfill(
    spark: SparkSession,
    source_dir: str,
    first: str = "2024-02-29",
    last: str = "2025-06-30",
    target: str | None = None,
) -> DataFrame:
    """Backfill the report for every month-end in [first, last]; finished
    dates are skipped on a rerun against the same target."""
    s = _src(spark, source_dir)
    target = target or new_run_dir(spark, "guarantees_backfill")
    runs.backfill_reports(spark, s.ledger, s.registry, s.rates, target, first, last)
    return runs.read_backfill(spark, target, first, last)


def ledger_file_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw ledger files, quarantine rows breaking the source
    constraints and store good rows by partition date; return the good rows."""
    target = target or new_run_dir(spark, "ledger_ingest")
    files.ingest_ledger_files(spark, table_path(source_dir, "txn_ledger"), target)
    return files.read_ingested(spark, target, "good")


# --- the feed -------------------------------------------------------------------------


def _accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload.accepted_messages(_src(spark, source_dir).feed)


def _feed_files(source_dir: str) -> str:
    """The feed as a path for streams.  The brackets make it a pattern, under
    which Spark streams a single file as well as a folder of several."""
    return f"{source_dir.rstrip('/')}/txn_feed.parque[t]"


def _ingest(spark: SparkSession, source_dir: str, work: str, max_files_per_trigger: int | None = None) -> str:
    target = f"{work}/messages"
    ingest.ingest_feed(
        spark, _feed_files(source_dir), target, f"{work}/checkpoints/ingest", max_files_per_trigger=max_files_per_trigger,
    )
    return target


def feed_stream_ingest(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Ingest the feed as a stream and return the accepted messages stored."""
    work = work or new_run_dir(spark, "feed")
    return ingest.read_ingested(spark, _ingest(spark, source_dir, work), "accepted")


def feed_dedup_stream(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Deliveries per message id, maintained by a streaming aggregate."""
    work = work or new_run_dir(spark, "feed_dedup")
    stream = ingest.feed_stream(spark, _feed_files(source_dir))
    ingest.aggregate_stream(views.delivery_updates(stream), f"{work}/changelog", f"{work}/checkpoints/dedup")
    parts = ingest.latest_from_changelog(spark, f"{work}/changelog", ["message_id", "source_file"], views.DELIVERY_PARTS)
    return views.deliveries(parts)


def feed_current_status(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Newest status per transaction, maintained over the ingested feed as a stream."""
    work = work or new_run_dir(spark, "feed_status")
    target = _ingest(spark, source_dir, work)
    updates = views.status_updates(ingest.accepted_stream(spark, target))
    ingest.aggregate_stream(updates, f"{work}/changelog", f"{work}/checkpoints/status")
    return ingest.latest_from_changelog(spark, f"{work}/changelog", ["transaction_id"], views.STATUS_SCHEMA)


def feed_window_volume(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Hourly event-time volume per country over the ingested feed as a stream."""
    work = work or new_run_dir(spark, "feed_volume")
    target = _ingest(spark, source_dir, work)
    updates = views.volume_updates(ingest.accepted_stream(spark, target))
    ingest.aggregate_stream(updates, f"{work}/changelog", f"{work}/checkpoints/volume")
    return ingest.latest_from_changelog(spark, f"{work}/changelog", ["window_start", "country"], views.VOLUME_SCHEMA)


def feed_late_arrivals(spark: SparkSession, source_dir: str, threshold_seconds: float = 3600) -> DataFrame:
    return views.late_arrivals(_accepted(spark, source_dir), threshold_seconds)


def feed_arrival_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.arrival_lag_stats(_accepted(spark, source_dir))


def feed_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = _src(spark, source_dir).feed
    return views.file_audit(feed, payload.accepted_messages(feed).select("message_id"))


def feed_upsert_ledger(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Merge the feed's newest state per transaction into a current-state
    copy of the ledger and return the merged table."""
    work = work or new_run_dir(spark, "current_state")
    s = _src(spark, source_dir)
    path = f"{work}/state"
    current_state.create_state(selection.dedup_by_key(s.ledger), path, current_state.buckets_for(s.ledger.count()))
    current_state.merge_feed(spark, path, payload.accepted_messages(s.feed))
    return current_state.current_state_view(spark, path)


# --- graphs --------------------------------------------------------------------------


def guarantor_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.guarantor_clusters(_src(spark, source_dir).ledger)


def payment_graph_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.payment_graph_rank(selection.dedup_by_key(_src(spark, source_dir).ledger))


# --- scores and forecasts ----------------------------------------------------------------


def amount_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.amount_anomaly_scores(selection.dedup_by_key(_src(spark, source_dir).ledger))


def closure_propensity_model(spark: SparkSession, source_dir: str, horizon_days: int = 30) -> DataFrame:
    """Scores of every transaction from a model trained on a random 80% of those
    whose horizon is over."""
    scores, _ = models.closure_propensity(_src(spark, source_dir).ledger, horizon_days)
    return scores


def exposure_forecast(
    spark: SparkSession,
    source_dir: str,
    report_date: str = DEFAULT_REPORT_DATE,
    months: int = 12,
    reports_dir: str | None = None,
) -> DataFrame:
    """Forecast next month-end totals from the month-end reports of the last
    ``months`` months up to D.

    The reports come from a report folder partitioned by date (the backfill's
    target): missing month-ends are backfilled into it first, finished ones
    are read, never recomputed.
    """
    s = _src(spark, source_dir)
    reports_dir = reports_dir or new_run_dir(spark, "guarantees_history")
    dates = models.forecast_history_dates(report_date, months)
    runs.backfill_reports(spark, s.ledger, s.registry, s.rates, reports_dir, dates[0], dates[-1])
    history = runs.read_backfill(spark, reports_dir, dates[0], dates[-1])
    return models.forecast_from_reports(history, report_date, months)


def streaming_exposure_view(
    spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE, work: str | None = None
) -> DataFrame:
    """The exposure report for D's rules over the ledger's current state as
    changed by the feed, maintained incrementally by two streaming queries."""
    work = work or new_run_dir(spark, "exposure_view")
    s = _src(spark, source_dir)
    ledger_dir = f"{work}/ledger_current"
    selection.dedup_by_key(s.ledger).write.mode("errorifexists").parquet(ledger_dir)
    messages = _ingest(spark, source_dir, work)
    exposure_view.run_exposure_view(
        spark, ledger_dir, messages,
        selection.current_registry(s.registry, report_date), selection.current_rates(s.rates, report_date),
        report_date, work,
    )
    return exposure_view.read_view(spark, work, report_date)


def uncovered_exposure(spark: SparkSession, source_dir: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Per country, the converted open book and the part no guarantor backs."""
    return analytics.uncovered_exposure(_stages(spark, source_dir, report_date).converted)
