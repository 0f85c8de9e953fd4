"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the landed tables as ``<name>.parquet``. Queries over
"the Direct star" use the tables that loading every feed batch in order,
insert-only, leaves behind (``operators.star.direct_star``); queries over the
staging tables read the exported staging tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.operators import cleansing, features, marts, reports, star, violations
from inspectra.sources import tables

# Reference day for "days since" figures in the overdue and offender reports.
AS_OF = _dt.date(2026, 1, 2)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.inspection_records(spark, tables_dir)


def _single_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.single_batch_feed(_feed(spark, tables_dir))


def _direct_star(spark: SparkSession, tables_dir: str) -> star.Star:
    return star.direct_star(_feed(spark, tables_dir))


def _plain_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``_single_batch`` without violations and coordinates."""
    return cleansing.single_batch_feed(cleansing.up_to_results(_feed(spark, tables_dir)))


def _plain_star(spark: SparkSession, tables_dir: str) -> star.Star:
    """The Direct star without what violations and coordinates give: its violation counts are zero."""
    return star.direct_star(cleansing.up_to_results(_feed(spark, tables_dir)))


def _staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.staged_inspections(spark, tables_dir), tables.staged_violations(spark, tables_dir)


# ------------------------------------------------------------ cleansing and text

def clean_inspection_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, standardised row per valid inspection id of the feed."""
    return _single_batch(spark, tables_dir).select(*cleansing.CLEAN_COLUMNS)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that cannot be loaded (bad id or date), with the reason."""
    return cleansing.quarantine_rejects(_feed(spark, tables_dir))


def extract_violations_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct violation rows (pattern search with fallback) of every valid inspection."""
    return violations.extract_violations_direct(_single_batch(spark, tables_dir))


def split_violations_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged violation rows (lossless split) of every valid inspection."""
    return violations.split_violations_staged(_single_batch(spark, tables_dir))


def violation_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inspection, Direct violation counts by severity tier."""
    return violations.violation_tier_counts(_single_batch(spark, tables_dir))


# ------------------------------------------------------------ one-batch star

def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per inspection date of the feed (one batch) with calendar attributes."""
    return star.dim_date(_plain_batch(spark, tables_dir))


def dim_facility_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned facility names (cut to 150) with their standardized category."""
    return star.dim_facility_type(_plain_batch(spark, tables_dir))


def dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaned address and zip, coordinates from the newest record."""
    return star.dim_geography(_single_batch(spark, tables_dir))


def dim_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per license and cleaned name: newest alias and risk, first and last dates."""
    return star.dim_establishment(_plain_batch(spark, tables_dir))


def fact_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inspection fact of the feed taken as one batch: keys, labels and tier counts."""
    return star.fact_inspections(_single_batch(spark, tables_dir))


# ------------------------------------------------------------ incremental star

def incremental_dim_establishment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments after every batch was loaded in order, insert-only."""
    return _plain_star(spark, tables_dir).dim_establishment.drop("batch_id")


def incremental_dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses after every batch was loaded in order; first coordinates kept."""
    return _direct_star(spark, tables_dir).dim_geography.drop("batch_id")


def incremental_fact_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations stored by the insert-only load, with the batch that added them."""
    v = _direct_star(spark, tables_dir).fact_violations
    return v.select("inspection_id", "entry_position", *violations.ENTRY_FIELDS, "batch_id")


# ------------------------------------------------------------ staged star

def build_star_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the star from the staging tables (insert-only);
    returns the stored inspection fact."""
    from inspectra.plans.staged_star import build_staged_star

    si, sv = _staged(spark, tables_dir)
    wh = _warehouse(spark, "staged-star")
    return build_staged_star(si, sv, wh).fact_inspections.select(*star.FACT_COLUMNS)


def dim_date_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows of the staged inspection dates."""
    return star.staged_dim_date(_staged(spark, tables_dir)[0])


def dim_facility_type_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility names of the staging table under the staged rules."""
    return star.staged_dim_facility_type(_staged(spark, tables_dir)[0])


def dim_geography_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and unchecked five-character zips of the staging table."""
    return star.staged_dim_geography(_staged(spark, tables_dir)[0])


def dim_establishment_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments of the staging table, attributes from the first staged record."""
    return star.staged_dim_establishment(_staged(spark, tables_dir)[0])


def fact_violations_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged violations of staged inspections, with weights from the tier text."""
    si, sv = _staged(spark, tables_dir)
    return star.staged_fact_violations(si, sv)


def latest_staged_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest staged inspections."""
    return reports.latest_staged_inspections(_staged(spark, tables_dir)[0])


def staged_violation_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten staged violations by id."""
    return reports.staged_violation_preview(_staged(spark, tables_dir)[1])


def most_cited_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses (name and facility type) with the most staged violations."""
    si, sv = _staged(spark, tables_dir)
    return reports.most_cited_facilities(si, sv)


# ------------------------------------------------------------ features and marts

def risk_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-inspection history mart over the Direct star (not stored)."""
    return features.risk_mart(_direct_star(spark, tables_dir))


def risk_mart_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-column history view: failure flag, gaps, runs and rolling rate."""
    return features.risk_mart_basic(_plain_star(spark, tables_dir))


def latest_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per establishment: latest visit date and result, with location maxima."""
    return marts.latest_visit(_direct_star(spark, tables_dir))


def overdue_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open establishments with days since their last visit and overdue status."""
    return marts.overdue_inspections(_direct_star(spark, tables_dir), AS_OF)


def overdue_inspections_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overdue list with risk matched as 'Risk 1/2/3' text (all come out up to date)."""
    return marts.overdue_inspections(_direct_star(spark, tables_dir), AS_OF, literal_risk_match=True)


def hotspot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip with at least ten inspections: failure rate, priority load and hotspot score."""
    return marts.hotspot_scores(_direct_star(spark, tables_dir))


def zip_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid zip: licenses, inspections, failure rate and priority violations."""
    return marts.zip_risk_summary(_direct_star(spark, tables_dir)).drop("total_failed_inspections")


def violation_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations per code, description and tier with share and cumulative share."""
    return marts.violation_pareto(_direct_star(spark, tables_dir).fact_violations)


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month: inspections, failures, rate and its three-row moving mean."""
    return marts.monthly_seasonality(_plain_star(spark, tables_dir))


def inspection_type_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inspection type: volume, failures, rate and mean priority violations."""
    return marts.inspection_type_comparison(_direct_star(spark, tables_dir).fact_inspections)


# ------------------------------------------------------------ reports

def overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: inspections, establishments, pass and failure rates, violation totals."""
    return reports.overall_summary(_direct_star(spark, tables_dir).fact_inspections)


def resource_allocation_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 zips with at least 20 inspections and the highest failure rates."""
    return reports.resource_allocation_zips(_direct_star(spark, tables_dir))


def high_risk_zips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten zips with at least ten inspections and the worst failure rates."""
    return reports.high_risk_zips(_direct_star(spark, tables_dir))


def chronic_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 establishments with the most failures (two or more), with recency."""
    return reports.chronic_offenders(_direct_star(spark, tables_dir), AS_OF)


def repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten establishments with the most failures (two or more)."""
    return reports.repeat_offenders(_plain_star(spark, tables_dir))


def violation_pareto_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 most cited Pareto groups."""
    return reports.violation_pareto_top(_direct_star(spark, tables_dir).fact_violations)


def top_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most cited groups, descriptions shortened to 45 characters."""
    return reports.top_violations(_direct_star(spark, tables_dir).fact_violations)


def month_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month, years pooled: inspections, failures, rate, priority violations."""
    return reports.month_of_year(_direct_star(spark, tables_dir))


def recent_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve newest months of the monthly trend."""
    return reports.recent_months(_plain_star(spark, tables_dir))


def facility_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility category: volume and pass, conditional and fail percentages."""
    return reports.facility_baseline(_direct_star(spark, tables_dir))


def mart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk mart row count and chronic-flagged rows."""
    return reports.mart_totals(risk_mart(spark, tables_dir))


def top_chronic_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five flagged inspections with the most prior failures."""
    return reports.top_chronic_incidents(risk_mart(spark, tables_dir))


def overdue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments per overdue status."""
    return reports.overdue_breakdown(overdue_inspections(spark, tables_dir))


def most_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten open establishments longest without a visit."""
    return reports.most_overdue(overdue_inspections(spark, tables_dir))


def top_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five zips with the highest hotspot score."""
    return reports.top_hotspots(hotspot_scores(spark, tables_dir))


def star_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five newest inspections joined to all four dimensions."""
    return reports.star_preview(_direct_star(spark, tables_dir))


def approx_overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall summary with the distinct-establishment count estimated by a
    mergeable HLL sketch (exact for small counts)."""
    return reports.overall_summary(
        _direct_star(spark, tables_dir).fact_inspections,
        distinct_establishments=marts.approx_distinct("establishment_key"),
    )


def approx_zip_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip risk summary with the distinct-license count estimated per zip."""
    return marts.zip_risk_summary(
        _direct_star(spark, tables_dir), distinct_licenses=marts.approx_distinct("license_number")
    ).drop("total_failed_inspections")


def route_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inspection, the Direct and Staged result labels, failure flags and
    violation counts side by side."""
    from inspectra.operators import staging

    return staging.route_reconciliation(_feed(spark, tables_dir))


# ------------------------------------------------------------ jobs that write

def _warehouse(spark: SparkSession, label: str):
    from inspectra.plans.warehouse import Warehouse, fresh_folder

    return Warehouse(spark, fresh_folder(spark, label))


def load_star_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the insert-only Direct load of every feed batch into a new warehouse
    folder; returns the stored inspection fact."""
    from inspectra.plans.direct_load import load_direct

    res = load_direct(_feed(spark, tables_dir), _warehouse(spark, "direct-star"))
    return res.table("fact_inspections").select(*star.FACT_COLUMNS)


def load_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the staged ingest of every feed batch; returns the stored raw_inspections."""
    from inspectra.operators.staging import STAGED_COLUMNS
    from inspectra.plans.staging_load import load_staging as run

    wh = run(_feed(spark, tables_dir), _warehouse(spark, "staging"))
    return wh.read("raw_inspections").select(*STAGED_COLUMNS)


def staging_violations_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged violations after staging every batch: each inspection's split
    entries, staged once with the batch that staged the inspection."""
    chosen = cleansing.first_record_per_id(cleansing.loadable(_feed(spark, tables_dir)))
    return violations.explode_staged(chosen.drop("inspection_id").withColumnRenamed("_id", "inspection_id"),
                                     ["inspection_id", "batch_id"]).select(
        "inspection_id", "entry_position", *violations.ENTRY_FIELDS, "batch_id"
    )


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the staging and star tables after loading the whole feed by both routes."""
    from inspectra.plans.direct_load import load_direct
    from inspectra.plans.staging_load import load_staging as run_staging

    feed = _feed(spark, tables_dir)
    wh = _warehouse(spark, "both-routes")
    run_staging(feed, wh)
    load_direct(feed, wh)
    names = ["raw_inspections", "raw_violations", "dim_date", "dim_facility_type", "dim_geography",
             "dim_establishment", "fact_inspections", "fact_violations"]
    return reports.table_counts({n: wh.read(n) for n in names})


def build_risk_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the Direct star, overwrite the stored risk mart, publish the views;
    returns the stored mart."""
    from inspectra.plans import views
    from inspectra.plans.direct_load import load_direct

    res = load_direct(_feed(spark, tables_dir), _warehouse(spark, "risk-mart"))
    s = res.star()
    mart = views.build_risk_mart(s, res.warehouse)
    views.publish_views(spark, s, AS_OF, mart)
    return mart.select(*features.RISK_MART_COLUMNS)


def publish_named_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the Direct star, store the risk mart and publish the named views over
    the stored tables; returns each view's row count."""
    from inspectra.plans import views
    from inspectra.plans.direct_load import load_direct

    loaded = load_direct(_feed(spark, tables_dir), _warehouse(spark, "views"))
    stored_star = loaded.star()
    mart = views.build_risk_mart(stored_star, loaded.warehouse)
    return views.view_row_counts(spark, views.publish_views(spark, stored_star, AS_OF, mart))


def extract_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the archived service scans as the paged reader returns them;
    each scan's records are also archived as JSON."""
    from inspectra.plans.warehouse import fresh_folder
    from inspectra.sources import api_pages, json_archive

    records = api_pages.extract_api_pages(tables.api_pages(spark, tables_dir))
    json_archive.write_json_arrays(records.withColumnRenamed("scan_id", "scan"), fresh_folder(spark, "scans"), key="scan")
    return records


def run_direct_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans to star to mart to reports; returns the overall summary."""
    from inspectra.plans.end_to_end import run_direct
    from inspectra.plans.warehouse import fresh_folder

    return run_direct(spark, tables.api_pages(spark, tables_dir), fresh_folder(spark, "end-to-end"), AS_OF)


def archive_raw_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the landed feed as JSON arrays per batch and read it back."""
    from inspectra.plans.warehouse import fresh_folder
    from inspectra.sources import json_archive

    path = fresh_folder(spark, "raw-json")
    json_archive.write_json_arrays(_feed(spark, tables_dir), path, key="batch_id")
    return json_archive.read_json_arrays(spark, path, key="batch_id")


def relational_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the staged inspections to an embedded relational table in insert
    batches of 5,000 rows and read the
    table back split by inspection-id ranges."""
    import uuid

    from inspectra.sources import jdbc

    si = tables.staged_inspections(spark, tables_dir)
    url = f"jdbc:derby:memory:inspections_{uuid.uuid4().hex};create=true"
    table = "raw_inspections"
    jdbc.append_new_rows(spark, si, url, table, "inspection_id")
    back = jdbc.read_table(spark, url, table, key="inspection_id", bounds=jdbc.key_bounds(si, "inspection_id"))
    return back.select(*si.columns)


def latest_records_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 10,000 valid records by date then id."""
    return cleansing.latest_window(_feed(spark, tables_dir), n=10_000, offset=0)


# Visits before this day train the failure model; visits from it on are scored.
MODEL_CUTOFF = _dt.date(2025, 1, 1)


def predict_inspection_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the failure-risk model on the risk mart's visits before 2025 and
    score the visits of 2025 on; stores the fitted model and a log-loss report."""
    from inspectra.operators import failure_model
    from inspectra.plans.warehouse import fresh_folder

    root = fresh_folder(spark, "failure-model")
    mart = risk_mart(spark, tables_dir)
    mart = mart.checkpoint()
    scores, _ = failure_model.train_and_score(mart, MODEL_CUTOFF, model_path=f"{root}/model")
    scores.write.mode("overwrite").parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    failure_model.log_loss_report(mart, scores, MODEL_CUTOFF).write.mode("overwrite").parquet(f"{root}/report")
    return scores


def failed_api_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived service scans that ended on an error page: the scan, the page
    that failed and its HTTP status, so a partial scan is never taken as complete."""
    from inspectra.sources.api_pages import failed_scans

    return failed_scans(tables.api_pages(spark, tables_dir))


def late_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the event feed's batches in the order they landed; every inspection with the batches that added it
    and its establishment."""
    from inspectra.plans import landing_order

    feed = tables.event_feed_records(spark, tables_dir)
    return landing_order.load_as_landed(feed, _warehouse(spark, "late-batches"))


def refresh_from_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a new warehouse up to date from every archived scan of the service; returns the log of the runs."""
    from inspectra.plans import service_refresh

    scans = service_refresh.archived_scans(tables.api_pages(spark, tables_dir))
    return service_refresh.refresh(scans, _warehouse(spark, "service"))


# ------------------------------------------------------------ histories and businesses

def skewed_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History features of every inspection in the event feed, where one vendor holds a third of the visits."""
    return features.inspection_history(cleansing.single_batch_feed(cleansing.up_to_results(tables.event_feed_records(spark, tables_dir))))


def failure_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every failed inspection, the next visit that passed and how long it took."""
    from inspectra.operators import followup

    return followup.failure_followup(_plain_star(spark, tables_dir))


def violation_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per violation code, how often an establishment's next inspection cites it again."""
    from inspectra.operators import followup

    return followup.violation_recurrence(_direct_star(spark, tables_dir))


def dim_establishment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every inspection's establishment version and the versioned dimension; returns the dimension."""
    from inspectra.operators import establishment_versions as versions

    wh = _warehouse(spark, "establishment-history")
    wh.overwrite("inspection_versions", versions.inspection_versions(_plain_batch(spark, tables_dir)))
    wh.overwrite("dim_establishment_history", versions.establishment_history(wh.read("inspection_versions")))
    return wh.read("dim_establishment_history")


def resolve_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join inspections of one business under several licenses or names; stores the business of each inspection."""
    from inspectra.operators import businesses

    wh = _warehouse(spark, "businesses")
    wh.overwrite("inspections", _plain_batch(spark, tables_dir).select("inspection_id", *businesses.PLACE, "inspection_date", "is_failure"))
    inspections = wh.read("inspections")
    of_places = businesses.business_places(inspections)
    wh.overwrite("business_inspections", businesses.business_of_inspections(inspections, of_places))
    return businesses.businesses(of_places)


def merge_corrected_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed so that the newest record of each inspection replaces older ones; returns the stored inspections."""
    from inspectra.plans import corrective_load

    merged = corrective_load.merge_corrections(_feed(spark, tables_dir), _warehouse(spark, "corrections"))
    return merged.select(*corrective_load.RESULT_COLUMNS)


# ------------------------------------------------------------ monitoring and analysis

# Month ends of the backlog history: the first full month of the feed to the last.
BACKLOG_FROM, BACKLOG_TO = _dt.date(2012, 1, 31), _dt.date(2025, 12, 31)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch and field: missing and unusable values, and the usable share against the batch before."""
    from inspectra.operators import feed_quality

    return feed_quality.feed_quality(_feed(spark, tables_dir))


def audit_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the Direct star, then check keys, references and violation counts of the stored and the staging tables."""
    from inspectra.plans import audit
    from inspectra.plans.direct_load import load_direct

    wh = load_direct(_feed(spark, tables_dir), _warehouse(spark, "audit")).warehouse
    staged = dict(zip(("staged_inspections", "staged_violations"), _staged(spark, tables_dir), strict=True))
    return audit.audit({name: staged[name] if name in staged else wh.read(name) for name in audit.PRIMARY_KEYS}, wh)


def overdue_backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every month end, open establishments and those past their inspection mandate."""
    from inspectra.operators import backlog

    return backlog.backlog_history(_plain_star(spark, tables_dir), BACKLOG_FROM, BACKLOG_TO)


def outbreak_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complaint or suspected food poisoning: how many other establishments nearby had one in the 30 days before."""
    from inspectra.operators import outbreaks

    return outbreaks.outbreak_signals(_single_batch(spark, tables_dir))


def violation_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per two violation codes: how often one inspection cites both, against chance."""
    from inspectra.operators import associations

    return associations.code_associations(_single_batch(spark, tables_dir))


# ------------------------------------------------------------ streams

def _landed(spark: SparkSession, tables_dir: str, label: str):
    """A new warehouse, and beside it a folder where the feed has landed batch by batch."""
    from inspectra.streaming import landed_batches

    wh = _warehouse(spark, label)
    landed_batches.land_feed(_feed(spark, tables_dir), wh.path("landing"))
    return wh


def load_star_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Direct load fed by a stream of landed batches; returns the stored inspection fact."""
    from inspectra.plans.direct_load import load_direct
    from inspectra.streaming.landed_batches import for_each_landed

    wh = _landed(spark, tables_dir, "stream-load")
    for_each_landed(spark, wh.path("landing"), lambda rows, _: load_direct(rows, wh), wh.path("progress")).awaitTermination()
    return wh.read("fact_inspections").select(*star.FACT_COLUMNS)


def stream_monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly inspection and failure counts kept up to date while batches land."""
    from inspectra.streaming import feed_stream
    from inspectra.streaming.landed_batches import for_each_landed

    wh = _landed(spark, tables_dir, "stream-months")
    for_each_landed(spark, wh.path("landing"), feed_stream.monthly_step(wh), wh.path("progress")).awaitTermination()
    return feed_stream.monthly_counts(wh)


def stream_repeat_offender_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts raised while batches land: each establishment once, with the batch of its second failed inspection."""
    from inspectra.streaming import offender_alerts
    from inspectra.streaming.landed_batches import for_each_landed

    wh = _landed(spark, tables_dir, "stream-alerts")
    for_each_landed(spark, wh.path("landing"), offender_alerts.alert_step(wh), wh.path("progress")).awaitTermination()
    return offender_alerts.raised_alerts(wh)
