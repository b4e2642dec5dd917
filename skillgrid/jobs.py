"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
delivered tables, and returns the result as a DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``skillgrid.operators``, ``skillgrid.plans`` and
``skillgrid.streaming`` and accept any DataFrames with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.operators import (
    approx,
    checks,
    deliveries,
    discovery,
    history,
    learning,
    model,
    profiles,
    rankings,
    repair,
    routes,
    similarity,
    text,
)
from skillgrid.plans import clean_load, delivery_checks, release_merge, report, warehouse, withdrawal
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import materialized, run_dir
from skillgrid.spec import RATING_SHEETS
from skillgrid.streaming import alarms, ingest


def occupation_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occupation row as delivered: code, title, description."""
    return model.occupation_dimension(Sheets(spark, base_dir).occupation_sheet)


def element_dimension(spark: SparkSession, base_dir: str, sheet: str = "skill_sheet") -> DataFrame:
    """Distinct (element_id, element_name) pairs of one element sheet."""
    return model.element_dimension(Sheets(spark, base_dir)[sheet])


def task_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task statement row with its respondent count typed."""
    return model.task_dimension(Sheets(spark, base_dir).task_sheet)


def element_fact(spark: SparkSession, base_dir: str, sheet: str = "skill_sheet") -> DataFrame:
    """Typed rating rows of one element sheet, repeats kept."""
    return model.element_fact(Sheets(spark, base_dir)[sheet])


def task_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed task rating rows, repeats kept."""
    return model.task_fact(Sheets(spark, base_dir).task_rating_sheet)


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task rating facts numbered 1..N in source order."""
    return model.surrogate_keys(Sheets(spark, base_dir).task_rating_sheet)


def key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys on more than one dimension row, which would abort a load."""
    return model.key_conflicts(Sheets(spark, base_dir))


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each of the nine warehouse tables receives."""
    return model.table_row_counts(Sheets(spark, base_dir))


def top_ratings(
    spark: SparkSession, base_dir: str, scale: str = "IM", k: int = 10
) -> DataFrame:
    """The k highest skill rating rows with occupation title and skill name."""
    s = Sheets(spark, base_dir)
    return rankings.top_ratings(s.skill_sheet, s.occupation_sheet, scale, k, "skill")


def top_by_average(
    spark: SparkSession, base_dir: str, scale: str = "IM", k: int = 10
) -> DataFrame:
    """Titles ranked by mean knowledge importance (2 places), top k."""
    s = Sheets(spark, base_dir)
    return rankings.top_by_average(s.knowledge_sheet, s.occupation_sheet, scale, k)


def top_ratings_matching(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "%Software Developers%",
    scale: str = "IM",
    k: int = 10,
) -> DataFrame:
    """The k highest ability rating rows among titles matching a pattern, case ignored."""
    s = Sheets(spark, base_dir)
    return rankings.top_ratings(
        s.ability_sheet, s.occupation_sheet, scale, k, "ability", title_like=pattern
    )


def element_importance_ranking(
    spark: SparkSession, base_dir: str, sheet: str = "skill_sheet", scale: str = "IM"
) -> DataFrame:
    """Elements of a domain ranked by mean value over all ratings."""
    return rankings.element_importance_ranking(Sheets(spark, base_dir)[sheet], scale)


def top_elements_per_occupation(
    spark: SparkSession, base_dir: str, sheet: str = "skill_sheet", scale: str = "IM", k: int = 5
) -> DataFrame:
    """Each occupation's k most important elements of a domain."""
    return rankings.top_elements_per_occupation(Sheets(spark, base_dir)[sheet], scale, k)


def top_codes_by_rows(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Occupation codes carrying the most rating rows, with their share."""
    s = Sheets(spark, base_dir)
    return rankings.top_codes_by_rows([s[r.sheet] for r in RATING_SHEETS], k)


# --- checks -----------------------------------------------------------------


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each of the nine warehouse tables."""
    return model.table_row_counts(Sheets(spark, base_dir))


def null_percentages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rating rows with a missing value, per sheet."""
    return checks.null_percentages(Sheets(spark, base_dir))


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact codes with no exactly equal occupation code, with rows, per sheet."""
    return checks.orphan_keys(Sheets(spark, base_dir))


def numeric_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, maximum and mean value per sheet, all scales pooled."""
    return checks.numeric_stats(Sheets(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys (null included) on more than one row."""
    return checks.duplicate_keys(Sheets(spark, base_dir))


def all_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan values and rows for each of the eight fact foreign keys."""
    return checks.all_foreign_keys(Sheets(spark, base_dir))


def quality_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass/fail of the rules: tables non-empty, fact null share at most 50%."""
    return checks.quality_thresholds(Sheets(spark, base_dir))


# --- repairs ----------------------------------------------------------------


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet and numeric column: cells, cells that convert, cells rejected."""
    return repair.coerce_numeric(Sheets(spark, base_dir))


def normalize_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan fact rows before and after code normalization."""
    return repair.normalize_codes(Sheets(spark, base_dir))


def suppression_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task ratings without a suppression recommendation."""
    return repair.suppression_drop(Sheets(spark, base_dir).task_rating_sheet)


def suppression_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows flagged for suppression per sheet and scale."""
    return repair.suppression_mark(Sheets(spark, base_dir))


def out_of_range_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows whose value lies outside its scale's bounds."""
    return repair.out_of_range_values(Sheets(spark, base_dir))


def scale_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value statistics per sheet and scale against the scale's bounds."""
    return repair.scale_ranges(Sheets(spark, base_dir))


# --- profiles ---------------------------------------------------------------


def occupation_element_profile(spark: SparkSession, base_dir: str, sheet: str = "skill_sheet") -> DataFrame:
    """Mean importance and mean level per occupation and element."""
    return profiles.occupation_element_profile(Sheets(spark, base_dir)[sheet])


def weighted_importance(
    spark: SparkSession, base_dir: str, sheet: str = "skill_sheet", scale: str = "IM"
) -> DataFrame:
    """Importance per occupation and element weighted by respondents."""
    return profiles.weighted_importance(Sheets(spark, base_dir)[sheet], scale)


def cross_domain_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per occupation, mean importance in skills, knowledge and abilities."""
    return profiles.cross_domain_summary(Sheets(spark, base_dir))


def scale_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per occupation and task, mean importance, relevance and frequency side by side."""
    return profiles.scale_pivot(Sheets(spark, base_dir).task_rating_sheet)


def rollup_importance(spark: SparkSession, base_dir: str, sheet: str = "skill_sheet") -> DataFrame:
    """Mean importance by major group, occupation and element with subtotals."""
    return profiles.rollup_importance(Sheets(spark, base_dir)[sheet])


def skill_gap(
    spark: SparkSession,
    base_dir: str,
    from_code: str | None = None,
    to_code: str | None = None,
    sheet: str = "skill_sheet",
    scale: str = "IM",
) -> DataFrame:
    """Gap between two occupations; without codes, the two most-rated codes of the sheet."""
    ratings = Sheets(spark, base_dir)[sheet]
    if from_code is None or to_code is None:
        top = rankings.top_codes_by_rows([ratings.where(F.col("scale_id") == scale)], 2).collect()
        codes = [r["onet_soc_code"] for r in top] + [None, None]
        from_code = from_code or codes[0]
        to_code = to_code or codes[1]
    return profiles.skill_gap(ratings, from_code, to_code, scale)


def rating_intervals(spark: SparkSession, base_dir: str, sheet: str = "skill_sheet") -> DataFrame:
    """A 95% interval per rating row from its value and standard error."""
    return profiles.rating_intervals(Sheets(spark, base_dir)[sheet])


def value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per sheet, scale and fixed-width value bucket."""
    return profiles.value_histogram(Sheets(spark, base_dir))


def domain_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rating rows by domain source per sheet and scale."""
    return profiles.domain_source_mix(Sheets(spark, base_dir))


def occupation_task_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per occupation, task statements by type and total respondents."""
    return profiles.occupation_task_counts(Sheets(spark, base_dir).task_sheet)


def task_relevance_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean task relevance and importance per occupation and task type."""
    s = Sheets(spark, base_dir)
    return profiles.task_relevance_by_type(s.task_rating_sheet, s.task_sheet)


def rating_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest and earliest survey month per sheet and occupation."""
    return profiles.rating_freshness(Sheets(spark, base_dir))


def element_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of listed occupations rated on each element."""
    return profiles.element_coverage(Sheets(spark, base_dir))


def importance_level_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of mean level on mean importance, per sheet."""
    return profiles.importance_level_fit(Sheets(spark, base_dir))


# --- deliveries -------------------------------------------------------------


def late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered at or after the next release's nominal date."""
    return deliveries.late_files(Sheets(spark, base_dir).workbook_files)


def empty_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed files that contributed no sheet rows."""
    return deliveries.empty_deliveries(Sheets(spark, base_dir))


def release_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed files and sheet rows per release and sheet kind."""
    return deliveries.release_summary(Sheets(spark, base_dir))


def file_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rating file: rows and quality counts for acceptance."""
    return deliveries.file_quality_audit(Sheets(spark, base_dir))


def file_acceptance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each delivered rating file from its quality counts."""
    return deliveries.file_acceptance(deliveries.file_quality_audit(Sheets(spark, base_dir)))


def correction_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values changed by correction files against the previous delivered value."""
    s = Sheets(spark, base_dir)
    return deliveries.correction_changes(s.task_rating_sheet, s.workbook_files)


# --- text -------------------------------------------------------------------


def title_search(spark: SparkSession, base_dir: str, query: str = "software developers") -> DataFrame:
    """Occupation rows whose title holds every query word, case and accents ignored."""
    return text.title_search(Sheets(spark, base_dir).occupation_sheet, query)


def shared_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles shared by several occupation codes."""
    return text.shared_titles(Sheets(spark, base_dir).occupation_sheet)


def task_statement_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task ids delivered with more than one statement text."""
    return text.task_statement_conflicts(Sheets(spark, base_dir).task_sheet)


def element_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element ids delivered under more than one name."""
    return text.element_name_conflicts(Sheets(spark, base_dir))


# --- approximate ------------------------------------------------------------


def approx_distinct_occupations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct occupations rated on each element."""
    return approx.approx_distinct_occupations(Sheets(spark, base_dir))


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of values per sheet and scale."""
    return approx.approx_value_quantiles(Sheets(spark, base_dir))


def approx_heavy_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes carrying at least 1% of task rating rows."""
    return approx.heavy_codes(Sheets(spark, base_dir).task_rating_sheet)


# --- writing jobs and reports -------------------------------------------------

def _warehouse_sources(sheets: Sheets):
    frames = model.warehouse_frames(sheets)
    return {name: (lambda df=df: df) for name, df in frames.items()}


def validation_report(spark: SparkSession, base_dir: str, csv_path: str | None = None) -> DataFrame:
    """The 26-row typed report; also written as the text CSV report."""
    results = report.run_checks(_warehouse_sources(Sheets(spark, base_dir)))
    report.write_report_csv(
        report.rendered_frame(spark, results), csv_path or f"{run_dir(spark, 'validation_report')}/report"
    )
    return report.report_frame(spark, results)


def report_csv(spark: SparkSession, base_dir: str, csv_path: str | None = None) -> DataFrame:
    """The text report (table, check, result) as written to one CSV file."""
    results = report.run_checks(_warehouse_sources(Sheets(spark, base_dir)))
    path = csv_path or f"{run_dir(spark, 'report_csv')}/report"
    report.write_report_csv(report.rendered_frame(spark, results), path)
    return (
        spark.read.option("header", True).option("escape", '"').option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .schema("table string, check string, result string").csv(path)
    )


def warehouse_refresh(spark: SparkSession, base_dir: str, root: str | None = None, database: str = "skillgrid") -> DataFrame:
    """Stage all nine tables and replace the warehouse only if every dimension key is unique."""
    return warehouse.refresh_warehouse(Sheets(spark, base_dir), root or run_dir(spark, "warehouse"), database)


def clean_warehouse_load(spark: SparkSession, base_dir: str, root: str | None = None, database: str = "skillgrid") -> DataFrame:
    """Repair the deliveries and load the nine tables from them, setting aside fact rows that refer to nothing."""
    return clean_load.load_clean_warehouse(spark, Sheets(spark, base_dir), root or run_dir(spark, "warehouse"), database)


def incremental_file_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load files not loaded before; rerunning with the same ``target`` resumes without loading any twice."""
    return warehouse.load_new_files(Sheets(spark, base_dir), target or run_dir(spark, "incremental"))


def partitioned_fact_write(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the four facts partitioned by scale and report partition sizes."""
    return warehouse.write_partitioned_facts(Sheets(spark, base_dir), target or run_dir(spark, "facts_by_scale"))


def quarantine_bad_rows(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write loadable task ratings and quarantined rows with their reason."""
    return warehouse.quarantine_task_ratings(
        Sheets(spark, base_dir).task_rating_sheet, target or run_dir(spark, "quarantine")
    )


def rating_dedup(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the rating sheets without exact repeats and report what was removed."""
    return warehouse.deduplicate_ratings(Sheets(spark, base_dir), target or run_dir(spark, "dedup"))


def occupation_profiles_export(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write one nested JSON record of element importances per occupation."""
    return warehouse.export_occupation_profiles(Sheets(spark, base_dir), target or run_dir(spark, "profiles"))


def table_preview(spark: SparkSession, base_dir: str, table: str = "skill_sheet", n: int = 5) -> DataFrame:
    """First rows of a sheet by source position, with its row count."""
    return warehouse.table_preview(Sheets(spark, base_dir)[table], n)


def warehouse_sql(spark: SparkSession, base_dir: str, text: str = warehouse.DEFAULT_WAREHOUSE_SQL) -> DataFrame:
    """Run SQL text over the nine warehouse tables by name."""
    return warehouse.warehouse_sql(Sheets(spark, base_dir), text)


def ratings_upsert(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Current task ratings: the last delivered value per (code, task, scale).

    With ``target``, only deliveries that it has not seen are merged into its table.
    """
    s = Sheets(spark, base_dir)
    return deliveries.upsert_ratings(s.task_rating_sheet, s.workbook_files, target or run_dir(spark, "ratings_upsert"))


# --- change over time --------------------------------------------------------


def occupation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each occupation's title and description, with the time it was valid."""
    s = Sheets(spark, base_dir)
    return history.occupation_history(s.occupation_sheet, s.workbook_files)


def release_diff(spark: SparkSession, base_dir: str, from_release: str = "r26.1", to_release: str = "r26.2") -> DataFrame:
    """Change of every rating's value between two releases."""
    return history.release_diff(Sheets(spark, base_dir), from_release, to_release)


def element_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly change in importance of each skill, knowledge and ability."""
    return history.element_trends(Sheets(spark, base_dir))


# --- streaming --------------------------------------------------------------


def stream_rating_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream task rating rows into the typed fact; rerunning with the same ``target`` resumes from its checkpoint."""
    out = target or run_dir(spark, "stream_rating_ingest")
    return ingest.ingest_task_ratings(spark, base_dir, f"{out}/fact", f"{out}/_checkpoint")


def stream_delivery_counts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Streaming rows per sheet kind and delivery day; rerunning resumes from the checkpoint."""
    out = target or run_dir(spark, "stream_delivery_counts")
    return ingest.delivery_counts(spark, base_dir, f"{out}/counts", f"{out}/_checkpoint")


# --- similarity, clustering, components -------------------------------------


def similar_occupations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each occupation's k most similar occupations by skill profile (exact)."""
    # one row of bounded width per occupation; reused by the count and the block product
    vectors = similarity.skill_vectors(Sheets(spark, base_dir).skill_sheet).cache()
    return similarity.exact_similar(vectors, k)


def similar_occupations_approx(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Approximate most similar occupations by skill profile (searching the nearest lists of an inverted index)."""
    vectors = similarity.skill_vectors(Sheets(spark, base_dir).skill_sheet).cache()
    return similarity.approx_similar(vectors, k)


def task_similarity(spark: SparkSession, base_dir: str, k: int = 5, scale: str = "IM") -> DataFrame:
    """Each occupation's k most similar occupations by the work activities of its important tasks (exact)."""
    s = Sheets(spark, base_dir)
    return similarity.similar_by_tasks(similarity.task_vectors(s.task_rating_sheet, s.task_activities, scale).cache(), k)


def reskilling_routes(spark: SparkSession, base_dir: str, from_code: str = "99-9099.90", k: int = 5) -> DataFrame:
    """How people in one occupation reach every other through moves between similar ones, with the least new skill to acquire."""
    vectors = materialized(similarity.skill_vectors(Sheets(spark, base_dir).skill_sheet), "routes")
    return routes.reskilling_routes(vectors, from_code, k)


def occupation_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Occupations clustered into k groups by skill profile."""
    vectors = similarity.skill_vectors(Sheets(spark, base_dir).skill_sheet).cache()
    return similarity.kmeans_clusters(vectors, k)


def title_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation codes grouped into components linked by shared titles."""
    return similarity.title_components(Sheets(spark, base_dir).occupation_sheet)


# --- learned helpers --------------------------------------------------------


def suppression_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and evaluate a predictor of the suppression recommendation."""
    return learning.suppression_classifier(Sheets(spark, base_dir))


def missing_value_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill missing rating values from scale, occupation and element offsets."""
    return learning.impute_missing_values(Sheets(spark, base_dir))


def imputation_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out error of the imputation next to the plain scale mean."""
    return learning.imputation_holdout_error(Sheets(spark, base_dir))


def validation_by_delivery(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Quality figures of the nine tables after every delivered file; ``target`` keeps them between deliveries."""
    s = Sheets(spark, base_dir)
    return delivery_checks.check_deliveries(s, s.workbook_files, target or run_dir(spark, "delivery_checks"))


def warehouse_release_merge(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge every release into nine tables with one row per key and report what each release added and updated."""
    s = Sheets(spark, base_dir)
    return release_merge.merge_releases(s, s.workbook_files, target or run_dir(spark, "releases"))


def release_rollback(spark: SparkSession, base_dir: str, release: str = "r25.2", target: str | None = None) -> DataFrame:
    """Withdraw a faulty release from the current ratings, bringing back what it had replaced; ``target`` keeps the ratings."""
    s = Sheets(spark, base_dir)
    return withdrawal.withdraw_release(s, s.workbook_files, release, target or run_dir(spark, "current_ratings"))


def titles_at_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with the occupation title in force when it was delivered."""
    return history.titles_at_delivery(Sheets(spark, base_dir))


def ambiguous_title_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which one title stood for several occupations."""
    s = Sheets(spark, base_dir)
    return history.ambiguous_title_periods(s.occupation_sheet, s.workbook_files)


def key_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every minimal set of columns that identifies the rows of each sheet."""
    return discovery.discover_keys(Sheets(spark, base_dir))


def foreign_key_discovery(spark: SparkSession, base_dir: str, max_orphans: float = 0.1) -> DataFrame:
    """Which delivered columns refer to which dimension, and how many of their rows point nowhere."""
    return discovery.discover_foreign_keys(Sheets(spark, base_dir), max_orphans)


def value_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far rating distributions moved between releases, and whether that is more than chance."""
    return profiles.value_shifts(Sheets(spark, base_dir))


def survey_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupations surveyed by year, source, sheet and element, with every subtotal."""
    return profiles.survey_reach(Sheets(spark, base_dir))


def overdue_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alarm for each release that was still incomplete when it was due, from the stream of deliveries."""
    out = run_dir(spark, "overdue_releases")
    return alarms.watch_releases(spark, base_dir, f"{out}/alarms", f"{out}/checkpoint")
