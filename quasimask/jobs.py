"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding ``case_records``,
``case_files`` and ``localities`` (``<folder>/<table>.parquet``), runs one
piece of the anonymisation workflow over the whole tables and returns a
DataFrame.  Jobs that publish files write them under
:func:`quasimask.session.output_root`, one sub-folder per job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H
from quasimask.functions.column_rules import KEEP, category_rule, date_rule, path_rule
from quasimask.operators import classes as C
from quasimask.operators import disclosure as D
from quasimask.operators import metrics as M
from quasimask.operators import quality as Q
from quasimask.operators import risk as R
from quasimask.operators import transforms as T
from quasimask.operators import versions as V
from quasimask.operators.cleaning import clean_records
from quasimask.operators.exposure import identifying_sets, protected_counts, with_person
from quasimask.operators.local_recoding import ORIGINAL, apply_mapping
from quasimask.operators.mondrian import mondrian_groups
from quasimask.operators.transforms import QUASI_IDENTIFIERS
from quasimask.plans import global_release as G
from quasimask.plans import local as L
from quasimask.plans.chosen_release import best_levels_release, release_columns
from quasimask.plans.comparison import compare_releases as compare
from quasimask.plans.erasure import without_people
from quasimask.session import materialize, output_root
from quasimask.sources import case_files as CF
from quasimask.sources.release_writer import read_release, text_columns, withdraw_release, write_release
from quasimask.streaming.live_table import current_rows

K, L3 = 4, 3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "case_records")


def _job_root(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def _publish_kept(rows: DataFrame, root: str) -> DataFrame:
    """Write a full-domain release under ``root``; one that keeps no row empties the earlier release."""
    rows = materialize(rows)
    if rows.isEmpty():
        withdraw_release(rows, f"{root}/release", K, L3)
    else:
        write_release(rows, f"{root}/release", K, L3)
    return rows


# ---------------------------------------------------------------------------
# Classes, violations and row-level transforms
# ---------------------------------------------------------------------------


def class_sizes(spark, folder):
    """Rows per (location, birth_date) class; null quasi-identifiers form no class."""
    return C.class_sizes(records(spark, folder))


def with_class_size(spark, folder):
    return C.with_class_size(records(spark, folder))


def with_class_diversity(spark, folder):
    return C.with_class_diversity(records(spark, folder)).select(
        "case_id", "location", "birth_date", "race_color", "class_size", "distinct_sensitive"
    )


def suppress_small_classes(spark, folder):
    """Rows whose (location, birth_date, race_color) class has at least 2 rows."""
    return C.suppress_small_classes(records(spark, folder), 2, G.QIS3)


def flag_violations(spark, folder):
    return C.flag_violations(records(spark, folder), K, L3).select(
        "case_id", "location", "birth_date", "class_size", "distinct_sensitive", "below_k", "below_l", "violates"
    )


def recode_violations(spark, folder):
    return C.recode_violations(records(spark, folder), K, 1)


def mask_identifiers(spark, folder):
    return T.mask_identifiers(records(spark, folder))


def fill_missing(spark, folder):
    return T.fill_missing(records(spark, folder)).select("case_id", "location", "birth_date", "race_color")


def recode_categories(spark, folder):
    return T.with_category(records(spark, folder)).select("case_id", "race_color", "category")


def generalize_path(spark, folder):
    loc = F.col("location")
    return records(spark, folder).select(
        "case_id", "location", *[H.path_at(loc, i).alias(f"location_l{i}") for i in range(4)]
    )


def generalize_path_rooted(spark, folder):
    loc = F.col("location")
    return records(spark, folder).select(
        "case_id", "location", *[H.path_rooted_at(loc, i).alias(f"location_l{i}") for i in (1, 2)]
    )


def generalize_date(spark, folder):
    d = F.col("birth_date")
    return records(spark, folder).select(
        "case_id", "birth_date", *[H.date_at(d, i).alias(f"birth_date_l{i}") for i in range(4)]
    )


def generalize_date_lenient(spark, folder):
    d = F.col("birth_date")
    return records(spark, folder).select(
        "case_id", "birth_date", *[H.date_lenient_at(d, i).alias(f"birth_date_l{i}") for i in range(3)]
    )


def generalize_table(spark, folder):
    return T.generalize_table(records(spark, folder), 1, 1)


def infer_levels(spark, folder):
    filled = T.fill_missing(records(spark, folder), T.QUASI_IDENTIFIERS, None)
    return filled.select(
        "case_id",
        "location",
        "birth_date",
        H.shape_level(F.col("location")).alias("location_level"),
        H.shape_level(F.col("birth_date")).alias("date_level"),
    )


def infer_levels_rooted(spark, folder):
    g = T.generalize_table(records(spark, folder), 1, 1)
    return g.select(
        "case_id",
        "location",
        "birth_date",
        "race_color",
        H.rooted_path_level(F.col("location")).alias("location_level"),
        H.lenient_date_level(F.col("birth_date")).alias("date_level"),
        H.category_level(F.col("race_color")).alias("category_level"),
    )


# ---------------------------------------------------------------------------
# Local recoding
# ---------------------------------------------------------------------------


def k_anonymize(spark, folder):
    return L.k_anonymize(records(spark, folder), K)[0]


def k_anonymize_original(spark, folder):
    return L.k_anonymize(records(spark, folder), K, mode=ORIGINAL)[0]


def l_diversify(spark, folder):
    return L.l_diversify(records(spark, folder), K, L3)[0]


def _release(spark, folder, mode="current"):
    return L.local_release(records(spark, folder), K, L3, mode=mode)


def _latest_masked(spark, folder):
    """The latest version of each case; identifiers are masked first, so that they are never shuffled."""
    return V.latest_versions(T.mask_identifiers(records(spark, folder)))


def local_release(spark, folder):
    """The k=4, l=3 release; written with its class report only when both audits pass."""
    rel = _release(spark, folder)
    rel.write(_job_root(spark, "local_release"), compression="gzip")
    return rel.rows


def local_release_original(spark, folder):
    """The k=4, l=3 release recoding from original values along the full hierarchy."""
    rel = _release(spark, folder, ORIGINAL)
    rel.write(_job_root(spark, "local_release_original"), compression="gzip")
    return rel.rows


def local_release_latest(spark, folder):
    """The k=4, l=3 release over the latest version of each case."""
    rel = L.local_release(materialize(_latest_masked(spark, folder)), K, L3)
    rel.write(_job_root(spark, "local_release_latest"), compression="gzip")
    return rel.rows


def cleaned_local_release(spark, folder):
    """The k=4, l=3 release over the latest version of each case, in standard spelling."""
    latest = materialize(_latest_masked(spark, folder))
    rel = L.local_release(clean_records(latest, table(spark, folder, "localities")), K, L3)
    rel.write(_job_root(spark, "cleaned_local_release"), compression="gzip")
    return rel.rows


def erase_people_from_release(spark, folder):
    """The k=4, l=3 release without everyone who asked for deletion; the records without them are kept for later releases."""
    root = _job_root(spark, "erase_people_from_release")
    rel, remaining = without_people(records(spark, folder), table(spark, folder, "case_people"), K, L3)
    remaining.write.mode("overwrite").parquet(f"{root}/case_records")
    rel.write(root)
    return rel.rows


def mondrian_release(spark, folder):
    """Every case in a group cut to fit the data, with 4 people and 3 sensitive values or more.

    Written only if every group has them, with its mean class size beside that of the local release.
    """
    root = _job_root(spark, "mondrian_release")
    recs = records(spark, folder)
    rows, groups = mondrian_groups(recs, table(spark, folder, "case_people"), K, L3)
    rows = materialize(rows)
    sizes = [
        M.average_class_size(classes).select(F.lit(method).alias("method"), "*")
        for method, classes in (("mondrian", groups), ("local", L.local_release(recs, K, L3).classes))
    ]
    write_release(sizes[0].unionByName(sizes[1]), f"{root}/class_sizes", K, L3)
    if groups.where((F.col("persons") < K) | (F.col("distinct_sensitive") < L3)).isEmpty():
        write_release(rows, f"{root}/release", K, L3)
    else:
        withdraw_release(rows, f"{root}/release", K, L3)
    return rows


def class_report(spark, folder):
    return _release(spark, folder).class_report()


def privacy_audit(spark, folder):
    return _release(spark, folder).audit()


def precision(spark, folder):
    """Shape precision after the k=4 stage over all records."""
    _, result = L.k_anonymize(records(spark, folder), K)
    return M.shape_precision(result.state, result.work_columns, weight="_n")


def precision_after_l(spark, folder):
    rel = _release(spark, folder)
    after_k = rel.precision_after_k().select(F.lit(1).alias("_one"), F.col("precision").alias("precision_after_k"))
    final = rel.precision().withColumn("_one", F.lit(1))
    # Both sides are one-row aggregates, so the join is bounded by construction.
    return final.join(F.broadcast(after_k), on="_one").select("precision", F.col("precision_after_k").cast("double"))


def average_class_size(spark, folder):
    return M.average_class_size(_release(spark, folder).classes)


def diversity_distribution(spark, folder):
    return M.diversity_distribution(_release(spark, folder).classes)


def diversity_histogram(spark, folder):
    return _release(spark, folder).diversity_histogram()


def largest_classes(spark, folder):
    return _release(spark, folder).largest_classes()


def level_distribution(spark, folder):
    return _release(spark, folder).level_distribution()


def recoding_map(spark, folder):
    """Original (location, birth_date) pair to its released pair in the k=4, l=3 release."""
    m = _release(spark, folder).recoding.mapping
    return m.select(
        F.col("o0").alias("orig_location"),
        F.col("o1").alias("orig_birth_date"),
        F.col("q0").alias("location"),
        F.col("q1").alias("birth_date"),
        F.col("_rows").cast("bigint").alias("rows"),
        ((F.col("o0") != F.col("q0")) | (F.col("o1") != F.col("q1"))).alias("changed"),
    )


def class_person_counts(spark, folder):
    """Distinct people by national id per class of the k=4, l=3 release."""
    recs = records(spark, folder)
    rel = L.local_release(recs, K, L3)
    filled = T.fill_missing(recs, T.QUASI_IDENTIFIERS, None)
    people = filled.groupBy("location", "birth_date", "national_id").agg(F.count(F.lit(1)).alias("_n"))
    with_class = apply_mapping(people, rel.recoding, extra=("class_size",))
    agg = with_class.groupBy("location", "birth_date").agg(
        F.max("class_size").cast("bigint").alias("class_size"),
        F.count_distinct("national_id").cast("bigint").alias("persons"),
        F.coalesce(F.sum(F.when(F.col("national_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_ids"),
    )
    return agg.withColumn("below_k_persons", (F.col("persons") + F.col("null_ids")) < F.lit(K))


def local_sweep(spark, folder):
    return L.run_local_sweep(records(spark, folder), _job_root(spark, "local_sweep"))


def sweep_largest_classes(spark, folder):
    return L.sweep_largest_classes(L.local_releases(records(spark, folder), L.LOCAL_PAIRS))


def sweep_diversity_histograms(spark, folder):
    return L.sweep_diversity_histograms(L.local_releases(records(spark, folder), L.LOCAL_PAIRS))


def write_release_job(spark, folder):
    """Write the k=4, l=3 release as text and return the written rows read back."""
    rel = _release(spark, folder)
    root = _job_root(spark, "write_release")
    path = write_release(rel.rows, root, K, L3)
    return read_release(spark, path, text_columns(rel.rows))


# ---------------------------------------------------------------------------
# Full-domain generalisation
# ---------------------------------------------------------------------------


def global_release(spark, folder):
    """k=4 full-domain release; written under k=4/l=3 unless nothing is kept."""
    return _publish_kept(G.global_release(records(spark, folder), K).rows, _job_root(spark, "global_release"))


def optimal_global_release(spark, folder):
    """The k=4 full-domain release at the levels that keep most detail; the scores of all levels are written beside it."""
    root = _job_root(spark, "optimal_global_release")
    rows, scores = best_levels_release(records(spark, folder), K)
    write_release(scores, f"{root}/scores", K, L3)
    return _publish_kept(rows, root)


def global_release_chosen_columns(spark, folder):
    """A k=4 full-domain release on place, birth year, outcome and sex, with one rule for each."""
    rules = {"location": path_rule(1, "BR"), "birth_date": date_rule(2), "outcome": category_rule("RECUPERADO", "OBITO"), "sex": KEEP}
    return _publish_kept(release_columns(records(spark, folder), K, rules), _job_root(spark, "global_release_chosen_columns"))


def compare_releases(spark, folder):
    """Rows lost, class sizes, diversity and discernibility of both release methods for six (k, l) pairs."""
    return compare(records(spark, folder))


def global_class_sizes(spark, folder):
    return G.global_release(records(spark, folder), K).kept_classes


def global_suppressed_rows(spark, folder):
    return G.global_release(records(spark, folder), K).suppressed()


def precision_weighted(spark, folder):
    rel = G.global_release(records(spark, folder), 2)
    return M.weighted_precision(rel.kept_classes, weight="class_size")


def record_counts(spark, folder):
    recs = records(spark, folder)
    kept = G.global_release(recs, K).kept_classes.agg(
        F.lit(1).alias("_one"), F.coalesce(F.sum("class_size"), F.lit(0)).alias("k")
    )
    total = recs.agg(F.lit(1).alias("_one"), F.count(F.lit(1)).alias("n"))
    # Both sides are one-row aggregates, so the join is bounded by construction.
    return kept.join(F.broadcast(total), on="_one").select(
        F.col("n").cast("bigint").alias("input_rows"),
        F.col("k").cast("bigint").alias("kept_rows"),
        (F.col("k") > 0).alias("any_kept"),
    )


def global_sweep(spark, folder):
    return G.run_global_sweep(records(spark, folder), _job_root(spark, "global_sweep"))


def global_level_grid(spark, folder):
    return G.global_level_grid(records(spark, folder))


# ---------------------------------------------------------------------------
# Raw export files
# ---------------------------------------------------------------------------


def _lines(spark, folder):
    return table(spark, folder, "case_files")


def read_records(spark, folder):
    return CF.read_records(_lines(spark, folder))


def quarantine_case_lines(spark, folder):
    return CF.quarantine_lines(_lines(spark, folder))


def case_file_summary(spark, folder):
    return CF.file_summary(_lines(spark, folder))


def release_from_files(spark, folder):
    """Parse exports, then the k=4, l=3 local release over the parsed records."""
    lines = _lines(spark, folder)
    root = _job_root(spark, "release_from_files")
    write_release(CF.quarantine_lines(lines), f"{root}/quarantine", K, L3)
    rel = L.local_release(CF.read_records(lines), K, L3)
    rel.write(root)
    return rel.rows


def global_release_from_files(spark, folder):
    """Parse exports, then the k=4 full-domain release over the parsed records."""
    lines = _lines(spark, folder)
    root = _job_root(spark, "global_release_from_files")
    write_release(CF.quarantine_lines(lines), f"{root}/quarantine", K, L3)
    return _publish_kept(G.global_release(CF.read_records(lines), K).rows, root)


# ---------------------------------------------------------------------------
# Versions, quality and risk
# ---------------------------------------------------------------------------


def latest_case_versions(spark, folder):
    return V.latest_versions(records(spark, folder))


def duplicate_notifications(spark, folder):
    return V.duplicate_summary(records(spark, folder))


def validate_case_records(spark, folder):
    recs = records(spark, folder)
    write_release(Q.quarantine_invalid(recs), f"{_job_root(spark, 'validate_case_records')}/quarantine", K, L3)
    return Q.validate_records(recs)


def quasi_identifier_quality(spark, folder):
    return Q.quasi_identifier_quality(records(spark, folder))


def location_gazetteer_match(spark, folder):
    return Q.gazetteer_match(records(spark, folder), table(spark, folder, "localities"))


def sensitive_value_counts(spark, folder):
    return Q.sensitive_value_counts(records(spark, folder))


def class_size_histogram(spark, folder):
    return R.class_size_histogram(records(spark, folder))


def reidentification_risk(spark, folder):
    return R.reidentification_risk(records(spark, folder))


def approx_class_count(spark, folder):
    return R.approx_class_count(records(spark, folder))


def approx_class_size_quantiles(spark, folder):
    return R.approx_class_size_quantiles(records(spark, folder))


def identifying_column_sets(spark, folder):
    """Which combinations of five columns single people out, to choose what a release must coarsen."""
    rows = records(spark, folder).select(
        "case_id", "birth_date", "location", F.to_date("notified_at").alias("notified_day"), "sex", "reporting_unit.unit_code"
    )
    columns = ["birth_date", "location", "notified_day", "sex", "unit_code"]
    return identifying_sets(with_person(rows, table(spark, folder, "case_people")), columns)


def publishable_case_counts(spark, folder):
    """Cases per city and month with totals; counts of fewer than 4 people can't be read or worked out."""
    latest = V.latest_versions(records(spark, folder).select("case_id", "location", "notified_at", "received_at"))
    cases = latest.select(
        "case_id", H.path_at(F.col("location"), 1).alias("place"), F.trunc("notified_at", "month").alias("month")
    )
    return protected_counts(with_person(cases, table(spark, folder, "case_people")), "place", "month")


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def _stream_paths(spark, name, folder):
    """Output and checkpoint of a stream over ``folder``; another folder is another stream."""
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    root = f"{_job_root(spark, name)}/{source}"
    return root, f"{root}/checkpoint"


def stream_class_sizes(spark, folder):
    """Keep class sizes current while records stream in; returns the published table."""
    from quasimask.streaming import case_streams as S

    root, ckpt = _stream_paths(spark, "stream_class_sizes", folder)
    src = S.file_stream(spark, folder, "case_records", records(spark, folder).schema)
    S.keep_class_sizes(src, f"{root}/table", ckpt).awaitTermination()
    return current_rows(spark, f"{root}/table", QUASI_IDENTIFIERS).select("location", "birth_date", "class_size", "last_received_at")


def stream_k_risk(spark, folder):
    """Keep records-below-k counts current while records stream in."""
    from quasimask.streaming import case_streams as S

    root, ckpt = _stream_paths(spark, "stream_k_risk", folder)
    src = S.file_stream(spark, folder, "case_records", records(spark, folder).schema)
    S.keep_k_risk(src, f"{root}/table", ckpt).awaitTermination()
    return S.current_k_risk(spark, f"{root}/table").select("k", "classes_below", "rows_below", "rows_total", "share_below")


def stream_latest_versions(spark, folder):
    """Upsert case versions as they stream in; returns the table keyed by case."""
    from quasimask.streaming import case_streams as S

    root, ckpt = _stream_paths(spark, "stream_latest_versions", folder)
    schema = records(spark, folder).schema
    src = S.file_stream(spark, folder, "case_records", schema)
    S.keep_latest_versions(src, f"{root}/table", ckpt).awaitTermination()
    return current_rows(spark, f"{root}/table", [V.CASE_KEY]).select(*schema.fieldNames())


def stream_read_records(spark, folder):
    """Parse export lines as they arrive; returns the current parsed records."""
    from quasimask.streaming import case_streams as S

    root, ckpt = _stream_paths(spark, "stream_read_records", folder)
    src = S.file_stream(spark, folder, "case_files", _lines(spark, folder).schema)
    S.keep_parsed_records(src, f"{root}/landing", f"{root}/parsed", f"{root}/quarantine", ckpt).awaitTermination()
    return spark.read.parquet(f"{root}/parsed").select("file_name", "line_no", *CF.RECORD_COLUMNS)


def stream_release_refresh(spark, folder):
    """Re-issue the k=4, l=3 local release as notifications arrive; returns the published one."""
    from quasimask.streaming import case_streams as S

    root, ckpt = _stream_paths(spark, "stream_release_refresh", folder)
    src = S.file_stream(spark, folder, "case_records", records(spark, folder).schema)
    S.keep_release(src, f"{root}/landing", f"{root}/release", f"{root}/table", ckpt, K, L3).awaitTermination()
    return current_rows(spark, f"{root}/table")


def quarterly_releases(spark, folder):
    """Every k=4, l=3 release published from the stream of notifications, one for each quarter that ended."""
    from quasimask.streaming import case_streams as S
    from quasimask.streaming import release_history as RH

    root, _ = _stream_paths(spark, "quarterly_releases", folder)
    schema = records(spark, folder).schema
    RH.keep_quarterly_releases(S.file_stream(spark, folder, "case_records", schema), root, K, L3).awaitTermination()
    RH.close_last_quarter(spark, root, schema, K, L3)
    return RH.released_history(spark, root, schema)


# ---------------------------------------------------------------------------
# Attacks on releases
# ---------------------------------------------------------------------------


def linked_release_risk(spark, folder):
    """How far the six releases of the local sweep, linked row by row, narrow each person's class."""
    releases = L.local_releases(records(spark, folder), L.LOCAL_PAIRS)
    return D.linkage(L.linked_releases(releases), L.LOCAL_PAIRS)


def category_guessing_risk(spark, folder):
    """How often race/colour of held-out cases is guessed from the classes of the k=4, l=3 release."""
    return D.guessed_by_fold(_release(spark, folder).rows)


def class_disclosure_audit(spark, folder):
    """People, commonest race/colour and distance from the whole table for each class of the k=4, l=3 release."""
    rows = materialize(_release(spark, folder).rows.select("case_id", "location", "birth_date", "race_color"))
    return D.class_disclosure(rows, table(spark, folder, "case_people"))


def release_linkage_risk(spark, folder):
    """Records narrowed below k when the six local sweep releases are linked."""
    from quasimask.operators.inference import named_linkage

    return named_linkage(linked_release_risk(spark, folder))


def attribute_inference_risk(spark, folder):
    """Held-out accuracy of predicting race/colour from the k=4, l=3 release's classes."""
    from quasimask.operators.inference import inference_risk

    return inference_risk(_release(spark, folder).rows)


def invalid_case_records(spark, folder):
    """Records failing any shape check, with all their columns and the four flags."""
    return Q.quarantine_invalid(records(spark, folder))
