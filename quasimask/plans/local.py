"""Local-recoding releases: one (k, l) pair, or a sweep over several.

A release masks the direct identifiers, makes the table k-anonymous, then
runs a k-and-l phase on that result.  The k phase is shared by every pair
with the same k.  All measures come from the class-state table; only the
released rows themselves join the records to the final mapping.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quasimask.operators import classes as C
from quasimask.operators import metrics as M
from quasimask.operators.local_recoding import (
    CURRENT,
    DATE,
    PATH,
    Hierarchy,
    LocalRecoding,
    Phase,
    apply_mapping,
    begin_recoding,
    finish_recoding,
    released_classes,
    run_phase,
)
from quasimask.operators.transforms import IDENTIFIERS, QUASI_IDENTIFIERS, SENSITIVE, fill_missing, mask_identifiers
from quasimask.session import materialize, merge_join
from quasimask.sources.delimited import read_delimited
from quasimask.sources.release_writer import withdraw_release, write_release, write_releases, write_row_releases

# The (k, l) pairs of the standard local sweep.
LOCAL_PAIRS = ((2, 2), (4, 2), (4, 3), (8, 2), (8, 3), (8, 4))

RELEASE_STATS = ("class_size", "distinct_sensitive")


@dataclass
class LocalRelease:
    """A local release and everything measured on it."""

    k: int
    l: int
    prepared: DataFrame
    recoding: LocalRecoding
    k_stage: DataFrame

    @cached_property
    def rows(self) -> DataFrame:
        """Every record with its released values and the size and diversity of its class."""
        return apply_mapping(self.prepared, self.recoding, extra=RELEASE_STATS)

    @property
    def classes(self) -> DataFrame:
        """One row per final class: quasi-identifiers, ``class_size``, ``distinct_sensitive``."""
        return released_classes(self.recoding)

    def class_report(self) -> DataFrame:
        return C.class_report(self.classes, self.l)

    def audit(self) -> DataFrame:
        return M.privacy_audit(self.classes, self.k, self.l)

    def precision(self) -> DataFrame:
        """Shape precision of the final release."""
        return M.shape_precision(self.recoding.state, self.recoding.work_columns, weight="_n")

    def precision_after_k(self) -> DataFrame:
        """Shape precision of the k stage alone."""
        return M.shape_precision(self.k_stage, self.recoding.work_columns, weight="_n")

    def largest_classes(self, n: int = 15) -> DataFrame:
        return C.largest_classes(self.classes, self.recoding.qis, n).withColumn("k", F.lit(self.k).cast("int"))

    def diversity_histogram(self) -> DataFrame:
        return M.diversity_histogram(self.classes, self.l)

    def level_distribution(self) -> DataFrame:
        return M.level_distribution(
            released_state(self.recoding), list(self.recoding.qis), weight="_n"
        )

    def passes(self) -> bool:
        """Run the audit and say whether both thresholds hold."""
        row = self.audit().first()
        return bool(row["satisfies_k"] and row["satisfies_l"])

    def write(self, root: str, allow_unsatisfied: bool = False, compression: str = "none") -> str | None:
        """Write the release and its class report when the audit passes; ``compression`` is that of the release's text.

        Returns the release folder, or ``None`` when the audit failed and
        ``allow_unsatisfied`` is false.  Then an earlier release in the same
        place is replaced by one without rows, so that it does not look current.
        """
        if not allow_unsatisfied and not self.passes():
            self.withdraw(root)
            return None
        # Stored, so that writing the rows and returning them join the records once.
        self.rows = materialize(self.rows)
        path = write_release(self.rows, f"{root}/release", self.k, self.l, compression)
        write_release(self.class_report(), f"{root}/class_report", self.k, self.l)
        return path

    def withdraw(self, root: str) -> None:
        """Empty what an earlier run wrote for this pair under ``root``."""
        columns = self.prepared.withColumns({name: F.lit(0) for name in RELEASE_STATS})
        withdraw_release(columns, f"{root}/release", self.k, self.l)
        withdraw_release(self.class_report(), f"{root}/class_report", self.k, self.l)


def released_state(result: LocalRecoding) -> DataFrame:
    """Class-state table under the quasi-identifier names, with row counts ``_n``."""
    work = result.work_columns
    return result.state.select(*[F.col(w).alias(q) for w, q in zip(work, result.qis)], "_n")


def prepare(
    records: DataFrame,
    identifiers: Sequence[str] = IDENTIFIERS,
    qis: Sequence[str] = QUASI_IDENTIFIERS,
    sensitive: str = SENSITIVE,
) -> DataFrame:
    """Mask identifiers and fill missing quasi-identifiers and sensitive values."""
    return fill_missing(mask_identifiers(records, identifiers), qis, sensitive)


def local_releases(
    records: DataFrame,
    pairs: Sequence[tuple[int, int]],
    identifiers: Sequence[str] = IDENTIFIERS,
    qis: Sequence[str] = QUASI_IDENTIFIERS,
    sensitive: str = SENSITIVE,
    mode: str = CURRENT,
    max_level: int = 4,
    hierarchies: Sequence[Hierarchy] = (PATH, DATE),
) -> list[LocalRelease]:
    """Releases for several pairs; pairs with the same k share one k phase."""
    prepared = prepare(records, identifiers, qis, sensitive)
    start = begin_recoding(prepared, qis, hierarchies, sensitive, mode)
    k_states = {}
    out = []
    for k, l in pairs:
        if k not in k_states:
            k_states[k] = run_phase(start, Phase(k, None, max_level))
        st = run_phase(k_states[k], Phase(k, l, max_level))
        result = finish_recoding(st)
        out.append(LocalRelease(k, l, prepared, result, k_states[k].state))
    return out


def local_release(
    records: DataFrame,
    k: int,
    l: int,
    identifiers: Sequence[str] = IDENTIFIERS,
    qis: Sequence[str] = QUASI_IDENTIFIERS,
    sensitive: str = SENSITIVE,
    mode: str = CURRENT,
    max_level: int = 4,
    hierarchies: Sequence[Hierarchy] = (PATH, DATE),
) -> LocalRelease:
    """One local release: mask, enforce k, then enforce k and l on that result."""
    return local_releases(records, [(k, l)], identifiers, qis, sensitive, mode, max_level, hierarchies)[0]


def repaired_release(released: DataFrame, k: int, l: int) -> LocalRelease:
    """A release whose rows have changed since, with the classes that now miss ``k`` or ``l`` coarsened further."""
    start = begin_recoding(released, QUASI_IDENTIFIERS, (PATH, DATE), SENSITIVE)
    return LocalRelease(k, l, released, finish_recoding(run_phase(start, Phase(k, l))), start.state)


def release_file(
    spark: SparkSession, path: str, k: int, l: int, identifiers: Sequence[str], qis: Sequence[str], sensitive: str
) -> LocalRelease:
    """The local release of a ``;``-separated file with a header.

    ``identifiers`` are masked; ``qis`` names the place and the birth date, in this
    order, and ``sensitive`` the sensitive column.  All other columns of the file
    are released as they are.
    """
    return local_release(materialize(read_delimited(spark, path)), k, l, identifiers, qis, sensitive)


def k_anonymize(
    records: DataFrame,
    k: int,
    qis: Sequence[str] = QUASI_IDENTIFIERS,
    mode: str = CURRENT,
    max_level: int = 4,
) -> tuple[DataFrame, LocalRecoding]:
    """k-anonymity alone: every row, its final quasi-identifiers and ``class_size``.

    Missing quasi-identifiers are read as ``''``; the sensitive column is
    left as it is.
    """
    filled = fill_missing(records, qis, None)
    st = run_phase(begin_recoding(filled, qis, (PATH, DATE), None, mode), Phase(k, None, max_level))
    result = finish_recoding(st)
    return apply_mapping(filled, result, extra=("class_size",)), result


def l_diversify(
    records: DataFrame,
    k: int,
    l: int,
    qis: Sequence[str] = QUASI_IDENTIFIERS,
    sensitive: str = SENSITIVE,
    mode: str = CURRENT,
    max_level: int = 4,
) -> tuple[DataFrame, LocalRecoding]:
    """One k-and-l phase over the records as they are (filled, not masked)."""
    filled = fill_missing(records, qis, sensitive)
    st = run_phase(begin_recoding(filled, qis, (PATH, DATE), sensitive, mode), Phase(k, l, max_level))
    result = finish_recoding(st)
    return apply_mapping(filled, result, extra=RELEASE_STATS), result


def sweep_summary(releases: Sequence[LocalRelease]) -> DataFrame:
    """One row per release with its audit and quality figures, computed by one job."""
    parts = []
    precisions = []
    for rel in releases:
        tag = [F.lit(rel.k).cast("int").alias("k"), F.lit(rel.l).cast("int").alias("l")]
        stats = rel.classes.agg(
            F.coalesce(F.sum("class_size"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("classes"),
            F.coalesce(F.bool_and(F.col("class_size") >= rel.k), F.lit(True)).alias("satisfies_k"),
            F.coalesce(F.bool_and(F.col("distinct_sensitive") >= rel.l), F.lit(True)).alias("satisfies_l"),
            F.max("class_size").cast("bigint").alias("max_class_size"),
        )
        parts.append(stats.select(*tag, "*"))
        precisions.append(rel.precision_after_k().select(*tag, F.col("precision").alias("precision_after_k")))
    stats = _union(parts)
    mean = F.coalesce(F.try_divide(F.col("rows").cast("double"), F.col("classes").cast("double")), F.lit(0.0))
    return stats.join(_union(precisions), on=["k", "l"], how="inner").select(
        "k",
        "l",
        "rows",
        "classes",
        mean.alias("mean_class_size"),
        F.col("precision_after_k").cast("double"),
        "satisfies_k",
        "satisfies_l",
        "max_class_size",
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sweep_largest_classes(releases: Sequence[LocalRelease], n: int = 15) -> DataFrame:
    """The ``n`` largest classes of every release, tagged with its (k, l)."""
    out = None
    for rel in releases:
        part = C.largest_classes(rel.classes, rel.recoding.qis, n).select(
            F.lit(rel.k).cast("int").alias("k"), F.lit(rel.l).cast("int").alias("l"), "*"
        )
        out = part if out is None else out.unionByName(part)
    return out


def sweep_diversity_histograms(releases: Sequence[LocalRelease]) -> DataFrame:
    """Diversity histogram of every release, tagged with its (k, l)."""
    out = None
    for rel in releases:
        part = M.diversity_histogram(rel.classes, rel.l).select(
            F.lit(rel.k).cast("int").alias("k"), F.lit(rel.l).cast("int").alias("l"), "bin", "classes"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _tagged_union(parts: Sequence[tuple[LocalRelease, DataFrame]]) -> DataFrame | None:
    out = None
    for rel, df in parts:
        tagged = df.withColumns({"k": F.lit(rel.k).cast("int"), "l": F.lit(rel.l).cast("int")})
        out = tagged if out is None else out.unionByName(tagged)
    return out


def released_together(records: DataFrame, releases: Sequence[LocalRelease]) -> DataFrame:
    """Rows of several releases of the same records, tagged with ``k`` and ``l``, from one join.

    The mappings of the k phases are joined on the original tuple, and the far
    fewer classes that each k-and-l phase starts from are joined to them, which
    gives one row per tuple holding every release's values.  The records then meet that table once,
    so they are shuffled once for all
    releases rather than once per release.  That is stored, and each release
    picks its values from it.  The result equals the union of each release's
    ``rows`` with its ``k`` and ``l`` appended.
    """
    prepared = prepare(records)
    qis = list(releases[0].recoding.qis)
    orig = [f"o{i}" for i in range(len(qis))]
    combined = None
    phases = {id(rel.recoding.last_phase.before): rel.recoding.last_phase.before for rel in releases}
    for i, phase in enumerate(phases.values()):
        after_k = phase.mapping.select(*orig, *[F.col(key).alias(f"_p{i}_{key}") for key in phase.keys])
        combined = after_k if combined is None else merge_join(combined, after_k, orig)
    for i, rel in enumerate(releases):
        values = F.struct(
            *[F.col(f"q{j}").alias(q) for j, q in enumerate(qis)],
            *RELEASE_STATS,
        )
        phase = rel.recoding.last_phase.before
        prefix = f"_p{list(phases).index(id(phase))}_"
        step = rel.recoding.last_step.select(*[F.col(f"from_{key}").alias(prefix + key) for key in phase.keys], values.alias(f"_r{i}"))
        combined = merge_join(combined, step, [prefix + key for key in phase.keys])
    names = [f"_r{i}" for i in range(len(releases))]
    combined = combined.select(*[F.col(o).alias(q) for o, q in zip(orig, qis)], *names)
    joined = materialize(merge_join(prepared, combined, qis).drop(*qis))
    parts = []
    for name, rel in zip(names, releases):
        columns = [F.col(f"{name}.{c}").alias(c) if c in qis else F.col(c) for c in prepared.columns]
        parts.append((rel, joined.select(*columns, *[F.col(f"{name}.{c}").alias(c) for c in RELEASE_STATS])))
    return _tagged_union(parts)


def linked_releases(releases: Sequence[LocalRelease]) -> DataFrame:
    """The classes that rows share in every one of several releases of the same records.

    One row for each such class: its class in each release (``c0``, ``c1``, ...) and its number of rows, ``size``.
    Rows that share their classes after all k phases stay together, so the original tuples are summed up
    by those first, and only the far fewer sums follow each release to its end.
    """
    phases = {id(rel.recoding.last_phase.before): rel.recoding.last_phase.before for rel in releases}
    orig = [f"o{i}" for i in range(len(releases[0].recoding.qis))]
    tuples = None
    for i, phase in enumerate(phases.values()):
        after_k = phase.mapping_plan().select(*orig, *[F.col(key).alias(f"_p{i}_{key}") for key in phase.keys], *(["_rows"] if i == 0 else []))
        tuples = after_k if tuples is None else merge_join(tuples, after_k, orig)
    linked = materialize(tuples.groupBy(*[c for c in tuples.columns if c.startswith("_p")]).agg(F.sum("_rows").alias("size")))
    for i, rel in enumerate(releases):
        phase = rel.recoding.last_phase.before
        prefix = f"_p{list(phases).index(id(phase))}_"
        values = F.struct(*rel.recoding.work_columns).alias(f"c{i}")
        step = rel.recoding.last_phase.step.select(*[F.col(f"from_{key}").alias(prefix + key) for key in phase.keys], values)
        linked = merge_join(linked, step, [prefix + key for key in phase.keys])
    names = [f"c{i}" for i in range(len(releases))]
    return linked.groupBy(*names).agg(F.sum("size").alias("size"))


def run_local_sweep(records: DataFrame, root: str | None, pairs: Sequence[tuple[int, int]] = LOCAL_PAIRS) -> DataFrame:
    """The full sweep job: every pair's summary; with ``root``, also its files.

    Under ``root`` each passing pair's release and class report, and every
    pair's largest classes and diversity histogram, go to their own
    ``k=K/l=L`` folders, and earlier releases of pairs that fail now are
    emptied.  The releases are compressed text.  Each other kind of output is written by one job for
    all pairs, and the audits of all pairs come from one summary job.
    """
    releases = local_releases(records, pairs)
    summary = sweep_summary(releases)
    if root is None:
        return summary
    summary = summary.cache()
    passing = {(r["k"], r["l"]) for r in summary.where("satisfies_k AND satisfies_l").select("k", "l").collect()}
    ok = [rel for rel in releases if (rel.k, rel.l) in passing]
    if ok:
        write_row_releases(released_together(records, ok), f"{root}/release", [(rel.k, rel.l) for rel in ok])
        write_releases(_tagged_union([(rel, rel.class_report()) for rel in ok]), f"{root}/class_report")
    for rel in releases:
        if (rel.k, rel.l) not in passing:
            rel.withdraw(root)
    top = _tagged_union([(rel, C.largest_classes(rel.classes, rel.recoding.qis)) for rel in releases])
    write_releases(top, f"{root}/largest_classes")
    hist = _tagged_union([(rel, M.diversity_histogram(rel.classes, rel.l).drop("l")) for rel in releases])
    write_releases(hist, f"{root}/diversity_histogram")
    return summary
