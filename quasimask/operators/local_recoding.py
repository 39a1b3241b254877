"""Local recoding: coarsen only the rows whose equivalence class is at risk.

A *phase* enforces k-anonymity (every class has at least ``k`` rows) and,
optionally, l-diversity (every class has at least ``l`` distinct sensitive
values).  It runs rounds at levels 0, 1, 2, ...: in each round every row of
a violating class moves both quasi-identifiers to that round's hierarchy
level, and rows of passing classes stay.  Two recoding modes exist:

``current``
    each round coarsens the row's *current* values.  A round-0 pass
    normalises a path to three parts, so a violating ``city/state`` value
    gains a trailing ``/``, and the level after month/year is ``*``.
``original``
    each row keeps a level that never falls back; a violating row goes to
    ``max(level, round)`` computed from its *original* values, so the full
    ladder (city, state, year) is used.

How it runs on Spark
--------------------
The records are read once and reduced to a **class-state table**: one row
per class (per class and level in ``original`` mode) with its row count
``_n`` and the set ``_set`` of its distinct sensitive values.  It is built
and rebuilt with pre-aggregating ``groupBy``: each map task sends one
partial count and one de-duplicated set per class, so a class holding a
third of all records costs one small row per task, never a task holding
its records.  The table is bounded by the quasi-identifier domain, not by
the number of records.  A round is one projection (flag and recode) and
one such aggregate, i.e. one shuffle in both modes.

Rows of one class that share a level always move together, so a record's
outcome depends only on its original quasi-identifier tuple.  Each phase has
a **step** table with one row per class it starts from.  That table tells
which classes violate in the first round; it follows later rounds by a left
join with the classes that each round settled: those that took in recoded rows
and pass now, which are far fewer than those still violating.  A
**mapping** from original tuples joins the steps of all phases; those that
share a phase share its mapping.  Each phase is written once to
the checkpoint folder (state and settled classes in one job), so later work
starts from files.  The records are joined to the final mapping once, at the end.

All these tables grow with the quasi-identifier domain, and their files are
many times smaller than their rows in memory.  Joins with them are therefore
merge joins (:func:`quasimask.session.merge_join`), never broadcasts that the
size of the files would suggest.

Why so few rounds
-----------------
Within one phase a passing class only gains rows, so it keeps passing, and
a row that violates in round ``r + 1`` also violated in round ``r``.  In
``current`` mode a value recoded at levels 0, 1 and 2 in turn is ``*`` for
both hierarchies, so rounds after level 2 change nothing; in ``original``
mode the same holds after level 3.  The unrolled plan therefore stops
there, which gives the same rows as running every level up to
``max_level``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quasimask.functions import hierarchies as H
from quasimask.session import materialize, merge_join

CURRENT = "current"
ORIGINAL = "original"
RAW_LEVEL = -1


@dataclass(frozen=True)
class Hierarchy:
    """A generalisation hierarchy for one quasi-identifier column."""

    at: Callable[[Column, int], Column]
    from_level: Callable[[Column, Column, int], Column]
    top: int = 3


PATH = Hierarchy(H.path_at, H.path_from_level)
DATE = Hierarchy(H.date_at, H.date_from_level)


@dataclass(frozen=True)
class Phase:
    """One enforcement phase: ``k`` rows per class and, if given, ``l`` distinct sensitive values."""

    k: int
    l: int | None = None
    max_level: int = 4

    def levels(self, mode: str, top: int) -> list[int]:
        last = top - 1 if mode == CURRENT else top
        return list(range(0, min(self.max_level, last) + 1))


@dataclass
class LocalRecoding:
    """Outcome of local recoding.

    ``state``: final class-state table (``q0, q1, ...``, optional ``_lvl`` and
    ``_s``, and ``_n``).  ``classes``: one row per final class with
    ``class_size`` and, when a sensitive column was tracked,
    ``distinct_sensitive``.  ``mapping``: one row per original tuple
    (``o0, o1, ...``) with its final tuple (``q0, q1, ...``), ``_rows`` and the
    class statistics, stored when it is first used.  ``phase_states`` holds the state after each phase.
    """

    qis: tuple[str, ...]
    sensitive: str | None
    state: DataFrame
    classes: DataFrame
    last_phase: RecodingState
    phase_states: list[DataFrame] = field(default_factory=list)

    @cached_property
    def mapping(self) -> DataFrame:
        if self.last_phase.before is None:  # nothing was recoded
            return materialize(merge_join(self.last_phase.mapping_plan(), self.classes, self.work_columns).drop("_lvl"))
        return materialize(self.last_phase.mapping_plan(self.last_step).drop("_lvl"))

    @property
    def last_step(self) -> DataFrame:
        """One row per class that the last phase started from (``from_...``), with its final class."""
        return merge_join(self.last_phase.step, self.classes, self.work_columns)

    @property
    def work_columns(self) -> list[str]:
        return [f"q{i}" for i in range(len(self.qis))]


def _work(n: int) -> list[str]:
    return [f"q{i}" for i in range(n)]


def _orig(n: int) -> list[str]:
    return [f"o{i}" for i in range(n)]


def _class_stats(state: DataFrame, track: bool) -> DataFrame:
    """Add ``_size`` and, when tracked, ``_div`` for the class of each state row."""
    if "_size" in state.columns:  # from _regroup_levels
        return state
    out = state.withColumn("_size", F.col("_n"))
    return out.withColumn("_div", F.size("_set")) if track else out


def _regroup(state: DataFrame, keys: Sequence[str], track: bool) -> DataFrame:
    """Merge state rows that now share a key: add counts, union sensitive sets, and keep whether any was recoded (``_moved``)."""
    moved = [F.bool_or("_moved").alias("_moved")] if "_moved" in state.columns else []
    if not track:
        return state.groupBy(*keys).agg(F.sum("_n").alias("_n"), *moved)
    # Spread each set over rows so the union is a plain collect_set, which
    # de-duplicates on the map side; the count rides on the first element.
    spread = state.select(*keys, "_n", *(["_moved"] if moved else []), F.posexplode_outer("_set").alias("_pos", "_v"))
    return spread.groupBy(*keys).agg(
        F.sum(F.when(F.col("_pos") == 0, F.col("_n")).otherwise(F.lit(0))).alias("_n"),
        F.collect_set("_v").alias("_set"),
        *moved,
    )


def _regroup_levels(state: DataFrame, work: Sequence[str], top: int, track: bool) -> DataFrame:
    """:func:`_regroup` for state rows with a level ``_lvl``, which also measures their whole classes.

    A class can hold rows of several levels.  They are summed side by side in one row per class,
    so that ``_size`` and ``_div`` need no shuffle of their own.  ``_moved`` is that of the class.
    """
    rows = state.select(*work, "_lvl", "_moved", "_n", *([F.posexplode_outer("_set").alias("_pos", "_v")] if track else []))
    n = F.when(F.col("_pos") == 0, F.col("_n")).otherwise(F.lit(0)) if track else F.col("_n")
    levels = range(RAW_LEVEL, top + 1)
    sums = [F.sum(F.when(F.col("_lvl") == level, n)).alias(f"_n{i}") for i, level in enumerate(levels)]
    values = [F.collect_set(F.struct("_lvl", "_v")).alias("_values")] if track else []
    classes = rows.groupBy(*work).agg(*sums, *values, F.bool_or("_moved").alias("_moved"))

    def at(i: int, level: int) -> Column:
        held = F.transform(F.filter("_values", lambda x: x["_lvl"] == level), lambda x: x["_v"]) if track else None
        return F.struct(F.lit(level).alias("_lvl"), F.col(f"_n{i}").alias("_n"), *([held.alias("_set")] if track else []))

    size = F.aggregate(F.array(*[f"_n{i}" for i in range(len(levels))]), F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    diversity = [F.size(F.array_distinct(F.col("_values._v"))).alias("_div")] if track else []
    present = F.filter(F.array(*[at(i, level) for i, level in enumerate(levels)]), lambda x: x["_n"].isNotNull())
    return classes.select(*work, "_moved", size.alias("_size"), *diversity, F.inline(present))


def _recoded(work, hierarchies, level: int, mode: str, hit: Column) -> dict[str, Column]:
    out = {}
    for name, h in zip(work, hierarchies):
        if mode == CURRENT:
            new = h.at(F.col(name), level)
        else:
            new = h.from_level(F.col(name), F.col("_lvl"), level)
        out[name] = F.when(hit, new).otherwise(F.col(name))
    if mode == ORIGINAL:
        out["_lvl"] = F.when(hit, F.greatest(F.col("_lvl"), F.lit(level))).otherwise(F.col("_lvl"))
    return out


@dataclass
class RecodingState:
    """Class-state table between phases of local recoding, and how the last phase got there.

    ``step`` has one row per class of the phase ``before``: its keys there
    (``from_...``), its row count ``_rows`` and its keys now.
    """

    qis: tuple[str, ...]
    hierarchies: tuple[Hierarchy, ...]
    sensitive: str | None
    mode: str
    state: DataFrame
    before: RecodingState | None = None
    step: DataFrame | None = None
    phase_states: list[DataFrame] = field(default_factory=list)
    branches: int = 0

    @cached_property
    def mapping(self) -> DataFrame:
        """One row per original tuple with its keys after this phase; stored if several later phases start from it."""
        return materialize(self.mapping_plan()) if self.branches > 1 else self.mapping_plan()

    def mapping_plan(self, step: DataFrame | None = None) -> DataFrame:
        """The mapping; columns that ``step``, this phase's step table, has been given are kept."""
        work = _work(len(self.qis))
        orig = _orig(len(self.qis))
        if self.before is None:
            return self.state.select(*self.keys, F.col("_n").alias("_rows"), *[F.col(w).alias(o) for w, o in zip(work, orig)])
        step = self.step if step is None else step
        names = [name for name in step.columns if not name.startswith("from_")]
        if self.before.before is None:  # this phase starts from the original tuples
            return step.select(*names, *[F.col(f"from_{w}").alias(o) for w, o in zip(work, orig)])
        earlier = self.before.mapping.withColumnsRenamed({key: f"from_{key}" for key in self.keys})
        joined = merge_join(earlier, step.drop("_rows"), [f"from_{key}" for key in self.keys])
        return joined.select(*names, *orig)

    @property
    def keys(self) -> list[str]:
        return _work(len(self.qis)) + (["_lvl"] if self.mode == ORIGINAL else [])

    @property
    def track(self) -> bool:
        return self.sensitive is not None


def begin_recoding(
    rows: DataFrame,
    qis: Sequence[str] = ("location", "birth_date"),
    hierarchies: Sequence[Hierarchy] = (PATH, DATE),
    sensitive: str | None = None,
    mode: str = CURRENT,
) -> RecodingState:
    """Reduce ``rows`` to the class-state table of original tuples.

    ``rows`` must already have non-null quasi-identifiers (see
    :func:`quasimask.operators.transforms.fill_missing`), and a non-null
    ``sensitive`` column when a phase will enforce ``l``.
    """
    if mode not in (CURRENT, ORIGINAL):
        raise ValueError(f"unknown recoding mode {mode!r}")
    if len(qis) != len(hierarchies):
        raise ValueError("one hierarchy per quasi-identifier is needed")
    n = len(qis)
    work = _work(n)
    track = sensitive is not None
    aggs = [F.count(F.lit(1)).alias("_n")]
    if track:
        aggs.append(F.collect_set(F.col(sensitive).cast("string")).alias("_set"))
    state = rows.groupBy(*[F.col(q).cast("string").alias(w) for q, w in zip(qis, work)]).agg(*aggs)
    if mode == ORIGINAL:
        state = state.withColumn("_lvl", F.lit(RAW_LEVEL))
    return RecodingState(tuple(qis), tuple(hierarchies), sensitive, mode, materialize(state))


def _violates(phase: Phase) -> Column:
    """Whether the class of a state row with its :func:`_class_stats` misses ``k`` or ``l``."""
    violates = F.col("_size") < F.lit(phase.k)
    return violates if phase.l is None else violates | (F.col("_div") < F.lit(phase.l))


def run_phase(st: RecodingState, phase: Phase) -> RecodingState:
    """Run every round of one phase; the input state is left unchanged."""
    if phase.l is not None and not st.track:
        raise ValueError("an l-diversity phase needs a sensitive column")
    top = max(h.top for h in st.hierarchies)
    keys = st.keys
    work = _work(len(st.qis))
    state = st.state
    settled_sets = []
    levels = phase.levels(st.mode, top)
    for level in levels:
        s = _class_stats(state, st.track)
        violates = _violates(phase)
        # All columns of the state are read here and in the next round, so that both share one shuffle.
        if level:
            settled = s.where(F.col("_moved") & ~violates)
            settled_sets.append(settled.select(*keys, "_n", *([F.size("_set").alias("_values")] if st.track else [])))
            violates = F.col("_moved") & violates  # classes that took in no recoded rows have passed before
        recoded = s.withColumns({**_recoded(work, st.hierarchies, level, st.mode, violates), "_moved": violates})
        state = _regroup(recoded, keys, st.track) if st.mode == CURRENT else _regroup_levels(recoded, work, top, st.track)
    state = state.drop("_moved")

    # Store the phase's state and the classes that its rounds settled with one job.
    tagged = state.withColumn("_tag", F.lit("state"))
    for i, v in enumerate(settled_sets, 1):
        tagged = tagged.unionByName(v.withColumn("_tag", F.lit(f"round{i}")), allowMissingColumns=True)
    stored = materialize(tagged, partition_by="_tag")
    state = stored.where(F.col("_tag") == "state").select(*state.columns)

    st.branches += 1
    # The classes that the phase starts from tell by themselves whether they violate in the first round.
    step = _class_stats(st.state, st.track).select(
        *keys, F.col("_n").alias("_rows"), *[F.col(key).alias(f"from_{key}") for key in keys], _violates(phase).alias("_hit")
    )
    for i, level in enumerate(levels):
        if i:
            settled = stored.where(F.col("_tag") == f"round{i}").select(*keys, F.lit(True).alias("_settled"))
            joined = merge_join(step, settled, keys, "left")
            step = joined.withColumn("_hit", F.col("_hit") & F.col("_settled").isNull()).drop("_settled")
        step = step.withColumns(_recoded(work, st.hierarchies, level, st.mode, F.col("_hit")))
    step = step.drop("_hit")
    return RecodingState(
        st.qis, st.hierarchies, st.sensitive, st.mode, state, st, step, [*st.phase_states, state]
    )


def finish_recoding(st: RecodingState) -> LocalRecoding:
    """Final class table and the mapping from original tuples to released ones."""
    work = _work(len(st.qis))
    if st.mode == ORIGINAL:
        merged = _regroup(st.state.drop("_lvl"), work, st.track)
    else:
        merged = st.state
    cols = [*work, F.col("_n").cast("bigint").alias("class_size")]
    if st.track:
        cols.append(F.size("_set").cast("bigint").alias("distinct_sensitive"))
    classes = merged.select(*cols)
    return LocalRecoding(st.qis, st.sensitive, st.state, classes, st, list(st.phase_states))


def then_recoded(first: LocalRecoding, second: LocalRecoding) -> DataFrame:
    """The mapping of ``second`` for the original tuples of ``first``, whose released rows it started from.

    ``_rows`` counts the rows of ``first``.  Tuples none of whose rows are left in ``second`` are left out.
    """
    work, orig = _work(len(first.qis)), _orig(len(first.qis))
    earlier = first.mapping.select(*orig, "_rows", *[F.col(w).alias(f"from_{w}") for w in work])
    later = second.mapping.drop("_rows").withColumnsRenamed({o: f"from_{w}" for o, w in zip(orig, work)})
    values = [name for name in later.columns if not name.startswith("from_")]
    return materialize(merge_join(earlier, later, [f"from_{w}" for w in work]).select(*values, "_rows", *orig))


def released_classes(result: LocalRecoding) -> DataFrame:
    """Final classes under the quasi-identifier names."""
    work = result.work_columns
    rest = [c for c in result.classes.columns if c not in work]
    return result.classes.select(*[F.col(w).alias(q) for w, q in zip(work, result.qis)], *rest)


def apply_mapping(rows: DataFrame, result: LocalRecoding, extra: Sequence[str] = ("class_size",)) -> DataFrame:
    """Give every row its released quasi-identifiers and class statistics.

    ``rows`` must carry the same filled quasi-identifiers that built
    ``result``.  Column order is kept; ``extra`` columns are appended.
    """
    qis = result.qis
    n = len(qis)
    work, orig = _work(n), _orig(n)
    m = result.mapping.select(
        *[F.col(o).alias(q) for o, q in zip(orig, qis)],
        *[F.col(w).alias(f"_new_{q}") for w, q in zip(work, qis)],
        *extra,
    )
    joined = merge_join(rows, m, list(qis))
    out = [F.col(f"_new_{c}").alias(c) if c in qis else F.col(c) for c in rows.columns]
    return joined.select(*out, *extra)
