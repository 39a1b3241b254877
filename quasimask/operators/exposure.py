"""What plain columns and plain counts give away before anything is coarsened.

``identifying_sets`` tells which combinations of columns single people out.
``protected_counts`` makes a table of counts with totals that can be published:
small counts are hidden, and so is what would reveal them by subtraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.session import materialize

# Rows that one task counts, each once for every set of columns.
TASK_ROWS = 1_000_000
# A value with more than one in so many rows is common: its rows go to many tasks.
COMMON_SHARE = 1_000
# More people than this do not count as singled out.
MOST_PERSONS = 16


def with_person(rows: DataFrame, people: DataFrame, key: str = "case_id", name: str = "person") -> DataFrame:
    """``rows`` with the person behind each, as text; a row whose ``key`` is not in ``people`` is a person of its own."""
    known = people.select(F.col(key), F.concat(F.lit("person "), "person_id").alias(name))
    own = F.concat(F.lit("case "), F.coalesce(F.col(key).cast("string"), F.lit("")))
    return rows.join(known, key, "left").withColumn(name, F.coalesce(name, own)).select(*rows.columns, name)


def identifying_sets(rows: DataFrame, columns: Sequence[str], person: str = "person", least_persons: int = 4) -> DataFrame:
    """For every non-empty set of ``columns``, its classes and the rows in classes of fewer than ``least_persons`` people.

    Null equals null, text is compared exactly, and people are counted exactly.  Sets are counted
    together if their first column is the same.  Rows that agree in it go to the same task, so all
    these sets need one shuffle of the rows; those with a common value are dealt out by person too.

    Columns: ``columns`` (names joined by commas), ``column_count``, ``classes``, ``rows_at_risk`` and
    ``share_at_risk``; without rows, all sets are there with zeros.
    """
    if not 1 <= least_persons <= MOST_PERSONS:
        raise ValueError(f"least_persons must be 1 to {MOST_PERSONS}, got {least_persons}")
    keys = [f"c{i}" for i in range(len(columns))]
    # The last column has the lowest bit.
    bits = {key: 1 << i for i, key in enumerate(reversed(keys))}
    everything = 2 ** len(keys) - 1
    named = rows.select(*[F.col(c).alias(key) for c, key in zip(columns, keys)], F.col(person).alias("person"))
    named = materialize(named)
    total = named.count()
    counted = None
    for i, first in enumerate(keys):
        own = named.select(*keys[i:], "person")
        common = own.groupBy(F.col(first).alias("value")).agg(F.count("*").alias("n")).where(F.col("n") * COMMON_SHARE > total)
        # Fewer than COMMON_SHARE rows, however large the table.
        marked = own.join(F.broadcast(common.select("value", F.lit(True).alias("common"))), F.col(first).eqNullSafe(F.col("value")), "left")
        tasks = 1 + total * 2 ** (len(keys) - 1 - i) // TASK_ROWS
        for part, by in ((marked.where("common is null"), [first]), (marked.where("common"), [first, "person"])):
            classes = _classes_of_sets(part.select(*own.columns).repartition(tasks, *by), keys[i:], bits)
            few = F.col("persons") < least_persons
            totals = classes.groupBy("members").agg(
                F.count("*").alias("classes"), F.sum("n").alias("rows"), F.sum(F.when(few, F.col("n")).otherwise(0)).alias("rows_at_risk")
            )
            counted = totals if counted is None else counted.unionByName(totals)
    counted = counted.groupBy("members").agg(*[F.sum(name).alias(name) for name in ("classes", "rows", "rows_at_risk")])
    sets = rows.sparkSession.range(1, everything + 1).select(F.col("id").cast("int").alias("members"))
    full = sets.join(counted, "members", "left").fillna(0, ["classes", "rows_at_risk"])
    member = {c: F.col("members").bitwiseAND(bits[key]) != 0 for c, key in zip(columns, keys)}
    return full.select(
        F.concat_ws(",", *[F.when(found, F.lit(c)) for c, found in member.items()]).alias("columns"),
        F.bit_count("members").alias("column_count"),
        "classes",
        "rows_at_risk",
        F.coalesce(F.try_divide(F.col("rows_at_risk").cast("double"), F.col("rows").cast("double")), F.lit(0.0)).alias("share_at_risk"),
    )


def _classes_of_sets(rows: DataFrame, keys: Sequence[str], bits: dict[str, int]) -> DataFrame:
    """Rows ``n`` and ``persons`` of every class, for all sets of ``keys`` that hold the first one."""
    first, *others = keys
    sets = F.explode(F.sequence(F.lit(bits[first]), F.lit(2 * bits[first] - 1)))
    each = rows.withColumn("members", sets)
    kept = [F.when(F.col("members").bitwiseAND(bits[key]) != 0, F.col(key)).alias(key) for key in others]
    of_person = each.select("members", first, *kept, "person").groupBy("members", *keys, "person").agg(F.count("*").alias("n"))
    return of_person.groupBy("members", *keys).agg(F.sum("n").alias("n"), F.count("*").alias("persons"))


def protected_counts(
    rows: DataFrame, line: str, column: str, person: str = "person", least_persons: int = 4, count: str = "cases"
) -> DataFrame:
    """Rows per ``line`` and ``column`` with totals, where no small count shows or can be worked out.

    Counts of fewer than ``least_persons`` people are hidden (null), empty cells and totals too.  One
    hidden cell alone in its line or column would follow from the total, so the smallest count
    beside it is hidden as well: in all lines at once, then in all columns, until nothing changes.  Ties
    go to the first column or line, totals last.

    One row per cell of the grid; ``line`` or ``column`` is null for totals.  Rows where either is null
    are left out.  A line is kept as one row, so ``column`` should have few values, such as months.
    """
    known = rows.where(F.col(line).isNotNull() & F.col(column).isNotNull())
    cube = known.select(F.col(line).alias("line"), F.col(column).alias("column"), F.col(person).alias("person")).cube("line", "column")
    counts = materialize(cube.agg(F.count("*").alias("n"), F.count_distinct("person").alias("persons")))
    columns = F.array(*[F.lit(r["column"]) for r in counts.where("column is not null").select("column").distinct().sort("column").collect()], F.lit(None))
    width, height = counts.agg(F.count_distinct("column") + 1, F.count_distinct("line") + 1).first()

    # Cells that show, those to hide first in front.
    cell = F.when(F.col("persons") >= least_persons, F.struct("n", F.col("column").isNull().alias("total"), "column"))
    lines = counts.groupBy("line").agg(F.sort_array(F.collect_list(cell)).alias("shown"))
    while True:
        one_hidden = F.size("shown") == width - 1
        lines = materialize(lines.withColumn("shown", F.when(one_hidden, F.slice("shown", 2, width)).otherwise(F.col("shown"))))
        cells = lines.select("line", F.explode("shown").alias("cell")).select("line", "cell.*")
        least = cells.groupBy("total", "column").agg(
            F.count("*").alias("showing"), F.min(F.struct("n", F.col("line").isNull().alias("last"), "line")).alias("least")
        )
        # At most one cell for each column.
        hide = least.where(F.col("showing") == height - 1).groupBy(F.col("least.line").alias("at")).agg(
            F.collect_list(F.struct("least.n", "total", "column")).alias("hide")
        )
        hide = materialize(hide)
        if hide.isEmpty():
            break
        found = lines.join(F.broadcast(hide), F.col("line").eqNullSafe(F.col("at")), "left")
        lines = found.select("line", F.when(F.col("hide").isNull(), F.col("shown")).otherwise(F.array_except("shown", "hide")).alias("shown"))
    grid = lines.withColumn("column", F.explode(columns))
    here = F.filter("shown", lambda cell: cell["column"].eqNullSafe(F.col("column")))
    return grid.select(F.col("line").alias(line), F.col("column").alias(column), F.get(here, F.lit(0))["n"].alias(count))
