"""What a release gives away: linked releases, guessed categories, and how far classes differ from the whole table.

All measures start from small tables: one row for each original tuple, or one for
each class and category.  The released records themselves are only counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quasimask.session import materialize, merge_join

CLASS = ("location", "birth_date")


def linked_classes(mappings: Sequence[tuple[int, int, DataFrame]]) -> DataFrame:
    """How far releases of the same rows, linked row by row, narrow each row's class.

    ``mappings`` holds k, l and a mapping for each release: one row for each
    original tuple (``o0``, ``o1``) with the released one (``q0``, ``q1``) and its
    number of rows, ``_rows``.  A linked class is the rows that agree in every release.
    """
    linked = None
    for number, (_, _, mapping) in enumerate(mappings):
        part = mapping.select("o0", "o1", F.struct("q0", "q1").alias(f"c{number}"), *(["_rows"] if number == 0 else []))
        linked = part if linked is None else merge_join(linked, part, ["o0", "o1"])
    names = [f"c{number}" for number in range(len(mappings))]
    return linkage(linked.groupBy(*names).agg(F.sum("_rows").alias("size")), [(k, l) for k, l, _ in mappings])


def linkage(linked: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """The measures of :func:`linked_classes` from the linked classes themselves.

    ``linked`` has one row for each linked class: its class in the release of each of ``pairs``
    (``c0``, ``c1``, ...) and its number of rows, ``size``.
    """
    names = [f"c{number}" for number in range(len(pairs))]
    classes = materialize(linked)
    # One row for each linked class and release; a release class is the distinct values among them.
    each = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(l).alias("l"), F.col(name).alias("class")) for name, (k, l) in zip(names, pairs)
    ]))
    per_class = classes.select(each.alias("of"), "size").groupBy("of.k", "of.l", "of.class").agg(
        F.count("*").alias("linked"), F.sum("size").alias("rows"), F.min("size").alias("smallest"),
        F.sum(F.when(F.col("size") < F.col("of.k"), F.col("size")).otherwise(0)).alias("below"),
    )
    found = per_class.groupBy("k", "l").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("release_classes"), F.sum("linked").alias("linked_classes"),
        F.sum("below").alias("rows_below_k"), F.min("smallest").alias("smallest_linked_class"),
    )
    asked = classes.sparkSession.createDataFrame(list(pairs), "k int, l int")
    full = asked.join(found, ["k", "l"], "left").fillna(0, ["rows", "release_classes", "linked_classes", "rows_below_k"])
    share = F.coalesce(F.try_divide(F.col("rows_below_k").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return full.select(
        "k", "l", "rows", "release_classes", "linked_classes", "rows_below_k", share.alias("share_below_k"), "smallest_linked_class"
    )


def guessed_by_fold(release: DataFrame, target: str = "race_color", key: str = "case_id", folds: int = 5) -> DataFrame:
    """How often the category of held-out rows is guessed from their class, fold by fold.

    A row's fold is its key modulo ``folds``.  The guess is the commonest category
    among the rows of the class in the other folds, or among all rows of those
    folds if the class has none there; ties go to the smallest text.  The baseline
    always takes the latter.  One table of counts serves every fold: what a fold
    learns from is all counts less its own.
    """
    fold = F.pmod(F.col(key), F.lit(folds)).cast("int")
    counts = release.groupBy(*CLASS, F.col(target).alias("value")).agg(F.count("*").alias("n"), *[F.count_if(fold == i).alias(f"n{i}") for i in range(folds)])
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("fold"), F.col(f"n{i}").alias("test"), (F.col("n") - F.col(f"n{i}")).alias("train")) for i in range(folds)]))
    cells = counts.select(*CLASS, "value", each.alias("c")).select(*CLASS, "value", "c.*")
    first = F.when(F.col("train") > 0, F.struct(-F.col("train"), F.col("value")))
    # A class has at most one row for each category and fold here, however many records it holds.
    best = F.min(first).over(Window.partitionBy(*CLASS, "fold"))
    guessed = cells.withColumn("best", best)
    per_value = guessed.groupBy("fold", "value").agg(
        F.sum("test").alias("test"), F.sum("train").alias("train"),
        F.sum(F.when(F.col("best.value") == F.col("value"), F.col("test")).otherwise(0)).alias("hits"),
        F.sum(F.when(F.col("best").isNull(), F.col("test")).otherwise(0)).alias("unseen"),
    )
    totals = per_value.groupBy("fold").agg(
        F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"), F.sum("hits").alias("hits"),
        F.coalesce(F.min_by("unseen", first), F.lit(0)).alias("unseen_hits"),
        F.coalesce(F.min_by("test", first), F.lit(0)).alias("baseline_correct_rows"),
    )
    correct = F.col("hits") + F.col("unseen_hits")
    return totals.where("test_rows > 0").select(
        "fold", "train_rows", "test_rows", correct.alias("correct_rows"), "baseline_correct_rows",
        (correct / F.col("test_rows")).alias("accuracy"), (F.col("baseline_correct_rows") / F.col("test_rows")).alias("baseline_accuracy"),
    )


def class_disclosure(release: DataFrame, people: DataFrame, target: str = "race_color", key: str = "case_id") -> DataFrame:
    """For each class its people, its commonest category, and how far its categories are from the whole release's.

    ``people`` has one row for each ``key`` with a ``person_id``; a case without one
    counts as a person of its own.  The distance is half the sum of the absolute
    differences between the shares of every category: 0 for a class like the
    whole table, near 1 for one that shares nothing with it (t-closeness).
    """
    counts = release.groupBy(*CLASS, F.col(target).alias("value")).agg(F.count("*").alias("n"))
    counts = materialize(counts)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    overall = counts.groupBy("value").agg(F.sum("n").alias("all_n"))
    shares = counts.groupBy(*CLASS).agg(F.sum("n").alias("class_size")).join(counts, list(CLASS)).join(overall, "value")
    # Categories that a class lacks add their share of the table, which is 1 less the shares of those it has.
    # Whole numbers keep the distance of a class like the table at exactly 0.
    n, size, all_n = (F.col(name).cast("decimal(19,0)") for name in ("n", "class_size", "all_n"))
    apart, missing = F.sum(F.abs(n * total - all_n * size)), F.first(size) * (total - F.sum(all_n))
    classes = shares.groupBy(*CLASS).agg(
        F.first("class_size").alias("class_size"), F.min(F.struct(-F.col("n"), F.col("value"))).alias("top"),
        ((apart + missing).cast("double") / (2.0 * total * F.first("class_size"))).alias("distance"),
    )
    cases = release.groupBy(*CLASS, key).agg(F.count("*").alias("_n"))
    person = F.struct(F.col("person_id").isNull(), F.coalesce("person_id", key))
    persons = (
        cases.join(people.select(key, "person_id"), key, "left").groupBy(*CLASS).agg(F.count_distinct(person).alias("persons"))
    )
    return classes.join(persons, list(CLASS)).select(
        *CLASS, "class_size", "persons", F.col("top.value").alias("top_race_color"),
        (F.abs(F.col("top.col1")) / F.col("class_size")).alias("top_share"), "distance",
    )
