"""Taking people out of a published release without recoding everyone else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.operators.local_recoding import apply_mapping, then_recoded
from quasimask.plans.local import LocalRelease, local_release, prepare, repaired_release
from quasimask.session import materialize


def cases_to_erase(people: DataFrame) -> DataFrame:
    """Keys of all cases of everyone who asked for deletion through any of them."""
    asked = people.where("erasure_requested_at is not null and person_id is not null").select("person_id").distinct()
    return people.join(asked, "person_id", "left_semi").select("case_id").distinct()


def without_people(records: DataFrame, people: DataFrame, k: int, l: int) -> tuple[LocalRelease, DataFrame]:
    """The local release of ``records`` without the people to erase, and the records without them.

    The rest is coarsened from its released values on, and only in classes that
    the erased rows leave too small or too uniform.  Both recodings depend on the
    original values alone, so the remaining records are joined to their outcome once.
    """
    remaining = materialize(records.join(cases_to_erase(people), "case_id", "left_anti").select(*records.columns))
    published = local_release(records, k, l).recoding
    prepared = prepare(remaining)
    repaired = repaired_release(apply_mapping(prepared, published, extra=()), k, l)
    repaired.prepared = prepared
    repaired.recoding.mapping = then_recoded(published, repaired.recoding)
    return repaired, remaining
