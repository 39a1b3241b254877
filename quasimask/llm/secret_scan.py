"""Secrets in texts, told apart from published examples by who else holds them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.session import materialize

ASSIGN = re.compile(
    r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
VALUES_SQL = "array<struct<kind:string,start:int,end:int,digest:binary>>"
VALUE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())])


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of every candidate in order; offsets are code points, ends exclusive.

    ``assign``: a value of 6 characters or more given to a name such as
    ``password``.  ``access``: cloud access key ids of 20 characters or more.
    ``hex``: 24 hexadecimal digits or more.  ``random``: 24 characters or more
    with lower case, upper case and digits that none of the others covers.
    """
    found = []
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                found.append((m.start(), 0, m.end(), m[1]))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    for m in RANDOM.finditer(text):
        value = m[0]
        if re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value):
            if not any(start < m.end() and m.start() < end for start, _, end, _ in found):
                found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def scan_secrets(
    docs: DataFrame,
    most_owners: int = 2,
    most_repositories: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "doc_id",
    owner_column: str = "source",
) -> DataFrame:
    """Candidate secrets of every row with the number of repositories and owners that hold each value.

    Candidates are found text by text.  The SHA-256 digests of their values are
    then counted over the whole corpus by distinct repositories and owners.  A
    value that more than ``most_owners`` owners or ``most_repositories``
    repositories hold is a copied example; anything rarer belongs to its owner
    and looks live.  Candidates of kind
    ``random`` have no telling context, so only the live-looking ones are kept.

    Returns one row per row: the id and ``secrets``, an array in text order of
    ``start``, ``kind``, ``end``, ``repositories``, ``owners`` and ``live``; empty
    where nothing was found.  Null texts count as empty; a null owner or
    repository adds nothing to the counts; repeated rows are scanned each, but
    count once.  Other columns are ignored; an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [
                    {"kind": KINDS[kind], "start": start, "end": end, "digest": hashlib.sha256(value.encode()).digest()}
                    for start, kind, end, value in find_candidates(text)
                ]
                for text in batch.column(3).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.list_(VALUE))], names=["id", "repository", "owner", "found"]
            )

    columns = [
        F.col(id_column).alias("id"),
        F.col(repository_column).alias("repository"),
        F.col(owner_column).alias("owner"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ]
    rows = docs.select(*columns)
    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "repository", "owner")]
    schema = "id {}, repository {}, owner {}, found {}".format(*kinds, VALUES_SQL)
    scanned = materialize(rows.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()))
    single = scanned.select("row", "repository", "owner", F.explode("found").alias("one")).select(
        "row", "repository", "owner", "one.*"
    )
    spread = single.groupBy("digest").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    judged = (
        single.join(spread, "digest")
        .withColumn("live", live)
        .where(F.col("live") | (F.col("kind") != "random"))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", number.alias("order"), "kind", "end", "repositories", "owners", "live"))).alias("secrets")
        )
    )
    return scanned.join(judged, "row", "left").select(
        F.col("id").alias(id_column), F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets")
    )
