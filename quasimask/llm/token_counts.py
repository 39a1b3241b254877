"""Token counts of whole texts, without keeping any ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.llm.word_cache import balanced, length_encoder

BATCH_CHARACTERS = 500_000


def count_tokens(
    docs: DataFrame, tokenizer: str, keeps_spaces: bool, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Texts are encoded in Arrow batches that return lengths only.  Inside a
    batch, texts are regrouped to about the same number of characters, and a
    text longer than that is cut between words, where no token can reach
    across; so memory stays bounded by the group, not by the number of rows.

    A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows and null
    ids are returned as they come, other columns are ignored, and an empty
    table gives an empty result.  ``tokenizer`` is the path of a ``tokenizers``
    file on every worker; no begin, end or padding tokens are added.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = length_encoder(tokenizer, keeps_spaces)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [0] * len(texts)
            for group in balanced(texts, BATCH_CHARACTERS):
                for (row, _), values in zip(group, encoder.values([part for _, part in group])):
                    counts[row] += sum(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
