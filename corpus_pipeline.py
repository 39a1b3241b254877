"""From raw documents to token ids for training.

Toxic documents go first, then exact copies, then all but one of each group of
near copies.  What is left is repeated or thinned until every source meets its
share, and encoded.  Each stage is written as Parquet and read again by the next,
so a lost executor costs no more than the stage that is running.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)``, where
``sf_dir`` holds the tables that models are learned from, and returns a
DataFrame: the columns of ``documents``, and token ids from the last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quasimask.llm import jobs
from quasimask.llm.exact_dedup import drop_copies
from quasimask.llm.ngram_join import keep_one_of_similar
from quasimask.llm.pieces import encode_pieces
from quasimask.llm.source_mix import repeat_to_mix
from quasimask.llm.toxicity import keep_clean
from quasimask.session import output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return keep_clean(docs, jobs.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share most of their five-word runs."""
    return keep_one_of_similar(docs, words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_to_mix(docs, weights=(5, 2, 1), share=1.5, most_copies=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; what each returns is kept under the output folder."""
    root = f"{output_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
