"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding ``documents``, ``labels``,
``benchmark`` and ``embeddings`` (``<folder>/<table>.parquet``), works on the whole table and
returns a DataFrame.  Tokenizer files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names, on the driver and on every worker.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quasimask.llm import language_id, token_store, toxicity
from quasimask.llm.exact_dedup import exact_copies
from quasimask.llm.nearest import nearest_neighbours
from quasimask.llm.ngram_join import join_similar
from quasimask.llm.pieces import decode_pieces, encode_pieces
from quasimask.llm.ranked_search import build_text_index, search_texts
from quasimask.llm.secret_scan import BASE_KINDS, scan_secrets
from quasimask.llm.source_mix import mix_sources
from quasimask.llm.token_counts import count_tokens
from quasimask.llm.vector_copies import near_copies
from quasimask.session import output_root

CONTEXT_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A stable fold number of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Learned from the labels outside fold 0 of 5."""
    return toxicity.learn_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), fold(5) != 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from learning."""
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of equal texts it belongs to and the one that stays."""
    return exact_copies(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document, with sources weighted 5, 2, 1."""
    mixed = mix_sources(table(spark, folder, "documents"), (5, 2, 1), 1.5, 2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), keeps_spaces=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out from learning."""
    docs = table(spark, folder, "documents")
    model = language_id.learn_languages(docs.where(fold(4) != 2), F.col("lang"))
    return language_id.predict_languages(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of those found by fixed patterns."""
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda s: s["kind"].isin(*BASE_KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *map(number, BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(secrets).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to a store, read it back, and return each document's place and checksum."""
    path = f"{output_root(spark)}/token-store-{uuid.uuid4().hex[:12]}"
    token_store.write_token_store(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_store.checksums(token_store.read_token_store(spark, path)).withColumnRenamed("id", "doc_id")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return join_similar(table(spark, folder, "documents"), words=5, threshold=0.8)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with a digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2("text", 256).alias("decoded_sha256")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, to see what a corpus gives away of it."""
    index = build_text_index(table(spark, folder, "documents"))
    return search_texts(index, table(spark, folder, "benchmark"), wanted=10)


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings of one label that are nearly the same."""
    return near_copies(table(spark, folder, "embeddings"), least=0.98)
