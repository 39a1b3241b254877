"""Language identification from words first and shorter and shorter character n-grams after that."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quasimask.llm.batches import slices

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
UNKNOWN = "und"
CACHE_WORDS = 200_000


@dataclass
class Evidence:
    """What known words or n-grams say about languages.

    ``unseen``: log rate in each language of an entry that it does not have;
    ``entries``: by place of the language, how much more the log rate is where
    it has the entry.
    """

    unseen: np.ndarray
    entries: dict[str, dict[int, float]]


@dataclass
class LanguageModel:
    """Log rates of words and n-grams in each language."""

    languages: list[str]
    words: Evidence
    grams: Evidence


def _evidence(counts: dict[str, dict[int, float]], totals: np.ndarray) -> Evidence:
    """Log rates of every entry seen three times or more, from its frequency in each language."""
    entries = {
        key: {at: math.log(n / 0.1 + 1) for at, n in row.items()} for key, row in counts.items() if sum(row.values()) >= 3
    }
    return Evidence(np.log(0.1 / (totals + 1)), entries)


def learn_languages(
    docs: DataFrame,
    language: Column,
    most_documents: int = 1_500,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Learn from rows with a text and a ``language``.

    Word counts come from about ``most_documents`` rows of each language, chosen
    by a hash of their id.  That bounds what the driver gets, and rare languages
    are learned as well beside large ones as alone.  No word of the sample is left
    out.  N-grams of one to five letters, with word edges marked, are counted from
    those words.  Repeated rows count each; without usable rows no language is known.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), language.alias("language"))
    known = known.where(F.col("text").isNotNull() & F.col("language").isNotNull())
    sizes = known.groupBy("language").agg(F.count("*").alias("size"))
    drawn = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1 << 31)) / F.lit(float(1 << 31))
    sample = known.join(F.broadcast(sizes), "language").where(drawn * F.col("size") < most_documents)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counted = sample.select("language", words.alias("word")).groupBy("language", "word").count()
    rows = counted.collect()
    languages = sorted({r["language"] for r in rows})
    place = {name: i for i, name in enumerate(languages)}
    by_word: dict[str, dict[int, float]] = defaultdict(dict)
    by_gram: dict[str, dict[int, float]] = defaultdict(dict)
    word_totals, gram_totals = np.zeros(len(languages)), np.zeros(len(languages))
    for row in sorted(rows):
        at = place[row["language"]]
        by_word[row["word"]][at] = row["count"]
        word_totals[at] += row["count"]
        seen = math.sqrt(row["count"])
        for size in range(1, LONGEST_GRAM + 1):
            grams = _grams(row["word"], size)
            for gram in grams:
                by_gram[gram][at] = by_gram[gram].get(at, 0.0) + seen
            if size == 1:
                gram_totals[at] += seen * len(grams)
    return LanguageModel(languages, _evidence(by_word, word_totals), _evidence(by_gram, gram_totals))


def _grams(word: str, size: int) -> list[str]:
    edged = f"^{word}$"
    return [edged[start : start + size] for start in range(len(edged) - size + 1)]


def score_word(model: LanguageModel, word: str) -> np.ndarray:
    """Log rates in the languages for one word, from the longest n-grams known if the word is not."""
    source, found = model.words, [model.words.entries[word]] if word in model.words.entries else []
    for size in range(LONGEST_GRAM, 0, -1):
        if found:
            break
        source, found = model.grams, list(filter(None, map(model.grams.entries.get, _grams(word, size))))
    if not found:
        return np.zeros(len(model.languages))
    scores = source.unseen.copy()
    for entry in found:
        for at, more in entry.items():
            scores[at] += more / len(found)
    return scores


class WordScores(dict):
    """Places of words in a growing table of their scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        place = len(self)
        if place == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[place] = score_word(self.model, word)
        self[word] = place
        return place


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text.

    The score is the language's probability under the mean evidence of the
    words, sharpened by the square root of their number.  A text that is null or has no letter gets
    ``und`` and 0, as does every text when nothing was learned.  Ties go to the
    first language in code point order.  Numerals such as "½" are no letters.
    Repeated rows are judged alike; other columns are ignored; an empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scores = WordScores(model)
        for batch in slices(batches):
            found, sure = [], []
            for text in batch.column(1).to_pylist():
                words = LETTERS.findall((text or "").lower())
                if not model.languages or not any(any(map(str.isalpha, word)) for word in words):
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                if len(scores) > CACHE_WORDS:
                    scores = WordScores(model)
                places = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                total = scores.table[places].sum(0) / np.sqrt(len(words))
                shares = np.exp(total - total.max())
                best = int(total.argmax())
                found.append(model.languages[best])
                sure.append(float(shares[best] / shares.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(sure, pa.float64())], names=["id", "lang_pred", "score"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
