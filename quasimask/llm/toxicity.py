"""Toxicity of texts, scored after undoing the disguises of words.

A disguised word is treated as a clean word sent through a noisy channel that
swaps letters for look-alikes, repeats them or spaces them out.  Every written
character offers the letters it may stand for, and every separator either
vanishes or ends a word; a Viterbi search finds the most likely words under a
character model of the corpus and the costs of the channel.  Scoring then sees
the restored words.  The search runs only where a telling word can come out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quasimask.llm.batches import slices

# Letters that a digit or sign can stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SWAP_COST = 1.0
DROP_COST = 1.5
EDGES = "".join(map(chr, (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127))))
SHORT_PIECE = 2
CACHE_WORDS = 200_000
COUNTED_WORDS = 200_000


@dataclass
class ToxicityModel:
    """What texts are judged by.

    ``letters``: log probability of a letter after two others; ``unseen``: of any
    other.  ``evidence``: by how much a word raises the log odds of a toxic
    text; ``without``: the log odds of a text that holds none of these words.
    """

    letters: dict[str, float]
    unseen: float
    evidence: dict[str, float]
    without: float


def restore_words(written: str, letters: dict[str, float], unseen: float) -> list[str]:
    """The likeliest words behind ``written`` (lower case).

    The search keeps the best path for each pair of last letters.  A written
    letter stands for itself; a digit or sign for each of its look-alikes or for
    nothing; a letter that repeats the one before it for nothing, at no cost
    from the third on.  A space or any other sign ends a word or stands for
    nothing; a sign that looks like a letter can end a word too.
    """
    paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    last, run, apart = "", 0, False
    for sign in written:
        if sign.isalnum() or sign in LOOK_ALIKES:
            run = run + 1 if sign == last else 1
            last = sign
        if sign in LOOK_ALIKES:
            choices = [(c, SWAP_COST) for c in LOOK_ALIKES[sign]] + [("", DROP_COST * 3)]
            if not sign.isdigit():
                choices.append((" ", DROP_COST))
            apart = False
        elif sign.isalpha():
            choices = [(sign, 0.0)]
            if run > 1:
                choices.append(("", 0.0 if run > 2 else DROP_COST))
            apart = False
        else:
            choices = [("", 0.0 if apart else DROP_COST), (" ", 0.0)]
            apart = True
        following: dict[str, tuple[float, tuple | None]] = {}
        for state, (cost, trail) in paths.items():
            for letter, channel in choices:
                after, new, longer = cost + channel, state, trail
                if letter == " ":
                    if state != "^^":
                        after, new, longer = after - letters.get(state + "$", unseen), "^^", (" ", trail)
                elif letter:
                    after, new, longer = after - letters.get(state + letter, unseen), (state + letter)[-2:], (letter, trail)
                if new not in following or after < following[new][0]:
                    following[new] = (after, longer)
        paths = following
    ends = ((cost - (letters.get(state + "$", unseen) if state != "^^" else 0.0), trail) for state, (cost, trail) in paths.items())
    trail = min(ends, key=lambda end: end[0])[1]
    text = []
    while trail:
        letter, trail = trail
        text.append(letter)
    return "".join(reversed(text)).split()


def _plain_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, where toxic texts hold each word, and how many clean texts do."""
    for batch in batches:
        places: set[tuple[str, str]] = set()
        clean: Counter = Counter()
        texts = [0, 0]
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            written = [w.strip(EDGES) for w in text.lower().split()]
            words = {w for w in set(written) if w.isalpha()}
            texts[toxic] += 1
            if toxic:
                around = ["", *written, ""]
                first = dict(zip(reversed(written), range(len(written), 0, -1)))
                places.update((w, f"{around[first[w] - 1]} {around[first[w] + 1]}") for w in words)
            else:
                clean.update(words)
        held, near = map(list, zip(*places)) if places else ([], [])
        words = list(clean)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(["word"] * (len(held) + len(words)) + ["texts"] * 2, pa.string()),
                pa.array(held + words + ["clean", "toxic"], pa.string()),
                pa.array(near + [None] * (len(words) + 2), pa.string()),
                pa.array([0] * len(held) + [clean[w] for w in words] + texts, pa.int64()),
            ],
            names=["kind", "key", "place", "n"],
        )


def learn_letters(docs: DataFrame, words: Iterable[str], text_column: str = "text") -> dict[str, float]:
    """Log probability of a letter after two others, from the words of all texts.

    Holds every run of three that a search ending in one of ``words`` can meet: those made of their letters, of
    look-alikes and of word edges.  Counts are summed up within each task first.
    """
    known = frozenset("^$").union(*words, *LOOK_ALIKES.values())

    def runs(held: Counter) -> pa.RecordBatch:
        counts: Counter = Counter()
        for written, n in held.items():
            word = written.strip(EDGES)
            if word.isalpha():
                edged = f"^^{word}$"
                for i in range(len(edged) - 2):
                    counts[edged[i : i + 3]] += n
        pairs: Counter = Counter()
        for run, n in counts.items():
            pairs[run[:2]] += n
        kept = {run: n for run, n in (*counts.items(), *pairs.items()) if known.issuperset(run)}
        return pa.RecordBatch.from_arrays([pa.array([*kept], pa.string()), pa.array([*kept.values()], pa.int64())], names=["run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                held.update(set(text.lower().split()))
                if len(held) > COUNTED_WORDS:
                    yield runs(held)
                    held.clear()
        yield runs(held)

    texts = docs.select(text_column).where(F.col(text_column).isNotNull())
    counts = texts.mapInArrow(count, "run string, n long").groupBy("run").agg(F.sum("n").alias("n"))
    seen = {r["run"]: r["n"] for r in counts.collect()}
    return {run: math.log(n / (seen[run[:2]] + 1)) for run, n in seen.items() if len(run) == 3}


def _sure_share(hits: int, misses: int, z: float = 1.96) -> float:
    """Lower end of the Wilson interval of hits / (hits + misses)."""
    n = hits + misses
    p = hits / n
    return (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    most_documents: int = 30_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from the labelled rows for whose id ``usable`` (a condition on the id column) holds.

    About ``most_documents`` labelled ids are chosen by a hash of the id; that
    bounds the side of the join that every task gets.  A word is kept if texts
    with it are toxic more often than not even at the low end of its confidence
    interval.  Toxic texts count once for each pair of words around it, so that
    copies of one toxic text do not make all its words look toxic.
    No such word is left out, so the sample alone bounds what the driver gets.  How
    letters follow each other is learned from all of ``docs``.
    """
    known = labels.select(F.col(id_column), F.col(label_column).cast("int").alias("label"))
    known = known.where(F.col(id_column).isNotNull() & F.col("label").isin(0, 1) & usable)
    share = min(1.0, most_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_column, F.lit("toxic")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (
        docs.select(F.col(id_column), F.col(text_column).alias("body"))
        .where(F.col("body").isNotNull())
        .join(F.broadcast(chosen), id_column)
        .select("body", "label")
    )
    counts = rows.mapInArrow(_plain_counts, "kind string, key string, place string, n long")
    counts = counts.groupBy("kind", "key", "place").agg(F.sum("n").alias("n"))
    counts = counts.groupBy("kind", "key").agg(F.count("place").alias("toxic"), F.sum("n").alias("n"))
    telling = (F.col("kind") == "word") & (F.col("toxic") >= 5) & (F.col("toxic") > F.col("n"))
    kept = counts.where(telling | (F.col("kind") == "texts")).collect()
    texts = {"clean": 0, "toxic": 0} | {r["key"]: r["n"] for r in kept if r["kind"] == "texts"}
    evidence, without = {}, math.log((texts["toxic"] + 0.5) / (texts["clean"] + 0.5))
    for row in kept:
        if row["kind"] == "word" and _sure_share(row["toxic"], row["n"]) >= 0.5:
            in_toxic, in_clean = (row["toxic"] + 0.5) / (texts["toxic"] + 1), (row["n"] + 0.5) / (texts["clean"] + 1)
            evidence[row["key"]] = math.log(in_toxic / in_clean)
            without -= in_toxic - in_clean
    return ToxicityModel(learn_letters(docs, evidence, text_column), -12.0, evidence, without)


class Reading(dict):
    """What has been read up to a place in a text; by the next written piece, what has been read after it.

    ``begun``: beginnings of telling words that later pieces may complete;
    ``alone``: a telling word may stand in the last piece; ``joined``: one may
    end there that began in an earlier piece.
    """

    def __init__(self, telling: TellingWords, begun: frozenset[str], alone: bool, joined: bool):
        super().__init__()
        self.telling, self.begun, self.alone, self.joined = telling, begun, alone, joined

    def __missing__(self, piece: str) -> Reading:
        begun, alone = self.telling.follow({""}, piece)
        joined = False
        if self.begun:
            continued, joined = self.telling.follow(self.begun, piece)
            begun = begun | continued
        self[piece] = after = self.telling.reading(begun, alone, joined)
        self.telling.size += 1
        return after


class TellingWords(dict):
    """The words of the model's evidence behind a written piece."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.beginnings = {word[:n] for word in model.evidence for n in range(1, len(word))}
        self.readings: dict[tuple[frozenset[str], bool, bool], Reading] = {}
        self.size = 0
        self.start = self.reading(frozenset(), False, False)

    def reading(self, begun: frozenset[str], alone: bool, joined: bool) -> Reading:
        key = (begun, alone, joined)
        if key not in self.readings:
            self.readings[key] = Reading(self, *key)
        return self.readings[key]

    def follow(self, begun: set[str] | frozenset[str], piece: str) -> tuple[frozenset[str], bool]:
        """What ``begun`` may have become after ``piece``, and whether a telling word may end in it.

        Allows all that the search allows, at any cost.  If ``begun`` holds the empty word, words may also begin after
        a sign.
        """
        evidence, beginnings = self.model.evidence, self.beginnings
        anew, ended = "" in begun, False
        for sign in piece:
            if sign.isalpha():
                if begun:
                    longer = {b + sign for b in begun}
                    begun = {b for b in longer if b in beginnings or b in evidence} | {b for b in begun if b[-1:] == sign}
                elif not anew:
                    break
                continue
            ended = ended or any(b in evidence for b in begun)
            longer = {b + letter for b in begun for letter in LOOK_ALIKES.get(sign, "")}
            begun = begun | {b for b in longer if b in beginnings or b in evidence}
            if anew and not sign.isdigit():
                begun = begun | {""}
        return frozenset(b for b in begun if b in beginnings), ended or any(b in evidence for b in begun)

    def restored(self, written: str) -> set[str]:
        return {word for word in restore_words(written, self.model.letters, self.model.unseen) if word in self.model.evidence}

    def __missing__(self, written: str) -> set[str]:
        word = written.strip(EDGES)
        found = {word} if word in self.model.evidence else self.restored(word) or self.restored(written)
        self[written] = found
        self.size += 1
        return found

    def behind(self, text: str) -> set[str]:
        """The distinct telling words behind a text, written in one piece or in several.

        A word in several pieces is looked for together with the short pieces around it, which may belong to it or
        show that it is part of another word.
        """
        pieces = text.lower().split()
        found: set[str] = set()
        stretches: list[tuple[int, int]] = []
        reading, since = self.start, 0
        for at, piece in enumerate(pieces):
            reading = reading[piece]
            if reading.alone:
                found |= self[piece]
            if reading.joined and (not stretches or at >= stretches[-1][1]):
                start, end, before = since, at + 1, stretches[-1][1] if stretches else 0
                while start > before and len(pieces[start - 1]) <= SHORT_PIECE:
                    start -= 1
                while end < len(pieces) and len(pieces[end]) <= SHORT_PIECE:
                    end += 1
                if stretches and start < before:
                    start = min(start, stretches.pop()[0])
                stretches.append((start, end))
            if not reading.begun:
                since = at + 1
        for start, end in stretches:
            found |= self.restored(" ".join(pieces[start:end]))
        return found


def text_score(text: str, telling: TellingWords) -> float:
    """Probability that a text is toxic, from the distinct words of the evidence behind what is written."""
    odds = telling.model.without + sum(telling.model.evidence[word] for word in sorted(telling.behind(text)))
    return 1.0 / (1.0 + math.exp(-max(-700.0, min(700.0, odds))))


def score_batches(model, text_place: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[float]]]:
    """Each batch with the scores of its texts."""
    telling = TellingWords(model)
    for batch in slices(batches):
        if telling.size > CACHE_WORDS:
            telling = TellingWords(model)
        yield batch, [text_score(text or "", telling) for text in batch.column(text_place).to_pylist()]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1) of every row, from its whole text.

    Null and empty texts score like a text without any telling word.  Repeated rows score alike; other columns are
    ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_batches(shared.value, 1, batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    Null and empty texts score like a text without any telling word; repeated
    rows stay or go together; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in score_batches(shared.value, place, batches):
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
