"""Token counts, token files and pieces against the libraries that own the vocabularies."""

import os
import random
import tempfile
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quasimask.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from quasimask.llm.token_counts import count_tokens
from quasimask.llm.token_store import checksums, pack, read_token_store, token_at, tokens_at, unpack, write_token_store

PARTS = [
    "the", "ing", " ", "  ", "\n", "\t", "é", "漢字", "𐍈", "ß", "'s", "12", "...", " ", "​", "\x1c", "<|endoftext|>",
    "<s>", "<0x0A>", "aaaa", "!", "İ", "ﬁ", "Ünder", "-", "don't", "x" * 40, "\r\n",
]


def made_up_texts():
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(15))) for _ in range(400)]
    return [None, "", " ", "a" * 30_000, "some words " * 60_000, *texts]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts(corpus):
    texts, path = made_up_texts(), tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    want = {
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)
    }
    docs = corpus([(i, t, "en", "s") for i, t in enumerate(texts)])
    assert {tuple(r) for r in count_tokens(docs, path, keeps_spaces=False).collect()} == want
    assert count_tokens(docs.limit(0), path, keeps_spaces=False).count() == 0


def test_token_store_round_trip(spark, corpus):
    texts, path = made_up_texts(), tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    folder = tempfile.mkdtemp(prefix="quasimask-tokens-") + "/store"
    write_token_store(corpus([(i, t, "en", "s") for i, t in enumerate(texts)]), folder, path, end_id=0)
    store = read_token_store(spark, folder)
    starts = np.cumsum([0, *map(len, ids)])
    want = {(i, int(starts[i]), len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)}
    assert {tuple(r) for r in checksums(store).collect()} == want
    places = [(i, p) for i in (0, 3, 7, 50) for p in (0, len(ids[i]) // 2, len(ids[i]) - 1, len(ids[i]))]
    found = tokens_at(store, spark.createDataFrame(places, "id long, position long")).collect()
    assert {(r.id, r.position): r.token for r in found} == {
        (i, p): ids[i][p] if p < len(ids[i]) else None for i, p in places
    }


def test_single_ids_of_every_size():
    ids = np.random.default_rng(1).integers(0, 2**32, 3_000, dtype=np.uint32) >> np.random.default_rng(2).integers(0, 32, 3_000, dtype=np.uint32)
    levels = pack(ids)
    assert (unpack(levels) == ids).all()
    assert [token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_pieces_are_those_of_the_library_and_decode(corpus):
    path = tokenizer_file("piece_bpe_32k.model")
    texts, library = made_up_texts(), SentencePieceProcessor(model_file=path)
    docs = corpus([(i, t, "en", "s") for i, t in enumerate(texts)])
    decoded = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, path), path).collect()}
    for i, text in enumerate(texts):
        assert decoded[i].piece_ids == library.encode(text or "") and decoded[i].text == (text or "")


def test_window_keeps_long_runs_of_letters_right():
    path = tokenizer_file("piece_bpe_32k.model")
    text = "".join(random.Random(9).choices("abcdefghilmnorstu", k=3_000))
    assert PieceCodec(path).encode(text).tolist() == SentencePieceProcessor(model_file=path).encode(text)
