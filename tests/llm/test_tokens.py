"""Token ids and counts are held against the vocabulary's own library; all texts are made up."""

import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from geoweave.llm.encoding import Encoder, decoded, encoded
from geoweave.llm.pieces import piece_model
from geoweave.llm.token_counts import PrefixCounter, count_tokens

ODD = ["", " ", "  two  spaces ", "line\nbreaks\n\n", "the▁mark", "\x00", "日本語 😀", "<s> </s> <unk>", "a" * 3000, "###" * 50]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choice(" ab\n\té中😀the ing  ==/-.1#") for _ in range(rng.randint(0, 40))) for _ in range(500)]


def test_ids_equal_the_library_and_decode_back(library, texts):
    encoder = Encoder(piece_model())
    ids = encoder.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert [encoder.decode(x) for x in ids] == [t.replace("▁", " ") for t in texts]


def test_encoding_new_words_needs_little_memory():
    rng = random.Random(2)
    encoder = Encoder(piece_model())
    text = " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(7)) for _ in range(12_000))
    encoder.encode([text[:1000]])
    tracemalloc.start()
    encoder.encode([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 19e6


def test_counts_at_every_prefix_equal_the_library(library, texts):
    counter = PrefixCounter(piece_model())
    for text in [t for t in texts if len(t) < 60]:
        assert counter.prefixes(text).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


def test_columns_keep_all_rows(spark, library):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *ODD])], "id int, text string, n_tokens string")
    got = {r.id: r for r in count_tokens(rows, piece_model(), 5).collect()}
    back = {r.id: r.back for r in rows.select("id", decoded(encoded("text", piece_model()), piece_model()).alias("back")).collect()}
    assert len(got) == len(ODD) + 1 and got[0].n_tokens == 0 and back[0] == ""
    for i, text in enumerate(ODD, 1):
        assert got[i].n_tokens == len(library.encode(text)) and back[i] == text.replace("▁", " ")
        assert len(library.encode(text[:got[i].fit_chars])) <= 5
    assert count_tokens(rows.limit(0), piece_model(), 5).count() == 0
