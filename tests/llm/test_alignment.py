"""Token alignment against both tokenizers' own libraries and a walk over all token pairs."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from geoweave.llm import alignment

BYTE, PIECE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(tokens):
    at, out = 0, []
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def test_alignment_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 60)
    rng = random.Random(3)
    letters = "ab eo n th \n  é ß 漢 🙂 <|endoftext|> </s> == 12.5 'll \t ing".split(" ") + [" ", "\r\n"]
    texts = [None, "", " ", "a", "▁x", "  two  spaces ", "=" * 300, "<0x41>", "same text here", "same text here"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id long, text string, links string").repartition(3)

    byte = Tokenizer.from_file(BYTE)
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=PIECE)
    table = alignment.byte_letters()
    want, held = {}, collections.Counter()
    for i, text in enumerate(texts):
        a = byte.encode(" " + text, add_special_tokens=False).ids if text else []
        b = piece.encode(text) if text else []
        a_bytes = [bytes(table[ord(c)] for c in byte.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(piece.id_to_piece(t)[3:5], 16)]) if piece.is_byte(t)
                   else piece.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            want[i] = None
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        pairs = [(x, y) for x, (i0, i1) in zip(a, a_spans) for y, (j0, j1) in zip(b, b_spans) if max(i0, j0) < min(i1, j1)]
        common = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [([x for x, (s, e) in zip(a, a_spans) if low <= s and e <= high],
                   [y for y, (s, e) in zip(b, b_spans) if low <= s and e <= high]) for low, high in zip([0, *common], common)]
        want[i] = a, b, groups, pairs
        held.update(set(pairs))
    top = collections.defaultdict(int)
    for (x, _), n in held.items():
        top[x] = max(top[x], n)

    out = alignment.align_tokens(docs, BYTE, PIECE)
    assert out.columns[:2] == ["id", "links"]
    for r in out.collect():
        if want[r.id] is None:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, groups, pairs = want[r.id]
        spelt = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.links) == (len(a), len(b), len(groups), len(pairs), "own")
        assert (r.n_best, r.count_sum) == (sum(held[p] == top[p[0]] for p in pairs), sum(held[p] for p in pairs))
        assert r.groups_sha256 == hashlib.sha256(spelt.encode()).hexdigest()
    for r in alignment.token_groups(docs, BYTE, PIECE).collect():
        assert [(g.a, g.b) for g in r.groups] == (want[r.id][2] if want[r.id] else [])
    assert sum(w is None for w in want.values()) >= 3
    assert alignment.align_tokens(docs.limit(0), BYTE, PIECE).count() == 0


def test_known_words_are_not_encoded_again(monkeypatch):
    aligner, asked = alignment.Aligner(BYTE, PIECE), []
    groups = aligner.groups
    monkeypatch.setattr(aligner, "groups", lambda parts: asked.extend(parts) or groups(parts))
    first = alignment.align_block(aligner, ["one two two\none", "two one"], 0)
    again = alignment.align_block(aligner, ["two one", "two  three"], 1)
    assert sorted(asked) == ["\none", "  three", " one", " two"]
    assert first["groups_sha256"][1] == again["groups_sha256"][0]


def test_parts_have_the_tokens_of_the_whole_text():
    aligner, rng = alignment.Aligner(BYTE, PIECE), random.Random(5)
    letters = ["a", "B", "7", "é", "漢", "-", "'s", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "\u3000"]
    for _ in range(3000):
        text = " " + "".join(rng.choice(letters) for _ in range(rng.randint(1, 12)))
        parts = alignment.PART.findall(text)
        whole, cut = aligner.groups([text]), aligner.groups(parts)
        assert "".join(parts) == text
        assert (whole.a.tolist(), whole.b.tolist()) == (cut.a.tolist(), cut.b.tolist()), repr(text)
