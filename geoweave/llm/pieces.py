"""The rules of a SentencePiece BPE vocabulary, and how a text falls into parts that are encoded alone.

The vocabulary joins, again and again, the two neighbouring pieces whose
joined text ranks best.  Two facts follow, and both encoders of this package
rest on them:

* a text's pieces are known from its prefixes: the encoding of a prefix is
  the encoding of a shorter prefix plus one piece, and that piece may follow
  the one before it exactly if the two, joined and encoded alone, fall into
  the same two pieces again (`Pieces.follows`);
* no piece reaches over a line break, nor has a space behind another
  character, so a text can be cut there first (`Pieces.parts`).
"""

from __future__ import annotations

import os
import re

import sentencepiece

PART = re.compile(r"\n| +[^ \n]*|[^ \n]+")


class Pieces:
    """A vocabulary read from a SentencePiece BPE model file with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i).replace("▁", " ") for i in ids]
        self.byte = {int(self.text[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.id = {self.text[i]: i for i in ids
                   if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.score = {text: model.get_score(i) for text, i in self.id.items()}
        if len(self.byte) != 256 or any("\n" in text or " " in text.lstrip(" ") for text in self.id):
            raise ValueError(f"{path} isn't a vocabulary with byte fallback whose pieces end at spaces and line breaks")
        self.pairs: dict[tuple[str, str], bool] = {}

    def parts(self, text: str) -> list[str]:
        """The parts of `text` that are encoded alone, with the space that encoding puts in front."""
        return PART.findall(" " + text.replace("▁", " ")) if text else []

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by joining the best-ranked neighbours until none can be joined."""
        none, score = -float("inf"), self.score.get
        out = list(text)
        ranks = [score(a + b, none) for a, b in zip(out, out[1:])]
        while ranks and (best := max(ranks)) != none:
            at = ranks.index(best)
            out[at] += out.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = score(out[at - 1] + out[at], none)
            if at < len(ranks):
                ranks[at] = score(out[at] + out[at + 1], none)
        return out

    def follows(self, before: str, piece: str) -> bool:
        """Whether `piece` can come right after `before` (empty: at the start of a part)."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) > 250_000:
                self.pairs.clear()
            known = self.pairs[before, piece] = self.stay_apart(before, piece)
        return known

    def stay_apart(self, before: str, piece: str) -> bool:
        """The answer of `follows`, worked out anew."""
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def ids(self, piece: str) -> list[int]:
        """The ids of one piece; a character without a piece has one id for each byte."""
        known = self.id.get(piece)
        return [known] if known is not None else [self.byte[b] for b in piece.encode("utf-8", "replace")]


def piece_model() -> str:
    """The vocabulary that the corpus jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
