"""A SentencePiece BPE model as merges of bytes, which give the same ids as the library in less time.

Both merge the neighbours that make the best piece first. Where the library starts from
characters, bytes are merged into characters before all else; those and parts of those that are no
pieces turn into byte pieces at the end. No piece may go on past a word into the
next space, so each word is merged on its own.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
NEVER_READ = {"<|endoftext|>": 1 << 30}
"""Without any special token ``tiktoken`` takes longer. This one is never given out: its string in a text is plain text."""


def merges(ranks: dict[bytes, int], split: str) -> tiktoken.Encoding:
    """Splits texts by a pattern and merges the bytes of each part, lowest rank first."""
    return tiktoken.Encoding("merges", pat_str=split, mergeable_ranks=ranks, special_tokens=NEVER_READ)


class PieceMerges:
    def __init__(self, pieces: dict[bytes, tuple[int, float]], of_byte: dict[int, int]):
        """``pieces`` holds id and score, ``of_byte`` the ids of the byte pieces."""
        characters = {c.encode() for p in pieces for c in p.decode()}
        parts = sorted({c[:n] for c in characters for n in range(2, len(c) + 1)})
        longer = sorted((p for p in pieces if len(p.decode()) > 1), key=lambda p: (-pieces[p][1], pieces[p][0]))
        names = [*(bytes([b]) for b in range(256)), *parts, *longer]
        ids = [[pieces[p][0]] if p in pieces else [of_byte[b] for b in p] for p in names]
        self.merges = merges({name: i for i, name in enumerate(names)}, " *[^ ]+| +")
        self.ids, self.size = np.concatenate(ids).astype(np.int32), np.array([*map(len, ids)])
        self.first = np.cumsum(self.size) - self.size

    @classmethod
    def of(cls, model: bytes, library: SentencePieceProcessor) -> PieceMerges | None:
        """None if the model changes texts before it splits them, or has pieces or scores that merges of bytes cannot follow."""
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kind, rules, trained = sentencepiece_model_pb2.ModelProto.SentencePiece, spec.normalizer_spec, spec.trainer_spec
        pieces = {p.piece.replace(SPACE, " ").encode(): (i, p.score) for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        of_byte = {int(p.piece[3:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        scores = Counter(score for p, (_, score) in pieces.items() if len(p.decode()) > 1 and p.strip(b" "))
        if (trained.model_type != trained.BPE or trained.treat_whitespace_as_suffix or len(of_byte) < 256
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces)
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in spec.pieces)
                or any(b" " in p.lstrip(b" ") for p in pieces) or max(scores.values(), default=1) > 1):
            return None
        found = cls(pieces, of_byte)
        # Whole words that are pieces are not merged step by step, and pieces of spaces may share a score: compare all of them.
        longest = max(map(len, pieces), default=1)
        texts = [*(p[1:].decode() for p in pieces if p[:1] == b" " and len(p) > 1), *(" " * n for n in range(1, 4 * longest))]
        same = all(found.encode(" " + t).tolist() == ids for t, ids in zip(texts, library.encode(texts, num_threads=1)))
        return found if same else None

    def encode(self, spaced: str) -> np.ndarray:
        """The ids of a text, given with the space that the model puts before it. It may not hold ``SPACE``."""
        found = self.merges.encode_to_numpy(spaced, disallowed_special=())
        size, first = self.size[found], self.first[found]
        if len(found) == size.sum():
            return self.ids[first]
        return self.ids[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]
