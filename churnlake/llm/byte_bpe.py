"""Byte-level BPE encoding in linear time by backtracking over longest matches.

Bytes are read as Latin-1 characters, so one automaton pass finds the longest
token at every position of a piece. A sequence of tokens is what the merges would
give exactly when every two neighbours are compatible: merging their joint bytes
would leave the border between them. So tokens are laid from left to right,
longest first, a token gives way to its next shorter prefix when it does not fit
its left neighbour, and dead ends are marked and left backwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.vocabularies import PATTERN, load_ranks
from churnlake.llm.words import small_batches

MEMORY = 500_000


class ByteEncoder:
    """Encodes bytes by the merges that a table of token ranks implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.prefix: dict[int, int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.automaton = ahocorasick.Automaton()
        for rank in sorted(self.token):
            token = self.token[rank]
            if len(token) > 1 and not self._split(rank, token):
                continue  # no merges lead here: it only stands for a whole piece
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        for rank in self.halves:
            token = self.token[rank]
            self.prefix[rank] = next(r for n in range(len(token) - 1, 0, -1)
                                     if (r := ranks.get(token[:n])) is not None and (n == 1 or r in self.halves))
        self.automaton.make_automaton()
        self.fits.clear()
        self.split = regex.compile(PATTERN).findall

    def _split(self, rank: int, token: bytes) -> bool:
        """Find the two tokens whose merge gives ``token``."""
        for n in range(1, len(token)):
            left, right = self.ranks.get(token[:n]), self.ranks.get(token[n:])
            if left is None or right is None or max(left if n > 1 else -1, right if n < len(token) - 1 else -1) > rank:
                continue
            if all(r in self.halves or len(self.token[r]) == 1 for r in (left, right)) and self._border(left, right):
                self.merged[left, right] = rank
                self.halves[rank] = left, right
                return True
        return False

    def _border(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens leaves the border between them.

        Goes back through the merges that made them, latest first: at each moment
        the tokens at the border must not form a pair that merges earlier.
        """
        before = 1 << 32
        while True:
            merge = self.merged.get((left, right))
            if merge is not None and merge < before:
                return False
            a, b = (r if r in self.halves else -1 for r in (left, right))
            if a < 0 and b < 0:
                return True
            # Of equal merges the left one happens first, so the right token is undone first.
            if a > b:
                before, left = a, self.halves[left][1]
            else:
                before, right = b + 1, self.halves[right][0]

    def _compatible(self, left: int, right: int) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= 2 * MEMORY:
                self.fits.clear()
            known = self.fits[left, right] = self._border(left, right)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of a text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        letters = piece.decode("latin-1")
        fits, greedy = self.fits, [match[1] for _, match in self.automaton.iter_long(letters)]
        if all([fits[pair] if pair in fits else self._compatible(*pair) for pair in zip(greedy, greedy[1:])]):
            return greedy
        longest = [(0, 0)] * len(piece)
        for end, match in self.automaton.iter(letters):  # of matches with one start, the longest comes last
            longest[end + 1 - match[0]] = match
        out: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, token = 0, longest[0][1]
        while at < len(piece):
            end = at + len(self.token[token])
            if not dead[end] and (not out or self._compatible(out[-1], token)):
                out.append(token)
                at = end
                token = longest[at][1] if at < len(piece) else -1
            elif token in self.prefix:
                token = self.prefix[token]
            else:
                dead[at] = 1
                token = out.pop()
                at -= len(self.token[token])
        return out

    def _encode_pieces(self, text: str) -> list[int]:
        return [i for piece in self.split(text) for i in self.encode_piece(piece.encode())]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, each match of the split pattern encoded by itself.

        The pattern always breaks before a space that a visible character
        follows, so what stands between such spaces is encoded once and
        remembered. A text with other spaces is split by the pattern as a whole.
        """
        known = self.known
        first, *rest = text.split(" ")
        out = self._encode_pieces(first)
        for part in rest:
            ids = known.get(part)
            if ids is None:
                if not part or part[0].isspace():
                    return self._encode_pieces(text)
                ids = self._encode_pieces(" " + part)
                if len(known) >= MEMORY:
                    known.clear()
                if len(part) < 64:
                    known[part] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@lru_cache(maxsize=1)
def load_encoder(path: str) -> ByteEncoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return ByteEncoder(load_ranks(path))


def encode_documents(documents: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every text of ``documents`` (doc_id, text) with the vocabulary file at that path.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the decoded bytes) and, with ``with_ids``,
    ``ids``. A NULL text counts as empty; rows come back one for one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        written_id = {rank: str(rank) for rank in encoder.token}
        for batch in small_batches(batches):
            counts, id_hashes, decoded, kept = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids = encoder.encode(text or "")
                counts.append(len(ids))
                id_hashes.append(hashlib.sha256(",".join(map(written_id.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                kept.append(ids if with_ids else None)
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_hashes), pa.array(decoded)]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
