"""Fill-in-the-middle rewriting of texts, assembled by a secondary sort.

A text is cut into units, at two of them it falls into prefix, middle and suffix,
and these are written in another order with a mark before each. No task puts a
rewritten text together in memory: pieces of at most ``PIECE_UNITS`` units, keyed
by document and place in the output, are shuffled once and sorted inside their
partition, and digests are fed piece by piece. Restoring sorts the same pieces
again, by the place that the marks in the output give them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.words import Texts, small_batches

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle"), "plain": ()}
PLAIN_FROM = 90
SPM_BELOW = 20
PIECE_UNITS = 1 << 16
_MARK = re.compile(b"(<[PSM]>)")
_RANK = {b"<P>": 0, b"<M>": 1, b"<S>": 2}
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_ROW = "key long, row long, "


def unit_starts(texts: Texts) -> np.ndarray:
    """Byte at which each unit starts: a run of ASCII letters, or any other code point."""
    letter = _LETTER[texts.data]
    new = ~letter & ((texts.data & 0xC0) != 0x80)
    new[1:] |= letter[1:] & ~letter[:-1]
    first = texts.at[:-1][texts.at[:-1] < texts.at[1:]]
    new[first] = True
    return np.flatnonzero(new)


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that the seed and the doc_id determine."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def _pieces(seed: int, piece_units: int):
    """Cut texts into pieces, keyed by their place in the output; a document's figures lead at place -1."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = Texts(batch.column("text"))
            starts = unit_starts(texts)
            first = np.searchsorted(starts, texts.at)
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            data = texts.data.tobytes()
            owner, place, content, about = [], [], [], []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                units = np.append(starts[first[i]:first[i + 1]], texts.at[i + 1])
                n = len(units) - 1
                h1, h2, h3, h4 = _draws(doc_id, seed)
                text = data[texts.at[i]:texts.at[i + 1]]
                if not text or any(mark in text for mark in MARKS.values()) or h3 % 100 >= PLAIN_FROM:
                    form, parts, size = "plain", [(b"", 0, n)], {}
                else:
                    form = "spm" if h4 % 100 < SPM_BELOW else "psm"
                    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
                    bounds = {"prefix": (0, a), "middle": (a, b), "suffix": (b, n)}
                    parts = [(MARKS[name], *bounds[name]) for name in ORDERS[form]]
                    size = {name: int(chars[units[high]] - chars[units[low]]) for name, (low, high) in bounds.items()}
                owner.append(i)
                place.append(-1)
                content.append(None)
                about.append({"doc_id": doc_id, "n": n, "form": form, "prefix_chars": size.get("prefix"),
                              "middle_chars": size.get("middle")})
                for mark, low, high in parts:
                    for at in range(low, max(high, low + 1), piece_units):
                        owner.append(i)
                        place.append(len(owner))
                        content.append((mark if at == low else b"") + data[units[at]:units[min(at + piece_units, high)]])
                        about.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owner)), batch.column("row").take(pa.array(owner)),
                 pa.array(place, pa.int64()), pa.array(content, pa.binary()), pa.array(about, _about_type())],
                ["key", "row", "place", "content", "about"])
    return cut


def _about_type() -> pa.DataType:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.struct([(name, kinds[kind]) for name, kind in (field.split() for field in _ABOUT.split(", "))])


def output_pieces(documents: DataFrame, seed: int = 1, piece_units: int = PIECE_UNITS) -> DataFrame:
    """The rewritten texts of ``documents`` (doc_id, text) as pieces in output order.

    Returns ``key`` and ``row`` (which tell input rows apart), ``place``,
    ``content`` (UTF-8) and ``about``, the document's figures, on a first row
    without content. A row's pieces lie in one partition, sorted by place.

    * A NULL text counts as empty. An empty text, one that holds a mark, and about
      a tenth of all others stay as they are (form ``plain``).
    * Rows are cut by seed and doc_id alone; repeated rows come back as often as they
      came in, and rows with a NULL doc_id are all cut at the same share of units.
    * Other columns are ignored; an empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).select(
        F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(_pieces(seed, piece_units), f"{_ROW}place long, content binary, about struct<{_ABOUT}>") \
        .repartition("key").sortWithinPartitions("key", "row", "place")


def _columns(batch: pa.RecordBatch, *names: str):
    return zip(*(batch.column(name).to_pylist() for name in names))


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output, and give its pieces the place that they had before, as its marks tell."""
    digest, rank, about, key = hashlib.sha256(), 0, None, None
    for batch in batches:
        out = []
        for new_key, row, place, content, new_about in _columns(batch, "key", "row", "place", "content", "about"):
            if new_about is not None:
                if about is not None:
                    out.append((*key, 3, 0, None, about | {"output_sha256": digest.hexdigest()}))
                digest, rank, about, key = hashlib.sha256(), 0, new_about, (new_key, row)
                continue
            digest.update(content)
            for part in [content] if about["form"] == "plain" else _MARK.split(content):
                if about["form"] != "plain" and part in _RANK:
                    rank = _RANK[part]
                elif part:
                    out.append((new_key, row, rank, place, part, None))
        yield _restoring(out)
    if about is not None:
        yield _restoring([(*key, 3, 0, None, about | {"output_sha256": digest.hexdigest()})])


def _restoring(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(),
             pa.struct([*_about_type(), pa.field("output_sha256", pa.string())])]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["key", "row", "rank", "place", "content", "about"])


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in batches:
        out = []
        for content, about in _columns(batch, "content", "about"):
            if about is None:
                digest.update(content)
            else:
                out.append(about | {"restored_sha256": digest.hexdigest()})
                digest = hashlib.sha256()
        yield pa.RecordBatch.from_struct_array(pa.array(out, pa.struct(
            [*_about_type(), pa.field("output_sha256", pa.string()), pa.field("restored_sha256", pa.string())])))


def digests(documents: DataFrame, seed: int = 1, piece_units: int = PIECE_UNITS) -> DataFrame:
    """What became of each row of ``documents``, and proof that it can be undone.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points; NULL if plain), ``output_sha256`` and
    ``restored_sha256``, the digest of the text rebuilt from the output. Odd rows
    count as in ``output_pieces``.
    """
    placed = output_pieces(documents, seed, piece_units).mapInArrow(
        _digest_output, f"{_ROW}rank long, place long, content binary, about struct<{_ABOUT}, output_sha256 string>")
    return placed.sortWithinPartitions("key", "row", "rank", "place").mapInArrow(
        _digest_restored, f"{_ABOUT}, output_sha256 string, restored_sha256 string")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    about, parts = None, []
    for batch in batches:
        out = []
        for content, new_about in _columns(batch, "content", "about"):
            if new_about is None:
                parts.append(content)
                continue
            if about is not None:
                out.append((about["doc_id"], about["form"], b"".join(parts).decode()))
            about, parts = new_about, []
        yield _texts(out)
    if about is not None:
        yield _texts([(about["doc_id"], about["form"], b"".join(parts).decode())])


def _texts(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                      ["doc_id", "form", "text"])


def rewritten(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The rewritten texts themselves: ``doc_id``, ``form``, ``text``; odd rows count as in ``output_pieces``."""
    return output_pieces(documents, seed).mapInArrow(_joined, "doc_id long, form string, text string")


def restored(text: str, form: str) -> str:
    """The original of one rewritten text."""
    if form == "plain":
        return text
    parts = re.split("<[PSM]>", text)[1:]
    found = dict(zip(ORDERS[form], parts))
    return found["prefix"] + found["middle"] + found["suffix"]
