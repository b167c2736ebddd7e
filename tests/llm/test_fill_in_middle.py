"""Fill-in-the-middle rewriting against a version that works on one whole text at a time."""

import hashlib
import re

import pytest

from churnlake.llm import fill_in_middle

# Invented texts: empty and NULL, marks in the text, letters with accents, one unit, long runs.
TEXTS = [None, "", "a", "é", "Hello, world! 123", "half a mark <P then > and <", "has <M> in it", "x" * 5000 + " y", "ñandú " * 400,
         "\x00\n\t tabs", "𝄞 clef < S>", *(f"text number {i} with-some words; {'ab 1' * i}" for i in range(60))]
ROWS = [*enumerate(TEXTS), (4, TEXTS[4]), (4, "another text"), (None, "no id"), (None, "no id"), (None, None)]


def _whole(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    a, b = sorted([h1 % (n + 1), h2 % (n + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, len(prefix), len(middle), sha(out), sha(text)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(*row, "x", 1) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, row int").repartition(3)


@pytest.mark.parametrize("piece_units", [3, fill_in_middle.PIECE_UNITS])
def test_digests_match_whole_texts(documents, piece_units):
    got = [tuple(r) for r in fill_in_middle.digests(documents, piece_units=piece_units).collect()]
    expected = [_whole(*row) for row in ROWS]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {"plain", "psm", "spm"} == {r[2] for r in got}


def test_rewritten_texts_restore(documents):
    got = fill_in_middle.rewritten(documents).collect()
    assert sorted((repr(r.doc_id), fill_in_middle.restored(r.text, r.form)) for r in got) \
        == sorted((repr(i), text or "") for i, text in ROWS)


def test_empty_table(spark):
    assert fill_in_middle.digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
