"""Operators over documents against brute force, on small rows that include odd ones."""

import hashlib
import random
import re

import numpy as np
import pytest

from churnlake.llm import line_frequency, near_dedup, substring_dedup
from churnlake.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, spans string, _id int"


def _rows():
    """Invented word sequences: copies, near copies, shared passages, NULLs, repeats and a very long word."""
    random.seed(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(900)]
    text = lambda n: " ".join(random.choices(words, k=n))
    passage, base = text(30), text(200).split(" ")
    texts = [text(120), passage + "\n" + text(60), text(40) + "\t" + passage + "  " + text(20), None, "", "   \n\n", "one",
             "one two\x1cthree four", "x" * 70_000 + " " + text(20), " ".join(base), " ".join(base), text(5000)]
    for i in range(12):
        changed = list(base)
        changed[i * 9] = "new"
        texts.append(" ".join(changed))
    rows = [(i, t, "host", "a", 1) for i, t in enumerate(texts)]
    return rows + [rows[1], (1, text(50) + " " + passage, None, "b", None), (None, " ".join(base), "host", None, 2)]


def test_a_frequent_word_does_not_fill_a_bucket(spark):
    # Invented texts: every run of 13 words holds the same very long word.
    random.seed(3)
    texts = [" ".join(w for _ in range(30) for w in ["longest" * 6, *(f"w{random.randrange(10**6)}" for _ in range(9))]) for _ in range(40)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:5])], "doc_id long, text string")
    buckets = 32
    frequent = substring_dedup._frequent_classes(rows, buckets)
    assert frequent.sum() == 1
    pieces = substring_dedup._keyed(rows).mapInArrow(substring_dedup._edges(buckets, frequent), substring_dedup._PATHS)
    sizes = [r.n for r in pieces.where("edges IS NOT NULL").selectExpr("bucket", "octet_length(edges) AS size")
             .groupBy("bucket").sum("size").toDF("bucket", "n").collect()]
    assert len(sizes) == buckets and max(sizes) < 2 * sum(sizes) / buckets
    removed = {r.doc_id: r.n_removed for r in substring_dedup.without_repeats(rows).collect()}
    assert {i for i, n in removed.items() if n} == set(range(40, 45)) and removed[44] == 300


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def _key(doc_id):
    return -1 if doc_id is None else doc_id


def test_passages_of_earlier_documents_go(documents):
    rows, first = [(r[0], WORD.findall(r[1] or "")) for r in _rows()], {}
    for doc_id, words in rows:
        if doc_id is not None:
            for i in range(len(words) - 12):
                run = tuple(words[i:i + 13])
                first[run] = min(first.get(run, doc_id), doc_id)
    expected = []
    for doc_id, words in rows:
        gone = {j for i in range(len(words) - 12) if doc_id is not None and first[tuple(words[i:i + 13])] < doc_id
                for j in range(i, i + 13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((_key(doc_id), len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = substring_dedup.without_repeats(documents).collect()
    assert sorted((_key(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(expected)
    cut = substring_dedup.cut_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == len(rows)


def _groups_by_all_pairs(rows):
    """(doc_id, size of the shingle set, smallest doc_id of the group) of each row."""
    rows = [(r[0], WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))) for r in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(_key(rows[i][0]) for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((_key(d), len(s), smallest[g]) for (d, _), s, g in zip(rows, sets, group))


def test_near_duplicates_match_all_pairs(documents):
    expected = _groups_by_all_pairs(_rows())
    got = near_dedup.near_duplicates(documents).collect()
    assert sorted((_key(r.doc_id), r.n_shingles, _key(r.component_id)) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


@pytest.mark.parametrize("block_rows", [3, 512])
def test_texts_far_from_the_centre_of_their_group_are_linked(spark, monkeypatch, block_rows):
    """Each text of a chain is similar to its neighbours only; some rows share a doc_id."""
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)
    random.seed(8)
    rows, words = [], [f"c{i}" for i in range(200)]
    for i in range(40):
        rows.append((i if i % 10 else 5, " ".join(words)))
        for at in random.sample(range(200), 4 if i % 13 else 9):
            words[at] = f"n{i}-{at}"
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = _groups_by_all_pairs(rows)
    assert 1 < len({component for _, _, component in expected}) < 20
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected


def test_shared_shingles():
    sets = [set(range(i, 5000 + 700 * i, i + 1)) for i in range(6)] + [set()]
    owner = np.repeat(np.arange(7), [len(s) for s in sets])
    value = np.array([v for s in sets for v in s], dtype=np.uint64)
    assert near_dedup.shared_counts(owner, value, 7)[~np.eye(7, dtype=bool)].tolist() == [
        len(a & b) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}


def test_line_rules(spark):
    random.seed(6)
    own = lambda n: " ".join(f"v{random.randrange(10**6)}" for _ in range(n))
    notice = "Accept all cookies to go on"
    texts = [own(60) + "\n" + notice for _ in range(30)] + [own(60)] * 40 + ["# a|a\n# a|a\n\n" + own(50), own(10), None, ""]
    texts.append(own(10) + ("\n" + notice.upper()) * 1 + "\n" + own(45))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "'h' AS source", "1 AS row")
    got = {r.doc_id: r for r in line_frequency.line_verdicts(documents).collect()}
    assert [got[0].n_boilerplate, got[0].boilerplate, got[0].kept] == [6, [1], True]
    assert got[35].n_boilerplate == 0 and got[35].kept  # copies count as one document
    assert (got[70].n_symbols, got[70].n_dup_lines, got[70].word_chars) == (4, 1, 8 + sum(map(len, texts[70].split("\n")[3].split())))
    assert [got[i].base_failed for i in (71, 72, 73)] == [True] * 3
    clean = {r.doc_id: r.text for r in line_frequency.keep_good_lines(documents).collect()}
    assert notice not in clean[0] and 71 not in clean and clean[35] == texts[35]


def test_a_rare_line_of_a_large_host_is_boilerplate(spark):
    """One line is in 2 % of the documents, another in as many as may share one."""
    own = lambda i: " ".join(f"u{i}-{j}" for j in range(60))
    rows = [(i, own(i) + "\nAll rights reserved." * (i % 50 == 0) + "\nTo be continued" * (i < 6), "large") for i in range(1000)]
    got = line_frequency.line_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    found = {r.doc_id: r.boilerplate for r in got if r.boilerplate}
    assert len(found) == 19 and found.items() <= {i: [1] for i in range(0, 1000, 50)}.items()  # one keeps it
    assert all(r.kept for r in got)


def test_a_text_with_many_near_copies_does_not_vanish(spark):
    lines = [" ".join(f"l{i}-{j}" for j in range(10)) for i in range(12)]
    rows = [(i, "\n".join([*lines[:i], f"changed in copy {i}", *lines[i + 1:]]), "h") for i in range(12)]
    clean = line_frequency.keep_good_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r.text for r in clean] == [rows[r.doc_id][1] for r in clean] and len(clean) == 1


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_dedup.near_duplicates(nothing).count() == 0
    assert substring_dedup.without_repeats(nothing).count() == 0
    assert line_frequency.line_verdicts(nothing).count() == 0
