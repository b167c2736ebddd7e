"""Ranked search against a version that scores every query and document by itself."""

import math
import random
import re
from collections import Counter

import pytest

from churnlake.llm import lexical_search
from churnlake.llm.lexical_search import mine_shared_sets

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _one_by_one(documents, queries, top):
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    total = sum(1 for _, c in counts if c)
    occurrences = sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    texts = {}
    for item_id, text in queries:
        if item_id is not None:
            texts.setdefault(item_id, set()).update(_terms(text))
    out = []
    for item_id, terms in texts.items():
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * total // max(occurrences, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, missing, doc_id) in enumerate(sorted(scored)[:top], 1):
            out.append((item_id, rank, None if missing else doc_id, -score))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    """Invented words; copies, NULLs, accents, a term in every text and one that none has."""
    random.seed(3)
    words = [f"{'Ä' if i % 9 == 0 else 'w'}{i}" for i in range(300)] + ["THE"]
    text = lambda n: " ".join(random.choices(words, weights=[1 / (i + 1) for i in range(301)], k=n)) + " the."
    documents = [(i, text(random.randrange(5, 80))) for i in range(400)]
    documents += [documents[7], (500, documents[7][1]), (501, None), (502, ""), (503, "... --"), (None, documents[8][1]), (504, text(20_000))]
    queries = [(i, text(25)) for i in range(30)] + [(3, text(4)), (31, documents[7][1]), (32, None), (33, "absent"), (None, text(9))]
    return documents, queries


@pytest.mark.parametrize("per_block", [7, 2000])
def test_ranking_matches_one_by_one(spark, tables, per_block):
    documents, queries = tables
    got = lexical_search.search(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, query int").repartition(5),
        spark.createDataFrame(queries, "item_id int, text string"), top=20, queries_per_block=per_block)
    assert sorted(map(tuple, got.collect()), key=repr) == _one_by_one(documents, queries, 20)


def test_shared_sets_cover_each_query_and_save_sums(tables):
    queries = [sorted({hash(t) % 5000 for t in _terms(text)}) for _, text in tables[1]]
    sets = mine_shared_sets(queries, 5000)
    members = [[t] for t in range(5000)]
    for left, right in sets.levels:
        members += [members[a] + members[b] for a, b in zip(left, right)]
    assert [sorted(t for s in q for t in members[s]) for q in sets.queries] == queries
    assert sets.additions < 0.8 * sum(max(len(q) - 1, 0) for q in queries)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, item_id int")
    query = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert lexical_search.search(nothing, query).count() == 0
    assert lexical_search.search(query.withColumnRenamed("item_id", "doc_id"), nothing).count() == 0
