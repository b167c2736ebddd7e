"""Personal data: patterns against plain regular expressions, the field on held-out invented texts."""

import random
import re

import pyarrow as pa
import pytest

from churnlake.llm import personal_data
from churnlake.llm.personal_data import KINDS, Field, field_spans, fit, made_up_texts, nodes_of, pattern_spans
from churnlake.llm.words import Texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _plain(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
                  for m in re.finditer(pattern, text) if _valid(kind, m[0]))


def test_patterns_match_regular_expressions():
    """Random strings of the characters that matter, so that matches touch and overlap."""
    draw = random.Random(4)
    numbers = ["4111111111111111", "+1 (523) 555-1055", "10.0.0.255", "1.2.3.4.5.6.7.8", "a@b.c", "x_y@mail.example.org", "256.1.1.1", "001.2.3.4"]
    for _ in range(20_000):
        text = "".join(draw.choice([*"@@..+-() 0123456789abZ_%é\n", *numbers]) for _ in range(draw.randrange(25)))
        data = text.encode()
        chars = [len(data[:b].decode()) if b == len(data) or data[b] & 0xC0 != 0x80 else -1 for b in range(len(data) + 1)]
        assert [(chars[a], k, chars[b]) for a, k, b in pattern_spans(data)] == _plain(text), text


@pytest.fixture(scope="module")
def field():
    return fit(*made_up_texts())


def _found(field, texts):
    batch = Texts(pa.array(texts))
    data = batch.data.tobytes()
    nodes = nodes_of(batch, [pattern_spans(data[a:b]) for a, b in zip(batch.at, batch.at[1:])])
    out = [set() for _ in texts]
    for i, a, k, b in field_spans(nodes, field.labels(nodes)):
        out[i].add((KINDS[k], len(data[batch.at[i]:a].decode())))
    return out


def _f1(field, texts, labelled):
    truth = {(i, kind, a) for i, spans in enumerate(labelled) for kind, a, _ in spans}
    found = {(i, *span) for i, spans in enumerate(_found(field, texts)) for span in spans}
    return 2 * len(truth & found) / (len(truth) + len(found))


def test_field_on_held_out_texts(field):
    texts, labelled = made_up_texts(600, seed=77)
    alone = Field(field.keys, field.weights, field.neighbour, 0 * field.alike)
    assert _f1(field, texts, labelled) > max(0.85, _f1(alone, texts, labelled) + 0.02)


def test_distant_mentions_get_one_label(field):
    # Invented people and numbers.
    far = " and then it went on with more of the same" * 40
    text = f"We met Mr. Ardenko there{far}. It was Ardenko who called{far} from (523) 555-1055, not +1 (523) 555-1055."
    at = lambda part, nth=0: [m.start() for m in re.finditer(re.escape(part), text)][nth]
    found = _found(field, [text, "It was Ardenko who called"])
    assert {("name", at("Ardenko")), ("name", at("Ardenko", 1)), ("phone", at("(523)"))} <= found[0]
    assert not found[1]


def test_documents(spark, field):
    texts = ["write to é.b@mail.example.com or +1 (523) 555-1055", None, "", "x" * 100_000 + " 10.0.0.1", "nothing here", "nothing here"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[0], 2)]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int"), field).collect()
    spans = sorted((-1 if r.doc_id is None else r.doc_id, [tuple(s) for s in r.spans]) for r in got)
    first = [("email", 10, 29, True), ("phone", 33, 50, True)]
    assert spans == [(-1, first), (0, first), (1, []), (2, []), (3, [("ip", 100_001, 100_009, True)]), (4, []), (5, [])]
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string"), field).count() == 0


def test_training_on_a_table(spark):
    texts, labelled = made_up_texts(300)
    rows = [(t, [{"kind": k, "start": a, "end": b} for k, a, b in s]) for t, s in zip(texts, labelled)] + [(None, None)]
    table = spark.createDataFrame(rows, "text string, spans array<struct<kind string, start int, end int>>")
    assert _f1(personal_data.train(table, max_labelled=250), texts, labelled) > 0.6
