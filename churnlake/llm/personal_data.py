"""Personal data in texts: patterns, and a skip-chain conditional random field for the rest.

Patterns find e-mail and IP addresses, card numbers and international phone
numbers. The field labels what they can't see: names, and numbers written in
another way. Its variables are the capitalised words and the numbers of a
document. Neighbours share a potential, and so does each word or number with the
next one like it, however far on. A name introduced once ("Mr. Arden") is thus
found again where nothing around it tells, and what the patterns found counts as
known. Messages pass along all these links until the labels settle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.words import Texts, mix, small_batches

KINDS = ["email", "ip", "card", "phone", "name"]
LABELS = ["none", "card", "phone", "name"]
MAX_LABELLED = 4000
#: Texts of the labelled ones that must have a feature.
MIN_TEXTS = 5
MAX_PASSES = 50
#: How likely a label must be for the field to report it.
CERTAIN = 0.9
_LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Numbers are taken from their first digit on, so a match never has to be tried again within one.
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = np.arange(256, dtype=np.uint8)
_TOKEN[[b for b in range(128) if not chr(b).isalnum()]] = 32
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER, _LOWER = (np.isin(np.arange(256), list(range(a, a + 26))) for a in (65, 97))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _luhn(digits: bytes) -> bool:
    values = [b - 48 for b in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Spans of addresses; each character is looked at a fixed number of times."""
    low, at = 0, text.find(b"@")
    while at >= 0:
        before = text[low:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find(b"@", low)


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """What the patterns find in a UTF-8 text: (first byte, number of the kind, byte after it), sorted."""
    out = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) < 4 and int(part or b"0") < 256 for part in (p.lstrip(b"0") for p in m[0].split(b"."))):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].translate(None, b" -")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(m[0].translate(None, b"+ ().-")) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


@dataclass
class Nodes:
    """The capitalised words and numbers of a batch of texts; links are -1 where there is none."""

    start: np.ndarray
    end: np.ndarray
    text_of: np.ndarray
    digits: np.ndarray
    #: The neighbour before, if nothing but a few signs lies between.
    before: np.ndarray
    #: The last one like it in the same text.
    alike: np.ndarray
    #: Label that a pattern gives, or -1.
    known: np.ndarray
    features: np.ndarray


def _following(earlier: np.ndarray) -> np.ndarray:
    """The links the other way round."""
    out = np.full(len(earlier), -1)
    has = np.flatnonzero(earlier >= 0)
    out[earlier[has]] = has
    return out


def _feature(number: int, value: np.ndarray) -> np.ndarray:
    return mix(value.astype(np.uint64) * np.uint64(32) + np.uint64(number))


def nodes_of(texts: Texts, spans: list[list[tuple[int, int, int]]]) -> Nodes:
    """The variables of the field with their features and links; ``spans`` holds what the patterns found in each text."""
    raw = texts.data
    words = Texts.__new__(Texts)
    words.data, words.at, words.n = _TOKEN[raw], texts.at, texts.n
    padded = np.concatenate([raw, np.zeros(4, dtype=np.uint8)])
    n_digits, n_upper, n_lower = (np.concatenate([[0], np.cumsum(mask[raw])]) for mask in (_DIGIT, _UPPER, _LOWER))
    count = lambda total: total[words.end] - total[words.start]
    length, digits, upper = words.end - words.start, count(n_digits), count(n_upper)
    capital = _UPPER[padded[words.start]] | ((padded[words.start] == 0xC3) & (padded[words.start + 1] < 0x9F))

    # Among words that are all in capitals, a capital tells nothing.
    loud = np.concatenate([[True], count(n_lower) == 0, [True]])
    capital &= ~(loud[:-2] & loud[1:-1] & loud[2:])

    kind = np.zeros(len(raw) + 1, dtype=np.int8)
    for i, found in enumerate(spans):
        for a, k, b in found:
            kind[texts.at[i] + a:texts.at[i] + b] = k + 1
    inside = kind[words.start]
    at = np.flatnonzero(((digits == length) | (capital & (digits == 0))) & (inside != 1) & (inside != 2))
    start, end, of, number = words.start[at], words.end[at], words.text_of[at], digits[at] > 0

    hashes = np.concatenate([np.zeros(2, np.uint64), words.hashes(lower=True), np.zeros(2, np.uint64)])
    owner = np.concatenate([[-1, -1], words.text_of, [-1, -1]])
    near = lambda step: np.where(owner[at + 2 + step] == of, hashes[at + 2 + step], 0)
    gap = np.full(len(at), 99)
    gap[1:] = np.where((np.diff(at) == 1) & (of[1:] == of[:-1]), start[1:] - end[:-1], 99)
    broken = np.concatenate([[0], np.cumsum(np.isin(raw, list(b"\n,;:!?")))])
    joined = gap <= 3
    joined[1:] &= (broken[start[1:]] == broken[end[:-1]]) & (number[1:] == number[:-1])
    before = np.where(joined, np.arange(len(at)) - 1, -1)

    # Numbers that end alike count as alike: the same number may be written with other signs or without its prefix.
    tail = sum(padded[np.maximum(end - j, start)].astype(np.uint64) << np.uint64(8 * j) for j in range(1, 5))
    key = mix(np.where(number, tail, hashes[at + 2]) + of.astype(np.uint64) * _ODD)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    alike = np.full(len(at), -1)
    alike[order[1:][same]] = order[:-1][same]
    alike[number & (digits[at] < 4)] = -1

    group = np.cumsum(~joined) - 1
    in_group = np.bincount(group, weights=digits[at], minlength=1)[group].astype(np.int64)
    valid = np.zeros(len(at), dtype=bool)
    first = np.flatnonzero(~joined)
    for g in np.flatnonzero((in_group[first] >= 13) & (in_group[first] <= 19) & number[first]).tolist():
        last = (first[g + 1] if g + 1 < len(first) else len(at)) - 1
        part = raw[start[first[g]]:end[last]]
        valid[first[g]:last + 1] = _luhn(part[_DIGIT[part]].tobytes())
    left = np.where(start > texts.at[of], padded[start - 1], 10)
    left2 = np.where(start > texts.at[of] + 1, padded[start - 2], 10)
    right = np.where(end < texts.at[of + 1], padded[end], 10)
    shape = np.where(number, 2, np.where(upper[at] == length[at], 1, 0))
    size = np.where(number, np.minimum(in_group, 20), length[at] < 3)
    # A first number counts for a group, so that the words around it tell about all of it.
    head = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
    values = [shape * 1000 + size, hashes[at + 2] * (shape < 2), near(-1) * (shape < 2), near(-2) * (shape < 2), near(1) * (shape < 2),
              near(-1)[head] * (shape == 2), near(-2)[head] * (shape == 2), left * 8 + shape, left2 * 8 + shape, right * 8 + shape,
              shape * 100 + size * 2 + valid]
    label = np.array([-1, -1, -1, 1, 2])[inside[at]]
    opened = number & np.isin(left, list(b"(+"))
    start = start - opened - (opened & np.isin(left2, list(b"(+")))
    return Nodes(start, end, of, digits[at], before, alike, label,
                 np.stack([_feature(i, np.asarray(v)) for i, v in enumerate(values)], axis=1).reshape(len(at), len(values)))


@dataclass
class Field:
    """Weights of the features (sorted ``keys``; the last row is for unknown ones) and of both kinds of links."""

    keys: np.ndarray
    weights: np.ndarray
    neighbour: np.ndarray
    alike: np.ndarray

    def rows(self, features: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.keys, features), len(self.keys) - 1)
        return np.where(self.keys[place] == features, place, len(self.keys))

    def labels(self, nodes: Nodes, max_passes: int = MAX_PASSES) -> np.ndarray:
        """The label of each node after loopy message passing, "none" unless another is ``CERTAIN``."""
        n = len(nodes.start)
        own = self.weights[self.rows(nodes.features)].sum(axis=1)
        own = np.exp(own - own.max(axis=1, keepdims=True, initial=0)) + 1e-12
        fixed = np.flatnonzero(nodes.known >= 0)
        own[fixed] = 1e-12
        own[fixed, nodes.known[fixed]] = 1
        # Slots of a node: messages from the neighbour before and behind, and from the last and the next one alike.
        links = [nodes.before, _following(nodes.before), nodes.alike, _following(nodes.alike)]
        force = [np.exp(self.neighbour), np.exp(self.neighbour.T), np.exp(self.alike), np.exp(self.alike.T)]
        inbox = np.ones((4, n, len(LABELS)))
        belief = own
        for _ in range(max_passes):
            new = np.ones_like(inbox)
            for slot, back in enumerate((1, 0, 3, 2)):
                to = np.flatnonzero(links[slot] >= 0)
                source = links[slot][to]
                sent = (belief[source] / inbox[back, source]) @ force[slot]
                new[slot, to] = sent / sent.max(axis=1, keepdims=True)
            moved = np.abs(new - inbox).max(initial=0)
            inbox = (new * inbox) ** 0.5 if _ else new
            belief = own * inbox.prod(axis=0)
            belief /= belief.max(axis=1, keepdims=True, initial=1e-300)
            if moved < 1e-3:
                break
        return np.where(belief.max(axis=1, initial=0) >= CERTAIN * belief.sum(axis=1), belief.argmax(axis=1), 0)


def fit(texts: list[str], labelled: list[list[tuple[str, int, int]]], passes: int = 80) -> Field:
    """Fit the field to texts whose ``labelled`` spans (kind, first and last + 1 code point) are all there are.

    The likelihood of each label is taken given its neighbours' true labels, and without them.
    """
    batch = Texts(pa.array(texts, pa.string()))
    data = batch.data.tobytes()
    nodes = nodes_of(batch, [pattern_spans(data[a:b]) for a, b in zip(batch.at, batch.at[1:])])
    truth = np.zeros(len(data) + 1, dtype=np.int64)
    for at, text, spans in zip(batch.at, texts, labelled):
        for kind, a, b in spans:
            truth[at + len(text[:a].encode()):at + len(text[:b].encode())] = LABELS.index(kind) if kind in LABELS else 0
    label = np.where(nodes.known >= 0, nodes.known, truth[nodes.start])
    # A feature of few texts would learn their names by heart.
    _, once = np.unique(nodes.features + nodes.text_of[:, None].astype(np.uint64) * _ODD, return_index=True)
    keys, count = np.unique(nodes.features.ravel()[once], return_counts=True)
    keys = keys[count >= MIN_TEXTS]
    field = Field(keys, np.zeros((len(keys) + 1, len(LABELS))), *np.zeros((2, len(LABELS), len(LABELS))))
    rows, target = field.rows(nodes.features), np.eye(len(LABELS))[label]
    free = (nodes.known < 0)[:, None]
    links = [nodes.before, _following(nodes.before), nodes.alike, _following(nodes.alike)]
    around = [np.where(link[:, None] >= 0, target[link], 0) for link in links]
    state = [[np.zeros_like(w), np.zeros_like(w)] for w in (field.weights, field.neighbour, field.alike)]
    seen = around
    for step in range(1, passes + 1):
        # Every other pass hides the neighbours, or the words around a first mention would count for little beside them.
        around = [a * (step % 2) for a in seen]
        score = field.weights[rows].sum(axis=1) + around[0] @ field.neighbour + around[1] @ field.neighbour.T \
            + (around[2] + around[3]) @ field.alike
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) * free
        slope = np.stack([np.bincount(rows.ravel(), np.repeat(error[:, k], rows.shape[1]), len(field.weights))
                          for k in range(len(LABELS))], axis=1)
        alike = (around[2] + around[3]).T @ error
        slopes = [slope, around[0].T @ error + error.T @ around[1], (alike + alike.T) / 2]
        for w, g, (mean, spread) in zip((field.weights, field.neighbour, field.alike), slopes, state):
            g = g + 0.03 * w
            mean += 0.1 * (g - mean)
            spread += 0.01 * (g * g - spread)
            w -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        field.weights[-1] = 0
    return field


def made_up_texts(n: int = 1500, seed: int = 1) -> tuple[list[str], list[list[tuple[str, int, int]]]]:
    """Invented texts with labelled names and numbers to start from, in four languages' customs.

    Names are introduced once and named again later; other capitalised words, years,
    amounts and long numbers of things stand beside them.
    """
    draw = random.Random(seed)
    parts = [a + b + c for a in "bcdfghjklmnprstvwz" for b in "aeiou" for c in ("", "n", "r", "s")]
    word = lambda: "".join(draw.choices(parts, k=draw.choice((1, 2, 2, 3, 3, 4))))
    small = "the of and to in is la de que el und der die les et le on with that it this no en by at my me name es ist card call".split()
    phrase = lambda k: " ".join(draw.choice(small) if draw.random() < 0.4 else word() for _ in range(k))
    prose = lambda: draw.choice((". ", ".\n", "! ", " ")).join(phrase(draw.randrange(1, 7)).capitalize() for _ in range(draw.randrange(1, 6)))
    number = lambda k: "".join(draw.choices("0123456789", k=k))
    titles = ["Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Herr ", "Frau ", "Sr. ", "Sra. ", "Señor ", "Señora ", "Monsieur ", "Madame ", "Mme. ",
              "my name is ", "mi nombre es ", "ich heiße ", "je m'appelle ", "signed by ", "contact person: ", "Name: ", "Nombre: "]
    calls = ["phone: ", "Phone: ", "tel. ", "Tel: ", "telephone ", "call me at ", "mobile: ", "fax: ", "Telefon ", "teléfono: ", "téléphone : "]
    cards = ["card number ", "credit card: ", "Visa ", "Mastercard ", "Kreditkarte ", "tarjeta ", "carte bancaire "]
    things = ["order ", "tracking number ", "invoice ", "id ", "version ", "ISBN ", "page ", "ref. ", "total ", "in ", "since ", "",
              "", "", "serial "]
    phones = [lambda: f"({number(3)}) {number(3)}-{number(4)}", lambda: f"{number(3)}-{number(3)}-{number(4)}",
              lambda: f"0{number(3)} {number(7)}", lambda: " ".join(number(2) for _ in range(5)), lambda: f"{number(3)}.{number(3)}.{number(4)}"]

    def valid_card() -> str:
        digits = number(15)
        return next(digits + d for d in "0123456789" if _luhn((digits + d).encode()))

    texts, labelled = [], []
    for _ in range(n):
        pieces: list[tuple[str, str | None]] = []
        first, last = word().title(), (draw.choice(parts) + word()).title()
        phone, card = draw.choice(phones)(), valid_card()
        card = draw.choice("./_").join(card[i:i + 4] for i in range(0, 16, 4))
        facts = [[(draw.choice(titles), None), (draw.choice((last, f"{first} {last}")), "name")],
                 [(draw.choice(calls), None), (phone, "phone")], [(draw.choice(cards), None), (card, "card")]]
        again = [[(draw.choice((last, last, last.upper())), "name")], [(phone, "phone")], [(card, "card")]]
        told = [i for i in range(3) if draw.random() < 0.35]
        plan = [facts[i] for i in told] + [again[i] for i in told for _ in range(draw.choice((1, 2, 3)))]
        for _ in range(draw.randrange(2, 8)):
            plan.insert(draw.randrange(len(plan) + 1), [(draw.choice(things) + draw.choice(
                (number(draw.randrange(1, 20)), number(4), word().title(), f"{word().title()} {word().title()}",
                 word().upper(), phrase(3).upper(), f"{number(2)}.{number(2)}.{number(4)}", f"{number(3)}-{number(6)}")), None)])
        shout = draw.random() < 0.15
        for step in plan:
            pieces += [(prose(), None), (" ", None), (phrase(draw.randrange(3)) + " ", None), *step,
                       (draw.choice((" ", " ", ". ", ", ", ".\n", "!! ")), None)]
        text, spans = "", []
        for piece, kind in pieces:
            if kind:
                spans.append((kind, len(text), len(text) + len(piece)))
            text += piece.upper() if shout and len(piece.upper()) == len(piece) else piece
        texts.append(text)
        labelled.append(spans)
    return texts, labelled


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> Field:
    """Fit the field to at most ``max_labelled`` rows (text, spans: array of kind, start, end in code points)."""
    rows = labelled.filter("text IS NOT NULL AND spans IS NOT NULL").orderBy(F.xxhash64("text")).limit(max_labelled).collect()
    return fit([r.text for r in rows], [[(s["kind"], s["start"], s["end"]) for s in r.spans] for r in rows])


def field_spans(nodes: Nodes, labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of neighbours with one label that no pattern gave: text, first byte, number of the kind, byte after it."""
    found = (labels > 0) & (nodes.known < 0)
    joins = found & (nodes.before >= 0) & found[nodes.before] & (labels == labels[nodes.before])
    first = np.flatnonzero(found & ~joins)
    run = np.cumsum(found & ~joins) - 1
    for i, f in enumerate(first.tolist()):
        last = f
        while last + 1 < len(labels) and joins[last + 1] and run[last + 1] == i:
            last += 1
        # A few digits are no one's number, even if they end like one.
        if labels[f] == 3 or nodes.digits[f:last + 1].sum() >= 6:
            yield int(nodes.text_of[f]), int(nodes.start[f]), int(labels[f]) + 1, int(nodes.end[last])


def _find(field: Field):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = Texts(batch.column("text"))
            data = texts.data.tobytes()
            some = np.concatenate([[0], np.cumsum(_DIGIT[texts.data] | (texts.data == 64))])[texts.at]
            spans = [pattern_spans(data[a:b]) if has else []
                     for a, b, has in zip(texts.at.tolist(), texts.at[1:].tolist(), np.diff(some).tolist())]
            nodes = nodes_of(texts, spans)
            found = [[(a, k, b, True) for a, k, b in s] for s in spans]
            for i, a, k, b in field_spans(nodes, field.labels(nodes)):
                found[i].append((a - int(texts.at[i]), k, b - int(texts.at[i]), False))
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            out = [[{"kind": KINDS[k], "start": int(chars[at + a] - chars[at]), "end": int(chars[at + b] - chars[at]), "by_pattern": p}
                    for a, k, b, p in sorted(s)] for at, s in zip(texts.at, found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.list_(pa.struct(
                {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_pattern": pa.bool_()}.items())))], ["doc_id", "spans"])
    return find


def find_personal_data(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """Personal data in ``documents`` (doc_id, text), one row for each row.

    Returns ``doc_id`` and ``spans``, sorted by start and then in the order of
    ``KINDS``: ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``by_pattern``, which is false for what the field adds. Without ``field`` one is
    fitted to invented texts.

    * NULL and empty texts have no spans; repeated rows are each reported.
    * Each text is labelled by itself and as a whole, however long it is.
    * Other columns are ignored; an empty table gives an empty result.
    """
    field = field or fit(*made_up_texts())
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _find(field), "doc_id long, spans array<struct<kind string, start long, end long, by_pattern boolean>>")
