"""Personal data: patterns, and a skip-chain conditional random field for their variants.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A
document often repeats such a value in a form that no pattern accepts: a phone number
without its country code, ``name (at) host``, ``10[.]0[.]0[.]1``, or a card number with
dots. The random field labels these candidates:

- each candidate has features of its own (groups of digits, separators, the word before it);
- neighbouring candidates share a transition potential;
- candidates with the same name or the same last digits, however far apart, share a
  potential that favours equal labels.

Loopy sum-product messages spread the certain labels of the pattern matches over the
document. A candidate that resembles another one or a match is reported when one kind is
more likely than not. Dates are never candidates.

The weights maximise the likelihood of labels given the text, on a bounded sample. Each of
its texts counts as followed by a copy of itself in which every match has one of the forms
above. The field must tell the labels of that copy, and those of all other candidates.
Candidates that resemble a match are left out, as nobody knows their label.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, inferred: boolean>>"
ARROW_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                      ("end", pa.int32()), ("inferred", pa.bool_())]))

EMAIL_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What may be a variant of a match: numbers of at least seven characters, and names at hosts.
NUMBER = re.compile(r"\(?[0-9][0-9().:/\[\]\x20-]{5,}[0-9]")
DATE = re.compile(r"(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![0-9])")
AT = re.compile(r"\x20?(?:@|\(at\))\x20?")
HOST = re.compile(r"[^\s@]+")
LAST_DIGITS = 7
MESSAGE_ROUNDS = 10
TRAINING_STEPS = 40
#: How much likelier a candidate is nothing personal before any text is seen, as a log ratio.
PRIOR_OTHER = 2.0
LOCAL_PART_REACH = 1_000

Span = tuple[int, int, int]  # start, place in KINDS, end


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free_from, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free_from:
            reach = max(free_from, start - LOCAL_PART_REACH)
            local = EMAIL_LOCAL.search(text[reach:start])
            found = reach + local.start() if local else start
            stopped = found > reach or found == start
            start = found
            if stopped:
                break
        domain = EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            free_from = domain.end()
            yield start, 0, free_from
        at = text.find("@", max(at + 1, free_from))


def pattern_spans(text: str) -> list[Span]:
    """Sorted matches of the four patterns.

    Per kind, matches are leftmost and do not overlap, and a match that fails its check
    (parts up to 255, 12 to 19 digits with a right check digit, 9 to 15 digits) is dropped.
    """
    spans = list(_emails(text))
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
              if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
              if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Numbers that are no dates, and names at hosts; a name starts after the last space or @."""
    for match in NUMBER.finditer(text):
        if not DATE.match(text, match.start()):
            yield match.span()
    last = 0
    for match in AT.finditer(text):
        before, host = text[last:match.start()], HOST.match(text, match.end())
        if host and before and not before[-1].isspace():
            yield match.start() - len(before.rsplit(maxsplit=1)[-1]), host.end()
        last = match.end()


def _nodes(text: str, spans: list[Span]) -> list[Span]:
    """The pattern matches and, labelled OTHER, the candidates that overlap none of them."""
    rest, place, free_from = [], 0, 0
    covered = []
    for start, _, end in spans:
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    for start, end in sorted(_candidates(text)):
        while place < len(covered) and covered[place][1] <= start:
            place += 1
        if start >= free_from and (place == len(covered) or covered[place][0] >= end):
            rest.append((start, OTHER, end))
            free_from = end
    return sorted(spans + rest) if rest else spans


def _word_before(text: str, start: int) -> str:
    before = text[max(0, start - 24):start].split()
    return before[-1].lower().strip(":") if before else ""


def _features(value: str, word_before: str) -> list[str]:
    groups = "-".join(str(min(20, len(group))) for group in re.findall("[0-9]+", value)[:8])
    return ["any", f"digits={min(20, len(_digits(value)))}", f"groups={'@' if AT.search(value) else groups}",
            f"marks={''.join(sorted(set(value) & set('@.:/()[]-+ ')))}", f"before={word_before}"]


def _key(value: str) -> str:
    """The name at a host, or the last digits of a number; similar values share it."""
    name = AT.split(value.lower(), maxsplit=1)
    return name[0] if len(name) > 1 else _digits(value)[-LAST_DIGITS:]


def _similar(values: list[str]) -> list[tuple[int, int]]:
    """Each value with the previous one of the same key, by their places."""
    latest, links = {}, []
    for place, value in enumerate(values):
        key = _key(value)
        if key in latest:
            links.append((latest[key], place))
        latest[key] = place
    return links


def _variant(value: str, label: int) -> str:
    """A match in a form that its pattern does not accept; other values stay."""
    if label == OTHER:
        return value
    return (value.replace("@", " (at) "), value.replace(".", "[.]"), re.sub("[ -]", ".", value),
            re.sub(r"^\+[0-9]{1,3}[ .-]?(?=.{7})", "", value))[label]


@dataclass
class FieldWeights:
    """Log potentials: per feature and label, and per pair of labels."""

    features: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray


def train(texts: Iterable[str]) -> FieldWeights:
    """Weights that best tell the labels of the texts' candidates and of their matches' variants.

    All texts form one graph, so that a step passes messages in all of them at once. Weights
    start at their prior, and a penalty on the square of their distance holds them near it.
    """
    names: dict[str, int] = {"any": 0}
    rows, labels, known, chain, skips = [], [], [], [], []
    for text in texts:
        spans = pattern_spans(text)
        matched = {_key(text[start:end]) for start, _, end in spans}
        nodes = [(start, label, end) for start, label, end in _nodes(text, spans)
                 if label != OTHER or _key(text[start:end]) not in matched]
        values = [text[start:end] for start, _, end in nodes]
        words = [_word_before(text, start) for start, _, _ in nodes]
        kinds = [label for _, label, _ in nodes]
        values += [_variant(value, label) for value, label in zip(values, kinds)]
        first = len(rows)
        rows += [[names.setdefault(name, len(names)) for name in _features(value, word)]
                 for value, word in zip(values, words * 2)]
        labels += kinds * 2
        known += [label != OTHER for label in kinds] + [False] * len(kinds)
        chain += [(place, place + 1) for place in range(first, len(rows) - 1)]
        skips += [(first + a, first + b) for a, b in _similar(values)]
    size = len(KINDS) + 1
    prior = np.zeros((len(names), size))
    prior[0, OTHER] = PRIOR_OTHER
    weights = [prior.copy(), np.zeros((size, size)), np.ones(1)]
    if rows:
        features, labels, known = np.array(rows), np.array(labels), np.array(known)
        edges, truth = np.array(chain + skips), np.eye(size)[labels]
        seen = [np.zeros_like(weight) for weight in weights]
        for _ in range(TRAINING_STEPS):
            unary = _clamped(weights[0][features].sum(axis=1), labels, known)
            beliefs, pairs = _beliefs(unary, edges, _edge_weights(
                weights[1], np.eye(size) * weights[2], len(chain), len(skips)))
            pairs -= truth[edges[:, 0], :, None] * truth[edges[:, 1], None, :]
            slopes = [weights[0] - prior, weights[1] + pairs[:len(chain)].sum(axis=0),
                      weights[2] + np.einsum("eii->", pairs[len(chain):])]
            np.add.at(slopes[0], features, np.where(known[:, None], 0.0, beliefs - truth)[:, None, :])
            for weight, slope, total in zip(weights, slopes, seen):
                total += slope ** 2
                weight -= 0.5 * slope / np.sqrt(total + 1e-12)
    return FieldWeights({name: weights[0][place] for name, place in names.items()}, weights[1],
                        np.eye(size) * weights[2])


def _clamped(unary: np.ndarray, labels: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Potentials that leave known nodes only their label."""
    unary[known] = -50.0
    unary[known, labels[known]] = 0.0
    return unary


def _edge_weights(chain: np.ndarray, skip: np.ndarray, chains: int, skips: int) -> np.ndarray:
    return np.concatenate([np.repeat(chain[None], chains, 0), np.repeat(skip[None], skips, 0)])


def _beliefs(unary: np.ndarray, edges: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each node's label and each edge's pair of labels, after loopy sum-product."""
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    both = np.exp(np.concatenate([weights, weights.transpose(0, 2, 1)]))
    reverse = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), unary.shape[1]))
    for _ in range(MESSAGE_ROUNDS):
        belief = unary.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[reverse]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        fresh = np.log(np.einsum("el,elm->em", sent, both) + 1e-300)
        messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, target, messages)
    rest = belief[source] - messages[reverse]
    pairs = rest[:len(edges), :, None] + weights + rest[len(edges):, None, :]
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True), pairs / pairs.sum(axis=(1, 2), keepdims=True)


def inferred_spans(text: str, spans: list[Span], field: FieldWeights) -> list[Span]:
    """The candidates beside the pattern matches ``spans`` that the random field labels."""
    nodes = _nodes(text, spans)
    values = [text[start:end] for start, _, end in nodes]
    skips = _similar(values) if len(nodes) > len(spans) else []
    linked = {place for link in skips for place in link}
    labels = np.array([label for _, label, _ in nodes])
    if all(labels[place] != OTHER for place in linked):
        return []
    unary = np.array([sum(field.features.get(name, 0.0) for name in _features(
        value, _word_before(text, start))) for value, (start, _, _) in zip(values, nodes)])
    chain = list(zip(range(len(nodes)), range(1, len(nodes))))
    beliefs, _ = _beliefs(_clamped(unary, labels, labels != OTHER), np.array(chain + skips),
                          _edge_weights(field.chain, field.skip, len(chain), len(skips)))
    return [(start, int(beliefs[place].argmax()), end) for place, (start, label, end) in enumerate(nodes)
            if label == OTHER and place in linked and beliefs[place, :OTHER].max() > 0.5]


def fit(documents: DataFrame, text_column: str = "text", sample_texts: int = 1_000,
        sample_chars: int = 10_000) -> FieldWeights:
    """Weights from the first ``sample_chars`` characters of at most ``sample_texts`` texts.

    These are the distinct beginnings with the smallest hashes, wherever they stand in the table.
    """
    rows = documents.select(F.substring(text_column, 1, sample_chars).alias("sample")).filter(
        F.col("sample").rlike("[0-9@]")).withColumn("hash", F.xxhash64("sample"))
    chosen = rows.select("hash").distinct().orderBy("hash").limit(sample_texts)
    sample = rows.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("sample").alias("sample"))
    return train(row["sample"] for row in sample.orderBy("hash").collect())


def personal_data_spans(text: Column, field: FieldWeights) -> Column:
    """Array of (``kind``, ``start``, ``end``, ``inferred``) for a text column, in code points.

    Ends are exclusive. Spans are sorted by start, then in the order of ``KINDS``; spans of
    different kinds may overlap. ``inferred`` tells spans that the random field labelled from
    pattern matches. Null and empty texts have no spans.
    """

    def found(text: str) -> list[dict]:
        matches = pattern_spans(text)
        spans = [(*span, False) for span in matches]
        spans += [(*span, True) for span in inferred_spans(text, matches, field)]
        return [{"kind": KINDS[kind], "start": start, "end": end, "inferred": inferred}
                for start, kind, end, inferred in sorted(spans)]

    @F.arrow_udf(SPAN_TYPE)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([found(value.as_py() or "") for value in batch], ARROW_SPAN_TYPE)

    return spans(text)
