"""Roles in raw chat transcripts, recovered by a hidden Markov model.

Each line of a transcript is in one hidden state: it begins or continues a turn of some
role. The model sees a line's speaker marker ("User:", "[AI]", "Q>") and a few features of
its form. Viterbi's algorithm finds the most likely states of all lines together, so lines
without a marker follow from their surroundings. The turns are then written in one form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A speaker marker: up to three words before a colon or angle bracket, or in brackets.
MARKER = re.compile(r"\s*(?:\[(\w{1,20})\]|\**(\w{1,20}(?: \w{1,20}){0,2})\**\s?[:>])\**\s?")
NO_MARKER = ""
TURNS_TYPE = "array<struct<role: string, text: string>>"
ARROW_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def line_features(line: str) -> tuple[str, str]:
    """The marker in lower case, and the form of the line."""
    marker = MARKER.match(line)
    name = (marker[1] or marker[2]).lower() if marker else NO_MARKER
    rest = line[marker.end():] if marker else line
    form = ("blank" if not rest.strip() else "question" if rest.rstrip().endswith("?") else
            "item" if re.match(r"\s*(?:[-*]|\d+[.)])\s", rest) else "prose")
    return name, form


@dataclass
class TranscriptModel:
    """Log probabilities over states (role, whether the line begins a turn)."""

    states: list[tuple[str, bool]]
    start: np.ndarray
    step: np.ndarray
    markers: dict[str, np.ndarray]
    forms: dict[str, np.ndarray]
    unseen: np.ndarray


def fit(lines: DataFrame, max_markers: int = 1_000) -> TranscriptModel:
    """A model from labelled lines, from smoothed counts over all of them.

    ``lines`` has ``line``, its ``role``, ``begins`` (whether it begins a turn), and
    ``previous_role`` (of the line before; null for the first line). Rows without a line or role are
    ignored. Markers beyond the ``max_markers`` most frequent count as unseen.
    """
    features = F.udf(line_features, "struct<marker: string, form: string>", useArrow=False)
    known = lines.filter("line is not null and role is not null").select(
        "role", "begins", "previous_role", features("line").alias("seen"))
    steps = known.groupBy("role", "begins", "previous_role").count().collect()
    forms = known.groupBy("role", "begins", "seen.form").count().collect()
    top = known.groupBy("seen.marker").count().orderBy(F.desc("count"), "marker").limit(max_markers)
    markers = (known.select("role", "begins", F.col("seen.marker").alias("marker"))
               .join(F.broadcast(top.select("marker")), "marker")
               .groupBy("role", "begins", "marker").count().collect())
    roles = sorted({row["role"] for row in steps})
    states = [(role, begins) for role in roles for begins in (True, False)]
    place = {state: n for n, state in enumerate(states)}
    start, step = np.full(len(states), 0.1), np.full((len(states), len(states)), 0.1)
    for n, (_, begins) in enumerate(states):
        start[n] = start[n] if begins else 1e-9
    for row in steps:
        to = place[row["role"], row["begins"]]
        if row["previous_role"] is None:
            start[to] += row["count"]
        for begins in (True, False):
            if row["previous_role"] in roles:
                step[place[row["previous_role"], begins], to] += row["count"]
    for a, (left, _) in enumerate(states):
        for b, (right, begins) in enumerate(states):
            if left != right and not begins:
                step[a, b] = 1e-9  # a line cannot continue another role's turn

    def emissions(rows: list, name: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
        seen: dict[str, np.ndarray] = {}
        for row in rows:
            seen.setdefault(row[name], np.full(len(states), 0.1))[
                place[row["role"], row["begins"]]] += row["count"]
        total = sum(seen.values(), np.full(len(states), 0.1))
        return {key: np.log(counts / total) for key, counts in seen.items()}, np.log(0.1 / total)

    marker_weights, unseen = emissions(markers, "marker")
    return TranscriptModel(states, np.log(start / start.sum()) if len(start) else start,
                           np.log(step / step.sum(axis=1, keepdims=True)), marker_weights,
                           emissions(forms, "form")[0], unseen)


def line_states(lines: list[str], model: TranscriptModel) -> list[tuple[str, bool]]:
    """The most likely role of each line, and whether it begins a turn."""
    best, back = model.start, []
    for number, line in enumerate(lines):
        marker, form = line_features(line)
        seen = model.markers.get(marker, model.unseen) + model.forms.get(form, 0.0)
        if number:
            scores = best[:, None] + model.step
            back.append(scores.argmax(axis=0))
            best = scores.max(axis=0)
        best = best + seen
    state = int(best.argmax())
    path = [state]
    for choice in reversed(back):
        state = int(choice[state])
        path.append(state)
    return [model.states[state] for state in reversed(path)]


def parse_transcript(text: str, model: TranscriptModel) -> list[dict[str, str]]:
    """Turns of a transcript, without their markers."""
    if not text.strip() or not model.states:
        return []
    turns: list[tuple[str, list[str]]] = []
    lines = text.split("\n")
    for line, (role, begins) in zip(lines, line_states(lines, model)):
        if begins or not turns:
            marker = MARKER.match(line)
            named = marker and (marker[1] or marker[2]).lower() in model.markers
            turns.append((role, [line[marker.end():] if named else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(said).strip()} for role, said in turns]


def transcript_turns(text: Column, model: TranscriptModel) -> Column:
    """Array of (``role``, ``text``) for a transcript column; null and blank ones have no turns."""

    @F.arrow_udf(TURNS_TYPE)
    def turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([parse_transcript(value.as_py() or "", model) for value in batch],
                           ARROW_TURNS_TYPE)

    return turns(text)


def render(turns: Column) -> Column:
    """Turns in one canonical form: ``<|role|>``, the text and ``<|end|>`` on lines of their own."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n<|end|>\n"))), "")
