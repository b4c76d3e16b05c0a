"""Language identification by cross-parsing entropy.

A text is parsed into phrases, each the longest string from the current point
on that occurs in a language's training text. The suffix automaton of the
training text gives these longest matches one character at a time. The fewer
phrases a text needs, normalised by the training text's size, the lower its
cross-entropy with the language; the lowest language wins.

The model is fitted on a bounded sample: ``sample_texts`` distinct texts per
language, ``sample_chars`` characters in all. Every document is then parsed
whole. Texts are cut into segments that are parsed side by side, which ends at
most one phrase early per ``SEGMENT`` characters, alike for every language.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SEGMENT = 256
BATCH_CHARS = 4_000_000
SEPARATOR, UNSEEN_LETTER = 0, 1
ROOM_PER_MOVE = 4
NO_STATE = (1 << 32) - 1


@dataclass
class PackedAutomaton:
    """All moves of an automaton in one array, whatever the size of its alphabet.

    A state is a place in ``moves``; its move on a symbol stands that many places further on,
    if the entry there names the state as its owner. An entry is the owner times 2^32 plus the
    state reached.
    """

    moves: np.ndarray
    start: int
    restart: np.ndarray  # per symbol, the state reached from the start


@dataclass
class LanguageModel:
    """One suffix automaton per language, over one alphabet."""

    languages: list[str]
    classes: np.ndarray  # class of every code point
    automata: list[PackedAutomaton]
    phrase_bits: np.ndarray  # cost of one phrase: log2 of the training length


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the minimal automaton of all substrings; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        current = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state != -1 and symbol not in moves[state]:
            moves[state][symbol] = current
            state = link[state]
        if state != -1:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[current] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state != -1 and moves[state].get(symbol) == target:
                    moves[state][symbol] = clone
                    state = link[state]
                link[target] = link[current] = clone
        last = current
    return moves


def _pack(moves: list[dict[int, int]], alphabet: int) -> PackedAutomaton:
    """Give every state a place of its own where its moves meet no others, largest states first."""
    size = ROOM_PER_MOVE * (len(moves) + sum(map(len, moves)))
    entries, taken = np.full(size + alphabet, NO_STATE << 32, np.uint64), bytearray(size + alphabet)
    places, used, draw = [0] * len(moves), set(), random.Random(len(moves))
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        place = draw.randrange(size)
        while place in used or any(taken[place + symbol] for symbol in moves[state]):
            place = draw.randrange(size)
        places[state] = place
        used.add(place)
        for symbol in moves[state]:
            taken[place + symbol] = 1
    for place, row in zip(places, moves):
        for symbol, target in row.items():
            entries[place + symbol] = (place << 32) + places[target]
    restart = np.full(alphabet, places[0], np.uint32)
    for symbol, target in moves[0].items():
        restart[symbol] = places[target]
    return PackedAutomaton(entries, places[0], restart)


def _symbols(text: str, classes: np.ndarray) -> np.ndarray:
    """Classes of a text's characters, with runs of non-letters as one separator."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = classes[codes]
    gap = symbols == SEPARATOR
    return symbols[~(gap & np.concatenate(([False], gap[:-1])))]


def train(texts: dict[str, str]) -> LanguageModel:
    """A model from one training text per language.

    Every letter of these texts has a class of its own; all others share one that matches nothing.
    """
    letters = Counter(c for text in texts.values() for c in text.lower() if c.isalpha())
    alphabet = len(letters) + UNSEEN_LETTER + 1
    classes = np.fromiter((chr(code).isalpha() for code in range(0x110000)),
                          np.min_scalar_type(alphabet), 0x110000)
    for symbol, (letter, _) in enumerate(letters.most_common(), UNSEEN_LETTER + 1):
        classes[[ord(form) for form in {letter, letter.upper()} if len(form) == 1]] = symbol
    languages, automata, bits = sorted(texts), [], []
    for language in languages:
        symbols = _symbols(texts[language], classes).tolist()
        # A letter without a class of its own must not match another one.
        moves = suffix_automaton([-n if s == UNSEEN_LETTER else s for n, s in enumerate(symbols)])
        automata.append(_pack([{symbol: target for symbol, target in row.items() if symbol >= 0}
                               for row in moves], alphabet))
        bits.append(math.log2(len(symbols) + 2))
    return LanguageModel(languages, classes, automata, np.array(bits))


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
        sample_texts: int = 60, sample_chars: int = 30_000) -> LanguageModel:
    """A model from labelled rows; rows without a text or a language are ignored.

    Per language, the sample is the ``sample_texts`` distinct texts with the smallest
    hashes, each giving an equal share of ``sample_chars`` first. Only these hashes are sent to
    the texts; the texts themselves are not moved to find the sample.
    """
    rows = labelled.select(F.col(language_column).alias("language"),
                           F.col(text_column).alias("sample_text")).dropna()
    hashes = rows.select("language", F.xxhash64("sample_text").alias("hash")).distinct()
    chosen = (hashes.withColumn("place", F.row_number().over(
        Window.partitionBy("language").orderBy("hash"))).filter(F.col("place") <= sample_texts)
        .drop("place"))
    share = max(1, sample_chars // 10)
    sample = (rows.withColumn("hash", F.xxhash64("sample_text")).join(F.broadcast(chosen), ["language", "hash"])
              .groupBy("language", "hash")
              .agg(F.min(F.substring("sample_text", 1, share)).alias("sample_text"))
              .orderBy("language", "hash").collect())
    texts: dict[str, str] = {}
    for row in sample:
        texts[row["language"]] = (texts.get(row["language"], "") + "\n"
                                  + row["sample_text"])[:sample_chars]
    return train(texts)


def _phrases(segments: np.ndarray, lengths: np.ndarray, automaton: PackedAutomaton) -> np.ndarray:
    """Phrases of each segment: one column per segment, longest segments first."""
    state = np.full(len(lengths), automaton.start, np.uint32)
    phrases = np.ones(len(lengths), np.uint32)
    live = len(lengths)
    for place, symbols in enumerate(segments):
        while live and lengths[live - 1] <= place:
            live -= 1
        entries = automaton.moves[state[:live] + symbols[:live]]
        ended = entries >> np.uint64(32) != state[:live]
        phrases[:live] += ended
        state[:live] = np.where(ended, automaton.restart[symbols[:live]], entries.astype(np.uint32))
    return phrases


def _predict(texts: list[str], model: LanguageModel) -> tuple[list[str], list[float]]:
    parsed = [_symbols(text, model.classes) for text in texts]
    pieces = [(number, start) for number, symbols in enumerate(parsed)
              for start in range(0, len(symbols), SEGMENT)]
    owners = np.array([number for number, _ in pieces], np.int64)
    lengths = np.array([min(SEGMENT, len(parsed[n]) - start) for n, start in pieces], np.int64)
    order = np.argsort(-lengths, kind="stable")
    grid = np.zeros((len(pieces), SEGMENT), model.classes.dtype)
    for row, place in enumerate(order):
        number, start = pieces[place]
        grid[row, :lengths[place]] = parsed[number][start:start + SEGMENT]
    grid = np.ascontiguousarray(grid.T)
    costs = np.array([
        np.bincount(owners[order], _phrases(grid, lengths[order], automaton), len(texts)) * bits
        for automaton, bits in zip(model.automata, model.phrase_bits)])
    best = costs.argmin(axis=0)
    ranked = np.sort(costs, axis=0)
    margin = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(costs) > 1 else np.ones(len(texts))
    lettered = [bool((symbols != SEPARATOR).any()) for symbols in parsed]
    return ([model.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)],
            [float(m) if known else 0.0 for m, known in zip(margin, lettered)])


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct (``language``, ``score``) for a text column.

    The score is the share of phrases saved against the second-best language (1 if the
    model knows one language only). Ties go to the language first in the alphabet. Null
    texts, texts without letters, and all texts under a model without languages give
    ``und`` with score 0.
    """

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            names, scores, waiting, size = [], [], [], 0
            for place, value in enumerate(batch, 1):
                waiting.append(value.as_py() or "")
                size += len(waiting[-1])
                if size >= BATCH_CHARS or place == len(batch):
                    if model.languages:
                        found = _predict(waiting, model)
                    else:
                        found = [UNDETERMINED] * len(waiting), [0.0] * len(waiting)
                    names += found[0]
                    scores += found[1]
                    waiting, size = [], 0
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["language", "score"])
            pa.default_memory_pool().release_unused()

    # Otherwise a filter on the result would run the model a second time.
    return predicted.asNondeterministic()(text)
