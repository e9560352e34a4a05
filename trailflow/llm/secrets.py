"""Secret scans: credentials found by fixed patterns, and more by their learned format.

The patterns give spans of three kinds. Their values are labelled credentials, and a bounded
sample of them trains one probabilistic automaton per kind: strings become character classes, a
prefix tree counts them, and states whose continuations are statistically compatible are merged,
so that the automaton generalises to unseen strings. Every other word that could be a credential
is scored: it is reported if an automaton finds its format much likelier than one trained on
ordinary words of the same documents does. Words that are as likely as labelled credentials, and
whose shape is no more frequent than chance makes it, don't count as ordinary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from statistics import fmean

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.llm.words import by_slices
from trailflow.runtime import cut_lineage, ship_package

#: The fixed patterns by kind, in the order in which spans with equal starts are listed.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")

#: What may be a credential: a long word of the usual characters with a digit in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: Values of each kind to learn from, and ordinary words, at most.
SAMPLE = 1000
#: Leading characters of a word whose classes are learned from; scores take all of them.
LEARNED_CHARACTERS = 200
#: Merging compares states by Hoeffding's bound at this confidence.
CONFIDENCE = 0.05
#: Log-likelihood per character by which the credential format must win.
MARGIN = 0.5
#: Standard deviations by which a credential can be likelier than the average one.
DEVIATIONS = 2.5


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed patterns find, by start, then kind as listed."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def shape(word: str) -> str:
    """Each character's class: a digit, a letter of hex digits, another letter, or a sign."""
    return word.translate(CLASSES)


CLASSES = str.maketrans(
    {c: "0" for c in "0123456789"}
    | {c: "f" for c in "abcdef"}
    | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
)


@dataclass
class State:
    """A state of a prefix tree or automaton: visits, ends, and per symbol the uses and target."""

    visits: int = 0
    ends: int = 0
    uses: Counter[str] = field(default_factory=Counter)
    next: dict[str, int] = field(default_factory=dict)


class FormatAutomaton:
    """A probabilistic automaton inferred from sample strings by merging compatible states."""

    def __init__(self, words: list[str], depth: int = 40) -> None:
        """``words`` are class strings; the tree follows their first ``depth`` symbols."""
        self.states = [State()]
        for word in words:
            at = self.states[0]
            at.visits += 1
            for symbol in word[:depth]:
                if symbol not in at.next:
                    at.next[symbol] = len(self.states)
                    self.states.append(State())
                at.uses[symbol] += 1
                at = self.states[at.next[symbol]]
                at.visits += 1
            at.ends += 1
        self._merge_all()

    def _merge_all(self) -> None:
        """Take states in breadth-first order; merge each into a settled one or settle it."""
        settled = [0]
        while True:
            frontier = sorted(
                {t for s in settled for t in self.states[s].next.values()} - set(settled)
            )
            if not frontier:
                return
            state = frontier[0]
            same = next((s for s in settled if self._compatible(s, state)), None)
            if same is None:
                settled.append(state)
                continue
            for s in settled:
                targets = self.states[s].next
                for symbol, target in targets.items():
                    if target == state:
                        targets[symbol] = same
            self._fold(same, state)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether both states, and those they lead to, end and go on equally often."""
        pairs, seen = [(a, b)], set()
        while pairs:
            pair = pairs.pop()
            if pair in seen:
                continue
            seen.add(pair)
            x, y = self.states[pair[0]], self.states[pair[1]]
            if not x.visits or not y.visits:
                continue
            bound = math.sqrt(0.5 * math.log(2 / CONFIDENCE)) * (
                1 / math.sqrt(x.visits) + 1 / math.sqrt(y.visits)
            )
            if abs(x.ends / x.visits - y.ends / y.visits) > bound:
                return False
            for symbol in x.uses.keys() | y.uses.keys():
                if abs(x.uses[symbol] / x.visits - y.uses[symbol] / y.visits) > bound:
                    return False
                if symbol in x.next and symbol in y.next:
                    pairs.append((x.next[symbol], y.next[symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of ``state`` and of the tree below it to ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            if a == b:
                continue
            x, y = self.states[a], self.states[b]
            x.visits += y.visits
            x.ends += y.ends
            x.uses.update(y.uses)
            for symbol, target in y.next.items():
                if symbol in x.next:
                    pairs.append((x.next[symbol], target))
                else:
                    x.next[symbol] = target

    def likelihood(self, word: str) -> float:
        """Mean log-likelihood per symbol; unseen steps cost much and restart the automaton."""
        total, at = 0.0, self.states[0]
        for symbol in word:
            uses = at.uses[symbol]
            total += math.log((uses + 0.01) / (at.visits + 0.05))
            at = self.states[at.next[symbol]] if symbol in at.next else self.states[0]
        return total / max(len(word), 1)


class UsualFormat:
    """Tells which words look like further credentials of the kind that an automaton has learned."""

    def __init__(self, automaton: FormatAutomaton, words: set[str]) -> None:
        self.automaton = automaton
        scores = {word: automaton.likelihood(word) for word in words}
        self.mean = fmean(scores.values())
        self.spread = math.sqrt(fmean((s - self.mean) ** 2 * len(w) for w, s in scores.items()))

    def explains(self, word: str, n: int, total: int) -> bool:
        """Whether ``n`` of ``total`` words can have this shape because they are credentials.

        Numbers of one length, for example, are likelier than credentials, and far more frequent
        than credentials without a letter.
        """
        score = self.automaton.likelihood(word)
        most = self.mean + DEVIATIONS * self.spread / math.sqrt(len(word))
        by_chance = total * math.exp(score * len(word))
        return self.mean - MARGIN <= score <= most and n <= 1 + 3 * by_chance


def candidates(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Start and end of all words that could be credentials and lie outside the spans found."""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    return [(a, b) for a, b in spans if not any(a < end and b > start for _, start, end in found)]


def find_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id and ``secrets`` of every document: ``kind, start, end, learned`` of each span.

    Offsets count code points, the end is exclusive, and spans are ordered by start, then kind
    (assign, access, hex, format). Spans of the fixed patterns don't overlap within a kind. Spans
    of kind ``format`` are ``learned``: words that only their format gives away. A null or empty
    text has none. If the documents hold no credentials to learn from, only the fixed patterns
    count. Repeated rows and null ids give a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")
    )
    shared = spark.sparkContext.broadcast(learn_formats(texts))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        formats, ordinary = shared.value
        rows = []
        for text in map(pa.StringScalar.as_py, batch.column(1)):
            found = base_spans(text)
            spans = [(*span, False) for span in found]
            for start, end in candidates(text, found) if formats else ():
                word = shape(text[start:end])
                best = max(automaton.likelihood(word) for automaton in formats.values())
                if best > ordinary.likelihood(word) + MARGIN:
                    spans.append(("format", start, end, True))
            spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            rows.append(
                [dict(zip(("kind", "start", "end", "learned"), s, strict=True)) for s in spans]
            )
        return pa.record_batch([batch.column(0), pa.array(rows, SPANS)], ["id", "secrets"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        by_slices(scan),
        f"id {kind}, "
        "secrets array<struct<kind: string, start: bigint, end: bigint, learned: boolean>>",
    ).withColumnRenamed("id", id_column)


SPANS = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learned", pa.bool_())]
    )
)


def learn_formats(texts: DataFrame) -> tuple[dict[str, FormatAutomaton], FormatAutomaton]:
    """An automaton for each kind of credential, and one for ordinary words.

    They learn from a bounded sample of distinct shapes with their counts: at most ``SAMPLE`` for
    each kind, chosen by hash. Shapes that credentials explain are left out of the ordinary ones
    before that, so that many unlabelled credentials don't pass for ordinary words.
    """

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen: Counter[tuple[str, str, int]] = Counter()
        for text in map(pa.StringScalar.as_py, batch.column(1)):
            found = base_spans(text)
            for kind, start, end in found:
                value = re.split(r"[:=\x20\"']+", text[start:end], maxsplit=1)[-1]
                seen[kind, shape(value if kind == "assign" else text[start:end]), 0] += 1
            for start, end in candidates(text, found):
                word = text[start:end]
                digest = xxhash.xxh3_64_intdigest(word) >> 1
                seen["ordinary", shape(word[:LEARNED_CHARACTERS]), digest] += 1
        columns = [[key[k] for key in seen] for k in range(3)]
        return pa.record_batch([*columns, list(seen.values())], RAW)

    seen = texts.mapInArrow(
        by_slices(collect, 1000), "kind string, shape string, word bigint, n bigint"
    )
    counted = cut_lineage(
        seen.groupBy("kind", "shape").agg(
            F.sum("n").alias("n"), F.count_distinct("word").alias("words")
        ),
        "credential-shapes",
    )

    def sample(shapes: DataFrame) -> list[str]:
        rows = shapes.orderBy(F.xxhash64("shape"), "shape").limit(SAMPLE).collect()
        return [row["shape"] for row in rows for _ in range(min(row["n"], 100))]

    learned = {kind: sample(counted.where(F.col("kind") == kind)) for kind in KINDS[:3]}
    formats = {kind: FormatAutomaton(words) for kind, words in learned.items() if words}
    usual = [UsualFormat(automaton, set(learned[kind])) for kind, automaton in formats.items()]
    others = counted.where("kind = 'ordinary'").select("shape", "n", "words")
    total = others.agg(F.sum("words")).first()[0] or 0
    shared = texts.sparkSession.sparkContext.broadcast(usual)

    def ordinary(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)
        keep = [not any(u.explains(word, n, total) for u in shared.value) for word, n in rows]
        return batch.filter(pa.array(keep, pa.bool_()))

    others = others.mapInArrow(by_slices(ordinary, 1000), others.schema)
    return formats, FormatAutomaton(sample(others))


RAW = pa.schema(
    [("kind", pa.string()), ("shape", pa.string()), ("word", pa.int64()), ("n", pa.int64())]
)
