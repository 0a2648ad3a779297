"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and secrets.

Four patterns find the first four kinds.  Whatever else holds a digit or an at sign is a
candidate, judged without any labelled text:

1. Three labelers vote yes, no or nothing on each candidate word: its form, a gazetteer
   of issuers' prefixes and the words before it.
2. Expectation-maximisation over the counts of all vote patterns in the corpus estimates
   how reliable each labeler is, and so how likely each pattern means a secret.
3. A logistic span classifier learns that likelihood from form and votes together, and
   marks the candidates that reach ``threshold``.

Only the counts reach the driver; there are at most ``27 * 240`` different ones.  Null
texts count as empty.  Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.flat import text_slices

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a number starts where its run of digits starts; saying so keeps long runs cheap
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
CANDIDATE = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")

# words before a value that tell what it is
PRIVATE_WORDS = frozenset("token key apikey secret password passwd pwd passphrase credential ssn passport iban account".split())
PUBLIC_WORDS = frozenset("version v release license licence chapter section page article figure table no since in by".split())
# how keys of common services, and bank accounts, begin
ISSUER_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "pk_live_", "xoxb-", "xoxp-", "eyJ")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, at sign and dotted domain, found from the at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the four pattern kinds, in order."""
    spans = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_byte(p) for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Words with a digit or an at sign, without the punctuation around them."""
    found = CANDIDATE.search(text)
    while found:
        start = found.start()
        while start and not text[start - 1].isspace():
            start -= 1
        gap = SPACE.search(text, found.end())
        end = after = gap.start() if gap else len(text)
        while start < end and not text[start].isalnum():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if end > start:
            yield start, end
        found = CANDIDATE.search(text, after)


def votes(text: str, start: int, end: int) -> tuple[int, int, int]:
    """Form, gazetteer and context: 1 for a secret, 0 against, -1 for no opinion."""
    word = text[start:end]
    digits = len(DIGIT.findall(word))
    letters = sum(map(str.isalpha, word))
    form = 1 if len(word) >= 16 and digits >= 4 and digits + letters >= 0.9 * len(word) else 0 if len(word) < 10 else -1
    gazetteer = 1 if word.startswith(ISSUER_PREFIXES) or IBAN.match(word) else -1
    before = [w.strip("\"'=:.,;()").lower() for w in text[max(0, start - 40) : start].split()[-3:]]
    context = 1 if PRIVATE_WORDS & {*before} else 0 if PUBLIC_WORDS & {*before} else -1
    return form, gazetteer, context


def shape(text: str, start: int, end: int) -> tuple[int, int, int, int]:
    """Length, share of digits, mixture of letters and digits, and quotes, each in a few steps."""
    word = text[start:end]
    digits = len(DIGIT.findall(word))
    quoted = start > 0 and text[start - 1] in "\"'"
    return min(len(word) // 4, 9), 5 * digits // len(word), int(0 < digits < len(word)), int(quoted)


@dataclass
class SpanModel:
    """Weights of the span classifier, and what was learned about the labelers."""

    weights: np.ndarray
    share: float
    reliability: np.ndarray  # chance of each vote (no, yes, none), by truth and labeler

    def likelihood(self, pattern: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-(_inputs(np.array([pattern])) @ self.weights)[0])))


def _inputs(patterns: np.ndarray) -> np.ndarray:
    """One column per vote and labeler, and per step of each part of the shape."""
    sizes = [3, 3, 3, 10, 6, 2, 2]
    columns = [np.eye(size)[patterns[:, k] + (k < 3)] for k, size in enumerate(sizes)]
    return np.concatenate([np.ones((len(patterns), 1)), *columns], 1)


def fit_spans(patterns: np.ndarray, counts: np.ndarray) -> SpanModel | None:
    """Learn from how often each pattern of votes and shape occurs; None without candidates."""
    if not len(patterns):
        return None
    ballot = patterns[:, :3]
    says = np.stack([(ballot == v) for v in (0, 1, -1)], 2).astype(float)  # pattern, labeler, vote
    truth = 0.1 + 0.8 * ((ballot == 1).sum(1) > (ballot == 0).sum(1))
    for _ in range(100):
        share = float((truth @ counts + 0.5) / (counts.sum() + 1))
        heard = [np.einsum("p,plv->lv", weight * counts, says) + 0.5 for weight in (1 - truth, truth)]
        reliability = np.stack([h / h.sum(1, keepdims=True) for h in heard])
        odds = np.log(share / (1 - share)) + np.einsum("plv,lv->p", says, np.log(reliability[1] / reliability[0]))
        truth = 1 / (1 + np.exp(-odds))
    inputs, weight = _inputs(patterns), counts / counts.sum()
    weights = np.zeros(inputs.shape[1])
    for _ in range(200):  # Newton steps of a ridge-penalised logistic fit
        p = 1 / (1 + np.exp(-(inputs @ weights)))
        slope = inputs.T @ (weight * (truth - p)) - 1e-4 * weights
        bend = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return SpanModel(weights, share, reliability)


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for rows in text_slices(batch, "text"):
            for text in rows.column("text").to_pylist():
                if text and CANDIDATE.search(text):
                    seen.update((*votes(text, a, b), *shape(text, a, b)) for a, b in candidates(text))
    yield pa.RecordBatch.from_arrays(
        [pa.array([list(p) for p in seen], pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], ["pattern", "n"]
    )


def learn_spans(docs: DataFrame, text_col: str = "text") -> SpanModel | None:
    """Count the patterns of all candidates of the corpus and fit the classifier to them."""
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(_patterns, "pattern array<int>, n long")
    rows = sorted((tuple(r.pattern), r.n) for r in found.groupBy("pattern").agg(F.sum("n").alias("n")).collect())
    return fit_spans(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float))


def all_spans(text: str, model: SpanModel | None, threshold: float = 0.5) -> list[tuple[int, int, int]]:
    """Pattern kinds and secrets of a text: (start, number of the kind, end), in order."""
    spans = base_spans(text)
    if model and CANDIDATE.search(text):
        for start, end in candidates(text):
            if not any(a < end and start < b for a, _, b in spans):
                if model.likelihood((*votes(text, start, end), *shape(text, start, end))) >= threshold:
                    spans.append((start, 4, end))
    return sorted(spans)


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def find_personal_data(
    docs: DataFrame, model: SpanModel | None, text_col: str = "text", output_col: str = "spans"
) -> DataFrame:
    """The columns without the text, and ``output_col``: kind, start and end of each span, by start, then kind."""
    kept = [c for c in docs.columns if c != text_col]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                found = [
                    [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in all_spans(text or "", model)]
                    for text in rows.column(text_col).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(found, kind)], [*kept, output_col])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(output_col, SPANS)]))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame, model: SpanModel | None, text_col: str = "text") -> DataFrame:
    """The same columns, with personal data replaced in the text; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                texts = [t and redact(t, all_spans(t, model)) for t in rows.column(text_col).to_pylist()]
                at = rows.schema.get_field_index(text_col)
                yield rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
