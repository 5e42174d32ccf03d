"""Personal data in texts: exact patterns for common forms, and a trained sequence model for the forms they miss.

The patterns find e-mail and IP addresses, payment card and international phone
numbers. The model adds spans of the same kinds in looser writing, such as local
phone numbers; it reads the surroundings of digits and at signs, as no span of
these kinds lacks both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.crf import TOKEN, ChainModel, features

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"
#: Characters read on each side of a digit or at sign.
CONTEXT = 60

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]+")

#: Invented sentences to learn from; brackets hold a span and its kind.
EXAMPLES = """
call me on [phone 555-0143] after six
my number is [phone (212) 555-0187] and I live nearby
phone: [phone 020 7946 0123] or write to us
tel [phone 0049 30 5550 1234], ask for Anna
mobile [phone 555.013.4567] any time
fax [phone 212-555-0199]
reach the office at [phone 555 012 3456] today
Tel. [phone 01632 960 123]
ring [phone (030) 555-0101] for help
write to [email anna @ mail.example.org] for details
mail [email j.doe @ example.com] or call [phone 555-0110]
contact [email info @ shop.example.net] now
e-mail: [email sales @ example.org]
card [card 4000/1234/5678/9010] was charged
pay with card number [card 4000.1234.5678.9010] please
credit card [card 5100_0000_0000_1234] expires soon
server [ip 10 . 0 . 0 . 12] is down
the host [ip 192 . 168 . 1 . 20] did not answer
the year 1998 was cold and 2004 was warm
version 2.0 of the license
released on 2021-03-14 at 10:30
between 1914-1918 and 1939-1945
it costs 1,250.00 dollars or 12.5 percent
see section 3.2.1 on page 214
order 100234567 was shipped
build 20240115 passed 312 tests
token = "40ba07 7d62935af6fd437"
the area is 1200 x 800 x 600 mm
ISBN 978-3-16-148410-0 in the catalogue
he won 3-2 and lost 0-1
about 7000 people in 12 towns
room 204, floor 2, building 7
license CC BY-NC 4.0
under the terms, version 3.
1 2 3 4 5 6 7 8 9 10
table 12 | 34 | 56 | 78 | 90 | 1234 | 5678
coordinates 52.5200 13.4050
invoice 2023-000123 of 14.02.2023
id 4232245145735943 in the log
the ratio 16:9 or 4:3
sold 555 units and 1234 boxes
population 8,336,817 in 2022
x1 @ y2 is a matrix product
5 apples @ 2 dollars each
""".strip().split("\n")

_MARK = re.compile(r"\[(email|ip|card|phone) ([^\]]+)\]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind number of what the patterns find, by start and then kind; time is linear in the text."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        name = text[free:at]
        start = at - len(name) + len(name.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, domain.end(), 0))
            free = domain.end()
        at = text.find("@", free)
    for match in _IP.finditer(text):
        if all(len(n := part.lstrip("0")) <= 3 and int(n or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((*match.span(), 2))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_digits(match[0])) <= 15:
                found.append((*match.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def train_model() -> ChainModel:
    """The sequence model, learned from ``EXAMPLES``. Labels: 0 outside, then the first and later tokens of each kind."""
    sequences = []
    for line in EXAMPLES:
        text, marked = "", []
        for i, part in enumerate(_MARK.split(line)):
            if i % 3 == 1:
                kind = KINDS.index(part)
            else:
                if i % 3 == 2:
                    marked.append((len(text), len(text) + len(part), kind))
                text += part
        spans = [m.span() for m in TOKEN.finditer(text)]
        labels = np.zeros(len(spans), np.int64)
        for start, end, kind in marked:
            inside = [i for i, (s, _) in enumerate(spans) if start <= s < end]
            labels[inside] = 2 * kind + 2
            labels[inside[0]] = 2 * kind + 1
        sequences.append((features(text, spans), labels))
    return ChainModel(2 * len(KINDS) + 1).fit(sequences)


def _windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and at signs, whole words, without overlap."""
    start = end = -1
    for match in _ANCHOR.finditer(text):
        if match.start() - CONTEXT > end:
            if end >= 0:
                yield start, end
            start = max(match.start() - CONTEXT, end, 0)
        end = min(match.end() + CONTEXT, len(text))
    if end >= 0:
        yield start, end


def _plausible(kind: int, text: str) -> bool:
    """Whether an added span has the digits or signs that its kind needs."""
    digits = _digits(text)
    if kind == 0:
        return "@" in text and "." in text
    if kind == 1:
        return len(parts := re.findall("[0-9]+", text)) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 7 <= len(digits) <= 15


def find_all(texts: list[str | None], model: ChainModel) -> list[list[tuple[int, int, int, bool]]]:
    """Spans of each text: start, end, kind number, and whether the model added it. Added spans overlap no other."""
    out, places, sequences = [], [], []
    for i, text in enumerate(texts):
        found = []
        if text and _ANCHOR.search(text):
            found = [(*span, False) for span in find_patterns(text)]
            for start, end in _windows(text):
                spans = [m.span() for m in TOKEN.finditer(text, start, end)]
                places.append((i, spans))
                sequences.append(features(text, spans))
        out.append(found)
    added: dict[int, list] = {}
    for (i, spans), labels in zip(places, model.decode(sequences)):
        at = 0
        while at < len(labels):
            kind, stop = (int(labels[at]) - 1) // 2, at + 1
            if labels[at]:
                while stop < len(labels) and labels[stop] == 2 * kind + 2:
                    stop += 1
                start, end = spans[at][0], spans[stop - 1][1]
                if _plausible(kind, texts[i][start:end]):
                    added.setdefault(i, []).append((start, end, kind, True))
            at = stop
    for i, spans in added.items():
        taken = out[i]
        starts = np.array([s[0] for s in taken])
        reach = np.maximum.accumulate(np.array([s[1] for s in taken])) if taken else starts
        for span in spans:
            before = int(np.searchsorted(starts, span[1]))  # pattern spans that start before this one ends
            if not before or reach[before - 1] <= span[0]:
                out[i] = out[i] + [span]
        out[i] = sorted(out[i], key=lambda x: (x[0], x[2]))
    return out


def personal_spans(text: Column, spark) -> Column:
    """The spans of personal data in a text column (``SPANS``); positions count characters. A null text has none."""
    shared = spark.sparkContext.broadcast(train_model())

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = find_all(texts.to_pylist(), shared.value)
        rows = [[{"kind": KINDS[k], "start": s, "end": e, "added": a} for s, e, k, a in spans] for spans in found]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())])))

    return find(text.cast("string"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` (``SPANS``, by start and then kind) of every whole text; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), personal_spans(F.col("text"), docs.sparkSession).alias("found"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and each span of personal data in ``text`` replaced by its kind in brackets."""
    shared = docs.sparkSession.sparkContext.broadcast(train_model())

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        out = []
        for text, spans in zip(texts, find_all(texts, shared.value)):
            parts, at = [], 0
            for start, end, kind, _ in spans:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if spans else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", mask(F.col("text").cast("string")))
