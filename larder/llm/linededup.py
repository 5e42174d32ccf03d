"""Removal of lines that repeat earlier lines of the corpus, exactly or nearly.

A line's tokens are its five-word shingles; a line of fewer words, or in a script
without spaces, has its whole word sequence as its one token. Two lines match when their token sets
have a Jaccard similarity of at least ``percent``. The join that finds matches orders
the tokens of each line by rarity: similar lines share one of their first tokens
(prefix filter), have similar sizes (length filter), and enough tokens left after the
shared one (positional filter). What remains is verified on the whole sets.

Tokens are made and counted in numpy; joins, verification and removal are DataFrame
operations. Each distinct line is indexed once, however many copies it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored, text_groups
from larder.llm.hubs import differing_tokens, pairs_apart
from larder.llm.rareindex import Sets, may_match, rare_tokens
from larder.llm.shingles import set_keys, shingle_groups_of

#: Lines of fewer characters, white space aside, are brackets, rules, list marks or a "Yes.": repeats of them are no copies.
SHORTEST = 5
#: Lines with a common token of which every two are candidates; more are compared by way of a hub.
PAIRED_LINES = 16


class _LineReader:
    """Token sets of the lines of texts, in groups; lines of fewer than ``shortest`` characters are left out."""

    def __init__(self, shortest: int):
        self.long_enough = re.compile(rf"(?:[^\x20\x09-\x0D][\x20\x09-\x0D]*){{{max(shortest, 1)}}}")

    def places(self, texts: list[str | None]) -> tuple[list[int], list[int], list[str]]:
        """Of each line: the text's place in the list, the line's number there, and the line in lower case."""
        found = [(i, k, line) for i, text in enumerate(texts) for k, line in enumerate((text or "").lower().split("\n")) if self.long_enough.search(line)]
        return tuple(map(list, zip(*found))) if found else ([], [], [])

    def sets(self, batch: pa.RecordBatch) -> Iterator[Sets]:
        for group in text_groups([batch]):
            for tokens, sizes in shingle_groups_of(self.places(group.column("text").to_pylist())[2]):
                yield set_keys(tokens, sizes), sizes, tokens


def _known_lines(docs: DataFrame, reader: _LineReader) -> DataFrame:
    """A row per line: where it is, the key of its token set and the set's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            owners, numbers, lines = reader.places(batch.column("text").to_pylist())
            if lines:
                keys, sizes = (np.concatenate(x) for x in zip(*((set_keys(*group), group[1]) for group in shingle_groups_of(lines))))
                ids = batch.column("doc_id").take(pa.array(owners))
                yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(keys), pa.array(sizes, pa.int32())], names=["doc_id", "line_no", "line", "n"])

    return docs.mapInArrow(run, "doc_id long, line_no int, line long, n int")


def _sets_of(wanted: DataFrame, reader: _LineReader) -> DataFrame:
    """``line`` and ``tokens`` of the lines whose keys are in the ``lines`` of their text's row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            lines = batch.column("lines").flatten().to_numpy()
            for keys, sizes, tokens in reader.sets(batch):
                first = np.zeros(len(keys), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                first &= np.isin(keys, lines)
                ends = pa.array(np.append(0, np.cumsum(sizes[first])), pa.int32())
                own = pa.ListArray.from_arrays(ends, pa.array(tokens[np.repeat(first, sizes)].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(keys[first]), own], names=["line", "tokens"])

    return wanted.mapInArrow(run, "line long, tokens array<long>")


def repeated_lines(docs: DataFrame, work: str, percent: int = 80, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of every line that has an earlier match, in order of ``doc_id`` and line.

    ``work`` is a new shared folder.
    """
    reader = _LineReader(shortest)
    known = stored(_known_lines(docs, reader), f"{work}/lines")
    origin = known.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("origin"), F.count("*").alias("copies"))
    total = known.agg(F.sum("n")).first()[0] or 0
    index = stored(rare_tokens(docs, reader.sets, total, percent, halved=True).withColumnRenamed("node", "line"), f"{work}/tokens")
    shared = stored(index.join(origin.drop("copies"), "line"), f"{work}/entries")

    columns = ["line", "n", "place", "origin"]
    side = lambda name: shared.select("token", *(F.col(c).alias(f"{name}_{c}") for c in columns))

    def earlier(pairs: DataFrame) -> DataFrame:
        """Each line with an earlier one that may be similar."""
        return pairs.where((F.col("b_origin") < F.col("a_origin")) & may_match(percent)).select("a_line", "b_line", "a_origin", "b_origin")

    def sets_for(pairs: DataFrame, name: str) -> DataFrame:
        ends = pairs.select(F.explode(F.array(*(F.struct(F.col(f"{x}_origin.doc_id").alias("doc_id"), F.col(f"{x}_line").alias("line")) for x in "ab"))).alias("end"))
        wanted = stored(ends.groupBy("end.doc_id").agg(F.collect_set("end.line").alias("lines")), f"{work}/{name}-wanted")
        return stored(_sets_of(docs.join(wanted, "doc_id").select("text", "lines"), reader), f"{work}/{name}-sets").dropDuplicates(["line"])

    def matched(pairs: DataFrame, name: str) -> DataFrame:
        """Lines whose earlier candidate is similar."""
        both = stored(pairs.distinct(), f"{work}/{name}-pairs")
        sets = sets_for(both, name)
        both = both.join(sets.toDF("a_line", "a_tokens"), "a_line").join(sets.toDF("b_line", "b_tokens"), "b_line")
        common = F.size(F.array_intersect("a_tokens", "b_tokens"))
        similar = common * (100 + percent) >= (F.size("a_tokens") + F.size("b_tokens")) * percent
        return stored(both.where(similar).select(F.col("a_line").alias("line")).distinct(), f"{work}/{name}")

    # Most near copies match the earliest line with a token; only the others are compared with all earlier ones.
    earliest = shared.groupBy("token").agg(F.min(F.struct("origin", "line", "n", "place")).alias("e"), F.count("*").alias("lines"))
    earliest = stored(earliest.select("token", "lines", *(F.col(f"e.{c}").alias(f"b_{c}") for c in columns)), f"{work}/earliest")
    led = matched(earlier(side("a").join(earliest, "token")), "led")
    left = side("a").join(led.select(F.col("line").alias("a_line")), "a_line", "left_anti")
    left = stored(left.join(earliest.select("token", "lines"), "token"), f"{work}/left")
    near = earlier(left.where(F.col("lines") <= PAIRED_LINES).join(side("b"), "token"))

    # Where many lines share a token, the earliest is the hub through which candidates are found.
    many = earliest.where(F.col("lines") > PAIRED_LINES).join(left.select("token").distinct(), "token", "left_semi")
    spokes = side("a").join(many, "token").where("a_line != b_line").select("a_line", "b_line", "a_origin", "b_origin")
    spokes = stored(spokes.distinct(), f"{work}/spokes")
    sets = sets_for(spokes, "spokes")
    spoken = spokes.select(F.col("a_line").alias("node"), F.col("b_line").alias("hub"), F.col("a_line").alias("group"))
    differing = differing_tokens(spoken.join(sets.toDF("node", "tokens"), "node").join(sets.toDF("hub", "hub_tokens"), "hub"), percent)
    differing = stored(differing, f"{work}/differing")
    origins = spokes.select("a_line", "a_origin").distinct()
    apart = pairs_apart(differing, percent).toDF("a_line", "b_line").join(origins, "a_line").join(origins.toDF("b_line", "b_origin"), "b_line")
    ends = [F.struct(F.col(f"{x}_origin").alias("origin"), F.col(f"{x}_line").alias("line")) for x in "ab"]
    apart = apart.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b")).select("a.line", "b.line", "a.origin", "b.origin")
    apart = apart.toDF("a_line", "b_line", "a_origin", "b_origin").join(left.select("a_line").distinct(), "a_line", "left_semi")
    rest = matched(near.union(apart), "rest").union(differing.where("near").select("node"))

    similar = led.union(rest).distinct().withColumn("similar", F.lit(True))
    matching = stored(origin.join(similar, "line", "left").where("copies > 1 OR similar"), f"{work}/matching")  # stored, so that the join can split a common line
    judged = known.select("doc_id", "line_no", "line").join(matching, "line")
    first = (F.col("origin.doc_id") == F.col("doc_id")) & (F.col("origin.line_no") == F.col("line_no"))
    return judged.where(~first | F.col("similar")).select("doc_id", "line_no")


def remove_repeated_lines(docs: DataFrame, work: str, percent: int = 80, shortest: int = SHORTEST) -> DataFrame:
    """``docs``, all rows and columns, with ``text`` rid of the lines that match earlier ones.

    Lines of fewer than ``shortest`` characters, white space aside, are no evidence of
    copying: they stay. With 0, only blank lines do.
    A text of which every line goes is left empty. A null text stays null. Rows with
    the same ``doc_id`` count as one document, and without a ``doc_id`` a text stays
    as it is. ``work`` is a new shared folder.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    gone = repeated_lines(texts, work, percent, shortest).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("row"))
    joined = rows.join(gone, rows["key"] == gone["doc_id"], "left").select("row", "gone")
    numbers = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    kept = lambda lines: F.array_join(F.transform(numbers(lines), lambda i: F.get(lines, i)), "\n")
    left = F.transform(F.array(F.split("row.text", "\n")), kept)[0]  # an array of one, so that the text is split once
    text = F.when(F.col("gone").isNull() | F.col("row.text").isNull(), F.col("row.text")).otherwise(left)
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
