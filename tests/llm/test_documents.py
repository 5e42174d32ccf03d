"""Operators on documents: results on small invented rows against brute force or the tokenizer libraries."""

from __future__ import annotations

import re
import tracemalloc
import zlib

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from larder.llm.bytebpe import SPLIT_PATTERN, encode_documents, read_ranks
from larder.llm.common import stored, text_groups
from larder.llm.language import fit, identify
from larder.llm.linededup import remove_repeated_lines
from larder.llm.packing import pack_documents, plan_patterns
from larder.llm.personal import find_patterns, find_personal_data
from larder.llm.queries import tokenizer_file
from larder.llm.rareindex import may_match, rare_tokens
from larder.llm.shinglejoin import first_by_hash, shingle_groups
from larder.llm.shingles import shingle_groups_of, shingle_sets
from larder.llm.tokenfiles import decode_ranks, encode_ranks, read_files, write_token_files
from larder.llm.tokens import WordEncoder
from larder.llm.wordhash import mix
from pyspark.sql import functions as F
from tokenizers import Tokenizer

COPIED = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
ENGLISH = "the river runs past the old mill and the children walk there with their dog every morning"
GERMAN = "der fluss fließt an der alten mühle vorbei und die kinder gehen dort jeden morgen mit dem hund"
#: Invented texts: null, empty, blank, copies, near copies, odd characters, a long one.
TEXTS = [
    None, "", " \n\t ", COPIED, COPIED.upper(), COPIED + " seventeen", f"{COPIED}\n{ENGLISH}", ENGLISH, ENGLISH, GERMAN,
    "Don't stop!! it's 12,5% <|endoftext|> …“x”", "a\tb\x1cc d e\n\n  f \n g", "İstanbul ΑΣ café 한국어 é", "few words", "few words",
    "x" * 3000, f"{GERMAN}\n{COPIED} and more", "mail a.b@example.org or +1 (555) 555-0100 from 10.0.0.1", "call 555-0143 now", "word, " * 30000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with further columns, some named like those that operators make."""
    rows = [(i, t, None if i % 4 == 3 else "de" if t == GERMAN else "en", i % 3, "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, gone string, node int").repartition(3)


def nothing(docs):
    return docs.where("doc_id < 0")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    own = words(text)
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def test_shingle_groups_match_brute_force(docs, scratch):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min([group[i], *(group[j] for j in range(len(TEXTS)) if similar(sets[i], sets[j]))]) for i in range(len(TEXTS))]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_groups(docs, f"{scratch}/a").collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(TEXTS))}
    assert shingle_groups(nothing(docs), f"{scratch}/b").count() == 0


def test_index_follows_the_counts_of_tokens(spark):
    """Tokens of one set alone take places but are left out; those that many sets have come last."""
    random = np.random.default_rng(0)
    rare, common = random.integers(0, 1 << 64, (2, 50), np.uint64)
    sets = [np.unique(np.concatenate([common, rare[i // 2 * 5 :][:5], random.integers(0, 1 << 64, 3, np.uint64)])) for i in range(20)]
    rows = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)] * 2, "node long, tokens binary").repartition(4)

    def read(batch):
        own = [np.frombuffer(t, np.uint64) for t in batch.column(1).to_pylist()]
        yield np.array(batch.column(0).to_pylist()), np.array([len(s) for s in own]), np.concatenate(own)

    found = {}
    for r in rare_tokens(rows, read, 0, 80).collect():
        found.setdefault(r["node"], {})[r["place"]] = np.array(r["token"]).astype(np.int64).view(np.uint64)
        assert r["n"] == 58
    assert set(found) == set(range(20))
    for node, places in found.items():
        assert sorted(places) == list(range(3, 12))  # 12 of 58 tokens are the prefix, the first 3 without a partner
        assert {int(places[i]) for i in range(3, 8)} == set(map(int, rare[node // 2 * 5 :][:5]))
    assert len({tuple(int(places[i]) for i in range(8, 12)) for places in found.values()}) == 1


def test_similar_sets_share_an_indexed_token(spark):
    """Also when half of the tokens come last: random sets with changed copies, against brute force."""
    random = np.random.default_rng(1)
    sets = []
    for _ in range(300):
        own = random.integers(0, 1 << 64, random.integers(1, 30), np.uint64)
        sets += [np.unique(own), np.unique(np.append(own[random.random(len(own)) > 0.1], random.integers(0, 1 << 64, random.integers(0, 3), np.uint64)))]
    rows = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "node long, tokens binary").repartition(5)

    def read(batch):
        own = [np.frombuffer(t, np.uint64) for t in batch.column(1).to_pylist()]
        yield np.array(batch.column(0).to_pylist()), np.array([len(s) for s in own]), np.concatenate(own)

    pairs = {(i, i + 1) for i in range(0, 600, 2) if 100 * (n := len(np.intersect1d(sets[i], sets[i + 1]))) >= 80 * (len(sets[i]) + len(sets[i + 1]) - n) and set(sets[i]) != set(sets[i + 1])}
    assert len(pairs) > 30
    for halved in (False, True):
        index = rare_tokens(rows, read, 3 << 21, 80, halved)
        a, b = (index.select("token", *(F.col(c).alias(f"{x}_{c}") for c in ("node", "n", "place"))) for x in "ab")
        assert pairs <= {tuple(r) for r in a.join(b, "token").where(may_match(80)).select("a_node", "b_node").collect()}


def test_token_orders_differ():
    tokens = np.unique(np.random.default_rng(0).integers(0, 1 << 64, 1000, np.uint64))
    by_hash = first_by_hash(tokens, 80)
    assert len(by_hash) == 201
    assert len(np.intersect1d(by_hash, tokens[np.argsort(mix(tokens))[:201]])) < 100


def test_repeated_lines_match_brute_force(docs, scratch):
    seen, expected = [], {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        long = [len("".join(words(line))) >= 5 for line in lines]
        kept = []
        for line, counts in zip(lines, long):
            own = shingles(line)
            kept.append(not (counts and any(similar(own, s) for s in seen)))
            seen += [own] if counts else []
        left = "\n".join(line for line, k in zip(lines, kept) if k)
        expected[i] = text if all(kept) else left
    cleaned = remove_repeated_lines(docs, f"{scratch}/a")
    assert cleaned.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == expected
    assert remove_repeated_lines(nothing(docs), f"{scratch}/b").count() == 0


def variants(count):
    """Copies of one made-up text, each with one to three other words at places that several share."""
    random = np.random.default_rng(1)
    texts = []
    for _ in range(count):
        changed = [f"word{i}" for i in range(60)]
        for place in random.choice(12, random.integers(1, 4), replace=False):
            changed[place * 5] = f"other{random.integers(0, 40)}"
        texts.append(" ".join(changed))
    return texts


def test_many_variants_of_one_text_match_brute_force_with_few_candidates(spark, scratch):
    texts = variants(400)
    sets = [shingles(t) for t in texts]
    links = [[j for j in range(len(texts)) if similar(sets[i], sets[j])] for i in range(len(texts))]
    group, before = list(range(len(texts))), None
    while group != before:
        before, group = group, [min(group[j] for j in near) for near in links]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: r["component_id"] for r in shingle_groups(rows, f"{scratch}/variants").collect()} == dict(enumerate(group))
    assert spark.read.parquet(f"{scratch}/variants/rest-pairs").count() < 5 * len(texts)


def test_many_variants_of_one_line_match_brute_force_with_few_candidates(spark, scratch):
    texts = [" ".join(f"word{i}" for i in range(60)), *variants(400)]
    sets = [shingles(t) for t in texts]
    expected = {i for i, own in enumerate(sets) if not any(similar(own, s) for s in sets[:i])}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r["doc_id"] for r in remove_repeated_lines(rows, f"{scratch}/lines").where("text != ''").collect()} == expected
    assert spark.read.parquet(f"{scratch}/lines/rest-pairs").count() < 5 * len(texts)


def test_lines_beside_a_repeated_one_stay(spark, scratch):
    notice = "this file may be used under the terms of the licence"  # made up for the test, like the texts below
    texts = [f"{notice}\nx = 1", f"{notice}\ndef area(r):\n    return r * r", f"{notice}\n春の海\nひねもすのたり", f"{notice}\n \u3000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {0: texts[0], 1: "def area(r):\n    return r * r", 2: "春の海\nひねもすのたり", 3: " \u3000"}
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs, f"{scratch}/a").collect()} == left
    assert {r["doc_id"] for r in corpus_pipeline.fresh_lines(spark, docs, "").collect()} == {0, 1, 2}


def test_many_repeated_lines_of_one_document_go(spark, scratch):
    texts = ["\n".join(f"line number {i}" for i in range(100_000)), "\n".join(f"LINE number {i}\n}}" for i in range(100_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs, f"{scratch}/a").collect()}
    assert left == {0: texts[0], 1: "\n".join(["}"] * 100_000)}
    few = docs.select("doc_id", F.lit("}\n\n}").alias("text"))
    assert [r["text"] for r in remove_repeated_lines(few, f"{scratch}/b", shortest=0).orderBy("doc_id").collect()] == ["}\n", ""]


def test_repeated_lines_of_few_words_go(spark, scratch):
    shared = ["All rights reserved.", "吾輩は猫である。名前はまだ無い。", "}", "Read more"]
    docs = spark.createDataFrame([(0, "\n".join(shared)), (1, "\n".join([*shared, "Read on", "名前はまだ無い。"])), (2, "all  rights RESERVED.")], "doc_id long, text string")
    left = {0: "\n".join(shared), 1: "}\nRead on\n名前はまだ無い。", 2: ""}
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs, f"{scratch}/a").collect()} == left


def test_packing_places_every_id_once(docs, scratch):
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces = pack_documents(docs, f"{scratch}/a", tokenizer_file("word_bpe_49k.json"), end_id=2, size=512).collect()
    ids, used = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(own) and p["length"] * 4 == len(p["ids"]) and p["ids_crc32"] == zlib.crc32(p["ids"])
        own += np.frombuffer(p["ids"], "<u4").tolist()
        used.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    assert sorted(used) == list(range(len(used)))
    for spans in used.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert ends[-1] <= 512 and [o for o, _ in sorted(spans)] == [0, *ends[:-1]]
    assert pack_documents(nothing(docs), f"{scratch}/b", tokenizer_file("word_bpe_49k.json"), end_id=2).count() == 0


def test_patterns_hold_the_histogram():
    patterns = plan_patterns({10: 3, 7: 5, 3: 4, 1: 9}, 10)
    assert sum(n * lengths.count(7) for n, lengths in patterns) == 5 and sum(n * lengths.count(1) for n, lengths in patterns) == 9
    assert all(sum(lengths) <= 10 for _, lengths in patterns)


def test_byte_bpe_matches_the_library(docs):
    text = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(text), special_tokens={})
    rows = encode_documents(docs, text).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        own = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(own)
        assert bytes(row["decoded"]) == own.encode() and row["n_tokens"] * 4 == len(row["ids"])
    assert encode_documents(nothing(docs), text).count() == 0


def test_token_files_give_back_what_was_written(docs, scratch):
    definition = tokenizer_file("word_bpe_49k.json")
    files, folder = write_token_files(docs, f"{scratch}/a", definition, end_id=1, file_ids=20000)
    assert files.count() > 1
    tokenizer, start = Tokenizer.from_str(definition), 0
    tokenizer.encode_special_tokens = True
    for row in sorted(read_files(files, folder).collect()):
        ids = [*tokenizer.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    files, folder = write_token_files(nothing(docs), f"{scratch}/b", definition, end_id=1)
    assert read_files(files, folder).count() == 0


def test_ranks_of_every_size_survive_coding():
    ranks, counts = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32), np.array([3, 0, 4])
    assert (decode_ranks(*encode_ranks(ranks, counts), counts) == ranks).all()


def test_languages(docs, spark):
    rows = [(i, f"{' '.join(np.random.default_rng(i).permutation(t.split()))}", lang) for i in range(120) for t, lang in [((ENGLISH, "en"), (GERMAN, "de"))[i % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify(docs, fit(labelled)).collect()}
    assert [found[i]["lang_pred"] for i in (7, 8, 9)] == ["en", "en", "de"]
    assert all(found[i]["lang_pred"] == "und" and not found[i]["accepted"] for i in (0, 1, 2))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in identify(docs, fit(nothing(labelled))).collect()} == {"und"}


def test_held_out_language_accuracy(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(rows.where("doc_id % 3 = 0"), fit(rows.where("doc_id % 3 != 0"))).join(rows.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_personal_data(docs):
    found = {r["doc_id"]: [(s["kind"], s["added"], TEXTS[r["doc_id"]][s["start"] : s["end"]]) for s in r["found"]] for r in find_personal_data(docs).collect()}
    assert found.pop(17) == [("email", False, "a.b@example.org"), ("phone", False, "+1 (555) 555-0100"), ("ip", False, "10.0.0.1")]
    assert found.pop(18) == [("phone", True, "555-0143")]
    assert not any(found.values())


@pytest.mark.parametrize("text", ["a@b.c@d.e", "@@x@y.z", "1.2.3.4.5.6.7.8", "1.2.3.999", "9" * 50000, "+" * 50000, "4000 1234 5678 9017 1", "a@b", "+1+2 345 678 90"])
def test_patterns_match_plain_expressions(text):
    email = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = [m for m in re.finditer(r"(?<!\d)[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    assert [s for s in find_patterns(text) if s[2] < 2] == sorted([*email, *((*m.span(), 1) for m in ips)])


def test_pipeline_stages_keep_columns_and_take_empty_tables(docs, spark, scratch):
    left = docs.withColumn("lang", docs["lang"])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing(docs), "").count() == 0
        before, left = left, stored(stage(spark, left, ""), f"{scratch}/{name}")
        assert name == "packing" or (left.columns == docs.columns and left.count() <= before.count())
    assert left.count() > 0


def test_zero_bytes_leave_other_texts_alone(spark, scratch):
    """Texts that end in zero bytes come first, so that a worker that mixes them up with others would remember them."""
    texts = ['"\x00 b\x00 b\x00 b\x00 b\x00', "b\x00\x00 x", "# c c c c", "issue # 5", "c x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    files, folder = write_token_files(docs, scratch, tokenizer_file("word_bpe_49k.json"), end_id=2)
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read_files(files, folder).collect()}
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    decoded = encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select("doc_id", "decoded").collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == dict(enumerate(texts))
    assert not len(np.intersect1d(*shingle_sets([texts[0], texts[2]])))


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(0, ENGLISH, None), (1, "12 %", None), (2, None, None), (3, ENGLISH, None), (3, ENGLISH, None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 3, 3]


def test_many_texts_take_little_memory_at_once():
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(400)) for i in range(1, 5001)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    tracemalloc.start()
    try:
        seen = 0
        for group in text_groups([batch]):
            seen += sum(len(sizes) for _, sizes in shingle_groups_of(group.column("text").to_pylist()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert seen == len(texts)
    assert peak < 60 << 20


def test_encoder_takes_little_memory_beside_its_ids():
    texts = [" ".join(f"w{i * k % 997}" for k in range(400)) for i in range(1, 3001)]
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    tracemalloc.start()
    try:
        ids, counts = encoder.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.sum() == len(ids)
    assert peak < 2 * ids.nbytes + (40 << 20)
