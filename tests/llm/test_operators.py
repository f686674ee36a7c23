"""Corpus operators against brute-force versions, exact round trips and held-out labels."""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm import bpe, chat_format, fingerprints, near_dedup, packing, quality_rules, queries, secret_scan, suffix_dedup
from revlens.llm.neighbours import map_with_next

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    """Texts made up for these tests: empty, blank, very long, repeated, near copies, shared passages, odd characters."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(400)]
    write = lambda n: " ".join(pick.choices(vocabulary, k=n))
    passage, base = write(60), write(200).split()
    texts = [None, "", "  \n\t", "one", "One two", "é" * 130 + " \U0001f600 naïve", write(20_000), "ab" * 300, "x\ny\nx\nx\n", write(30) + " $$ <b> #"]
    texts += [f"{write(40)} {passage} {write(30)}" for _ in range(4)] + [texts[-1]] * 3 + [f"{write(10)}\n{write(9)} " * 4]
    for changed in (1, 2, 4, 8, 20):
        near = list(base)
        for _ in range(changed):
            near[pick.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Columns other than id and text have names that operators may use inside."""
    rows = [(k * 3 + 1, t, "extra", 7, k) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, node bigint, bucket int").repartition(3).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_near_duplicates_equal_brute_force(docs):
    for width, least in ((3, 85), (5, 80)):
        sets, root = {}, {}
        for doc, text in texts_of(docs).items():
            words = WORD.findall(text.lower())
            sets[doc] = {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1 if words else 0))}
            root[doc] = doc
        for a in sorted(sets):
            for b in sorted(sets):
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) and root[a] != root[b]:
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if v == high else v for k, v in root.items()}
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, width, least).collect()}
        assert got == {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def test_links_connect_the_same_groups_as_all_pairs():
    pick = np.random.default_rng(3)
    for _ in range(40):
        base, sets = [pick.integers(1, 2**63, 50, dtype=np.uint64) for _ in range(3)], []
        for _ in range(30):
            one = base[pick.integers(3)].copy()
            change = pick.random(50) < pick.choice([0, 0.04, 0.1])
            one[change] = pick.integers(1, 2**63, change.sum(), dtype=np.uint64)
            sets.append(np.unique(one))
        wanted = [(a, b) for a in range(30) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
        groups = []
        for links in (wanted, near_dedup.links_within(sets, 85)):
            label = np.arange(30)
            for a, b in links:
                label[label == max(label[a], label[b])] = min(label[a], label[b])
            groups.append(label.tolist())
        assert groups[0] == groups[1]


def test_repeated_strings_equal_brute_force(docs):
    seen, want = set(), {}
    for doc, text in sorted(texts_of(docs).items()):
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            piece = raw[at:at + 100]
            gone[at:at + 100] |= piece in seen
            seen.add(piece)
        want[doc] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == want and any(len(want[k]) < len(t.encode()) for k, t in texts_of(docs).items())


def test_a_line_in_many_documents_is_not_merged_at_once(spark, monkeypatch):
    # made-up texts around a shared line shorter than a window, and around a longer one
    pick, most = random.Random(8), suffix_dedup.MOST_CONTENTS
    write = lambda n: "".join(pick.choices("abcdefghijklmnop ", k=n))
    lines = write(90), write(130)
    texts = [write(110) + lines[k % 2] + write(110) for k in range(2 * most + 600)]
    texts += [write(50) + texts[k][40:260] for k in range(0, 40)]
    seen, want = set(), {}
    for doc, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            gone[at:at + 100] |= text[at:at + 100] in seen
            seen.add(text[at:at + 100])
        want[doc] = "".join(c for c, g in zip(text, gone, strict=True) if not g)
    merged, real = [], suffix_dedup.map_arrow

    def watched(df, start, schema):
        if {"gram", "content"} <= set(df.columns):
            merged.append(df.groupBy("gram").count().agg(F.max("count")).first()[0])
        return real(df, start, schema)

    monkeypatch.setattr(suffix_dedup, "map_arrow", watched)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.kept.decode() for r in suffix_dedup.remove_repeats(rows).collect()} == want
    assert len(merged) == 1 and (merged[0] or 0) <= most


def test_secrets_of_known_formats_are_found(spark):
    # made-up credentials in made-up text
    text = 'say Password = "hunter22x" then AKIA' + "Q7" * 9 + " and " + "0a1b" * 7 + " token: abc"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "plain words only, nothing hidden here"), (1, text)], "doc_id bigint, text string")
    found = secret_scan.scan(rows, secret_scan.train(rows)).select("doc_id", secret_scan.spans_text(F.col("spans")).alias("s"), "spans").collect()
    assert len(found) == 5
    for row in found:
        known = [(s.kind, text[s.start:s.end]) for s in row.spans if s.kind != "random"]
        assert [k for k, _ in known] == (["assign", "access", "hex"] if row.doc_id == 1 else [])
        assert "hunter22x" in known[0][1] if row.doc_id == 1 else row.s == ""


def test_random_strings_are_told_from_identifiers(spark, sf001):
    model = secret_scan.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = lambda texts: [bool(secret_scan.random_spans(text, model, [])) for text in texts]
    # made-up keys and names, none of them from the samples that the model has seen
    keys = secret_scan.random_samples(1000, 100)
    assert np.mean(found(keys)) > 0.9
    names = ["getUserAccountById2024", "iPhone15ProMaxCase256GB", "xxxxxxxxxxxxxxxxxxxx1", "release_candidate_2024_final", "src/main/resources/log4j2"]
    assert not any(found(names))


def test_a_very_long_run_of_letters_takes_little_time():
    model = secret_scan.Model(np.zeros((67, 67)), 1.0)
    assert secret_scan.random_spans("a" * 10_000_000, model, []) == []
    assert len(secret_scan.random_spans("a1" * 5_000_000, model._replace(level=0.0), [])) == 1


def test_tokens_equal_the_tokenizers_library(docs):
    library, texts = Tokenizer.from_file(TOKENIZER), texts_of(docs)
    for row in bpe.encode_decode(docs, TOKENIZER).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_holds_every_token_once(docs):
    library, pieces, places = Tokenizer.from_file(TOKENIZER), collections.defaultdict(list), collections.defaultdict(list)
    for row in packing.pack(docs, TOKENIZER).collect():
        pieces[row.doc_id].append((row.start, np.frombuffer(row.token_ids, "<u4").tolist()))
        places[row.sequence_id].append((row.offset, row.length))
    for doc, text in texts_of(docs).items():
        joined = []
        for start, ids in sorted(pieces[doc]):
            assert start == len(joined)
            joined += ids
        assert joined == library.encode(text, add_special_tokens=False).ids + [1]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_packing_cuts_few_documents_and_pads_nothing():
    pick = np.random.default_rng(6)
    for sizes in (pick.lognormal(6, 1, 3000).astype(int) + 1, np.full(500, 1500), np.full(5000, 1), np.array([2048, 4096, 3]), np.zeros(0, int)):
        packer = packing.HarmonicPacker(2048, 0)
        most_held = 0
        for doc, size in enumerate(sizes.tolist()):
            packer.add(doc, np.arange(size))
            most_held = max(most_held, sum(packer.sizes))
        packer.finish()
        starts, lengths = collections.defaultdict(list), collections.Counter()
        for doc, start, ids, total, sequence, offset in packer.placed:
            assert offset == lengths[sequence] and total == sizes[doc] and ids[0] == start
            starts[doc].append((start, len(ids)))
            lengths[sequence] += len(ids)
        for doc, size in enumerate(sizes.tolist()):
            assert sum(n for _, n in starts[doc]) == size and len({s for s, _ in starts[doc]}) == len(starts[doc])
        assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths.values())
        assert most_held < 2048 * 2 * 2048**0.5
        if len(sizes) == 3000:
            fit = [doc for doc in starts if sizes[doc] <= 2048]
            assert np.mean([len(starts[doc]) > 1 for doc in fit]) < 0.05


def test_chat_format_reads_back(spark):
    # made-up turns; some hold control strings of chat templates
    turns = [(1, 0, "user", "a <|end|> b\\"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None), (2, None, None, ""), (2, 5, "assistant", "\\<|x"), (None, 1, "user", "hi")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    out = chat_format.format_conversations(rows)
    got = {r.conv_id: r for r in out.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned")).collect()}
    for conv, row in got.items():
        want = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in row.turns] == want
        assert row.learned == "".join(t for r, t in want if r == "assistant")


def test_text_statistics_equal_brute_force(docs):
    ratios = quality_rules.train(docs, docs.where("doc_id % 2 = 0"))
    texts, rows = texts_of(docs), quality_rules.judge(docs, ratios).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_all_trusted_texts_form_the_target(spark):
    texts = spark.range(45_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.col("id"), F.col("id") % 7).alias("text"))
    assert quality_rules.train(texts, texts).where("abs(value) > 1e-12").isEmpty()  # every text is trusted, so nothing sets them apart


def test_quality_rules_agree_with_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = spark.read.parquet(f"{root}/labels.parquet").where("toxic = 0").select("doc_id", "quality")
    rows = queries.document_quality_rules(spark, root).where("not base_failed").join(known, "doc_id").select("quality", "kept").collect()
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.05
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.99


def test_equal_texts_have_equal_fingerprints(docs):
    signed = fingerprints.fingerprint(docs.withColumn("other", F.concat("text", F.lit(" more"))), "text", "a", keep_text=True)
    rows = fingerprints.likeness(fingerprints.fingerprint(signed, "other", "b"), {"near": ("a", "b"), "self": ("a", "a")}).collect()
    by_text = collections.defaultdict(set)
    for row in rows:
        by_text[hashlib.sha256((row.text or "").encode()).digest()].add(row.a)
        assert row["self"] == 1.0 and 0 <= row.near <= 1
        assert len((row.text or "").split()) < 100 or row.near > 0.8
    assert all(len(prints) == 1 for prints in by_text.values())


def test_fingerprints_cover_texts_without_plain_common_words():
    # made-up texts: one without any common word, one whose common words have symbols stuck to them
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("bcdfghjk", k=7))
    for common in (lambda: word(), lambda: pick.choice(["the&&&", "THE!!", '"of', "(and)"])):
        words = [common() if k % 3 == 0 else word() for k in range(600)]
        tail, head = words[:450] + [word() for _ in range(150)], [word() for _ in range(10)] + words[10:]
        prints = []
        for text in (words, tail, head):
            prints.append(fingerprints.signature_sets(pa.array([" ".join(text)])))
        near_tail, near_head = (fingerprints.jaccard(prints[0], other)[0] for other in prints[1:])
        assert 0.45 < near_tail < 0.8 and 0.9 < near_head < 1


def test_similar_fingerprints_equal_brute_force(docs):
    prints = {r.doc_id: set(np.frombuffer(base64.b64decode(r.fingerprint), "<u4").tolist()) for r in fingerprints.fingerprint(docs).collect()}
    found = {r.doc_id: r for r in fingerprints.similar_documents(docs, 70).collect()}
    root = {doc: doc for doc in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and prints[a] and 100 * len(prints[a] & prints[b]) >= 70 * len(prints[a] | prints[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert {doc: r.component_id for doc, r in found.items()} == root and len(set(root.values())) < len(root) - 3
    assert all(r.n_signatures == len(prints[doc]) and r.kept == (root[doc] == doc) for doc, r in found.items())


def test_next_documents_equal_brute_force(docs):
    def compare(texts, places):
        whole = texts.to_pylist()
        return {"own": [whole[k] for k in places], "after": [whole[k + 1] for k in places]}

    for table in (docs, docs.where("doc_id = 7"), docs.where("doc_id < 0")):
        rows = map_with_next(table, compare, "own string, after string").collect()
        texts = sorted(texts_of(table).items())
        assert sorted((r.doc_id, r.own, r.after) for r in rows) == [(doc, text, texts[(k + 1) % len(texts)][1]) for k, (doc, text) in enumerate(texts)]


def test_languages_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).where("held_out").join(known, "doc_id").collect()
    assert rows and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_quality_of_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    rows = queries.document_quality_scores(spark, sf001).where("held_out").join(known, "doc_id").collect()
    assert rows and np.mean([r.quality == r.predicted for r in rows]) > 0.9


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    assert near_dedup.near_duplicates(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert secret_scan.scan(none, secret_scan.train(none)).count() == 0
    assert packing.pack(none, TOKENIZER).count() == 0
    assert quality_rules.judge(none, quality_rules.train(none, none)).count() == 0
    assert fingerprints.fingerprint(none).count() == 0
