"""The text operators against brute force, exact round trips and held-out labels, on rows made for the tests."""

from __future__ import annotations

import random
import tracemalloc
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epimarket.llm import (
    decontaminate, language, line_dedup, near_duplicates, pair_bpe, pseudo_likelihood, quality, suffix_dedup,
    token_files, toxicity)

RANDOM = random.Random(4)
WORDS = ["".join(RANDOM.choices("abcdeiou", k=RANDOM.randint(2, 7))) for _ in range(400)]
PASSAGE = " ".join(WORDS[:45])
SCHEMA = "doc_id long, text string, lang string, source string, text_hash string"


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, nulls, empty, odd and long texts."""
    base = prose(120)
    texts = [None, "", " \n ", "one", "two words", base, base, base.upper(), base + " end", base.replace(" ", "  ", 3),
             "intro\n" + PASSAGE + "\nmore", "other\n" + PASSAGE + "\nlast", PASSAGE + "\n" + PASSAGE, "a" * 5000,
             "é́ 中文 <|endoftext|> \U0001f600\x00x", prose(20000), "!!! ??? 123", *(prose(60) for _ in range(30))]
    rows = [(i + 1, t, "en" if i % 3 else None, "s" if i % 2 else None, "kept") for i, t in enumerate(texts)]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_every_operator_takes_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    vocabulary = pseudo_likelihood.common_words(none, 10)
    for result in (quality.adaptive_quality(none), language.predict_languages(none, language.fit_languages(none)),
                   decontaminate.find_leaks(none, items), near_duplicates.NearDuplicates().find(none),
                   pair_bpe.round_trip(none), suffix_dedup.remove_repeats(none), line_dedup.remove_runs(none),
                   pseudo_likelihood.score_likelihood(none, pseudo_likelihood.train_network(none, vocabulary), vocabulary),
                   toxicity.score_toxicity(none, toxicity.SentenceModel({}, 0.0))):
        assert result.count() == 0


def test_quality_signals_and_outliers(spark, docs, rows):
    found = quality.adaptive_quality(docs).collect()
    assert len(found) == len(rows)
    assert all(r.base_failed and not r.kept for r in found if r.n_words < 20)
    assert quality.text_signals("a b\na b\n \nc#") == (5, 6, 1, 3, 1, 0)
    eight = "a b c d e f g h"
    assert quality.text_signals(f"{eight} x {eight}")[5] == 16
    usual = [(i, prose(80), "en", "s", "") for i in range(40)]
    noisy = [(99, " ".join(w + "###" for w in prose(80).split()), "en", "s", "")]
    kept = {r.doc_id: r.kept for r in quality.adaptive_quality(spark.createDataFrame(usual + noisy, SCHEMA)).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_junk_does_not_widen_the_usual_range(spark):
    # Made-up junk: a tenth of the texts with a symbol after every word.
    made = [(i, " ".join(w + "#" * (i % 10 == 0) for w in prose(80).split()), "en", "s", "") for i in range(300)]
    for r in quality.adaptive_quality(spark.createDataFrame(made, SCHEMA)).collect():
        assert r.kept == (r.doc_id % 10 != 0)


def test_language_codes_on_held_out_texts(spark):
    letters = {"x": "abcde", "y": "fghij", "z": "klmno"}
    made = [(i, " ".join("".join(RANDOM.choices(letters[l], k=4)) for _ in range(12)), l, "s", "")
            for i in range(60) for l in [sorted(letters)[i % 3]]] + [(100, "12 !", "x", "s", ""), (101, None, None, None, None)]
    table = spark.createDataFrame(made, SCHEMA)
    model = language.fit_languages(table.filter("doc_id < 30"))
    for r in language.predict_languages(table, model).collect():
        assert r.language.lang_pred == ("und" if r.doc_id >= 100 else r.lang) and 0 <= r.language.score <= 1


def test_only_texts_in_no_known_language_are_rejected(spark):
    letters = {"x": "abcde", "y": "fghij", "z": "klmno"}
    made = [(i, " ".join("".join(RANDOM.choices(letters[l], k=4)) for _ in range(40)), l, "s", "")
            for i in range(90) for l in [sorted(letters)[i % 3]]]
    made += [(100, "12 !", None, "s", ""), (101, None, None, "s", ""), (102, "\u0436\u0449\u044f \u044e\u0448 " * 40, None, "s", "")]
    table = spark.createDataFrame(made, SCHEMA)
    predicted = language.predict_languages(table, language.fit_languages(table)).collect()
    assert all((r.language.lang_pred == "und") == (r.doc_id in (100, 101)) for r in predicted)
    kept = {r.doc_id for r in language.keep_identified(spark, table, "").collect()}
    assert kept == set(range(90))
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language.keep_identified(spark, unlabelled, "").collect()} == {*range(90), 102}


@pytest.mark.parametrize("limit", [16 << 20, 300])
def test_leaks_match_brute_force_whole_and_in_parts(spark, docs, rows, limit):
    items = [(1, " ".join(WORDS[3:20])), (2, "Two, WORDS!"), (3, None), (4, ""), (5, " ".join(WORDS[10:30])), (5, " ".join(WORDS[10:30]))]
    windows = {}
    for item, text in items:
        words = decontaminate.words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    want = {}
    for doc, text, *_ in rows:
        words, hit, own = decontaminate.words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    own |= windows[tuple(words[i:i + size])]
        want[doc] = (len(words), len(hit), sorted(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_leaks(docs, benchmark, limit).collect()
    assert len(got) == len(rows) and all((r.n_words, r.n_hit, r["items"]) == want[r.doc_id] for r in got)


def test_cutting_leaks_in_parts_equals_cutting_them_at_once(spark):
    items = [(i, " ".join(WORDS[40 * i:40 * i + 14])) for i in range(6)] + [(9, " ".join(WORDS[5:19]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    own = " ".join(WORDS[300:330])
    texts = [" ".join(t for _, t in items[:4]) + " " + own, own + " " + " ".join(WORDS[:19]), own, None, ""]
    table = spark.createDataFrame([(i, t, "en", "s", "kept") for i, t in enumerate(texts)], SCHEMA)
    for limit in (16 << 20, 100):
        got = {r.doc_id: (r.text, r.text_hash) for r in decontaminate.cut_leaks(table, benchmark, 0.5, limit).collect()}
        assert got == {1: (own + " ", "kept"), 2: (own, "kept"), 3: (None, "kept"), 4: ("", "kept")}


def test_near_duplicates_match_brute_force(docs, rows):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {doc: shingles(text) for doc, text, *_ in rows}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    top, before = {doc: doc for doc in sets}, None
    while top != before:
        before = dict(top)
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    for blocks in (1024, 2):
        found = near_duplicates.NearDuplicates(3, 85, block_docs=blocks).find(docs).collect()
        assert len(found) == len(rows)
        assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top[r.doc_id]) for r in found)


def test_fingerprints_keep_no_words():
    """What a task holds does not grow with the number of different words in its texts."""
    fingerprint = near_duplicates.NearDuplicates().printer()
    fingerprint("first")
    tracemalloc.start()
    for n in range(20):
        fingerprint(" ".join(f"w{n}x{i}" for i in range(5000)))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1 << 20


def test_tokens_match_the_tokenizer_library(spark, docs, rows, tmp_path):
    texts = {doc: text or "" for doc, text, *_ in rows}
    library = Tokenizer.from_str(pair_bpe.read_vocabulary(None, "byte_bpe_50k.json"))
    for r in pair_bpe.round_trip(docs).collect():
        assert np.frombuffer(r.tokens.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.tokens.decoded == texts[r.doc_id]
    library = Tokenizer.from_str(pair_bpe.read_vocabulary(None, "word_bpe_49k.json"))
    path, start = str(tmp_path / "tokens"), 0
    token_files.write_tokens(docs.dropDuplicates(["doc_id"]), path)
    for r in token_files.read_tokens(spark, path).orderBy("doc_id").collect():
        assert (r.start, r.ids) == (start, library.encode(texts[r.doc_id], add_special_tokens=False).ids + [2])
        start += r.n_tokens
    assert token_files.read_tokens(spark, path, [7]).count() == 1


def test_checksums_are_taken_without_a_copy_of_the_ids():
    ids = pa.array([np.arange(i, i + 1000, dtype=np.int32) for i in range(1000)], pa.list_(pa.int32()))
    tracemalloc.start()
    sums = token_files.id_checksum.func(ids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums.to_pylist() == [crc32(np.arange(i, i + 1000, dtype="<u4").tobytes()) for i in range(1000)]
    assert peak < ids.nbytes / 4


def test_chunks_match_the_tokenizer_library_on_odd_letters():
    spec = pair_bpe.read_vocabulary(None, "word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    # Made-up strings: letters that change length or form in lower case, combining marks, rare spaces, added tokens.
    letters = "aBcI\u0130\u0131J\u01f0\u030c\u03a3\u03c2\u1e9e\u212bE\u0301\u00e9'sStTd_-.,!$<|>1\u00bd\u00aa \t\n\x1c\x85\u3000\u4e2d\u023a\u01c5"
    texts = ["".join(RANDOM.choices(letters, k=RANDOM.randint(0, 30))) for _ in range(5000)]
    texts += ["It's we'll. <|endoftext|>A.<|startoftext|>,", None, ""]
    for text, ids in zip(texts, token_files.ChunkTokenizer(spec, 2, cached_chunks=1000).encode(texts, 5000), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]


def test_repeated_bytes_match_brute_force(docs, rows):
    seen, want = set(), {}
    for doc, text, *_ in sorted(rows[:-1]):
        raw = (text or "").encode()
        cut = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                cut[i:i + 100] = True
            seen.add(raw[i:i + 100])
        want[doc] = (len(raw), int(cut.sum()), sha256(np.frombuffer(raw, np.uint8)[~cut].tobytes()).hexdigest())
    got = suffix_dedup.remove_repeats(docs).collect()
    assert len(got) == len(rows) and all((r.n_bytes, r.n_removed, r.kept_sha256) == want[r.doc_id] for r in got)


def test_repeated_lines_go_from_later_documents_only(docs, rows):
    texts = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_runs(docs).collect()}
    assert texts[11] == (rows[10][1], 0) and texts[12] == ("other\nlast", 1) and texts[13] == ("", 2)
    assert texts[1] == (None, 0) and texts[2] == ("", 0)


def test_no_repeated_run_of_lines_is_left(spark):
    rng = random.Random(8)
    pool = ["a", "b c", "d e f", "g h i j k l m n", "o p q r s t u", ""]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 9))) for _ in range(120)]
    lines = [[(i, x) for i, x in enumerate(t.split("\n")) if x] for t in texts]
    seen, want = set(), []
    for own in lines:
        cut = []
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = tuple(x for _, x in own[i:j])
                if sum(len(x.split()) for x in run) >= 8 and run in seen:
                    cut.append((own[i][0], own[j - 1][0]))
            seen.update(tuple(x for _, x in own[i:j]) for j in range(i + 1, len(own) + 1))
        want.append(cut)
    table = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    for r in line_dedup.remove_runs(table, 8).collect():
        left = [x for i, x in enumerate(texts[r.doc_id].split("\n")) if not any(a <= i <= b for a, b in want[r.doc_id])]
        assert r.text == "\n".join(left), (texts[r.doc_id], want[r.doc_id])


def test_all_offending_sentences_are_located(spark):
    # Invented insults with made-up weights: one is toxic by itself, the other only several times.
    model = toxicity.SentenceModel({"zorgface": 4.0, "blip": 1.5}, -2.0)
    texts = ["You zorgface! All is well.\n Such a zorgface.", "A blip. So what. The blip? Blip", "A blip."]
    table = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    strong, weak, clean = toxicity.score_toxicity(table, model).orderBy("doc_id").collect()
    assert [(x.position, x.sentence) for x in strong.offending] == [(0, "You zorgface"), (28, "Such a zorgface")]
    assert strong.toxic_sentences == 2 and all(x.score > 0.8 for x in strong.offending)
    assert weak.predicted == 1 and weak.toxic_sentences == 0
    assert [(x.position, x.sentence) for x in weak.offending] == [(0, "A blip"), (17, "The blip")]
    assert clean.predicted == 0 and clean.offending == []


def test_network_probabilities_sum_to_one_and_prefer_real_order(spark):
    line = " ".join(WORDS[:12])
    table = spark.createDataFrame([(i, " ".join([line] * 30), "", "", "") for i in range(40)], SCHEMA)
    words = pseudo_likelihood.common_words(table, 15)
    network = pseudo_likelihood.train_network(table, words)
    around = np.array([[1, 2, 3, 4]])
    assert abs(sum(np.exp(network.log_probabilities(np.array([k]), around))[0] for k in range(network.tokens)) - 1) < 1e-4
    mixed = line.split()
    RANDOM.shuffle(mixed)
    test = spark.createDataFrame([(1, line, "", "", ""), (2, " ".join(mixed), "", "", ""), (3, None, "", "", "")], SCHEMA)
    scores = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_likelihood(test, network, words).collect()}
    assert scores[1] > scores[2] and scores[3] is None


def test_vocabulary_grows_with_the_corpus_and_rare_words_are_spelled(spark):
    texts = [" ".join(WORDS) + " rarely" * (i == 0) for i in range(20)]
    table = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts * 2)], SCHEMA)
    words = pseudo_likelihood.common_words(table, 20)
    assert set(WORDS) <= set(words) and "rarely" not in words
    network = pseudo_likelihood.train_network(table, words)
    # Made-up gibberish: both texts have one word outside the vocabulary.
    test = spark.createDataFrame([(1, "rarely", "", "", ""), (2, "xqzvwkjxqzvwkj" * 3, "", "", "")], SCHEMA)
    short, long = pseudo_likelihood.score_likelihood(test, network, words).orderBy("doc_id").collect()
    assert (short.n_tokens, short.n_unknown, long.n_tokens, long.n_unknown) == (1, 1, 1, 1)
    assert long.log_likelihood < 2 * short.log_likelihood < 0


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # Invented insults stand in for real ones.
    made = [(i, ". ".join([prose(8), "you zorgface" if i % 4 == 0 else prose(3), prose(8)]), "", "", "") for i in range(200)]
    table = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(101, None)], "doc_id long, toxic int")
    for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)).collect():
        assert r.predicted == int(r.doc_id % 4 == 0)
        assert not r.predicted or "zorgface" in r.worst_sentence


def test_only_pieces_that_may_share_text_are_sorted():
    """Pieces with one gram in common are left out of the suffix array, those with a whole string in common stay."""
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(40)]
    texts += [rng.choice("xyz") * 30 + t[100:250] + "".join(rng.choices("abcdefgh ", k=90)) for t in texts[:20]]
    pieces = {}
    for text in texts:
        for start, count, gram, _ in zip(*(a.tolist() for a in suffix_dedup.text_anchors(text, 100))):
            pieces[text[start:start + count + 99].encode()] = gram
            pieces.setdefault(b"#" * 84 + text[start:start + count + 99].encode()[count - 1:count + 15], gram)
    own = list(pieces)
    kept = set(suffix_dedup.may_share(own, list(pieces.values()), 100).tolist())
    strings = [{(p[i:i + 100]) for i in range(len(p) - 99)} for p in own]
    sharing = {i for i, a in enumerate(strings) for j, b in enumerate(strings) if i != j and a & b}
    assert sharing and sharing <= kept and len(kept) < len(own) / 2
