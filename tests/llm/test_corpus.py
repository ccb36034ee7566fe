"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import math
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    jaccard_join,
    language_id,
    lm_score,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from tillroll.llm.store import new_folder
from tillroll.llm.words import lowered_words

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests, odd ones among them, with a column that no operator knows."""
    base = " ".join(f"word{k}" for k in range(100))
    near = base.replace("word50 ", "other ")
    texts = [base, base.upper(), near, "", None, " \t\n", "one two", "One  TWO", "ünïcode ☃ text", "x" * 5000, base + " end"]
    rows = [(k, text, "en" if k % 2 else None, "n") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string")


def texts_of(df):
    return {row["doc_id"]: row["text"] for row in df.collect()}


def shingles(text):
    words = lowered_words((text or "").encode())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(sets[k]), root[k]) for k in texts}


def test_near_copies_match_brute_force(spark, corpus):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    edited = []
    for k in range(40):  # copies with up to six changed words: some link to others only through the original
        words = base[:]
        for _ in range(rng.randrange(7)):
            words[rng.randrange(60)] = f"new{rng.randrange(9)}"
        edited.append((100 + k, " ".join(words), None, None))
    docs = corpus.union(spark.createDataFrame(edited, corpus.schema))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == brute_components(texts_of(docs))
    assert jaccard_join.jaccard_components(docs.limit(0)).collect() == []


def test_tokens_equal_the_library(corpus):
    ranks = byte_bpe.load_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = texts_of(corpus)
    for row in byte_bpe.encode_texts(corpus, RANKS).collect():
        text = texts[row["id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def weak_digest(text):
    """Takes all texts of one length for equal, so that hits have to be compared."""
    return F.char_length(text).cast("string")


def test_copies_survive_colliding_digests(spark, corpus):
    path = new_folder(spark, "documents")
    corpus.write.parquet(path)
    lower = {k: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for k, t in texts_of(corpus).items()}
    want = {k: max(j for j in lower if lower[j] == t) for k, t in lower.items()}
    for digest in (exact_dedup.sha256_digest, weak_digest):
        folder = new_folder(spark, "dedup")
        state = exact_dedup.fold_into_state(spark, path, corpus.schema, folder, digest=digest)
        got = exact_dedup.copies(corpus, state, digest=digest).collect()
        assert {r["id"]: r["keep_id"] for r in got} == want
        assert all(r["group_size"] == list(want.values()).count(r["keep_id"]) for r in got)
        again = exact_dedup.fold_into_state(spark, path, corpus.schema, folder, digest=digest)
        assert sorted(again.select("n").collect()) == sorted(state.select("n").collect())  # seen files are not counted twice


def test_repeated_rows_are_copies(spark):
    rows = [(1, "same"), (1, "same"), (1, "other"), (2, "SAME"), (2, "SAME"), (3, None), (3, None)]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"]) == [(1, "other"), (2, "SAME")]
    assert [r["doc_id"] for r in kept if r["text"] is None] == [3]


def test_secrets_are_found_in_place(spark):
    # Credentials made up for this test.
    key, run = "AKIA" + "ABCDEFGH12345678", "Zq8xW3vK9pL2mT7rB4nY6s"
    text = f'☃ Token = "{"0f" * 16}" and {key}; password: short; x {run} y'
    rows = [(1, text), (2, None), (3, "")] + [(k, f"secret={random.Random(k).randbytes(18).hex()} anothercommonname") for k in range(4, 40)]
    found = {r["id"]: r["spans"] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(secret_scan.KINDS[s["place"]], text[s["start"] : s["end"]]) for s in found[1]][:3] == [
        ("assign", 'Token = "' + "0f" * 16),
        ("hex", "0f" * 16),
        ("access", key),
    ]
    assert found[2] == found[3] == []


def test_random_strings_are_told_from_identifiers(spark):
    # Credentials and random strings made up for this test.
    rng = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    parts = ["user", "profile", "picture", "session", "handler", "account", "manager", "report", "invoice", "customer", "default", "settings"]
    name = lambda: "_".join(rng.sample(parts, 3))
    secrets = [f"token={rng.randbytes(16).hex()} {name()} {name()}" for _ in range(200)]
    planted = ["".join(rng.choices(letters, k=32)) for _ in range(100)]
    ordinary = [f"{name()}_{rng.choice(['2024', 'v2', '10'])}" for _ in range(100)]
    texts = [*secrets, *(f"see {run} here" for run in [*planted, *ordinary])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {s["value"] for r in secret_scan.scan_secrets(rows).collect() for s in r["spans"] if secret_scan.KINDS[s["place"]] == "random"}
    assert len(found.intersection(planted)) >= 90
    assert not found.intersection(ordinary)


def test_url_lists_hold_from_and_to_their_dates(spark):
    entries = spark.createDataFrame(
        [("bad.org", "block", "2024-02-01"), ("bad.org", None, "2024-03-01"), ("a.bad.org/x", "allow", "2024-01-01"), (None, "block", "2024-01-01")],
        "pattern string, verdict string, dated string",
    )
    urls = [("http://a.BAD.org/x/y", "2024-02-10"), ("http://a.bad.org/z", "2024-02-10"), ("http://bad.org", "2024-03-01"), ("http://bad.org", "2024-01-31"), (None, "2024-02-10"), ("nonsense", None)]
    captures = spark.createDataFrame([(k, *row) for k, row in enumerate(urls)], "id long, url string, fetched string")
    got = {r["id"]: r["verdict"] for r in url_filter.judge_captures(captures, entries, "id", "url", "fetched").collect()}
    assert got == {0: "allow", 1: "block", 2: None, 3: None, 4: None, 5: None}


def test_url_lists_keep_the_case_of_paths(spark):
    entries = spark.createDataFrame([("A.org/Foo", "block", "2024-01-01")], "pattern string, verdict string, dated string")
    urls = ["http://a.ORG/Foo/x", "http://a.org/foo"]
    captures = spark.createDataFrame([(k, url, "2024-02-01") for k, url in enumerate(urls)], "id long, url string, fetched string")
    got = {r["id"]: r["verdict"] for r in url_filter.judge_captures(captures, entries, "id", "url", "fetched").collect()}
    assert got == {0: "block", 1: None}


def test_url_lists_reach_any_depth(spark):
    deep = "a.org/" + "/".join("abcdefghijkl")
    entries = spark.createDataFrame([(deep, "block", "2024-01-01")], "pattern string, verdict string, dated string")
    captures = spark.createDataFrame([(0, f"http://{deep}/m", "2024-02-01"), (1, f"http://{deep[:-2]}", "2024-02-01")], "id long, url string, fetched string")
    got = {r["id"]: r["verdict"] for r in url_filter.judge_captures(captures, entries, "id", "url", "fetched").collect()}
    assert got == {0: "block", 1: None}


def test_languages_of_unseen_texts(spark):
    parts = {"a": ["the", "and", "with", "this"], "b": ["der", "und", "nicht", "ist"]}
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(parts["ab"[k % 2]], k=30)), "ab"[k % 2]) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.where("doc_id < 40"))
    asked = docs.union(spark.createDataFrame([(99, "12 !", None), (98, None, None)], docs.schema))
    got = {r["id"]: r["lang"] for r in language_id.identify_languages(asked, model).collect()}
    assert all(got[k] == lang for k, _, lang in rows) and got[99] == got[98] == "und"


def test_toxicity_reaches_unseen_misspellings(corpus):
    rng = random.Random(4)
    plain = [f"{a}{b}" for a in ("ba", "do", "mi", "re") for b in ("lan", "ton", "ver", "sel")]
    make = lambda bad: " ".join([*rng.choices(plain, k=40), *["rotten"] * bad]).encode()
    model = toxicity.fit([make(k % 2 * 3) for k in range(200)], [k % 2 for k in range(200)])
    score = lambda text: toxicity._scores(toxicity.pa.array([text]), toxicity._WordLogits(model), model.bias)[0]
    assert score(make(3)) > 0.7 > score(make(0))
    assert score(make(0) + b" rottten rottten rottten") > score(make(0)) + 0.2
    unspaced = "".join(plain).encode()  # a sentence without spaces, as some scripts write it
    assert score(unspaced + b"rottenrottenrotten" + unspaced) > score(unspaced + unspaced) + 0.05
    assert toxicity.score_toxicity(corpus, model).where("score between 0 and 1").count() == corpus.count()


def test_word_counts_and_model_prices(corpus):
    got = {r["id"]: r for r in lm_score.score_texts(corpus, F.col("doc_id") != 8).collect()}
    words = {k: [*lowered_words((t or "").encode()), b""] for k, t in texts_of(corpus).items()}
    counts = {}
    for k, own in words.items():
        for word in own if k != 8 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for k, own in words.items():
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert abs(got[k]["base_score"] - base) < 1e-6
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert got[k]["score"] < 0


def test_benchmark_windows_match_brute_force(spark, corpus):
    rng = random.Random(9)
    draw = lambda n: " ".join(rng.choices("abc", k=n))
    items = [(k, draw(rng.randrange(1, 9))) for k in range(12)] + [(50, None), (51, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpus.union(spark.createDataFrame([(100 + k, draw(30), None, None) for k in range(30)], corpus.schema))
    windows = {}
    for item, text in items:
        words = re.findall("[a-z]+", text or "")
        for k in range(max(1, len(words) - 4) if words else 0):
            windows.setdefault(tuple(words[k : k + 5]), set()).add(item)
    words_of = {k: re.findall("[a-z0-9\x80-\U0010ffff]+", (t or "").lower()) for k, t in texts_of(docs).items()}
    for most in (10_000, 8):  # one automaton, and several
        for row in decontaminate.benchmark_hits(docs, benchmark, window=5, max_words=most).collect():
            words = words_of[row["id"]]
            hit, owners = set(), set()
            for window, own in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        owners |= own
            assert (row["n_hit"], row["items"]) == (len(hit), sorted(owners))


def test_archives_return_every_payload(spark):
    border = "a\r\n\r\nWARC/1.0\r\nb"
    pages = [(1, "http://x/\r\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", border * 400), (5, "u", "WARC/1.0\r\n"), (6, "u", ""), (7, "u", "é\r\n" * 5000)]
    path = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=1024)
    chunks = warc.read_chunks(spark, path)
    assert chunks.where("record = 4").count() > 400  # cut inside every border
    got = {r["record"]: r for r in warc.read_payloads(chunks).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[page]["bytes"], got[page]["digest"]) == (len(payload), digest)
    assert {k: r["refers_to"] for k, r in got.items() if r["kind"] == "revisit"} == {2: 1, 6: 3}


def test_mixing_model_reads_words_in_order(spark):
    rng = random.Random(6)
    nouns, verbs = [f"{a}{b}o" for a in "bdfg" for b in ("al", "er", "in")], [f"{a}{b}s" for a in "klmn" for b in ("up", "ot", "ay")]
    texts = [" ".join(w for _ in range(40) for k in [rng.randrange(12)] for w in (nouns[k], verbs[k])) for _ in range(60)]
    mixed = texts[0].split()
    rng.shuffle(mixed)
    docs = spark.createDataFrame([*enumerate(texts), (60, " ".join(mixed))], "doc_id long, text string")
    got = {r["id"]: r for r in lm_score.score_texts(docs, F.col("doc_id").between(1, 59)).collect()}
    assert abs(got[0]["base_score"] - got[60]["base_score"]) < 1e-6
    assert got[0]["score"] > 0.8 * got[60]["score"]


def test_mixer_learns_from_every_training_text_and_no_other(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(("salt", "rice", "milk", "bread")) for _ in range(60)) for _ in range(40)]

    def mixer_and_scores(texts, monkey):
        taught = []
        learn = lm_score.learn_mixer
        monkey.setattr(lm_score, "learn_mixer", lambda blocks, answers: taught.append(learn(blocks, answers)) or taught[0])
        docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
        scores = {r["id"]: r["score"] for r in lm_score.score_texts(docs, F.col("doc_id") > 0).collect()}
        return taught[0], scores

    def run(texts):
        with pytest.MonkeyPatch.context() as monkey:
            return mixer_and_scores(texts, monkey)

    first, scores = run(texts)
    other, others = run([texts[0][::-1], *texts[1:]])  # only a text that is not for training changes
    assert (first.weights == other.weights).all() and all(scores[k] == others[k] for k in range(1, 40))
    for k in (2, 21):
        assert (first.weights != run([*texts[:k], texts[k][::-1], *texts[k + 1 :]])[0].weights).any()


def test_a_part_of_the_context_counts_fits_a_task():
    """All lists of a part meet in one task, which needs about a thousand times a byte of text in memory."""
    assert lm_score.PART_BYTES * 1000 <= 1 << 30 and lm_score.BLOCK_BYTES * 1000 <= 1 << 30


def test_mixing_model_is_a_probability():
    """All bytes that may follow a context share a chance of one."""
    texts = [b"ab", b"ac", b"ab", b"xy"]
    pairs, n = lm_score.np.unique(lm_score.context_pairs(texts), return_counts=True)
    asked = [b"a" + bytes([k]) for k in range(256)]
    own = lm_score.context_pairs(asked)
    every = lm_score.np.union1d(pairs, own)
    counts = lm_score.np.zeros(len(every), int)
    counts[lm_score.np.searchsorted(every, pairs)] = n
    known = lm_score.opinions(lm_score.path_counts(every, counts))
    scores, _ = lm_score.read_texts(asked, lm_score.np.searchsorted(every, own).T, known, lm_score.fresh_mixer())
    first, _ = lm_score.read_texts([b"a"], lm_score.np.searchsorted(every, lm_score.context_pairs([b"a"])).T, known, lm_score.fresh_mixer())
    assert abs(sum(10 ** (s - first[0]) for s in scores) - 1) < 1e-3


def test_large_context_counts_stay_exact():
    pairs, n = lm_score.np.array([256, 257, 258], lm_score.np.uint64), lm_score.np.array([1 << 25, 1, 1])
    counts = lm_score.path_counts(pairs, n)
    assert counts[0].tolist() == [(1 << 25) + 2] * 3 and counts[7].tolist() == [(1 << 25) + 1] * 2 + [1]
