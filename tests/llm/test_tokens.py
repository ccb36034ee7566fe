"""Whole-text coding and token alignment against the tokenizer libraries and a plain walk over the tokens."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm import alignment, boundary_bpe, byte_bpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: plain and odd texts, long runs, and strings of special tokens."""
    rng = random.Random(3)
    alphabets = ["ab ", "a=-\n\t ", "abcdefghijklmnopqrstuvwxyz'", "的一是不了人我在有 ", "ÃÂé 　", "0123456789,. "]
    drawn = ["".join(rng.choices(letters, k=n)) for letters in alphabets for n in (1, 7, 60, 900)]
    odd = [None, "", " ", "\n \n", "a<|endoftext|><|endoftext|> b", "<|endoftext|", "x" * 5000, "I'm▁here", "ﬁ é"]
    return dict(enumerate([*odd, *drawn, drawn[6], "The same words. The same words."]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "n") for k, t in texts.items()], "doc_id long, text string, ids string").repartition(3)


def test_whole_texts_equal_the_library(documents, texts):
    library = Tokenizer.from_file(VOCABULARY)
    rows = boundary_bpe.encode_whole_texts(documents, VOCABULARY).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == (texts[row["id"]] or "")
    assert boundary_bpe.encode_whole_texts(documents.limit(0), VOCABULARY).collect() == []


def test_broken_bytes_decode_as_the_library_does():
    coder, library = boundary_bpe.BoundaryBpe(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for ids in ([255, 300, 128, 129], [161, 162], [50256, 0, 222]):
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_no_token_reaches_across_a_boundary():
    coder = boundary_bpe.BoundaryBpe(VOCABULARY)
    piece = " Wörterbuchqxjzk的一".encode()
    fragments = coder.cut(piece)
    assert b"".join(fragments) == piece and len(fragments) > 2
    for left, right in zip(fragments, fragments[1:]):
        assert not any(left[-1:] + right[:1] in token for token in coder.tokens[:50256])


def walk(text, library, model, sizes, other_sizes):
    """Groups and linked pairs of one text, by walking along both rows of tokens."""
    first = library.encode(f" {text}", add_special_tokens=False).ids
    second = model.encode(text)
    links, groups, left, right, i, j, end, other = Counter(), [], [], [], 0, 0, 0, 0
    while i < len(first) and j < len(second):
        links[first[i], second[j]] += 1
        a, b = end + sizes[first[i]], other + other_sizes[second[j]]
        if a <= b:
            left, end, i = [*left, str(first[i])], a, i + 1
        if b <= a:
            right, other, j = [*right, str(second[j])], b, j + 1
        if a == b:
            groups.append(f"{','.join(left)}|{','.join(right)}")
            left, right = [], []
    return first, second, groups, links


def test_alignment_matches_a_walk(documents, texts):
    library, model = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    pieces, sizes = alignment.piece_bytes(model), [len(t) for t in boundary_bpe.BoundaryBpe(VOCABULARY).tokens]
    want, counts = {}, Counter()
    for k, text in texts.items():
        kept = text and b"".join(pieces[i] for i in model.encode(text)) == f" {text}".encode()
        want[k] = walk(text, library, model, sizes, [*map(len, pieces)]) if kept else ([], [], [], Counter())
        counts.update(want[k][3].keys())
    assert sum(not groups for _, _, groups, _ in want.values()) < len(texts) / 2
    highest = Counter()
    for (first, _), n in counts.items():
        highest[first] = max(highest[first], n)
    groups = {r["id"]: r["groups"] for r in alignment.aligned_groups(documents, VOCABULARY, PIECES).collect()}
    assert groups == {k: ";".join(found) for k, (_, _, found, _) in want.items()}
    for row in alignment.alignment_counts(documents, VOCABULARY, PIECES).collect():
        first, second, found, links = want[row["id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(first), len(second), len(found), links.total())
        assert row["n_best"] == sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        assert row["count_sum"] == sum(n * counts[pair] for pair, n in links.items())
        assert bool(row["groups_sha256"]) == bool(found)


def test_alignment_keeps_few_blocks_in_a_file(documents, monkeypatch):
    """Blocks are large rows, and Parquet holds the rows of a file in memory by the hundred."""
    saved, limits = alignment.saved, {}
    monkeypatch.setattr(alignment, "saved", lambda df, name, **options: limits.update({name: options}) or saved(df, name, **options))
    alignment.alignment_counts(documents, VOCABULARY, PIECES)
    assert 1 <= limits["alignment"]["maxRecordsPerFile"] <= 4
    rows = saved(documents.coalesce(1), "few-rows", maxRecordsPerFile=2)
    assert len(rows.inputFiles()) == (documents.count() + 1) // 2


def test_alignment_without_tokens(documents):
    empty = documents.where("text is null or text = ''")
    assert {r["n_links"] for r in alignment.alignment_counts(empty, VOCABULARY, PIECES).collect()} == {0}
    assert alignment.alignment_counts(documents.limit(0), VOCABULARY, PIECES).collect() == []


def test_ranked_merges_equal_the_library(documents, texts):
    ranks = byte_bpe.load_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for most in (0, 20, byte_bpe.FREQUENT):  # without pieces encoded up front, with a few, and with all that repeat
        for row in byte_bpe.encode_texts(documents, RANKS, most_frequent=most).collect():
            text = texts[row["id"]] or ""
            assert row["ids"] == library.encode_ordinary(text)
            assert (bytes(row["decoded"]), row["n_tokens"]) == (text.encode(), len(row["ids"]))
    assert byte_bpe.encode_texts(documents.limit(0), RANKS).collect() == []
