import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import bpe, queries


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _texts():
    rng = random.Random(3)
    words = ["the", "Straße", "naïve", "don't", "x" * 40, "42", "日本語", "\n\n", "  ", "<|endoftext|>", "a b", "…"]
    made = [" ".join(rng.choices(words, k=n)) for n in (1, 5, 300, 3000)]
    return [*made, made[2] + " more", made[3], made[3], "", None, " " * 5000, "z" * 20000 + " end",
            "é" * 9000, "line\r\n\tline " * 900]


def test_ids_equal_those_of_whole_texts_and_decode_back(frame, reference):
    texts = _texts()
    docs = frame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    ranks = queries.vocabulary()
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        expected = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.n_tokens == len(expected)
        assert row.text == reference.decode(expected, skip_special_tokens=False)


def test_shared_passages_give_the_same_chunks():
    rng = random.Random(5)
    passage = " ".join(str(rng.random()) for _ in range(2000)).encode()
    data = [np.frombuffer(head + passage, np.uint8) for head in (b"short", b"quite another start, of its own ")]
    ends = [{len(x) - c for c in bpe.cut_points(x, np.array([0, len(x)])).tolist()} for x in data]
    assert len(ends[0] & ends[1]) >= 20
    assert len(ends[0] ^ ends[1]) <= 1


def test_empty_table_and_null_ids(frame):
    ranks = queries.vocabulary()
    assert bpe.encode(frame([], "doc_id long, text string"), ranks).count() == 0
    assert bpe.decode(frame([(1, None)], "doc_id long, ids binary"), ranks).first().text is None


def test_documents_on_disk(spark, data_dir, reference):
    root = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = queries.encoded_documents(spark, root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_long_runs_of_white_space(frame, reference):
    texts = ["a" + space * 1_001_000 + after for space, after in ((" ", "b"), ("\n", ""), (" ", "<|endoftext|>c"), ("　", " d"))]
    rows = bpe.encode(frame(list(enumerate(texts)), "doc_id long, text string"), queries.vocabulary()).collect()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode(texts[row.doc_id], add_special_tokens=False).ids
