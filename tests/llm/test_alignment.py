import collections
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitrine.llm import alignment, queries
from vitrine.llm.perfect_hash import PerfectHash

TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "The  naïve cat\n\n日本語 42", " ", "", None, "▁ no way back",
         "plain <|endoftext|> text </s>", "x" * 400, "tab\tand 🙂 end", "the " * 3000, "\x00 odd"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def _byte_values():
    """The characters that stand for bytes in the vocabulary file, by byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def _brute(texts, tokenizers):
    a, b = tokenizers
    value = _byte_values()
    found, docs = [], collections.Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = (np.cumsum([len(x) for x in y]).tolist() for y in (bytes_a, bytes_b))
        starts_a, starts_b = [0, *ends_a], [0, *ends_b]
        links, j = [], 0
        for i, end in enumerate(ends_a):
            links += [(ids_a[i], ids_b[k]) for k in range(len(ids_b)) if starts_b[k] < end and ends_b[k] > starts_a[i]]
        cuts = [0, *sorted(set(ends_a) & set(ends_b))]
        groups = ";".join("|".join(",".join(str(t) for t, e in zip(ids, ends) if low < e <= high)
                                   for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))) for low, high in zip(cuts, cuts[1:]))
        found.append((len(ids_a), len(ids_b), len(cuts) - 1, links, groups))
        docs.update(set(links))
    best = collections.defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, n, len(links), sum(docs[x] == best[x[0]] for x in links), sum(docs[x] for x in links), groups)
            for n_a, n_b, n, links, groups in found]


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 30])
def test_equals_brute_force(frame, tokenizers, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    docs = frame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, a string, n_best int").repartition(3)
    rows = sorted(alignment.align_documents(docs, queries.vocabulary(), queries.word_pieces()).collect())
    assert [tuple(r[1:]) for r in rows] == _brute(TEXTS, tokenizers)


def test_empty_table_and_repeated_ids(frame, tokenizers):
    run = lambda rows: alignment.align_documents(frame(rows, "doc_id long, text string"), queries.vocabulary(), queries.word_pieces())
    assert run([]).count() == 0
    assert sorted(tuple(r[1:]) for r in run([(None, "one"), (None, "two words")]).collect()) == sorted(_brute(["one", "two words"], tokenizers))


def test_perfect_hash_numbers_its_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(1 << 31, size=100_000))
    hashed = PerfectHash(keys)
    assert sorted(hashed(keys).tolist()) == list(range(len(keys))) and hashed.size == len(keys)
    assert (hashed.keys()[hashed(keys)] == keys).all()
    assert (hashed(keys[:100] + (1 << 40)) == -1).all()
    assert (PerfectHash(keys[:0])(keys) == -1).all()
