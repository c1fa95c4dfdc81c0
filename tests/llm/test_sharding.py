import collections
import zlib

import numpy as np
import pytest

from vitrine.llm import queries, sharding
from vitrine.llm.tables import store


def _shuffled(frame, n, shards, seed=0, files=3):
    docs = store(frame([(i, f"text {i}", i % 2, "x") for i in range(n)],
                       "doc_id long, text string, slot long, cell string").repartition(files))
    return docs, sharding.shuffle(docs, shards, seed)


def test_every_row_gets_one_place_and_sizes_are_near_equal(frame, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 20)
    docs, dealt = _shuffled(frame, 503, 5)
    assert dealt.columns == ["doc_id", "text", "cell", "shard", "slot"]
    rows = dealt.collect()
    assert sorted(r.doc_id for r in rows) == list(range(503))
    assert all(r.text == f"text {r.doc_id}" for r in rows)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [100, 100, 101, 101, 101]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot)
                                                           for r in sharding.shuffle(docs, 5).collect()}


def test_small_empty_and_repeated_tables(frame):
    assert _shuffled(frame, 0, 4)[1].count() == 0
    assert sorted((r.shard, r.slot) for r in _shuffled(frame, 3, 4)[1].collect()) == [(0, 0), (1, 0), (2, 0)]
    same = store(frame([(None, None)] * 9, "doc_id long, text string"))
    assert len({(r.shard, r.slot) for r in sharding.shuffle(same, 2).collect()}) == 9
    with pytest.raises(ValueError):
        sharding.shuffle(store(frame([(i,) for i in range(9)], "doc_id long").coalesce(1)).filter("doc_id = 1"), 2)


def test_counts_follow_a_shuffle_of_all_rows():
    """Counts of blocks by shards against those of plain permutations, by mean and variance."""
    before, sizes = np.array([0, 10, 30, 60]), [20, 25, 15]
    drawn = np.array([[sharding.dealt(b, before, sizes, seed) for b in range(3)] for seed in range(3000)])
    assert (drawn.sum(axis=2) == np.diff(before)).all() and (drawn.sum(axis=1) == sizes).all()
    rng, owner = np.random.default_rng(1), np.repeat(range(3), sizes)
    plain = np.array([[np.bincount(p[a:b], minlength=3) for a, b in zip(before, before[1:])]
                      for p in (rng.permutation(owner) for _ in range(3000))])
    assert np.abs(drawn.mean(axis=0) - plain.mean(axis=0)).max() < 0.2
    assert np.abs(drawn.var(axis=0) - plain.var(axis=0)).max() < 0.35


def test_draws_beyond_the_limit_follow_the_same_law():
    rng = np.random.default_rng(2)
    own = [sharding.hypergeometric(rng, 40, 25, 20, limit=0) for _ in range(20000)]
    plain = rng.hypergeometric(40, 25, 20, 20000)
    shares = lambda x: np.bincount(x, minlength=21) / len(x)
    assert np.abs(shares(own) - shares(plain)).max() < 0.02
    assert abs(sharding.hypergeometric(rng, 10 ** 11, 10 ** 11, 10 ** 10) - 5 * 10 ** 9) < 10 ** 6


def test_documents_on_disk(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = queries.sharded_documents(spark, root).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert {r.shard for r in rows} == set(range(24)) and len(rows) == len(texts)
