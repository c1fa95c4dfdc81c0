"""Web archives and URL filters."""

import hashlib
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from vitrine.llm import queries, urls, warc

HTML = [None, "", "é" * 999, "é" * 999, "x" * 999, "x" * 999, "WARC/1.1\r\n\r\n" * 9000, "WARC/1.1\r\n\r\n" * 9000,
        "日本😀\r\n" * 20000, "<p>one</p>"]


def test_archives_give_back_every_page(spark, frame):
    rows = list(enumerate(HTML))
    pages = frame([(i, "http://x/\r\ny é" if i else None, h, 1) for i, h in rows], "page_id long, url string, html string, id int")
    folder = warc.new_folder(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    warc.write(pages, folder)
    found = warc.read(spark, folder).collect()
    assert len(found) == len(rows)
    expected = brute.stored_pages(rows)
    for r in found:
        payload = (HTML[r.page_id] or "").encode()
        assert (r.record_type, r.refers_to) == expected[r.page_id]
        assert r.payload_bytes == len(payload) and r.digest == hashlib.sha1(payload).hexdigest()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload


def test_rows_with_one_id_keep_their_own_payloads(spark, frame):
    a, b, c = "a" * 70000, "b" * 70000, "c" * 2000
    rows = [(1, "u", a), (1, "u", a), (1, "v", a), (1, "u", b), (None, "u", b), (None, "u", b), (2, "u", c), (3, "u", c), (2, "u", b)]
    folder = warc.new_folder(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    warc.write(frame(rows, "page_id long, url string, html string"), folder)
    found = Counter((r.page_id, r.refers_to, r.digest, r.payload and bytes(r.payload).decode())
                    for r in warc.read(spark, folder).collect())
    sha = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert found == {(1, None, sha(a), a): 1, (1, 1, sha(a), None): 2, (1, 2, sha(b), None): 1, (None, None, sha(b), b): 2,
                     (2, None, sha(b), b): 1, (3, None, sha(c), c): 1, (2, 3, sha(c), None): 1}


def test_missing_segments_are_an_error(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    block = "HTTP/1.1 200 OK\r\n\r\npart"
    with open(f"{folder}/a.warc", "w", newline="") as file:
        file.write(f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Segment-Number: 1\r\n"
                   f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n")
    with pytest.raises(Exception, match="lacks a segment"):
        warc.read(spark, folder).collect()


def test_hosts_paths_and_rules(frame):
    rules = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/")]
    cases = {
        "HTTP://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net?x=://y/": ("net", "", None, None), "http://xnet/": ("xnet", "/", None, None),
        "no scheme/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "a://b\n.net/\n": ("b\n.net", "/\n", "net/", "block"),
    }
    parsed = frame([(u,) for u in cases], "url string").select("url", urls.host(F.col("url")).alias("h"), urls.path(F.col("url")).alias("p"))
    rule, verdict = urls.matching_rule(F.col("h"), F.col("p"), rules)
    for r in parsed.select("url", "h", "p", rule.alias("r"), verdict.alias("v")).collect():
        assert (r.h, r.p, r.r, r.v) == cases[r.url]


def test_models_block_what_looks_rejected(frame):
    rows = [(i, f"http://{'spin-jackpot' if i % 10 == 0 else 'garden'}{i % 7}.org/{i}") for i in range(600)]
    rows += [(900, "http://jackpot-spins.org/1"), (901, "http://gardener.org/2"), (902, None),
             (903, "spin-jackpot9.org/7"), (904, "http://q.org/?to=spin-jackpot3.org/5")]
    example = F.when(F.col("host").rlike("^(spin|garden[0-9])"), F.col("host").startswith("spin"))
    found = {r.page_id: r.verdict for r in urls.judge(frame(rows, "page_id long, url string"), [], example).collect()}
    assert len(found) == len(rows)
    assert found[900] == "block" and found[901] == "allow" and found[902] == "allow"
    assert found[903] == "block" and found[904] == "block"


def test_hosts_without_evidence_are_no_examples(spark, frame):
    # Made-up hosts for the test.
    rows = [f"http://{h}{i % 5}.example.{end}/en/{i}" for i in range(400) for h, end in
            [("garden", "net"), ("flower", "net"), ("gardens", "com"), ("super-win", "com")]]
    rows += [f"http://super-win.casino.example.com/en/{i}" for i in range(400)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame(list(enumerate(rows)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    found = {(r.host.split(".")[0][:-1], r.verdict) for r in queries.judged_urls(spark, folder).collect() if r.rule is None}
    assert found == {("gardens", "allow"), ("super-win", "block"), ("super-wi", "block")}


def test_scores_are_exact_for_any_number_of_contexts(frame):
    rng = random.Random(5)
    known = [("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789é😀", k=60)), i % 3 == 0) for i in range(1500)]
    asked = [u for u, _ in known[:100]] + ["", "a", "é😀", "\n x", "zzzzzzzzzz"]
    model = urls.train(frame([*known, (None, True), ("a", None)], "url string, rejected boolean"))
    found = {r.n: r.score for r in urls.differences(frame([*enumerate(asked), (-1, None)], "n long, url string"), model).collect()}
    expected = brute.url_scores(known, asked, urls.ORDER, urls._BACKOFF, urls._CHARACTERS)
    assert found == pytest.approx({-1: 0.0, **dict(enumerate(expected))}, abs=1e-9)


def test_tables_of_contexts_are_never_broadcast(frame):
    model = urls.train(frame([("http://a.org/x", False), ("http://b.org/y", True)], "url string, rejected boolean"))
    gains = urls._gains(frame([("p://a.",)], "window string"), model)
    assert "BroadcastHashJoin" not in gains._jdf.queryExecution().executedPlan().toString()
