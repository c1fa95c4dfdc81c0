"""Quality, personal data, language and toxicity of documents."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm import brute
from vitrine.llm import language, pii, quality, queries, toxicity


def test_quality_measures_match_plain_ones(frame):
    texts = [None, "", "a b", "a b c", "a a a a", "a b c a b c " * 30, "##\n##\n\n x", "é\u00a0é é\té", "x y z\n" * 40]
    rng = random.Random(1)
    texts += [" ".join(rng.choices("abcdef", k=rng.randint(3, 400))) for _ in range(60)]
    docs = frame([(i, t, None if i % 9 == 0 else f"h{i % 3}", "x") for i, t in enumerate(texts)],
                 "doc_id long, text string, source string, host string")
    rows = quality.judge(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == brute.measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_bad_hosts_lose_their_documents_and_small_ones_do_not(frame):
    rng = random.Random(3)
    good = lambda: " ".join(str(rng.randrange(10**6)) + "x" for _ in range(80))
    bad = lambda: " ".join(str(rng.randrange(10**6)) + "#$" for _ in range(80))
    rows = [("good", good()) for _ in range(300)] + [("bad", bad()) for _ in range(90)]
    rows += [("bad", good()) for _ in range(10)] + [("new", bad())] + [("new", good())] + [(None, good())]
    docs = frame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r.source: (r.kept, r.n) for r in quality.judge(docs).join(docs, "doc_id").groupBy("source").agg(
        F.sum(F.col("kept").cast("int")).alias("kept"), F.count("*").alias("n")).collect()}
    assert kept["good"] == (300, 300) and kept["bad"] == (0, 100) and kept["new"] == (2, 2) and kept[None] == (1, 1)


def test_fixed_personal_data_matches_plain_search(frame):
    # Made-up addresses and numbers for the test.
    parts = ["a", "b@c.d", "1", "2.3", ".", "@", "+", "4111 1111 1111 1111", "-", " ", "(", ")", "é", "\n", "10.0.0.1",
             "+49 30 1234567", "x_y", "_", "a.b@c-d.e.f", "5500-0000-0000-0004", "0", "255", "_z@q.rs", "😀"]
    rng = random.Random(1)
    texts = [None, "", "1.2.3.4 " * 2000, *("".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500))]
    docs = frame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = pii.find(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.fixed] == brute.personal_data(texts[r.doc_id])


def test_disguised_addresses_are_added(frame):
    # Made-up addresses for the test.
    texts = [f"mail to user{i}@mail{i}.org today" for i in range(200)] + ["mail to jo (at) mail.org today"] * 3
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.find(docs).collect()}
    assert [(s.kind, s.start, s.end, s.fixed) for s in spans[200]] == [("email", 8, 24, False)]


def test_secrets_are_told_from_other_words_with_digits(frame):
    # Made-up keys, passwords and card numbers for the test; the last digit of a card number is a check digit.
    rng = random.Random(9)
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts, expected = [], {}
    for i in range(1200):
        kind = i % 6
        lead, value = [('set token = "', some("0123456789abcdef", 38) + "a1"), ("with password=", some("0123456789abcdef", 16) + "f0"),
                       ("use ", "AKIA" + some("ABCDEFGHIJKLMNOP234567", 14) + "A7"),
                       ("read ", f"chapter-{i}-of-the-handbook"), ("paid by ", some("0123456789", 15)), ("no. ", some("0123456789", 15))][kind]
        if kind > 3:
            value = ("4" if kind == 4 else "") + value[kind == 4:]
            total = sum(sum(divmod(int(c) * (2 - n % 2), 10)) for n, c in enumerate(value))
            value += str((-total + (0 if kind == 4 else 3)) % 10)
        texts.append((i, f"{lead}{value} today"))
        expected[i] = {(["secret"] * 3 + [None, "card", None])[kind]: (len(lead), len(lead) + len(value))}
    for r in pii.find(frame(texts, "doc_id long, text string")).collect():
        assert {s.kind: (s.start, s.end) for s in r.spans} == {k: v for k, v in expected[r.doc_id].items() if k}, texts[r.doc_id]


def test_vote_estimates_match_plain_expectation_maximisation():
    rng = random.Random(10)
    rates = ((0.1, 0.35, 0.1), (1.0, 0.9, 0.6))
    counts, real = Counter(), Counter()
    for _ in range(20_000):
        truth = rng.random() < 0.6
        pattern = sum((rng.random() < rate) << k for k, rate in enumerate(rates[truth]))
        counts[pattern] += 1
        real[pattern] += truth
    found = pii.estimate_votes(counts)
    assert sum(abs(found[p] - real[p] / n) * n for p, n in counts.items()) < 0.05 * 20_000


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = queries.document_languages(spark, root).join(
        spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(held) > 100
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)


def test_texts_without_letters_have_no_language(frame):
    docs = frame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"), (4, "x", None)],
                 "doc_id long, text string, lang string")
    model = language.train(docs)
    asked = frame([(1, None), (2, ""), (3, "12 !?"), (4, "the dog"), (5, "die Hunde und"), (6, "a"), (7, "😀🎉 👍🏽")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(asked, model).collect()}
    assert [found[i] for i in (1, 2, 3, 7)] == [("und", 0.0)] * 4
    assert found[4][0] == "en" and found[5][0] == "de" and 0 <= found[6][1] <= 1


def test_toxic_words_are_learned_and_applied(frame):
    # Made-up words for the test: "vile..." marks the toxic documents.
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        text = [f"w{rng.randrange(300)}" for _ in range(60)] + [f"vile{rng.randrange(40)}"] * (2 * toxic)
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic), int(toxic and i % 12 == 0)))
    docs = frame([(i, t, "x") for i, t, _, _ in rows] + [(5000, None, "x"), (5001, "", "x")], "doc_id long, text string, id string")
    labels = frame([(i, a, b) for i, _, a, b in rows[:800]] + [(0, 1, 1), (9999, 1, None)], "doc_id long, rude int, threat int")
    chain = toxicity.train(docs, labels, ["rude", "threat"])
    found = {r.doc_id: r for r in toxicity.score(docs, chain).collect()}
    right = [(found[i].p_rude >= toxicity.THRESHOLD) == bool(a) for i, _, a, _ in rows[800:]]
    assert sum(right) >= 0.98 * len(right)
    assert found[5000].p_rude < toxicity.THRESHOLD and found[5001].p_rude < toxicity.THRESHOLD
