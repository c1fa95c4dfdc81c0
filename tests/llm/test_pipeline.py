"""Stages of the corpus pipeline."""

import tempfile

import corpus_pipeline
from vitrine.llm import queries


def test_repeated_rows_are_kept_once(spark, frame):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"),
            (3, "a text of its own"), (3, "another text with that id"), (4, None), (4, None)]
    docs = frame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)


def test_empty_tables(spark, frame):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
              "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
              "pages": "page_id long, url string, html string"}
    for name, schema in tables.items():
        frame([], schema).write.parquet(f"{root}/{name}.parquet")
    for job in (queries.toxic_documents, queries.document_languages, queries.judged_urls, queries.archived_pages,
                corpus_pipeline.run):
        assert job(spark, root).count() == 0
    docs = frame([(1, "a text without any label", None)], "doc_id long, text string, lang string")
    judged = queries.scored_toxicity(docs, docs, spark.read.parquet(f"{root}/labels.parquet")).first()
    assert not judged.toxic and queries.language.identify(docs, queries.language.train(docs)).first().lang_pred == "und"


def test_equal_ids_lose_no_text_of_their_own(spark, frame):
    schema = "doc_id long, text string, gone int, id string, row int"
    docs = frame([(0, "Home\nbody a", 1, "a", 1), (1, "Home\nunique one", 1, "a", 1), (1, "Precious\nunique two", 1, "a", 1),
                  (None, "Home", 1, None, 1), (None, None, None, None, None)], schema)
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns
    lines = [line for r in found.collect() for line in (r.text or "").split("\n")]
    assert lines.count("Home") == 1 and {"body a", "unique one", "Precious", "unique two"} <= set(lines)
    text = "one two three four five six seven"
    docs = frame([(1, text, 1, "a", 1), (3, text, 1, "a", 1), (3, "some other text that nobody has copied", 1, "a", 1)], schema)
    assert sorted(r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [text, "some other text that nobody has copied"]
