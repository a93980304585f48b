"""The operators applied to whole tables: splits, digests and limits."""

import hashlib
from zlib import crc32

from storeline.llm import queries
from tests.llm.test_substrings import brute_force as without_repeats
from tests.llm.texts import WORD


def fold(doc_id, parts):
    return crc32(str(doc_id).encode()) % parts


def test_held_out_documents(spark, small_dir):
    for query, parts, part in ((queries.toxicity_scores, 5, 0), (queries.document_languages, 4, 2), (queries.language_model_scores, 5, 1)):
        rows = query(spark, small_dir).select("doc_id", "held_out", "score").collect()
        assert {r.doc_id: r.held_out for r in rows} == {r.doc_id: fold(r.doc_id, parts) == part for r in rows}
        assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_digests_equal_plain_python(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {i: (n, gone, digest(left)) for i, (left, n, gone) in without_repeats(docs, 20).items()}
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages(spark, small_dir).collect()}
    assert found == expected

    for row in queries.benchmark_overlap(spark, small_dir).collect():
        assert row.contaminated == (row.n_hit > 0) == (row.n_items > 0)
        assert (row.items_sha256 == digest("")) == (row.n_items == 0)
    sizes = {i: len(WORD.findall(t or "")) for i, t in docs}
    assert {r.doc_id: r["size"] for r in queries.source_mix(spark, small_dir).collect()} == sizes


def test_license_labels_hold_the_plain_phrases(spark, small_dir):
    rows = queries.license_scan(spark, small_dir).collect()
    assert any(r.n_base for r in rows)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.n_base == 0) == (row.first_word is None) == (row.last_word is None) == (row.base_labels == "")
        assert (row.score > 0) == (row.labels != "")
