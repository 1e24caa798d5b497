"""The standing jobs from stored tables to their result columns, and the pipeline from end to end.

All documents, labels and pages are made up for the tests.
"""

import hashlib
import zlib

import pytest

import corpus_pipeline
from lendwise.llm import (
    contamination,
    filter_audit,
    language,
    packing,
    reputation,
    shards,
    simhash,
    sketches,
    superminhash,
    token_counts,
    toxicity,
    warc,
)

from .rows import documents, invented, odd_texts

ITEM = invented(777, 25)


def _corpus(spark, folder, texts, labelled=True):
    rows = documents(spark, texts).selectExpr("*", "'web' AS source", "length(text) AS n_chars")
    rows.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("dunce" in (text or ""))) for i, text in {i: t for i, t in texts if i is not None}.items()] if labelled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, "http://a.example/x", "<p>"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [*odd_texts(), (30, f"{invented(30, 40)} {ITEM}"), *((i, invented(i, 60) + " you blockhead you dunce" * (i % 3 == 0)) for i in range(100, 220))]
    return _corpus(spark, str(tmp_path_factory.mktemp("corpus")), texts), texts


def _crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_predictions_say_what_was_held_out(spark, corpus):
    folder, texts = corpus
    for job, remainder, folds in ((language.languages_of_documents, 2, 4), (toxicity.toxicity_of_documents, 1, 3)):
        found = job(spark, folder).collect()
        assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found)
        assert all(r["held_out"] == (r["doc_id"] is None or _crc(r["doc_id"]) % folds == remainder) for r in found)
        if "predicted" in found[0]:
            assert all(r["predicted"] == (r["score"] >= 0.7) for r in found)


def test_digests_and_limits(spark, corpus):
    folder, texts = corpus
    hits = {r["doc_id"]: r for r in contamination.contamination_of_documents(spark, folder).collect()}
    assert (hits[30]["n_hit"], hits[30]["n_items"], hits[30]["items_sha256"]) == (25, 1, hashlib.sha256(b"1").hexdigest())
    assert hits[1]["items_sha256"] == hashlib.sha256(b"").hexdigest() and not hits[1]["contaminated"]
    tokens = token_counts.token_counts_of_documents(spark, folder).collect()
    assert len(tokens) == len(texts) and all(r["over_limit"] == (r["n_tokens"] > 512) for r in tokens)
    prints = {r["doc_id"]: r["fingerprint"] for r in simhash.duplicate_groups_of_documents(spark, folder).collect()}
    assert prints[4] == "0" * 16 and all(len(p) == 16 and int(p, 16) >= 0 for p in prints.values()) and prints[1] == prints[6]


@pytest.mark.parametrize(
    "job",
    [sketches.sketches_of_documents, shards.shards_of_documents, superminhash.near_duplicates_of_documents],
)
def test_one_row_per_document(spark, corpus, job):
    folder, texts = corpus
    assert sorted(r["doc_id"] or 0 for r in job(spark, folder).collect()) == sorted(i or 0 for i, _ in texts)


def test_other_jobs(spark, corpus):
    folder, texts = corpus
    assert {r["verdict"] for r in reputation.verdicts_on_pages(spark, folder).collect()} == {"allow"}
    assert {(r["page_id"], r["payload_bytes"]) for r in warc.archived_pages(spark, folder).collect()} == {(1, 3), (2, 0)}
    audit = filter_audit.filter_audit_of_documents(spark, folder)
    assert audit.count() == 600 and audit.filter("step = 5").select("kept").distinct().count() == 1
    packed = packing.pack_all_documents(spark, folder)
    assert packed.select("doc_id").distinct().count() == len({i for i, _ in texts})


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    folder, texts = corpus
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    clean = {i for i in range(100, 220) if i % 3}
    assert clean | {1, 2, 7} <= kept
    assert not kept & {6, 30, *(i for i in range(100, 220) if i % 3 == 0)}


def test_pipeline_without_documents(spark, scratch_dir):
    assert corpus_pipeline.run(spark, _corpus(spark, scratch_dir, [], labelled=False)).collect() == []
