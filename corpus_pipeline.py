"""The standing pipeline that turns crawled documents into training sequences.

Every stage takes the documents that the one before it kept and writes what it keeps itself. Toxic
documents go first, then those in no known language, then near copies, then those that hold
benchmark passages; the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.llm.contamination import keep_clean_documents
from lendwise.llm.corpus import read_corpus_table
from lendwise.llm.language import keep_identified_documents
from lendwise.llm.packing import pack_remaining_documents
from lendwise.llm.simhash import keep_one_per_group
from lendwise.llm.toxicity import keep_civil_documents
from lendwise.session import materialize, tracked_copies

STAGES = [
    ("toxicity", keep_civil_documents),
    ("language", keep_identified_documents),
    ("near duplicates", keep_one_per_group),
    ("decontamination", keep_clean_documents),
    ("packing", pack_remaining_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table under ``folder``; returns the packed pieces.

    What a stage wrote on its way is deleted once its result is stored, as is the result before it."""
    documents = read_corpus_table(spark, folder, "documents")
    with tracked_copies(spark) as copies:
        for _, stage in STAGES:
            documents = materialize(stage(spark, documents, folder))
            copies.keep_last()
    return documents
