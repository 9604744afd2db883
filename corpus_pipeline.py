"""Prepares a text corpus for language-model training.

The stages run in order; each reads what the one before it has written, so a
lost executor or a stopped run costs one stage at most:

1. quality rules drop documents of poor quality,
2. line dedup cuts lines that repeat across a source,
3. near-duplicate removal keeps one document of every group,
4. mixing repeats or leaves out documents to meet the sources' targets,
5. encoding turns the texts into token ids.

``run(spark, root)`` applies them to the documents table under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.bpe import encode_corpus
from fitloom.llm.line_dedup import clean_lines
from fitloom.llm.quality_rules import keep_good_documents
from fitloom.llm.simhash_dedup import keep_one_of_each_group
from fitloom.llm.source_mixing import mixed_corpus
from fitloom.session import checkpointed, read_table

STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", clean_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mixed_corpus),
    ("token_ids", encode_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The encoded corpus made from all stored documents."""
    documents = read_table(spark, root, "documents")
    for _, stage in STAGES:
        documents = checkpointed(spark, stage(spark, documents, root))
    return documents
