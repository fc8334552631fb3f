"""A training corpus from raw documents: filter, clean, deduplicate, mix, pack.

Each stage takes the session, the documents that the stage before it kept and the
folder of the tables, and returns a DataFrame that is written before the next
stage reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.lines import drop_boilerplate
from tessera.llm.mixing import TARGETS, labelled_documents, repeat_to_targets
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_quality
from tessera.llm.scratch import Scratch
from tessera.llm.simhash import drop_near_duplicates
from tessera.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality policy."""
    return keep_quality(docs)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return drop_boilerplate(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as the mix of languages asks; none is given up."""
    return repeat_to_targets(docs, labelled_documents(spark, sf_dir), TARGETS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", good_documents),
    ("lines", clean_lines),
    ("near_duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; only the last one's table is left."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
        if i:
            scratch.drop(STAGES[i - 1][0])
    return docs
