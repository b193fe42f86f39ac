"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the documents that the one before it kept. Its result is stored under the shared
folder, so a later failure does not repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotline.llm.decontamination import remove_contaminated_documents
from plotline.llm.near_duplicates import remove_near_duplicates
from plotline.llm.packing import pack_with_tokens
from plotline.llm.secrets import redact_documents
from plotline.llm.toxicity import remove_toxic_documents
from plotline.session import read_table, stored

STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("secrets", redact_documents),
    ("packing", pack_with_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences from all documents of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
