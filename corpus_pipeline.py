"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Run it on a folder
that holds the tables ``documents``, ``labels`` and ``benchmark``::

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.decontaminate import benchmark_matches
from flotaspark.llm.near_dup import near_duplicates
from flotaspark.llm.packing import pack_examples
from flotaspark.llm.secret_scan import redact_secrets
from flotaspark.llm.store import stored
from flotaspark.llm.tokens import tokenizer_file
from flotaspark.llm.toxicity import fit_toxicity, held_out, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    model = fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    return docs.where(toxicity_score(model, "text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows without an id stay, and rows with the same id stay or go together.
    """
    groups = near_duplicates(docs, "doc_id", "text")
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(),
                     "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; rows without an id stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    matches = benchmark_matches(docs, "doc_id", "text", items, "item_id", "text")
    return docs.join(matches.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    size = docs.schema["n_chars"].dataType
    return redact_secrets(docs, "text").withColumn("n_chars", F.length("text").cast(size))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return pack_examples(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each but the last is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
