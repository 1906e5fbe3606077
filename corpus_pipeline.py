"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet in the cluster's shared
directory, so executor loss recomputes at most part of one stage. All stages except the last
preserve their input columns.

Null and empty texts pass every filter and are packed as a single EOS token. Texts are never
truncated. Duplicate rows that contain words are deduplicated. Nulls in other columns, including
the id, are passed through. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasktally.llm.decontamination import decontaminate
from tasktally.llm.jaccard import drop_near_duplicates
from tasktally.llm.packing import pack_documents, explode_packed_pieces
from tasktally.llm.pii import fit_span_model, mask_personal_data
from tasktally.llm.tables import read_corpus_table, read_severity_labels
from tasktally.llm.toxicity import drop_toxic, fit_severity
from tasktally.session import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a severity model trained on the corpus's labelled documents."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, fit_severity(training_docs, read_severity_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. No documents are dropped."""
    return mask_personal_data(docs, fit_span_model(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 1,024-token sequences and return each piece's position, token ids and checksum."""
    return explode_packed_pieces(pack_documents(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
