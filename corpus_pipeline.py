"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves the
columns of ``docs``, including extra ones. Empty input produces empty output, and null text is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession

from tablesmith.llm.contamination import drop_contaminated
from tablesmith.llm.corpus import read_corpus_table, read_documents
from tablesmith.llm.jaccard import drop_near_duplicates
from tablesmith.llm.mixing import sample_mixture
from tablesmith.llm.packing import pack_documents
from tablesmith.llm.queries import PRODUCTION_MIXTURE, load_vocabulary, toxicity_model
from tablesmith.llm.toxicity import drop_toxic
from tablesmith.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or higher.

    Rows are scored independently and need no labels, as the model is trained on the documents in ``sf_dir``.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID in each near-duplicate cluster.

    Documents with no words are not deduplicated. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item, and rows with a null ID."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the production mixture weights.

    A document may be skipped or sampled twice. Documents with no words or a null ID are excluded.
    """
    return sample_mixture(docs, PRODUCTION_MIXTURE)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and pack the tokens into sequences of length 2,048."""
    return pack_documents(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
