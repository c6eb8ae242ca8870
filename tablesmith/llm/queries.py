"""Entry points that run the corpus operators with production settings on a folder of corpus tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tablesmith.llm import (
    contamination,
    embeddings,
    jaccard,
    licenses,
    mixing,
    packing,
    perplexity,
    toxicity,
)
from tablesmith.llm.corpus import read_corpus_table, read_documents
from tablesmith.llm.search import rank_documents
from tablesmith.llm.secret_scan import BASE_RULES, find_secrets
from tablesmith.llm.substring_dedup import remove_repeated_passages
from tablesmith.llm.suffix_dedup import remove_repeated_bytes
from tablesmith.llm.tokenizer import Vocabulary
from tablesmith.sources.scratch import scratch_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Half of the tokens come from the web domain, the default for unlisted sources. English makes up half of a domain's
# tokens when the domain has three other languages.
PRODUCTION_MIXTURE = mixing.Mixture(
    domain_of_source={
        **dict.fromkeys(["src1", "src2", "src3", "src4"], "encyclopedia"),
        **dict.fromkeys(["src5", "src6", "src7", "src8", "src9"], "books"),
    },
    domain_weights={"web": 5, "books": 3, "encyclopedia": 2},
    language_weights={"en": 3},
    max_epochs=2,
)


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the folder's documents, excluding held-out labels."""
    labels = read_corpus_table(spark, folder, "labels")
    return toxicity.train_toxicity(
        read_documents(spark, folder), labels.filter(~is_held_out())
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``path``, defaulting to the 50,000-token vocabulary in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"give a vocabulary's path, or set TOKENIZER_DIR to the folder with {VOCABULARY_FILE}"
        )
    return Vocabulary.load(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's perplexity with a model trained on trusted documents, and apply per-language thresholds."""
    return perplexity.judge_quality(
        read_documents(spark, folder), read_corpus_table(spark, folder, "labels")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster, by cosine similarity within its label."""
    return embeddings.embedding_classes(read_corpus_table(spark, folder, "embeddings"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain passages from benchmark items, and report how closely they match."""
    return contamination.flag_contaminated(
        read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def jaccard_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return jaccard.jaccard_classes(read_documents(spark, folder), count_links=False)


def jaccard_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``jaccard_duplicates``, but also count each document's links, which compares all near-duplicates."""
    return jaccard.jaccard_classes(read_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scores = toxicity.score_toxicity(
        read_documents(spark, folder), toxicity_model(spark, folder)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining text."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixture(
    spark: SparkSession, folder: str, mixture: mixing.Mixture = PRODUCTION_MIXTURE
) -> DataFrame:
    """Sample documents according to ``mixture``, returning one row for each epoch in which a document is sampled."""
    return mixing.mix_sources(read_documents(spark, folder), mixture)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings, and return byte counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return licenses.scan_licenses(read_documents(spark, folder)).drop("matches")


def packed_sequences(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Pack all documents into token sequences and write them to ``output_path`` or a scratch folder."""
    sequences = packing.pack_documents(
        read_corpus_table(spark, folder, "documents"), load_vocabulary(vocabulary_path)
    )
    return packing.write_sequences(
        sequences, output_path or scratch_path(spark, "sequences")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
