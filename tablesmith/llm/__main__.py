"""Run one corpus job on a folder of corpus tables, and write its result as Parquet to a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablesmith.llm import queries
from tablesmith.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from tablesmith.llm.corpus import read_corpus_table, read_documents
from tablesmith.llm.packing import pack_documents
from tablesmith.llm.secret_scan import redact_secrets
from tablesmith.llm.substring_dedup import remove_repeated_passages
from tablesmith.llm.suffix_dedup import remove_repeated_bytes
from tablesmith.session import build_session


def _conversation_edits(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repair_conversations(read_corpus_table(spark, corpus_dir, "conversations"))


JOBS = {
    "quality": queries.perplexity_quality,
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_scan,
    "contamination": queries.benchmark_contamination,
    "similar-texts": queries.jaccard_duplicates,
    "text-links": queries.jaccard_link_counts,
    "similar-vectors": queries.embedding_duplicates,
    "cut-passages": lambda spark, corpus_dir: remove_repeated_passages(
        read_documents(spark, corpus_dir)
    ),
    "cut-bytes": lambda spark, corpus_dir: remove_repeated_bytes(
        read_documents(spark, corpus_dir)
    ),
    "mix": queries.source_mixture,
    "pack": lambda spark, corpus_dir: pack_documents(
        read_documents(spark, corpus_dir), queries.load_vocabulary()
    ),
    "repair-conversations": lambda spark, corpus_dir: get_repaired_turns(
        _conversation_edits(spark, corpus_dir)
    ),
    "audit-conversations": lambda spark, corpus_dir: build_repair_report(
        _conversation_edits(spark, corpus_dir)
    ),
    "secrets": queries.secret_scan,
    "redact": lambda spark, corpus_dir: redact_secrets(
        read_documents(spark, corpus_dir)
    ),
    "search": queries.ranked_search,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(prog="tablesmith.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("source", metavar="SOURCE")
    parser.add_argument("out", metavar="OUT")
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.source
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
