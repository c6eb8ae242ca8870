from collections import Counter
from hashlib import sha256
from itertools import compress
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tablesmith.llm import queries, sql
from tablesmith.llm.__main__ import main
from tests.conftest import get_dataset_dir
from tests.llm.brute_force import duplicate_masks, mask_to_spans
from tests.support import assert_matches_sql, assert_rows, read_rows, collect_rows

SQL_BY_QUERY = {
    queries.embedding_duplicates: sql.EMBEDDING_DUPLICATES,
    queries.jaccard_duplicates: sql.JACCARD_DUPLICATES,
    queries.jaccard_link_counts: sql.JACCARD_LINK_COUNTS,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.secret_scan: sql.SECRET_SCAN,
    queries.ranked_search: sql.RANKED_SEARCH,
}


@pytest.fixture
def folder(tmp_path_factory):
    return get_dataset_dir("sf0.01", tmp_path_factory)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), folder, SQL_BY_QUERY[query])


def test_suffix_array_dedup(spark, folder):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(folder, "documents")
    }
    expected = []
    for doc_id, mask in duplicate_masks(texts, 100, within_document=True).items():
        deduplicated = bytes(
            compress(texts[doc_id], (not is_duplicate for is_duplicate in mask))
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(mask_to_spans(mask)),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert_rows(queries.suffix_array_dedup(spark, folder), expected)


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, tmp_path_factory):
    data_dir = get_dataset_dir("sf0.1", tmp_path_factory)
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    confusion = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


def test_cli_writes_job_output(spark, folder, tmp_path):
    main(["licenses", folder, str(tmp_path / "out")])
    assert "gpl-3" in pq.read_table(tmp_path / "out")["labels"].to_pylist()
