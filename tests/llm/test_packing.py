import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_sequences,
)
from tablesmith.llm.tokenizer import Vocabulary
from tests.llm.corpora import documents, tangled_documents, write_vocabulary
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    return Vocabulary.load(
        write_vocabulary(tmp_path_factory.mktemp("vocabulary") / "ranks.tiktoken")
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_best_fit_decreasing_assigns_each_segment_to_tightest_sequence(case):
    capacity, sizes = case
    assignments = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    free_space = []
    for segment in sorted(range(len(sizes)), key=lambda segment: -sizes[segment]):
        if not any(space >= sizes[segment] for space in free_space):
            free_space.append(capacity)
        assert free_space[assignments[segment]] == min(
            space for space in free_space if space >= sizes[segment]
        )
        free_space[assignments[segment]] -= sizes[segment]


def test_per_word_encoding_matches_whole_text_encoding(vocabulary):
    rng = random.Random(13)
    pieces = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "\x1c",
        "ka",
        "lo",
        "é",
        "'s",
        "'",
        "1",
        ".",
        "语",
        "\0",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]
    encode = vocabulary.encoder(np.dtype("<u2"))
    reference_encode = vocabulary.encoding().encode_ordinary
    for batch in (texts[:1000], texts[1000:], [""], []):
        tokens, offsets = encode(pa.array(batch, pa.string()))
        assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(reference_encode, batch)
        )


def test_long_unbroken_runs_match_whole_text_encoding(vocabulary):
    texts = [
        "ren\nka" * 3000,
        '{"ren":"kalo"},' * 2000,
        "语言。ren" * 3000,
        "ren" * 5000,
    ]
    affixes = ["", "ka", "é", "\x1c", "\nka", " 语", "'s"]
    texts += [
        f"{prefix}{whitespace * 4100}{suffix}"
        for prefix in affixes
        for whitespace in (" ", " \n", " \xa0")
        for suffix in affixes
    ]
    tokens, offsets = vocabulary.encoder(np.dtype("<u2"))(pa.array(texts))
    reference_encode = vocabulary.encoding().encode_ordinary
    assert all(
        tokens[start:end].tolist() == reference_encode(text)
        for text, (start, end) in zip(texts, pairwise(offsets))
    )


def test_encodes_very_long_whitespace_run_as_one_piece(vocabulary):
    tokens, _ = vocabulary.encoder(np.dtype("<u2"))(
        pa.array(["\t" + "\n " * 1_000_000])
    )
    assert np.array_equal(tokens, [ord("\t")] + [vocabulary.ranks[b"\n "]] * 1_000_000)


def test_written_sequences_round_trip_to_input_rows(spark, vocabulary, tmp_path):
    rows = [
        *tangled_documents(),
        (7, "q" * 10_000),
        (8, " " * 10_000),
        (9, "<|endoftext|>"),
    ]
    rows += [(10, "ka " * 300)] * 200
    docs_df = documents(spark, rows)
    options = {"length": 128, "shard_bytes": 50_000}
    written_df = write_sequences(
        pack_documents(docs_df, vocabulary, **options), str(tmp_path / "out")
    )
    table = pq.read_table(tmp_path / "out")
    ids = as_matrix(table)
    positions = as_matrix(table, "position_ids")
    assert ids.shape == positions.shape == (len(table), 128)
    # Exclude the duplicated row: its equal-sized remainders cannot be packed tightly.
    assert (
        written_df.filter("NOT doc_ids[0] <=> 10")
        .selectExpr("avg(n_tokens) / 128")
        .first()[0]
        > 0.98
    )

    segments = defaultdict(dict)
    for row, row_ids, row_positions in zip(
        table.to_pylist(), ids.tolist(), positions.tolist()
    ):
        lengths, padding = np.diff(row["cu_seqlens"]), 128 - row["n_tokens"]
        assert (
            row_positions
            == [position for length in lengths for position in range(length)]
            + [0] * padding
        )
        assert row_ids[row["n_tokens"] :] == [vocabulary.end_id] * padding
        for index, (start, end) in enumerate(pairwise(row["cu_seqlens"])):
            doc_key = (row["doc_ids"][index], row["shard"], row["doc_numbers"][index])
            segments[doc_key][row["doc_offsets"][index]] = row_ids[start:end]
    decoded, decode = [], vocabulary.encoding().decode
    for (doc_id, *_), doc_segments in segments.items():
        *tokens, last_token = (
            token for offset in sorted(doc_segments) for token in doc_segments[offset]
        )
        assert last_token == vocabulary.end_id and sorted(doc_segments) == list(
            range(0, len(tokens) + 1, 128)
        )
        decoded.append((doc_id, decode(tokens)))
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])
    assert_rows(
        pack_documents(docs_df.repartition(7), vocabulary, **options),
        collect_rows(written_df),
    )
