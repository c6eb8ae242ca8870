import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.llm.shards import BLOCKS_SCHEMA, Shards, pack, unpack
from tablesmith.llm.texts import single_spaced_words, split_words, hash_words
from tests.support import assert_rows

INTEGERS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.tuples(INTEGERS, INTEGERS), min_size=1))
def test_pack_unpack_round_trip(entries):
    assert unpack(pack(np.array(entries, np.int64).T)).T.tolist() == list(
        map(list, entries)
    )


@pytest.mark.parametrize("fan_out", [4, 2048])
def test_entries_are_routed_to_correct_shard_regardless_of_fan_out(spark, fan_out):
    shards = Shards(37, fan_out)

    def partition_batches(batches):
        return (
            shards.deal(batch["id"].to_numpy() % 37, batch["id"].to_numpy()[None])
            for batch in batches
        )

    blocks_df = spark.range(1000, numPartitions=5).mapInArrow(
        partition_batches, BLOCKS_SCHEMA
    )
    result_df = shards.apply(
        blocks_df,
        lambda entries: pa.record_batch({"ids": [np.sort(entries[0])]}),
        "ids array<bigint>",
    )
    assert_rows(result_df, [(list(range(shard, 1000, 37)),) for shard in range(37)])


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "\n", "a", "\0", "é", "12345678", "abcdefgh"])
        ).map("".join)
    )
)
def test_words_split_on_whitespace_and_hash_without_collisions(texts):
    expected = [word for text in texts for word in text.encode().split()]
    for tokenize in (split_words, single_spaced_words):
        words = tokenize(pa.array(["skipped", *texts])[1:])
        assert [
            words.data[start:end] for start, end in zip(words.starts, words.ends)
        ] == expected
        hashes = hash_words(words).tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
