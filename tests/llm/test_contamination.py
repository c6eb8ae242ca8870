import random
import re

import pytest

from tablesmith.llm import contamination
from tablesmith.llm.contamination import LeakRule, find_leaks, flag_contaminated
from tablesmith.sources.inputs import create_literal_df
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.support import assert_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


def add_typos(rng, text, num_edits):
    """Add synthetic typos: ``num_edits`` random character substitutions, insertions or deletions."""
    chars = list(text)
    for _ in range(num_edits):
        index = rng.randrange(len(chars))
        chars[index : index + 1] = rng.choice([["q"], [], ["q", chars[index]]])
    return "".join(chars)


def normalize_text(text):
    return re.sub(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ", f" {text.lower()} ")


def find_leaks_by_alignment(rows, items):
    for item_id, item in items:
        item = normalize_text(item).strip()
        last_start = max(len(item) - 80, 0)
        passages = {item[start : start + 80] for start in range(last_start + 1)}
        for doc_id, text in rows:
            distances = [
                (
                    min_substring_edit_distance(passage, normalize_text(text)),
                    len(passage),
                )
                for passage in passages
            ]
            if match_distances := [
                edits
                for edits, length in distances
                if edits <= length * 8 // 100 * (length >= 24)
            ]:
                yield doc_id, item_id, len(match_distances), min(match_distances), len(
                    item.encode()
                ) < 24


def test_leaks_match_brute_force_alignment(spark):
    rng = random.Random(7)
    items = [(n, prose(rng, count)) for n, count in enumerate([8, 12, 17, 25, 30, 36])]
    rows = [(n, prose(rng, 40)) for n in range(10)]
    for n in range(10, 100):
        leak = add_typos(rng, items[n % 6][1], rng.randint(0, 16))
        rows.append(
            (
                n,
                f"{prose(rng, rng.randint(0, 9))} {leak.upper() if n % 4 else leak}!\n{prose(rng, n % 3)}",
            )
        )
    expected = list(find_leaks_by_alignment(rows, items))
    assert 25 < len(expected) < 85 and {edits for *_, edits, _ in expected} == set(
        range(7)
    )
    assert_rows(
        find_leaks(documents(spark, rows), benchmark(spark, items), block_chars=900),
        expected,
    )


def test_finds_passages_at_every_offset_up_to_max_edit_distance(spark):
    item = "".join(random.Random(9).choices("abcdefgh", k=130))
    rows = []
    for start in range(51):
        # Deliberately corrupted synthetic text: the edits are spaced to minimize the number of intact q-grams.
        chars = list(item[start : start + 80])
        chars[9:60:10] = "q" * 6
        rows += [(start, item[start : start + 80]), (100 + start, "".join(chars))]
        chars[69] = "q"
        rows.append((200 + start, "".join(chars)))
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert_rows(
        leaks_df.select("doc_id", "edits"),
        [(n, 6 * (n >= 100)) for n, _ in rows if n < 200],
    )


def test_deduplicates_passages_of_long_and_repeated_items_across_blocks(spark):
    item = "".join(random.Random(10).choices("abcdefgh", k=9000))
    items_df = benchmark(spark, [(1, item), (2, "xyz" * 60), (1, item[5:300])])
    leaks_df = find_leaks(
        documents(spark, [(1, item), (2, "xyz" * 90)]), items_df, block_chars=4000
    )
    assert_rows(leaks_df, [(1, 1, 8921, 0, False), (2, 2, 3, 0, False)])


def test_splits_items_with_identical_text_across_blocks(spark):
    item = "".join(random.Random(12).choices("abcdefgh", k=100))
    items_df = benchmark(spark, [(item_id, item) for item_id in range(300)])
    assert (
        max(
            len(block)
            for block in contamination._iter_benchmark_blocks(
                items_df, LeakRule(), 10_000
            )
        )
        < 130
    )
    leaks_df = find_leaks(documents(spark, [(1, item)]), items_df, block_chars=10_000)
    assert_rows(leaks_df, [(1, item_id, 21, 0, False) for item_id in range(300)])


def test_edge_case_rows(spark):
    rng = random.Random(8)
    item = prose(rng, 14)[:60]
    long_text = prose(rng, 150_000)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "ka lo"),
        (5, "z" * 80),
    ]
    contaminated_rows = [
        (1, item),
        (1, item),
        (2, f"{long_text} {item}"),
        (3, "z" * 20_000),
    ]
    clean_rows = [
        (4, long_text),
        (5, item[:30]),
        (6, item[30:]),
        (7, None),
        (8, ""),
        (9, "ka lo"),
        (None, item),
    ]
    expected = [(1, True, 2, 2, 0), (2, True, 2, 2, 0), (3, True, 1, 1, 0)]
    expected += [(n, False, 0, 0, None) for n in range(4, 10)]
    short_item_matches = {
        doc_id: int("ka lo" in (text or ""))
        for doc_id, text in contaminated_rows + clean_rows
    }
    flagged_df = flag_contaminated(
        documents(spark, contaminated_rows + clean_rows), benchmark(spark, items)
    )
    assert_rows(flagged_df, [(*row, short_item_matches[row[0]]) for row in expected])


def test_finds_items_of_every_length_up_to_max_edit_distance(spark):
    rng = random.Random(11)
    items = [
        (length, "".join(rng.choices("abcdefgh", k=length))) for length in range(1, 52)
    ]
    items.append((100, "这是一道为测试而编写的问题请问答案是什么呢"))
    # Deliberately corrupted synthetic text: evenly spaced edits minimize the longest intact substring.
    rows = [(100, items[-1][1]), (101, f"{items[-1][1][:-1]}q")]
    for length, item in items[:-1]:
        for num_edits in (0, length * 8 // 100):
            positions = {
                length * (edit + 1) // (num_edits + 1) for edit in range(num_edits)
            }
            rows.append(
                (
                    len(rows) + 200,
                    "".join(
                        "q" if n in positions else char for n, char in enumerate(item)
                    ),
                )
            )
    expected = list(find_leaks_by_alignment(rows, items))
    assert {(28, 1, 2, False), (100, 1, 0, False), (1, 1, 0, True)} <= {
        row[1:] for row in expected
    }
    assert_rows(find_leaks(documents(spark, rows), benchmark(spark, items)), expected)


def test_empty_tables(spark):
    assert_rows(
        flag_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])),
        [(1, False, 0, 0, None, 0)],
    )
    assert_rows(
        flag_contaminated(documents(spark, []), benchmark(spark, [(1, "word " * 30)])),
        [],
    )


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="lower q"):
        LeakRule(error_rate=0.2)
