from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pytest

from tablesmith.operators import joins
from tablesmith.plans.prices import book, queries, settle, slices, sql
from tablesmith.sources import store as stores
from tablesmith.sources.filesystem import Location
from tablesmith.sources.store import TableStore
from tests.models.changes import PriceModel
from tests.samples import START, generate_price_tables
from tests.support import (
    as_dicts,
    assert_matches_sql,
    assert_rows,
    bytes_added,
    make_df,
    only_files_with,
    read_rows,
)

SQL_BY_QUERY = {
    queries.adjust_prices: sql.ADJUST_PRICES,
    queries.adjust_own_lines: sql.ADJUST_OWN_LINES,
    queries.price_change_journal: sql.PRICE_CHANGE_JOURNAL,
    queries.reconcile_prices: sql.RECONCILE_PRICES,
    queries.track_price_history: sql.TRACK_PRICE_HISTORY,
    queries.update_prices_by_key: sql.UPDATE_PRICES_BY_KEY,
    queries.check_price_requests: sql.CHECK_PRICE_REQUESTS,
}


def load_price_model(data_dir, own_lines_only=False):
    return PriceModel(
        *(read_rows(data_dir, table) for table in queries.INPUTS), own_lines_only
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_its_sql(run, sql_dir, query):
    assert_matches_sql(run(query, sql_dir), sql_dir, SQL_BY_QUERY[query])


def test_adjust_prices(run, data_dir):
    model = load_price_model(data_dir)
    expected = [
        (c["request_id"], True, *c["after"], c["change_id"]) for c in model.commits
    ]
    expected += [
        (request["request_id"], False, None, None, None) for request in model.failures
    ]
    assert_rows(run(queries.adjust_prices, data_dir), expected)


def test_adjust_own_lines(run, data_dir):
    model = load_price_model(data_dir, own_lines_only=True)
    expected = []
    for kind, column, final_prices in [
        ("track", "track_id", model.tracks),
        ("line", "invoice_line_id", model.lines),
    ]:
        counts = Counter(commit[column] for commit in model.commits)
        expected += [
            (kind, key, model.start[kind][key], final_prices[key], count)
            for key, count in counts.items()
        ]
    assert_rows(run(queries.adjust_own_lines, data_dir), expected)


def test_price_change_journal(run, data_dir):
    commits = load_price_model(data_dir).commits
    expected = [
        (c["change_id"], c["track_id"], c["amount"], c["requested_at"].date())
        for c in commits
    ]
    assert_rows(run(queries.price_change_journal, data_dir), expected)


def test_reconcile_prices(run, data_dir):
    model = load_price_model(data_dir)
    tables = [
        ("tracks", "track_id", model.tracks),
        ("invoice_items", "invoice_line_id", model.lines),
    ]
    expected = [
        (name, len(rows), len({commit[key] for commit in model.commits}), 0)
        for name, key, rows in tables
    ]
    assert_rows(run(queries.reconcile_prices, data_dir), expected)


def test_track_price_history(run, data_dir):
    model = load_price_model(data_dir)
    monthly_amounts = defaultdict(list)
    expected = []
    for commit in model.commits:
        monthly_amounts[
            commit["track_id"], commit["requested_at"].date().replace(day=1)
        ].append(commit["amount"])
    prices = model.start["track"]
    for (track, month), amounts in sorted(monthly_amounts.items()):
        prices[track] += sum(amounts)
        expected.append((track, month, len(amounts), sum(amounts), prices[track]))
    assert_rows(run(queries.track_price_history, data_dir), expected)


def test_sliced_settlement_matches_model_for_skewed_track_group(spark, scattered):
    tables = generate_price_tables(Random(8), 600)
    model = PriceModel(*(as_dicts(name, tables[name]) for name in queries.INPUTS))
    settled_df = settle.settle_requests(
        *(make_df(spark, name, tables[name]) for name in queries.INPUTS), slice_size=80
    )
    commits_df = settled_df.filter("reason IS NULL").select(
        "request_id", "track_price", "line_price"
    )
    assert_rows(
        commits_df,
        [(commit["request_id"], *commit["after"]) for commit in model.commits],
    )


def test_prices_and_journal_stay_consistent_after_interrupted_commit_and_retry(
    spark, store, monkeypatch
):
    tracks = make_df(spark, "tracks", [(1, "Track", None, None, None, Decimal("0.99"))])
    items = make_df(spark, "invoice_items", [(5, 1, 1, Decimal("0.99"), 2)])
    requests = [
        (n, START, 1, 5, Decimal(amount))
        for n, amount in enumerate(["1", "-4", "-1.99"])
    ]

    def assert_state(price, amounts):
        reopened = TableStore(spark, store.root)
        assert_rows(
            reopened.read(book.TRACKS), [(1, "Track", None, None, None, Decimal(price))]
        )
        assert_rows(reopened.read(book.ITEMS), [(5, 1, 1, Decimal(price), 2)])
        assert_rows(
            reopened.read(book.JOURNAL).select("change_id", "amount"),
            enumerate(map(Decimal, amounts), 1),
        )

    def raise_interrupted(*_):
        raise InterruptedError

    book.apply_requests(
        make_df(spark, "price_requests", requests[:1]), tracks, items, store
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_text", raise_interrupted)
        book.apply_requests(
            make_df(spark, "price_requests", requests), tracks, items, store
        )
    assert_state("1.99", ["1"])
    for _ in range(2):
        book.apply_requests(
            make_df(spark, "price_requests", requests), tracks, items, store
        )
        assert_state("0.00", ["1", "-1.99"])
    assert_rows(store.read(book.FAILED), [(*requests[1], "negative")])
    store.commit(replace={book.TRACKS: tracks})
    assert_rows(
        book.reconcile_with_journal(tracks, items, store),
        [("tracks", 1, 1, 1), ("invoice_items", 1, 1, 0)],
    )


def make_three_track_inputs(spark, *requests):
    """Build the request, track and invoice item DataFrames from ``(track_id, amount)`` requests.

    Tracks 1 to 3 are priced at 1.00, and each has one invoice line with the same ID.
    """
    request_rows = [
        (n, START, track, track, Decimal(amount))
        for n, (track, amount) in enumerate(requests)
    ]
    tracks = [(n, "Track", None, None, 1, Decimal(1)) for n in (1, 2, 3)]
    items = [(n, 1, n, Decimal(1), 1) for n in (1, 2, 3)]
    return [
        make_df(spark, name, rows)
        for name, rows in zip(queries.INPUTS, (request_rows, tracks, items))
    ]


def test_price_adjustments_accumulate_across_batches(spark, store):
    for requests in ([(1, 1)], [(1, 1), (1, 1), (9, 1)]):
        book.add_to_track_prices(*make_three_track_inputs(spark, *requests)[:2], store)
    assert_rows(
        store.read(book.TRACKS).select("track_id", "unit_price"),
        [(1, 3), (2, 1), (3, 1)],
    )
    assert_rows(store.read(book.UNMATCHED).select("request_id"), [(2,)])


def test_incremental_price_update_skips_unrelated_track_files(spark, store, file_bytes):
    tracks = spark.range(30_000).selectExpr(
        "id AS track_id", "md5(string(id)) AS name", "1.00 AS unit_price"
    )
    book.add_to_track_prices(make_three_track_inputs(spark)[0], tracks, store)
    files_before = store.files(book.TRACKS)
    with only_files_with(store, book.TRACKS, [2, 3]) as num_skipped_files:
        book.add_to_track_prices(
            make_three_track_inputs(spark, (2, 1), (3, 1), (2, 3))[0], tracks, store
        )
    assert (
        num_skipped_files > 10
        and bytes_added(files_before, store.files(book.TRACKS)) <= 2 * file_bytes
    )
    assert_rows(
        store.read(book.TRACKS).groupBy("unit_price").count(),
        [(1, 29_998), (2, 1), (5, 1)],
    )


@pytest.fixture
def walked(monkeypatch):
    """Record which slices of large groups are processed in each iteration."""
    slices_per_iteration = []
    walk_slices = slices._walk_slices

    def walk_slices_spy(requests):
        result_df = walk_slices(requests)
        if "attempt" in result_df.columns:
            slices_per_iteration.append(
                sorted({row["slice"] for row in result_df.collect()})
            )
        return result_df

    monkeypatch.setattr(slices, "_walk_slices", walk_slices_spy)
    return slices_per_iteration


def test_single_early_failure_reprocesses_only_its_slice(spark, walked):
    amounts = [-1, 1] * 6 + [-500] + [-1, 1] * 44
    inputs = make_three_track_inputs(
        spark, *((1, amount) for amount in amounts), (2, -5), (2, 1)
    )
    settled_df = settle.settle_requests(*inputs, slice_size=10)
    assert_rows(
        settled_df.select("request_id", "track_price"),
        enumerate([0, 1] * 6 + [None] + [0, 1] * 44 + [None, 2]),
    )
    assert walked == [[1]]


def test_slices_with_failures_on_different_lines_are_processed_in_parallel(
    spark, walked
):
    tracks = [(1, "Track", None, None, 1, Decimal(10_000))]
    items = [(line, 1, 1, Decimal(1), 1) for line in range(300)]
    requests = [
        (line, START, 1, line, Decimal(-2 if line % 3 else 1)) for line in range(300)
    ]
    inputs = [
        make_df(spark, name, rows)
        for name, rows in zip(queries.INPUTS, (requests, tracks, items))
    ]
    settled_df = settle.settle_requests(*inputs, slice_size=10)
    expected = [(line, None if line % 3 else 10_001 + line // 3) for line in range(300)]
    assert_rows(settled_df.select("request_id", "track_price"), expected)
    assert list(map(len, walked)) == [1, 8, 21]


def test_sparse_requests_prefilter_invoice_lines_before_join(
    spark, store, file_bytes, monkeypatch
):
    join_input_counts = []
    settle_requests = book.settle_requests
    without_keys = stores.without_keys

    def settle_requests_spy(requests, tracks, items, own_lines_only):
        join_input_counts.append(items.count())
        return settle_requests(requests, tracks, items, own_lines_only)

    def without_keys_spy(df, batch, keys):
        join_input_counts.append(df.count())
        return without_keys(df, batch, keys)

    monkeypatch.setattr(book, "settle_requests", settle_requests_spy)
    monkeypatch.setattr(stores, "without_keys", without_keys_spy)
    # A prefilter this small yields many false positives; those unrequested lines must also keep their price.
    monkeypatch.setattr(joins, "SIEVE_WORDS", 16, raising=False)
    tracks = make_three_track_inputs(spark)[1]
    items = spark.range(30_000).selectExpr(
        "int(id) AS invoice_line_id", "1L AS track_id", "1.00 AS unit_price"
    )
    for offset in (0, 1):
        requests = [
            (offset * 30_000 + line, START, 1, line, Decimal(offset + 1))
            for line in range(offset, 30_000, 1000)
        ]
        book.apply_requests(
            make_df(spark, "price_requests", requests),
            tracks,
            items,
            store,
            own_lines_only=True,
        )
    assert_rows(
        store.read(book.ITEMS).groupBy("unit_price").count(),
        [(1, 29_940), (2, 30), (3, 30)],
    )
    assert 30 < max(join_input_counts) < 1500
