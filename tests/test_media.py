from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from tablesmith.operators import partitions
from tablesmith.plans.media import (
    baskets,
    catalogue,
    discount,
    people,
    queries,
    recommend,
    sales,
    sql,
)
from tablesmith.sources.inputs import create_literal_df
from tests.conftest import get_dataset_dir
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    physical_plan,
    read_rows,
    collect_rows,
    run_duckdb,
)

SQL_BY_QUERY = {
    queries.buyers_in_countries: sql.BUYERS_IN_COUNTRIES,
    queries.buyers_per_state: sql.BUYERS_PER_STATE,
    queries.customers_without_purchase: sql.CUSTOMERS_WITHOUT_PURCHASE,
    queries.average_tenure: sql.AVERAGE_TENURE,
    queries.tracks_per_album: sql.TRACKS_PER_ALBUM,
    queries.popular_genres: sql.POPULAR_GENRES,
    queries.titles_containing: sql.TITLES_CONTAINING,
    queries.hours_per_artist: sql.HOURS_PER_ARTIST,
    queries.longest_playlists: sql.LONGEST_PLAYLISTS,
    queries.legacy_longest_playlists: sql.LEGACY_LONGEST_PLAYLISTS,
    queries.multi_genre_artists: sql.MULTI_GENRE_ARTISTS,
    queries.publish_store_reports: sql.PUBLISH_STORE_REPORTS,
    queries.invoice_totals: sql.INVOICE_TOTALS,
    queries.mean_total_by_basket_size: sql.MEAN_TOTAL_BY_BASKET_SIZE,
    queries.fit_basket_price_line: sql.FIT_BASKET_PRICE_LINE,
    queries.ad_hoc_basket_bands: sql.AD_HOC_BASKET_BANDS,
    queries.typical_line_amount: sql.TYPICAL_LINE_AMOUNT,
    queries.trimmed_total_by_country: sql.TRIMMED_TOTAL_BY_COUNTRY,
    queries.apply_volume_discount: sql.APPLY_VOLUME_DISCOUNT,
    queries.revenue_by_genre_period: sql.REVENUE_BY_GENRE_PERIOD,
    queries.top_artists_per_country: sql.TOP_ARTISTS_PER_COUNTRY,
    queries.unsold_tracks: sql.UNSOLD_TRACKS,
    queries.store_orphan_keys: sql.STORE_ORPHAN_KEYS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_its_sql(run, sql_dir, query):
    assert_matches_sql(run(query, sql_dir), sql_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("tables", ["tangled", "sf0.1"])
def test_approx_typical_amounts(spark, tables, tmp_path_factory):
    data_dir = get_dataset_dir(tables, tmp_path_factory)
    exact = run_duckdb(
        data_dir,
        """SELECT year(invoice_date) AS year, list_sort(list(unit_price * quantity)) AS amounts
        FROM invoice_items JOIN invoices USING (invoice_id)
        WHERE unit_price * quantity IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL""",
    )
    amounts_by_year = {row["year"]: row["amounts"] for row in exact.to_pylist()}
    rows = collect_rows(queries.approx_typical_amounts(spark, data_dir))
    assert_rows(
        [row[:2] for row in rows],
        [(year, len(amounts)) for year, amounts in amounts_by_year.items()],
    )
    for year, n, *quantiles, mean in rows:
        amounts = amounts_by_year[year]
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in amounts
            assert bisect_left(amounts, quantile) <= (probability + 0.001) * n
            assert bisect_right(amounts, quantile) >= (probability - 0.001) * n
        trimmed_amounts = amounts[n // 10 : n - n // 10]
        assert mean == pytest.approx(
            float(sum(trimmed_amounts) / len(trimmed_amounts)), rel=0.01, abs=0.01
        )


def test_approx_best_sellers(run, data_dir):
    counts = Counter(
        row["track_id"]
        for row in read_rows(data_dir, "invoice_items")
        if row["track_id"] is not None
    )
    rows = collect_rows(run(queries.approx_best_sellers, data_dir))
    n = counts.total()
    assert {row[0] for row in rows} >= {
        track for track, line_count in counts.items() if line_count >= 0.001 * n
    }
    for track, estimate, total in rows:
        assert (
            counts[track] >= 0.0005 * n >= abs(estimate - counts[track]) and total == n
        )


def test_best_sellers_stay_within_error_bounds_on_sketch_overflow(spark):
    track_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id END AS track_id"
    [(track, count, total)] = collect_rows(
        baskets.estimate_best_sellers(spark.range(2_000_000).selectExpr(track_expr))
    )
    assert (track, total) == (-1, 2_000_000) and abs(count - 2_000) <= 1_000


def test_ties_at_cutoff_are_partially_trimmed(spark):
    items = [
        (n, 1, 1, Decimal(amount), 1)
        for n, amount in enumerate([1, 1, 1, 2, 2, 2, 3, 3, 10, 100])
    ]
    assert_rows(
        baskets.typical_line_amount(make_df(spark, "invoice_items", items)),
        [(10, 0, 24, 3, 3)],
    )


@pytest.mark.parametrize(
    ("buyers", "count"), [([1], 1), ([1, None], 0), ([], 2), ([9], 2)]
)
def test_customers_without_purchase_uses_not_in_null_semantics(spark, buyers, count):
    customers, invoices = (
        create_literal_df(spark, zip(ids), "customer_id bigint")
        for ids in ([1, 2], buyers)
    )
    assert_rows(people.customers_without_purchase(customers, invoices), [(count,)])


@pytest.mark.parametrize(
    ("hired", "months"), [([(1, 31)], 1), ([(1, 1), (2, 1)], 1), ([(2, 1), (3, 1)], -1)]
)
def test_tenure_counts_month_boundaries_and_rounds_away_from_zero(spark, hired, months):
    employees = make_df(
        spark,
        "employees",
        [(n, "Name", datetime(2020, *day)) for n, day in enumerate(hired)],
    )
    assert_rows(
        people.average_tenure(employees, date(2020, 2, 1)), [(len(hired), months)]
    )


def test_title_search_treats_wildcards_as_literals(spark):
    albums = create_literal_df(
        spark, zip(["100% Live", "100 Lives", "100%_live", None]), "title string"
    )
    assert_rows(catalogue.titles_containing(albums, "0% LIVE"), [(1,)])


def test_volume_discount_is_idempotent_and_reflects_line_item_changes(spark, store):
    invoices = make_df(
        spark, "invoices", [(n, 1, None, Decimal("12.35")) for n in (1, 2, 3)]
    )
    lines = [(1, 1, 1, None, 10), (2, 2, 1, None, 11)]
    for items, price in [
        (lines, "11.115"),
        (lines, "11.115"),
        ([*lines, (3, 2, 1, None, -1)], "12.35"),
    ]:
        discount.apply_volume_discount(
            invoices, make_df(spark, "invoice_items", items), store
        )
        expected = [(1, Decimal("12.35")), (2, Decimal(price)), (3, Decimal("12.35"))]
        assert_rows(
            store.read(discount.INVOICES).select("invoice_id", "disc_price"), expected
        )


def test_revenue_avoids_sort_merge_join_and_scales_partitions_with_row_count(
    spark, store, scattered, monkeypatch
):
    plans, commit = [], store.commit

    def commit_spy(replace):
        plans.append(physical_plan(replace[sales.REVENUE]))
        commit(replace=replace)

    monkeypatch.setattr(store, "commit", commit_spy)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    tables = {
        "invoice_items": [(n, n % 10, 1, Decimal(2), 1) for n in range(160)],
        "invoices": [(n, n % 3, datetime(2024, 5, 1), None) for n in range(10)],
        "tracks": [(1, "Track", None, 7, 1, Decimal(1))],
        "genres": [(7, "Genre")],
    }
    sales.build_revenue_star(
        *(make_df(spark, name, rows) for name, rows in tables.items()), store
    )
    assert_rows(
        store.read(sales.REVENUE),
        [(7, 2024, period, 160, 320, 3) for period in (5, 13, 15)],
    )
    assert "SortMergeJoin" not in plans[0] and ", 17)" in plans[0]


def test_recommends_ten_unpurchased_catalogue_tracks_per_customer(run, data_dir):
    catalogue_tracks = {row["track_id"] for row in read_rows(data_dir, "tracks")}
    customer_by_invoice = {
        row["invoice_id"]: row["customer_id"] for row in read_rows(data_dir, "invoices")
    }
    sold_items = (
        row
        for row in read_rows(data_dir, "invoice_items")
        if (row["quantity"] or 0) > 0
    )
    purchases = {
        (customer_by_invoice.get(row["invoice_id"]), row["track_id"])
        for row in sold_items
    }
    recs_by_customer = defaultdict(list)
    for customer, rank, track, score, _ in sorted(
        collect_rows(run(queries.recommend_tracks, data_dir))
    ):
        assert (
            track in catalogue_tracks
            and (customer, track) not in purchases
            and 0 < score <= 1
        )
        assert rank == len(recs_by_customer[customer]) + 1
        recs_by_customer[customer].append((-score, track))
    assert set(recs_by_customer) == set(customer_by_invoice.values()) - {None}
    assert all(
        len({track for _, track in recs}) == 10 and recs == sorted(recs)
        for recs in recs_by_customer.values()
    )


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(spark):
    rng, train, held_out = Random(5), [], set()
    tracks = [
        (track, "Track", rng.choice([track // 4, None]), None, 1, Decimal(1))
        for track in range(600)
    ]
    for customer in range(400):
        cluster_start = 20 * rng.randrange(30)
        liked_tracks = rng.sample(range(cluster_start, cluster_start + 20), 10)
        held_out.add((customer, liked_tracks.pop()))
        train += [
            (customer, track)
            for track in [0, *liked_tracks, *rng.sample(range(600), 8)]
        ]
    items = [
        (n, customer, track, Decimal(1), 1)
        for n, (customer, track) in enumerate(set(train) - held_out)
    ]
    tables = {
        "invoice_items": items,
        "invoices": [(n, n, None, None) for n in range(400)],
        "tracks": tracks,
    }
    dfs = [
        make_df(spark, name, rows)
        for name, rows in {**tables, "playlist_tracks": []}.items()
    ]
    recommended = set(
        collect_rows(
            recommend.recommend_tracks(*dfs, 10).select("customer_id", "track_id")
        )
    )
    top_tracks = {
        track for track, _ in Counter(track for _, track in train).most_common(11)
    }
    assert (
        len(held_out & recommended)
        > 0.6 * len(held_out)
        > 10 * sum(track in top_tracks for _, track in held_out)
    )


def test_recommendations_limit_materialized_rows_and_are_independent_of_lane_size(
    spark, monkeypatch
):
    rng = Random(2)
    materialized_dfs = []
    materialize = recommend.materialize
    purchases = [
        (customer, track)
        for customer in range(60)
        for track in [0, *rng.sample(range(1, 400), 30)]
    ]
    tables = {
        "invoice_items": [
            (n, *pair, Decimal(1), 1) for n, pair in enumerate(purchases)
        ],
        "invoices": [(n, n, None, None) for n in range(60)],
        "tracks": [
            (track, "Track", track // 2, None, 1, Decimal(1)) for track in range(400)
        ],
        "playlist_tracks": [(1, "List", track) for track in range(50)],
    }
    dfs = [make_df(spark, name, rows) for name, rows in tables.items()]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(recommend, "materialize", materialize_spy)
    expected = collect_rows(recommend.recommend_tracks(*dfs, 3, min_gain=1))
    assert sum(df.count() > 0.8 * len(purchases) for df in materialized_dfs) == 1
    monkeypatch.setattr(recommend, "LANE_SIZE", 7)
    assert_rows(recommend.recommend_tracks(*dfs, 3, min_gain=1), expected)
