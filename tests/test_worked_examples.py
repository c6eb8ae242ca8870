"""Test queries on a small synthetic dataset against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablesmith.cli import discover_queries
from tests.support import assert_rows, write_tables

EARLY = datetime(2024, 2, 1)
LATE = datetime(2024, 8, 1)
HOUR_MS = 3_600_000


def change(
    change_id,
    changed_at,
    action,
    target,
    author_id=None,
    module=None,
    email="a@bc.de",
    affiliation="FT",
):
    return (
        change_id,
        change_id,
        changed_at,
        action,
        target,
        author_id,
        "Name",
        email,
        affiliation,
        module,
        "Title",
        30,
    )


TABLES = {
    "genres": [(1, "Rock"), (2, "Jazz"), (3, "Folk"), (4, "Rock")],
    "albums": [
        (1, "SYMPHONY 1", 1, "Ann"),
        (2, "Live", 2, "Ann"),
        (3, "Live", None, "Cy"),
        (4, "symphonic", 3, "Bo"),
    ],
    "tracks": [
        *((n, f"T{n}", 1, 1, HOUR_MS // 2, Decimal(1)) for n in range(1, 6)),
        *((n, f"T{n}", 2, n - 4, 6_000, Decimal(2)) for n in range(6, 9)),
        (9, "T9", 3, 77, None, None),
    ],
    "playlist_tracks": [
        (1, "Short", 6),
        *((2, "A", n) for n in (1, 2, 3)),
        *((3, "B", n) for n in (3, 4, 5, 88)),
    ],
    "store_customers": [
        (1, "Silva", "Rio", "RJ", "Brazil"),
        (2, "Silva", "Rio", "RJ", "Brazil"),
        (3, "Lima", "Natal", None, "Brazil"),
        (4, "Roy", "Laval", "QC", "Canada"),
    ],
    "employees": [
        (1, "A", datetime(2024, 12, 31)),
        (2, "B", datetime(2024, 1, 1)),
        (3, "C", None),
    ],
    "invoices": [
        (1, 1, datetime(2023, 5, 1), Decimal("10.05")),
        (2, 2, datetime(2024, 1, 1), Decimal(20)),
        (3, 3, datetime(2022, 1, 1), Decimal(3)),
    ],
    "invoice_items": [
        (1, 1, 1, Decimal(1), 10),
        (2, 1, 6, Decimal(2), 1),
        (3, 2, 1, Decimal(1), 10),
        (4, 3, 7, Decimal("0.50"), 1),
    ],
    "price_requests": [
        *[(1, EARLY, 1, 1, Decimal(-1))] * 2,
        (2, EARLY, 1, 3, Decimal("-1.01")),
        (3, EARLY, 7, 4, Decimal("0.25")),
        (4, EARLY, 99, 2, Decimal(1)),
        (5, EARLY, 9, 99, Decimal(1)),
        (6, EARLY, 2, None, None),
    ],
    "course_changes": [
        change(1, EARLY, "insert", "author", 1),
        change(2, EARLY, "insert", "module", module="07"),
        change(3, EARLY, "insert", "link", 1, "07"),
        change(4, LATE, "insert", "link", 2, "07"),
        *[change(5, LATE, "insert", "author", 2, email="ab@c.de")] * 2,
        change(6, LATE, "insert", "author", 2, email=None, affiliation="ft"),
        change(7, LATE, "insert", "author", 1),
        change(8, LATE, "insert", "link", 1, "7"),
        change(9, LATE, "delete", "author", 2),
    ],
    "tagged_files": [
        (1, "a", "Hut.jpg #lake #dusk", EARLY, b"x"),
        (2, "b", "Hut #lake #dusk.jpg", LATE, b"x"),
        (3, "c", "Hut.jpg #dusk #lake", EARLY, b"other"),
        (4, "a", "Pier.jpg #lake", EARLY, b"pier"),
    ],
}

EXPECTED = {
    "buyers_in_countries": [
        ("Silva", "Rio", "RJ", "Brazil"),
        ("Lima", "Natal", None, "Brazil"),
    ],
    "buyers_per_state": [(None, 1, 1), ("RJ", 2, 2)],
    "customers_without_purchase": [(1,)],
    # Tenures are 1 and 12 calendar months as of January 2025; the mean of 6.5 rounds up.
    "average_tenure": [(2, 7)],
    "tracks_per_album": [("SYMPHONY 1", 5), ("Live", 4)],
    "popular_genres": [(1, "Rock", 5, 1)],
    "titles_containing": [(1,)],
    # Two artists share a name, so their durations (2.5 hours and 18 seconds) are summed; 2.505 rounds up.
    "hours_per_artist": [("Ann", Decimal("2.51"))],
    "longest_playlists": [(2, "A", 1, 30), (3, "B", 1, 30)],
    "legacy_longest_playlists": [(1, "Short", 0, 0), (2, "A", 1, 30), (3, "B", 1, 30)],
    "multi_genre_artists": [("Ann", 4)],
    "invoice_totals": [(1, 12, 11), (2, 10, 10), (3, Decimal("0.50"), 1)],
    "mean_total_by_basket_size": [(11, 1, 12.0), (10, 1, 10.0), (1, 1, 0.5)],
    "ad_hoc_basket_bands": [
        ("single", 1, 1, Decimal("0.50")),
        ("small", 0, 0, 0),
        ("volume", 1, 11, 12),
        ("bulk", 0, 0, 0),
    ],
    "typical_line_amount": [(4, 0, Decimal("22.50"), Decimal("5.63"), Decimal("5.63"))],
    "trimmed_total_by_country": [("Brazil", 3, 3, 20, Decimal("11.02"))],
    # Boundary case: 11 units qualify for the discount, but 10 do not.
    "apply_volume_discount": [
        (*row, price)
        for row, price in zip(TABLES["invoices"], (Decimal("9.045"), 20, 3))
    ],
    "top_artists_per_country": [
        ("Brazil", 1, 1, 20, 20),
        ("Brazil", 2, 2, Decimal("2.50"), 2),
    ],
    "unsold_tracks": [
        *((n, f"T{n}", None, n < 6) for n in (2, 3, 4, 5, 8, 9)),
        (6, "T6", date(2023, 5, 1), True),
        (7, "T7", date(2022, 1, 1), False),
    ],
    "store_orphan_keys": [
        ("tracks.genre_id", 77, 1),
        ("playlist_tracks.track_id", 88, 1),
    ],
    "check_price_requests": [
        (1, "ok", 0, 0, False),
        (2, "negative", None, None, False),
        (3, "ok", Decimal("2.25"), Decimal("0.75"), True),
        *(
            (n, status, None, None, True)
            for n, status in ((4, "no_track"), (5, "no_line"), (6, "no_amount"))
        ),
    ],
    "update_prices_by_key": [
        (1, 1, Decimal("-1.01"), 2),
        *((n, 1, 1, 0) for n in range(2, 6)),
        *((n, 2, 2, 0) for n in (6, 8)),
        (7, 2, Decimal("2.25"), 1),
        (9, None, None, 1),
    ],
    "check_required_values": [(6, "email", "author")],
    "check_emails": [(5, 2, "ab@c.de")],
    "check_primary_keys": [
        (6, "author", "repeated_in_batch", 5),
        (7, "author", "already_stored", 1),
    ],
    "check_foreign_keys": [
        (4, "aid", "2", True),
        (6, "affiliation", "ft", False),
        (8, "module_number", "7", False),
    ],
    "check_author_cap": [(4, "07", 2, 2, True), (8, "7", 1, 1, True)],
    "cascade_delete": [
        ("author", 1, None, "kept"),
        ("author", 2, None, "deleted"),
        ("module", None, "07", "kept"),
        ("link", 1, "07", "kept"),
        ("link", 2, "07", "cascaded"),
    ],
    "tag_index": [
        (4, "lake", "lake/Pier.jpg", 4, "stored"),
        *(
            (file_id, tag, f"{tag}/Hut.jpg", 1, status)
            for file_id, status in ((1, "stored"), (2, "same_content"), (3, "lost"))
            for tag in ("lake", "dusk")
        ),
    ],
    "tag_usage": [("lake", 4, 2, 5, LATE), ("dusk", 3, 1, 1, LATE)],
    "suggest_tags": [(4, "dusk", "lake", 0.75)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_rows(discover_queries()[name](spark, folder), EXPECTED[name])
