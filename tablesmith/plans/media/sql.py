"""What the media store's queries return, stated in DuckDB SQL over the input tables. Tests compare the two."""

BUYERS_IN_COUNTRIES = """
SELECT DISTINCT last_name, city, state, country
FROM store_customers JOIN invoices USING (customer_id)
WHERE country IN ('Brazil', 'Canada')
"""

BUYERS_PER_STATE = """
SELECT state, count(DISTINCT customer_id) AS buyers, (row_number() OVER (ORDER BY state NULLS FIRST))::INT AS position
FROM store_customers JOIN invoices USING (customer_id)
WHERE country = 'Brazil'
GROUP BY state
"""

CUSTOMERS_WITHOUT_PURCHASE = """
SELECT count(*) AS customer_count FROM store_customers WHERE customer_id NOT IN (SELECT customer_id FROM invoices)
"""

AVERAGE_TENURE = """
SELECT count(hire_date) AS employees,
    round(avg(12 * (2025 - year(hire_date)) + 1 - month(hire_date)))::BIGINT AS avg_months
FROM employees
"""

TRACKS_PER_ALBUM = "SELECT title, count(*) AS track_count FROM tracks JOIN albums USING (album_id) GROUP BY title"

POPULAR_GENRES = """
SELECT genre_id, genres.name, count(*) AS track_count, (rank() OVER (ORDER BY count(*) DESC))::INT AS rank
FROM tracks JOIN genres USING (genre_id)
GROUP BY genre_id, genres.name
HAVING count(*) >= 5
"""

TITLES_CONTAINING = "SELECT count(*) AS album_count FROM albums WHERE contains(lower(title), 'symphony')"

HOURS_PER_ARTIST = """
SELECT artist_name, (round(sum(milliseconds) / 36000)::BIGINT * 0.01)::DECIMAL(20, 2) AS total_hours
FROM tracks JOIN albums USING (album_id)
WHERE artist_id IS NOT NULL
GROUP BY artist_name
"""

_PLAYLISTS = """
WITH lengths AS (
    SELECT playlist_id, min(playlist_name) AS name, sum(milliseconds) AS length, count(tracks.track_id) AS known
    FROM playlist_tracks LEFT JOIN tracks USING (track_id)
    GROUP BY playlist_id
)
SELECT playlist_id, name, (length // 3600000)::BIGINT AS hours, (length // 60000 % 60)::INT AS minutes
FROM lengths
WHERE length > 0
"""

LONGEST_PLAYLISTS = f"{_PLAYLISTS} AND length = (SELECT max(length) FROM lengths)"

LEGACY_LONGEST_PLAYLISTS = f"""
{_PLAYLISTS} AND length >= (SELECT length FROM lengths WHERE known > 0 ORDER BY playlist_id LIMIT 1)
"""

MULTI_GENRE_ARTISTS = """
SELECT artist_name, count(DISTINCT genre_id) AS genre_count
FROM tracks JOIN albums USING (album_id) JOIN genres USING (genre_id)
WHERE artist_id IS NOT NULL
GROUP BY artist_name
HAVING genre_count > 3
"""

_REPORTS = {
    "buyers_in_countries": BUYERS_IN_COUNTRIES,
    "tracks_per_album": TRACKS_PER_ALBUM,
    "popular_genres": POPULAR_GENRES,
    "average_tenure": AVERAGE_TENURE,
    "buyers_per_state": BUYERS_PER_STATE,
    "customers_without_purchase": CUSTOMERS_WITHOUT_PURCHASE,
    "titles_containing": TITLES_CONTAINING,
    "hours_per_artist": HOURS_PER_ARTIST,
    "longest_playlists": LONGEST_PLAYLISTS,
    "multi_genre_artists": MULTI_GENRE_ARTISTS,
}

PUBLISH_STORE_REPORTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({report})"
    for name, report in _REPORTS.items()
)

INVOICE_TOTALS = """
SELECT invoice_id, sum(unit_price::DECIMAL(21, 2) * quantity) AS total_price, sum(quantity)::BIGINT AS item_number
FROM invoice_items
GROUP BY invoice_id
"""

MEAN_TOTAL_BY_BASKET_SIZE = f"""
SELECT item_number, count(*) AS baskets, avg(total_price)::DOUBLE AS mean_total
FROM ({INVOICE_TOTALS})
GROUP BY item_number
"""

FIT_BASKET_PRICE_LINE = f"""
SELECT count(*) AS baskets,
    covar_pop(total_price, item_number) / nullif(var_pop(item_number), 0) AS slope,
    avg(total_price) - slope * avg(item_number) AS intercept,
    slope * covar_pop(total_price, item_number) / nullif(var_pop(total_price), 0) AS r_squared
FROM ({INVOICE_TOTALS})
WHERE invoice_id IS NOT NULL AND total_price IS NOT NULL AND item_number IS NOT NULL
"""

AD_HOC_BASKET_BANDS = f"""
WITH bands(band, low, high) AS (
    VALUES ('single', 1, 1), ('small', 2, 10), ('volume', 11, 100), ('bulk', 101, 1000000)
), baskets AS (
    SELECT * FROM ({INVOICE_TOTALS}) JOIN invoices USING (invoice_id) WHERE year(invoice_date) BETWEEN 2022 AND 2023
)
SELECT band, count(invoice_id) AS invoices, coalesce(sum(item_number), 0)::BIGINT AS units,
    coalesce(sum(total_price), 0) AS revenue
FROM bands LEFT JOIN baskets ON item_number BETWEEN low AND high
GROUP BY band
"""

# The mean of the kept amounts to two places, halves away from zero, in whole cents.
_TRIMMED_MEAN = """sign(sum(kept)) * 0.01
    * ((2 * abs(sum(kept) * 100)::HUGEINT + count(kept)) // nullif(2 * count(kept), 0))::DECIMAL(30, 0)"""

TYPICAL_LINE_AMOUNT = f"""
WITH placed AS (
    SELECT unit_price::DECIMAL(21, 2) * quantity AS amount,
        row_number() OVER (ORDER BY amount NULLS LAST) AS place, count(amount) OVER () AS n
    FROM invoice_items
)
SELECT count(amount) AS known, count(*) - count(amount) AS missing, sum(kept) AS kept_total,
    ({_TRIMMED_MEAN})::DECIMAL(21, 2) AS trimmed_mean, CASE WHEN missing = 0 THEN trimmed_mean END AS strict_mean
FROM (SELECT amount, CASE WHEN place > n // 10 AND place <= n - n // 10 THEN amount END AS kept FROM placed)
"""

TRIMMED_TOTAL_BY_COUNTRY = f"""
WITH placed AS (
    SELECT country, total, row_number() OVER (PARTITION BY country ORDER BY total) AS place,
        count(*) OVER (PARTITION BY country) AS n
    FROM invoices JOIN store_customers USING (customer_id)
    WHERE total IS NOT NULL
)
SELECT country, count(*) AS invoices, min(kept) AS lowest_kept, max(kept) AS highest_kept,
    ({_TRIMMED_MEAN})::DECIMAL(10, 2) AS trimmed_mean
FROM (SELECT country, CASE WHEN place > n // 10 AND place <= n - n // 10 THEN total END AS kept FROM placed)
GROUP BY country
"""

APPLY_VOLUME_DISCOUNT = f"""
SELECT invoice_id, customer_id, invoice_date, total,
    (total * CASE WHEN item_number > 10 THEN 0.9 ELSE 1.0 END)::DECIMAL(12, 3) AS disc_price
FROM invoices LEFT JOIN ({INVOICE_TOTALS}) USING (invoice_id)
"""

REVENUE_BY_GENRE_PERIOD = """
WITH sold AS (
    SELECT genres.genre_id, CASE WHEN genres.genre_id IS NULL THEN 'unknown' ELSE genres.name END AS genre_name,
        coalesce(year(invoice_date), 0) AS year, coalesce(month(invoice_date), 0) AS month,
        13 + quarter(invoice_date) AS quarter, invoice_items.unit_price::DECIMAL(21, 2) * quantity AS amount,
        customer_id
    FROM invoice_items
    JOIN invoices USING (invoice_id)
    LEFT JOIN tracks USING (track_id)
    LEFT JOIN genres ON genres.genre_id = tracks.genre_id
)
SELECT genre_id, year::INT AS year, period::INT AS period, genre_name, count(*) AS lines,
    coalesce(sum(amount), 0) AS revenue, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, unnest([month, 13, quarter]) AS period FROM sold)
WHERE period IS NOT NULL
GROUP BY ALL
"""

TOP_ARTISTS_PER_COUNTRY = """
WITH totals AS (
    SELECT country, artist_id, sum(invoice_items.unit_price::DECIMAL(21, 2) * quantity) AS revenue,
        sum(quantity)::BIGINT AS units
    FROM invoice_items
    JOIN invoices USING (invoice_id)
    JOIN store_customers USING (customer_id)
    JOIN tracks USING (track_id)
    JOIN albums USING (album_id)
    WHERE invoice_items.unit_price IS NOT NULL AND quantity IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY country, artist_id
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, artist_id))::INT AS rank,
    artist_id, revenue, units
FROM totals
QUALIFY rank <= 5
"""

UNSOLD_TRACKS = """
WITH sales AS (
    SELECT track_id, invoice_date FROM invoice_items JOIN invoices USING (invoice_id) WHERE quantity > 0
)
SELECT track_id, name,
    (SELECT max(invoice_date)::DATE FROM sales s WHERE s.track_id = t.track_id AND year(invoice_date) < 2024)
        AS last_sold,
    EXISTS (SELECT 1 FROM playlist_tracks p WHERE p.track_id = t.track_id) AS on_playlist
FROM tracks t
WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.track_id = t.track_id AND year(invoice_date) = 2024)
"""

STORE_ORPHAN_KEYS = """
WITH orphans(reference, missing_id) AS (
    SELECT 'tracks.album_id', album_id FROM tracks ANTI JOIN albums USING (album_id)
    UNION ALL
    SELECT 'tracks.genre_id', genre_id FROM tracks ANTI JOIN genres USING (genre_id)
    UNION ALL
    SELECT 'playlist_tracks.track_id', track_id FROM playlist_tracks ANTI JOIN tracks USING (track_id)
    UNION ALL
    SELECT 'invoices.customer_id', customer_id FROM invoices ANTI JOIN store_customers USING (customer_id)
    UNION ALL
    SELECT 'invoice_items.invoice_id', invoice_id FROM invoice_items ANTI JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT 'invoice_items.track_id', track_id FROM invoice_items ANTI JOIN tracks USING (track_id)
)
SELECT reference, missing_id, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
"""
