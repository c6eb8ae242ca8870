from operator import itemgetter
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tablesmith.plans.bibliography.tables import AUTHORSHIPS
from tablesmith.plans.courses import tables as courses
from tablesmith.plans.courses.sql import UPDATE_COURSE_AUTHORS
from tablesmith.plans.media.discount import INVOICES
from tablesmith.plans.prices import book
from tablesmith.plans.prices.queries import INPUTS
from tablesmith.plans.tags.store import TagStore
from tablesmith.sources.inputs import read_input_stream, read_table, read_tables
from tablesmith.sources.store import TableStore
from tablesmith.streaming import jobs, queries, sql, state
from tablesmith.streaming.backfill import run_available_now
from tests.models import publications
from tests.models.changes import CourseModel, PriceModel
from tests.samples import START, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_rows,
    write_rows,
    write_tables,
)

SQL_BY_QUERY = {
    queries.stream_guarded_ingest: sql.STREAM_GUARDED_INGEST,
    queries.stream_course_changes: sql.STREAM_COURSE_CHANGES,
    queries.stream_author_updates: UPDATE_COURSE_AUTHORS,
    queries.stream_price_adjustments: sql.STREAM_PRICE_ADJUSTMENTS,
    queries.stream_author_cap: sql.STREAM_AUTHOR_CAP,
    queries.stream_daily_requests: sql.STREAM_DAILY_REQUESTS,
    queries.stream_volume_discount: sql.STREAM_VOLUME_DISCOUNT,
    queries.stream_tag_store: sql.STREAM_TAG_STORE,
}


def remaining_course_rows(data_dir):
    model = CourseModel()
    model.replay(read_rows(data_dir, "course_changes"))
    return model.keys()


def monthly_facts(data_dir):
    months = publications.months(publications.records_in(data_dir))
    return [
        (*month_key, count, len(names)) for month_key, (count, names) in months.items()
    ]


def own_line_prices(data_dir):
    return PriceModel(
        *(read_rows(data_dir, table) for table in INPUTS), own_lines_only=True
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(run, data_dir, query):
    assert_matches_sql(run(query, data_dir), data_dir, SQL_BY_QUERY[query])


def test_stream_course_changes(run, data_dir):
    assert_rows(
        run(queries.stream_course_changes, data_dir), remaining_course_rows(data_dir)
    )


def test_stream_author_updates(run, data_dir):
    model = CourseModel()
    changes = read_rows(data_dir, "course_changes")
    model.replay(changes)
    assert_rows(run(queries.stream_author_updates, data_dir), model.update(changes))


def test_stream_price_adjustments(run, data_dir):
    expected = [
        (c["request_id"], c["track_id"], c["amount"], *c["after"])
        for c in own_line_prices(data_dir).commits
    ]
    assert_rows(run(queries.stream_price_adjustments, data_dir), expected)


def test_stream_load_publications(run, data_dir):
    expected = publications.authorships(publications.records_in(data_dir))
    assert_rows(run(queries.stream_load_publications, data_dir), expected)


def test_stream_monthly_facts(run, data_dir):
    assert_rows(run(queries.stream_monthly_facts, data_dir), monthly_facts(data_dir))


def test_hot_key_is_limited_to_earliest_candidates_before_shuffle():
    hot_key_data = {
        "key": ["hot"] * 9_000,
        "member": [n // 2 for n in range(9_000)],
        "order": list(range(9_000, 0, -1)),
    }
    batches = [
        pa.record_batch(hot_key_data),
        pa.record_batch({"key": ["cold"], "member": [2**62 + 1], "order": [4]}),
    ]
    candidates = pa.Table.from_batches(
        state._select_earliest_candidates(2, iter(batches))
    ).to_pydict()
    assert list(zip(*candidates.values())) == [
        ("cold", 2**62 + 1, 4),
        ("hot", 4_499, 1),
        ("hot", 4_498, 3),
    ]


def test_author_cap_reads_state_only_for_modules_in_batch(spark, tmp_path, monkeypatch):
    def process_batch(file_name, links, checkpoint="checkpoint"):
        rows = [
            (n, n, START, "insert", "link", aid, None, None, None, module, None, None)
            for n, aid, module in links
        ]
        write_rows(tmp_path / "inbox" / file_name, "course_changes", rows)
        writer = jobs.author_cap(
            read_input_stream(spark, str(tmp_path / "inbox"), "course_changes"),
            target,
            cap=2,
        )
        with monkeypatch.context() as patch:
            patch.delattr(TableStore, "read")
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=str(tmp_path / checkpoint)
            )
            query.awaitTermination()
        (state_operator,) = query.lastProgress.stateOperators
        return state_operator.numRowsUpdated, state_operator.numRowsTotal

    target = str(tmp_path / "target")
    assert process_batch("first.parquet", [(n, 1, str(n)) for n in range(50)]) == (5, 5)
    assert process_batch(
        "second.parquet", [(52, 3, "7"), (50, 1, "7"), (51, 2**62 + 1, "7")]
    ) == (1, 5)
    admitted_df = TableStore(spark, target).read(jobs.ADMITTED_LINKS)
    assert_rows(
        admitted_df.filter("module_number = '7'"),
        [("7", 1, 1, 7), ("7", 2, 2**62 + 1, 51)],
    )
    with pytest.raises(
        StreamingQueryException, match="not filled from this checkpoint"
    ):
        process_batch("third.parquet", [(60, 9, "7")], checkpoint="another")


class TestUnreliableDelivery:
    """Simulate a crash between the first micro-batch's write and its checkpoint commit, so Spark replays it."""

    @pytest.fixture(autouse=True)
    def _folders(self, spark, tmp_path):
        self.spark, self.folder = spark, tmp_path
        self.tables = generate_edge_case_tables(seed=2)
        self.data_dir = write_tables(tmp_path / "tables", **self.tables)

    def in_order_with_redeliveries(self, table, sort_key=itemgetter(0)):
        rows = sorted(self.tables[table], key=sort_key)
        midpoint = len(rows) // 2
        return table, rows[:midpoint], rows[midpoint:] + rows[:midpoint:3]

    def in_any_order(self, table):
        rows = Random(0).sample(self.tables[table], len(self.tables[table]))
        return table, rows[::2], rows[1::2]

    def run(self, job, table, first_batch, second_batch, *static_dfs):
        source, target, checkpoint = (
            self.folder / name for name in ("inbox", "target", "checkpoint")
        )
        write_rows(source / "first.parquet", table, first_batch)
        run_available_now(
            job(
                read_input_stream(self.spark, str(source), table),
                str(target),
                *static_dfs,
            ),
            str(checkpoint),
        )
        for commit_file in (checkpoint / "commits").iterdir():
            commit_file.unlink()
        write_rows(source / "second.parquet", table, second_batch)
        run_available_now(
            job(
                read_input_stream(self.spark, str(source), table),
                str(target),
                *static_dfs,
            ),
            str(checkpoint),
        )
        return TableStore(self.spark, target)

    def test_guarded_ingest(self):
        store = self.run(
            jobs.guarded_ingest, *self.in_order_with_redeliveries("course_changes")
        )
        audit_df = courses.read_audit_logs(store).select("change_id", "log_id")
        expected_sql = f"SELECT change_id, log_id FROM ({sql.STREAM_GUARDED_INGEST}) WHERE accepted"
        assert_matches_sql(audit_df, self.data_dir, expected_sql)

    def test_course_changes(self):
        store = self.run(
            jobs.course_changes, *self.in_order_with_redeliveries("course_changes")
        )
        expected = CourseModel().replay(read_rows(self.data_dir, "course_changes"))
        assert_rows(courses.read_change_outcomes(store).drop("reason"), expected)

    def test_author_cap(self):
        store = self.run(
            jobs.author_cap, *self.in_order_with_redeliveries("course_changes")
        )
        assert_matches_sql(
            store.read(jobs.ADMITTED_LINKS), self.data_dir, sql.STREAM_AUTHOR_CAP
        )

    def test_price_adjustments(self):
        price_dfs = read_tables(self.spark, self.data_dir, "tracks", "invoice_items")
        store = self.run(
            jobs.price_adjustments,
            *self.in_order_with_redeliveries("price_requests"),
            *price_dfs,
        )
        model = own_line_prices(self.data_dir)
        assert_rows(
            store.read(book.TRACKS).select("track_id", "unit_price"),
            model.tracks.items(),
        )
        assert_rows(
            store.read(book.ITEMS).select("invoice_line_id", "unit_price"),
            model.lines.items(),
        )
        journal_df = store.read(book.JOURNAL).select("change_id", "request_id")
        assert_rows(
            journal_df,
            [(commit["change_id"], commit["request_id"]) for commit in model.commits],
        )

    def test_daily_requests(self):
        store = self.run(jobs.daily_requests, *self.in_any_order("price_requests"))
        assert_matches_sql(
            store.read(jobs.DAILY_REQUESTS), self.data_dir, sql.STREAM_DAILY_REQUESTS
        )

    def test_monthly_facts(self):
        store = self.run(jobs.monthly_facts, *self.in_any_order("publication_xml"))
        assert_rows(store.read(jobs.MONTHLY_FACTS), monthly_facts(self.data_dir))

    def test_volume_discount(self):
        invoices_df = read_table(self.spark, self.data_dir, "invoices")
        store = self.run(
            jobs.volume_discount, *self.in_any_order("invoice_items"), invoices_df
        )
        discounted_df = store.read(INVOICES).select("invoice_id", "units", "disc_price")
        assert_matches_sql(discounted_df, self.data_dir, sql.STREAM_VOLUME_DISCOUNT)

    def test_publications(self):
        store = self.run(
            jobs.publications, *self.in_order_with_redeliveries("publication_xml")
        )
        expected = publications.authorships(publications.records_in(self.data_dir))
        assert_rows(store.read(AUTHORSHIPS), [row[:3] for row in expected])

    def test_tag_store(self):
        root = self.run(
            jobs.tag_store,
            *self.in_order_with_redeliveries("tagged_files", itemgetter(3, 0)),
        ).root
        assert_matches_sql(
            TagStore(self.spark, root).listing().drop("path"),
            self.data_dir,
            sql.STREAM_TAG_STORE,
        )
