from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction

import pytest

from tablesmith.plans.bibliography.load import append_publications, retract_articles
from tablesmith.plans.bibliography.records import parse_readable_records
from tablesmith.plans.bibliography.tables import AUTHORSHIPS
from tablesmith.plans.warehouse import load, queries, sketches
from tablesmith.plans.warehouse.star import FACTS, TIME_DIMENSION, StarSchema
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.store import TableStore
from tests.models import publications as model
from tests.samples import article_xml, author_xml, to_publication_rows
from tests.support import assert_rows, make_df, physical_plan, read_rows, collect_rows


@pytest.fixture
def records(data_dir):
    return model.records_in(data_dir)


def count_by_issn_and_year(records):
    return Counter((r.issn, r.year) for r in records if r.pmid is not None)


def count_by_issn_in_years(records, years):
    return Counter(r.issn for r in records if r.pmid is not None and r.year in years)


def top_five(records):
    top_counts = sorted(
        count_by_issn_in_years(records, range(1975, 1979)).items(),
        key=lambda item: (-item[1], item[0]),
    )[:5]
    return [(rank, *item) for rank, item in enumerate(top_counts, 1)]


def count_by_quarter(records):
    counts = Counter(
        (r.issn, r.year, f"Q{(r.month + 2) // 3}")
        for r in records
        if r.pmid is not None and r.month
    )
    return [(*quarter_key, count) for quarter_key, count in sorted(counts.items())]


def assert_surrogate_keys(rows):
    """Check the last two fact columns: jfid covers 1..n, and tid maps one-to-one to (year, period)."""
    assert sorted(row[-2] for row in rows) == list(range(1, len(rows) + 1))
    members = {(row[1], row[2], row[-1]) for row in rows}
    assert (
        len(members)
        == len({member[:2] for member in members})
        == len({member[2] for member in members})
    )


def test_build_warehouse(run, data_dir, records):
    rows = collect_rows(run(queries.build_warehouse, data_dir))
    assert_rows(
        [row[:5] for row in rows],
        [(*key, *measures) for key, measures in model.facts(records).items()],
    )
    assert_surrogate_keys(rows)


def test_refresh_warehouse(run, data_dir, records):
    old_facts = model.facts(
        [r for r in records if r.received_at < datetime(2024, 10, 1)]
    )
    expected = [
        (
            *key,
            *measures,
            (
                "inserted"
                if key not in old_facts
                else "unchanged" if old_facts[key] == measures else "updated"
            ),
        )
        for key, measures in model.facts(records).items()
    ]
    rows = collect_rows(run(queries.refresh_warehouse, data_dir))
    assert_rows([row[:6] for row in rows], expected)
    assert_surrogate_keys(rows)


def test_reconcile_warehouse(run, data_dir, records):
    category_counts = defaultdict(Counter)
    for r in records:
        category_counts[r.issn, r.year][
            (
                "keyless"
                if r.pmid is None
                else {0: "none", None: "odd"}.get(r.month, "dated")
            )
        ] += 1
    expected = [
        (
            *key,
            counts.total(),
            counts["keyless"],
            counts["none"],
            counts["odd"],
            num_keyed,
            counts["dated"],
            num_keyed,
            True,
        )
        for key, counts in category_counts.items()
        for num_keyed in [counts.total() - counts["keyless"]]
    ]
    assert_rows(run(queries.reconcile_warehouse, data_dir), expected)


def test_xml_to_journal_reports(run, data_dir, records):
    expected = [
        ("top", issn, None, None, rank, count)
        for rank, issn, count in top_five(records)
    ]
    expected += [
        ("quarterly", *row[:3], None, row[3]) for row in count_by_quarter(records)
    ]
    assert_rows(run(queries.xml_to_journal_reports, data_dir), expected)


def test_time_dimension(run, data_dir, records):
    rows = sorted(
        collect_rows(run(queries.time_dimension, data_dir)), key=lambda row: row[2]
    )
    assert_rows(
        [row[:2] for row in rows],
        {(r.year, period) for r in records for period in model.periods(r.month)},
    )
    assert [tid for *_, tid in rows] == list(range(1, len(rows) + 1))
    grains = [(period >= 13, period > 13) for _, period, _ in rows]
    assert grains == sorted(grains)


def test_monthly_journal_facts(run, data_dir, records):
    expected = [
        (*month_key, count, len(names))
        for month_key, (count, names) in model.months(records).items()
    ]
    assert_rows(run(queries.monthly_journal_facts, data_dir), expected)


def test_distinct_authors_by_period(run, data_dir, records):
    authors_by_period = defaultdict(set)
    facts = model.facts(records)
    for (issn, year, month), (_, names) in model.months(records).items():
        for period in model.periods(month)[1:]:
            authors_by_period[issn, year, period] |= names
    expected = [
        (*key, len(names), facts[key][1]) for key, names in authors_by_period.items()
    ]
    assert_rows(run(queries.distinct_authors_by_period, data_dir), expected)


def test_approx_distinct_authors(run, data_dir, records):
    authors_by_group = defaultdict(set)
    for r in records:
        if r.pmid is not None and r.authors:
            for group_key in [
                (r.issn, r.year),
                (r.issn, None),
                (None, r.year),
                (None, None),
            ]:
                authors_by_group[group_key].update(author.name for author in r.authors)
    rows = collect_rows(run(queries.approx_distinct_authors, data_dir))
    assert_rows([row[:2] for row in rows], authors_by_group)
    for issn, year, estimate in rows:
        assert estimate == pytest.approx(
            len(authors_by_group[issn, year]), rel=0.05, abs=1
        )


def test_top_journals(run, data_dir, records):
    assert_rows(run(queries.top_journals, data_dir), top_five(records))


def test_quarterly_report(run, data_dir, records):
    expected = [
        (*row, position) for position, row in enumerate(count_by_quarter(records), 1)
    ]
    assert_rows(run(queries.quarterly_report, data_dir), expected)


def test_articles_in_years(run, data_dir, records):
    assert_rows(
        run(queries.articles_in_years, data_dir),
        count_by_issn_in_years(records, (1976, 1978)).items(),
    )


def test_journal_year_table(run, data_dir, records):
    journals = model.journals(records)
    facts = model.facts(records)
    totals = {
        key: total for key, total in count_by_issn_and_year(records).items() if key[1]
    }
    expected = [
        (
            issn,
            year,
            journals[issn][0],
            *(
                facts.get((issn, year, period), [0])[0]
                for period in (14, 15, 16, 17, 0, 13)
            ),
            total - totals.get((issn, year - 1), 0),
            1
            + sum(
                other_total > total
                for (_, other_year), other_total in totals.items()
                if other_year == year
            ),
        )
        for (issn, year), total in totals.items()
    ]
    assert_rows(run(queries.journal_year_table, data_dir), expected)


def test_journal_month_shares(run, data_dir, records):
    facts, expected = model.facts(records), []
    for (issn, year, month), (count, _) in model.months(records).items():
        year_share, *quarter_share = (
            count / facts[issn, year, period][0] for period in model.periods(month)[1:]
        )
        expected.append(
            (issn, year, month, count, *(quarter_share or [None]), year_share)
        )
    assert_rows(run(queries.journal_month_shares, data_dir), expected)


def test_fit_journal_trends(run, data_dir, records):
    counts = count_by_issn_and_year(records)
    years_by_issn = defaultdict(list)
    expected = []
    for issn, year in counts:
        if year:
            years_by_issn[issn].append(year)
    for issn, years in years_by_issn.items():
        if len(years) >= 3:
            span, mean_year = range(min(years), max(years) + 1), Fraction(
                min(years) + max(years), 2
            )
            slope = sum((x - mean_year) * counts[issn, x] for x in span) / sum(
                (x - mean_year) ** 2 for x in span
            )
            forecast = Fraction(
                sum(counts[issn, x] for x in span), len(span)
            ) + slope * (span.stop - mean_year)
            expected.append((issn, span[0], span[-1], float(slope), float(forecast)))
    assert sorted(collect_rows(run(queries.fit_journal_trends, data_dir))) == sorted(
        expected
    )


def legacy_articles(records):
    return [
        r
        for r in model.forward_fill(records)
        if r.year is not None and r.month is not None
    ]


def test_legacy_monthly_facts(run, data_dir, records):
    months = model.months(legacy_articles(records), records)
    expected = [
        (*month_key, count, len(names)) for month_key, (count, names) in months.items()
    ]
    assert_rows(run(queries.legacy_monthly_facts, data_dir), expected)


def test_legacy_year_totals(run, data_dir, records):
    years = (1976, 1978)
    legacy_records = legacy_articles(records)
    correct_counts = count_by_issn_in_years(records, years)
    legacy_counts = count_by_issn_in_years(legacy_records, years)
    all_grain_counts = count_by_issn_in_years(
        [r for r in legacy_records for _ in model.periods(r.month)], years
    )
    expected = [
        (issn, correct_counts[issn], legacy_counts[issn], all_grain_counts[issn])
        for issn in correct_counts + legacy_counts
    ]
    assert_rows(run(queries.legacy_year_totals, data_dir), expected)


def test_report_stored_warehouse(run, data_dir, records):
    ranks = {issn: rank for rank, issn, _ in top_five(records)}
    articles = [r for r in records if r.pmid is not None and 1975 <= r.year <= 1978]
    group_counts = Counter(
        (
            r.issn if r.issn in ranks else None,
            r.year,
            f"Q{(r.month + 2) // 3}" if r.month else "undated",
        )
        for r in articles
    )
    year_totals = Counter(r.year for r in articles)
    expected = [
        (*key, ranks.get(key[0]), count, count / year_totals[key[1]])
        for key, count in group_counts.items()
    ]
    assert_rows(run(queries.report_stored_warehouse, data_dir), expected)


def test_retract_articles(run, data_dir, records):
    max_received_at = max(
        (row["received_at"] for row in read_rows(data_dir, "publication_xml")),
        default=None,
    )
    retracted_pmids = {r.pmid for r in records if r.received_at == max_received_at}
    new_facts = model.facts([r for r in records if r.pmid not in retracted_pmids])
    expected = [
        (
            *key,
            *new_facts.get(key, (0, 0)),
            {None: "deleted", old_measures: "unchanged"}.get(
                new_facts.get(key), "updated"
            ),
        )
        for key, old_measures in model.facts(records).items()
    ]
    assert_rows(run(queries.retract_articles, data_dir), expected)


def test_query_stored_tables(run, data_dir, records):
    max_received_at = max(
        (row["received_at"] for row in read_rows(data_dir, "publication_xml")),
        default=None,
    )
    excluded_pmids = {None} | {
        r.pmid for r in records if r.received_at == max_received_at
    }
    remaining_records = [
        r for r in records if r.pmid not in excluded_pmids and r.year in (1976, 1978)
    ]
    journals = model.journals(records)
    authors = model.authors(records)
    names = model.names_by_pmid(records)
    expected = []
    for (issn, year), num_articles in count_by_issn_and_year(remaining_records).items():
        pmids = {r.pmid for r in remaining_records if (r.issn, r.year) == (issn, year)}
        counts_by_author = Counter(
            sorted(
                authors[name][:3]
                for pmid in pmids
                for name in names[pmid] - {("None", "None")}
            )
        )
        top_author, count = (
            counts_by_author.most_common(1) or [((None, None, None), 0)]
        )[0]
        expected.append(
            (issn, year, journals[issn][0], num_articles, *top_author, count)
        )
    assert_rows(run(queries.query_stored_tables, data_dir), expected)


@pytest.mark.parametrize("query", [queries.top_journals, queries.articles_in_years])
def test_year_filter_is_applied_before_aggregation(spark, data_dir, query):
    plan = physical_plan(query(spark, data_dir))
    assert plan.rindex("1978") > plan.rindex("HashAggregate") > plan.rindex("Generate")


def test_retract_completes_partially_applied_retraction(spark, store, tmp_path):
    def ingest_articles(start_id, *articles):
        xml = [
            article_xml(pmid, authors=author_xml(author, "A"))
            for pmid, author in articles
        ]
        append_publications(
            make_df(spark, "publication_xml", to_publication_rows(xml, start_id)),
            bibliography,
        )
        load.refresh_warehouse(bibliography, store)

    bibliography = TableStore(spark, tmp_path / "bibliography")
    pmids_df = create_literal_df(spark, [(2,), (3,)], "pmid bigint")
    ingest_articles(1, (1, "Ito"), (2, "Ito"), (3, "Roy"))
    retract_articles(pmids_df, bibliography)
    load.retract(pmids_df, bibliography, store)
    assert_rows(store.read(FACTS).select("num_articles", "num_authors"), [(1, 1)] * 3)
    commit_files = sorted(tmp_path.glob("*/_commits/*.json"))
    load.retract(pmids_df, bibliography, store)
    assert sorted(tmp_path.glob("*/_commits/*.json")) == commit_files
    ingest_articles(3, (3, "Roy"), (4, "Lee"))
    assert_rows(store.read(FACTS).select("num_articles", "num_authors"), [(2, 2)] * 3)
    assert_rows(bibliography.read(AUTHORSHIPS).select("asid", "pmid"), [(1, 1), (4, 4)])


def test_revision_adds_authors_to_existing_month_and_preserves_surrogate_keys(
    spark, store, tmp_path
):
    bibliography = TableStore(spark, tmp_path / "bibliography")

    def ingest_revision(record_id, month, author):
        xml = article_xml(
            7,
            date=f"<Year>1975</Year><Month>{month}</Month>",
            authors=author_xml(author, "A"),
        )
        append_publications(
            make_df(spark, "publication_xml", to_publication_rows([xml], record_id)),
            bibliography,
        )
        load.refresh_warehouse(bibliography, store)
        facts_df = (
            load.read_star(store)
            .dated()
            .select("period", "num_articles", "num_authors", "jfid", "tid")
        )
        return {period: values for period, *values in collect_rows(facts_df)}

    old_facts = ingest_revision(1, "Jan", "Ito")
    new_facts = ingest_revision(2, "May", "Roy")
    measures = {period: row[:2] for period, row in new_facts.items()}
    assert measures == {1: [1, 2], 5: [1, 2], 13: [2, 4], 14: [1, 2], 15: [1, 2]}
    assert all(new_facts[period][2:] == row[2:] for period, row in old_facts.items())
    assert ingest_revision(2, "May", "Roy") == new_facts


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    records_df = make_df(
        spark, "publication_xml", to_publication_rows([article_xml(1), article_xml(2)])
    )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "check_facts", raise_interrupted)
        load.publish_journal_reports(
            spark, lambda: records_df, str(tmp_path), 1975, 1978, run="first"
        )
    report_store = load.publish_journal_reports(
        spark, raise_interrupted, str(tmp_path), 1975, 1978, run="first"
    )
    assert_rows(report_store.read(load.TOP_JOURNALS), [(1, "1111-1111", 2)])
    assert_rows(
        report_store.read(load.QUARTERLY_REPORT), [("1111-1111", 1975, "Q1", 2, 1)]
    )


@pytest.mark.parametrize(
    "fact", [(1, "a", None, 1, 1), (1, "a", 9, 1, 1), (1, "b", 1, 1, 1)]
)
def test_check_facts_rejects_null_or_unknown_foreign_keys(spark, fact):
    star_schema = StarSchema(
        create_literal_df(spark, [(1975, 1, 1)], TIME_DIMENSION.schema),
        create_literal_df(spark, [fact], FACTS.schema),
    )
    with pytest.raises(ValueError, match="incomplete or has an unknown"):
        load.check_facts(star_schema, create_literal_df(spark, [("a",)], "issn string"))


def test_sketches_do_not_double_count_authors_in_overlapping_batches(spark, store):
    for start in (0, 20_000):
        authors = "".join(
            author_xml(f"Name{n}", "A") for n in range(start, start + 30_000)
        )
        records_df = make_df(
            spark,
            "publication_xml",
            to_publication_rows([article_xml(1, authors=authors)]),
        )
        sketches.add_authors(
            parse_readable_records(records_df, *sketches.COLUMNS), store
        )
    assert [
        row[2] for row in collect_rows(sketches.estimate_authors(store))
    ] == pytest.approx([50_000] * 4, rel=0.03)
