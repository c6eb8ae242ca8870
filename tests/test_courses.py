from collections import Counter
from contextlib import ExitStack
from random import Random

import pytest

from tablesmith.plans.courses import queries, sql, statements, tables, updates
from tablesmith.plans.courses.replay import evaluate_changes
from tablesmith.plans.courses.rules import ALL_RULES, KEYS_ONLY, is_insert
from tablesmith.plans.courses.statements import evaluate_statements
from tests.models.changes import CourseModel, inserts
from tests.samples import START, generate_course_rows
from tests.support import (
    as_dicts,
    assert_matches_sql,
    assert_rows,
    bytes_added,
    make_df,
    only_files_with,
    physical_plan,
    read_rows,
    collect_rows,
)

SQL_BY_QUERY = {
    queries.create_course_tables: sql.CREATE_COURSE_TABLES,
    queries.audit_inserts: sql.AUDIT_INSERTS,
    queries.quarantine_bad_inserts: sql.QUARANTINE_BAD_INSERTS,
    queries.insert_whole_statements: sql.INSERT_WHOLE_STATEMENTS,
    queries.module_rosters: sql.MODULE_ROSTERS,
    queries.update_course_authors: sql.UPDATE_COURSE_AUTHORS,
    queries.check_required_values: sql.CHECK_REQUIRED_VALUES,
    queries.check_emails: sql.CHECK_EMAILS,
    queries.check_primary_keys: sql.CHECK_PRIMARY_KEYS,
    queries.check_foreign_keys: sql.CHECK_FOREIGN_KEYS,
    queries.check_author_cap: sql.CHECK_AUTHOR_CAP,
    queries.cascade_delete: sql.CASCADE_DELETE,
}


@pytest.fixture
def changes(data_dir):
    return read_rows(data_dir, "course_changes")


def make_changes(*statement_specs):
    """Build synthetic change rows with valid values. Each statement is a list of (action, target, aid, module_number)."""
    operations = [
        (statement_id, op)
        for statement_id, statement in enumerate(statement_specs)
        for op in statement
    ]
    return [
        (
            change_id,
            statement_id,
            START,
            action,
            target,
            aid,
            "Name",
            "a@example.test",
            "PT",
            module_number,
            "Title",
            60,
        )
        for change_id, (
            statement_id,
            (action, target, aid, module_number),
        ) in enumerate(operations)
    ]


def make_empty_tables(spark):
    return {target: table.empty(spark) for target, table in tables.TARGETS.items()}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(run, sql_dir, query):
    assert_matches_sql(run(query, sql_dir), sql_dir, SQL_BY_QUERY[query])


def test_quarantine_bad_inserts(run, data_dir, changes):
    model = CourseModel()
    expected = [
        (row["change_id"], row["target"], reason)
        for row in inserts(changes)
        if (reason := model.insert(row))
    ]
    assert_rows(run(queries.quarantine_bad_inserts, data_dir), expected)


def test_insert_whole_statements(run, data_dir, changes):
    assert_rows(
        run(queries.insert_whole_statements, data_dir),
        CourseModel().run_statements(changes),
    )


def test_replay_course_changes(run, data_dir, changes):
    rows = collect_rows(run(queries.replay_course_changes, data_dir))
    assert_rows([row[:4] for row in rows], CourseModel().replay(changes))
    assert all(accepted == (reason is None) for _, accepted, _, _, reason in rows)


def test_module_rosters(run, data_dir, changes):
    model, expected = CourseModel(), []
    model.replay(changes)
    for (aid, module_number), module in model.rows.items():
        if aid is None:
            aids = sorted(aid for aid, _ in model.links_of[None, module_number])
            names = [model.rows[aid, None]["author_name"] for aid in aids]
            expected.append(
                (
                    module_number,
                    module["title"],
                    module["length_min"],
                    len(aids),
                    aids,
                    names,
                )
            )
    assert_rows(run(queries.module_rosters, data_dir), expected)


def test_update_course_authors(run, data_dir, changes):
    model = CourseModel()
    model.replay(changes)
    assert_rows(run(queries.update_course_authors, data_dir), model.update(changes))


@pytest.fixture
def filled(spark, store, file_bytes):
    """Populate a store with 10,000 synthetic authors and 10,000 modules across many files.

    Each module links to four consecutive author IDs.
    """
    base_df = spark.range(10_000).selectExpr(
        "id AS aid", "lpad(id, 4, '0') AS module_number", "md5(string(id)) AS h"
    )
    base_df = base_df.selectExpr(
        "*",
        "-1 - aid AS change_id",
        "h AS author_name",
        "h AS title",
        "60 AS length_min",
    )
    base_df = base_df.selectExpr(
        "*", "'a@example.test' AS email", "'PT' AS affiliation"
    )
    links_df = base_df.selectExpr(
        "module_number", "explode(sequence(aid, aid + 3)) AS aid"
    )
    links_df = links_df.selectExpr(
        "*", "-abs(xxhash64(aid, module_number)) AS change_id"
    )
    store.commit(
        replace=dict(zip(tables.TARGETS.values(), (base_df, base_df, links_df)))
    )
    return store


def test_updates_are_validated_per_row_and_rewrite_only_affected_files(
    spark, filled, file_bytes
):
    # Synthetic author updates.
    values = [
        (5, "First", "b@example.test", "FT"),
        (5, "Last", "c@example.test", "Contract"),
        (5, "No", "none", "FT"),
    ]
    values += [(6, None, "b@example.test", "FT"), (6, "No", "b@example.test", "ft")]
    values += [(None, "No", "b@example.test", "FT"), (-7, "No", "b@example.test", "FT")]
    rows = [
        (n, n, START, "update", "author", *fields, None, None, None)
        for n, fields in enumerate(values)
    ]
    files_before = {table: filled.files(table) for table in tables.TARGETS.values()}
    with only_files_with(filled, updates.AUTHORS, [5, 6]) as skipped_file_count:
        for batch in (rows[:1], rows + rows, rows[:1]):
            updates.update_authors(make_df(spark, "course_changes", batch), filled)
    bytes_written = [
        bytes_added(files, filled.files(table)) for table, files in files_before.items()
    ]
    assert (
        skipped_file_count > 3
        and bytes_written[0] <= 2 * file_bytes
        and bytes_written[1:] == [0, 0]
    )
    reasons = [
        None,
        None,
        "bad_email",
        "missing_value",
        "unknown_reference",
        "no_such_row",
        "no_such_row",
    ]
    assert_rows(
        filled.read(updates.UPDATES).select("change_id", "reason"), enumerate(reasons)
    )
    authors_df = updates.read_authors_with_update_counts(filled)
    expected = [
        (5, "c@example.test", "Contract", 2, 1),
        (6, "a@example.test", "PT", 0, 2),
    ]
    assert_rows(
        authors_df.filter("applied + refused > 0").drop("author_name"), expected
    )
    assert authors_df.count() == 10_000


def test_small_insert_batch_reads_only_files_with_matching_keys(spark, filled):
    operations = [
        ("link", 9_000, "0100"),
        ("link", 9_001, "0100"),
        ("link", 7_001, "7000"),
        ("author", 7_001, None),
    ]
    operations += [("link", 20_000, "7000")]
    keys = {
        "author": [7_001, 9_000, 9_001],
        "module": ["0100", "7000"],
        "link": ["0100", "7000"],
    }
    with ExitStack() as stack:
        skipped_file_counts = [
            stack.enter_context(
                only_files_with(filled, tables.TARGETS[name], keys[name])
            )
            for name in keys
        ]
        tables.insert_rows(
            make_df(
                spark,
                "course_changes",
                make_changes([("insert", *op) for op in operations]),
            ),
            filled,
        )
    assert min(skipped_file_counts) > 3
    rejected_df = filled.read(tables.QUARANTINE).select("change_id", "reason")
    assert_rows(
        rejected_df,
        enumerate(
            ["module_full", "duplicate_key", "duplicate_key", "unknown_reference"], 1
        ),
    )


def test_delete_cascades_to_links_across_files(spark, filled):
    operations = [("delete", "author", 5_000, None), ("delete", "module", None, "0100")]
    tables.apply_changes(
        make_df(spark, "course_changes", make_changes(operations)), filled
    )
    assert_rows(filled.read(tables.ACCEPTED).select("links_removed"), [(4,), (4,)])
    assert [df.count() for df in tables.read_targets(filled).values()] == [
        9_999,
        9_999,
        39_992,
    ]


@pytest.mark.parametrize("job", [tables.apply_changes, tables.delete_batch])
def test_author_delete_reads_only_files_with_matching_links(spark, filled, job):
    operations = [
        ("delete", "author", 2, None),
        ("insert", "link", 5_000, "9000"),
        ("delete", "author", 5_000, None),
    ]
    first_delete_df, link_insert_df, second_delete_df = (
        make_df(spark, "course_changes", [row]) for row in make_changes(operations)
    )
    job(first_delete_df, filled)
    # insert_rows does not maintain the LINKS_BY_AUTHOR index.
    tables.insert_rows(link_insert_df, filled)
    with (
        only_files_with(
            filled, tables.TARGETS["link"], ["4997", "4998", "4999", "5000", "9000"]
        ) as skipped_link_files,
        only_files_with(filled, tables.LINKS_BY_AUTHOR, [5_000]) as skipped_index_files,
    ):
        job(second_delete_df, filled)
    links_df = filled.read(tables.TARGETS["link"])
    assert skipped_link_files > 3 and skipped_index_files > 0
    assert_rows(
        links_df.selectExpr("count(*)", "count_if(aid IN (2, 5000))"), [(39_993, 0)]
    )


def test_delete_batch_rewrites_only_affected_files(spark, filled):
    files_before = {table: filled.files(table) for table in tables.TARGETS.values()}
    operations = [
        ("delete", "author", 2, None),
        ("delete", "module", None, "0001"),
        ("delete", "author", None, None),
    ]
    tables.delete_batch(
        make_df(spark, "course_changes", make_changes(operations)), filled
    )
    assert [
        len(files.keys() - filled.files(table).keys())
        for table, files in files_before.items()
    ] == [1, 1, 1]
    assert [df.count() for df in tables.read_targets(filled).values()] == [
        9_999,
        9_999,
        39_994,
    ]


def test_delete_frees_module_capacity_and_preserves_audit_logs(spark, store):
    operations = [
        ("insert", "module", None, "0001"),
        *(("insert", "author", aid, None) for aid in range(1, 7)),
    ]
    operations += [("insert", "link", aid, "0001") for aid in range(1, 7)]
    operations += [("delete", "author", 2, None), ("insert", "link", 6, "0001")]
    for _ in range(2):
        tables.apply_changes(
            make_df(spark, "course_changes", make_changes(operations)), store
        )
        assert_rows(tables.build_rosters(store).select("aids"), [([1, 3, 4, 5, 6],)])
        assert_rows(
            store.read(tables.QUARANTINE).select("aid", "reason"), [(6, "module_full")]
        )
        link_log_df = store.read(tables.LOGS["link"]).select("log_id", "log_info")
        assert_rows(link_log_df, [(n, f"{n}-0001") for n in range(1, 7)])
    assert_rows(store.read(tables.AFFILIATION), [("PT",), ("FT",), ("Contract",)])


@pytest.mark.parametrize("rules", [ALL_RULES, KEYS_ONLY])
def test_skewed_module_key_is_replayed_in_batches(spark, scattered, rules):
    rows = generate_course_rows(Random(2), 700)
    changes_df = rules.outline(make_df(spark, "course_changes", rows)).distinct()
    evaluated_df, _ = evaluate_changes(
        changes_df, make_empty_tables(spark), rules, wave_size=40
    )
    expected = CourseModel(all_rules=rules is ALL_RULES).replay(
        as_dicts("course_changes", rows)
    )
    assert_rows(
        evaluated_df.selectExpr(
            "change_id", "reason IS NULL", "links_removed", "survives"
        ),
        expected,
    )


def test_chained_key_conflicts_commit_alternate_statements(spark):
    rows = make_changes(
        *(
            [("insert", "author", n, None), ("insert", "author", n + 1, None)]
            for n in range(30)
        )
    )
    evaluated_df = evaluate_statements(
        make_df(spark, "course_changes", rows),
        make_empty_tables(spark),
        ALL_RULES,
        wave_size=21,
    )
    assert_rows(
        evaluated_df.select("statement_id", "committed"),
        [(n, n % 2 == 0) for n in range(30)],
    )


def test_conflicts_on_one_module_resolve_without_sequential_fallback(
    spark, monkeypatch
):
    monkeypatch.delattr(statements, "_decide_in_groups")
    # Insert each author twice so its link depends on both inserts. All links compete for the same module's capacity.
    statement_specs = [[("insert", "module", None, "1")]]
    statement_specs += [
        [("insert", target, aid, "1")]
        for aid in range(200)
        for target in ("author", "author", "link")
    ]
    rows = make_changes(*statement_specs)
    evaluated_df = evaluate_statements(
        make_df(spark, "course_changes", rows), make_empty_tables(spark), ALL_RULES
    )
    assert_rows(
        evaluated_df, CourseModel().run_statements(as_dicts("course_changes", rows))
    )


def test_query_plan_does_not_grow_with_statement_chain_length(spark, scattered):
    def count_joins(chain_length):
        rows = make_changes(
            *(
                [("insert", "author", n, None), ("insert", "author", n + 1, None)]
                for n in range(chain_length)
            )
        )
        evaluated_df = evaluate_statements(
            make_df(spark, "course_changes", rows), make_empty_tables(spark), ALL_RULES
        )
        assert_rows(
            evaluated_df.select("statement_id", "committed"),
            [(n, n % 2 == 0) for n in range(chain_length)],
        )
        return physical_plan(evaluated_df).count("Join")

    assert count_joins(4) == count_joins(2)


def test_statement_reads_its_own_writes(spark):
    parents = [
        ("insert", "module", None, "1"),
        *(("insert", "author", aid, None) for aid in range(7)),
    ]
    links = [("insert", "link", aid, "1") for aid in range(7)]
    rows = make_changes(
        links[:1] + parents,
        parents + links[:6],
        parents + links[:3],
        links[3:6],
        links[5:],
        links[3:4],
    )
    evaluated_df = evaluate_statements(
        make_df(spark, "course_changes", rows),
        make_empty_tables(spark),
        ALL_RULES,
        wave_size=5,
    )
    expected = CourseModel().run_statements(as_dicts("course_changes", rows))
    assert [committed for _, _, committed, _ in expected] == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    assert_rows(evaluated_df, expected)


def test_insert_statements_is_incremental_and_idempotent(spark, store):
    rows = sorted(
        set(generate_course_rows(Random(6), 900, mixed_statements=False)),
        key=lambda row: row[0],
    )
    for batch in (rows[:400], rows):
        tables.insert_statements(make_df(spark, "course_changes", batch), store)
    model = CourseModel()
    assert_rows(
        store.read(tables.STATEMENTS),
        model.run_statements(as_dicts("course_changes", rows)),
    )
    assert_rows(
        tables.read_stored_rows(store).select(
            "change_id", "target", "aid", "module_number"
        ),
        model.keys(),
    )
    counts_by_target = Counter(target for _, target, *_ in model.keys())
    expected_log_entries = [
        (target, n + 1)
        for target, count in counts_by_target.items()
        for n in range(count)
    ]
    assert_rows(
        tables.read_audit_logs(store).select("target", "log_id"), expected_log_entries
    )
    attempted_count = make_df(spark, "course_changes", rows).filter(is_insert()).count()
    assert store.read(tables.QUARANTINE).count() == attempted_count - len(model.rows)
