from collections import Counter, defaultdict
from math import comb
from random import Random
from unicodedata import normalize

import pytest

from tablesmith.plans.bibliography.records import parse_readable_records
from tablesmith.plans.network import people, queries
from tests.models import publications as model
from tests.samples import article_xml, author_xml, to_publication_rows
from tests.support import assert_rows, make_df, collect_rows


@pytest.fixture
def records(data_dir):
    return model.records_in(data_dir)


def neighbours(records):
    adjacency = defaultdict(set)
    for a, b in model.shared_articles(records):
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def test_coauthor_pairs(run, data_dir, records):
    expected = [
        (*a, *b, count)
        for (a, b), count in model.shared_articles(records).items()
        if count >= 2
    ]
    assert_rows(run(queries.coauthor_pairs, data_dir), expected)


def test_coauthor_groups(run, data_dir, records):
    graph = neighbours(records)
    unvisited = set().union(*model.coauthor_sets(records))
    expected = []
    while unvisited:
        component = [unvisited.pop()]
        for author in component:
            discovered = graph.get(author, set()) & unvisited
            unvisited -= discovered
            component += discovered
        representative = min(component)
        expected += [(*author, *representative, len(component)) for author in component]
    assert_rows(run(queries.coauthor_groups, data_dir), expected)


def test_author_influence(run, data_dir, records):
    graph = neighbours(records)
    scores = {author: 1 / len(graph) for author in graph}
    for _ in range(10):
        scores = {
            a: 0.15 / len(graph)
            + 0.85 * sum(scores[b] / len(graph[b]) for b in graph[a])
            for a in graph
        }
    assert_rows(
        run(queries.author_influence, data_dir),
        [(*a, len(graph[a]), scores[a]) for a in graph],
    )


def test_assigns_one_person_id_per_named_author_entry(run, data_dir, records):
    rows = sorted(
        collect_rows(run(queries.merge_author_variants, data_dir)),
        key=lambda row: row[:2],
    )
    entries = [
        (r.record_no, n, *entry.as_given[1:3])
        for r in records
        for n, entry in enumerate(r.authors, 1)
    ]
    named_entries = [
        entry
        for entry in entries
        if any(char.isalnum() for part in entry[2:] for char in part or "")
    ]
    assert [row[:4] for row in rows] == named_entries
    person_ids = list(dict.fromkeys(row[4] for row in rows))
    assert person_ids == list(range(1, len(person_ids) + 1))
    assert {row[4:] for row in rows} <= {(row[4], *row[2:4]) for row in rows}


def generate_coauthor_data(rng):
    """Return publication rows for synthetic teams with name variants, and each author entry's ground-truth identity."""

    def generate_name():
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiouéö") for _ in range(3)
        ).title()

    def sample_variant(last, fore):
        typo_index = rng.randrange(1, len(last))
        variants = [
            (last.upper(), fore),
            (normalize("NFD", last), f" {fore}"),
            (last, fore[0]),
        ]
        variants += [
            (last.replace("é", "e"), fore),
            (last[:typo_index] + last[typo_index + 1 :], fore),
        ]
        return rng.choice(variants) if rng.random() < 0.35 else (last, fore)

    records, true_labels = [], {}
    for team in range(150):
        members = [(generate_name(), generate_name()) for _ in range(3)] + [
            ("Common", rng.choice(["Jo", "Jan", "Kim"]))
        ]
        for _ in range(8):
            indices = sorted(rng.sample(range(4), 3))
            authors = "".join(
                author_xml(*sample_variant(*members[member])) for member in indices
            )
            records.append(
                article_xml(len(records), issn=f"{rng.randrange(5)}", authors=authors)
            )
            true_labels.update(
                {
                    (len(records), position): (team, member)
                    for position, member in enumerate(indices, 1)
                }
            )
    return to_publication_rows(records), true_labels


def pairwise_precision_recall(true_labels, predicted_labels):
    def count_pairs(values):
        return sum(comb(count, 2) for count in Counter(values).values())

    true_positives = count_pairs(
        (true_labels[entry], predicted_labels[entry]) for entry in true_labels
    )
    return true_positives / count_pairs(
        predicted_labels.values()
    ), true_positives / count_pairs(true_labels.values())


def test_merges_name_variants_and_disambiguates_identical_names(spark):
    records, true_labels = generate_coauthor_data(Random(3))
    rows = collect_rows(
        people.identify_people(
            parse_readable_records(
                make_df(spark, "publication_xml", records), *people.COLUMNS
            )
        )
    )
    precision, recall = pairwise_precision_recall(
        true_labels, {row[:2]: row[4] for row in rows}
    )
    exact_precision, exact_recall = pairwise_precision_recall(
        true_labels, {row[:2]: row[2:4] for row in rows}
    )
    assert precision > 0.97 and recall > 0.85, (precision, recall)
    assert exact_precision < 0.2 and exact_recall < 0.6


def test_shared_initial_does_not_merge_different_given_names(spark):
    filler, _ = generate_coauthor_data(Random(4))
    name_lists = [
        [("Kora", "Left")],
        [("Karl", "Right")],
        [("K", "Left"), (None, "Right")],
    ]
    records = [
        article_xml(
            1,
            authors=author_xml("Rare", names[0][0])
            + "".join(author_xml(name, "X") for _, name in names),
        )
        for names in name_lists
    ]
    parsed_df = parse_readable_records(
        make_df(spark, "publication_xml", filler + to_publication_rows(records, 9000)),
        *people.COLUMNS,
    )
    person_ids = {
        row[3]: row[4]
        for row in collect_rows(people.identify_people(parsed_df))
        if row[2] == "Rare"
    }
    assert person_ids["Kora"] != person_ids["Karl"]


def test_shared_coauthor_in_middle_of_long_list_merges_name_variants(spark):
    def make_article(pmid, fore_name, middle_author):
        names = [(f"Guest{pmid}x{n}", "X") for n in range(30)]
        names[3], names[15] = ("Rare", fore_name), (middle_author, "X")
        return article_xml(
            pmid,
            issn=f"issn {pmid}",
            authors="".join(author_xml(*name) for name in names),
        )

    filler, _ = generate_coauthor_data(Random(4))
    articles = [
        make_article(1, "Kora", "Shared"),
        make_article(2, "K", "Shared"),
        make_article(3, "K Z", "Other"),
    ]
    records = to_publication_rows(articles, 9000)
    parsed_df = parse_readable_records(
        make_df(spark, "publication_xml", filler + records), *people.COLUMNS
    )
    person_ids = {
        row[3]: row[4]
        for row in collect_rows(people.identify_people(parsed_df))
        if row[2] == "Rare"
    }
    assert person_ids["Kora"] == person_ids["K"] != person_ids["K Z"]


def test_long_lists_of_ambiguous_names_are_not_materialized_as_pairs(
    spark, monkeypatch
):
    materialized_dfs = []
    materialize = people.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(people, "materialize", materialize_spy)
    monkeypatch.setattr(people, "LANE_SIZE", 50, raising=False)
    author_lists = [
        "".join(author_xml(f"N{n}", fore_name) for n in range(80))
        for fore_name in ("Kora", "K")
    ]
    records = to_publication_rows(
        [
            article_xml(pmid, issn=f"issn {pmid}", authors=xml)
            for pmid, xml in enumerate(author_lists)
        ]
    )
    parsed_df = parse_readable_records(
        make_df(spark, "publication_xml", records), *people.COLUMNS
    )
    result_df = people.identify_people(parsed_df, max_namesakes=2).select(
        "position", "person_id"
    )
    assert_rows(result_df, [(n, n) for n in range(1, 81)] * 2)
    assert max(df.count() for df in materialized_dfs) <= 2 * 160
