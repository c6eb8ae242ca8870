"""Reference models for the bibliography, warehouse and co-author network, built from each record's XML DOM."""

import calendar
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from types import SimpleNamespace
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import read_rows

UNKNOWN_ISSN = "0000-0000"
MONTHS = {name: number for number, name in enumerate(calendar.month_abbr) if name}
ATTRIBUTES = {
    "Article": "PMID",
    "ISSN": "IssnType",
    "JournalIssue": "CitedMedium",
    "AuthorList": "CompleteYN",
    "Author": "ValidYN",
}
CHILDREN = {
    "Article": ["PubDetails"],
    "PubDetails": ["Journal", "ArticleTitle", "AuthorList"],
    "Journal": ["ISSN*", "JournalIssue", "Title", "ISOAbbreviation"],
    "JournalIssue": ["Volume*", "Issue*", "PubDate"],
    "PubDate": ["Year*", "Month*", "Day*", "MedlineDate*", "Season*"],
    "AuthorList": ["Author*"],
    "Author": [
        "LastName*",
        "ForeName*",
        "Initials*",
        "CollectiveName*",
        "Suffix*",
        "AffiliationInfo*",
    ],
    "AffiliationInfo": ["Affiliation"],
}


def parse_article_root(xml):
    try:
        root = minidom.parseString(xml or "").documentElement
    except ExpatError:
        return None
    return root if root.tagName == "Article" else None


def children(node, tag=None):
    nodes = node.childNodes if node else []
    return [
        child
        for child in nodes
        if child.nodeType == child.ELEMENT_NODE and tag in (None, child.tagName)
    ]


def first(node, *path):
    for tag in path:
        node = next(iter(children(node, tag)), None)
    return node


def text(node):
    if node is None:
        return None
    node_text = (
        node.data if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE) else ""
    )
    return node_text + "".join(map(text, node.childNodes))


def attribute(node, name):
    return node.getAttribute(name) if node and node.hasAttribute(name) else None


def number(value, max_digits):
    return int(value) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", value or "") else None


def faults(node):
    child_schema = CHILDREN.get(node.tagName, [])
    allowed_tags = [tag.rstrip("*") for tag in child_schema]
    allowed_children = [
        child for child in children(node) if child.tagName in allowed_tags
    ]
    positions = [allowed_tags.index(child.tagName) for child in allowed_children]
    required_tag_counts = [
        len(children(node, tag)) for tag in child_schema if "*" not in tag
    ]
    violations = {
        "missing_attribute": node.tagName in ATTRIBUTES
        and not node.hasAttribute(ATTRIBUTES[node.tagName]),
        "missing_element": 0 in required_tag_counts,
        "repeated_element": max(required_tag_counts, default=0) > 1,
        "unexpected_element": len(allowed_children) < len(children(node)),
        "wrong_order": positions != sorted(positions),
    }
    return {violation for violation, present in violations.items() if present}.union(
        *map(faults, allowed_children)
    )


def _entry(node):
    name_parts = [
        text(first(node, tag)) for tag in ("LastName", "ForeName", "Initials", "Suffix")
    ]
    filled = tuple("None" if part is None else part for part in name_parts)
    affiliations = [
        text(first(info, "Affiliation")) for info in children(node, "AffiliationInfo")
    ]
    raw_fields = (
        attribute(node, "ValidYN"),
        *name_parts[:2],
        text(first(node, "CollectiveName")),
    )
    return SimpleNamespace(
        name=filled[:2],
        filled=filled,
        as_given=(*raw_fields, [a for a in affiliations if a is not None]),
    )


def _parse_record(row, root):
    journal = first(root, "PubDetails", "Journal")
    author_list = first(root, "PubDetails", "AuthorList")
    issue = first(journal, "JournalIssue")
    year, month, day, medline_date = (
        text(first(issue, "PubDate", tag))
        for tag in ("Year", "Month", "Day", "MedlineDate")
    )
    if medline_date is not None:
        year = medline_date[:4]
        month = medline_date[5:8]
        day = None
    issns = [text(node) for node in children(journal, "ISSN")]
    return SimpleNamespace(
        **row,
        pmid_text=attribute(root, "PMID"),
        pmid=number(attribute(root, "PMID"), 18),
        issns=issns,
        issn=issns[0] if issns else UNKNOWN_ISSN,
        volume=text(first(issue, "Volume")),
        issue=text(first(issue, "Issue")),
        has_year=year is not None,
        year=number(year, 4) or 0,
        month=0 if month is None else MONTHS.get(month),
        day=number(day, 4) or 0,
        journal=(
            text(first(journal, "Title")),
            text(first(journal, "ISOAbbreviation")),
        ),
        title=text(first(root, "PubDetails", "ArticleTitle")),
        list_complete=attribute(author_list, "CompleteYN"),
        authors=[_entry(node) for node in children(author_list, "Author")],
    )


def readable(rows):
    sorted_rows = sorted(rows, key=lambda row: row["record_no"])
    return [
        _parse_record(row, root)
        for row in sorted_rows
        if (root := parse_article_root(row["record_xml"]))
    ]


@cache
def records_in(data_dir):
    return readable(read_rows(data_dir, "publication_xml"))


def journals(records):
    return {
        **{record.issn: record.journal for record in reversed(records)},
        UNKNOWN_ISSN: ("unknown", "unknown"),
    }


def authors(records):
    authors_by_name = {}
    for record in records:
        for author in record.authors:
            authors_by_name.setdefault(
                author.name, (len(authors_by_name) + 1, *author.filled)
            )
    return authors_by_name


def authorships(records):
    """Return an (asid, aid, pmid, last name, forename) row for each distinct author-article pair."""
    authors_by_name = authors(records)
    rows_by_key = {}
    for record in records:
        for aid, last_name, forename, *_ in [
            authors_by_name[author.name] for author in record.authors
        ] or [(None, None, None)]:
            rows_by_key.setdefault(
                (aid, record.pmid),
                (len(rows_by_key) + 1, aid, record.pmid, last_name, forename),
            )
    return list(rows_by_key.values())


def forward_fill(records):
    state = dict.fromkeys(("volume", "issue", "year", "month", "day"))
    for record in records:
        if record.issns:
            state.update(
                {
                    field: getattr(record, field)
                    for field in state
                    if field != "year" or record.has_year
                }
            )
        yield SimpleNamespace(**{**vars(record), **state})


def names_by_pmid(records):
    names = defaultdict(set)
    for record in records:
        if record.pmid is not None:
            names[record.pmid].update(author.name for author in record.authors)
    return names


def periods(month):
    return [month, 13, 14 + (month - 1) // 3] if month else [0, 13]


def months(articles, records=None):
    """Return the article count and set of authors for each (issn, year, month)."""
    names = names_by_pmid(records or articles)
    pmids = defaultdict(list)
    for article in articles:
        if article.pmid is not None:
            pmids[article.issn, article.year, article.month or 0].append(article.pmid)
    return {
        month_key: (len(ids), set().union(*(names[pmid] for pmid in ids)))
        for month_key, ids in pmids.items()
    }


def facts(records):
    """Sum the monthly article and author counts by (issn, year, period)."""
    totals = defaultdict(lambda: (0, 0))
    for (issn, year, month), (article_count, names) in months(records).items():
        for period in periods(month):
            subtotal = totals[issn, year, period]
            totals[issn, year, period] = (
                subtotal[0] + article_count,
                subtotal[1] + len(names),
            )
    return dict(totals)


def coauthor_sets(records):
    return [names - {("None", "None")} for names in names_by_pmid(records).values()]


def shared_articles(records):
    return Counter(
        pair
        for coauthors in coauthor_sets(records)
        for pair in combinations(sorted(coauthors), 2)
    )
