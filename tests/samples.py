"""Small synthetic test tables with a high rate of key collisions and edge-case values.

All names, emails and intentionally malformed XML are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

START = datetime(2024, 1, 1)
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 999999)
LARGE_INT = 2**40
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    "Ada ",
    "Zoë",
    "Zoe\u0308",
    "Ａ",
    "\U0001f600",
    "None",
    "null",
]


def author_xml(
    last_name: str | None, fore_name: str | None, extra_xml: str = ""
) -> str:
    parts = {"LastName": last_name, "ForeName": fore_name}
    names = "".join(
        f"<{tag}>{name}</{tag}>" for tag, name in parts.items() if name is not None
    )
    return f'<Author ValidYN="Y">{names}{extra_xml}</Author>'


def article_xml(
    pmid: object,
    issn: str | None = "1111-1111",
    date: str = "<Year>1975</Year><Month>Jan</Month>",
    authors: str = "",
    title: str = "A title",
    journal: str = "Alpha",
    issue: str = "",
) -> str:
    issn_xml = "" if issn is None else f'<ISSN IssnType="Print">{issn}</ISSN>'
    return (
        f'<Article PMID="{pmid}"><PubDetails><Journal>{issn_xml}'
        f'<JournalIssue CitedMedium="Print">{issue}<PubDate>{date}</PubDate></JournalIssue>'
        f"<Title>{journal}</Title><ISOAbbreviation>{journal[:3]}</ISOAbbreviation></Journal>"
        f'<ArticleTitle>{title}</ArticleTitle><AuthorList CompleteYN="Y">{authors}</AuthorList></PubDetails></Article>'
    )


def to_publication_rows(
    records: list[str | None], first_record_no: int = 1
) -> list[tuple]:
    return [
        (record_no, "one.xml", START, record)
        for record_no, record in enumerate(records, first_record_no)
    ]


def generate_publication_rows(rng: Random, count: int) -> list[tuple]:
    years = [
        "",
        "<Year/>",
        "<Year> 1975</Year>",
        "<Year>19755</Year>",
        "<Year>١٩</Year>",
        "<Year>1975\n</Year>",
    ]
    years += [
        f"<Year>{year}</Year>" for year in (1974, 1975, 1976, 1977, 1978, 1981)
    ] * 3
    months = [
        "",
        "",
        *(
            f"<Month>{name}</Month>"
            for name in ("Jan", "Mar", "Apr", "Sep", "Dec", "jan", "03", "")
        ),
    ]
    days = [
        "",
        "<Day>07</Day>",
        "<Day>99</Day>",
        "<Day>-1</Day>",
        "<Season>Fall</Season>",
    ]
    free_text_dates = ("1976 Jul-Aug", "1978", "1977-1978", "", "Fall")
    medline_dates = [""] * 12 + [
        f"<MedlineDate>{text}</MedlineDate>" for text in free_text_dates
    ]
    titles = [
        "Plain",
        " a <i>b<b>c</b></i> d ",
        "",
        "&lt;i&gt; &amp; &#233;",
        "<![CDATA[</Article> & <Article>]]>",
    ]
    titles += [
        "a<!-- </Article> -->b",
        "x<Article>inner</Article>y<Article/>",
        "a\r\nb<?note </Article>?>",
    ]
    extras = [
        "",
        "",
        "<Initials>A</Initials>",
        "<Initials/><Suffix>Jr</Suffix>",
        "<LastName>Second</LastName>",
    ]
    extras += ["<CollectiveName>Group</CollectiveName>", "<AffiliationInfo/>"]
    extras += [
        "<AffiliationInfo><Affiliation>U</Affiliation><Affiliation>V</Affiliation></AffiliationInfo>"
        * 2
    ]
    last_names = [
        None,
        *EDGE_CASE_STRINGS[1:],
        *(f"Name{n}" for n in range(count // 4)),
    ]
    mutations = [
        lambda xml: None,
        lambda xml: "",
        lambda xml: xml[:-9],
        lambda xml: xml.replace("<Title>", "<Title>R & D"),
        lambda xml: f"<Other>{xml}</Other>",
        lambda xml: '<Article PMID="3"/>',
        lambda xml: xml[:-1] + " >",
        lambda xml: xml.replace(" PMID=", " note='a>b' pmid=", 1),
        lambda xml: xml.replace("AuthorList", "Authors"),
        lambda xml: xml.replace("<Title>", "<Title>First</Title><Title>"),
        lambda xml: xml.replace(
            "</Journal>", '<ISSN IssnType="Web">9999-9999</ISSN></Journal>'
        ),
        lambda xml: xml.replace("<Journal>", "<Journal/><Journal>"),
        lambda xml: xml.replace(
            "</PubDetails>",
            f"<AuthorList>{author_xml('Late', 'List')}</AuthorList></PubDetails>",
        ),
        lambda xml: xml.replace("<Journal>", "\n  stray <Journal>\n    "),
    ]
    rows = []
    for i in range(count):
        authors = "".join(
            author_xml(
                rng.choice(last_names[: rng.choice([4, 14, count])]),
                rng.choice([None, "A"]),
                extra,
            )
            for extra in rng.choices(extras, k=rng.choice([0, 1, 1, 1, 2, 2, 5]))
        )
        xml = article_xml(
            rng.choice(
                [
                    7,
                    7,
                    7,
                    "x1",
                    "9" * 19,
                    f"00{rng.randrange(20)}",
                    *[LARGE_INT + i] * 4,
                ]
            ),
            rng.choice(
                [
                    None,
                    "0000-0000",
                    "",
                    "1111-1111",
                    "1111-1111 ",
                    "2222-2222",
                    "3333-333X",
                    "3333-333x",
                ]
            ),
            "".join(
                rng.choice(parts) for parts in (years, months, days, medline_dates)
            ),
            authors,
            rng.choice(titles),
            f"Journal {i}",
            rng.choice(
                [
                    "",
                    "<Volume>1</Volume>",
                    "<Volume>2</Volume><Volume>3</Volume><Issue>3 Pt 1</Issue>",
                ]
            ),
        )
        if rng.random() < 0.2:
            xml = rng.choice(mutations)(xml)
        elif rows and rng.random() < 0.1:
            xml = rng.choice(rows)[3]
        file_index = i * 6 // count
        received_at = START + timedelta(days=[0, 300, 90, 274, 273, 300][file_index])
        rows.append((i**3 - 50, f"part {file_index}%+.xml", received_at, xml))
    return rows


def generate_course_rows(
    rng: Random, count: int, mixed_statements: bool = True
) -> list[tuple]:
    emails = [
        None,
        "",
        "a@b.test",
        "a b@@cd.test",
        "a.b@test",
        "a\n@\U0001f600b.cd",
        "a@\U0001f600.cd",
    ]
    rows = []
    for i in range(count):

        def maybe_edge_case(default: object, *edge_cases: object) -> object:
            return rng.choice(edge_cases) if rng.random() < 0.05 else default

        num_keys = 4 + i // 12
        action = rng.choices(["insert", "delete", "update", "INSERT"], [40, 4, 1, 1])[0]
        statement_index = i // 2 + (
            rng.choice([0, 0, 0, 0, -3, 5]) if mixed_statements else 0
        )
        issued_at = START + timedelta(
            days=i * 365 / count - rng.choice([0, 0, 0, 40]), microseconds=i
        )
        rows.append(
            (
                i * i - 100,
                LARGE_INT - statement_index,
                maybe_edge_case(issued_at, DST_GAP_TIMESTAMP, datetime(2024, 7, 1)),
                action,
                rng.choices(["author", "module", "link", "other"], [12, 5, 30, 1])[0],
                maybe_edge_case(LARGE_INT + rng.randrange(num_keys), None, -1, 0),
                maybe_edge_case(f"Author {i}", None, ""),
                maybe_edge_case("name@example.test", *emails),
                maybe_edge_case(
                    rng.choice(["PT", "FT", "Contract"]), None, "pt", "FT "
                ),
                maybe_edge_case(
                    rng.choice(["0007", f"{rng.randrange(num_keys // 3)}"]),
                    None,
                    "",
                    "7",
                ),
                maybe_edge_case(f"Title {i}", None, ""),
                maybe_edge_case(i % 3, None),
            )
        )
    return rows + rng.sample(rows, count // 10)


def generate_price_tables(rng: Random, count: int) -> dict[str, list[tuple]]:
    prices = [
        None,
        *map(
            Decimal,
            [
                "0.00",
                "0.99",
                "0.99",
                "0.99",
                "1.99",
                "2.50",
                "2.50",
                "-0.50",
                "99999999.99",
            ],
        ),
    ]
    track_ids = [0, *range(LARGE_INT, LARGE_INT + 60)]
    tracks = [
        (
            track_id,
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([None, *range(14)]),
            rng.choice([None, *range(8)]),
            rng.choice([None, 0, 18_000, 7_199_999, 54_000]),
            Decimal("0.99") if track_id == 0 else rng.choice(prices),
        )
        for track_id in track_ids
    ]
    items = [
        (
            line_id,
            rng.choice([None, 1, 1, 1, *range(70)]),
            rng.choice([None, -5, *[0] * 25, *track_ids[:50]]),
            rng.choice(prices),
            rng.choice([None, -1, 0, 1, 1, 1, 2, 3, 5, 900]),
        )
        for line_id in range(count // 2)
    ]
    amounts = [
        None,
        *map(
            Decimal,
            [
                "0.00",
                "1.00",
                "0.25",
                "0.50",
                "-0.99",
                "-0.25",
                "-0.50",
                "-1.99",
                "-4.00",
            ],
        ),
    ]
    requests = []
    for i in range(count):
        line_id, _, track_id, *_ = rng.choice(items)
        if rng.random() < 0.2:
            track_id = rng.choice([None, -5, *track_ids])
        if rng.random() < 0.04:
            line_id = rng.choice([None, -5])
        requested_at = START + timedelta(days=i * 200 / count - rng.choice([0, 0, 40]))
        requested_at = DST_GAP_TIMESTAMP if i % 50 == 0 else requested_at
        requests.append(
            (i * i - 9, requested_at, track_id, line_id, rng.choice(amounts))
        )
    return {
        "tracks": tracks,
        "invoice_items": items,
        "price_requests": requests + rng.sample(requests, count // 10),
    }


def generate_file_rows(rng: Random, count: int) -> list[tuple]:
    stems = ["Hut", "Hut", "Hut.jpg", "Hut.jpg", "old map"]
    stems += ["", ".rc", "_in", "a:b [1]{2}*?", "50%25", "Hut#lake", "x\ty\n"]
    tags = ["#lake #dusk"] * 8
    tags += [
        "#lake",
        "###lake",
        "#lakeside",
        "#Lake",
        "#007",
        "#7",
        "#k++",
        "#a=b",
        "#50%",
        "#null",
    ]
    tags += [
        "#_inbox",
        "#",
        "",
        "bare",
        "a#b",
        "#Zoë",
        "#Zoe\u0308",
        "#..",
        "#a/b",
        "#\U0001f600",
        "#a*b\\",
    ]
    tags += ["#__HIVE_DEFAULT_PARTITION__", "#x._COPYING_ #y", "#" + "é" * 200]
    rows = {}
    for i in range(count):
        tokens = [rng.choice(stems), *rng.choices(tags, k=rng.choice([0, 1, 1, 2, 3]))]
        file_name = " ".join(tokens) + rng.choice(
            ["", "", ".jpg", ".jpg", ".tar.gz", " ", "  "]
        )
        folder = rng.choice(["b", "a", "_c #1 %41", ".d"])
        content = rng.choice([b"", b"same", b"same", b"\x00\xff", str(i).encode()])
        rows[folder, file_name] = (
            LARGE_INT - i,
            folder,
            file_name,
            START + timedelta(hours=rng.randrange(40)),
            content,
        )
    return list(rows.values())


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, in random order."""
    rng = Random(seed)
    countries = [None, "Brazil", "Brazil", "Brazil", "Canada", "brazil", "Canada "]
    titles = [
        *EDGE_CASE_STRINGS,
        "SYMPHONY",
        "Presymphony 9",
        "symphonies",
        "ſymphony",
        "sym phony",
    ]
    timestamps = [
        None,
        datetime(2021, 12, 31, 23, 59),
        datetime(2022, 1, 1),
        datetime(2023, 12, 31, 23),
        START,
        DST_GAP_TIMESTAMP,
    ]
    timestamps += [
        datetime(2024, 12, 31, 23),
        datetime(2025, 1, 1),
        datetime(2025, 3, 1),
    ]
    tables = {
        **generate_price_tables(rng, 500),
        "publication_xml": generate_publication_rows(rng, 500),
        "course_changes": generate_course_rows(rng, 900),
        "tagged_files": generate_file_rows(rng, 250),
        "genres": [
            (genre_id, [None, "Rock", "Rock", "unknown"][genre_id % 4])
            for genre_id in range(7)
        ],
        "albums": [
            (
                n,
                rng.choice(titles),
                rng.choice([None, *range(9)]),
                rng.choice(EDGE_CASE_STRINGS[:5]),
            )
            for n in range(13)
        ],
        "playlist_tracks": [(0, "Empty", None), (1, "Lost", -5)]
        + [
            (n, rng.choice(EDGE_CASE_STRINGS), LARGE_INT + offset)
            for n in range(2, 9)
            for offset in range(min(n, 6) * 5)
        ],
        "store_customers": [
            (
                n,
                *rng.choices(EDGE_CASE_STRINGS[:3], k=2),
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(countries),
            )
            for n in range(40)
        ],
        "employees": [(n, "Name", rng.choice(timestamps)) for n in range(12)],
        "invoices": [
            (
                n,
                rng.choice([-5, 3, 3, *range(30)]),
                rng.choice(timestamps),
                rng.choice([None, Decimal(n * 37 % 11 - 2) / 4, Decimal("12.35")]),
            )
            for n in [*range(65), *range(100, 160)]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
