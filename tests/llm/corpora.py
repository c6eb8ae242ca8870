"""Small synthetic test corpora with injected duplicates and edge-case rows."""

import base64
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablesmith.sources.inputs import create_literal_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sa",
    "vé",
    "or",
    "ni",
    "da",
    "ße",
    "pu",
    "ol",
    "fi",
)
# Column names that the operators also use for the columns they create.
CONFLICTING_COLUMNS = (
    "id",
    "score",
    "kept",
    "shard",
    "block",
    "count",
    "start",
    "seed",
    "n_tokens",
    "epoch",
    "domain",
    "component_id",
    "threshold",
    "perplexity",
    "toxic",
    "quality",
    "edits",
    "item_id",
    "matches",
    "digest",
    "_first",
    "c0",
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate words of one to three syllables, sampling the syllables from a Zipf distribution."""
    weights = [1 / rank for rank in range(1, len(SYLLABLES) + 1)]
    return [
        "".join(rng.choices(SYLLABLES, weights, k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def abusive(rng: random.Random, count: int) -> str:
    """Generate text in which every 25th word is a nonsense placeholder for a toxic term."""
    tokens = words(rng, count)
    tokens[::25] = rng.choices(
        ("grubwix", "zhonk", "blugchy", "wyxgob"), k=len(tokens[::25])
    )
    return " ".join(tokens)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def tangled_documents(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Generate ``(doc_id, text)`` rows with overlapping content.

    Includes exact duplicates, near duplicates, edit chains, shared passages, and periodic, edge-case and very long
    texts.
    """
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 160)) for _ in range(40)]
    base_text, passage, chain, long_text = (
        prose(rng, 120),
        prose(rng, 70),
        prose(rng, 150),
        prose(rng, 60_000),
    )
    texts += [base_text] * 20 + [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(60)
    ]
    texts += [
        f"{prose(rng, rng.randint(0, 9))} {passage} {prose(rng, rng.randint(0, 30))}"
        for _ in range(260)
    ]
    texts += [chain := apply_random_edits(rng, chain, 2) for _ in range(25)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:20]]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        base_text.upper(),
        base_text.replace(" ", " \t\n"),
        f"{texts[0]} " * 3,
    ]
    texts += [" ".join(passage.split()[:count]) for count in (49, 50, 51)]
    texts += [
        "ab " * 200,
        "ab " * 60 + "end",
        "ab cd ef " * 40,
        "x" * 700,
        "x" * 99,
        "x" * 100,
        "语言 模型 " * 60,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        " \n\t",
        "one",
        "One",
        "two words",
        "two  words",
        "a\0b " * 70,
        "é " * 90,
    ]
    ids = rng.sample(range(-50, 10_000), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts))
    rng.shuffle(rows)
    return [
        *rows,
        rows[0],
        (rows[1][0], base_text),
        (rows[2][0], None),
        (None, passage),
        (None, None),
    ]


def max_text_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically largest text for each non-null id, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``lang`` and ``source``, plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_literal_df(
            spark, padded_rows, "doc_id bigint, text string, lang string, source string"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_vocabulary(path: Path) -> Path:
    """Write a byte-level BPE vocabulary of the syllables, with and without a leading space, and some whitespace."""
    space_prefixed = (f" {syllable}" for syllable in SYLLABLES)
    pieces = [
        piece.encode()
        for piece in (*SYLLABLES, *space_prefixed, "   ", " \n", "\n ", " \xa0", "'s")
    ]
    merged = sorted(
        {piece[:end] for piece in pieces for end in range(2, len(piece) + 1)},
        key=lambda t: (len(t), t),
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged]
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    return path
