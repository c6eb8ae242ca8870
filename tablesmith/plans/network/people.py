"""Author name disambiguation: resolve which author entries refer to the same person.

Entries match if they share a name (exact, abbreviated or fuzzy) and a piece of evidence: a co-author, an
affiliation or a journal. Match strength is estimated from the data: the frequencies of the name parts and of the
evidence give the expected number of other people who match by chance. A rare full name therefore needs no
evidence, while a common name needs rare evidence. Entries are linked through blocking keys rather than pairwise
comparison, and entries with conflicting given names, initials or suffixes are never merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode_outer,
    expr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from tablesmith.functions.text import normalize_name
from tablesmith.operators.components import label_components
from tablesmith.operators.joins import lookup, union_all
from tablesmith.operators.ordered import number_rows
from tablesmith.operators.partitions import deal
from tablesmith.plans.bibliography.tables import APPEARANCE_ORDER, NAME
from tablesmith.sources.scratch import materialize

COLUMNS = ("record_no", "issn_text", "author_entries")

# A match is accepted if at most this many other people are expected to share it by chance.
MAX_NAMESAKES = 0.02
# Minimum surname length for fuzzy matching. In shorter surnames, a one-letter difference is another name, not a typo.
MIN_TYPO_LENGTH = 5
# Skewed blocking keys are salted into buckets (lanes) of about this many evidence rows.
LANE_SIZE = 200_000

# Name parts that must match between two entries of the same person when both are non-null.
_NAME_ATTRIBUTES = ("given", "middle", "suffix")
_EVIDENCE_COLUMNS = ("clues", "as_coauthor", "others")
_HAS_CONFLICT = " OR ".join(
    f"(min({attr}) < max({attr})) IS TRUE" for attr in _NAME_ATTRIBUTES
)


def identify_people(
    parsed: DataFrame, max_namesakes: float = MAX_NAMESAKES
) -> DataFrame:
    """Return each named author entry with its ``person_id`` and canonical (most complete, most frequent) name.

    People are numbered from 1 in order of first appearance.
    """
    entries = materialize(
        _with_normalized_name(_entries(parsed)).withColumn(
            "entry", monotonically_increasing_id()
        )
    )
    forms = materialize(_estimate_namesakes(entries))
    blocks = materialize(_build_blocking_keys(forms))
    nodes = materialize(_assign_nodes(entries, forms, blocks, max_namesakes))
    labeled = materialize(
        label_components(
            nodes.drop(*_EVIDENCE_COLUMNS),
            "node",
            _build_match_edges(nodes, blocks, max_namesakes),
        )
    )

    # An abbreviated entry can link two different people, so split components with conflicts by name form.
    conflicts = (
        labeled.groupBy("component")
        .agg(expr(f"{_HAS_CONFLICT} AS conflict"))
        .filter("conflict")
    )
    person_key = expr("struct(component, IF(conflict, form_id, NULL) AS form_id)")
    return _with_canonical_identity(
        lookup(labeled, conflicts, ["component"]).select(
            *APPEARANCE_ORDER, *NAME, person_key.alias("person")
        )
    )


def _entries(parsed: DataFrame) -> DataFrame:
    """Explode records into author entries with their evidence columns.

    ``clues`` holds the entry's hashed affiliations and journal, ``as_coauthor`` the hashed surname that serves as
    evidence for its co-authors, and ``others`` the number of those co-authors.
    """
    exploded = parsed.selectExpr("*", "size(author_entries) - 1 AS others").selectExpr(
        "record_no",
        "issn_text",
        "others",
        "posexplode(author_entries) AS (place, author)",
    )
    affiliations_expr = (
        "transform(author.affiliations, place -> 'at ' || lower(trim(place)))"
    )
    return exploded.selectExpr(
        "record_no",
        "place + 1 AS position",
        "author.*",
        f"transform(array_distinct(array_compact({affiliations_expr} || array('in ' || issn_text))), c -> xxhash64(c)) AS clues",
        "nvl2(author.last_name, xxhash64('with ' || lower(trim(author.last_name))), NULL) AS as_coauthor",
        "others",
    )


def _with_normalized_name(entries: DataFrame) -> DataFrame:
    """Drop unnamed entries and add ``form``, a struct of the name parts normalized for case and accents."""
    source_columns = {
        "surname": "last_name",
        "fore": "fore_name",
        "initials": "initials",
        "suffix": "suffix",
    }
    spellings = entries.select(*source_columns.values()).distinct()
    normalized = spellings.withColumn("spelling", struct("*"))
    normalized = normalized.withColumns(
        {name: normalize_name(source) for name, source in source_columns.items()}
    )
    initials_expr = r"coalesce(nullif(replace(initials, ' '), ''), regexp_replace(fore, r'(\S)\S* ?', '$1'))"
    form_expr = rf"""struct(
        replace(surname, ' ') AS surname,
        left(fore || initials, 1) AS initial,
        nullif(regexp_extract(fore, r'^\S\S+', 0), '') AS given,
        nullif(substring({initials_expr}, 2), '') AS middle,
        nullif(suffix, '') AS suffix)"""
    forms = materialize(
        normalized.selectExpr(
            "spelling.*", f"{form_expr} AS form", "surname <> '' OR fore <> '' AS named"
        )
    )
    return lookup(entries, forms.filter("named"), spellings.columns, "inner").select(
        *APPEARANCE_ORDER, *NAME, *_EVIDENCE_COLUMNS, "form"
    )


def _estimate_namesakes(entries: DataFrame) -> DataFrame:
    """Estimate how many other people share each name form, both ``by_initial`` and ``by_name``.

    A form with N times the average number of entries is assumed to represent N people, and at least one.
    """
    forms = materialize(
        entries.groupBy("form").agg(
            F.min("entry").alias("form_id"), count("*").alias("entries")
        )
    )
    form_count, avg_entries = forms.agg(count("*"), avg("entries")).first()
    name_parts = with_counts = forms.selectExpr(
        "*", "form.*", f"greatest(1, entries / {avg_entries or 1}D) AS people"
    )
    for part in ("surname", "initial", "given"):
        with_counts = lookup(
            with_counts,
            name_parts.groupBy(part).agg(F.sum("people").alias(f"with_{part}")),
            [part],
            "inner",
        )
        # Exclude the form itself, and add a pseudocount of 0.5 for people who have not published.
        with_counts = with_counts.withColumn(
            f"with_{part}", expr(f"with_{part} - people + 0.5")
        )
    return with_counts.selectExpr(
        *forms.columns,
        f"with_surname * with_initial / {form_count or 1} AS by_initial",
        f"IF(given IS NULL, by_initial, with_surname * with_given / {form_count or 1}) AS by_name",
    )


def _build_blocking_keys(forms: DataFrame) -> DataFrame:
    """Build the blocking keys for each name form: exact, surname plus initial, and fuzzy.

    Each key takes the frequency of its most common form, so a typo in a common name is not mistaken for a rare name.
    """
    exact_keys = forms.selectExpr(
        "form_id", "form_id AS block", "TRUE AS whole_name", "by_name AS namesakes"
    )
    keys = forms.selectExpr(
        "form_id",
        "xxhash64(form.surname, form.initial) block",
        "FALSE whole_name",
        "by_initial",
    )
    block_stats = keys.groupBy("block").agg(
        F.max("by_initial").alias("namesakes"), count("*").alias("forms")
    )
    abbreviated_keys = lookup(keys, block_stats.filter("forms > 1"), ["block"], "inner")
    return union_all([exact_keys, abbreviated_keys, _build_fuzzy_keys(forms)]).select(
        *exact_keys.columns
    )


def _build_fuzzy_keys(forms: DataFrame) -> DataFrame:
    """Build keys from the given name and the surname with up to one letter deleted, keeping those that forms share.

    Forms are partitioned by given name and surname variant length first, so the many exploded keys need no shuffle.
    """
    eligible = forms.select("*", "form.*").filter(
        f"given IS NOT NULL AND len(surname) >= {MIN_TYPO_LENGTH}"
    )
    with_lengths = eligible.withColumn(
        "kept", expr("explode(array(len(surname), len(surname) - 1))")
    )
    partitioned = deal(
        with_lengths,
        eligible.agg(F.sum(length("surname"))).first()[0] or 0,
        "given",
        "kept",
    )
    deletions_expr = "array_distinct(transform(sequence(1, kept + 1), cut -> overlay(surname, '', cut, 1)))"
    keys = partitioned.withColumn(
        "spelling",
        expr(f"explode(IF(kept = len(surname), array(surname), {deletions_expr}))"),
    )
    keys = keys.withColumns(
        {"block": expr("xxhash64('near', spelling, given)"), "whole_name": lit(True)}
    )
    block_window = Window.partitionBy("block", "given", "kept")
    with_stats = keys.withColumns(
        {
            "namesakes": F.max("by_name").over(block_window),
            "forms": count("*").over(block_window),
        }
    )
    return with_stats.filter("forms > 1")


def _assign_nodes(
    entries: DataFrame, forms: DataFrame, blocks: DataFrame, max_namesakes: float
) -> DataFrame:
    """Assign each entry a graph ``node``. Entries of a rare name form share one node; all others get their own."""
    form_namesakes = (
        blocks.filter("whole_name")
        .groupBy("form_id")
        .agg(F.max("namesakes").alias("namesakes"))
    )
    return lookup(
        entries, forms.join(form_namesakes, "form_id"), ["form"], "inner"
    ).selectExpr(
        *APPEARANCE_ORDER,
        *NAME,
        *_EVIDENCE_COLUMNS,
        "form_id",
        f"IF(namesakes <= {max_namesakes}, form_id, entry) AS node",
        *(
            f"IF(form.{attr} IS NULL, NULL, xxhash64(form.{attr})) AS {attr}"
            for attr in _NAME_ATTRIBUTES
        ),
    )


def _build_match_edges(
    nodes: DataFrame, blocks: DataFrame, max_namesakes: float
) -> DataFrame:
    """Build edges between nodes whose combination of blocking key and evidence is too rare to be shared by chance.

    An entry's co-authors are shuffled to its blocks as one array and exploded only in the task that compares them.
    """
    ambiguous_blocks = materialize(_find_ambiguous_blocks(blocks, nodes))
    keys_by_form = ambiguous_blocks.groupBy("form_id").agg(
        collect_list(struct("block", "namesakes", "lanes")).alias("keys")
    )
    candidates = nodes.select(
        *APPEARANCE_ORDER, "node", "form_id", *_NAME_ATTRIBUTES
    ).join(keys_by_form, "form_id")
    keyed = candidates.join(_collect_record_evidence(nodes), "record_no").selectExpr(
        "*", "inline(keys)"
    )
    rare_evidence_expr = f"""filter(weighed, c -> namesakes * c.count <= {max_namesakes * nodes.count()}D
        AND c.own = (c.position = position) AND pmod(c.clue, lanes) = lane).clue"""
    salted = keyed.withColumn("lane", expr("explode(sequence(0L, lanes - 1))"))
    evidence_arrays = salted.selectExpr(
        "block", "lane", "node", *_NAME_ATTRIBUTES, f"{rare_evidence_expr} AS clues"
    )
    partitioned = deal(
        evidence_arrays,
        ambiguous_blocks.agg(F.sum("clues")).first()[0] or 0,
        "block",
        "lane",
    )
    evidence = partitioned.withColumn("clue", explode_outer("clues")).dropna(
        subset="clue"
    )
    match_window = Window.partitionBy("clue", "block", "lane")
    conflict_flags = (
        (F.min(attr).over(match_window) < F.max(attr).over(match_window)).alias(attr)
        for attr in _NAME_ATTRIBUTES
    )
    edges = evidence.select(
        F.min("node").over(match_window).alias("centre"), "node", *conflict_flags
    )
    return edges.filter(
        f"centre < node AND ({' OR '.join(_NAME_ATTRIBUTES)}) IS NOT TRUE"
    ).select("centre", "node")


def _find_ambiguous_blocks(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return blocks with multiple nodes and their salt bucket count (``lanes``). Other blocks need no matching."""
    form_stats = nodes.groupBy("form_id").agg(
        F.min("node").alias("low"),
        F.max("node").alias("high"),
        expr("sum(others + size(clues)) AS clues"),
    )
    with_stats = blocks.join(form_stats, "form_id")
    block_stats = with_stats.groupBy("block").agg(
        expr("min(low) < max(high) AS several"),
        expr(f"zeroifnull(sum(clues)) div {LANE_SIZE} + 1 AS lanes"),
    )
    return lookup(
        with_stats.select("form_id", "block", "namesakes", "clues"),
        block_stats.filter("several"),
        ["block"],
        "inner",
    )


def _collect_record_evidence(nodes: DataFrame) -> DataFrame:
    """Collect each record's recurring evidence, with its frequency ``count``, into the ``weighed`` array.

    If ``own`` is true, the evidence belongs to the entry at ``position``. Otherwise it is that entry's name, which is
    co-author evidence for all other entries of the record.
    """
    evidence = nodes.selectExpr(
        *APPEARANCE_ORDER, "TRUE AS own", "explode(clues) AS clue"
    )
    own_evidence = lookup(
        evidence,
        evidence.groupBy("clue").count().filter("count > 1"),
        ["clue"],
        "inner",
    )
    coauthors = nodes.selectExpr(
        *APPEARANCE_ORDER, "FALSE AS own", "as_coauthor AS clue", "others"
    ).dropna()
    coauthor_counts = coauthors.groupBy("clue").agg(
        F.sum("others").alias("count"), expr("min(record_no) < max(record_no) recurs")
    )
    coauthor_evidence = lookup(
        coauthors, coauthor_counts.filter("recurs"), ["clue"], "inner"
    ).select(*own_evidence.columns)
    evidence_array = collect_list(struct("position", "own", "clue", "count")).alias(
        "weighed"
    )
    return (
        own_evidence.union(coauthor_evidence).groupBy("record_no").agg(evidence_array)
    )


def _with_canonical_identity(entries: DataFrame) -> DataFrame:
    spellings = entries.groupBy("person", *NAME).agg(
        count("*").alias("uses"), F.min(struct(*APPEARANCE_ORDER)).alias("first")
    )
    ranking_expr = (
        "struct(length(trim(fore_name)) > 2, uses, -first.record_no, -first.position)"
    )
    people = spellings.groupBy("person").agg(
        F.min("first").alias("first"),
        max_by(struct(*NAME), expr(ranking_expr)).alias("usual"),
    )
    return lookup(
        entries, number_rows(people, ["first"], "person_id"), ["person"], "inner"
    ).selectExpr(
        *APPEARANCE_ORDER,
        *NAME,
        "person_id",
        *(f"usual.{part} AS person_{part}" for part in NAME),
    )
