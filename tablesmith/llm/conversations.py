"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Turns are sorted, classified and decoded as compact metadata, in range partitions and chunks, so no repair step needs
a whole conversation in one task. The texts are shuffled once, to join them to the edits that retain them.
"""

import string
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    ifnull,
    left,
    length,
    lit,
    make_valid_utf8,
    right,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tablesmith.llm.turn_grammar import UNUSABLE, EditCosts
from tablesmith.llm.viterbi import decode_chunks
from tablesmith.operators.joins import lookup
from tablesmith.operators.ordered import (
    RunningAggregate,
    number_rows,
    running_aggregates,
)
from tablesmith.sources.scratch import keeps_only_result, materialize

CHUNK_TURNS = 256
FAULTS = ("blank", "duplicate", "truncated")

# Ties on turn and role are broken by a text prefix of this length and then by digest, which keeps the sort keys small.
_TIEBREAK_CHARS = 32
_FAULT_EXPR = """CASE WHEN closing = '' THEN 'blank' WHEN place > original THEN 'duplicate'
    WHEN closing NOT IN ('.', '!', '?') THEN 'truncated' END"""
_FINGERPRINT_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
)
_FINGERPRINTS_PER_BATCH = 2_000


@keeps_only_result
def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = CHUNK_TURNS
) -> DataFrame:
    """Return the minimum-cost edits that repair each conversation in ``(conv_id, turn, role, text)``, one row per edit.

    ``step`` orders a conversation's edits. ``edit`` is ``K``eep, ``R``erole, ``D``elete or ``I``nsert, with its
    ``cost`` and the resulting ``role`` and ``text``, which are null for deletes. Cost ties are broken by choosing the
    lexicographically smallest edit sequence. Edits other than inserts also describe their input row: its ``turn`` and
    ``old_role``, its first ``fault``, the ``gap`` in turn numbers before it, and whether the role transition from the
    previous row is ``illegal``.

    A row is ``blank`` if it contains only ASCII whitespace and a ``duplicate`` if its role and text appeared earlier.
    Both are deleted, which also removes repeated rows. A row is ``truncated`` unless it ends in ``.``, ``!`` or ``?``.
    Roles are identified by their first letter. Null roles and texts are treated as empty, null turns sort first, and
    rows with a null ``conv_id`` form one conversation. Rows with the same turn are sorted by role, text prefix and
    digest. Empty input returns no rows, other columns are ignored, and texts may have any length. ``chunk_turns``
    affects performance only.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in ("role", "text")
    )
    turns = turns.select(
        col("conv_id").cast("bigint"), col("turn").cast("bigint"), role, text
    )
    dedup_key = concat_ws(
        ":",
        ifnull(col("conv_id").cast("string"), lit("")),
        length("role"),
        "role",
        "text",
    )
    turns = turns.toDF("conv_id", "turn", "role", "text").withColumn(
        "digest", unhex(sha2(dedup_key, 256))
    )

    edits = _plan_edits(turns, costs, chunk_turns)
    keeps_text = col("edit").isin("K", "R")
    retained_turns = edits.where(keeps_text).join(
        turns.select("digest", "text").dropDuplicates(["digest"]), "digest"
    )
    inserts_and_deletes = edits.where(~keeps_text).withColumn(
        "text", when(col("edit") == "I", "")
    )
    return retained_turns.unionByName(inserts_and_deletes).drop("digest")


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``(conv_id, turn, role, text)``, with turns renumbered from 0."""
    remaining = edits.where("edit <> 'D'").select("conv_id", "step", "role", "text")
    numbered = running_aggregates(
        remaining, ["conv_id"], ["step"], turn=RunningAggregate("sum", "1")
    )
    return numbered.select("conv_id", "turn", "role", "text")


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize each conversation's ``gaps``, row counts per fault, ``illegal`` role transitions and repair ``cost``.

    ``audit`` concatenates the edit codes, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    Hashing is sequential, so a single task streams each conversation's lines, keeping one byte per edit in memory.
    """
    counts = edits.groupBy("conv_id").agg(
        zeroifnull(F.sum("gap")).try_cast("bigint").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    sorted_edits = edits.repartition(xxhash64("conv_id")).sortWithinPartitions(
        "conv_id", "step"
    )
    lines = sorted_edits.selectExpr(
        "conv_id", "edit", "binary(role || ':' || text) AS line"
    )
    return lookup(
        counts,
        lines.mapInArrow(_compute_fingerprints, from_arrow_schema(_FINGERPRINT_SCHEMA)),
        ["conv_id"],
        "inner",
    )


@keeps_only_result
def _plan_edits(turns: DataFrame, costs: EditCosts, chunk_turns: int) -> DataFrame:
    """Compute the edits, carrying each input row's ``digest`` instead of its text."""
    role_code = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol = f"IF(fault IS NULL, {role_code}, IF(fault = 'truncated', upper({role_code}), '{UNUSABLE}')) AS symbol"
    metadata = struct(
        "position", expr(symbol), "turn", "role", "fault", "gap", "illegal", "digest"
    )
    chunks = _classify_turns(turns).groupBy(
        "conv_id", expr(f"position div {int(chunk_turns)}").alias("chunk")
    )
    chunks = chunks.agg(
        sort_array(collect_list(metadata)).alias("turns"),
        bool_or("is_last").alias("is_last"),
    )
    decoded = decode_chunks(
        materialize(chunks.withColumn("symbols", array_join("turns.symbol", ""))), costs
    )

    # A chunk has at most two inserts before each turn, and two at its end.
    edits = decoded.selectExpr(
        "*", "posexplode_outer(edits) AS (number, own)"
    ).selectExpr(
        "conv_id",
        f"chunk * {3 * chunk_turns + 2} + number AS step",
        "own",
        "turns[own.offset] AS old",
    )
    return edits.selectExpr(
        *(
            "conv_id",
            "step",
            "own.edit",
            "own.cost",
            "old.turn",
            "old.role AS old_role",
            "old.fault",
            "old.gap",
        ),
        *(
            "old.illegal",
            "IF(own.edit = 'K', old.role, own.role) AS role",
            "old.digest",
        ),
    )


def _classify_turns(turns: DataFrame) -> DataFrame:
    """Return each row's ``position`` in its conversation, fault, turn gap and role transition check, without text."""
    metadata = turns.select(
        *(
            "conv_id",
            "turn",
            "role",
            left("text", lit(_TIEBREAK_CHARS)).alias("opening"),
            "digest",
        ),
        # Salt the sort key so that a large group of identical rows can be split across range partitions.
        spark_partition_id().alias("task"),
        right(rtrim("text", lit(string.whitespace)), lit(1)).alias("closing"),
    )
    numbered = number_rows(materialize(metadata), metadata.columns[:-1], "place")
    conv_bounds = numbered.groupBy("conv_id").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    digest_stats = numbered.groupBy("digest").agg(
        F.min("place").alias("original"), count("*").alias("copies")
    )
    previous = numbered.selectExpr(
        "conv_id", "place + 1 AS place", "turn AS turn_before", "role AS role_before"
    )
    joined = lookup(numbered, digest_stats.where("copies > 1"), ["digest"])
    joined = lookup(
        lookup(joined, previous, ["conv_id", "place"]),
        conv_bounds,
        ["conv_id"],
        "inner",
    )
    return joined.selectExpr(
        *(
            "conv_id",
            "turn",
            "role",
            "digest",
            "place - first AS position",
            "place = last AS is_last",
        ),
        f"{_FAULT_EXPR} AS fault",
        "greatest(CAST(turn AS decimal(20)) - turn_before - 1, 0) AS gap",
        "place > first AND left(role_before, 1) || left(role, 1) NOT IN ('su', 'ua', 'au') AS illegal",
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_fingerprint(conv_id: int | None, edits: Iterator[tuple]) -> tuple:
        audit = bytearray()
        digest = sha256()
        separator = b""
        for _, edit_code, line in edits:
            audit.append(ord(edit_code))
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        return conv_id, audit.decode(), digest.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for fingerprints in batched(
        (compute_fingerprint(*group) for group in groupby(rows, itemgetter(0))),
        _FINGERPRINTS_PER_BATCH,
    ):
        yield pa.RecordBatch.from_struct_array(
            pa.array(fingerprints, pa.struct(_FINGERPRINT_SCHEMA))
        )
