"""Read large UTF-8 XML documents as one row per record, in document order.

Spark's XML source reads each document in a single task. This reader loads documents as text delimited by the record
start tag, so every file split is a task. Each task resolves everything between its first and last plain record, and
only the remaining boundary fragments are shuffled and merged. Records are numbered from counts, without sorting their
text.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nullif
from pyspark.sql.pandas.types import from_arrow_schema

from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.sources.scratch import materialize
from tablesmith.sources.xml_boundaries import (
    CLOSES_COMMENT,
    OPENS_COMMENT,
    RECORD,
    Content,
    RecordFinder,
)

# A part is a run of consecutive records in a split, or in the boundary region (``seam``) after it.
# Its last row holds the terminating marker and the record count.
_PART_KEY = ["path", "split", "seam", "part"]
_ROW_SCHEMA = pa.schema(
    {
        **{
            "path": pa.string(),
            "split": pa.int64(),
            "seam": pa.bool_(),
            "part": pa.int64(),
        },
        **{
            "ordinal": pa.int64(),
            "kind": pa.string(),
            "text": pa.binary(),
            "open_comment": pa.int32(),
        },
    }
)
_END, _HEAD, _TAIL = "end", "head", "tail"
_ROWS_PER_BATCH = 1_000


def read_xml_records(
    spark: SparkSession, input_dirs: str | list[str], tag: str
) -> DataFrame:
    """Return one row per ``tag`` element under the roots of the documents in ``input_dirs``, as ``record_xml``.

    A record includes all bytes up to the next record or the root end tag, except trailing whitespace. Stray text
    therefore makes the preceding record unparseable instead of being dropped, and a malformed record affects no others.
    Only records inside a well-formed comment are skipped. ``position`` is 1-based within a document and ``record_no``
    across all documents, ordered by ``path``. ``source_file`` is the file name and ``received_at`` its modification
    time in UTC.
    """
    raw_df = spark.read.text(input_dirs, lineSep=f"<{tag}", recursiveFileLookup=True)
    chunks = raw_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value) AS piece"
    )
    split_rows = materialize(
        chunks.mapInArrow(partial(_read_splits, tag), from_arrow_schema(_ROW_SCHEMA))
    )
    boundary_rows = (
        split_rows.where(col("kind").isin(_HEAD, _TAIL))
        .repartition("path")
        .sortWithinPartitions(*_PART_KEY, "ordinal")
    )
    all_rows = split_rows.union(
        materialize(
            boundary_rows.mapInArrow(
                partial(_read_split_boundaries, tag), from_arrow_schema(_ROW_SCHEMA)
            )
        )
    )

    parts = _filter_uncommented_parts(
        all_rows.where(~col("kind").isin(RECORD, _HEAD, _TAIL))
    )
    parts = running_aggregates(
        parts, [], _PART_KEY, before=RunningAggregate("sum", "ordinal")
    ).drop("ordinal")
    parts = parts.withColumn(
        "before_file", F.min("before").over(Window.partitionBy("path"))
    )
    file_metadata = spark.read.load(
        input_dirs, format="binaryFile", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
        "timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS received_at",
    )
    records = all_rows.where(col("kind") == RECORD).join(
        materialize(parts.join(file_metadata, "path")), _PART_KEY
    )
    return records.selectExpr(
        "before + ordinal AS record_no",
        "source_file",
        "received_at",
        "string(IF(comment_closes, substring(text, 1, length(text) - open_comment), text)) AS record_xml",
        "path",
        "before - before_file + ordinal AS position",
    )


def _filter_uncommented_parts(part_ends: DataFrame) -> DataFrame:
    """Return the non-empty parts that are not commented out. An unclosed comment excludes nothing."""
    marker = nullif("kind", lit(_END))
    document_window = Window.partitionBy("path")
    prev_marker, next_marker = (
        F.last(marker, True).over(
            document_window.orderBy(*sort_cols).rowsBetween(
                Window.unboundedPreceding, -1
            )
        )
        for sort_cols in (_PART_KEY, map(desc, _PART_KEY))
    )
    flags = {
        "hidden": prev_marker.eqNullSafe(OPENS_COMMENT)
        & coalesce(marker, next_marker).eqNullSafe(CLOSES_COMMENT),
        "comment_closes": marker.eqNullSafe(OPENS_COMMENT)
        & next_marker.eqNullSafe(CLOSES_COMMENT),
    }
    return (
        part_ends.withColumns(flags)
        .where("NOT hidden AND ordinal > 0")
        .select(*_PART_KEY, "ordinal", "comment_closes")
    )


def _read_splits(
    tag: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    finder = RecordFinder(tag)
    delimiter = f"<{tag}".encode()
    for (path, split), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
        chunks = (
            delimiter + chunk if split or index else chunk
            for index, (*_, chunk) in enumerate(rows)
        )
        boundary_fragments = []
        interior_fragments = _iter_interior_fragments(
            finder, finder.fragments(chunks), boundary_fragments
        )
        yield from _to_record_batches(
            (path, split, False),
            _enumerate_contents(finder.contents(interior_fragments)),
        )
        yield from _to_record_batches(
            (path, split, False),
            ((0, n, *Content(*entry)) for n, entry in enumerate(boundary_fragments)),
        )


def _iter_interior_fragments(
    finder: RecordFinder, fragments: Iterator[bytes], boundary_fragments: list[tuple]
) -> Iterator[bytes]:
    """Yield a split's fragments from its first to its last plain one, and append the rest to ``boundary_fragments``."""
    kind, buffer = _HEAD, [next(fragments)]
    # The last fragment may continue in the next split, so it is never treated as plain.
    for next_fragment in fragments:
        if finder.is_plain(buffer[-1]):
            if kind == _HEAD:
                boundary_fragments += [(_HEAD, fragment) for fragment in buffer[:-1]]
                kind, buffer = _TAIL, buffer[-1:]
            yield from buffer
            buffer = []
        buffer.append(next_fragment)
    boundary_fragments += [(kind, fragment) for fragment in buffer]


def _read_split_boundaries(
    tag: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each boundary region: a split's tail plus the following heads. A document's first region has split -1."""

    def assign_boundary_ids(rows: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
        boundary_id = -1
        for _, split, *_, kind, fragment, _ in rows:
            boundary_id = split if kind == _TAIL else boundary_id
            yield boundary_id, fragment

    def strip_root_end_tag(rows: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
        """Yield fragments without the root end tag. A document's first and last fragments are always at a boundary."""
        boundaries = groupby(assign_boundary_ids(rows), itemgetter(0))
        keyed_fragments = (
            (boundary_id, text)
            for boundary_id, chunks in boundaries
            for text in finder.fragments(map(itemgetter(1), chunks))
        )
        first = last = next(keyed_fragments)
        for current in keyed_fragments:
            yield last
            last = current
        yield last[0], finder.without_root_end(last[1], prolog=first[1])

    finder = RecordFinder(tag)
    for path, rows in groupby(_iter_rows(batches), itemgetter(0)):
        for boundary_id, fragments in groupby(strip_root_end_tag(rows), itemgetter(0)):
            yield from _to_record_batches(
                (path, boundary_id, True),
                _enumerate_contents(finder.contents(map(itemgetter(1), fragments))),
            )


def _enumerate_contents(contents: Iterable[Content]) -> Iterator[tuple]:
    part = record_count = 0
    for content in contents:
        record_count += content.kind == RECORD
        yield part, record_count, *content
        if content.kind != RECORD:
            part, record_count = part + 1, 0
    yield part, record_count, *Content(_END)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    key_prefix: tuple, rows: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(
                [(*key_prefix, *row) for row in batch_rows], pa.struct(_ROW_SCHEMA)
            )
        )
