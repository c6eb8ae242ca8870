"""Parse a column of XML records into typed columns.

Spark's built-in XML functions cannot do this exactly: ``from_xml`` keeps inline markup in text and ignores
element order, and the ``xpath`` functions fail the whole job on one malformed record. Instead, each record is parsed
once by the standard library's C parser, over Arrow batches, and only the requested fields are returned.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType


class Field(NamedTuple):
    """The Arrow type and reader for one value of an element. Paths use the first match when an element repeats."""

    type: pa.DataType
    read: Callable[[Element], Any]


def _at(path: str, field: Field, absent: Any = None) -> Field:
    tags = [tag for tag in path.split("/") if tag]
    read_field = field.read

    def read(element: Element) -> Any:
        for tag in tags:
            element = element.find(tag)
            if element is None:
                return absent
        return read_field(element)

    return Field(field.type, read)


def _get_text_content(element: Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""


def text(path: str = "") -> Field:
    """Define a field for an element's untrimmed text without inner tags: empty for an empty element, null if missing."""
    return _at(path, Field(pa.string(), _get_text_content))


def attribute(name: str, path: str = "") -> Field:
    """Define a field for an attribute's value, which is null if the attribute or its element is missing."""
    return _at(path, Field(pa.string(), lambda element: element.get(name)))


def each(path: str, item: Field) -> Field:
    """Define an array field with one ``item`` per occurrence of the path's last element."""
    parent_path, _, tag = path.rpartition("/")
    read_item = item.read
    array_field = Field(
        pa.list_(item.type),
        lambda element: [read_item(child) for child in element.findall(tag)],
    )
    return _at(parent_path, array_field, absent=[])


def struct(fields: Mapping[str, Field]) -> Field:
    """Define a struct of fields read from the same element."""
    readers = [field.read for field in fields.values()]
    struct_type = pa.struct([(name, field.type) for name, field in fields.items()])
    return Field(
        struct_type, lambda element: tuple([read(element) for read in readers])
    )


def layout_faults(schema: Mapping[str, str]) -> Field:
    """Define a field that validates a record against ``schema`` and lists its distinct violation types, sorted.

    The schema maps each element to its required ``@attributes`` and its children in order. A child must
    occur exactly once, or any number of times if marked ``*``. Elements without an entry may contain only text.
    """
    tokens = {name: entry.split() for name, entry in schema.items()}
    required_attributes = {
        name: [t[1:] for t in entry if t[0] == "@"] for name, entry in tokens.items()
    }
    required_children = {
        name: [t for t in entry if t[0] != "@" and t[-1] != "*"]
        for name, entry in tokens.items()
    }
    positions_by_tag = {
        name: {t.rstrip("*"): index for index, t in enumerate(entry)}
        for name, entry in tokens.items()
    }

    def find_violations(element: Element) -> Iterator[str]:
        positions = positions_by_tag[element.tag]
        known_children = [child for child in element if child.tag in positions]
        child_tags = [child.tag for child in known_children]
        if len(known_children) < len(element):
            yield "unexpected_element"
        if child_tags != sorted(child_tags, key=positions.get):
            yield "wrong_order"
        for name in required_attributes[element.tag]:
            if element.get(name) is None:
                yield "missing_attribute"
        for name in required_children[element.tag]:
            if child_tags.count(name) != 1:
                yield "repeated_element" if name in child_tags else "missing_element"
        for child in known_children:
            if child.tag in positions_by_tag:
                yield from find_violations(child)
            elif len(child):
                yield "unexpected_element"

    return Field(
        pa.list_(pa.string()), lambda element: sorted(set(find_violations(element)))
    )


def _parse(record: bytes | None, root_tag: str) -> Element | None:
    """Parse without resolving namespaces, since a record extracted from a document has lost their declarations."""
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(record or b"", True)
    except expat.ExpatError:
        return None
    element = builder.close()
    return element if element.tag == root_tag else None


def extract_fields(
    records: DataFrame,
    column: str,
    root_tag: str,
    fields: Mapping[str, Field],
    keep_xml: bool = False,
) -> DataFrame:
    """Parse the XML in ``column`` into a ``readable`` flag and one column per field.

    A record is readable if it is well-formed and its root element is ``root_tag``; otherwise its fields are
    null. All other columns pass through the Python workers, so select only those that are needed.
    With ``keep_xml``, the source column is preserved byte for byte, even if it is not valid UTF-8.
    """
    row_field = struct({"readable": Field(pa.bool_(), lambda element: True), **fields})
    read_row = row_field.read
    row_type = row_field.type
    unreadable_row = (False, *[None] * len(fields))
    columns_to_drop = [] if keep_xml else [column]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = (
                _parse(record, root_tag) for record in batch.column(column).to_pylist()
            )
            values = pa.array(
                [unreadable_row if e is None else read_row(e) for e in elements],
                row_type,
            )
            passthrough = batch.drop_columns(columns_to_drop)
            yield pa.record_batch(
                [*passthrough.columns, *values.flatten()],
                [*passthrough.schema.names, *row_type.names],
            )

    raw = records.withColumn(column, col(column).cast("binary"))
    passthrough_fields = [
        field for field in raw.schema if field.name not in columns_to_drop
    ]
    extracted_fields = [
        StructField(field.name, from_arrow_type(field.type)) for field in row_type
    ]
    extracted = raw.mapInArrow(
        parse_batches, StructType(passthrough_fields + extracted_fields)
    )
    return (
        extracted.withColumn(column, col(column).cast("string"))
        if keep_xml
        else extracted
    )
