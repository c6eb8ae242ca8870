"""Reading file names such as ``Hut.jpg #lake #dusk`` or ``Hut #lake #dusk.jpg``."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, concat, expr, lit, translate

from tablesmith.functions.text import remove_first


def extract_tags(file_name_col: str) -> Column:
    """Extract a file name's tags without the ``#`` prefix, preserving order and duplicates.

    Every word after the first is a tag, starting after its last ``#``, if any. The last word is truncated at
    its first dot to remove the file extension. A name with no ``#`` produces an empty array.
    """
    words_expr = rf"split(regexp_replace(`{file_name_col}`, r' \z', ''), ' ')"
    return expr(f"""flatten(transform(array({words_expr}), words -> filter(
            transform(words, (word, i) ->
                substring_index(IF(i = size(words) - 1, substring_index(word, '.', 1), word), '#', -1)),
            (tag, i) -> i > 0 AND tag <> '' AND contains(`{file_name_col}`, '#'))))""")


def clean_name(file_name_col: str, tags: str | Column) -> Column:
    """Remove one occurrence of each ``#tag`` from the file name, then remove all spaces and ``#`` characters."""
    untagged_name = aggregate(
        tags, file_name_col, lambda name, tag: remove_first(name, concat(lit("#"), tag))
    )
    return translate(untagged_name, " #", "")


def build_object_path(tag: str | Column, name: str | Column) -> Column:
    """Build an object's path relative to the store root."""
    return concat(translate(tag, "#", ""), lit("/"), name)
