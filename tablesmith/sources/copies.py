"""Secondary indexes: narrow, sorted copies of a stored table for lookups on columns outside its sort key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablesmith.operators.joins import union_all
from tablesmith.sources.store import Table, TableStore, TableWrites


class SortedCopy:
    """A copy of selected columns of ``source``, persisted as the clustered ``table`` in ``store``.

    The copy may be stale: missing rows are read from the source, so jobs that append to the source do not have to
    maintain it. Deletes from the source are not propagated.

    For a DataFrame source, the missing rows are those above the copy's highest ``serial`` id, so a job that replaces
    source rows must clear the copy. For a table in the same store, no increasing id is needed: the missing rows are
    those in files written since the last refresh, so the copy may contain duplicates.
    """

    def __init__(self, store: TableStore, table: Table, source: DataFrame | Table):
        store.create(table)
        if isinstance(source, Table):
            missing_df = store.read_since(source, store.version_of(table))
        else:
            missing_df = source.filter(col(table.serial) > store.last_id(table))
        self._store = store
        self._table = table
        self._missing = missing_df.select(*table.schema.names)

    def near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``batch`` on the copy's first key column."""
        return self._store.read(self._table, near=batch).unionByName(self._missing)

    def catching_up(self, *appended_dfs: DataFrame) -> TableWrites:
        """Return the append that brings the copy up to date in a commit that adds ``appended_dfs`` to the source."""
        return {self._table: union_all([self._missing, *appended_dfs])}
