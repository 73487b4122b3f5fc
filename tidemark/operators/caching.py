"""Cached views with an owner who ends them."""

from __future__ import annotations

from pyspark.sql import DataFrame


class CachedView:
    """``df`` under a view name, kept in executor memory from its first use until ``close``.

    Also a context manager.  A view of that name that was there before is
    released and replaced.
    """

    def __init__(self, df: DataFrame, name: str):
        self.name = name
        self._catalog = df.sparkSession.catalog
        if self._catalog.tableExists(name) and self._catalog.isCached(name):
            self._catalog.uncacheTable(name)
        df.createOrReplaceTempView(name)
        self._catalog.cacheTable(name)
        self.rows = df.sparkSession.table(name)

    def close(self) -> None:
        """Release the memory and drop the view; closing twice does nothing."""
        if self._catalog.tableExists(self.name):
            if self._catalog.isCached(self.name):
                self._catalog.uncacheTable(self.name)
            self._catalog.dropTempView(self.name)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.close()
