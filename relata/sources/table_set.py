"""Tables that one action changes together.

Plain Parquet folders can't be changed as one. Here an action writes what it
changes to new folders first, and a small file that lists every table's folders
makes all of it visible at once. A stop in between leaves the tables as they were,
and of two actions that started from the same state the second one fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from relata.sources import storage


class TableSet:
    """Named tables under one shared folder, with counters that are stored with them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _state(self) -> dict:
        names = [n for n in storage.list_names(self.spark, f"{self.root}/_actions") if n.endswith(".json")]
        if not names:
            return {"action": 0, "folders": {}, "counters": {}}
        return storage.read_json(self.spark, f"{self.root}/_actions/{names[-1]}")

    def read(self, name: str, schema: str) -> DataFrame:
        """The rows of a table as they are now; a table that nobody wrote yet is empty."""
        folders = self._state()["folders"].get(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def counter(self, name: str) -> int:
        """The stored value of a counter, 0 at first."""
        return self._state()["counters"].get(name, 0)

    def commit(
        self,
        replaced: Mapping[str, DataFrame] | None = None,
        added: Mapping[str, DataFrame] | None = None,
        counters: Mapping[str, int] | None = None,
    ) -> None:
        """Replace the rows of some tables and add rows to others, all or nothing."""
        state = self._state()
        folders = dict(state["folders"])
        for changes, keeps in ((replaced or {}, False), (added or {}, True)):
            for name, rows in changes.items():
                path = f"{self.root}/{name}/{uuid.uuid4().hex}"
                rows.write.parquet(path)
                folders[name] = [*(folders.get(name, []) if keeps else []), path]
        action = state["action"] + 1
        new_state = {"action": action, "folders": folders, "counters": state["counters"] | dict(counters or {})}
        storage.write_json(self.spark, f"{self.root}/_actions/{action:08d}.json", new_state)
