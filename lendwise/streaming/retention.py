"""Deletes what a stream's newer tables replace.

A stream writes numbered folders (changes, compacted bases, view versions, report
runs). :class:`OwnFolders` remembers those that this run of the stream wrote and
deletes only them, so nothing that another run or another program left in the same place is
touched. What an interrupted run leaves behind stays until someone removes it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class OwnFolders:
    """Numbered folders written by one run of a stream, by group."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: dict[str, dict[int, str]] = {}

    def add(self, group: str, number: int, path: str) -> None:
        """Remember that this run wrote ``path`` as folder ``number`` of ``group``."""
        self.written.setdefault(group, {})[number] = path

    def numbers(self, group: str) -> list[int]:
        return sorted(self.written.get(group, {}))

    def drop(self, group: str, before: int) -> None:
        """Delete the group's folders with a number under ``before``."""
        for number in self.numbers(group):
            if number < before:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.written[group].pop(number))
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def keep_last(self, group: str, count: int) -> None:
        """Delete all but the newest ``count`` folders of the group."""
        numbers = self.numbers(group)
        if len(numbers) > count:
            self.drop(group, numbers[-count])
