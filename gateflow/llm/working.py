"""Working tables that several steps read, and what Python workers remember."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

from pyspark.sql import DataFrame

from gateflow.session import run_folder

T = TypeVar("T")


@lru_cache(maxsize=1)
def remembered(make: Callable[..., T], *arguments: str) -> T:
    """What ``make`` gives, kept by a Python worker from task to task.

    Workers outlive a step of a pipeline. Each keeps one such object, so the memory of one
    step is free for the next.
    """
    return make(*arguments)


class Recent:
    """What a Python worker has found out by key, without what it hasn't used for long.

    Keys in use stay known while rare ones come and go: ``forget`` puts aside all keys once
    ``size`` new ones have come, and those put aside before that are gone unless asked for.
    """

    def __init__(self, size: int):
        self.size = size
        self.known: dict = {}
        self.before: dict = {}

    def forget(self) -> None:
        """Make room if need be; to be called before, not between, lookups of one batch."""
        if len(self.known) > self.size:
            self.known, self.before = {}, self.known

    def unknown(self, keys: set) -> list:
        """Which keys have to be added to ``known``; all others are there afterwards."""
        absent = list(keys.difference(self.known))
        again = [key for key in absent if key in self.before]
        self.known.update(zip(again, map(self.before.__getitem__, again)))
        return [key for key in absent if key not in self.before] if again else absent


def unused(table: DataFrame, name: str) -> str:
    """A column name that the table doesn't have, for a helper column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table once to the cluster's shared working folder and read it back.

    That computes it once for all its readers, and a lost executor can't undo it.
    """
    spark = table.sparkSession
    path = run_folder(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
