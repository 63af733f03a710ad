"""Numbered versions of what a store holds.

Every version is a small JSON file that names the live folders of a store. It
is written after them and appears whole, so readers see a version or the one
before, and never half of one. Files lie in folders by the digits of their
number: the newest is found by listing a few folders of at most a hundred
names each, however many versions there are.
"""

from __future__ import annotations

import json
import posixpath
import re

from pyspark.sql import SparkSession

from rillflow.session import list_dir, path_exists, read_text, write_text

#: Pairs of digits in a version's number, one for each level of folders.
LEVELS = 5


class Versions:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _file(self, number: int) -> str:
        digits = f"{number:0{2 * LEVELS}d}"
        return posixpath.join(self.path, *re.findall("..", digits)) + ".json"

    def newest(self) -> int | None:
        """The number of the newest version, if there is one."""

        def last(folder: str, digits: str) -> int | None:
            names = (re.fullmatch(r"(\d\d)(\.json)?", name) for name in list_dir(self.spark, folder))
            for name in sorted((m for m in names if m), key=lambda m: m[1], reverse=True):
                if name[2]:
                    return int(digits + name[1])
                # A folder is empty if its first version was cut off.
                if (found := last(posixpath.join(folder, name[0]), digits + name[1])) is not None:
                    return found
            return None

        return last(self.path, "")

    def read(self, number: int | None) -> dict:
        """What version `number` says; nothing for None or a version that does not exist."""
        if number is None or not path_exists(self.spark, self._file(number)):
            return {}
        return json.loads(read_text(self.spark, self._file(number)))

    def commit(self, number: int, content: dict) -> None:
        """Make a new version, which must not exist yet."""
        write_text(self.spark, self._file(number), json.dumps(content))
