"""Restartable job state kept as Parquet in the shared state folder.

A ``VersionedTable`` is a folder of committed versions ``v<NNNNNN>-<tag>``.
A version is written under a private name first and renamed into place,
so a job stopped mid-write leaves no half version behind, and tags
record which steps (days, iterations, batches) are already done.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from mixwell.session import list_dirs, rename_path

_VERSION = re.compile(r"^v(\d{6,})-(.+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                out.append((int(m.group(1)), m.group(2)))
        return sorted(out)

    def tags(self) -> list[str]:
        return [t for _, t in self.versions()]

    def has_tag(self, tag: str) -> bool:
        return tag in self.tags()

    def latest(self) -> tuple[int, str] | None:
        v = self.versions()
        return v[-1] if v else None

    def _dir(self, n: int, tag: str) -> str:
        return f"{self.path}/v{n:06d}-{tag}"

    def read(self, tag: str | None = None) -> DataFrame | None:
        vs = self.versions()
        if tag is not None:
            vs = [v for v in vs if v[1] == tag]
        if not vs:
            return None
        n, t = vs[-1]
        return self.spark.read.parquet(self._dir(n, t))

    def read_all(self) -> DataFrame | None:
        """The rows of all versions together, for tables whose versions hold only what is new."""
        paths = [self._dir(n, t) for n, t in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, tag: str) -> None:
        """Commit ``df`` as the next version, tagged ``tag``."""
        last = self.latest()
        n = (last[0] + 1) if last else 1
        tmp = f"{self.path}/_tmp-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").parquet(tmp)
        if not rename_path(self.spark, tmp, self._dir(n, tag)):
            raise RuntimeError(f"could not commit version {n} of {self.path}")
