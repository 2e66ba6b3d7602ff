"""Parquet tables with atomic appends and upserts.

A table is a directory of numbered commits, such as ``00000001-full`` and ``00000002-part``. Each commit is a
regular Spark write and becomes visible once its ``_SUCCESS`` marker exists. A ``full`` commit supersedes all
earlier commits, and a ``from00000002`` commit supersedes those from that number on. A job can therefore read the
table it is updating, and a failed job leaves the last committed state intact. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayvalue.sources import folders
from stayvalue.sources.folders import exists, glob_escape, list_matching_names

FULL, PART, FROM = "full", "part", "from"
COMMIT_NUMBER_WIDTH = 8
COMMIT = "_commit"
DELETED = "_deleted"
DAY = "_day"
BUCKET = "_bucket"
NUM_BUCKETS = 4096
ROWS_PER_PAGE = 4096


class CommitDirectory:
    """A directory of numbered commits in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def _names(self) -> list[str]:
        return list_matching_names(
            self.spark, self.path, f"{'[0-9]' * COMMIT_NUMBER_WIDTH}-*"
        )

    def _is_finished(self, name: str) -> bool:
        return exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def _next_number(self) -> int:
        return (
            max((int(name[:COMMIT_NUMBER_WIDTH]) for name in self._names()), default=0)
            + 1
        )

    def current(self) -> list[str]:
        """Return the paths of the active commits, oldest first."""
        active_paths = []
        superseded_from = 10**COMMIT_NUMBER_WIDTH
        for name in reversed(self._names()):
            number, kind, *_ = name.split("-")
            if int(number) < superseded_from and self._is_finished(name):
                active_paths.append(f"{self.path}/{name}")
                superseded_from = int(
                    {FULL: 0, PART: number}.get(kind, kind.removeprefix(FROM))
                )
        return active_paths[::-1]

    def labelled(self, label: str) -> str | None:
        """Return the path of the latest completed commit with ``label``, or None if there is none."""
        label_suffix = [_validate_label(label)]
        names = [
            name for name in self._names() if name.split("-", 2)[2:] == label_suffix
        ]
        return next(
            (
                f"{self.path}/{name}"
                for name in reversed(names)
                if self._is_finished(name)
            ),
            None,
        )

    def commit(
        self,
        write_fn: Callable[[str], None],
        kind: str = FULL,
        label: str | None = None,
    ) -> str:
        """Call ``write_fn`` with the next commit path and return that path. It must use a Spark writer."""
        name = f"{self._next_number():0{COMMIT_NUMBER_WIDTH}}-{kind}" + (
            f"-{_validate_label(label)}" if label else ""
        )
        write_fn(f"{self.path}/{name}")
        if not self._is_finished(name):
            raise RuntimeError(
                f"{self.path}/{name} has no _SUCCESS marker; the output committer must write one"
            )
        return folders.register_written_path(f"{self.path}/{name}")


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", label):
        raise ValueError(
            f"a label may hold only letters, digits and '_', and after those '.' and '-', not {label!r}"
        )
    return label


def get_commit_number(commit_path: str) -> str:
    """Return the zero-padded number that prefixes a commit directory's name."""
    return commit_path.rpartition("/")[2][:COMMIT_NUMBER_WIDTH]


class AppendTable(CommitDirectory):
    """A Parquet table that supports atomic appends.

    With a ``key``, each commit is partitioned and sorted by the key's check-in date, if it has one, and by a
    hash bucket of the key. A load then reads only the Parquet pages for its own dates and buckets. With a
    ``group``, commits are partitioned by those columns instead and keep the same sort order. This co-locates
    rows that repeat long strings, so dictionary encoding stores each string once per file.

    Once there are ``max_commits`` commits, the newest ones are compacted with those of similar size (size-tiered
    compaction). A large old commit is therefore rewritten only when later commits add up to its size. A DataFrame
    returned by ``read`` stays valid until the second compaction after the call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_commits: int = 16,
        group: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_commits = max_commits
        self.group = list(group)

    def _layout(self) -> dict[str, Column]:
        date_cols = [name for name in self.key if name.startswith("check_in")]
        day = {DAY: F.coalesce(F.unix_date(name), F.lit(0)) for name in date_cols}
        return (
            {
                **day,
                BUCKET: F.pmod(F.xxhash64(*self.key), F.lit(NUM_BUCKETS)).cast("int"),
            }
            if self.key
            else {}
        )

    def _write(self, df: DataFrame, kind: str, label: str | None = None) -> str:
        layout = self._layout()
        df = df.withColumns(layout).hint("rebalance", *(self.group or list(layout)[:1]))
        writer = (df.sortWithinPartitions(*layout) if layout else df).write
        return self.commit(
            writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet,
            kind,
            label,
        )

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self.spark.read.parquet(*map(glob_escape, commits))

    def _combined(
        self, commits: Sequence[str], predicate: str = "true", whole: bool = True
    ) -> DataFrame:
        """Merge consecutive commits and filter by ``predicate``. ``whole`` means no earlier commit is active."""
        return self._scan(commits).filter(predicate)

    def _make_room(self) -> None:
        commits = self.current()
        if len(commits) < max(self.max_commits, 2):
            return
        self.clear_superseded()
        sizes = [folders.size(self.spark, commit_path) for commit_path in commits]
        start = len(commits) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        kind = (
            f"{FROM}{int(get_commit_number(commits[start - 1])) + 1:0{COMMIT_NUMBER_WIDTH}}"
            if start
            else FULL
        )
        self._write(self._combined(commits[start:], whole=not start), kind)

    def clear_superseded(self) -> None:
        """Remove inactive commits with ``folders.delete_or_archive``, preserving the labels of completed ones."""
        commits = self.current()
        for name in self._names():
            if (
                commits
                and f"{self.path}/{name}" not in commits
                and name < get_commit_number(commits[-1])
            ):
                for label in name.split("-", 2)[2:] if self._is_finished(name) else []:
                    folders.ensure_directory(self.spark, f"{self.path}/_labels/{label}")
                folders.delete_or_archive(
                    self.spark, f"{self.path}/{name}", f"{self.path}/_superseded"
                )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, FULL)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` and return its rows, read back from storage where possible. Idempotent per ``label``."""
        self._make_room()
        commit_path = label and self.labelled(label)
        if (
            label
            and not commit_path
            and exists(self.spark, f"{self.path}/_labels/{label}")
        ):
            return df
        return self.spark.read.schema(df.schema).parquet(
            glob_escape(commit_path or self._write(df, PART, label))
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. With ``near``, prune it to a superset of the rows matching its keys."""
        predicates = ["true"]
        if near is not None:
            # Safe to collect: these sets are bounded by the number of calendar days and buckets.
            layout_values = near.agg(
                *(
                    F.collect_set(expr).alias(name)
                    for name, expr in self._layout().items()
                )
            ).first()
            predicates = [
                f"{name} IN ({', '.join(map(str, values)) or 'NULL'})"
                for name, values in layout_values.asDict().items()
            ]
        return self._combined(self.current(), " AND ".join(predicates)).drop(
            COMMIT, DELETED, DAY, BUCKET
        )


class UpsertTable(AppendTable):
    """A merge-on-read table in which an upsert replaces all rows of a key.

    An upsert writes only the changed keys, and reads resolve each key to the latest commit that
    contains it. Rows with a null in any key column are never replaced.
    """

    def _stamped(self, df: DataFrame, deleted: bool = False) -> DataFrame:
        return df.withColumns(
            {COMMIT: F.lit(self._next_number()), DELETED: F.lit(deleted)}
        )

    def _combined(
        self, commits: Sequence[str], predicate: str = "true", whole: bool = True
    ) -> DataFrame:
        df = self._scan(commits).filter(predicate)
        if len(commits) > 1:
            updates = (
                self.spark.read.schema(df.schema)
                .parquet(*map(glob_escape, commits[1:]))
                .filter(predicate)
            )
            latest_commits = updates.groupBy(*self.key).agg(
                F.max(COMMIT).alias("_latest")
            )
            latest_df = df.join(latest_commits, self.key, "left").filter(
                f"_latest IS NULL OR _latest = {COMMIT}"
            )
            df = latest_df.select(*df.columns)
        # Retain tombstones while there are older commits they may still apply to.
        return df.filter(f"NOT {DELETED}") if whole else df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        super().replace(self._stamped(df))

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> DataFrame:
        """Write ``df``, replacing all stored rows whose keys appear in ``df`` or ``clear``.

        Returns ``df`` read back from storage, so downstream steps do not recompute it.
        """
        changes = self._stamped(df)
        if clear is not None:
            tombstones = self._stamped(clear.select(*self.key), deleted=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self.append(changes).filter(f"NOT {DELETED}").select(*df.columns)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df``, which should already be materialized, with the stored rows that share its keys."""
        if not self.current():
            return df
        return df.unionByName(
            self.read(near=df).join(df.select(*self.key), self.key, "left_semi")
        )


def resolve_data_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the active commit paths if ``path`` is an append table, otherwise ``path`` itself."""
    return [
        glob_escape(commit_path)
        for commit_path in CommitDirectory(spark, path).current()
    ] or [str(path)]
