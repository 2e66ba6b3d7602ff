"""Publish outputs to fixed paths as plain directories of part files that any tool can read and a rerun overwrites.

Each edition (output version) is fully staged in the sibling ``_editions`` directory, so a failed job leaves the
previous one in place. Promotion only renames files. Files that do not belong to an edition are never modified.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayvalue.sources import folders
from stayvalue.sources.folders import glob_escape, list_matching_names
from stayvalue.sources.stored import (
    COMMIT_NUMBER_WIDTH,
    CommitDirectory,
    get_commit_number,
)

EDITION_PREFIX = "part-edition"


class PublishedOutput:
    """A directory that holds the latest edition of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        parent, name = posixpath.split(self.path)
        self.editions = CommitDirectory(
            spark, posixpath.join(parent, "_editions", name)
        )

    def stage(self, write: Callable[[str], None], label: str | None = None) -> str:
        """Write the next edition to a staging directory, not yet visible to readers, and return its path."""
        return self.editions.commit(write, label=label)

    def switch(self, staged_path: str) -> str:
        """Promote a staged edition over the previous one and return the output path. Safe to retry if interrupted."""
        prefix = f"{EDITION_PREFIX}{get_commit_number(staged_path)}"
        for name in list_matching_names(
            self.spark, self.path, f"{EDITION_PREFIX}{'[0-9]' * COMMIT_NUMBER_WIDTH}-*"
        ):
            if not name.startswith(prefix):
                folders.delete_or_archive(
                    self.spark,
                    f"{self.path}/{name}",
                    f"{self.editions.path}/_superseded",
                )
        folders.ensure_directory(self.spark, self.path)
        for name in list_matching_names(self.spark, staged_path, "part-*"):
            folders.move(
                self.spark,
                f"{staged_path}/{name}",
                f"{self.path}/{prefix}{name.removeprefix('part')}",
            )
        return self.path

    def publish(self, write: Callable[[str], None], label: str | None = None) -> str:
        """Stage an edition and promote it."""
        return self.switch(self.stage(write, label))

    def resume(self, label: str) -> bool:
        """Promote the latest staged edition if it has ``label``, and return whether the label matched."""
        staged_path = self.editions.labelled(label)
        return self.editions.current() == [staged_path] and bool(
            self.switch(staged_path)
        )


def store(rows: DataFrame, path: str, label: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a scan of the result."""
    output_path = PublishedOutput(rows.sparkSession, path).publish(
        rows.write.parquet, label
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(glob_escape(output_path))
