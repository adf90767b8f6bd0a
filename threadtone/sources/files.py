"""Lightweight metadata operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from threadtone.runtime import unique_name


class Files:
    """Wrapper around the Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        return fs, fs.makeQualified(hadoop_path)

    def _rename(self, source: str, target: str) -> None:
        fs, target_path = self._locate(target)
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise FileExistsError(f"{target} was written by another run.")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is an existing directory."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in ``folder``, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def refuse_existing(self, path: str, overwrite: bool = False) -> None:
        """Raise ``FileExistsError`` if ``path`` exists and ``overwrite`` is false."""
        if not overwrite and self.exists(path):
            raise FileExistsError(
                f"{path} already exists, and overwriting was not asked for."
            )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. The path must not already exist."""
        fs, hadoop_path = self._locate(path)
        staging_path = self._path(hadoop_path.getParent(), unique_name("_draft"))
        stream = fs.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(staging_path.toString(), path)

    def publish_folder(self, source: str, target: str) -> None:
        """Move directory ``source``, created empty if missing, to the unused path ``target``."""
        fs, target_path = self._locate(target)
        for folder in (self._path(source), target_path.getParent()):
            fs.mkdirs(folder)
        self._rename(source, target)

    def publish_file(self, source: str, target: str) -> None:
        """Move a staged file to ``target``, overwriting any existing file."""
        fs, target_path = self._locate(target)
        if not fs.exists(target_path):
            self._rename(source, target)
            return
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._settings
        )
        file_context.rename(self._path(source), target_path, options)

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete it on exit."""
        staging_dir = f"{parent}/{unique_name('_draft')}"
        try:
            yield staging_dir
        finally:
            fs, hadoop_path = self._locate(staging_dir)
            fs.delete(hadoop_path, True)
