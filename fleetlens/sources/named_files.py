"""Text files with names of their own, each written whole by one task and committed together.

Spark's text writer names its files itself.  This data source writes the rows
(file, text) of each task to files under temporary names and renames them once
all tasks have finished.  A task that fails removes what it wrote, and a failed
job removes what its other tasks wrote, so only whole files ever show their names.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@dataclass
class Written(WriterCommitMessage):
    """Temporary and final paths of a task's files."""

    files: list[tuple[str, str]] = field(default_factory=list)


class NamedTextWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator) -> Written:
        system, folder = _file_system(self.path)
        done, name, out = Written(), None, None
        system.create_dir(folder, recursive=True)
        try:
            for row in iterator:
                if row[0] != name:
                    if out:
                        out.close()
                    name, held = row[0], posixpath.join(folder, f".{uuid.uuid4().hex}")
                    done.files.append((held, posixpath.join(folder, name)))
                    out = system.open_output_stream(held)
                out.write((row[1] or "").encode() + b"\n")
            if out:
                out.close()
        except BaseException:
            if out and not out.closed:
                out.close()
            self.abort([done])
            raise
        return done

    def commit(self, messages) -> None:
        system, _ = _file_system(self.path)
        for message in messages:
            for held, name in message.files if message else ():
                system.move(held, name)

    def abort(self, messages) -> None:
        from pyarrow import fs

        system, _ = _file_system(self.path)
        for message in messages:
            for held, _ in message.files if message else ():
                if system.get_file_info(held).type != fs.FileType.NotFound:
                    system.delete_file(held)


class NamedTextFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_text"

    def writer(self, schema, overwrite: bool) -> NamedTextWriter:
        return NamedTextWriter(self.options["path"])


def file_name(*parts: str, ending: str) -> Column:
    """A file name from columns: unusual characters become ``_``, and names that this changes get a
    short digest, so two of them never meet."""
    whole = F.concat_ws("_", *[F.col(p).cast("string") for p in parts])
    plain = F.regexp_replace(whole, r"[^\p{L}\p{N}_.-]", "_")
    return F.concat(plain, F.when(plain != whole, F.concat(F.lit("-"), F.substring(F.sha1(whole), 1, 8)))
                    .otherwise(""), F.lit(ending))


def write_named_files(rows: DataFrame, path: str, *order: str) -> None:
    """Write the column ``text`` of all rows with one ``file`` to the file of that name below ``path``,
    sorted by ``order``.  ``path`` is a new folder that driver and executors reach."""
    rows.sparkSession.dataSource.register(NamedTextFiles)
    rows.repartition("file").sortWithinPartitions("file", *order).select("file", "text") \
        .write.format("named_text").mode("append").option("path", path).save()
