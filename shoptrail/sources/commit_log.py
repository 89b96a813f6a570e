"""Read a streaming table's commit log, which lists its data files by absolute path.

If the folder is moved, copied or mounted elsewhere, Spark finds none of those files in it and reads
the table as empty. Deleting the log does not help, because that exposes files from uncommitted
writes. The logged file names remain valid, so they are resolved against the table's current path.
"""

import json
from collections.abc import Generator
from contextlib import closing
from itertools import islice
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from shoptrail.sources.files import Folder

COMMIT_LOG = "_spark_metadata"
_COMPACT_SUFFIX = ".compact"


def list_logged_batches(spark: SparkSession, log_path: str) -> dict[int, str]:
    """Map each batch ID in a table or checkpoint log folder to its file name."""
    names = {
        name.removesuffix(_COMPACT_SUFFIX): name
        for name in Folder(spark, log_path).find("[0-9]*")
    }
    return {
        int(batch_id): name for batch_id, name in names.items() if batch_id.isdigit()
    }


def resolve_committed_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths to read: the table's folder, or its committed files if it was relocated.

    The list is the same size as the file index that Spark keeps for any table it reads.
    """
    with closing(_iter_committed_files(spark, path)) as files:
        first_file = next(files, None)
        if first_file is None or _is_in_folder(first_file, Folder(spark, path)):
            return [path]
        return [f"{path}/{file.rpartition('/')[2]}" for file in (first_file, *files)]


def _iter_committed_files(spark: SparkSession, path: str) -> Generator[str, None, None]:
    """Yield the committed file paths as recorded by the writer, oldest first.

    A log file has a version line followed by one JSON entry per line. A compacted log file includes
    the entries of all earlier batches.
    """
    log_path = f"{path}/{COMMIT_LOG}"
    batches = list_logged_batches(spark, log_path)
    start_id = max(
        (
            batch_id
            for batch_id, name in batches.items()
            if name.endswith(_COMPACT_SUFFIX)
        ),
        default=0,
    )
    for batch_id in sorted(batch_id for batch_id in batches if batch_id >= start_id):
        for entry in islice(
            Folder(spark, f"{log_path}/{batches[batch_id]}").lines(), 1, None
        ):
            yield json.loads(entry)["path"]


def _is_in_folder(file_uri: str, folder: Folder) -> bool:
    file_url = urlsplit(file_uri)
    folder_url = urlsplit(folder.uri)
    same_filesystem = (file_url.scheme, file_url.netloc) == (
        folder_url.scheme,
        folder_url.netloc,
    )
    return same_filesystem and unquote(file_url.path).startswith(f"{folder_url.path}/")
