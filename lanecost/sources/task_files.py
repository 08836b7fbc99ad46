"""Reaching the cluster's files from inside a task."""

import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Tasks receive this code with their work, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system (local, HDFS, S3, GCS or Azure) and its path for a fully qualified Hadoop path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
