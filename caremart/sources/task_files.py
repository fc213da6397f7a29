"""File access for Python worker tasks, which cannot use Hadoop's ``FileSystem`` API."""

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem

from caremart.session import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path. Credentials come from the environment."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(path, safe=":/@")))
