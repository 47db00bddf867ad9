"""Shared storage access from Python tasks on executors, for the few jobs that list or write files directly."""

from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

from gridledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a path from ``SharedPath.qualified`` to an Arrow filesystem and the path within it."""
    scheme, separator, remainder = qualified_path.partition(":/")
    if not separator:
        raise ValueError(
            f"a path without a scheme means something else on each machine: {qualified_path}"
        )
    if scheme == "file":
        return LocalFileSystem(), "/" + remainder.lstrip("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(remainder, safe='/:@')}"
    )
