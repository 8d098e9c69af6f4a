"""URL canonicalization, so that equivalent URLs compare equal."""

import re
import string
from urllib.parse import unquote

# A URL that does not match this pattern is already canonical.
IRREGULAR_URL_PATTERN = r"%|//|/\.|^\.|^[^/]*(?:[@:]|\.[./])|^[^/]+$"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PORT = re.compile(r":[0-9]*\Z")


def lower_host(host: str) -> str:
    return host.translate(_ASCII_LOWERCASE_TABLE)


def canonicalize_url(url: str) -> str:
    """Return the lowercase host followed by the normalized path, as a server would interpret them.

    Strips user info, the port and extra dots from the host. Resolves `.` and `..` and collapses repeated slashes
    in the path, which defaults to `/`. Percent-encoding is decoded in both. An empty URL is returned unchanged.
    """
    if not url:
        return ""
    authority, _, path = url.partition("/")
    labels = lower_host(unquote(_PORT.sub("", authority.rpartition("@")[2]))).split(".")
    return ".".join(filter(None, labels)) + _resolve_path_segments(
        unquote(path).split("/")
    )


def _resolve_path_segments(segments: list[str]) -> str:
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved.append("")
    return "/" + "/".join(resolved)
