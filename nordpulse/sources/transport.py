"""Request transports used inside Spark tasks.

A transport turns a request (path plus query parameters) into
``(status, body bytes)``.  ``HttpTransport`` calls a web service with
retries; credentials are read from its options inside the task and never
become a column.  ``FolderTransport`` answers from files below a folder
(saved responses, replays and tests): the request path plus an encoded query
string names the file, and a missing file answers 404.

Transports are plain picklable objects, so Spark ships them to executors.
"""

from __future__ import annotations

import hashlib
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass, field


def response_name(path: str, params: dict[str, str] | None = None) -> str:
    """File name under which a folder transport stores the response to a request."""
    query = urllib.parse.urlencode(sorted((params or {}).items()))
    path = path.strip("/")
    if not query:
        return path
    digest = hashlib.sha1(query.encode()).hexdigest()[:16]
    return f"{path}/{digest}.json"


def local_path(path: str) -> str:
    """A path as Spark gives it (``file:/...``, ``file:///...`` or plain) for Python's file functions."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


@dataclass
class HttpTransport:
    base_url: str
    api_key: str | None = None
    api_key_param: str = "api-key"
    timeout_s: float = 30.0
    retries: int = 3
    backoff_s: float = 1.0
    headers: dict[str, str] = field(default_factory=dict)

    def get(self, path: str, params: dict[str, str] | None = None) -> tuple[int, bytes]:
        query = dict(params or {})
        if self.api_key:
            query[self.api_key_param] = self.api_key
        url = self.base_url.rstrip("/") + "/" + path.lstrip("/")
        if query:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(query)
        last_error: Exception | None = None
        for attempt in range(self.retries + 1):
            try:
                request = urllib.request.Request(url, headers=self.headers)
                with urllib.request.urlopen(request, timeout=self.timeout_s) as resp:
                    return resp.status, resp.read()
            except urllib.error.HTTPError as err:
                if err.code < 500:
                    return err.code, err.read() or b""
                last_error = err
            except (urllib.error.URLError, TimeoutError) as err:
                last_error = err
            time.sleep(self.backoff_s * (2 ** attempt))
        raise RuntimeError(f"request failed after {self.retries + 1} attempts: {path}") from last_error


@dataclass
class FolderTransport:
    root: str

    def get(self, path: str, params: dict[str, str] | None = None) -> tuple[int, bytes]:
        target = os.path.join(local_path(self.root), response_name(path, params))
        if not os.path.isfile(target):
            return 404, b""
        with open(target, "rb") as handle:
            return 200, handle.read()
