"""HTTP transport for all network requests made by tasks.

Harvesting, fetching and index delivery each accept a `Transport`, so that callers can add
authentication or serve responses from another source.
"""

import functools
import select
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import NamedTuple
from urllib.parse import quote, urljoin, urlsplit

# Retryable statuses, such as timeouts, throttling and temporary server errors.
TRANSIENT_STATUSES = frozenset({408, 429, 500, 502, 503, 504})
REDIRECT_STATUSES = frozenset({301, 302, 303, 307, 308})

# Characters that have special meaning in a URL and must not be escaped again.
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_READ_CHUNK_BYTES = 1 << 16
_MAX_POOLED_CONNECTIONS = 16


class Request(NamedTuple):
    """A GET request, or a POST if it has a body."""

    url: str
    body: str | None = None
    content_type: str | None = None


class Response(NamedTuple):
    """An HTTP response with any status code. `location` is an absolute URL."""

    status: int
    body: str | None = None
    location: str | None = None
    retry_after_seconds: int = 0


# Sends one request, and raises OSError if no response is received.
Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum attempts, delay before the first retry and backoff multiplier."""

    attempts: int = 6
    wait_seconds: float = 3.0
    backoff: float = 1.0

    def __iter__(self) -> Iterator[int]:
        """Yield attempt numbers starting at 1, sleeping between attempts."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.wait_seconds * self.backoff ** (attempt - 1))
            yield attempt + 1


class _KeepAliveHandler(urllib.request.BaseHandler):
    """An LRU pool of one connection per host. Proxied requests use the default handlers."""

    handler_order = 400

    def __init__(self) -> None:
        self._kept: dict[tuple[str, str], HTTPConnection] = {}

    def http_open(self, request: urllib.request.Request) -> HTTPResponse | None:
        if request.host != urlsplit(request.full_url).netloc:
            return None
        key = (request.type, request.host)
        conn_class = HTTPConnection
        if request.type == "https":
            conn_class = HTTPSConnection
        connection = self._kept.pop(key, None) or conn_class(
            request.host, timeout=request.timeout
        )
        self._kept[key] = connection
        if len(self._kept) > _MAX_POOLED_CONNECTIONS:
            self._kept.pop(next(iter(self._kept))).close()
        # An idle socket is only readable if the server disconnected. Close it to force a reconnect.
        if (
            connection.sock is not None
            and select.select([connection.sock], [], [], 0)[0]
        ):
            connection.close()
        headers = dict(request.header_items())
        connection.request(
            request.get_method(), request.selector, request.data, headers
        )
        return connection.getresponse()

    https_open = http_open

    def close(self) -> None:
        while self._kept:
            self._kept.popitem()[1].close()


@dataclass(frozen=True)
class HttpTransport:
    """An HTTP(S) transport with a per-request timeout. Redirects are returned, not followed.

    Each task gets its own copy, which reuses connections across requests.
    """

    timeout_seconds: float = 30.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def handlers(self) -> list[urllib.request.BaseHandler]:
        """Return the URL handlers, omitting schemes like `file` because URLs are untrusted."""
        return [
            urllib.request.ProxyHandler(),
            self._connections,
            urllib.request.HTTPHandler(),
            urllib.request.HTTPSHandler(),
            urllib.request.UnknownHandler(),
        ]

    def __call__(self, request: Request) -> Response:
        try:
            return self._send(request)
        except (HTTPException, OSError, ValueError) as error:
            # Close the connections so that unread bytes are not mistaken for the next response.
            self._connections.close()
            if isinstance(error, OSError):
                raise
            raise ConnectionError(f"{type(error).__name__}: {error}") from error

    def _send(self, request: Request) -> Response:
        headers = {"User-Agent": "shelfwork", **self.headers}
        if request.content_type is not None:
            headers["Content-Type"] = request.content_type
        data = None if request.body is None else request.body.encode()
        prepared = urllib.request.Request(
            quote(request.url, safe=_URL_SAFE_CHARS), data, headers
        )

        deadline = time.monotonic() + self.timeout_seconds
        with self._opener.open(prepared, timeout=self.timeout_seconds) as response:
            content = bytearray()
            # The socket timeout resets whenever data arrives, so also enforce an overall deadline.
            while chunk := response.read1(_READ_CHUNK_BYTES):
                content += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"no complete answer in {self.timeout_seconds} seconds"
                    )
            location = response.headers.get("Location")
            retry_after = response.headers.get("Retry-After", "")
            return Response(
                response.status,
                _decode(content, response.headers.get_content_charset("utf-8")),
                location and urljoin(request.url, location),
                int(retry_after) if retry_after.isdecimal() else 0,
            )

    @functools.cached_property
    def _connections(self) -> _KeepAliveHandler:
        return _KeepAliveHandler()

    @functools.cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        opener = urllib.request.OpenerDirector()
        for handler in self.handlers():
            opener.add_handler(handler)
        return opener

    def __getstate__(self) -> dict:
        return {"timeout_seconds": self.timeout_seconds, "headers": self.headers}


def _decode(content: bytearray, charset: str) -> str:
    try:
        return content.decode(charset, errors="replace")
    except LookupError:
        return content.decode("utf-8", errors="replace")
