"""Fake HTTP transports that return stubbed responses without opening any ports."""

import json
from pathlib import Path

from shelfwork.sources.http import Response, Request


class RecordingTransport:
    """A transport that logs each request to a file and passes it to `answer` with its call count."""

    def __init__(self, path: Path, answer):
        self.path, self.answer = path, answer
        path.touch()

    def requests(self) -> list[Request]:
        return [
            Request(*json.loads(line)) for line in self.path.read_text().splitlines()
        ]

    def __call__(self, request: Request) -> Response:
        with self.path.open("a") as log_file:
            log_file.write(json.dumps(request) + "\n")
        return self.answer(request, self.requests().count(request))


def all_accepted(request: Request, _times: int = 1) -> Response:
    """Return a search cluster response reporting success for every action in a bulk request."""
    lines = request.body.split("\n")
    actions = (
        json.loads(line)
        for line in lines
        if line.startswith(('{"index":{', '{"delete":{'))
    )
    items = [{op_type: {"status": 200}} for (op_type,) in actions]
    return Response(200, json.dumps({"items": items}))
