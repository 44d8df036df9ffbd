"""A made-up tracker for the tests: every write succeeds with an id derived from
the request id, every lookup finds nothing."""

import hashlib
import json


def send(method, path, body, request_id):
    if method == "GET":
        return 200, "application/json", json.dumps({"_type": "Collection", "total": 0, "count": 0,
                                                    "_embedded": {"elements": []}})
    pid = int(path.rsplit("/", 1)[-1]) if method == "PATCH" else (
        10**12 + int(hashlib.sha256(request_id.encode()).hexdigest()[:12], 16))
    return 200, "application/json", json.dumps({"_type": "Project", "id": pid, "updatedAt": "2027-01-01T00:00:00Z"})
