"""Fixed values used by the jobs."""

from __future__ import annotations

import json


def _sample_order(items: int) -> str:
    """A compact JSON order document with ``items`` line items (about 75 bytes each)."""
    lines = [
        {
            "id": i,
            "sku": f"item-{i:04d}",
            "qty": i % 7 + 1,
            "price": round(1.5 * i + 0.25, 2),
            "tags": ["alpha", "beta", "gamma"][: i % 3 + 1],
        }
        for i in range(items)
    ]
    doc = {"order": "sample", "customer": {"name": "Example Customer", "city": "Springfield"},
           "items": lines}
    return json.dumps(doc, separators=(",", ":"))


# Default payload of attached history events: one JSON document of about 3.5 KB.
HISTORY_DOC = _sample_order(46)
