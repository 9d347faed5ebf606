"""State that Python workers keep from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

_NAME = "_rivulet_worker"


def kept(key: object, make: Callable[[], object]):
    """``make()``, called once in the life of a Python worker for each ``key``.

    Functions reach the workers by value, so their own module's variables start anew with every
    task; this module object stays. Only the latest value of each kind (``key[0]``) is held.
    """
    held = sys.modules.setdefault(_NAME, types.ModuleType(_NAME)).__dict__
    kind = key[0]
    if held.get(kind, (None,))[0] != key:
        held[kind] = (key, make())
    return held[kind][1]
