"""Resource caching and memory cleanup for Spark's Python workers, which are reused across tasks and operators."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_resource_cache: dict[str, Any] = {}
_used_by_task: set[str] = set()


def get_or_load_resource(name: str, loader: Callable[[str], Any]) -> Any:
    """Load an expensive resource by name, and cache it until a task in this process finishes without using it."""
    if name not in _resource_cache:
        _resource_cache[name] = loader(name)
    _used_by_task.add(name)
    return _resource_cache[name]


def evict_unused_resources() -> None:
    """Evict cached resources that the current task did not use."""
    for name in _resource_cache.keys() - _used_by_task:
        del _resource_cache[name]
    _used_by_task.clear()
    release_free_memory()


def release_free_memory() -> None:
    """Return freed memory to the OS. The allocators would otherwise hold about twice the memory in use."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
