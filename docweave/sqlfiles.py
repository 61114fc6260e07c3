"""Reading reference SQL kept as ``.sql`` files beside the code it describes."""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")
