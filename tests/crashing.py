"""Fault injection for table writes."""

from demandyard.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a job."""


def inject_crash(
    monkeypatch, method_name: str, table: Table, after: bool = False
) -> None:
    """Patch a write method to raise ``SimulatedCrash`` for ``table``, before or after the write is committed."""
    original_method = getattr(Table, method_name)

    def patched_method(self, *args, **kwargs):
        if self.path != table.path:
            return original_method(self, *args, **kwargs)
        if after:
            original_method(self, *args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(Table, method_name, patched_method)
