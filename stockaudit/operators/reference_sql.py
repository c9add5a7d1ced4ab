"""DuckDB SQL that states what a query returns, kept beside the code.

Each ``<name>.sql`` file here, in the streaming package or in the plans
package is one statement over the tables
``retail_lines``, ``retail_lines_legacy``, ``sales_ledger`` and
``cancel_ledger``. A line ``-- include: <other>`` stands for the text of
``<other>.sql``, so shared steps such as the canonical-line typing are
written once. The statements serve as independent checks of the Spark
operators.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include:"


# Folders holding statements: the operators' own, then the streaming jobs'
# and the table-level jobs'.
_PACKAGES = ("stockaudit.operators", "stockaudit.streaming", "stockaudit.plans")


def _raw(name: str) -> str:
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise FileNotFoundError(f"no statement named {name}")


def reference_sql(name: str) -> str:
    """The statement of ``name`` with every include expanded."""
    out = []
    for line in _raw(name).splitlines():
        stripped = line.strip()
        if stripped.startswith(_INCLUDE):
            out.append(reference_sql(stripped[len(_INCLUDE):].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def reference_names() -> list[str]:
    """Names of every statement."""
    return sorted(p.name[:-4] for package in _PACKAGES
                  for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
