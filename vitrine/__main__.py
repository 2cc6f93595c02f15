"""CLI entry point: ``python -m vitrine <job> <data_dir> [options]``. Run without arguments to list the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from vitrine.commands import run_command
from vitrine.jobs import get_all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the recommendation job specified on the command line."""
    run_command("vitrine", get_all_jobs(), argv)


if __name__ == "__main__":
    main()
