"""Command line: ``python -m vitrine.llm <job> <data_dir> [options]``. Without arguments, it lists the jobs."""

from vitrine.commands import run_command
from vitrine.jobs import get_module_jobs
from vitrine.llm import jobs

if __name__ == "__main__":
    run_command("vitrine.llm", get_module_jobs(jobs))
