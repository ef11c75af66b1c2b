"""Command-line entry point for the corpus jobs: ``python -m ludolens.llm JOB --data DIR``."""

from ludolens.cli import main
from ludolens.jobs import discover_jobs
from ludolens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
