"""CLI entry point for the corpus jobs: ``python -m clickweave.llm JOB --input FOLDER [--output FOLDER]``."""

import sys

from clickweave.cli import get_module_jobs, main
from clickweave.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
