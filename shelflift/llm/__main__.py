"""CLI entry point for the training-data operators: ``python -m shelflift.llm JOB SOURCE_DIR [options]``."""

from shelflift.cli import main
from shelflift.jobs import get_module_jobs
from shelflift.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(jobs=get_module_jobs(queries)))
