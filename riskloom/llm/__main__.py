"""Runs the corpus jobs from the command line: ``python -m riskloom.llm JOB DATA OUT``."""

from riskloom.cli import discover_jobs, main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
