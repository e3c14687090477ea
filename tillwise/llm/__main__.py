"""Run a corpus job from the command line: ``python -m tillwise.llm JOB DATA_DIR [options]``."""

from tillwise.cli import main
from tillwise.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
