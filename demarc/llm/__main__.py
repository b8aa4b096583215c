"""Command line: ``python -m demarc.llm JOB DATA_DIR OUTPUT_DIR [options]``."""

from demarc.__main__ import main
from demarc.llm.catalog import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
