"""Entry point for ``python -m sparkmart.llm``, which runs a training data job."""

import sys

from sparkmart.cli import main
from sparkmart.jobs import get_module_jobs
from sparkmart.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
