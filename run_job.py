"""Start a job with spark-submit: ``spark-submit run_job.py box_totals --tables IN --output OUT``."""

import sys

from wxatlas.cli import main

if __name__ == "__main__":
    main(sys.argv[1:])
