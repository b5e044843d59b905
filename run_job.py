"""Run a batch job with ``spark-submit run_job.py <job> <tables> <output>``."""

from tessera.__main__ import main

if __name__ == "__main__":
    main()
