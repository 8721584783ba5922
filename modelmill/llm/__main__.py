"""Run one corpus job: `python -m modelmill.llm JOB DATA_DIR [--output DIR] [--set NAME=VALUE]`."""

from modelmill.__main__ import main
from modelmill.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
