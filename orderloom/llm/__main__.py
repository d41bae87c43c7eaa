"""``python -m orderloom.llm <job> --input <corpus folder> --output <folder>``."""

import inspect

from orderloom.cli import main
from orderloom.llm import jobs

if __name__ == "__main__":
    main(
        offered={
            name: job
            for name, job in inspect.getmembers(jobs, inspect.isfunction)
            if job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        }
    )
