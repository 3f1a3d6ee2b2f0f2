"""Run one of the corpus jobs: ``python -m holdfast.llm <job> <table folder> [options]``."""

from holdfast.__main__ import find_module_jobs, main
from holdfast.llm import queries

if __name__ == "__main__":
    main(offered=find_module_jobs(queries))
