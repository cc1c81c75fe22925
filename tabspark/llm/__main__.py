"""Command-line entry point for corpus jobs: ``python -m tabspark.llm JOB --data FOLDER [--output FOLDER]``."""

from tabspark.cli import main
from tabspark.llm import jobs

main(modules=[jobs])
