"""The command line of the corpus jobs: ``python -m hazegrid.llm JOB --input FOLDER --output FOLDER``."""

from hazegrid.cli import main
from hazegrid.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
