"""Run a job: ``python -m gridledger --help``."""

from gridledger.cli import main

if __name__ == "__main__":
    main()
