"""Run a job or query: `python -m offerloom --help`."""

from offerloom.cli import main

if __name__ == "__main__":
    main()
