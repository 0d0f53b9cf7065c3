"""CLI entry point for `python -m deskloom` and `spark-submit`."""

from deskloom.cli import main

if __name__ == "__main__":
    main()
