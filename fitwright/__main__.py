"""CLI entry point for `python -m fitwright` and `spark-submit fitwright/__main__.py`."""

from fitwright.cli import main

if __name__ == "__main__":
    main()
