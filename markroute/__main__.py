"""Entry point for running jobs with ``python -m markroute`` or by passing this file to spark-submit."""

from markroute.cli import main

if __name__ == "__main__":
    main()
