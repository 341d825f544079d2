"""Entry point for running jobs with ``python -m tillhouse`` or spark-submit."""

from tillhouse.cli import main

if __name__ == "__main__":
    main()
