"""Run a job with ``python -m tillworks`` or ``spark-submit``."""

from tillworks.cli import main

if __name__ == "__main__":
    main()
