"""Run a job: ``python -m tallystick --help``, or pass this file to ``spark-submit``."""

from tallystick.cli import main

if __name__ == "__main__":
    main()
