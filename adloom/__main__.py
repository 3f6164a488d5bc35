"""Entry point for ``python -m adloom <job> ...`` and ``spark-submit``."""

from adloom.cli import main

if __name__ == "__main__":
    main()
