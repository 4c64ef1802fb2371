"""Entry point for ``python -m orgpulse`` and ``spark-submit``."""

from orgpulse.cli import main

if __name__ == "__main__":
    main()
