"""CLI entry point: ``python -m orgpulse.llm QUERY --source FOLDER --output FOLDER``."""

from orgpulse.llm.cli import main

if __name__ == "__main__":
    main()
