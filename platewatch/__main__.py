"""CLI entry point for ``python -m platewatch``."""

from platewatch.cli import main

if __name__ == "__main__":
    main()
