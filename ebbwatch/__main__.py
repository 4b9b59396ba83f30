"""Entry point for ``python -m ebbwatch``."""

from ebbwatch.cli import main

if __name__ == "__main__":
    main()
