"""CLI entry point: ``python -m watchweir`` or ``spark-submit watchweir/__main__.py``."""

from watchweir.cli import main

if __name__ == "__main__":
    main()
