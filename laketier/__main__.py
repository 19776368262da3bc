"""CLI entry point for ``python -m laketier`` and ``spark-submit laketier/__main__.py``."""

from laketier.cli import main

if __name__ == "__main__":
    main()
