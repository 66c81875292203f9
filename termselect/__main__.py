"""Entry point for ``python -m termselect`` and ``spark-submit``."""

from termselect.cli import main

if __name__ == "__main__":
    main()
