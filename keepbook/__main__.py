"""Entry point for ``python -m keepbook`` and ``spark-submit``."""

from keepbook.cli import main

if __name__ == "__main__":
    main()
