"""Entry point for ``python -m weekbook`` and ``spark-submit``."""

from weekbook.cli import main

if __name__ == "__main__":
    main()
