"""Entry point for ``python -m stargrove`` and for ``spark-submit``."""

from stargrove.cli import main

if __name__ == "__main__":
    main()
