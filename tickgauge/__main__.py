"""Entry point for ``python -m tickgauge`` and for ``spark-submit``."""

from tickgauge.cli import main

if __name__ == "__main__":
    main()
