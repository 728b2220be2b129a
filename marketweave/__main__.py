"""Entry point for ``python -m marketweave`` and ``spark-submit``."""

from marketweave.cli import main

if __name__ == "__main__":
    main()
